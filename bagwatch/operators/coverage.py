"""As-of lookups between change events and fixity runs.

Spark has no as-of join.  Each run covers the interval since its bag's
previous run, ``(previous, fixity_date]``; intervals of one bag never
overlap, so an event at time ``t`` is covered by exactly the run whose
interval holds ``t``.  Intervals are exploded into the UTC months they
touch and equi-joined with events on ``(bucket, bag, month)``, then the
interval condition is checked.  Work grows with events plus runs times
months spanned, never with events times runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bagwatch import schemas
from bagwatch.functions.timeutil import utc_month_start

BAG = ["bucket", "bag"]


def next_run_after(events: DataFrame, runs: DataFrame, time_col: str = "event_time") -> DataFrame:
    """``events`` plus ``next_fixity_date``: the bag's earliest run at or after the event."""
    order = Window.partitionBy(*BAG).orderBy("fixity_date")
    intervals = runs.select(*BAG, "fixity_date").withColumn(
        "previous", F.lag("fixity_date").over(order)
    )
    months = intervals.withColumn(
        "month",
        F.explode(
            F.sequence(
                utc_month_start(F.coalesce("previous", "fixity_date")),
                utc_month_start(F.col("fixity_date")),
                F.expr("interval 1 month"),
            )
        ),
    )
    keyed = events.withColumn("month", utc_month_start(F.col(time_col)))
    inside = (F.col("previous").isNull() | (F.col("previous") < F.col(time_col))) & (
        F.col(time_col) <= F.col("fixity_date")
    )
    matched = (
        keyed.join(months, [*BAG, "month"])
        .where(inside)
        .select(*events.columns, F.col("fixity_date").alias("covering"))
    )
    first = runs.groupBy(*BAG).agg(F.min("fixity_date").alias("first_run"))
    return (
        events.join(matched, events.columns, "left")
        .join(first, BAG, "left")
        .withColumn(
            "next_fixity_date",
            F.coalesce(
                "covering", F.when(F.col(time_col) <= F.col("first_run"), F.col("first_run"))
            ),
        )
        .drop("covering", "first_run")
    )


def coverage_lag(routes: DataFrame, events: DataFrame, runs: DataFrame) -> DataFrame:
    """Per routed ``(event_id, bucket, bag)``: the covering run and the wait in seconds."""
    times = events.select("event_id", "event_time").distinct()
    routed = routes.select("event_id", *BAG).distinct().join(times, "event_id")
    covered = next_run_after(routed, runs)
    lag = F.floor(
        (F.unix_micros("next_fixity_date") - F.unix_micros("event_time")) / F.lit(1_000_000)
    ).cast("long")
    return covered.select(
        "event_id", *BAG, "event_time", "next_fixity_date", lag.alias("lag_seconds")
    )


def unannounced_changes(operations: DataFrame, runs: DataFrame, events: DataFrame) -> DataFrame:
    """Recorded changes that no notification announced: lost triggers, or bytes that changed by themselves.

    A change at a run is announced by an event for its object after the bag's
    previous run and up to this one: ``object.finalize`` for new content,
    ``object.archive`` or ``object.delete`` for a deletion.  Changes at a bag's
    first run have no run before them and are left out.  Each event is assigned
    to the run that covers it, so changes and events meet by equality only.
    """
    deleted = F.col("operation") == schemas.FILE_DELETED
    resource = F.concat(F.lit("projects/_/buckets/"), "bucket", F.lit("/objects/"), "file_name")
    before = F.lag("fixity_date").over(Window.partitionBy(*BAG).orderBy("fixity_date"))
    previous = runs.select(*BAG, "fixity_date", before.alias("previous_fixity_date")).where("previous_fixity_date is not null")
    changes = (
        operations.where(F.col("operation") != schemas.UNCHANGED)
        .select(*BAG, "file_name", "fixity_date", "operation")
        .distinct()
        .join(previous, [*BAG, "fixity_date"])
        .select(*BAG, "file_name", "fixity_date", "operation", "previous_fixity_date", deleted.alias("removal"), resource.alias("resource_name"))
    )
    removal = F.when(F.col("event_type").isin("object.archive", "object.delete"), True).when(F.col("event_type") == "object.finalize", False)
    fitting = events.select("resource_name", "event_time", removal.alias("removal")).where("removal is not null").distinct()
    announced = next_run_after(fitting.join(changes.select("resource_name", *BAG).distinct(), "resource_name"), runs)
    covered = announced.select(*BAG, "resource_name", "removal", F.col("next_fixity_date").alias("fixity_date")).distinct()
    missed = changes.join(covered, covered.columns, "left_anti")
    return missed.select(*BAG, "file_name", "fixity_date", "operation", "previous_fixity_date")
