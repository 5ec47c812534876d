"""Change notifications: decoding, the loop guard and routing to bags.

A notification names the object that changed (or, for scheduled and
manual runs, the topic that carried the message).  Routing turns it into
the set of bags to re-check:

* ``payload``: the name lies under ``<bag>/data/``; that bag, known or not;
* ``bag``: otherwise the longest known bag the name lies in (or equals);
* ``sweep``: otherwise, and for every non-object resource, all known bags
  of the bucket.

Prefix matching is done by exploding each name into its ancestor paths and
equi-joining them with the known bags, never with a nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagwatch import schemas
from bagwatch.functions import events as ev
from bagwatch.functions.checksums import is_base64
from bagwatch.functions.paths import bag_of, self_and_ancestors
from bagwatch.functions.timeutil import utc_date

BAG = ["bucket", "bag"]
ROUTE_COLUMNS = ["event_id", "bucket", "bag", "route"]


def decode_notifications(notifications: DataFrame) -> DataFrame:
    """Notifications with the decoded JSON ``body`` and ``is_manual``; repeats kept.

    ``is_manual`` marks scheduled and manual runs, whose body is an empty
    JSON object.  A malformed body decodes to null and never fails the job.
    """
    body = ev.body_text(F.col("data"))
    return notifications.select(*schemas.NOTIFICATION_COLUMNS).withColumn("body", body).withColumn(
        "is_manual", ev.is_empty_object(F.col("body"))
    )


def drop_manifest_events(decoded: DataFrame) -> DataFrame:
    """Drop events caused by the job's own manifest writes.

    Any resource containing ``manifest-md5sum.txt`` (case-sensitive) is
    dropped unless the event is a manual run, so writing a manifest never
    triggers another run.
    """
    return decoded.where(F.col("is_manual") | ~F.col("resource_name").contains(schemas.MANIFEST_NAME))


def route_decisions(events: DataFrame, known_bags: DataFrame) -> DataFrame:
    """One row per event: ``event_id, bucket, bag, route``; ``bag`` is null for a sweep.

    The nearest known bag is looked up once, by exploding each name into
    its ancestor paths and equi-joining them with the known bags; every
    routing report derives from this table.
    """
    targets = events.select(
        "event_id",
        F.col("bucket").alias("row_bucket"),
        ev.object_bucket(F.col("resource_name")).alias("object_bucket"),
        ev.object_name(F.col("resource_name")).alias("object_name"),
    ).distinct()
    is_object = F.col("object_bucket").isNotNull() & F.col("object_name").isNotNull()
    targets = targets.withColumn("payload_bag", F.when(is_object, bag_of(F.col("object_name"))))
    candidates = targets.where(is_object & F.col("payload_bag").isNull()).select(
        "event_id",
        F.col("object_bucket").alias("bucket"),
        F.explode(self_and_ancestors(F.col("object_name"))).alias("bag"),
    )
    nearest = (
        candidates.join(known_bags.select(*BAG).distinct(), BAG)
        .groupBy("event_id", "bucket")
        .agg(F.max_by("bag", F.length("bag")).alias("nearest_bag"))
        .withColumnRenamed("bucket", "object_bucket")
    )
    decided = targets.join(nearest, ["event_id", "object_bucket"], "left")
    route = (
        F.when(F.col("payload_bag").isNotNull(), F.lit("payload"))
        .when(F.col("nearest_bag").isNotNull(), F.lit("bag"))
        .otherwise(F.lit("sweep"))
    )
    return decided.select(
        "event_id",
        F.when(is_object, F.col("object_bucket")).otherwise(F.col("row_bucket")).alias("bucket"),
        F.coalesce("payload_bag", "nearest_bag").alias("bag"),
        route.alias("route"),
    )


def direct_routes(decisions: DataFrame) -> DataFrame:
    """``payload`` and ``bag`` routes: one bag per event."""
    return decisions.where(F.col("route") != "sweep").select(*ROUTE_COLUMNS).distinct()


def sweep_requests(decisions: DataFrame) -> DataFrame:
    """``(event_id, bucket)`` of events that ask for every bag of a bucket."""
    return decisions.where(F.col("route") == "sweep").select("event_id", "bucket").distinct()


def route_notifications(events: DataFrame, known_bags: DataFrame) -> DataFrame:
    """Distinct ``(event_id, bucket, bag, route)`` for each event.

    A sweep of a bucket with no known bags yields no row.  Direct routes and
    sweeps never share a row (their routes differ), and each part is
    distinct on its own, so the union needs no further shuffle.
    """
    decisions = route_decisions(events, known_bags)
    sweeps = (
        sweep_requests(decisions)
        .join(known_bags.select(*BAG).distinct(), "bucket")
        .withColumn("route", F.lit("sweep"))
    )
    return direct_routes(decisions).unionByName(sweeps.select(*ROUTE_COLUMNS))


def requested_bags(events: DataFrame, known_bags: DataFrame) -> DataFrame:
    """Distinct ``(bucket, bag)`` that any event asks to re-check.

    Sweeps only decide which buckets' known bags are taken, so their events
    are never paired with bags.
    """
    decisions = route_decisions(events, known_bags)
    swept = known_bags.select(*BAG).join(sweep_requests(decisions).select("bucket"), "bucket", "left_semi")
    return direct_routes(decisions).select(*BAG).union(swept.select(*BAG)).distinct()


def unrouted_notifications(events: DataFrame, known_bags: DataFrame) -> DataFrame:
    """Events that ask for no bag at all, so no run would ever cover them.

    These are sweeps (topic messages, or object events matching no bag) of
    a bucket in which no bag is known.  Each distinct event once, with its
    six columns.
    """
    decisions = route_decisions(events, known_bags)
    swept = sweep_requests(decisions).join(known_bags.select("bucket").distinct(), "bucket", "left_semi")
    routed = direct_routes(decisions).select("event_id").union(swept.select("event_id"))
    return events.select(*schemas.NOTIFICATION_COLUMNS).distinct().join(routed, "event_id", "left_anti")


def _event_times(events: DataFrame) -> DataFrame:
    return events.select("event_id", "event_time").distinct()


def bags_to_check(events: DataFrame, known_bags: DataFrame) -> DataFrame:
    """Per bag the events asking to re-check it: count and first and last time.

    Sweep events are counted per bucket and then attached to the bucket's
    bags, so the events x bags fan-out of a sweep is never built.  An event
    takes exactly one route, so the two counts add up.
    """
    times = _event_times(events)
    decisions = route_decisions(events, known_bags)
    direct = (
        direct_routes(decisions)
        .join(times, "event_id")
        .groupBy(*BAG)
        .agg(
            F.countDistinct("event_id").alias("n_direct"),
            F.min("event_time").alias("first_direct"),
            F.max("event_time").alias("last_direct"),
        )
    )
    swept = (
        sweep_requests(decisions)
        .join(times, "event_id")
        .groupBy("bucket")
        .agg(
            F.countDistinct("event_id").alias("n_sweep"),
            F.min("event_time").alias("first_sweep"),
            F.max("event_time").alias("last_sweep"),
        )
        .join(known_bags.select(*BAG).distinct(), "bucket")
    )
    both = direct.join(swept, BAG, "full_outer")
    return both.select(
        *BAG,
        (F.coalesce("n_direct", F.lit(0)) + F.coalesce("n_sweep", F.lit(0))).cast("long").alias("n_events"),
        F.least("first_direct", "first_sweep").alias("first_event_time"),
        F.greatest("last_direct", "last_sweep").alias("last_event_time"),
    )


def route_counts_daily(events: DataFrame, known_bags: DataFrame) -> DataFrame:
    """Per bucket, UTC day and route: distinct events and distinct bags."""
    times = _event_times(events).withColumn("day", utc_date(F.col("event_time")))
    decisions = route_decisions(events, known_bags)
    direct = (
        direct_routes(decisions)
        .join(times, "event_id")
        .groupBy("bucket", "day", "route")
        .agg(F.countDistinct("event_id").alias("n_events"), F.countDistinct("bag").alias("n_bags"))
    )
    bag_counts = known_bags.select(*BAG).distinct().groupBy("bucket").agg(F.count("*").alias("n_bags"))
    swept = (
        sweep_requests(decisions)
        .join(times, "event_id")
        .groupBy("bucket", "day")
        .agg(F.countDistinct("event_id").alias("n_events"))
        .join(bag_counts, "bucket")
        .withColumn("route", F.lit("sweep"))
    )
    return direct.unionByName(swept.select(*direct.columns)).select(
        "bucket", "day", "route", F.col("n_events").cast("long"), F.col("n_bags").cast("long")
    )


def validate_notifications(notifications: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split notifications into ``(valid, quarantined)``.

    Rules, in order: ``bad_base64``, ``bad_utf8``, ``bad_json``,
    ``not_object``, ``bad_resource`` and ``bucket_mismatch``.  Quarantined
    rows keep their six columns plus ``reasons``, the failed rules joined by
    commas.
    """
    data = F.col("data")
    decodes = data.isNotNull() & is_base64(data)
    text = F.try_validate_utf8(F.try_to_binary(data, F.lit("base64")).cast("string"))
    body = ev.body_text(data)
    resource = F.col("resource_name")
    is_object = resource.rlike(ev.OBJECT_RESOURCE)
    rules = [
        ("bad_base64", data.isNotNull() & ~is_base64(data)),
        ("bad_utf8", decodes & text.isNull()),
        ("bad_json", decodes & text.isNotNull() & body.isNull()),
        ("not_object", body.isNotNull() & F.json_object_keys(body).isNull()),
        ("bad_resource", ~is_object & ~ev.is_topic(resource)),
        ("bucket_mismatch", is_object & ~ev.object_bucket(resource).eqNullSafe(F.col("bucket"))),
    ]
    reasons = F.concat_ws(",", *[F.when(test, F.lit(name)) for name, test in rules])
    checked = notifications.select(*schemas.NOTIFICATION_COLUMNS).withColumn("reasons", reasons)
    valid = checked.where(F.col("reasons") == "").drop("reasons")
    quarantined = checked.where(F.col("reasons") != "")
    return valid, quarantined
