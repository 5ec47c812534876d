"""Streaming jobs that feed or follow the ledger."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bagwatch import schemas
from bagwatch.operators import history, inventory
from bagwatch.operators import notifications as notes
from bagwatch.plans.jobs import requested_bags, snapshot_bags
from bagwatch.sources import ledger, storage
from bagwatch.sources.ledger import partitions_with_latest_runs
from bagwatch.streaming import sinks


def latest_run_rows(batch: DataFrame) -> DataFrame:
    """Rows of each bag's latest run within one batch, null file names included."""
    runs = history._in_runs(batch)
    return runs.join(history.latest_runs(batch), history.RUN, "left_semi")


def start_current_manifest(ledger_rows: DataFrame, log: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Maintain the current manifest while ledger rows are appended.

    Each micro-batch keeps only the rows of each bag's latest run within
    the batch; the global latest run of a bag is the latest in every batch
    that holds its rows, so the log always contains it.  The maintained
    table is ``read_current_manifest(log)``, and a run appended late never
    replaces a later one because the latest run is chosen by time.
    """
    return (
        ledger_rows.writeStream.foreachBatch(
            lambda batch, batch_id: sinks.write_batch(latest_run_rows(batch), batch_id, log)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_current_manifest(spark: SparkSession, log: str) -> DataFrame:
    """The maintained manifest: the current manifest over the log.

    Only log batches holding some bag's latest run are read, so a long-lived
    log costs a four-column scan plus the batches that still matter.
    """
    rows = sinks.read_batches(spark, log, schemas.LEDGER)
    keep = partitions_with_latest_runs(rows, sinks.BATCH)
    return history.current_manifest(rows.where(F.col(sinks.BATCH).isin(keep)).drop(sinks.BATCH))


def publish_current_manifest(spark: SparkSession, log: str, table: str) -> DataFrame:
    """Write the maintained manifest as a table and return it."""
    read_current_manifest(spark, log).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


class RunClock:
    """Run times that strictly increase, and come after every run of the ledger at the start."""

    def __init__(self, spark: SparkSession, ledger_path: str):
        latest = ledger.read_ledger(spark, ledger_path).agg(F.unix_micros(F.max("fixity_date"))).first()[0]
        self._last = datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=latest or 0)

    def next(self) -> datetime:
        self._last = max(datetime.now(timezone.utc), self._last + timedelta(microseconds=1))
        return self._last


def _stream_id(checkpoint: str) -> str:
    """The id that Spark stores with a checkpoint: kept by restarts, new for every new checkpoint."""
    fs, path = storage.filesystem(f"{checkpoint.rstrip('/')}/metadata")
    with fs.open_input_stream(path) as f:
        return json.loads(f.read())["id"]


def start_fixity_on_change(
    notifications: DataFrame,
    read_objects: Callable[[], DataFrame],
    read_contents: Callable[[], DataFrame],
    ledger_path: str,
    manifest_root: str,
    checkpoint: str,
    run_prefix: str = "change",
    grace: timedelta = timedelta(days=1),
    **trigger,
) -> StreamingQuery:
    """Snapshot the bags that change notifications touch, batch by batch.

    Events are decoded and the job's own manifest writes dropped inside the
    stream.  Each micro-batch calls ``read_objects`` and ``read_contents`` for
    the store listing and bytes as they are then, routes its events to bags
    (known bags come from that listing), snapshots every routed bag once
    (manifests first, then the ledger) and appends the run as
    ``<run_prefix>-<stream id>-<batch id>``.  A replayed batch thus replaces
    its own run, and no other stream's.  Only the payload of routed bags is
    kept, and only until the batch is done; runs that replays have replaced for
    ``grace`` are deleted.
    """
    spark = notifications.sparkSession
    clock = RunClock(spark, ledger_path)
    events = notes.drop_manifest_events(notes.decode_notifications(notifications))

    def handle(batch: DataFrame, batch_id: int) -> None:
        with storage.scratch_until_done():
            objects = inventory.normalize_checksums(read_objects())
            bags = requested_bags(batch, objects)
            if bags.isEmpty():
                return
            run_id = f"{run_prefix}-{_stream_id(checkpoint)}-{batch_id:09d}"
            snapshot_bags(objects, read_contents(), ledger_path, manifest_root, clock.next(), run_id, bags)
        ledger.remove_stale(ledger_path, grace)

    return (
        events.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
