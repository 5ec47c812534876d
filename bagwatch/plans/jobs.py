"""Jobs that write: sweeps, event replays, manifests, ledger upkeep, quarantine.

Every job that writes several outputs first materialises the data they
share (for a run: the payload being snapshotted) as a table in a scratch
folder under the session's shared checkpoint folder, so the manifests and
the ledger rows of one run come from the same listing even if the job is
retried, and lineage stays short.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagwatch import schemas
from bagwatch.functions.paths import bag_of
from bagwatch.functions.timeutil import utc, utc_month_start
from bagwatch.operators import history, inventory, manifests, reports, snapshots
from bagwatch.operators import notifications as notes
from bagwatch.sources import ledger, storage
from bagwatch.sources.tables import ArchiveTables
from bagwatch.sources.tree import hash_files, list_tree

RUN_TIME = utc(2026, 6, 25)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh scratch table and read it back."""
    path = storage.scratch_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass
class RunResult:
    appended: DataFrame  # ledger rows of the run, read back from the ledger
    manifests: DataFrame  # bucket, bag, manifest_path, n_bytes of every file written
    skipped: DataFrame  # bags not snapshotted because an object lacks an MD5
    summary: DataFrame  # bucket, bag, n_records (null when skipped)


def filled_payload(objects: DataFrame, contents: DataFrame, bags: DataFrame | None = None) -> DataFrame:
    """Payload of the considered bags with missing MD5s filled, stored; the listing is read once for it."""
    listed = materialize(inventory.bag_payload(objects, bags), "listed")
    return materialize(snapshots.fill_missing_md5(listed, contents), "payload")


def snapshot_bags(
    objects: DataFrame,
    contents: DataFrame,
    ledger_path: str,
    manifest_root: str,
    run_time: datetime,
    run_id: str,
    bags: DataFrame | None = None,
) -> RunResult:
    """Snapshot bags into the ledger: manifests first, then the run.

    ``objects`` is a listing with hex digests.  MD5s the listing lacks are
    taken from ``contents``; a bag still lacking one is skipped and
    reported, never written with a gap.  The run is appended under
    ``run_id``, so a retry replaces it.
    """
    filled = filled_payload(objects, contents, bags)
    return _record(filled, ledger_path, manifest_root, run_time, run_id, bags)


def _record(filled: DataFrame, ledger_path: str, manifest_root: str, run_time: datetime, run_id: str, bags: DataFrame | None = None) -> RunResult:
    plan = snapshots.decide(filled, run_time, bags)
    emptied = None if bags is None else plan.summary.where("n_records = 0")
    written = materialize(manifests.write_manifests(plan.payload, manifest_root, emptied), "manifests")
    ledger.append_run(plan.records, ledger_path, run_id)
    appended = ledger.read_run(filled.sparkSession, ledger_path, run_id)
    return RunResult(appended, written, plan.skipped, plan.summary)


def run_sweep(
    spark: SparkSession,
    tables: ArchiveTables,
    ledger_path: str,
    manifest_root: str,
    run_time: datetime,
    run_id: str,
    bucket: str | None = None,
) -> RunResult:
    """Scheduled sweep of every bag of every enabled bucket, or of one ``bucket``."""
    settings = tables.bucket_settings()
    if bucket is not None:
        settings = settings.where(F.col("bucket") == bucket)
    objects = inventory.scan_objects(tables.raw_objects(), settings)
    return snapshot_bags(objects, tables.contents(), ledger_path, manifest_root, run_time, run_id)


def sweep_store(spark: SparkSession, root: str, ledger_path: str, run_time: datetime, run_id: str) -> RunResult:
    """Sweep a live file store, ``<root>/<bucket>/<name>``, that keeps no listing.

    Folders are listed and payload files hashed on the executors; files outside
    bags are not read.  Each bag gets its manifest, then the run is appended.
    """
    files = list_tree(spark, {bucket: f"{root.rstrip('/')}/{bucket}" for bucket in storage.subfolders(root)})
    payload = hash_files(files.where(bag_of(F.col("name")).isNotNull()))
    return _record(materialize(inventory.bag_payload(payload), "payload"), ledger_path, root, run_time, run_id)


def sweep_each_bucket(
    spark: SparkSession,
    tables: ArchiveTables,
    ledger_path: str,
    manifest_root: str,
    run_time: datetime,
    run_id: str,
) -> None:
    """Sweep every enabled bucket by a writer of its own, all at once, into one ledger.

    Bucket ``b`` is the run ``<run_id>-b``.  If a writer fails, the others still
    finish, then its error is raised; running it again replaces only its run.
    """
    enabled = tables.bucket_settings().where("enabled").select("bucket").distinct()
    buckets = [r.bucket for r in enabled.collect()]  # one row per deployment

    def sweep(bucket: str) -> None:
        run_sweep(spark, tables, ledger_path, manifest_root, run_time, f"{run_id}-{bucket}", bucket)

    with ThreadPoolExecutor(max(1, len(buckets))) as writers:
        for done in [writers.submit(sweep, bucket) for bucket in buckets]:
            done.result()


def requested_bags(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Distinct bags that decoded events ask to re-check, stored.

    Routing looks at the events and at the known bags several times, so both are
    stored first: each event is decoded once and the listing is read once.
    """
    decoded = materialize(events.select("event_id", "bucket", "resource_name"), "events")
    known = materialize(inventory.discover_bags(objects), "known")
    return materialize(notes.requested_bags(decoded, known), "routed")


def routed_bags(notifications: DataFrame, raw_objects: DataFrame) -> DataFrame:
    """Distinct bags that a batch of notifications asks to re-check, stored."""
    return requested_bags(notes.drop_manifest_events(notes.decode_notifications(notifications)), raw_objects)


def replay_notifications(
    notifications: DataFrame,
    raw_objects: DataFrame,
    contents: DataFrame,
    ledger_path: str,
    manifest_root: str,
    run_time: datetime,
    run_id: str,
) -> RunResult:
    """Handle a stored batch of notifications: each routed bag is snapshotted once."""
    bags = routed_bags(notifications, raw_objects)
    objects = inventory.normalize_checksums(raw_objects)
    return snapshot_bags(objects, contents, ledger_path, manifest_root, run_time, run_id, bags)


def refresh_manifests(
    notifications: DataFrame, raw_objects: DataFrame, contents: DataFrame, manifest_root: str
) -> tuple[DataFrame, DataFrame]:
    """Rewrite the manifest of every bag that notifications touch.

    A bag whose payload is gone gets an empty file.  Returns the files written
    and the bags that keep their old file because an object lacks an MD5.
    """
    bags = routed_bags(notifications, raw_objects)
    objects = inventory.normalize_checksums(raw_objects)
    filled = filled_payload(objects, contents, bags)
    plan = snapshots.decide(filled, RUN_TIME, bags)
    written = manifests.write_manifests(plan.payload, manifest_root, plan.summary.where("n_records = 0"))
    return materialize(written, "manifests"), plan.skipped


def ledger_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open the ledger with its declared schema and register the SQL views."""
    records = ledger.open_ledger(spark, ArchiveTables(spark, tables_dir).path("fixity_records"))
    ledger.register_views(spark, records)
    return records


def write_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every bag's manifest under a scratch root and read the files back."""
    tables = ArchiveTables(spark, tables_dir)
    payload = materialize(inventory.bag_payload(inventory.normalize_checksums(tables.raw_objects())), "payload")
    root = storage.scratch_dir(spark, "store")
    written = materialize(manifests.write_manifests(payload, root), "manifests")
    return manifests.read_manifests(written, root)


def write_split(clean: DataFrame, rejected: DataFrame, clean_path: str, rejected_path: str) -> None:
    clean.write.mode("overwrite").parquet(clean_path)
    rejected.write.mode("overwrite").parquet(rejected_path)


def ledger_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine ledger rows that break its rules; clean rows go to their own table."""
    clean, rejected = reports.validate_ledger(ArchiveTables(spark, tables_dir).ledger())
    folder = storage.scratch_dir(spark, "ledger-validation")
    write_split(clean, rejected, f"{folder}/clean", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def notification_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine unreadable or unroutable notifications with their reasons."""
    valid, rejected = notes.validate_notifications(ArchiveTables(spark, tables_dir).notifications())
    folder = storage.scratch_dir(spark, "notification-validation")
    write_split(valid, rejected, f"{folder}/valid", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def export_change_log(operations: DataFrame, path: str) -> None:
    """Write real changes as a table partitioned by UTC month of the run."""
    (
        reports.change_log(operations)
        .withColumn("month", F.date_format(utc_month_start(F.col("fixity_date")), "yyyy-MM"))
        .hint("rebalance", F.col("month"))
        .write.mode("overwrite")
        .partitionBy("month")
        .parquet(path)
    )


def change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger's real changes, exported by month and read back."""
    path = storage.scratch_dir(spark, "change-log")
    export_change_log(history.file_operations(ArchiveTables(spark, tables_dir).ledger()), path)
    return spark.read.parquet(path).select(*schemas.FILE_OPERATIONS_COLUMNS)


def compact_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Replace the ledger with its distinct rows and return the compacted ledger.

    Each distinct row (nulls compare equal) is kept once, filed under the
    first run that held it, and the replacement is published atomically.
    """
    rows = ledger.read_with_runs(spark, ledger_path)
    compacted = rows.groupBy(*schemas.LEDGER_COLUMNS).agg(F.min("run").alias("run"))
    ledger.replace_ledger(spark, compacted, ledger_path, run_column="run")
    return ledger.read_ledger(spark, ledger_path)
