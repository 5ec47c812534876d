"""Reporting jobs over the ledger."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from bagwatch.functions.timeutil import utc
from bagwatch.operators import history, inventory, manifests, reports
from bagwatch.operators.graph import content_clusters
from bagwatch.sources.tables import ArchiveTables


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ArchiveTables(spark, tables_dir).ledger()


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.current_manifest(ArchiveTables(spark, tables_dir).latest_ledger())


def _operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.file_operations(_ledger(spark, tables_dir))


def bag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line of history per bag."""
    return reports.bag_history(_ledger(spark, tables_dir))


def file_history_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Life of each file in the ledger."""
    return reports.file_history_stats(_ledger(spark, tables_dir))


def silent_corruption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksum changes without a size or update-time change."""
    return reports.silent_corruption(_ledger(spark, tables_dir))


def size_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size changes without a checksum change."""
    return reports.size_mismatch(_ledger(spark, tables_dir))


def crc_md5_conflict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MD5 values recorded with several CRC-32C values."""
    return reports.crc_md5_conflict(_ledger(spark, tables_dir))


def conflicting_run_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files one run recorded with different checksums."""
    return reports.conflicting_run_rows(_ledger(spark, tables_dir))


def rename_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files moved or renamed within a bag."""
    return reports.rename_detection(_operations(spark, tables_dir))


def resurrected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files deleted and later back."""
    return reports.resurrected_files(_operations(spark, tables_dir))


def deletion_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files the archive once held but no longer holds."""
    return reports.deletion_register(_ledger(spark, tables_dir))


def latest_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes at each bag's most recent run."""
    records = history.recent_rows(_ledger(spark, tables_dir), runs=2)
    return reports.latest_changes(history.file_operations(records), records)


def change_counts_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operation counts at every run."""
    records = _ledger(spark, tables_dir)
    return reports.change_counts_per_run(history.file_operations(records), history.run_versions(records))


def changes_between(
    spark: SparkSession,
    tables_dir: str,
    t_from: datetime = utc(2025, 1, 1),
    t_to: datetime = utc(2026, 1, 1),
) -> DataFrame:
    """Net change of every file between two points in time."""
    return reports.changes_between(_ledger(spark, tables_dir), t_from, t_to)


def pending_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the next run would record as changed (nothing is written)."""
    tables = ArchiveTables(spark, tables_dir)
    payload = inventory.bag_payload(inventory.normalize_checksums(tables.raw_objects()))
    return reports.pending_changes(payload, _current(spark, tables_dir))


def content_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which each file held the same content."""
    return history.content_timeline(_ledger(spark, tables_dir))


def manifest_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored manifest files that were edited, damaged or left behind by the ledger."""
    return manifests.manifest_drift(ArchiveTables(spark, tables_dir).manifest_lines(), _current(spark, tables_dir))


def restore_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost and changed files, and where an identical copy is."""
    objects = inventory.normalize_checksums(ArchiveTables(spark, tables_dir).raw_objects())
    return reports.restore_plan(_current(spark, tables_dir), objects)


def stale_bags(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = utc(2026, 6, 24),
    max_age: timedelta = timedelta(days=35),
) -> DataFrame:
    """Bags whose last run is older than the allowed age."""
    return reports.stale_bags(_ledger(spark, tables_dir), as_of, max_age)


def missed_sweeps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sweeps a bag did not receive while audited."""
    return reports.missed_sweeps(_ledger(spark, tables_dir))


def mass_deletion_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs in which most of a bag's files disappeared."""
    return reports.mass_deletion_runs(_ledger(spark, tables_dir))


def bag_run_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per bag at every run."""
    return reports.bag_run_totals(_ledger(spark, tables_dir))


def bucket_totals_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per bucket at every month end."""
    return reports.bucket_totals_by_month(_ledger(spark, tables_dir))


def bucket_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per bucket of what the archive holds now."""
    return reports.bucket_summary(_current(spark, tables_dir))


def prefix_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes under every directory prefix."""
    return reports.prefix_rollup(_current(spark, tables_dir))


def extension_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per extension and bucket."""
    return reports.extension_profile(_current(spark, tables_dir))


def largest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest current files per bucket."""
    return reports.largest_files(_current(spark, tables_dir))


def duplicate_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums held by several current files."""
    return reports.duplicate_content(_current(spark, tables_dir))


def replica_divergence(
    spark: SparkSession,
    tables_dir: str,
    primary: str = "rb-archive-main",
    replica: str = "rb-archive-mirror",
) -> DataFrame:
    """Differences between a replica bucket and its primary."""
    return reports.replica_divergence(_current(spark, tables_dir), primary, replica)


def manifest_from_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bag's manifest rebuilt from the ledger's latest run."""
    return manifests.manifests_from_ledger(_current(spark, tables_dir))


def approx_distinct_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct file names per bucket."""
    return reports.approx_distinct_files(_ledger(spark, tables_dir))


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated size percentiles of current files per bucket."""
    return reports.approx_size_quantiles(_current(spark, tables_dir))


def audit_sample(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 20260624) -> DataFrame:
    """A repeatable random sample of current files per bag."""
    return reports.audit_sample(_current(spark, tables_dir), k, seed)


def duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bags connected by shared content."""
    return content_clusters(_current(spark, tables_dir))
