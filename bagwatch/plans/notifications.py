"""Jobs over change notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bagwatch.operators import coverage, history, inventory
from bagwatch.operators import notifications as notes
from bagwatch.sources.tables import ArchiveTables


def _routable(tables: ArchiveTables) -> tuple[DataFrame, DataFrame]:
    events = notes.drop_manifest_events(notes.decode_notifications(tables.notifications()))
    known = inventory.discover_bags(tables.raw_objects())
    return events, known


def decode_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications with decoded bodies and the manual-run flag."""
    return notes.decode_notifications(ArchiveTables(spark, tables_dir).notifications())


def drop_manifest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications without the job's own manifest writes."""
    return notes.drop_manifest_events(decode_notifications(spark, tables_dir))


def route_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bags each notification asks to re-check, with the route taken."""
    return notes.route_notifications(*_routable(ArchiveTables(spark, tables_dir)))


def bags_to_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bags the notifications ask to re-check, with event counts and times."""
    return notes.bags_to_check(*_routable(ArchiveTables(spark, tables_dir)))


def route_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily routed events and bags per bucket and route."""
    return notes.route_counts_daily(*_routable(ArchiveTables(spark, tables_dir)))


def event_coverage_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each change waited for a fixity run of its bag."""
    tables = ArchiveTables(spark, tables_dir)
    events, known = _routable(tables)
    routes = notes.direct_routes(notes.route_decisions(events, known))
    return coverage.coverage_lag(routes, events, history.run_versions(tables.ledger()))


def unrouted_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications that would trigger no snapshot at all."""
    return notes.unrouted_notifications(*_routable(ArchiveTables(spark, tables_dir)))


def unannounced_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded file changes that no notification announced."""
    tables = ArchiveTables(spark, tables_dir)
    records = tables.ledger()
    return coverage.unannounced_changes(history.file_operations(records), history.run_versions(records), tables.notifications())
