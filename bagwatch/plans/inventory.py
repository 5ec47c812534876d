"""Inventory jobs over the store listing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bagwatch.functions.timeutil import utc
from bagwatch.operators import inventory, manifests, snapshots
from bagwatch.sources.tables import ArchiveTables

RUN_TIME = utc(2026, 6, 25)


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.normalize_checksums(ArchiveTables(spark, tables_dir).raw_objects())


def normalize_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing with base64 digests as lowercase hex."""
    return _objects(spark, tables_dir)


def scan_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects of the audited buckets, below their root prefixes."""
    tables = ArchiveTables(spark, tables_dir)
    return inventory.scan_objects(tables.raw_objects(), tables.bucket_settings())


def list_prefixes(spark: SparkSession, tables_dir: str, prefix: str | None = None) -> DataFrame:
    """Immediate subdirectories below ``prefix`` in each bucket."""
    return inventory.list_prefixes(ArchiveTables(spark, tables_dir).raw_objects(), prefix)


def discover_bags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bag in the store."""
    return inventory.discover_bags(ArchiveTables(spark, tables_dir).raw_objects())


def bag_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload objects of every bag, digests in hex."""
    return inventory.bag_payload(_objects(spark, tables_dir))


def snapshot_records(spark: SparkSession, tables_dir: str, run_time: datetime = RUN_TIME) -> DataFrame:
    """Ledger rows for every bag's payload, stamped with one run time."""
    return snapshots.snapshot_records(inventory.bag_payload(_objects(spark, tables_dir)), run_time)


def build_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest text of every bag."""
    return manifests.build_manifests(inventory.bag_payload(_objects(spark, tables_dir)))


def missing_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bags in the store without a manifest file."""
    return inventory.missing_manifests(_objects(spark, tables_dir))


def stale_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bags whose manifest is older than their newest payload object."""
    return inventory.stale_manifests(_objects(spark, tables_dir))


def bag_structure_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout of each bag: tag files, payload and stray objects."""
    return inventory.bag_structure_check(_objects(spark, tables_dir))


def unaudited_bags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bags in the store that the ledger never recorded."""
    tables = ArchiveTables(spark, tables_dir)
    return inventory.unaudited_bags(inventory.normalize_checksums(tables.raw_objects()), tables.ledger())


def checksum_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, MD5 and CRC-32C computed from stored bytes."""
    return inventory.checksum_objects(ArchiveTables(spark, tables_dir).contents())


def checksum_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bytes verified against the listed digests."""
    tables = ArchiveTables(spark, tables_dir)
    return inventory.checksum_audit(tables.contents(), tables.raw_objects())


def run_summary(spark: SparkSession, tables_dir: str, run_time: datetime = RUN_TIME) -> DataFrame:
    """Records a sweep would write per bag; null for bags it skips."""
    tables = ArchiveTables(spark, tables_dir)
    objects = inventory.scan_objects(tables.raw_objects(), tables.bucket_settings())
    return snapshots.plan_snapshot(objects, tables.contents(), run_time).summary


def sweep_skips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects that would make a sweep skip their bag, with why."""
    tables = ArchiveTables(spark, tables_dir)
    objects = inventory.scan_objects(tables.raw_objects(), tables.bucket_settings())
    return snapshots.sweep_skips(tables.raw_objects(), objects, tables.contents())
