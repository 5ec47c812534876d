"""History jobs: versions, current manifest and file operations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bagwatch.functions.timeutil import utc
from bagwatch.operators import history
from bagwatch.sources.tables import ArchiveTables


def run_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bag's fixity runs numbered from 1 in time order."""
    return history.run_versions(ArchiveTables(spark, tables_dir).ledger())


def versioned_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger row of a run tagged with its run's version."""
    return history.with_versions(ArchiveTables(spark, tables_dir).ledger())


def current_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of each bag's latest run that have a checksum."""
    return history.current_manifest(ArchiveTables(spark, tables_dir).latest_ledger())


def current_manifest_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current manifest matching history on file name alone."""
    return history.current_manifest_by_name(ArchiveTables(spark, tables_dir).ledger())


def file_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and run: created, deleted, new version or unchanged."""
    return history.file_operations(ArchiveTables(spark, tables_dir).ledger())


def file_operations_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File operations matching history on file name and version alone."""
    return history.file_operations_by_name(ArchiveTables(spark, tables_dir).ledger())


def running_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file a bag ever held against every run of the bag."""
    return history.running_manifest(ArchiveTables(spark, tables_dir).ledger())


def manifest_as_of(
    spark: SparkSession, tables_dir: str, as_of: datetime = utc(2025, 7, 1)
) -> DataFrame:
    """The archive's manifest as it stood at ``as_of``."""
    return history.manifest_as_of(ArchiveTables(spark, tables_dir).ledger_as_of(as_of), as_of)
