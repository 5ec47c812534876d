"""Readers for the archive's tables, always with their declared schemas."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bagwatch import schemas
from bagwatch.sources.ledger import read_latest_runs, read_ledger, read_runs_as_of


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet at ``path`` bound by column name to ``schema``; extra columns are dropped."""
    return spark.read.schema(schema).parquet(path).select(*[F.col(f.name) for f in schema.fields])


def read_raw_objects(spark: SparkSession, path: str) -> DataFrame:
    """Store listing: one row per stored object, digests in base64."""
    return read_declared(spark, path, schemas.RAW_OBJECTS)


def read_contents(spark: SparkSession, path: str) -> DataFrame:
    """Object bytes, for stores that report no checksums."""
    return read_declared(spark, path, schemas.CONTENTS)


def read_notifications(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, schemas.NOTIFICATIONS)


def read_bucket_settings(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, schemas.BUCKET_SETTINGS)


class ArchiveTables:
    """The tables of one archive deployment, stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def ledger(self) -> DataFrame:
        return read_ledger(self.spark, self.path("fixity_records"))

    def latest_ledger(self) -> DataFrame:
        """Ledger rows enough for current-state reports (see ``read_latest_runs``)."""
        return read_latest_runs(self.spark, self.path("fixity_records"))

    def ledger_as_of(self, as_of: datetime) -> DataFrame:
        """Ledger rows enough for the state of the archive at ``as_of`` (see ``read_runs_as_of``)."""
        return read_runs_as_of(self.spark, self.path("fixity_records"), as_of)

    def raw_objects(self) -> DataFrame:
        return read_raw_objects(self.spark, self.path("raw_objects"))

    def contents(self) -> DataFrame:
        return read_contents(self.spark, self.path("contents"))

    def notifications(self) -> DataFrame:
        return read_notifications(self.spark, self.path("notifications"))

    def manifest_lines(self) -> DataFrame:
        return read_declared(self.spark, self.path("manifest_files"), schemas.MANIFEST_LINES)

    def bucket_settings(self) -> DataFrame:
        return read_bucket_settings(self.spark, self.path("fixity_buckets"))
