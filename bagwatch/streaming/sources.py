"""Streaming readers with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bagwatch import schemas


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``path``, oldest first, bound to ``schema``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def notification_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, path, schemas.NOTIFICATIONS, files_per_trigger)


def ledger_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, path, schemas.LEDGER, files_per_trigger)
