"""Idempotent micro-batch sinks.

``foreachBatch`` may run a batch again after a failure.  Each batch is
therefore written to its own ``batch_id=<n>`` folder with overwrite, so a
replay replaces its earlier attempt.  Update-mode results form an upsert
log: readers take, per key, the row of the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bagwatch.sources import storage

BATCH = "batch_id"


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All batch folders of a log, with a ``batch_id`` column."""
    if not storage.has_data(path):
        return spark.createDataFrame([], schema).withColumn(BATCH, F.lit(None).cast("long"))
    return spark.read.schema(schema).parquet(path).withColumn(BATCH, F.col(BATCH).cast("long"))


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch."""
    order = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return log.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1).drop("_rank", BATCH)
