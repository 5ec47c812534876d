"""Reading corpus tables and keeping intermediate ones in shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bagwatch.sources.storage import shared_scratch_root


_kept: ContextVar[list | None] = ContextVar("tables that stored() writes", default=None)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read back.

    Later steps then read files that every executor can reach, so a lost
    executor costs a re-read and not a recomputation.  The files go when the
    application ends, or earlier by ``remove_tables``.
    """
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_scratch_root(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    if _kept.get() is not None:
        _kept.get().append(target)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def collect_tables() -> Iterator[list]:
    """Notes every table that ``stored`` writes inside the block, for ``remove_tables``."""
    made: list = []
    token = _kept.set(made)
    try:
        yield made
    finally:
        _kept.reset(token)


def remove_tables(spark: SparkSession, made: list) -> None:
    """Delete tables noted by ``collect_tables``, once nothing reads them any more."""
    while made:
        target = made.pop()
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def numbered(df: DataFrame) -> DataFrame:
    """``row``, a number of its own for each row of ``df``, and ``given``, all its columns.

    Rows read straight from Parquet are numbered by file and place in it, which
    stay the same from job to job.  Other rows are stored with their numbers.
    """
    given = F.struct("*").alias("given")
    try:
        placed = df.select(given, F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("place"))
    except AnalysisException:
        return stored(df.select(given, F.monotonically_increasing_id().alias("row")), "numbered")
    files = placed.select("path").distinct().withColumn("file", F.row_number().over(Window.orderBy("path")).cast("long"))
    number = F.shiftleft("file", 38) + F.col("place")
    return placed.join(stored(files, "files"), "path").select("given", number.alias("row"))
