"""Prepare the documents of a folder for training, stage by stage.

Each stage takes all rows that the one before kept and is written as Parquet
before the next reads it.  Beginning a stage deletes the working tables of the
one before.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagwatch.llm.mixing import mixed_documents
from bagwatch.llm.private_data import sanitise
from bagwatch.llm.shingle_join import near_duplicates
from bagwatch.llm.tables import collect_tables, numbered, read_table, remove_tables, stored
from bagwatch.llm.token_packing import pack_documents
from bagwatch.llm.toxicity import learn_toxicity, score_toxicity

TOXIC_SCORE = 0.3

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_finished: list = []  # working tables of the last stage


def _stage(work: Stage) -> Stage:
    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_tables(spark, _finished)
        with collect_tables() as made:
            found = work(spark, docs, sf_dir)
        _finished.extend(made)
        return found

    return run_stage


@_stage
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model scores at ``TOXIC_SCORE`` or above."""
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    scored = score_toxicity(docs.select("text", F.struct("*").alias("given")), model, keep=["given"])
    return scored.where(F.col("score") < TOXIC_SCORE).select("given.*")


@_stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group that shares 80% of its five-word shingles.

    Rows are compared by number, so those without an id or with the same id are documents of their own.
    """
    rows = numbered(docs)
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "given.text")).where("component_id <> doc_id")
    found = stored(found.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")), "repeats")
    groups = found.union(found.select(F.col("group").alias("row"), "group").distinct())
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = groups.join(rows.select("row", "given.doc_id"), "row").groupBy("group").agg(F.min_by("row", order).alias("row"))
    repeats = groups.select("row").join(first, "row", "left_anti")
    return rows.join(stored(repeats, "rows-to-drop"), "row", "left_anti").select("given.*")


@_stage
def remove_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and terms that disclose it, by placeholders."""
    return sanitise(docs).withColumn("n_chars", F.length("text").cast("long"))


@_stage
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source supplies its share of the words."""
    return mixed_documents(docs)


@_stage
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", remove_private_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    read: list = []
    for name, stage in STAGES:
        with collect_tables() as written:
            docs = stored(stage(spark, docs, sf_dir), name)
        remove_tables(spark, read)
        read = written
    return docs
