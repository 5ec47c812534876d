"""Mix sources to target weights by thresholds on a hash of the document id.

Every source gets a number of words to supply.  Its words are summed by hash
bucket, which gives the bucket where the budget runs out; only that bucket is
summed again by finer buckets, and so on.  A document is then taken by
comparing its hash with its source's threshold: nothing is sorted, the choice
is random but repeatable, and a larger budget always takes a superset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bagwatch.llm.tables import stored
from bagwatch.llm.text_columns import word_count

LEVEL_BITS = 12
LEVELS = 3


def mix_sources(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """How often each document enters a mix of ``share`` times all words.

    ``documents(doc_id, text, source)``; sources in code point order, null
    last, take the ``weights`` in turn.  No source supplies more than ``most``
    times its own words; what it cannot supply is shared among the others by
    weight.  Returns ``doc_id``, ``source``, ``size`` (words; null text: 0),
    ``source_size``, ``target`` (words wanted from the source), ``copies`` and
    ``taken`` (``copies * size``), a row for every row given.  Rows that repeat
    an id are chosen together.  There is one row per source in the planning
    steps, the rest stays spread out.
    """
    sizes = _sizes(documents)
    return (
        _with_copies(sizes, plan_mix(sizes, weights, share, most), most)
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", "taken")
    )


def mixed_documents(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """``documents``, each row as often as ``mix_sources`` takes it.

    Only the small plan is joined to the documents, so texts are not shuffled.
    """
    plan = plan_mix(_sizes(documents), weights, share, most)
    given = documents.select("source", _hash().alias("hash"), F.struct("*").alias("given"))
    taken = _with_copies(given, plan, most).where("copies > 0")
    return taken.select("given", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("given.*")


def plan_mix(sizes: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """Per source its sizes, how many copies all its documents get, and the hash below which they get one more."""
    return stored(_thresholds(sizes, source_targets(sizes, weights, share, most)), "mix-plan")


def _hash() -> Column:
    return F.xxhash64("doc_id", F.lit("mix"))


def _sizes(documents: DataFrame) -> DataFrame:
    return stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), _hash().alias("hash")), "sizes")


def _with_copies(rows: DataFrame, plan: DataFrame, most: int) -> DataFrame:
    """``rows(source, hash)`` with their source's plan and ``copies``."""
    place = F.shiftrightunsigned("hash", 64 - LEVEL_BITS * LEVELS)
    copies = F.least(F.col("whole") + (place < F.col("threshold")).cast("long"), F.lit(most))
    return rows.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", copies)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """``source``, ``source_size`` and ``target``.

    With a common level per unit of weight, each source supplies its weight
    times the level or its limit.  In order of limit per weight the limited
    sources come first, so running sums give the level.
    """
    turn = F.array(*(F.lit(float(w)) for w in weights))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(turn, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * float(most))
    )
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - before) / left
    return (
        ranked.withColumn("level", level)
        .withColumn("free", F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.col("level")))
        .withColumn("level", F.max("free").over(everything))
        .select(
            "source",
            "source_size",
            F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"),
        )
    )


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``whole`` (copies that every document gets) and ``threshold``, below which a hash gets one more."""
    plan = targets.withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    ).select(
        "*",
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"),
        F.lit(0).cast("long").alias("threshold"),
    )
    for level in range(1, LEVELS + 1):
        bucket = F.shiftrightunsigned("hash", 64 - LEVEL_BITS * level)
        within = F.lit(True) if level == 1 else F.shiftrightunsigned(F.col("hash"), 64 - LEVEL_BITS * (level - 1)) == F.col("threshold")
        plan = stored(plan, "mix-level") if level > 1 else plan
        sums = (
            sizes.alias("d")
            .join(plan.select("source", "threshold").alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & within)
            .groupBy(F.col("d.source").alias("of"), bucket.alias("bucket"))
            .agg(F.sum("size").alias("words"))
        )
        running = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        # At the last level the bucket that crosses the budget is taken if that comes nearer to it.
        over = F.col("until") > F.col("budget") if level < LEVELS else F.col("until") - F.col("words") / 2 > F.col("budget")
        cut = (
            sums.withColumn("until", running)
            .join(plan.select(F.col("source").alias("s"), "budget"), F.col("of").eqNullSafe(F.col("s")))
            .groupBy("of")
            .agg(F.min(F.when(over, F.col("bucket"))).alias("crossed"), F.max(F.when(~over, F.col("until"))).alias("used"))
            .withColumn("summed", F.lit(True))
        )
        first = F.shiftleft("threshold", LEVEL_BITS)
        plan = plan.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source",
            "source_size",
            "target",
            "whole",
            (F.col("budget") - F.coalesce("used", F.lit(0))).alias("budget"),
            F.coalesce("crossed", F.when(F.col("summed"), first + (1 << LEVEL_BITS)), first).alias("threshold"),
        )
    return plan
