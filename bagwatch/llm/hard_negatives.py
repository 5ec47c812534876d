"""Hard negatives: rows of another label that score just below an anchor's positives.

Every positive of an anchor allows the negatives in a window of scores that ends
at a share of its own score.  Windows of one anchor overlap, so they are not
searched one by one: their upper limits cut the scores into disjoint slots, and a
row is looked at once, in its slot.  Each task keeps the best few rows per slot,
which are combined before and after the shuffle.  The best rows of a window are
then the first ones of its slot and all lower slots together.

Anchors and rows are dealt into blocks of bounded size.  Each pair of blocks is
scored on its own, as a product of two matrices.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bagwatch.llm.tables import stored
from bagwatch.llm.vectors import matrix, usable_vectors, whole_components

ANCHOR_BLOCK = 16384
ROW_BLOCK = 8192
SCORES = 1 << 21  # scores held at a time
EXACT = 1 << 53  # doubles hold whole numbers below this exactly
LARGEST = 9 * 10**18  # scores beyond it count as it


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """The best ``negatives`` rows of another label for each anchor and each of its best ``positives``.

    ``vectors(vec_id, label, embedding)``; components count as ``floor(scale *
    x)`` and a score is the inner product of two rows (at most 9e18 either way).  Higher scores come first, ties by smaller id.
    Positives are other rows of the anchor's label; a negative must score from
    ``low`` to ``high`` percent of its positive.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  Rows without an id or a label, and those whose vector
    is null, empty or not finite, take no part, and only vectors of equal length
    meet.  Of rows that repeat an anchor's id one is the anchor; they are never its
    positives or negatives.  Other repeats count as rows of their own.
    """
    whole = whole_components(F.col("embedding"), scale)
    rows = vectors.where("label is not null").withColumn("asks", F.coalesce(is_anchor, F.lit(False)))
    rows = stored(usable_vectors(rows).select("vec_id", "label", "size", "asks", whole.alias("embedding")), "labelled-vectors")
    one = F.min(F.struct("label", "size", "embedding")).alias("row")
    anchors = stored(rows.where("asks").groupBy("vec_id").agg(one).select("vec_id", "row.*"), "anchors")
    best = _search(anchors, rows, lambda a, r: _same_label(a, r, positives))
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    best = best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    found = F.sort_array(F.collect_list(F.struct("place", F.col("vec_id").alias("positive_id"), "score")))
    limits = stored(best.groupBy("anchor_id").agg(found.alias("positives")), "positives")
    falling = F.transform("positives", lambda p: percent_of(p["score"], high)).alias("limits")
    limited = anchors.join(limits.select(F.col("anchor_id").alias("vec_id"), falling), "vec_id")
    slots = _search(limited, rows, lambda a, r: _slots(a, r, negatives))
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    kept = slots.withColumn("place", F.row_number().over(order)).where(F.col("place") <= negatives)
    # Slots and places rise as scores fall, so this order is the order of the negatives.
    listed = F.sort_array(F.collect_list(F.struct("slot", "place", F.col("vec_id").alias("negative_id"), "score")))
    merged = kept.groupBy("anchor_id").agg(listed.alias("negatives")).join(limits, "anchor_id")
    window = lambda p: F.slice(F.filter("negatives", lambda n: n["slot"] >= p["place"] - 1), 1, negatives)
    pairs = merged.select("anchor_id", F.explode(F.transform("positives", lambda p: F.struct(p.alias("positive"), window(p).alias("found")))).alias("pair"))
    chosen = pairs.select("anchor_id", "pair.positive", F.posexplode("pair.found").alias("nth", "negative"))
    return chosen.where(F.col("negative.score") >= -percent_of(-F.col("positive.score"), low)).select(
        "anchor_id",
        "positive.positive_id",
        (F.col("nth") + 1).alias("rank"),
        "negative.negative_id",
        F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"),
    )


def percent_of(score: Column, percent: int) -> Column:
    """``floor(percent * score / 100)`` in whole numbers, which no score can overflow."""
    rest = F.pmod(score, F.lit(100))
    return F.call_function("div", score - rest, F.lit(100)) * percent + F.floor(rest * percent / 100)


def _search(anchors: DataFrame, rows: DataFrame, score: Callable) -> DataFrame:
    """What ``score`` finds for each pair of a block of anchors and a block of rows."""
    anchor_blocks, row_blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK)), max(1, -(-rows.count() // ROW_BLOCK))
    deal = lambda blocks, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    asked = anchors.withColumn("a", deal(anchor_blocks, 1)).withColumn("r", every(row_blocks))
    held = rows.withColumn("a", every(anchor_blocks)).withColumn("r", deal(row_blocks, 2))
    keys = ["size", "a", "r"]
    return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(score, "anchor_id long, slot int, vec_id long, score long")


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of all rows of two matrices of whole numbers, exact, as 64-bit numbers."""
    if not len(a) or not len(b) or np.abs(a).max() * np.abs(b).max() * a.shape[1] < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = lambda m: np.array([[int(x) for x in row] for row in np.clip(m, -1e300, 1e300).tolist()], dtype=object)
    return np.clip(whole(a) @ whole(b).T, -LARGEST, LARGEST).astype(np.int64)


def top_places(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row, ties by smaller column."""
    held = np.where(allowed, scores, -LARGEST - 1)
    least = np.partition(held, -k, axis=1)[:, -k, None] if k < held.shape[1] else np.full((len(held), 1), -LARGEST - 1)
    rows, columns = np.nonzero(allowed & (scores >= least))
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    nth = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[nth < k], columns[nth < k]


def _blocks(anchors: pa.Table, rows: pa.Table, same: bool):
    """Anchors of one label with the rows of the same or of all other labels, a bounded number of scores at a time."""
    rows = rows.sort_by("vec_id")
    ids, labels, values = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["embedding"])
    anchor_labels, anchor_values = anchors["label"].to_numpy(), matrix(anchors["embedding"])
    for label in np.unique(anchor_labels):
        at = np.flatnonzero((labels == label) == same)
        asked = np.flatnonzero(anchor_labels == label)
        step = max(1, SCORES // max(1, len(at)))
        for part in (asked[i : i + step] for i in range(0, len(asked), step) if len(at)):
            yield part, ids[at], inner_products(anchor_values[part], values[at])


def _result(found: list[tuple]) -> pa.Table:
    columns = [np.concatenate([np.zeros(0, np.int64), *part]) for part in (zip(*found) if found else [()] * 4)]
    names, kinds = ["anchor_id", "slot", "vec_id", "score"], [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    return pa.table([pa.array(c.astype(np.int64)).cast(kind) for c, kind in zip(columns, kinds)], names)


def _same_label(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    names, found = anchors["vec_id"].to_numpy(), []
    for part, ids, scores in _blocks(anchors, rows, same=True):
        i, j = top_places(scores, names[part, None] != ids, k)
        found.append((names[part[i]], np.zeros(len(i), np.int64), ids[j], scores[i, j]))
    return _result(found)


def _slots(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The best ``k`` rows of another label in each slot between the anchor's falling ``limits``."""
    names, found = anchors["vec_id"].to_numpy(), []
    limits = anchors["limits"].to_pylist()
    most = max(map(len, limits), default=0)
    lowest = -LARGEST - 1
    limits = np.array([[*falling, *[lowest] * (most + 1 - len(falling))] for falling in limits], np.int64).reshape(len(limits), most + 1)
    for part, ids, scores in _blocks(anchors, rows, same=False):
        other = names[part, None] != ids
        for slot in range(most):
            upper, lower = limits[part, slot, None], limits[part, slot + 1, None]
            i, j = top_places(scores, other & (scores <= upper) & (scores > lower), k)
            found.append((names[part[i]], np.full(len(i), slot), ids[j], scores[i, j]))
    return _result(found)
