"""Exact top-k search by inner product with the threshold algorithm.

Each dimension has a list of the candidates in order of their value there.  A
query reads the lists of its non-zero dimensions from the end that suits the
sign, deeper and deeper, and scores every candidate that it meets.  What it has
not met can score no more than the values at the current depth combined; once
that is below the k-th best score, the result is final.

Queries and candidates are dealt into blocks, and each pair of blocks is
searched on its own; the best of each block are then ranked per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bagwatch.llm.tables import stored
from bagwatch.llm.vectors import matrix, usable_vectors, whole_components

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 8192


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` best candidates of every query: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Components count as ``floor(scale * x)``.  Candidates are all rows but those
    with the query's own id; ties go to the smaller id.  Vectors that are null,
    empty or not finite take no part, and only vectors of equal length meet.
    Scores are exact below 2 ** 53 and at most 9e18 either way.
    """
    whole = whole_components(F.col("embedding"), scale)
    usable = stored(
        usable_vectors(vectors.withColumn("asks", F.coalesce(is_query, F.lit(False)))).select("vec_id", "size", "asks", whole.alias("embedding")),
        "search-vectors",
    )
    sides = usable.agg(F.count_if("asks"), F.count("*")).first()
    query_blocks, candidate_blocks = max(1, -(-sides[0] // QUERY_BLOCK)), max(1, -(-sides[1] // CANDIDATE_BLOCK))
    deal = lambda blocks, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    queries = usable.where("asks").withColumn("q", deal(query_blocks, 1)).withColumn("c", every(candidate_blocks))
    candidates = usable.withColumn("asks", F.lit(False)).withColumn("q", every(query_blocks)).withColumn("c", deal(candidate_blocks, 2))

    def run(table: pa.Table) -> pa.Table:
        asks = table["asks"]
        ask, held = table.filter(asks), table.filter(pa.compute.invert(asks))
        return search_block(ask["vec_id"].to_numpy(), matrix(ask["embedding"]), held["vec_id"].to_numpy(), matrix(held["embedding"]), k)

    best = queries.union(candidates).groupBy("size", "q", "c").applyInArrow(run, "query_id long, vec_id long, score long")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, values: np.ndarray, k: int) -> pa.Table:
    """Best ``k`` of ``values`` (whole numbers) for each of ``queries``, by the threshold algorithm."""
    out = ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)])
    n = len(ids)
    if n and len(queries):
        # Single precision is exact while no sum can reach 2 ** 24.
        small = np.abs(values).max() * np.abs(queries).max() * values.shape[1] < 1 << 24
        values, queries = (x.astype(np.float32 if small else np.float64) for x in (values, queries))
        rising = np.argsort(values, axis=0).T.astype(np.int32)
        lists = np.concatenate([rising[:, ::-1], rising])  # best first for a positive, then for a negative weight
        lists = np.ascontiguousarray(lists)
        columns = np.tile(np.arange(values.shape[1]), 2)
    for query_id, query in zip(query_ids, queries if n else ()):
        used = np.concatenate([np.flatnonzero(query > 0), len(query) + np.flatnonzero(query < 0)])
        weights = query[columns[used]]
        met, scores = ids == query_id, np.full(n, -np.inf)
        depth, count, left, best = 0, 0, n - int(met.sum()), np.zeros(0)
        while count < left:
            deeper = min(n, max(2 * k, n // 64) if not depth else 3 * depth)
            seen = np.zeros(n, bool)
            if len(used):
                seen[lists[used, depth:deeper]] = True
            else:
                seen[:], deeper = True, n
            depth = deeper
            fresh = np.flatnonzero(seen & ~met)
            met[fresh] = True
            scores[fresh] = values[fresh] @ query
            count += len(fresh)
            best = np.concatenate([best, scores[fresh]])
            best = np.partition(best, len(best) - k)[-k:] if len(best) > k else best
            bound = float(weights @ values[lists[used, depth - 1], columns[used]])
            if count >= k and best.min() > bound:
                break
        least = best.min() if len(best) else np.inf
        top = np.flatnonzero((scores >= least) & (scores > -np.inf))
        top = top[np.lexsort((ids[top], -scores[top]))][:k]
        for column, part in zip(out, (np.full(len(top), query_id), ids[top], np.clip(scores[top], -9e18, 9e18).astype(np.int64))):
            column.append(part)
    return pa.table({name: np.concatenate(c) for name, c in zip(("query_id", "vec_id", "score"), out)})
