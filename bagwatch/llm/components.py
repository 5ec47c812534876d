"""Connected components of a graph given as pairs of ids.

Two steps alternate until the pairs stop changing: every node's larger
neighbours are tied to its smallest neighbour, then every node's smaller
neighbours are.  Only minima are aggregated and joined back, so a node with a
large share of all links is never gathered in one place, and chains shorten by
a constant factor each time.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagwatch.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component_id)`` for every node of ``links(a, b)`` that is not its component's smallest.

    Pairs with a null end and pairs of a node with itself link nothing.
    """
    pairs = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    before = None
    while True:
        ends = pairs.select("high", "low").union(pairs.select("low", "high")).toDF("node", "other")
        smallest = ends.groupBy("node").agg(F.min("other").alias("low"))
        outward = (
            ends.where("other > node")
            .join(smallest, "node")
            .select(F.col("other").alias("high"), F.least("node", "low").alias("low"))
            .distinct()
        )
        roots = outward.groupBy("high").agg(F.min("low").alias("root"))
        inward = outward.join(roots, "high")
        pairs = stored(
            inward.select("high", F.col("root").alias("low"))
            .union(inward.where("low <> root").select("low", "root"))
            .distinct(),
            "links",
        )
        state = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if state == before:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component_id"))
        before = state


def spanning_links(ids: np.ndarray, similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what a symmetric matrix connects: each linked id with one id of its component."""
    left, ends = similar.any(1), ([], [])
    while left.any():
        root = int(np.flatnonzero(left)[0])
        reached = edge = np.arange(len(ids)) == root
        while edge.any():
            edge = similar[edge].any(0) & ~reached
            reached = reached | edge
        ends[0].append(ids[reached])
        ends[1].append(np.full(reached.sum(), ids[root]))
        left &= ~reached
    a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in ends)
    return a, b
