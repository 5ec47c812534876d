"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the space again and again by a random direction at the median;
vectors near a split go to both sides, so close pairs rarely part, and those
that do meet in another tree.  Vectors are compared only within leaves.  Medians
come from a bounded sample; every vector is then sent down every tree.

A pair may meet in several leaves but counts in the first only, so counts are
right without ever listing pairs.  Equal vectors are one weighted vector, and
large leaves are compared in pairs of blocks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagwatch.llm.components import connected_components, spanning_links
from bagwatch.llm.tables import stored
from bagwatch.llm.vectors import matrix, usable_vectors

LEAF_VECTORS = 1000
BLOCK_VECTORS = 1024


class Forest:
    """Split directions and medians; one direction serves a whole level of a tree."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int, overlap: float):
        random = np.random.default_rng(7)
        self.directions = random.normal(size=(trees, depth, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.overlap, self.medians = overlap, []
        for levels in self.directions:
            medians, node = [], np.zeros(len(sample), np.int64)
            for level, direction in enumerate(levels):
                side = sample @ direction
                order = np.lexsort((side, node))
                bounds = np.searchsorted(node[order], np.arange((1 << level) + 1))
                middle = np.full(1 << level, np.median(side))
                some = np.flatnonzero(np.diff(bounds) >= 4)
                middle[some] = side[order[(bounds[some] + bounds[some + 1]) // 2]]
                medians.append(middle)
                node = 2 * node + (side > middle[node])
            self.medians.append(medians)

    def leaves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row number and leaf of every place where a row of ``x`` ends up."""
        rows, found = [], []
        for tree, (levels, medians) in enumerate(zip(self.directions, self.medians)):
            row, node = np.arange(len(x)), np.zeros(len(x), np.int64)
            for direction, middle in zip(levels, medians):
                off = (x @ direction)[row] - middle[node]
                low, high = off <= self.overlap, off > -self.overlap
                row, node = np.concatenate([row[low], row[high]]), np.concatenate([2 * node[low], 2 * node[high] + 1])
            rows.append(row)
            found.append(node + (tree << 48))
        return np.concatenate(rows), np.concatenate(found)


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, trees: int = 4, overlap: float = 0.015, sample: int = 20_000) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (whether that
    is the vector's own) for every row of ``vectors(vec_id, embedding, label)``
    with an id.  Vectors that are null, empty, zero or not finite, and those
    without a label, link with nothing; vectors of different length never link.
    Ids are expected once; rows that repeat one return once and count as one
    vector.  ``sample`` bounds the vectors that the medians are taken from.
    """
    ids = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id")).distinct()
    usable = usable_vectors(vectors).where("label is not null").where(F.exists("embedding", lambda x: x != 0)).dropDuplicates(["vec_id"])
    keyed = usable.select(
        "vec_id", "label", "size", "embedding", F.xxhash64("embedding").alias("key1"), F.xxhash64(F.lit(1), "embedding").alias("key2")
    )
    same = ["label", "size", "key1", "key2"]
    equal = keyed.groupBy(*same).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("weight"))
    copies = stored(keyed.select("vec_id", *same).join(equal, same).select("vec_id", "first_id", "weight"), "equal-vectors")
    heads = stored(
        keyed.select("vec_id", "label", "size", "embedding").join(copies.where("vec_id = first_id").select("vec_id", "weight"), "vec_id"), "vectors"
    )
    placed = stored(_place(heads, trees, overlap, sample), "leaves")
    blocks = placed.groupBy("label", "size", "leaf").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    dealt = (
        placed.join(blocks, ["label", "size", "leaf"])
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("one", F.least("block", "other"))
        .withColumn("two", F.greatest("block", "other"))
        .drop("other", "blocks")
    )
    links = stored(
        dealt.groupBy("label", "size", "leaf", "one", "two").applyInArrow(_compare(least), "vec_id long, n_links long, root long"), "vector-links"
    )
    counts = links.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("n_links").alias("n_links"))
    components = connected_components(
        links.select("vec_id", "root").union(copies.select("vec_id", "first_id")).toDF("a", "b")
    )
    linked = copies.join(counts, "first_id", "left").select("vec_id", (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    return (
        ids.join(linked, "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _place(heads: DataFrame, trees: int, overlap: float, sample: int) -> DataFrame:
    """Every vector once per leaf it falls into, with all its leaves."""
    forests = {}
    for size, count in heads.groupBy("size").count().collect():
        some = heads.where(F.col("size") == size).select("embedding").orderBy(F.xxhash64("vec_id")).limit(sample).toArrow()
        forests[size] = Forest(_unit(matrix(some["embedding"])), max(0, math.ceil(math.log2(count / LEAF_VECTORS))), trees, overlap)
    forests = heads.sparkSession.sparkContext.broadcast(forests)
    names = ["vec_id", "label", "weight", "size"]

    def run(batches):
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x = _unit(matrix(part.column("embedding")))
                rows, leaves = forests.value[int(size)].leaves(x)
                order = np.lexsort((leaves, rows))
                rows, leaves = rows[order], leaves[order]
                bounds = np.searchsorted(rows, np.arange(len(x) + 1))
                every = pa.array([leaves[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
                at = pa.array(rows)
                packed = pa.array([v.tobytes() for v in x], pa.binary())
                columns = [part.column(n).take(at) for n in names] + [pa.array(leaves), every.take(at), packed.take(at)]
                yield pa.RecordBatch.from_arrays(columns, [*names, "leaf", "leaves", "vector"])

    kinds = dict(heads.dtypes)
    schema = ", ".join(f"{n} {kinds[n]}" for n in names) + ", leaf long, leaves binary, vector binary"
    return heads.select(*names, "embedding").mapInArrow(run, schema)


def _compare(least: float):
    def run(table: pa.Table) -> pa.Table:
        ids, weight, block = (table[n].to_numpy() for n in ("vec_id", "weight", "block"))
        x = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(len(ids), -1)
        similar = x @ x.T >= least
        np.fill_diagonal(similar, False)
        if table["one"][0].as_py() != table["two"][0].as_py():
            similar &= block[:, None] != block[None, :]
        a, b = spanning_links(ids, similar)
        if len(a):
            linked = np.flatnonzero(similar.any(1))
            packed = table["leaves"].to_pylist()
            places = [np.frombuffer(packed[i], np.int64) for i in linked]
            earlier = [p[p < table["leaf"][0].as_py()] for p in places]
            _, column = np.unique(np.concatenate(earlier), return_inverse=True)
            member = np.zeros((len(linked), column.max(initial=-1) + 1), np.float32)
            member[np.repeat(np.arange(len(linked)), [len(e) for e in earlier]), column] = 1
            new = similar[np.ix_(linked, linked)] & (member @ member.T == 0)
            counts = dict(zip(ids[linked].tolist(), (new @ weight[linked]).tolist()))
        return pa.table({"vec_id": a, "n_links": pa.array([counts[i] for i in a.tolist()], pa.int64()), "root": b})

    return run
