"""Near-duplicate texts by the Jaccard similarity of their word shingles.

The global order of all shingles (by 64-bit hash) is cut into fragments, and
every document is cut with it.  Each fragment is counted on its own:

1. Within a fragment, every shingle learns in how many documents it occurs and
   every document how many of its shingles others hold too.  Summed per
   document over the fragments, this rules out every document in which too few
   shingles are shared for any link; the rest have their shingles put in order
   from rare to frequent.
2. Two similar sets must meet within a short prefix of that order.  The
   documents that meet on a shingle are paired with one hub among them, not
   with one another, overlaps are counted per pair and fragment, and the counts
   are summed per pair.
3. Only where a document misses its hub are the hub's other documents compared
   too, in blocks of bounded size, again fragment by fragment.  Links come out
   as a spanning forest, so a group of n copies gives n rows and not n * n.

No similarity above the threshold is missed: the rules drop only pairs that
cannot reach it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagwatch.llm.components import connected_components, spanning_links
from bagwatch.llm.tables import stored
from bagwatch.llm.words import distinct, mix, shingle_hashes, slices

BATCH_SHINGLES = 2_000_000
BLOCK_DOCUMENTS = 1024
PARTS = 8  # coarse fragments in which pairs are counted
LOW = np.uint64((1 << 32) - 1)


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose shingle sets are similar.

    Returns ``doc_id``, ``n_shingles`` (size of the set of distinct shingles of
    ``words`` words) and ``component_id`` (smallest id reachable by links, the
    document's own included) for every id of ``documents(doc_id, text)``.  Two
    documents link when ``100 * |intersection| >= percent * |union|``.

    Words are as in ``bagwatch.llm.words``.  A text with fewer words is one
    shingle; an empty, blank or null text has none and links with nothing.
    Rows without an id are left out, rows that repeat an id count as one
    document with the shingles of all of them, and other columns are ignored.
    """
    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    cuts = max(8, math.isqrt(rows.count()) // 2)
    fragments = rows.mapInArrow(_cut(words, cuts), "fragment int, docs binary, counts binary, low binary, high binary")
    shared = fragments.groupBy("fragment").applyInArrow(
        _count_fragment(cuts), "bucket int, fragment int, docs binary, counts binary, shared binary, low binary, high binary, held binary"
    )
    sets = stored(
        shared.groupBy("bucket").applyInArrow(
            _sum_documents(cuts, percent),
            "doc_id long, n_shingles long, lone long, whole boolean, key1 long, key2 long, prefix array<long>, shingles binary",
        ),
        "shingle-sets",
    )
    alike = sets.where("shingles is not null").select("doc_id", "whole", "key1", "key2")
    equal = ["whole", "key1", "key2"]
    first = alike.groupBy(*equal).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Only with the groups stored can Spark split the join where one group holds many of the documents.
    first = stored(first, "first-of-equals")
    copies = alike.join(first, equal, "left").select("doc_id", F.coalesce("first_id", "doc_id").alias("first_id"))
    copies = stored(copies, "equal-sets")
    heads = copies.where("doc_id = first_id").select("doc_id")
    pairs = stored(_hub_pairs(sets.join(heads, "doc_id", "left_semi")), "hub-pairs")
    checked = stored(_check_pairs(pairs, sets, percent), "checked-pairs")
    links = (
        copies.where("doc_id <> first_id")
        .union(checked.where("linked").select("doc_id", "hub"))
        .union(_compare_missed(checked, sets, percent))
        .toDF("a", "b")
    )
    components = connected_components(links)
    return (
        sets.select("doc_id", "n_shingles")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def _hub_pairs(sets: DataFrame) -> DataFrame:
    """``(doc_id, hub)``: documents that meet on a prefix shingle, each with one hub of them."""
    met = sets.select("doc_id", "lone", F.explode("prefix").alias("shingle"))
    hubs = (
        met.groupBy("shingle")
        .agg(F.count("*").alias("n"), F.min(F.struct("lone", "doc_id")).alias("hub"))
        .where("n > 1")
        .select("shingle", F.col("hub.doc_id").alias("hub"))
    )
    return met.join(hubs, "shingle").where("doc_id <> hub").select("doc_id", "hub").distinct()


def _check_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` with ``linked``: overlaps are counted per part of the shingle order, then summed."""
    wanted = pairs.select("doc_id").union(pairs.select("hub")).distinct()
    parts = (
        sets.join(wanted, "doc_id", "left_semi")
        .select("doc_id", "shingles")
        .mapInArrow(_split_parts, "doc_id long, part int, shingles binary")
    )
    sizes = sets.select("doc_id", "n_shingles")
    met = (
        pairs.join(parts, "doc_id")
        .join(parts.select(F.col("doc_id").alias("hub"), "part", F.col("shingles").alias("others")), ["hub", "part"])
        .select("doc_id", "hub", "shingles", "others")
        .mapInArrow(_overlaps, "doc_id long, hub long, overlap long")
    )
    total = met.groupBy("doc_id", "hub").agg(F.sum("overlap").alias("overlap"))
    joined = (
        pairs.join(total, ["doc_id", "hub"], "left")
        .join(sizes, "doc_id")
        .join(sizes.toDF("hub", "hub_size"), "hub")
        .withColumn("overlap", F.coalesce("overlap", F.lit(0)))
    )
    return joined.select(
        "doc_id",
        "hub",
        (100 * F.col("overlap") >= percent * (F.col("n_shingles") + F.col("hub_size") - F.col("overlap"))).alias("linked"),
    )


def _compare_missed(checked: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among the documents of a hub, for hubs that some document missed.

    The documents of a hub are dealt into blocks; each pair of blocks is one
    group, so no group holds more than about two blocks.
    """
    hubs = (
        checked.groupBy("hub")
        .agg(F.count("*").alias("n"), F.count_if(~F.col("linked")).alias("missed"))
        .where("missed > 0 and n > 1")
        .select("hub", F.ceil(F.col("n") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    )
    dealt = (
        checked.join(hubs, "hub")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "hub", "linked", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    )
    return (
        dealt.join(sets.select("doc_id", "n_shingles", "shingles"), "doc_id")
        .groupBy("hub", "one", "two")
        .applyInArrow(_compare_block(percent), "a long, b long")
    )


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _cut(words: int, cuts: int):
    """Each batch's shingles by fragment: ids and counts of the documents, then 40 more bits of every hash."""

    def emit(docs, counts, hashes):
        ids, sizes, h = np.concatenate(docs), np.concatenate(counts), np.concatenate(hashes)
        rows = np.repeat(np.arange(len(ids)), sizes)
        fragment = ((h >> np.uint64(40)) % np.uint64(cuts)).astype(np.uint16 if cuts < 1 << 16 else np.uint32)
        order = np.argsort(fragment, kind="stable")
        fragment, h, rows = fragment[order], h[order], rows[order]
        bounds = np.searchsorted(fragment, np.arange(cuts + 1))
        empty = np.flatnonzero(sizes == 0)
        home = ids[empty] % cuts
        out = []
        for f in range(cuts):
            part, r = h[bounds[f] : bounds[f + 1]], rows[bounds[f] : bounds[f + 1]]
            new = np.flatnonzero(np.diff(r, prepend=-1))
            none = ids[empty[home == f]] if len(empty) else ids[:0]
            if not len(part) and not len(none):
                continue
            n = np.concatenate([np.diff(np.append(new, len(r))), np.zeros(len(none), int)]).astype(np.uint32)
            out.append(
                (f, _steps(np.concatenate([ids[r[new]], none])), n.tobytes(), (part & LOW).astype(np.uint32).tobytes(),
                 (part >> np.uint64(32)).astype(np.uint8).tobytes())
            )
        names = ["fragment", "docs", "counts", "low", "high"]
        kinds = [pa.int32()] + [pa.binary()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    def run(batches):
        docs, counts, hashes, held = [], [], [], 0
        for batch in (part for batch in batches for part in slices(batch)):
            h, rows = shingle_hashes(batch.column(1), words)
            h = h[np.argsort(rows, kind="stable")]
            docs.append(batch.column(0).to_numpy(zero_copy_only=False))
            counts.append(np.bincount(rows, minlength=batch.num_rows))
            hashes.append(h)
            held += len(h) + batch.num_rows
            if held >= BATCH_SHINGLES:
                yield emit(docs, counts, hashes)
                docs, counts, hashes, held = [], [], [], 0
        if docs:
            yield emit(docs, counts, hashes)

    return run


def _steps(ids: np.ndarray) -> bytes:
    """Ids as differences, which are small and compress well."""
    return np.diff(ids, prepend=0).tobytes()


def _ids(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.cumsum(np.frombuffer(steps, np.int64)) for steps in column.to_pylist()])


def _hashes(table: pa.Table) -> np.ndarray:
    return _joined(table["low"], np.uint32) | (_joined(table["high"], np.uint8).astype(np.uint64) << np.uint64(32))


def _count_fragment(cuts: int):
    """How many documents hold each shingle of a fragment; the shingles that several hold, by bucket of documents."""

    def run(table: pa.Table) -> pa.Table:
        ids, at = np.unique(_ids(table["docs"]), return_inverse=True)
        owner = np.repeat(at, _joined(table["counts"], np.uint32))
        h = _hashes(table)
        if len(ids) < 1 << 24:
            both = distinct((h << np.uint64(24)) | owner.astype(np.uint64))
            h, owner = both >> np.uint64(24), (both & np.uint64((1 << 24) - 1)).astype(np.int64)
        else:
            order = np.lexsort((owner, h))
            h, owner = h[order], owner[order]
            new = np.ones(len(h), bool)
            new[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
            h, owner = h[new], owner[new]
        begins = np.flatnonzero(np.diff(h, prepend=~h[:1]))
        runs = np.diff(np.append(begins, len(h)))
        held = np.repeat(runs, runs)
        counts = np.bincount(owner, minlength=len(ids))
        h, owner, held = h[held > 1], owner[held > 1], held[held > 1]
        shared = np.bincount(owner, minlength=len(ids))
        bucket = (mix(ids.astype(np.uint64)) % np.uint64(cuts)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        by = np.argsort(place[owner], kind="stable")
        h, held = h[by], held[by]
        ids, counts, shared, bucket = ids[order], counts[order], shared[order], bucket[order]
        ends = np.concatenate([[0], np.cumsum(shared)])
        bounds = np.searchsorted(bucket, np.arange(cuts + 1))
        fragment, out = table["fragment"][0].as_py(), []
        for b in range(cuts):
            i, j = bounds[b], bounds[b + 1]
            if i < j:
                s = slice(ends[i], ends[j])
                out.append(
                    (b, fragment, _steps(ids[i:j]), counts[i:j].astype(np.uint32).tobytes(), shared[i:j].astype(np.uint32).tobytes(),
                     (h[s] & LOW).astype(np.uint32).tobytes(), (h[s] >> np.uint64(32)).astype(np.uint8).tobytes(),
                     held[s].astype(np.uint32).tobytes())
                )
        names = ["bucket", "fragment", "docs", "counts", "shared", "low", "high", "held"]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), [pa.int32()] * 2 + [pa.binary()] * 6)], names)

    return run


def _sum_documents(cuts: int, percent: int):
    """Sum the fragments per document; keep shingles, rare ones first, only where a link is possible."""

    def run(table: pa.Table) -> pa.Table:
        ids, at = np.unique(_ids(table["docs"]), return_inverse=True)
        size = np.bincount(at, _joined(table["counts"], np.uint32), len(ids)).astype(np.int64)
        several = _joined(table["shared"], np.uint32)
        shared = np.bincount(at, several, len(ids)).astype(np.int64)
        least = -(-percent * size // 100)
        alive = (size > 0) & (shared >= least)
        lengths = [len(x) // 4 for x in table["low"].to_pylist()]
        owner = np.repeat(at, several)
        keep = alive[owner]
        owner, held = owner[keep], _joined(table["held"], np.uint32)[keep]
        fragment = np.repeat(table["fragment"].to_numpy().astype(np.uint64), lengths)[keep]
        h = _hashes(table)[keep] | (fragment << np.uint64(40))
        order = np.lexsort((h, held, owner))
        h, owner = h[order], owner[order]
        ends = np.searchsorted(owner, np.arange(len(ids) + 1))
        whole = alive & (size == shared)
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(h ^ np.uint64(seed)))]) for seed in (1, 2)]
        key1, key2 = ((s[ends[1:]] - s[ends[:-1]]).view(np.int64) for s in sums)
        prefixes = [
            h[a : a + p].view(np.int64) if ok else None
            for a, p, ok in zip(ends[:-1], np.maximum(shared - least + 1, 0), alive)
        ]
        return pa.table(
            {
                "doc_id": ids,
                "n_shingles": size,
                "lone": size - shared,
                "whole": whole,
                "key1": np.where(whole, key1, ids),
                "key2": np.where(whole, key2, 0),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "shingles": pa.array([h[a:b].tobytes() if ok else None for a, b, ok in zip(ends[:-1], ends[1:], alive)], pa.binary()),
            }
        )

    return run


def _part(h: np.ndarray) -> np.ndarray:
    return (h % np.uint64(PARTS)).astype(np.int64)


def _split_parts(batches):
    for batch in batches:
        docs, parts, shingles = [], [], []
        for doc, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            h = np.sort(np.frombuffer(packed, np.uint64))
            part = _part(h)
            for p in range(PARTS):
                if len(own := h[part == p]):
                    docs.append(doc)
                    parts.append(p)
                    shingles.append(own.tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs, pa.int64()), pa.array(parts, pa.int32()), pa.array(shingles, pa.binary())], ["doc_id", "part", "shingles"]
        )


def _overlaps(batches):
    for batch in batches:
        counts = [
            len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "hub", "overlap"])


def _compare_block(percent: int):
    """Spanning links of one pair of blocks; pairs of which both ends are linked to the hub are left out."""

    def run(table: pa.Table) -> pa.Table:
        ids, size = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy()
        linked = table["linked"].to_numpy()
        packed = table["shingles"].to_pylist()
        h = np.frombuffer(b"".join(packed), np.uint64)
        owner = np.repeat(np.arange(len(ids)), [len(x) // 8 for x in packed])
        _, column, held = np.unique(h, return_inverse=True, return_counts=True)
        several = np.cumsum(held > 1) - 1
        keep = held[column] > 1
        column, owner = several[column[keep]], owner[keep]
        overlap = np.zeros((len(ids), len(ids)), np.float32)
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        for start in range(0, int(several[-1]) + 1 if len(several) else 0, 2048):
            s = slice(*np.searchsorted(column, [start, start + 2048]))
            part = np.zeros((len(ids), 2048), np.float32)
            part[owner[s], column[s] - start] = 1
            overlap += part @ part.T
        similar = 100 * overlap.astype(np.int64) >= percent * (size[:, None] + size[None, :] - overlap.astype(np.int64))
        similar &= ~(linked[:, None] & linked[None, :])
        np.fill_diagonal(similar, False)
        a, b = spanning_links(ids, similar)
        return pa.table({"a": a, "b": b})

    return run
