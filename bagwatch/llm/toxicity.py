"""A toxicity classifier learnt from confirmed toxic texts and unlabelled ones.

Nobody confirms that a text is harmless, so the classifier never sees negative
examples.  It minimises the non-negative positive-unlabelled risk: the loss of
unlabelled texts taken as negatives, less the share that toxic texts cause
there (their share of the corpus, the class prior, is known), which is held at
zero or above so that a flexible model cannot drive it below.

Features are runs of five bytes of the lower-cased text, so inflected and
compounded words share features in any language.  The most telling ones are
picked from a bounded sample, a linear model is fitted on them with NumPy, and
whole texts are scored batch by batch on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from bagwatch.llm.tables import stored
from bagwatch.llm.words import distinct

RUN = 5
BITS = 22
SPAN = 1 << 18  # bytes looked up at a time
MIN_SURPRISE = 12  # nats by which toxic texts hold a run more often than chance has it; a million runs are tried
MIN_LIFT = 0.4
MAX_ALIKE = 25  # more runs than this in exactly the same texts are a passage and not a word; one of them stands for it

_fold = np.arange(256, dtype=np.uint64)
_fold[65:91] += 32
_fold[[9, 10, 11, 12, 13]] = 32


@dataclass
class ToxicityModel:
    lookup: np.ndarray  # slot of a run's hash -> number of its feature, 0 for none
    weights: np.ndarray  # of the features, from 1
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; a null text counts as empty."""
        rows, slots = _features(texts, self.lookup)
        total = np.bincount(rows, self.weights[slots], len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _features(texts: pa.Array, lookup: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(row, slot)`` pairs of all texts, through ``lookup`` where one is given."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    found = [np.zeros(0, np.int64)]
    width = np.int64(1 << BITS)
    for start in range(int(offsets[0]), int(offsets[-1]), SPAN):
        part = _fold[raw[start : min(start + SPAN + RUN - 1, int(offsets[-1]))]]
        n = len(part) - RUN + 1
        if n <= 0:
            break
        run = part[:n].copy()
        for k in range(1, RUN):
            run |= part[k : n + k] << np.uint64(8 * k)
        slot = ((run * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int64)
        if lookup is not None:
            slot = lookup[slot]
        at = np.flatnonzero(slot) if lookup is not None else np.arange(n)
        row = np.searchsorted(offsets, at + start, side="right") - 1
        inside = at + start + RUN <= offsets[row + 1]
        found.append(distinct(row[inside] * width + slot[at[inside]]))
    both = distinct(np.concatenate(found))
    return both // width, both % width


def _parts(texts: pa.Array, lookup: np.ndarray | None, step: int = 100) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``_features`` of many texts, a few at a time, so that memory does not grow with their number."""
    for start in range(0, len(texts), step):
        rows, slots = _features(texts.slice(start, step), lookup)
        yield rows + start, slots


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of a task hold each run, and the sum of the toxic ones' tags."""
    toxic, others, holders = (np.zeros(1 << BITS, np.int64) for _ in range(3))
    for batch in batches:
        side, tag = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("side", "tag"))
        for rows, slots in _parts(batch.column("text"), None):
            bad = side[rows] == 1
            np.add.at(toxic, slots[bad], 1)
            np.add.at(holders, slots[bad], tag[rows[bad]])
            np.add.at(others, slots[~bad], 1)
    held = np.flatnonzero(toxic + others)
    for at in range(0, len(held), 1 << 18):
        part = held[at : at + (1 << 18)]
        yield pa.RecordBatch.from_pydict({"slot": part, "toxic": toxic[part], "others": others[part], "holders": holders[part]})


def telling_runs(sample: DataFrame, n_toxic: int, n_others: int, prior: float, most: int) -> list[int]:
    """Slots of the ``most`` runs that toxic texts hold much more often than others, the most telling first."""
    counts = sample.mapInArrow(_count_runs, "slot long, toxic long, others long, holders long")
    counts = counts.groupBy("slot").agg(*(F.sum(c).alias(c) for c in ("toxic", "others", "holders"))).where("toxic > 0")
    expected = (F.col("others") + 1) / (n_others + 1) * n_toxic
    surprise = F.col("toxic") * F.log(F.col("toxic") / expected) - (F.col("toxic") - expected)
    # A run that only toxic texts hold is 1 / prior times as common among them; weak hints are left out.
    able = counts.where((F.col("toxic") * prior >= MIN_LIFT * expected) & (surprise > MIN_SURPRISE)).withColumn("surprise", surprise)
    same = Window.partitionBy("holders")  # equal for runs that exactly the same toxic texts hold
    first = F.row_number().over(same.orderBy(F.desc("surprise"), "slot")) == 1
    kept = able.withColumn("kept", first | (F.count("*").over(same) <= MAX_ALIKE)).where("kept")
    return [r.slot for r in kept.orderBy(F.desc("surprise"), "slot").limit(most).select("slot").collect()]


def _fit(toxic: np.ndarray, anything: np.ndarray, prior: float, steps: int = 300) -> np.ndarray:
    """Weights of the features of confirmed toxic texts and of unlabelled ones, of which the share ``prior`` is toxic."""
    w = np.zeros(toxic.shape[1], np.float32)
    w[0] = -2
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z_toxic, z_any = (np.clip(d @ w, -30, 30) for d in (toxic, anything))
        at_toxic, at_any = 1 / (1 + np.exp(-z_toxic)), 1 / (1 + np.exp(-z_any))
        as_positive = -prior * ((1 - at_toxic) @ toxic) / len(toxic)
        as_negative = at_any @ anything / len(anything) - prior * (at_toxic @ toxic) / len(toxic)
        left = np.logaddexp(0, z_any).mean() - prior * np.logaddexp(0, z_toxic).mean()
        slope = as_positive + as_negative if left >= 0 else -as_negative
        slope[1:] += 1e-4 * w[1:]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, max_toxic: int = 3000, max_unlabelled: int = 8000, max_features: int = 2000
) -> ToxicityModel:
    """Fit on at most ``max_toxic`` texts labelled toxic and ``max_unlabelled`` others, picked by a hash of their id.

    ``documents(doc_id, text)`` are the texts to learn from and
    ``labels(doc_id, toxic)`` their confirmed labels, of which only the toxic
    texts and the share of toxic ones are used.  Null ids and labels are passed
    over, and of rows that share an id one text is used.  Texts stay on the
    executors; Spark's driver gets at most ``max_features`` numbers for each.
    """
    known = labels.where("toxic is not null and doc_id is not null").join(documents.select("doc_id"), "doc_id", "left_semi")
    share = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    prior = min(max(share, 1e-3), 0.9)
    order = F.xxhash64("doc_id")
    toxic = known.where("toxic = 1").select("doc_id").distinct().orderBy(order, "doc_id").limit(max_toxic)
    others = documents.where("doc_id is not null").select("doc_id").distinct().orderBy(order, "doc_id").limit(max_unlabelled)
    picked = toxic.withColumn("side", F.lit(1)).union(others.withColumn("side", F.lit(0)))
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").groupBy("side", "doc_id").agg(F.min("text").alias("text"))
    sample = stored(texts.select("side", "text", F.shiftrightunsigned(order, 24).alias("tag")), "toxicity-sample")
    sizes = {r.side: r["count"] for r in sample.groupBy("side").count().collect()}
    lookup = np.zeros(1 << BITS, np.int16)
    if len(sizes) < 2:
        return ToxicityModel(lookup, np.zeros(1), float(np.log(prior / (1 - prior))))
    best = telling_runs(sample, sizes[1], sizes[0], prior, max_features)
    lookup[best] = np.arange(1, len(best) + 1)
    shared = documents.sparkSession.sparkContext.broadcast(lookup)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.zeros(0, np.int64)] * batch.num_rows
            for rows, slots in _parts(batch.column("text"), shared.value):
                for row, at in zip(*np.unique(rows, return_index=True)):
                    held[row] = slots[at : at + np.searchsorted(rows[at:], row, side="right")]
            yield pa.RecordBatch.from_pydict({"side": batch.column("side"), "held": [h.astype(np.int16).tobytes() for h in held]})

    found = sample.mapInArrow(find, "side int, held binary").toArrow().to_pydict()
    x = [np.zeros((sizes[side], len(best) + 1), np.float32) for side in (0, 1)]
    rows = [iter(x[0]), iter(x[1])]
    for side, held in zip(found["side"], found["held"]):
        next(rows[side])[[0, *np.frombuffer(held, np.int16)]] = 1
    w = _fit(x[1], x[0], prior)
    return ToxicityModel(lookup, np.concatenate([[0.0], w[1:]]), float(w[0]))


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) after the columns ``keep`` (by default ``doc_id``).

    Null and empty texts get the score of a text without signs of toxicity.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.select(*(keep or ["doc_id"]))

    def run(batches):
        for batch in batches:
            columns = batch.columns[:-1] + [pa.array(shared.value.score(batch.columns[-1]))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "score"])

    schema = StructType(kept.schema.fields + [StructField("score", DoubleType())])
    return documents.select(*kept.columns, F.col("text").cast("string").alias("scored text")).mapInArrow(run, schema)
