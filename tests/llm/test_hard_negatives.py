"""Hard negatives against scoring every pair one by one."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bagwatch.llm import hard_negatives as module
from bagwatch.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


def one_by_one(rows, step):
    """All results, from the definition."""
    usable = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, label, v, _ in rows
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for anchor, label, v in usable:
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, other, w in usable if i != anchor and len(w) == len(v))
        for positive, p in [(i, -s) for s, i, other in scored if other == label][:5]:
            window = [(i, -s) for s, i, other in scored if other != label and 50 * p <= -100 * s <= 95 * p][:3]
            found += [(anchor, positive, rank, i, p, n) for rank, (i, n) in enumerate(window, 1)]
    return sorted(found)


def vectors(n, spread, seed):
    """Made-up vectors around a common direction, so that windows of scores hold many rows, some of them equal."""
    random = np.random.default_rng(seed)
    values = np.round(random.normal(size=(n, 6)) * spread + 0.6, 1)
    values[n // 2 : n // 2 + n // 5] = values[0]
    return [(i, int(random.integers(0, 3)), v.tolist(), "x") for i, v in enumerate(values)]


@pytest.mark.parametrize("spread", [0.2, 1.5])
def test_equals_scoring_every_pair(spark, monkeypatch, spread):
    monkeypatch.setattr(module, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(module, "ROW_BLOCK", 70)
    monkeypatch.setattr(module, "SCORES", 200)
    rows = vectors(240, spread, 4)
    # Rows that take no part, a vector of zeros and one too large for 64-bit scores.
    rows += [(300, None, [1.0] * 6, "x"), (305, 1, None, "x"), (310, 1, [float("nan")] * 6, "x"), (315, 1, [None, *[1.0] * 5], "x"), (None, 1, [1.0] * 6, "x")]
    rows += [(320, 1, [], "x"), (325, 1, [0.0] * 6, "x"), (330, 2, [0.5, 0.5], "x"), (331, 2, [0.5, 0.5], "x"), (332, 1, [0.4, 0.4], "x")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    expected = one_by_one(rows, 5)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 100


def test_large_scores_and_empty_tables(spark):
    rows = [(0, 0, [1e30], "x"), (1, 0, [1e30], "x"), (2, 1, [1e29], "x"), (3, 1, [-1e30], "x"), (4, 0, [2.0**20], "x"), (5, 1, [2.0**19], "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    assert {r.anchor_id for r in hard_negatives(table, F.col("vec_id") == 4).collect()} <= {4}
    assert hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0
    assert hard_negatives(table, F.col("vec_id") == 77).count() == 0


def test_repeated_anchor(spark):
    rows = vectors(60, 0.2, 9)
    once = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    twice = hard_negatives(spark.createDataFrame([*rows, rows[0]], SCHEMA), F.col("vec_id") == 0)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
