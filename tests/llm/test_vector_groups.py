"""Planted near-duplicate vectors are found, and only those; searches take any finite numbers."""

import numpy as np
from pyspark.sql import functions as F

from bagwatch.llm.threshold_search import top_inner_products
from bagwatch.llm.vector_forest import near_duplicate_vectors

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


def test_planted_groups(spark):
    """Against all pairs: no link below the threshold, and at least nine in ten of those above it."""
    random = np.random.default_rng(6)
    centres = random.normal(size=(300, 32))
    rows = [c + random.normal(size=32) * (0.02 if i % 3 else 0.15) for i, c in enumerate(np.repeat(centres, 3, axis=0))]
    labels = random.integers(0, 2, len(rows)) * (np.arange(len(rows)) % 10 == 0)
    table = [(i, int(labels[i]), v.tolist(), "x") for i, v in enumerate(rows)]
    # Vectors that link with nothing.
    table += [(900, None, rows[0].tolist(), "x"), (901, 0, None, "x"), (902, 0, [0.0] * 32, "x"), (903, 0, [float("inf")] * 32, "x"), (904, 0, [None] * 32, "x")]
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    found = near_duplicate_vectors(spark.createDataFrame(table, SCHEMA)).toPandas().set_index("vec_id").sort_index()
    assert len(found) == len(table) and (found.n_links[900:] == 0).all() and found.kept[900:].all()
    links = found.n_links[:900].to_numpy()
    assert (links <= linked.sum(1)).all() and links.sum() >= 0.9 * linked.sum() > 500
    for i in np.flatnonzero(links):
        assert found.component_id[i] <= i and found.component_id[found.component_id[i]] == found.component_id[i]


def test_large_components(spark):
    rows = [(0, 0, [1e30, 1.0], "x"), (1, 0, [1e30, 0.0], "x"), (2, 0, [-1e30, 0.0], "x"), (3, 0, [0.0, 1.0], "x")]
    found = top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 9 * 10**18), (3, 4096), (2, -9 * 10**18)]
