"""Reports without an exact statement: clusters, estimates and samples."""

import math
import os
from collections import Counter, defaultdict

import pandas as pd

from bagwatch.operators import graph, history, reports
from bagwatch.sources.tables import ArchiveTables
from tests.builders import ledger


def union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_md5 = defaultdict(set)
    for bucket, bag, md5 in rows:
        key = f"{bucket}/{bag}"
        find(key)
        if md5 != "d41d8cd98f00b204e9800998ecf8427e":
            by_md5[md5].add(key)
    for keys in by_md5.values():
        keys = sorted(keys)
        for other in keys[1:]:
            a, b = find(keys[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for key in parent:
        members[find(key)].append(key)
    return {key: (min(group), len(group)) for group in members.values() for key in group}


def test_clusters_on_a_chain(spark):
    # A chain b0 - b1 - ... - b9 linked by shared checksums, plus an isolated bag and an empty file.
    rows = [("b", f"bag{i}", f"bag{i}/data/f", f"m{i}", 1) for i in range(10)]
    rows += [("b", f"bag{i + 1}", f"bag{i + 1}/data/g", f"m{i}", 1) for i in range(9)]
    rows += [("b", "lonely", "lonely/data/e", "d41d8cd98f00b204e9800998ecf8427e", 1)]
    rows += [("b", "bag3", "bag3/data/e", "d41d8cd98f00b204e9800998ecf8427e", 1)]
    current = history.current_manifest(ledger(spark, rows))
    got = {f"{r.bucket}/{r.bag}": (r.cluster, r.cluster_size) for r in graph.content_clusters(current).collect()}
    want = union_find_clusters([(b, bag, m) for b, bag, _, m, _ in rows])
    assert got == want
    assert got["b/lonely"] == ("b/lonely", 1)
    assert got["b/bag9"] == ("b/bag0", 10)


def test_clusters_on_the_archive(spark, data_root):
    tables = ArchiveTables(spark, os.path.join(data_root, "sf0.001"))
    current = history.current_manifest(tables.ledger())
    got = {f"{r.bucket}/{r.bag}": (r.cluster, r.cluster_size) for r in graph.content_clusters(current).collect()}
    want = union_find_clusters([(r.bucket, r.bag, r.file_md5sum) for r in current.collect()])
    assert got == want


def test_estimates_within_bounds(spark, data_root):
    path = os.path.join(data_root, "sf0.01", "fixity_records.parquet")
    records = ArchiveTables(spark, os.path.join(data_root, "sf0.01")).ledger()
    exact = pd.read_parquet(path).dropna(subset=["file_name"]).groupby("bucket")["file_name"].nunique()
    for r in reports.approx_distinct_files(records).collect():
        assert abs(r.approx_files - exact.get(r.bucket, 0)) <= 0.05 * exact.get(r.bucket, 0)
    current = history.current_manifest(records)
    sizes = defaultdict(list)
    for r in current.where("file_size IS NOT NULL").select("bucket", "file_size").collect():
        sizes[r.bucket].append(r.file_size)
    for r in reports.approx_size_quantiles(current).collect():
        values = sorted(sizes[r.bucket])
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= max(0.01 * n, 0)


def test_audit_sample_counts_and_spread(spark):
    rows = [("b", "big", f"big/data/{i}", "A", 1) for i in range(40)] + [("b", "small", "small/data/0", "B", 1)]
    rows += [("b", "small", "small/data/1", "C", 1), ("b", "small", "small/data/1", "D", 1)]
    current = history.current_manifest(ledger(spark, rows))
    sample = reports.audit_sample(current, k=5, seed=1).collect()
    per_bag = Counter(r.bag for r in sample)
    assert per_bag == {"big": 5, "small": 3}
    assert reports.audit_sample(current, k=5, seed=1).collect() == sample or sorted(sample) == sorted(
        reports.audit_sample(current, k=5, seed=1).collect()
    )
    picks = Counter()
    for seed in range(60):
        picks.update(r.file_name for r in reports.audit_sample(current, k=5, seed=seed).collect() if r.bag == "big")
    assert len(picks) > 30 and max(picks.values()) < 25
