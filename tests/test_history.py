"""Hand fixtures for the history views: life cycle, shared names, conflicting rows."""

from collections import Counter

from bagwatch.operators import history, reports
from tests.builders import ledger, t

LIFE = [
    ("b1", "x", "x/data/keep", "A", 1),
    ("b1", "x", "x/data/keep", "A", 2),
    ("b1", "x", "x/data/keep", "A", 3),
    ("b1", "x", "x/data/keep", "A", 3),
    ("b1", "x", "x/data/edit", "B", 1),
    ("b1", "x", "x/data/edit", "C", 2),
    ("b1", "x", "x/data/edit", "C", 3),
    ("b1", "x", "x/data/gone", "D", 1),
    ("b1", "x", "x/data/back", "E", 1),
    ("b1", "x", "x/data/back", "E", 3),
    ("b1", "x", "x/data/late", "D", 3),
    ("b1", "x", "x/data/nohash", "F", 1),
    ("b1", "x", "x/data/nohash", "F", 2),
    ("b1", "x", "x/data/nohash", None, 3),
    ("b1", "y", "y/data/only", "G", 2),
]


def ops(df):
    return Counter((r.bag, r.file_name.split("/")[-1], r.fixity_date, r.operation) for r in df.collect())


def test_life_cycle(spark):
    records = ledger(spark, LIFE)
    fo = history.file_operations(records)
    assert fo.count() == 16
    got = ops(fo)
    assert got[("x", "keep", t(3).replace(tzinfo=None), "")] == 1
    assert got[("x", "gone", t(2).replace(tzinfo=None), "FILE_DELETED")] == 1
    assert got[("x", "back", t(3).replace(tzinfo=None), "FILE_CREATED")] == 1
    assert got[("x", "nohash", t(3).replace(tzinfo=None), "FILE_DELETED")] == 1
    assert got[("x", "edit", t(2).replace(tzinfo=None), "NEW_VERSION_UPLOADED")] == 1
    assert history.run_versions(records).count() == 4
    assert history.running_manifest(records).count() == 19
    current = {(r.file_name.split("/")[-1], r.file_md5sum) for r in history.current_manifest(records).collect()}
    assert current == {("keep", "A"), ("edit", "C"), ("back", "E"), ("late", "D"), ("only", "G")}


def test_same_name_in_two_buckets(spark):
    records = ledger(
        spark, [("b1", "x", "x/data/f", "A", 1), ("b1", "x", "x/data/f", "A", 2), ("b2", "x", "x/data/f", "B", 1)]
    )
    assert {(r.bucket, r.file_md5sum) for r in history.current_manifest(records).collect()} == {("b1", "A"), ("b2", "B")}
    assert history.file_operations(records).count() == 3
    assert {(r.bucket, r.file_md5sum) for r in history.current_manifest_by_name(records).collect()} == {("b1", "A")}
    assert history.file_operations_by_name(records).count() == 6


def test_conflicting_rows_in_one_run(spark):
    records = ledger(spark, [("b", "x", "x/data/f", "A", 1), ("b", "x", "x/data/f", "B", 2), ("b", "x", "x/data/f", "C", 2)])
    assert history.current_manifest(records).count() == 2
    got = {(r.old_md5sum, r.new_md5sum, r.operation) for r in history.file_operations(records).collect()}
    assert got == {(None, "A", "FILE_CREATED"), ("A", "B", "NEW_VERSION_UPLOADED"), ("A", "C", "NEW_VERSION_UPLOADED")}


def test_null_file_name_still_makes_a_run(spark):
    records = ledger(spark, [("b", "x", "x/data/f", "A", 1), ("b", "x", None, None, 2)])
    assert history.run_versions(records).count() == 2
    got = {(r.fixity_date, r.operation) for r in history.file_operations(records).collect()}
    assert got == {(t(1).replace(tzinfo=None), "FILE_CREATED"), (t(2).replace(tzinfo=None), "FILE_DELETED")}
    assert history.current_manifest(records).count() == 0


def test_manifest_as_of(spark):
    records = ledger(spark, LIFE)
    as_of = history.manifest_as_of(records, t(2))
    assert {r.file_name.split("/")[-1] for r in as_of.collect()} == {"keep", "edit", "nohash", "only"}


def test_content_timeline(spark):
    records = ledger(spark, LIFE)
    day = lambda n: n and t(n).replace(tzinfo=None)
    periods = {(r.file_name.split("/")[-1], r.file_md5sum, r.valid_from, r.valid_to, r.n_runs) for r in history.content_timeline(records).collect() if r.bag == "x" and r.bucket == "b1"}
    assert {
        ("keep", "A", day(1), None, 3),
        ("edit", "B", day(1), day(2), 1),
        ("edit", "C", day(2), None, 2),
        ("gone", "D", day(1), day(2), 1),
        ("back", "E", day(1), day(2), 1),
        ("back", "E", day(3), None, 1),
    } <= periods


def test_operations_pair_conflicting_rows_without_sorting_the_ledger(spark):
    """A file's rows stay in one history row until they are paired, so no task sorts them all."""
    rows = [
        ("b", "x", "f", "A", 1), ("b", "x", "f", "B", 1), ("b", "x", "f", None, 3), ("b", "x", "f", "B", 4), ("b", "x", "f", "C", 4),
        ("b", "x", "g", "G", 1), ("b", "x", "g", "G", 2), ("b", "x", "g", "G", 3), ("b", "x", "g", "G", 4),
    ]
    operations = history.file_operations(ledger(spark, rows * 2))
    plan = operations._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "collect_set" in plan
    got = sorted((r.file_name, r.fixity_date.day, r.old_md5sum or "", r.new_md5sum or "", r.operation) for r in operations.collect())
    assert got == [
        ("f", 2, "", "A", "FILE_CREATED"), ("f", 2, "", "B", "FILE_CREATED"), ("f", 3, "A", "", "FILE_DELETED"),
        ("f", 3, "B", "", "FILE_DELETED"), ("f", 5, "", "B", "FILE_CREATED"), ("f", 5, "", "C", "FILE_CREATED"),
        ("g", 2, "", "G", "FILE_CREATED"), ("g", 3, "G", "G", ""), ("g", 4, "G", "G", ""), ("g", 5, "G", "G", ""),
    ]
    returned = {(r.new_md5sum, r.fixity_date.day, r.deleted_at.day, r.same_content) for r in reports.resurrected_files(operations).collect()}
    assert returned == {("B", 5, 3, True), ("C", 5, 3, False)}
