"""Keeping a ledger small and readable: merged catalogue files, clean-up, views that follow appends."""

import os
from datetime import timedelta

import pytest

from bagwatch.operators import history
from bagwatch.operators.snapshots import OBJECT, may_match
from bagwatch.plans import jobs
from bagwatch.sources import ledger, storage
from bagwatch.sources.lasting import register_lasting_views
from tests.builders import ledger as build_ledger, t

NOW = timedelta(0)


def held(spark, path):
    return sorted((r.file_name, r.file_md5sum) for r in ledger.read_ledger(spark, path).collect())


def on_disk(spark, path):
    """Rows of all files below the ledger, published or not."""
    folders = [f"{path}/{d}" for d in os.listdir(path) if d.startswith("run_id=")]
    return spark.read.option("recursiveFileLookup", "true").parquet(*folders).count()


def one(spark, md5, run, bag="x"):
    return build_ledger(spark, [("b", bag, f"{bag}/data/f", md5, run)])


def test_merged_catalogue_changes_nothing(spark, workdir, monkeypatch):
    path = os.path.join(workdir, "ledger")
    monkeypatch.setattr(ledger, "MERGE_AFTER", 3)
    monkeypatch.setattr(ledger, "SETTLED", NOW)
    monkeypatch.setattr(ledger.merge_catalogue, "__defaults__", (NOW,))
    for i in range(9):
        ledger.append_run(one(spark, f"A{i}", i), path, f"r{i % 7}")
        assert len(ledger._catalogue_files(path)) <= 5
    assert ledger.committed_runs(path) == [f"r{i}" for i in range(7)]
    assert [md5 for _, md5 in held(spark, path)] == [f"A{i}" for i in range(2, 9)]
    jobs.compact_ledger(spark, path)
    ledger.merge_catalogue(path, NOW)
    assert len(ledger._catalogue_files(path)) == 1 and len(held(spark, path)) == 7


def test_young_catalogue_files_are_not_merged(spark, workdir):
    path = os.path.join(workdir, "ledger")
    for i in range(3):
        ledger.append_run(one(spark, "A", i), path, f"r{i}")
    ledger.merge_catalogue(path)
    assert len(ledger._catalogue_files(path)) == 3


def test_clean_up(spark, workdir):
    path = os.path.join(workdir, "ledger")
    ledger.append_run(one(spark, "A", 1), path, "r1")
    ledger.append_run(one(spark, "B", 2), path, "r2")
    reader = ledger.read_ledger(spark, path)
    ledger.append_run(one(spark, "C", 2), path, "r2")
    # A run that another process left unfinished.
    one(spark, "D", 3).write.parquet(f"{path}/run_id=r3@left")
    assert ledger.remove_stale(path, timedelta(hours=1)) == {}
    assert reader.count() == 2 and on_disk(spark, path) == 4
    for _ in range(2):
        assert list(ledger.remove_stale(path, NOW)) == ["r3@left"]
        assert on_disk(spark, path) == 3 and held(spark, path) == [("x/data/f", "A"), ("x/data/f", "C")]


def test_clean_up_after_merging(spark, workdir):
    path = os.path.join(workdir, "ledger")
    for md5 in "ABC":
        ledger.append_run(one(spark, md5, 1), path, "r1")
    ledger.merge_catalogue(path, NOW)
    assert len(ledger.stale_partitions(path, NOW)) == 2 and not ledger.stale_partitions(path, timedelta(hours=1))
    ledger.remove_stale(path, NOW)
    assert on_disk(spark, path) == 1 and held(spark, path) == [("x/data/f", "C")]


def test_months(spark, workdir):
    """Merging by month keeps rows and histories, and time travel opens no later month."""
    path = os.path.join(workdir, "ledger")

    def state():
        records = ledger.read_ledger(spark, path)
        past = history.manifest_as_of(ledger.read_runs_as_of(spark, path, t(40)), t(40))
        assert sorted(past.collect()) == sorted(history.manifest_as_of(records, t(40)).collect())
        return [sorted(map(repr, df.collect())) for df in (records, history.file_operations(records), past)]

    for i, run in enumerate((0, 10, 40, 45, 80)):
        ledger.append_run(one(spark, f"A{i}", run).union(one(spark, f"B{i}", run + 1, "y")).union(one(spark, None, run)), path, f"r{run}")
    ledger.append_run(one(spark, "N", None), path, "undated")
    before = state()
    for _ in range(2):
        ledger.compact_by_month(spark, path)
        assert state() == before
        assert ledger.committed_runs(path) == ["month-2024-01", "month-2024-02", "month-2024-03", "month-none"]
    rows = ledger.read_by_month(spark, path).collect()
    assert all(r.run_month == (r.fixity_date and r.fixity_date.date().replace(day=1)) for r in rows) and len(rows) == 16
    opened = ledger.read_runs_as_of(spark, path, t(20)).select("_metadata.file_path").distinct().collect()
    assert len(opened) == 1 and "month-2024-01" in opened[0][0]
    with pytest.raises(ValueError):
        ledger.append_run(one(spark, "C", 10), path, "r10")
    kept = ledger.published(path)
    ledger.append_run(one(spark, "C", 46), path, "late")
    ledger.compact_by_month(spark, path)
    now = ledger.published(path)
    assert {run for run in now if now[run] != kept[run]} == {"month-2024-02"} and ledger.read_ledger(spark, path).count() == 17


def test_scratch_folders_go_with_their_block(spark):
    kept = storage.scratch_dir(spark, "kept")
    with pytest.raises(ValueError), storage.scratch_until_done():
        made = storage.scratch_dir(spark, "gone")
        assert storage.exists(made)
        raise ValueError
    assert storage.exists(kept) and not storage.exists(made)


def test_hash_filter_keeps_all_wanted(spark):
    rows = spark.range(5000).selectExpr("'b' AS bucket", "concat('x/data/', id) AS name", "id")
    wanted = rows.where("id % 50 = 7").select(*OBJECT)
    found = {r.id for r in may_match(rows, wanted, OBJECT).collect()}
    assert found >= set(range(7, 5000, 50)) and len(found) < 110
    assert may_match(rows, wanted.limit(0), OBJECT).count() == 0


def test_views_follow_appends(spark, workdir):
    path = os.path.join(workdir, "ledger")
    # Repeated, conflicting and null checksums, a missing name and a bag without a name.
    rows = [("b", "x", "x/data/f", "A", 1), ("b", "x", "x/data/f", "A", 1), ("b", "x", "x/data/g", None, 1), ("b", None, "h", "H", 1)]
    later = [("b", "x", "x/data/f", "B", 2), ("b", "x", "x/data/f", None, 2), ("b", "x", None, "N", 2), ("b", "y", "y/data/a", "Y", 2)]
    last = [("b", "x", "x/data/g", "G", 3), ("b", "x", "x/data/g", "H", 3)]

    def same():
        records = ledger.read_ledger(spark, path)
        reader = spark.newSession()
        for name, df in [
            ("test_data.records", records),
            ("test_history.current_manifest", history.current_manifest(records)),
            ("test_history.file_operations", history.file_operations(records)),
        ]:
            seen = reader.table(name)
            assert seen.columns == df.columns
            assert sorted(map(repr, seen.collect())) == sorted(map(repr, df.collect())), name
        return records.count()

    for _ in range(2):
        register_lasting_views(spark, path, "test_data", "test_history")
        assert same() == 0
    ledger.append_run(build_ledger(spark, rows), path, "r1")
    ledger.append_run(build_ledger(spark, later), path, "r2")
    assert same() == 8
    ledger.append_run(build_ledger(spark, later + last), path, "r2")
    ledger.merge_catalogue(path, NOW)
    assert same() == 10
    jobs.compact_ledger(spark, path)
    assert same() == 9
