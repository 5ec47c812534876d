"""Ledger appends, compaction, manifest files and sweeps, in fresh folders."""

import contextlib
import io
import os
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from bagwatch import schemas
from bagwatch.operators import history, inventory
from bagwatch.plans import jobs
from bagwatch.sources import ledger
from bagwatch.sources.tables import ArchiveTables
from tests.builders import ledger as build_ledger, listing, t


def test_open_creates_empty_ledger(spark, workdir):
    path = os.path.join(workdir, "ledger")
    df = ledger.open_ledger(spark, path)
    assert df.count() == 0 and df.schema == schemas.LEDGER
    assert os.path.isdir(path)
    ledger.register_views(spark, df)
    assert spark.sql("SELECT * FROM current_manifest").count() == 0


def test_append_is_idempotent_per_run(spark, workdir):
    path = os.path.join(workdir, "ledger")
    first = build_ledger(spark, [("b", "x", "x/data/f", "A", 1), ("b", "x", "x/data/f", "A", 1)])
    second = build_ledger(spark, [("b", "x", "x/data/f", "B", 2)])
    ledger.append_run(first, path, "r1")
    ledger.append_run(second, path, "r2")
    ledger.append_run(second, path, "r2")
    rows = ledger.read_ledger(spark, path)
    assert rows.count() == 3
    assert rows.columns == schemas.LEDGER_COLUMNS


def test_failed_append_raises_and_adds_nothing(spark, workdir):
    path = os.path.join(workdir, "ledger")
    ledger.append_run(build_ledger(spark, [("b", "x", "x/data/f", "A", 1)]), path, "r1")
    broken = build_ledger(spark, [("b", "x", "x/data/f", "A", 2)]).withColumn(
        "file_size", F.when(F.lit(True), F.expr("assert_true(false)")).cast("long")
    )
    with pytest.raises(Exception):
        ledger.append_run(broken, path, "r2")
    assert ledger.read_ledger(spark, path).count() == 1


def test_compaction_replaces_ledger(spark, workdir):
    path = os.path.join(workdir, "ledger")
    rows = build_ledger(spark, [("b", "x", "x/data/f", "A", 1)] * 3 + [("b", "x", "x/data/f", "B", 1)])
    ledger.append_run(rows, path, "r1")
    ledger.append_run(rows, path, "r1-again")
    before = history.file_operations(ledger.read_ledger(spark, path)).collect()
    compacted = jobs.compact_ledger(spark, path)
    assert compacted.count() == 2
    assert sorted(map(tuple, history.file_operations(compacted).collect())) == sorted(map(tuple, before))


def test_sweep_then_edit_then_sweep(spark, workdir):
    """Sweep a tree, edit it, sweep again: the history shows exactly those edits."""
    tables = os.path.join(workdir, "tables")
    names = {"x/data/keep": b"k", "x/data/edit": b"v1", "x/data/gone": b"g", "x/bagit.txt": b"tag"}
    spark.createDataFrame([("b", None, "Etc/UTC")], "bucket string, root_prefix string, time_zone string").select(
        "bucket", F.lit("p").alias("project"), F.lit("t").alias("topic"), F.lit(None).cast("string").alias("schedule"),
        "time_zone", "root_prefix", F.lit(True).alias("enabled"),
    ).write.parquet(os.path.join(tables, "fixity_buckets.parquet"))
    spark.createDataFrame([], schemas.CONTENTS).write.parquet(os.path.join(tables, "contents.parquet"))

    def sweep(objects, run, run_id):
        listing(spark, [("b", n, c) for n, c in objects.items()]).write.mode("overwrite").parquet(
            os.path.join(tables, "raw_objects.parquet")
        )
        return jobs.run_sweep(spark, ArchiveTables(spark, tables), os.path.join(workdir, "ledger"),
                              os.path.join(workdir, "store"), t(run), run_id)

    first = sweep(names, 1, "s1")
    assert first.appended.count() == 3
    edited = {"x/data/keep": b"k", "x/data/edit": b"v2", "x/data/new": b"n", "x/bagit.txt": b"tag"}
    sweep(edited, 2, "s2")
    records = ledger.read_ledger(spark, os.path.join(workdir, "ledger"))
    changes = {(r.file_name, r.operation) for r in history.file_operations(records).collect()
               if r.fixity_date == t(2).replace(tzinfo=None)}
    assert changes == {("x/data/keep", ""), ("x/data/edit", "NEW_VERSION_UPLOADED"),
                       ("x/data/gone", "FILE_DELETED"), ("x/data/new", "FILE_CREATED")}
    with open(os.path.join(workdir, "store", "b", "x", "manifest-md5sum.txt")) as f:
        assert [line.split("\t")[0] for line in f.read().splitlines()] == ["x/data/edit", "x/data/keep", "x/data/new"]


def test_emptied_bag_keeps_last_files(spark, workdir):
    path = os.path.join(workdir, "ledger")
    ledger.append_run(build_ledger(spark, [("b", "x", "x/data/a", "A", 1), ("b", "x", "x/data/b", "B", 1)]), path, "r1")
    objects = inventory.normalize_checksums(listing(spark, [("b", "other/data/z")]))
    bags = spark.createDataFrame([("b", "x")], "bucket string, bag string")
    contents = spark.createDataFrame([], schemas.CONTENTS)
    result = jobs.snapshot_bags(objects, contents, path, os.path.join(workdir, "store"), t(2), "r2", bags)
    assert result.summary.collect()[0].n_records == 0
    assert result.appended.count() == 0
    assert history.current_manifest(ledger.read_ledger(spark, path)).count() == 2


def test_unpublished_runs_stay_invisible(spark, workdir):
    path = os.path.join(workdir, "ledger")
    ledger.append_run(build_ledger(spark, [("b", "x", "x/data/f", "A", 1)]), path, "r1")
    # A run whose files are in place but which is not yet published.
    build_ledger(spark, [("b", "x", "x/data/g", "B", 2)]).write.parquet(os.path.join(path, "run_id=r2@pending"))
    assert ledger.read_ledger(spark, path).count() == 1
    assert ledger.committed_runs(path) == ["r1"]


def test_current_state_reads_only_latest_partitions(spark, workdir):
    path = os.path.join(workdir, "ledger")
    ledger.append_run(build_ledger(spark, [("b", "x", "x/data/f", "A", 1), ("b", "y", "y/data/g", "G", 1)]), path, "s1")
    ledger.append_run(build_ledger(spark, [("b", "x", "x/data/f", "B", 2)]), path, "s2")
    ledger.append_run(build_ledger(spark, [("b", "x", "x/data/f", "C", 3)]), path, "s3")
    pruned = ledger.read_latest_runs(spark, path)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        pruned.explain("formatted")
    line = next(x for x in plan.getvalue().splitlines() if x.startswith("PartitionFilters"))
    filters = [{v.split("@")[0] for v in found.split(",")} for found in re.findall(r"run_id#\d+ IN \(([^)]*)\)", line)]
    assert {"s1", "s3"} in filters
    want = {tuple(r) for r in history.current_manifest(ledger.read_ledger(spark, path)).collect()}
    assert {tuple(r) for r in history.current_manifest(pruned).collect()} == want


def test_only_published_partitions_count(spark, workdir):
    path = os.path.join(workdir, "ledger")
    for i in range(3):
        ledger.append_run(build_ledger(spark, [("b", "x", "x/data/f", f"M{i}", i + 1)]), path, f"r{i}")
    build_ledger(spark, [("b", "x", "x/data/g", "B", 9)]).write.parquet(os.path.join(path, "run_id=unfinished@x"))
    assert ledger.read_ledger(spark, path).count() == 3
    assert {r.file_md5sum for r in history.current_manifest(ledger.read_latest_runs(spark, path)).collect()} == {"M2"}


def test_appending_to_a_plain_ledger_keeps_its_rows(spark, workdir):
    path = os.path.join(workdir, "ledger")
    build_ledger(spark, [("b", "x", "x/data/f", "A", 1), ("b", "x", "x/data/g", "B", 1)]).write.parquet(path)
    ledger.append_run(build_ledger(spark, [("b", "x", "x/data/f", "C", 2)]), path, "r2")
    assert sorted(r.file_md5sum for r in ledger.read_ledger(spark, path).collect()) == ["A", "B", "C"]
    assert ledger.committed_runs(path) == ["imported", "r2"]


def test_interleaved_writers_keep_both_runs(spark, workdir, monkeypatch):
    path = os.path.join(workdir, "ledger")
    publish = ledger._publish

    def after_another_writer(*args):
        monkeypatch.setattr(ledger, "_publish", publish)
        ledger.append_run(build_ledger(spark, [("b", "x", "x/data/f", "B", 2)]), path, "other")
        publish(*args)

    ledger.append_run(build_ledger(spark, [("b", "x", "x/data/f", "Z", 1)]), path, "first")
    monkeypatch.setattr(ledger, "_publish", after_another_writer)
    ledger.append_run(build_ledger(spark, [("b", "x", "x/data/f", "A", 1)]), path, "one")
    assert sorted(r.file_md5sum for r in ledger.read_ledger(spark, path).collect()) == ["A", "B", "Z"]


def test_run_id_with_a_colon_and_an_empty_folder(spark, workdir):
    path = os.path.join(workdir, "ledger")
    os.makedirs(path)
    assert ledger.open_ledger(spark, path).count() == 0 and os.path.isdir(os.path.join(path, "_runs"))
    run_id = "sweep-2026-06-25T08:00:00"
    ledger.append_run(build_ledger(spark, [("b", "x", "x/data/f", "A", 1)]), path, run_id)
    assert ledger.read_run(spark, path, run_id).count() == 1
    ledger.append_run(build_ledger(spark, []), path, "nothing")
    assert ledger.read_run(spark, path, "nothing").count() == 0


def test_writers_at_work_at_the_same_time_keep_all_runs(spark, workdir):
    path = os.path.join(workdir, "ledger")
    ledger.open_ledger(spark, path)

    def write(n):
        ledger.append_run(build_ledger(spark, [("b", "x", f"x/data/{i}", "A", n) for i in range(50)]).repartition(4), path, f"r{n}")

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(write, range(12)))
    assert ledger.read_ledger(spark, path).count() == 12 * 50
    assert len(ledger.committed_runs(path)) == 12


def test_refreshed_manifests(spark, workdir):
    objects = listing(spark, [("b", "x/data/a"), ("b", "y/data/a", "broken"), ("b", "other/data/z")])
    events = [(i, t(1), "b", f"projects/_/buckets/b/objects/{bag}/data/a", "object.delete", None) for i, bag in enumerate(["x", "y", "gone", "x"])]
    notifications = spark.createDataFrame(events, schemas.NOTIFICATIONS)
    root = os.path.join(workdir, "store")
    written, kept = jobs.refresh_manifests(notifications, objects, spark.createDataFrame([], schemas.CONTENTS), root)
    assert {(r.bag, r.n_bytes > 0) for r in written.collect()} == {("x", True), ("gone", False)}
    assert [r.bag for r in kept.collect()] == ["y"]
