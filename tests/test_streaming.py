"""Streaming jobs on small arriving files, with restarts from the checkpoint."""

import os
import time
from datetime import timedelta

from bagwatch import schemas
from bagwatch.operators import history, inventory
from bagwatch.plans import jobs
from bagwatch.streaming import events as stream_events
from bagwatch.streaming import ledger as stream_ledger
from bagwatch.streaming.events import merge_sessions
from bagwatch.sources.ledger import read_with_runs
from bagwatch.streaming.sources import ledger_stream, notification_stream
from tests.builders import T0, ledger, listing

import numpy as np


def arrive(spark, df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def note(i, minutes, name, bucket="b1"):
    return (i, T0 + timedelta(minutes=minutes), bucket, f"projects/_/buckets/{bucket}/objects/{name}",
            "object.finalize", None)


def test_merge_sessions():
    s, l, c = merge_sessions(np.array([10, 0, 3, 30]), np.array([12, 1, 3, 31]), np.array([2, 1, 1, 1]), 5)
    assert s.tolist() == [0, 10, 30] and l.tolist() == [3, 12, 31] and c.tolist() == [2, 2, 1]


def test_dedup_bursts_and_rates_survive_restart(spark, workdir):
    src = os.path.join(workdir, "in")
    batches = [
        [note(1, 0, "x/data/a"), note(2, 3, "x/data/b"), note(2, 3, "x/data/b"), note(3, 10, "x/data/c")],
        [note(4, 24, "x/data/d"), note(1, 0, "x/data/a"), note(5, 6, "x/data/e"), note(8, 20, "x/data/g"),
         note(6, 70, "y/data/f"), note(7, 71, "x/manifest-md5sum.txt")],
    ]
    dedup_out, rate_log, burst_log = (os.path.join(workdir, n) for n in ("dedup", "rates", "bursts"))
    for i, rows in enumerate(batches):
        arrive(spark, spark.createDataFrame(rows, schemas.NOTIFICATIONS), src)
        stream = lambda: notification_stream(spark, src, 1)
        run(stream_events.start_event_dedup(stream(), dedup_out, os.path.join(workdir, "ck-dedup")))
        run(stream_events.start_event_rate_windows(stream(), rate_log, os.path.join(workdir, "ck-rates")))
        run(stream_events.start_event_bursts(stream(), burst_log, os.path.join(workdir, "ck-bursts")))
    ids = [r.event_id for r in spark.read.parquet(dedup_out).collect()]
    assert sorted(ids) == [1, 2, 3, 4, 5, 6, 7, 8]
    rates = {(r.window_start, r.n_events, r.n_object_events) for r in stream_events.read_event_rate_windows(spark, rate_log).collect()}
    assert rates == {(T0.replace(tzinfo=None), 6, 6), ((T0 + timedelta(hours=1)).replace(tzinfo=None), 2, 2)}
    bursts = {(r.bag, r.session_start, r.n_events) for r in stream_events.read_event_bursts(spark, burst_log).collect()}
    naive = T0.replace(tzinfo=None)
    # The event at minute 6 arrives later and bridges the sessions starting at minutes 0 and 10.
    assert bursts == {
        ("x", naive, 4),
        ("x", naive + timedelta(minutes=20), 2),
        ("y", naive + timedelta(minutes=70), 1),
    }


def test_current_manifest_stream_keeps_later_run(spark, workdir):
    src = os.path.join(workdir, "ledger-in")
    log = os.path.join(workdir, "log")
    parts = [
        [("b", "x", "x/data/a", "A", 2), ("b", "x", "x/data/b", "B", 2)],
        [("b", "x", "x/data/a", "OLD", 1), ("b", "y", "y/data/c", "C", 1)],
        [("b", "x", "x/data/z", "Z", 2)],
    ]
    everything = []
    for rows in parts:
        everything += rows
        arrive(spark, ledger(spark, rows), src)
        run(stream_ledger.start_current_manifest(ledger_stream(spark, src, 1), log, os.path.join(workdir, "ck")))
    got = {tuple(r) for r in stream_ledger.read_current_manifest(spark, log).collect()}
    want = {tuple(r) for r in history.current_manifest(ledger(spark, everything)).collect()}
    assert got == want and len(got) == 4


def test_each_change_batch_snapshots_the_current_listing(spark, workdir):
    """A file stored between two batches is in the second run; a new checkpoint replaces no run."""
    src, path, store = (os.path.join(workdir, n) for n in ("in", "ledger", "store"))
    names = []
    for checkpoint in ("ck", "ck", "another-ck"):
        names.append(f"x/data/f{len(names)}")
        arrive(spark, spark.createDataFrame([note(len(names), len(names), names[-1])], schemas.NOTIFICATIONS), src)
        run(stream_ledger.start_fixity_on_change(
            notification_stream(spark, src, 10),
            lambda: listing(spark, [("b1", n) for n in names]),
            lambda: spark.createDataFrame([], schemas.CONTENTS),
            path, store, os.path.join(workdir, checkpoint),
        ))
    runs = {}
    for r in read_with_runs(spark, path).collect():
        runs.setdefault((r.fixity_date, r.run), set()).add(r.file_name)
    assert [len(files) for _, files in sorted(runs.items())] == [1, 2, 3]
    assert len({time for time, _ in runs}) == 3


def test_a_change_run_reads_the_listing_once_for_routing_and_once_for_the_payload(spark, workdir):
    """Also where an object lacks its MD5, which is looked up apart from the others."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    listed = inventory.normalize_checksums(listing(spark, [("b1", "x/data/a"), ("b1", "x/data/b", None), ("b1", "y/data/c")]))
    objects = listed.mapInPandas(count, listed.schema)
    contents = spark.createDataFrame([("b1", "x/data/b", T0, bytearray(b"b"))], "bucket string, name string, updated timestamp, content binary")
    events = spark.createDataFrame([note(1, 0, "x/data/a"), note(2, 1, "x")], schemas.NOTIFICATIONS)
    bags = jobs.requested_bags(events, objects)
    assert [tuple(r) for r in bags.collect()] == [("b1", "x")] and seen.value == 3
    run = jobs.snapshot_bags(objects, contents, os.path.join(workdir, "ledger"), os.path.join(workdir, "store"), T0, "run", bags)
    assert {r.file_name for r in run.appended.collect()} == {"x/data/a", "x/data/b"} and seen.value == 6
