"""Rebuilding a ledger, importing an export, restoring files, taking in packages, and finding moved bags."""

import hashlib
import json
import os

from pyspark.sql import functions as F

from bagwatch import schemas
from bagwatch.operators import coverage, history, reports
from bagwatch.plans import recovery
from bagwatch.sources import ledger
from tests.builders import T0, b64, ledger as build_ledger, t


def md5(content):
    return hashlib.md5(content).hexdigest()


def test_import_of_an_export(spark, workdir):
    """Good lines arrive exactly and once; bad ones go to the quarantine unchanged."""
    good = [
        {"bucket": "b", "bag": "x", "file_name": "x/data/a\tb\n\"é\"  ", "file_size": "12", "fixity_date": "2025-07-01 08:00:03.417001 UTC"},
        {"fixity_date": "2025-07-01 08:00:03 UTC", "bucket": " b ", "file_name": ""},
        {"bucket": "b", "file_size": None, "unknown": [1]},
    ]
    # Lines that are damaged on purpose.
    bad = ['{"bucket": ', "[1]", "{} {}", '{"file_size":"12x"}', '{"file_size":"99999999999999999999"}', '{"fixity_date":"yesterday"}', '{"fixity_date":"2025-02-31 08:00:03 UTC"}', "", "null\r"]
    lines = [json.dumps(g) for g in good] + [json.dumps(good[0])] + bad
    for name, order in ("one", lines), ("two", lines[::-1]):
        os.makedirs(f"{workdir}/{name}")
        with open(f"{workdir}/{name}/part.txt", "w", newline="") as f:
            f.write("".join(line + "\n" for line in order))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        runs = {recovery.import_ledger(spark, f"{workdir}/{name}", f"{workdir}/ledger", f"{workdir}/bad") for name in ("one", "two", "one")}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    rows = ledger.read_ledger(spark, f"{workdir}/ledger").withColumn("micros", F.unix_micros("fixity_date")).collect()
    assert len(runs) == 1 and len(rows) == 4
    at = 1751356803_000000
    found = sorted(((r.bucket, r.bag, r.file_name, r.file_size, r.micros) for r in rows), key=str)
    assert found == sorted([("b", "x", good[0]["file_name"], 12, at + 417001)] * 2 + [(" b ", None, "", None, at), ("b", None, None, None, None)], key=str)
    assert sorted(r.value for r in spark.read.text(f"{workdir}/bad", lineSep="\n").collect()) == sorted(bad)


def test_export_lines_are_read_once(spark, capsys):
    """However many columns a line fills, its JSON is read into columns once."""
    for part in recovery.parse_export(spark.createDataFrame([("{}",)], "value string")):
        part.explain()
        assert capsys.readouterr().out.count("from_json(") == 1


def test_ledger_from_manifests(spark, workdir):
    kept, lost = md5(b"1"), md5(b"2")
    lines = [("b", "x", f"x/data/a\t{kept}"), ("b", "x", f"x/data/a\t{kept}"), ("b", "x", f"x/data/c\td\t{lost}"), ("b", "x", "junk"), ("b", "x", None), ("b", "gone", f"gone/data/f\t{kept}")]
    objects = [("b", "x/manifest-md5sum.txt", "1", 9, t(3), "AAAAAA==", b64(b"0" * 16)), ("b", "x/data/a", "2", 1, t(1), "AAAAAA==", b64(bytes.fromhex(kept)))]
    objects.append(("b", "x/data/c\td", "3", 7, t(2), "AAAAAA==", b64(bytes.fromhex(kept))))
    found = recovery.recover_ledger(spark.createDataFrame(lines, schemas.MANIFEST_LINES), spark.createDataFrame(objects * 2, schemas.RAW_OBJECTS), f"{workdir}/ledger")
    rows = {(r.file_name, r.file_md5sum): (r.file_size, r.file_crc32c, r.bag) for r in found.records.collect()}
    assert rows == {("x/data/a", kept): (1, "00000000", "x"), ("x/data/c\td", lost): (None, None, "x")} and found.records.count() == 2
    assert [r.bag for r in found.undated.collect()] == ["gone"] and [r.line for r in found.unreadable.collect()] == ["junk"]


def test_restored_files(spark, workdir):
    """Bytes come back from any surviving copy; repeating it leaves the same files and no others."""
    manifest = build_ledger(
        spark,
        [("b", "x", "x/data/f", md5(b"one"), 0), ("b", "x", "x/data/é g", md5(b"one"), 0), ("b", "x", "x/data/h", md5(b"lost"), 0)]
        + [("b", "x", "x/data/i", m, 0) for m in (md5(b"one"), md5(b""))]
        + [("c", "y", "y/data/empty", md5(b""), 0), ("c", "y", "y//data", md5(b""), 0), ("c", "y", "y/data/upper", md5(b"one").upper(), 0)],
    )
    contents = spark.createDataFrame([("z", "elsewhere", T0, b"one"), ("z", "copy", T0, b"one"), ("b", "x/data/f", T0, b"changed"), ("z", "e", T0, b"")], schemas.CONTENTS)
    for _ in range(2):
        found = {r.file_name: (r.state, r.file_md5sum, r.n_bytes) for r in recovery.restore_files(manifest, contents, f"{workdir}/out").collect()}
    assert found == {
        "x/data/f": ("restored", md5(b"one"), 3),
        "x/data/é g": ("restored", md5(b"one"), 3),
        "x/data/h": ("no_copy", md5(b"lost"), None),
        "x/data/i": ("ambiguous", None, None),
        "y/data/empty": ("restored", md5(b""), 0),
        "y/data/upper": ("no_copy", md5(b"one").upper(), None),
    }
    written = {os.path.relpath(f"{folder}/{n}", f"{workdir}/out"): open(f"{folder}/{n}", "rb").read() for folder, _, names in os.walk(f"{workdir}/out") for n in names}
    assert written == {"b/x/data/f": b"one", "b/x/data/é g": b"one", "c/y/data/empty": b""}


def test_moved_bags(spark):
    """A bag moves when another starts later with exactly its last paths and checksums."""
    rows = [("b", "x", "x/data/f", "A", 0), ("b", "x", "x/data/f", "B", 1), ("b", "x", "x/data/g", "C", 1)]
    rows += [("c", "new/x", f"new/x/data/{n}", m, 2) for n, m in (("f", "B"), ("g", "C"), ("g", "C"))] + [("c", "new/x", "new/x/data/h", "D", 3)]
    rows += [("c", "early", f"early/data/{n}", m, 1) for n, m in (("f", "B"), ("g", "C"))]  # starts no later
    rows += [("c", "swapped", f"swapped/data/{n}", m, 5) for n, m in (("f", "C"), ("g", "B"))] + [("c", "empty", None, "B", 6), ("d", "void", None, "B", 7)]
    found = reports.relocated_bags(build_ledger(spark, rows)).collect()
    assert sorted((r.old_bag, r.new_bag, r.n_files) for r in found) == [("early", "new/x", 2), ("x", "new/x", 2)]


def test_unannounced(spark):
    """An event counts for the run that covers it, and only if its type fits the change."""
    records = build_ledger(
        spark,
        [("b", "x", "x/data/keep", "K", r) for r in range(4)] + [("b", "x", "x/data/new", "N", r) for r in (1, 2)] + [("b", "x", "x/data/late", "L", r) for r in (1, 2, 3)],
    )
    event = lambda i, name, at, kind: (i, at, "ignored", f"projects/_/buckets/b/objects/{name}", kind, None)
    events = [event(1, "x/data/new", t(1), "object.finalize"), event(2, "x/data/late", t(0), "object.finalize"), event(3, "x/data/new", t(3), "object.finalize")]
    missed = lambda more: sorted(
        (r.file_name, r.operation, r.previous_fixity_date.day)
        for r in coverage.unannounced_changes(
            history.file_operations(records), history.run_versions(records), spark.createDataFrame((events + more) * 2, schemas.NOTIFICATIONS)
        ).collect()
    )
    assert missed([]) == [("x/data/late", "FILE_CREATED", 1), ("x/data/new", "FILE_DELETED", 3)]
    assert missed([event(4, "x/data/new", t(3), "object.archive")]) == [("x/data/late", "FILE_CREATED", 1)]
