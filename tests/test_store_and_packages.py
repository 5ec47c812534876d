"""Sweeping a store without a listing, and exporting bags that other tools can check."""

import hashlib
import os

from bagwatch import schemas
from bagwatch.operators import notifications
from bagwatch.operators.inventory import unstorable_names
from bagwatch.plans import jobs
from bagwatch.sources import ledger
from tests.builders import T0, b64, ledger as build_ledger, t


def put(root, files):
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "wb") as f:
            f.write(content)


def test_sweep_of_a_live_store(spark, workdir):
    root, path = os.path.join(workdir, "store"), os.path.join(workdir, "ledger")
    files = {"b/x/data/f": b"1", "b/x/data/.hidden": b"", "b/x/bagit.txt": b"tag", "b/loose": b"2", "c/y z/é/data/a\tb": b"3" * 1000, "c/x/metadata/f": b"4"}
    put(root, files)
    ledger.append_run(build_ledger(spark, [("b", "x", "x/data/old", "O", 0)]), path, "earlier")
    for _ in range(2):
        rows = jobs.sweep_store(spark, root, path, t(1), "s1").appended.collect()
    kept = {name: content for name, content in files.items() if "/data/" in name}
    assert {f"{r.bucket}/{r.file_name}": (r.file_size, r.file_md5sum) for r in rows} == {
        name: (len(content), hashlib.md5(content).hexdigest()) for name, content in kept.items()
    }
    assert {r.bag for r in rows} == {"x", "y z/é"} and ledger.read_ledger(spark, path).count() == 4
    with open(f"{root}/b/x/manifest-md5sum.txt") as f:
        assert [line.split("\t")[0] for line in f] == ["x/data/.hidden", "x/data/f"]


def test_names_that_no_tree_holds(spark):
    names = ["a/data/f", "a/data", "a//b", "/a", "a/", "a/./b", "..", "a/..b/c", "é" * 128, "é" * 127, "x\0y", "q", "q/", ""]
    found = unstorable_names(spark.createDataFrame([("b", n) for n in names * 2] + [("c", "a/data")], "bucket string, name string"))
    assert sorted(r.name for r in found.collect()) == sorted({*names} - {"a/data/f", "a/..b/c", "é" * 127, "q"})


def test_bodies_with_trailing_text_are_not_json(spark):
    bodies = {"{}": "", " {} ": "", "{} junk": "bad_json", "{}{}": "bad_json", "[1]": "not_object", "": "bad_json"}
    rows = [(i, T0, "b", "projects/_/buckets/b/objects/x", "object.finalize", b64(body.encode())) for i, body in enumerate(bodies)]
    _, rejected = notifications.validate_notifications(spark.createDataFrame(rows, schemas.NOTIFICATIONS))
    found = {r.event_id: r.reasons for r in rejected.collect()}
    assert [found.get(i, "") for i in range(len(bodies))] == list(bodies.values())
