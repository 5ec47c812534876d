"""Routing of change notifications, the loop guard and body decoding."""

import base64

from pyspark.sql import functions as F

from bagwatch import schemas
from bagwatch.operators import notifications as notes
from tests.builders import T0

P = "projects/_/buckets/b1/objects/"


def events(spark, rows):
    data = [(i, T0, "b1", resource, "object.finalize", body) for i, (resource, body) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.NOTIFICATIONS)


def test_routing(spark):
    rows = [
        (P + "x/data/f", None),
        (P + "new/data/f", None),
        (P + "x/data/s/data/f", None),
        (P + "x/manifest-md5sum.txt", None),
        (P + "x/data/manifest-md5sum.txt.bak", None),
        (P + "x/manifest-md5sum.txt", "e30="),
        (P + "x2/info", None),
        (P + "readme", None),
        ("projects/p/topics/fixity-b1-topic", "e30="),
        ("projects/_/buckets/b2/objects/z/data/q", None),
    ]
    bags = spark.createDataFrame([("b1", "x"), ("b1", "x2"), ("b1", "topic")], "bucket string, bag string")
    kept = notes.drop_manifest_events(notes.decode_notifications(events(spark, rows)))
    got = {}
    for r in notes.route_notifications(kept, bags).collect():
        got.setdefault(r.event_id, set()).add((r.bucket, r.bag, r.route))
    everything = {("b1", b, "sweep") for b in ("x", "x2", "topic")}
    assert got == {
        0: {("b1", "x", "payload")},
        1: {("b1", "new", "payload")},
        2: {("b1", "x", "payload")},
        5: {("b1", "x", "bag")},
        6: {("b1", "x2", "bag")},
        7: everything,
        8: everything,
        9: {("b2", "z", "payload")},
    }
    counts = {(r.bucket, r.bag): r.n_events for r in notes.bags_to_check(kept, bags).collect()}
    assert counts == {("b1", "x"): 5, ("b1", "x2"): 3, ("b1", "topic"): 2, ("b1", "new"): 1, ("b2", "z"): 1}


def test_bodies(spark):
    # Made-up bodies for the test, malformed on purpose.
    samples = {
        "e30=": ("{}", True),
        base64.b64encode(b"{ }\n").decode(): ("{ }\n", True),
        base64.b64encode(b'{"kind": "x"}').decode(): ('{"kind": "x"}', False),
        base64.b64encode(b"[1, 2]").decode(): ("[1, 2]", False),
        base64.b64encode(b"null").decode(): ("null", False),
        base64.b64encode(b"{} junk").decode(): (None, False),
        base64.b64encode(b"{}{}").decode(): (None, False),
        base64.b64encode(b"1],[2").decode(): (None, False),
        base64.b64encode(b'{"a": 1, "a": 2}').decode(): (None, False),
        base64.b64encode(b"\xff\xfe").decode(): (None, False),
        base64.b64encode(b'{"a": 1,}').decode(): (None, False),
        "not base64!": (None, False),
        "": (None, False),
        None: (None, False),
    }
    df = events(spark, [("projects/p/topics/t", body) for body in samples])
    got = {r.data: (r.body, r.is_manual) for r in notes.decode_notifications(df).collect()}
    assert got == samples
    _, quarantined = notes.validate_notifications(df)
    reasons = {r.data: r.reasons for r in quarantined.collect()}
    assert reasons[base64.b64encode(b"[1, 2]").decode()] == "not_object"
    assert reasons[base64.b64encode(b"\xff\xfe").decode()] == "bad_utf8"
    assert reasons["not base64!"] == "bad_base64"
    assert reasons[""] == "bad_json"
    assert "e30=" not in reasons


def test_unrouted(spark):
    rows = [(P + "x/data/f", None), ("projects/p/topics/fixity-b9-topic", "e30=")]
    df = events(spark, rows).withColumn("bucket", F.when(F.col("event_id") == 1, "b9").otherwise(F.col("bucket")))
    bags = spark.createDataFrame([("b1", "x")], "bucket string, bag string")
    kept = notes.drop_manifest_events(notes.decode_notifications(df))
    assert [r.event_id for r in notes.unrouted_notifications(kept, bags).collect()] == [1]
