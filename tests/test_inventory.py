"""Hand fixtures for bag discovery, payloads, prefixes and checksums."""

import hashlib

from pyspark.sql import functions as F

from bagwatch import schemas
from bagwatch.functions.checksums import crc32c_values
from bagwatch.operators import inventory
from tests.builders import T0, listing

EXAMPLE = [
    "collection-europe/italy/data/book1",
    "collection-europe/italy/data/book2",
    "collection-europe/italy/data/book3",
    "collection-europe/france/data/book1",
    "collection-europe/france/data/book2",
    "collection-na/1700s/data/book1",
    "collection-na/1700s/data/book2",
    "collection-na/1700s/data/book3",
    "uncategorized/data/a",
]


def test_example_archive(spark):
    objects = inventory.normalize_checksums(listing(spark, [("b", n) for n in EXAMPLE]))
    bags = {r.bag for r in inventory.discover_bags(objects).collect()}
    assert bags == {"collection-europe/italy", "collection-europe/france", "collection-na/1700s", "uncategorized"}
    assert inventory.bag_payload(objects).count() == 9
    roots = {r.prefix for r in inventory.list_prefixes(objects).collect()}
    assert roots == {"collection-europe/", "collection-na/", "uncategorized/"}
    below = {r.prefix for r in inventory.list_prefixes(objects, "collection-europe/").collect()}
    assert below == {"collection-europe/italy/", "collection-europe/france/"}


def test_awkward_paths(spark):
    names = {
        "a/data/x/data/f": "a",
        "b/metadata/m.xml": None,
        "c/rawdata/d/data/f": "c/rawdata/d",
        "data/f": None,
        "e/data/": "e",
        "e/data/.hidden": "e",
        "e/data2/f": None,
        "e/manifest-md5sum.txt": None,
        "Up/Data/f": None,
        " s p/data/\tt": " s p",
    }
    rows = [(f"bucket{i}", n) for i, n in enumerate(names)]
    got = {r.name: r.bag for r in inventory.with_bags(listing(spark, rows)).collect()}
    assert got == names


def test_prefix_edges(spark):
    objects = listing(spark, [("b", "maps/a"), ("b", "maps//x"), ("b", "maps/c/d"), ("b", "other/e"), ("b", "maps/c/f")])
    assert {r.prefix for r in inventory.list_prefixes(objects, "maps/").collect()} == {"maps//", "maps/c/"}


def test_digest_decoding(spark):
    rows = [
        ("1B2M2Y8AsgTpgAmY7PhCfg==", "d41d8cd98f00b204e9800998ecf8427e"),
        ("AAAAAA==", "00000000"),
        ("+/+/+w==", "fbffbffb"),
        ("-_-_-w==", "fbffbffb"),
        ("JfnnlDI7RTiF9RgfG2JNCw==", "25f9e794323b453885f5181f1b624d0b"),
        ("mQ7Zxh8MgKxczK/3KVR", None),
        ("mQ7Zxh8MgKxczK/3KVRt", "990ed9c61f0c80ac5cccaff729546d"),
        ("abc", None),
        ("", None),
        (None, None),
        ("e30=\n", None),
    ]
    df = spark.createDataFrame([(value,) for value, _ in rows], "d string")
    from bagwatch.functions.checksums import base64_to_hex

    got = [r.h for r in df.select(base64_to_hex(F.col("d")).alias("h")).collect()]
    assert got == [want for _, want in rows]


def bitwise_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def test_crc32c_vectorised_matches_bitwise():
    import random

    rng = random.Random(7)
    values = [b"", b"123456789"] + [bytes(rng.getrandbits(8) for _ in range(n)) for n in (1, 127, 128, 129, 300, 4097)]
    assert [int(v) for v in crc32c_values(values)] == [bitwise_crc32c(v) for v in values]
    assert f"{int(crc32c_values([b'123456789'])[0]):08x}" == "e3069283"


def test_checksum_objects_and_audit(spark):
    contents = spark.createDataFrame(
        [
            ("b", "x/data/empty", T0, b""),
            ("b", "x/data/digits", T0, b"123456789"),
            ("b", "x/data/changed", T0, b"new bytes"),
            ("b", "x/data/unlisted", T0, b"zzz"),
        ],
        schemas.CONTENTS,
    )
    computed = {r.name: (r.size, r.md5sum, r.crc32c) for r in inventory.checksum_objects(contents).collect()}
    assert computed["x/data/empty"] == (0, "d41d8cd98f00b204e9800998ecf8427e", "00000000")
    assert computed["x/data/digits"] == (9, "25f9e794323b453885f5181f1b624d0b", "e3069283")
    raw = listing(
        spark,
        [("b", "x/data/empty", b""), ("b", "x/data/digits", b"123456789"), ("b", "x/data/changed", b"old bytes"),
         ("b", "x/data/nocontent", b"q"), ("other", "y/data/f", b"q")],
    ).withColumn("crc32c", F.lit(None).cast("string"))
    status = {r.name: r.status for r in inventory.checksum_audit(contents, raw).collect()}
    assert status == {
        "x/data/empty": "ok",
        "x/data/digits": "ok",
        "x/data/changed": "mismatch",
        "x/data/unlisted": "not_listed",
        "x/data/nocontent": "no_content",
    }
    assert hashlib.md5(b"").hexdigest() == computed["x/data/empty"][1]


def test_bag_structure(spark):
    objects = listing(
        spark,
        [("b", "x/bagit.txt"), ("b", "x/manifest-md5sum.txt"), ("b", "x/data/f"), ("b", "x/data/g/h"),
         ("b", "x/sub/data/k"), ("b", "x/loose/z"), ("b", "x/info.txt")],
    )
    got = {r.bag: (r.has_bagit, r.has_manifest, r.n_payload, r.n_tag, r.n_other)
           for r in inventory.bag_structure_check(objects).collect()}
    assert got == {"x": (True, True, 2, 3, 2), "x/sub": (False, False, 1, 0, 0)}


def test_prefixes_below_a_prefix_on_the_listing(spark, data_root):
    import pandas as pd

    from bagwatch.sources.tables import ArchiveTables

    tables = f"{data_root}/sf0.01"
    listing_rows = pd.read_parquet(f"{tables}/raw_objects.parquet")[["bucket", "name"]].drop_duplicates()
    for prefix in (None, "maps/"):
        start = prefix or ""
        want = set()
        for bucket, name in listing_rows.itertuples(index=False):
            if name.startswith(start) and "/" in name[len(start):]:
                want.add((bucket, start + name[len(start):].split("/", 1)[0] + "/"))
        raw = ArchiveTables(spark, tables).raw_objects()
        got = {(r.bucket, r.prefix) for r in inventory.list_prefixes(raw, prefix).collect()}
        assert got == want
