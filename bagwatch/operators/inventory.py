"""Archive inventory: the store listing, bags and their payloads.

A bag is the path above a ``data/`` directory; everything under
``<bag>/data/`` is its payload.  Bags are found in one pass over object
names with a regular expression instead of a directory walk, so discovery
is a map-side projection plus a distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagwatch import schemas
from bagwatch.functions.checksums import base64_to_hex, crc32c_hex, md5_hex
from bagwatch.functions.paths import bag_of, directories, self_and_ancestors

BAG = ["bucket", "bag"]
OBJECT = ["bucket", "name"]

OBJECT_COLUMNS = [f.name for f in schemas.OBJECTS.fields]


def normalize_checksums(raw_objects: DataFrame) -> DataFrame:
    """The listing with base64 digests converted to lowercase hex; repeats kept.

    Either base64 alphabet decodes to the same value; null, empty or
    malformed digests become null.
    """
    return raw_objects.select(
        "bucket",
        "name",
        "id",
        "size",
        "updated",
        base64_to_hex(F.col("crc32c")).alias("crc32c"),
        base64_to_hex(F.col("md5_hash")).alias("md5sum"),
    )


def audited_listing(raw_objects: DataFrame, bucket_settings: DataFrame) -> DataFrame:
    """Raw listing rows of enabled buckets, below each bucket's root prefix.

    A semi-join, so any number of settings works and none repeats a row.
    """
    enabled = bucket_settings.where(F.col("enabled")).select("bucket", "root_prefix").distinct()
    below = F.col("s.root_prefix").isNull() | F.col("o.name").startswith(F.col("s.root_prefix"))
    return raw_objects.alias("o").join(enabled.alias("s"), (F.col("o.bucket") == F.col("s.bucket")) & below, "left_semi")


def scan_objects(raw_objects: DataFrame, bucket_settings: DataFrame) -> DataFrame:
    """One row per stored object of the audited buckets, digests in hex.

    Every object counts: empty, hidden, folder placeholders and files
    outside any bag.  Identical repeated listing rows appear once.
    """
    return normalize_checksums(audited_listing(raw_objects, bucket_settings).distinct())


def list_prefixes(objects: DataFrame, prefix: str | None = None) -> DataFrame:
    """Distinct immediate subdirectories below ``prefix`` (the root when None)."""
    start = prefix or ""
    names = objects.select(*OBJECT).distinct()
    if start:
        names = names.where(F.col("name").startswith(start))
    rest = F.substring(F.col("name"), len(start) + 1, 1 << 30)
    return (
        names.where(F.instr(rest, "/") > 0)
        .select(
            "bucket",
            F.concat(F.lit(start), F.substring_index(rest, "/", 1), F.lit("/")).alias("prefix"),
        )
        .distinct()
    )


def with_bags(objects: DataFrame) -> DataFrame:
    return objects.withColumn("bag", bag_of(F.col("name")))


def unstorable_names(objects: DataFrame) -> DataFrame:
    """``bucket, name`` of objects that no file tree can hold.

    These have an empty, ``.`` or ``..`` segment, one of more than 255 bytes or a
    NUL character, or are also a directory of another name that a tree can hold.
    """
    names = objects.select(*OBJECT).distinct()
    sound = F.forall(F.split("name", "/", -1), lambda s: ~s.isin("", ".", "..") & (F.octet_length(s) <= 255)) & ~F.contains("name", F.lit("\0"))
    held = names.where(sound)
    above = held.select("bucket", F.explode(directories(F.col("name"))).alias("folder")).distinct()
    also_folders = held.join(above.select("bucket", F.rtrim("folder", F.lit("/")).alias("name")), OBJECT, "left_semi")
    return names.where(~sound).union(also_folders)


def discover_bags(objects: DataFrame) -> DataFrame:
    """Every ``(bucket, bag)``: each directory holding a ``data/`` directory."""
    return (
        objects.select("bucket", bag_of(F.col("name")).alias("bag"))
        .where(F.col("bag").isNotNull())
        .distinct()
    )


def bag_payload(objects: DataFrame, bags: DataFrame | None = None) -> DataFrame:
    """Listed objects under ``<bag>/data/``, once per distinct listing row.

    Empty files, hidden files, ``<bag>/data/`` placeholders and nested
    ``data/`` paths are payload; tag files beside ``data/`` are not.  With
    ``bags`` given, only those bags are returned.
    """
    payload = (
        with_bags(objects.distinct())
        .where(F.col("bag").isNotNull())
        .select("bucket", "bag", *[c for c in OBJECT_COLUMNS if c != "bucket"])
    )
    if bags is not None:
        payload = payload.join(bags.select(*BAG).distinct(), BAG, "left_semi")
    return payload


def checksum_objects(contents: DataFrame) -> DataFrame:
    """Size, MD5 and CRC-32C of stored bytes, for stores that report none."""
    return contents.select(
        "bucket",
        "name",
        "updated",
        F.octet_length("content").cast("long").alias("size"),
        md5_hex(F.col("content")).alias("md5sum"),
        crc32c_hex(F.col("content")).alias("crc32c"),
    )


def checksum_audit(contents: DataFrame, raw_objects: DataFrame) -> DataFrame:
    """Stored bytes checked against the digests the store lists.

    Covers every object with content plus every listed object of a bucket
    that has content.  ``status`` is ``not_listed``, ``no_content``,
    ``mismatch`` (a listed digest differs from the computed one) or ``ok``.
    """
    computed = (
        checksum_objects(contents)
        .select(
            *OBJECT,
            F.col("md5sum").alias("computed_md5sum"),
            F.col("crc32c").alias("computed_crc32c"),
            F.lit(True).alias("has_content"),
        )
        .distinct()
    )
    buckets = contents.select("bucket").distinct()
    listed = (
        normalize_checksums(raw_objects.join(buckets, "bucket", "left_semi"))
        .select(
            *OBJECT,
            F.col("md5sum").alias("listed_md5sum"),
            F.col("crc32c").alias("listed_crc32c"),
            F.lit(True).alias("is_listed"),
        )
        .distinct()
    )
    both = listed.join(computed, OBJECT, "full_outer")

    def differs(listed_col: str, computed_col: str):
        return F.col(listed_col).isNotNull() & ~F.col(listed_col).eqNullSafe(F.col(computed_col))

    status = (
        F.when(F.col("is_listed").isNull(), "not_listed")
        .when(F.col("has_content").isNull(), "no_content")
        .when(
            differs("listed_md5sum", "computed_md5sum") | differs("listed_crc32c", "computed_crc32c"),
            "mismatch",
        )
        .otherwise("ok")
    )
    return both.select(
        *OBJECT,
        "listed_md5sum",
        "computed_md5sum",
        "listed_crc32c",
        "computed_crc32c",
        status.alias("status"),
    )


def _payload_stats(objects: DataFrame) -> DataFrame:
    return (
        bag_payload(objects)
        .groupBy(*BAG)
        .agg(F.count("*").alias("n_objects"), F.max("updated").alias("newest_updated"))
    )


def _tag_objects(objects: DataFrame, file_name: str) -> DataFrame:
    """Objects named ``<bag>/<file_name>``, as ``(bucket, bag, updated)``."""
    suffix = "/" + file_name
    return (
        objects.where(F.col("name").endswith(suffix))
        .select(
            "bucket",
            F.expr(f"left(name, length(name) - {len(suffix)})").alias("bag"),
            "updated",
        )
        .where(F.length("bag") > 0)
    )


def missing_manifests(objects: DataFrame) -> DataFrame:
    """Bags without a ``<bag>/manifest-md5sum.txt`` object, with their payload counts."""
    manifests = _tag_objects(objects, schemas.MANIFEST_NAME).select(*BAG).distinct()
    return (
        discover_bags(objects)
        .join(manifests, BAG, "left_anti")
        .join(_payload_stats(objects), BAG, "left")
        .select(*BAG, F.coalesce("n_objects", F.lit(0)).cast("long").alias("n_objects"))
    )


def stale_manifests(objects: DataFrame) -> DataFrame:
    """Bags whose manifest is older than their newest payload object."""
    manifests = _tag_objects(objects, schemas.MANIFEST_NAME).withColumnRenamed(
        "updated", "manifest_updated"
    )
    newest = _payload_stats(objects).select(*BAG, F.col("newest_updated").alias("newest_payload_updated"))
    return (
        manifests.join(discover_bags(objects), BAG, "left_semi")
        .join(newest, BAG)
        .where(F.col("manifest_updated") < F.col("newest_payload_updated"))
        .select(*BAG, "manifest_updated", "newest_payload_updated")
        .distinct()
    )


def unaudited_bags(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Bags in the store that the ledger has never recorded."""
    recorded = records.select(*BAG).distinct()
    return (
        discover_bags(objects)
        .join(recorded, BAG, "left_anti")
        .join(_payload_stats(objects), BAG)
        .select(*BAG, F.col("n_objects").cast("long").alias("n_objects"), "newest_updated")
    )


def bag_structure_check(objects: DataFrame) -> DataFrame:
    """Layout of each bag in the store.

    Declaration (``bagit.txt``) and manifest present, payload objects, tag
    files directly under the bag, and other objects under it that belong
    to nested bags or loose subdirectories.  Each object is matched to the
    bags above it by exploding its ancestor paths and equi-joining, which
    keeps the work proportional to objects times path depth.
    """
    names = objects.select(*OBJECT).distinct().withColumn("own_bag", bag_of(F.col("name")))
    above = names.select(
        "bucket",
        "name",
        "own_bag",
        F.explode(F.slice(self_and_ancestors(F.col("name")), 1, F.size(F.split("name", "/", -1)) - 1)).alias(
            "bag"
        ),
    )
    bags = discover_bags(objects)
    rest = F.expr("substring(name, length(bag) + 2)")
    under = above.join(bags, BAG).withColumn("rest", rest)
    counts = under.groupBy(*BAG).agg(
        F.max(F.col("name") == F.concat(F.col("bag"), F.lit("/bagit.txt"))).alias("has_bagit"),
        F.max(F.col("name") == F.concat(F.col("bag"), F.lit("/" + schemas.MANIFEST_NAME))).alias(
            "has_manifest"
        ),
        F.count_if(F.col("own_bag").eqNullSafe(F.col("bag"))).alias("n_payload"),
        F.count_if(F.instr("rest", "/") == 0).alias("n_tag"),
        F.count_if((F.instr("rest", "/") > 0) & ~F.col("own_bag").eqNullSafe(F.col("bag"))).alias(
            "n_other"
        ),
    )
    return bags.join(counts, BAG, "left").select(
        *BAG,
        F.coalesce("has_bagit", F.lit(False)).alias("has_bagit"),
        F.coalesce("has_manifest", F.lit(False)).alias("has_manifest"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["n_payload", "n_tag", "n_other"]],
    )
