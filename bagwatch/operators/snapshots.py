"""Snapshots: turning bag payloads into ledger rows for one run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagwatch.functions.checksums import md5_hex
from bagwatch.operators.inventory import bag_payload

BAG = ["bucket", "bag"]
OBJECT = ["bucket", "name"]


def snapshot_records(payload: DataFrame, run_time: datetime) -> DataFrame:
    """One ledger row per payload object, stamped with ``run_time``; the id is dropped."""
    return payload.select(
        "bucket",
        "bag",
        F.col("name").alias("file_name"),
        F.col("size").alias("file_size"),
        F.col("updated").alias("file_updated_date"),
        F.col("crc32c").alias("file_crc32c"),
        F.col("md5sum").alias("file_md5sum"),
        F.lit(run_time).cast("timestamp").alias("fixity_date"),
    )


FILTER_BITS = 1 << 24  # 512 bitmaps of 4 KB: 2 MB, however many keys there are


def may_match(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` without most of those whose ``keys`` are not in ``wanted``.

    A bitmap marks the hashes of all wanted keys.  It has a fixed size, so it is
    sent to every task and ``rows`` stay where they are.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS)) + 1
    marks = (
        wanted.select(place.alias("place"))
        .groupBy(F.bitmap_bucket_number("place").alias("marked_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("marks"))
    )
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("marks", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = rows.join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("marked_bucket"))
    return marked.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns)


def fill_missing_md5(payload: DataFrame, contents: DataFrame) -> DataFrame:
    """Payload with MD5s the listing lacks computed from stored bytes.

    Only objects without an MD5 (composite uploads, undecodable digests) have
    their bytes hashed, where they are read, so that digests and never the bytes
    are shuffled.
    """
    lacking = payload.where(F.col("md5sum").isNull())
    computed = may_match(contents, lacking, OBJECT).select(*OBJECT, md5_hex(F.col("content")).alias("computed_md5sum")).distinct()
    filled = lacking.join(computed, OBJECT, "left").select(
        *[F.col(c) for c in payload.columns if c != "md5sum"],
        F.col("computed_md5sum").alias("md5sum"),
    )
    return payload.where(F.col("md5sum").isNotNull()).unionByName(filled.select(*payload.columns))


@dataclass
class SweepPlan:
    """Everything one run decides, before anything is written."""

    bags: DataFrame  # every bag the run considers
    payload: DataFrame  # payload of the bags that will be snapshotted
    records: DataFrame  # ledger rows the run appends
    skipped: DataFrame  # bags not snapshotted because an object still lacks an MD5
    summary: DataFrame  # bucket, bag, n_records (null when skipped)


def candidate_payload(objects: DataFrame, contents: DataFrame, bags: DataFrame | None = None) -> DataFrame:
    """Payload of the considered bags with missing MD5s filled from contents."""
    considered = None if bags is None else bags.select(*BAG).distinct()
    return fill_missing_md5(bag_payload(objects, considered), contents)


def decide(filled: DataFrame, run_time: datetime, bags: DataFrame | None = None) -> SweepPlan:
    """Split a filled payload into what the run snapshots and what it skips."""
    skipped = filled.where(F.col("md5sum").isNull()).select(*BAG).distinct()
    complete = filled.join(skipped, BAG, "left_anti")
    counts = filled.groupBy(*BAG).agg(F.count("*").alias("n_rows"), F.count_if(F.col("md5sum").isNull()).alias("n_lacking"))
    considered = counts.select(*BAG) if bags is None else bags.select(*BAG).distinct()
    if bags is not None:
        counts = considered.join(counts, BAG, "left")
    n_records = F.when(F.coalesce("n_lacking", F.lit(0)) == 0, F.coalesce("n_rows", F.lit(0)))
    summary = counts.select(*BAG, n_records.cast("long").alias("n_records"))
    return SweepPlan(considered, complete, snapshot_records(complete, run_time), skipped, summary)


def plan_snapshot(
    objects: DataFrame,
    contents: DataFrame,
    run_time: datetime,
    bags: DataFrame | None = None,
) -> SweepPlan:
    """Plan a run over ``objects`` (hex digests), for all bags or the given ones."""
    return decide(candidate_payload(objects, contents, bags), run_time, bags)


def sweep_skips(raw_objects: DataFrame, objects: DataFrame, contents: DataFrame) -> DataFrame:
    """Payload objects that stop their bag from being snapshotted, with the evidence.

    ``objects`` is the scanned listing (hex digests) the run works on.  For
    each payload object still lacking an MD5 after filling from stored bytes
    (so the store holds no bytes for it): its bag and the digest as the
    store listed it, null for composite uploads or a value that does not
    decode.
    """
    filled = candidate_payload(objects, contents)
    lacking = filled.where(F.col("md5sum").isNull()).select(*BAG, "name", "size", "updated")
    listed = raw_objects.select(*OBJECT, F.col("md5_hash").alias("listed_md5_hash")).distinct()
    return lacking.join(listed, OBJECT, "left").select(*BAG, "name", "size", "updated", "listed_md5_hash")
