"""Bring back what was lost: the ledger from manifests or an export, and files from surviving copies."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagwatch import schemas
from bagwatch.functions.checksums import md5_hex
from bagwatch.functions.events import single_json
from bagwatch.functions.timeutil import utc
from bagwatch.operators import history, inventory, manifests
from bagwatch.plans.jobs import materialize
from bagwatch.plans.packages import hash_written, write_files
from bagwatch.sources import ledger, storage
from bagwatch.sources.tables import ArchiveTables

FORMS = {"bigint": "[+-]?[0-9]+", "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? UTC"}


@dataclass
class Recovery:
    records: DataFrame  # the new ledger
    undated: DataFrame  # bags without a manifest object, which have no run
    unreadable: DataFrame  # manifest lines that hold no name and MD5


def recover_ledger(lines: DataFrame, raw_objects: DataFrame, path: str) -> Recovery:
    """Write a new ledger at ``path`` from the manifests stored in the bags and the store's listing."""
    records, undated = manifests.recovered_records(lines, inventory.normalize_checksums(raw_objects))
    ledger.append_run(records, path, "recovered")
    return Recovery(ledger.read_ledger(lines.sparkSession, path), undated, manifests.parse_lines(lines)[1])


def ledger_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A ledger rebuilt from the stored manifests, one run per bag."""
    tables = ArchiveTables(spark, tables_dir)
    return recover_ledger(tables.manifest_lines(), tables.raw_objects(), f"{storage.scratch_dir(spark, 'recovered')}/ledger").records


def parse_export(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger rows and bad lines of an export ``lines(value)`` with one JSON object per line.

    Keys are ledger columns, in any order; a missing key is null and other keys are
    ignored.  Sizes are whole numbers and times read like
    ``2025-07-01 08:00:03.417 UTC``.  A line that is not one JSON object, or that
    has a size or time of another form, is bad as a whole.
    """
    text = F.when(F.is_valid_utf8("value"), F.col("value"))
    names = ", ".join(f"{c} string" for c in schemas.LEDGER_COLUMNS)
    is_object = single_json(text).isNotNull() & F.json_object_keys(text).isNotNull()
    # Exploded, since the optimizer would otherwise read a line's JSON again wherever a column is used.
    parsed = lines.select("value", F.explode(F.array(F.struct(is_object.alias("good"), F.from_json(text, names).alias("given")))).alias("line"))
    columns, good = [], F.col("line.good")
    for field in schemas.LEDGER.fields:
        kind, given = field.dataType.simpleString(), F.col("line.given")[field.name]
        value = given.try_cast(field.dataType)
        if kind in FORMS:
            good = good & (given.isNull() | (F.regexp_like(given, F.lit(rf"\A{FORMS[kind]}\z")) & value.isNotNull()))
        columns.append(value.alias(field.name))
    checked = parsed.select("value", F.coalesce(good, F.lit(False)).alias("good"), *columns)
    return checked.where("good").select(*schemas.LEDGER_COLUMNS), checked.where("not good").select("value")


def import_ledger(spark: SparkSession, export: str, ledger_path: str, quarantine: str) -> str:
    """Append an export (text files of JSON lines) to the ledger as one run, and return the run's id.

    The id is made from the lines themselves, in any order, so importing the same
    export again changes nothing.  Bad lines are added unchanged to the text
    table ``quarantine`` before the run is published; only an import that broke
    off in between can list them again.
    """
    lines = spark.read.text(export, lineSep="\n")
    hashes = [F.sum(F.xxhash64(F.lit(i), "value").cast("decimal(38,0)")) for i in (0, 1)]
    found = lines.agg(F.count("*"), *hashes).first()
    run_id = "import-" + "-".join(f"{int(v or 0) % (1 << 64):x}" for v in found)
    if not ledger.holds_run(ledger_path, run_id):
        records, bad = parse_export(lines)
        bad.write.mode("append").text(quarantine, lineSep="\n")
        ledger.append_run(records, ledger_path, run_id)
    return run_id


def restore_files(manifest: DataFrame, contents: DataFrame, root: str) -> DataFrame:
    """Write every file of a manifest whose bytes survive, under whatever name, to ``<root>/<bucket>/<file_name>``.

    ``state`` is ``restored``, ``ambiguous`` where the manifest has several MD5s
    for the file, or ``no_copy``.  Names that no file tree can hold are left out.
    Files appear complete or not at all, and ``n_bytes`` is read back from them.
    """
    names = manifest.select("bucket", F.col("file_name").alias("name"), "file_md5sum")
    files = names.groupBy("bucket", "name").agg(F.min("file_md5sum").alias("file_md5sum"), (F.min("file_md5sum") != F.max("file_md5sum")).alias("ambiguous"))
    files = materialize(files, "to-restore")
    files = materialize(files.join(inventory.unstorable_names(files), ["bucket", "name"], "left_anti"), "storable")
    wanted = files.where("not ambiguous").select("bucket", "file_md5sum", "name")

    # One stored object is the source of each MD5, so that equal bytes are sent once.
    place = F.struct("bucket", "name", "updated")
    digests = materialize(contents.select(md5_hex(F.col("content")).alias("file_md5sum"), place.alias("place")), "digests")
    sources = digests.join(wanted, "file_md5sum", "left_semi").groupBy("file_md5sum").agg(F.min("place").alias("place"))
    held = contents.select(place.alias("place"), "content").join(sources, "place").where(md5_hex(F.col("content")) == F.col("file_md5sum"))
    rows = wanted.join(held, "file_md5sum").select("bucket", "file_md5sum", "name", "content")
    written = materialize(rows.mapInArrow(write_files(root), "bucket string, file_md5sum string, name string"), "restored").distinct()

    sizes = hash_written(written, root).withColumnRenamed("md5sum", "file_md5sum")
    state = F.when(F.col("ambiguous"), "ambiguous").when(F.col("n_bytes").isNotNull(), "restored").otherwise("no_copy")
    return files.join(sizes, ["bucket", "name", "file_md5sum"], "left").select(
        "bucket", F.col("name").alias("file_name"), state.alias("state"), F.when(~F.col("ambiguous"), F.col("file_md5sum")).alias("file_md5sum"), "n_bytes"
    )


def restore_as_of(spark: SparkSession, tables_dir: str, as_of: datetime = utc(2025, 7, 1)) -> DataFrame:
    """Restore the archive as it stood at ``as_of`` to a scratch folder; one row per file."""
    tables = ArchiveTables(spark, tables_dir)
    manifest = history.manifest_as_of(tables.ledger_as_of(as_of), as_of)
    return restore_files(manifest, tables.contents(), storage.scratch_dir(spark, "restored-files"))
