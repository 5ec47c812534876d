"""The fixity ledger: an append-only table with one row per file per run.

Layout: a Parquet dataset partitioned by ``run_id``.  Every write of a run
goes to a fresh partition, ``run_id=<run>@<token>``, and is then published
by one small file of its own in the catalogue folder ``_runs``, which names
the run's partition.  Readers take the newest partition published for each
run and read only those, so:

* a run is invisible until its write has completed, on any store;
* writers share neither a catalogue file nor a folder, so runs written at the
  same time, by a sweep and a change stream for example, are all kept;
* retrying a run publishes a new partition for it, which replaces its earlier
  attempt instead of duplicating it;
* compaction publishes all its partitions in one file, which also names those
  they replace, so the ledger changes at once and keeps runs added meanwhile.

From time to time a writer merges older catalogue files into one, so opening the
ledger reads the latest merged file and the few after it.  Superseded partitions
stay on disk, unread, until ``remove_stale`` deletes them.  A run must not be
retried while a compaction that covers it is going on.  A plain Parquet folder without a
catalogue (for example an export of an older ledger) is read as it is; the
first append copies its rows into the run ``imported``.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from urllib.parse import unquote

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bagwatch import schemas
from bagwatch.functions.timeutil import utc_month_start
from bagwatch.operators.history import current_manifest, file_operations
from bagwatch.sources import storage

RUN_ID = "run_id"
CATALOGUE = "_runs"
SEPARATOR = "@"
MERGED = ".merged.json"
MERGE_AFTER = 50  # catalogue files that are read one by one before a writer merges them
SETTLED = timedelta(minutes=10)  # much longer than it takes to publish a run

IMPORTED = "imported"
MONTH = "month-"

_WITH_RUN = T.StructType([*schemas.LEDGER.fields, T.StructField(RUN_ID, T.StringType())])


_written: set[str] = set()  # partitions that this process wrote


def _catalogue(path: str) -> str:
    return f"{path.rstrip('/')}/{CATALOGUE}"


@dataclass
class Catalogue:
    """What the catalogue files say: the partition of each run, and since when others are not used."""

    runs: dict[str, str] = field(default_factory=dict)
    retired: dict[str, int] = field(default_factory=dict)  # partition -> nanoseconds since 1970
    settled: set[str] = field(default_factory=set)  # runs merged by month, which cannot be replaced any more

    def add(self, name: str, entry: dict) -> None:
        replaced = set(entry["replaced"])
        gone = {run for run, partition in self.runs.items() if partition in replaced or entry["runs"].get(run, partition) != partition}
        self.retired |= entry.get("retired", {}) | {self.runs.pop(run): int(name[:20]) for run in gone}
        self.runs |= entry["runs"]
        self.settled.update(entry.get("settled", []))


def _catalogue_files(path: str) -> list[str]:
    """The newest merged file, if any, and all files after it."""
    if not storage.exists(_catalogue(path)):
        return []
    fs, folder = storage.filesystem(_catalogue(path))
    names = sorted(i.base_name for i in fs.get_file_info(pafs.FileSelector(folder)) if re.fullmatch(r"\d+-\w+(\.merged)?\.json", i.base_name))
    merged = [i for i, name in enumerate(names) if name.endswith(MERGED)]
    return names[merged[-1] :] if merged else names


def _read_files(path: str, names: list[str]) -> Catalogue:
    fs, folder = storage.filesystem(_catalogue(path))

    def read(name: str) -> dict:
        with fs.open_input_stream(f"{folder}/{name}") as f:
            return json.loads(f.read())

    found = Catalogue()
    with ThreadPoolExecutor(16) as pool:
        for name, entry in zip(names, pool.map(read, names)):
            found.add(name, entry)
    return found


def _write_catalogue_file(path: str, name: str, entry: dict) -> None:
    """Written under a temporary name, then renamed, so that readers never see a part of it."""
    temporary = f"{_catalogue(path)}/.{name}.tmp"
    storage.write_text(temporary, json.dumps(entry))
    storage.rename(temporary, f"{_catalogue(path)}/{name}")


def _publish(path: str, runs: dict[str, str], replaced: list[str] = (), settled: list[str] = ()) -> None:
    """Add one catalogue file, later by name than all that exist."""
    storage.make_dirs(_catalogue(path))
    names = _catalogue_files(path)
    now = max(time.time_ns(), int(names[-1][:20]) + 1 if names else 0)
    _write_catalogue_file(path, f"{now:020d}-{uuid.uuid4().hex}.json", {"runs": runs, "replaced": list(replaced), "settled": list(settled)})
    if len(names) > MERGE_AFTER:
        merge_catalogue(path)


def merge_catalogue(path: str, settled: timedelta = SETTLED) -> None:
    """Merge the catalogue files older than ``settled`` into one.

    The merged file sorts right after the last one that it covers.  A writer that
    has taken a name by then has long published it, so none is passed over.
    """
    before = time.time_ns() - settled // timedelta(microseconds=1) * 1000
    names = [name for name in _catalogue_files(path) if int(name[:20]) < before]
    if len(names) > 1:
        found = _read_files(path, names)
        retired = {partition: at for partition, at in found.retired.items() if partition in _partition_folders(path)}
        name = names[-1].removesuffix(".json").removesuffix(".merged") + MERGED
        _write_catalogue_file(path, name, {"runs": found.runs, "replaced": [], "retired": retired, "settled": sorted(found.settled)})


def _read_catalogue(path: str) -> Catalogue:
    return _read_files(path, _catalogue_files(path))


def published(path: str) -> dict[str, str]:
    """Each committed run and the partition holding it."""
    return _read_catalogue(path).runs


def _partition_folders(path: str) -> dict[str, str]:
    """Every partition on disk, published or not, and its folder."""
    fs, folder = storage.filesystem(path)
    found = fs.get_file_info(pafs.FileSelector(folder, allow_not_found=True))
    return {unquote(i.base_name.removeprefix(f"{RUN_ID}=")): i.path for i in found if i.base_name.startswith(f"{RUN_ID}=")}


def stale_partitions(path: str, grace: timedelta) -> dict[str, str]:
    """Partitions that no reader or writer needs, and their folders.

    These are partitions replaced for at least ``grace``, and those that a writer
    left unpublished and has not touched for as long.  Choose ``grace`` longer
    than any reader or writer runs.
    """
    folders = _partition_folders(path)  # before the catalogue: what is published by now is kept
    found = _read_catalogue(path)
    used, stale = set(found.runs.values()), {}
    for partition, folder in folders.items():
        if partition in used:
            continue
        since = found.retired.get(partition) or storage.last_change(folder)
        if time.time_ns() - since >= grace // timedelta(microseconds=1) * 1000:
            stale[partition] = folder
    return stale


def remove_stale(path: str, grace: timedelta = timedelta(days=7)) -> dict[str, str]:
    """Delete the stale partitions that this process wrote, and return those that others left.

    Only folders that no ledger row is read from are deleted, one by one, so a
    clean-up can break off at any point and be repeated.
    """
    stale = stale_partitions(path, grace)
    for partition in _written & stale.keys():
        fs, folder = storage.filesystem(stale.pop(partition))
        fs.delete_dir(folder)
        _written.discard(partition)
    return stale


def committed_runs(path: str) -> list[str]:
    """Run ids whose write has completed."""
    return sorted(published(path))


def holds_run(path: str, run_id: str) -> bool:
    """Whether the ledger has a run, be it merged with others since."""
    found = _read_catalogue(path)
    return run_id in found.runs or run_id in found.settled


def _partitions(spark: SparkSession, path: str, partitions: list[str]) -> DataFrame:
    """Rows of the named partitions; the others are pruned by name and never opened."""
    return spark.read.schema(_WITH_RUN).parquet(path).where(F.col(RUN_ID).isin(partitions))


def _committed_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the published partitions, with the ``run_id`` partition column."""
    return _partitions(spark, path, sorted(published(path).values()))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Every ledger row as stored, bound by name to the declared schema.

    For a run-partitioned ledger only published partitions are read; the
    filter is on the partition column, so anything else is pruned, not
    scanned.
    """
    if storage.exists(_catalogue(path)):
        if not published(path):
            return spark.createDataFrame([], schemas.LEDGER)
        return _committed_rows(spark, path).select(*schemas.LEDGER_COLUMNS)
    if not storage.has_data(path):
        return spark.createDataFrame([], schemas.LEDGER)
    return spark.read.schema(schemas.LEDGER).parquet(path).select(*schemas.LEDGER_COLUMNS)


def partitions_with_latest_runs(rows: DataFrame, partition: str) -> list:
    """Values of ``partition`` holding some bag's latest run.

    Found from a scan of four columns; the caller then reads only those
    partitions.  The list is never longer than the list of partitions that
    Spark itself keeps to plan the scan.
    """
    index = rows.select("bucket", "bag", "fixity_date", partition).where(
        F.col("bucket").isNotNull() & F.col("bag").isNotNull() & F.col("fixity_date").isNotNull()
    )
    latest = index.groupBy("bucket", "bag").agg(F.max("fixity_date").alias("fixity_date"))
    holders = index.join(latest, ["bucket", "bag", "fixity_date"], "left_semi").select(partition).distinct()
    return [r[partition] for r in holders.collect()]


def read_latest_runs(spark: SparkSession, path: str) -> DataFrame:
    """Ledger rows of the partitions that hold some bag's latest run.

    Current-state reports only look at each bag's latest run.  In a
    run-partitioned ledger those runs sit in the most recent partitions, so
    the latest run of every bag is found from a scan of four columns and
    the ledger is then read with a partition filter on ``run_id``: older
    partitions are never opened.  ``current_manifest`` of the result equals
    that of the whole ledger.  Other layouts are read whole.
    """
    if not storage.exists(_catalogue(path)) or not published(path):
        return read_ledger(spark, path)
    committed = _committed_rows(spark, path)
    keep = partitions_with_latest_runs(committed, RUN_ID)
    return committed.where(F.col(RUN_ID).isin(keep)).select(*schemas.LEDGER_COLUMNS)


def open_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger, creating an empty one where ``path`` is missing or an empty folder."""
    if not storage.exists(_catalogue(path)) and not storage.has_data(path):
        storage.make_dirs(path)
        storage.write_text(f"{path.rstrip('/')}/_schema.json", schemas.LEDGER.json())
        _publish(path, {})
    return read_ledger(spark, path)


def _check_run_id(run_id: str) -> None:
    if not run_id or any(c in run_id for c in "/=" + SEPARATOR) or run_id.startswith(("_", ".")):
        raise ValueError(f"invalid run id {run_id!r}")


def _write_partitions(rows: DataFrame, path: str) -> None:
    (
        rows.select(*schemas.LEDGER_COLUMNS, RUN_ID)
        # Sorted files keep each bag's rows together, so row-group statistics
        # let filters on bucket, bag or file name skip most of a run.
        .sortWithinPartitions("bucket", "bag", "file_name")
        .write.mode("append")
        .partitionBy(RUN_ID)
        .parquet(path)
    )


def append_run(records: DataFrame, path: str, run_id: str) -> None:
    """Add one run to the ledger as a single unit keyed by ``run_id``.

    The rows go to a fresh partition, which is published only after the
    write has committed; writing the same ``run_id`` again replaces that
    run's rows, so a retry after a failure, or a replayed stream batch,
    never duplicates it.  A failed write raises and publishes nothing, and so does
    a run that ``compact_by_month`` has merged with others.
    """
    _check_run_id(run_id)
    if run_id.startswith(MONTH) or run_id in _read_catalogue(path).settled:
        raise ValueError(f"run {run_id!r} is merged by month and cannot be replaced")
    if not storage.exists(_catalogue(path)) and storage.has_data(path):
        adopt_ledger(records.sparkSession, path)
    _write_run(records, path, run_id)


def adopt_ledger(spark: SparkSession, path: str) -> None:
    """Give a plain Parquet folder, or a missing or empty ledger, a catalogue and one run with all its rows."""
    if not storage.exists(_catalogue(path)) or not published(path):
        _write_run(read_ledger(spark, path), path, IMPORTED)


def _write_run(records: DataFrame, path: str, run_id: str) -> None:
    _publish(path, {run_id: write_unpublished(records, path, run_id)})


def write_unpublished(records: DataFrame, path: str, run_id: str) -> str:
    """Write a run's rows to a fresh partition, which no reader sees yet, and return its name."""
    partition = f"{run_id}{SEPARATOR}{uuid.uuid4().hex}"
    # Spark keeps unfinished files below the folder it writes to and clears them
    # at the end, so each run is written to a folder of its own.
    name = "".join(c if c.isalnum() or c in "@.-_" or ord(c) > 127 else f"%{ord(c):02X}" for c in partition)
    rows = records.select(*schemas.LEDGER_COLUMNS).sortWithinPartitions("bucket", "bag", "file_name")
    _written.add(partition)
    rows.write.parquet(f"{path.rstrip('/')}/{RUN_ID}={name}")
    return partition


def read_run(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    """The rows of one published run (none for an empty or unknown run)."""
    partition = published(path).get(run_id)
    if partition is None:
        return spark.createDataFrame([], schemas.LEDGER)
    return _partitions(spark, path, [partition]).select(*schemas.LEDGER_COLUMNS)


def read_with_runs(spark: SparkSession, path: str) -> DataFrame:
    """Ledger rows plus ``run``, the run that holds each (``imported`` for plain ledgers)."""
    if storage.exists(_catalogue(path)):
        if not published(path):
            return spark.createDataFrame([], _WITH_RUN).withColumnRenamed(RUN_ID, "run")
        rows = _committed_rows(spark, path)
        return rows.select(*schemas.LEDGER_COLUMNS, F.split(RUN_ID, SEPARATOR).getItem(0).alias("run"))
    return read_ledger(spark, path).withColumn("run", F.lit(IMPORTED))


def replace_ledger(spark: SparkSession, rows: DataFrame, path: str, run_column: str | None = None) -> None:
    """Replace the whole ledger with ``rows``, published in one catalogue file.

    Each row is filed under the run named in ``run_column`` (``compacted``
    when none is given), so later retries of those runs still replace their
    own rows.  The rows are written to fresh partitions first; the ledger
    changes only when the new catalogue file appears.  ``rows`` must come from
    the runs published when this is called; runs added later are kept.
    """
    replaced = sorted(published(path).values())
    token = uuid.uuid4().hex
    owner = F.col(run_column) if run_column else F.lit("compacted")
    staged = rows.withColumn("_owner", owner).withColumn(RUN_ID, F.concat("_owner", F.lit(SEPARATOR + token)))
    staged = _materialize(staged)
    owners = [r["_owner"] for r in staged.select("_owner").distinct().collect()]
    for owner_id in owners:
        _check_run_id(owner_id)
    _written.update(f"{owner_id}{SEPARATOR}{token}" for owner_id in owners)
    # Few files per run: rows of a run come together, and large runs are split again.
    _write_partitions(staged.hint("rebalance", F.col(RUN_ID)), path)
    _publish(path, {owner_id: f"{owner_id}{SEPARATOR}{token}" for owner_id in owners}, replaced)


def compact_by_month(spark: SparkSession, path: str) -> None:
    """Merge all runs into one partition per UTC month of their run time.

    Rows stay as they are.  Only months that gained runs since the last time are
    written anew, in few files, and the ledger changes at once.  Merged runs cannot
    be replaced any more, so wait until no run will be retried.
    """
    adopt_ledger(spark, path)
    before = published(path)
    loose = {run: partition for run, partition in before.items() if not run.startswith(MONTH)}
    if not loose:
        return
    month = F.concat(F.lit(MONTH), F.coalesce(F.date_format(utc_month_start(F.col("fixity_date")), "yyyy-MM"), F.lit("none")))
    # One value per month, however large the ledger.
    gaining = {r[0] for r in _partitions(spark, path, sorted(loose.values())).select(month).distinct().collect()}
    merged = {**loose, **{run: before[run] for run in gaining & before.keys()}}
    token = uuid.uuid4().hex
    rows = _partitions(spark, path, sorted(merged.values())).drop(RUN_ID)
    found = {run: f"{run}{SEPARATOR}{token}" for run in gaining}
    _written.update(found.values())
    _write_partitions(rows.withColumn(RUN_ID, F.concat(month, F.lit(SEPARATOR + token))).hint("rebalance", F.col(RUN_ID)), path)
    _publish(path, found, sorted(merged.values()), sorted(loose))


def read_by_month(spark: SparkSession, path: str) -> DataFrame:
    """The ledger with ``run_month``, the first day of the month whose partition holds the row (null: none)."""
    month = F.regexp_extract("run", f"^{MONTH}([0-9]{{4}}-[0-9]{{2}})$", 1)
    return read_with_runs(spark, path).withColumn("run_month", F.try_to_date(F.concat(month, F.lit("-01")))).drop("run")


def read_runs_as_of(spark: SparkSession, path: str, as_of: datetime) -> DataFrame:
    """Ledger rows with each bag's latest run at or before ``as_of``, from the partitions that hold one.

    Months after ``as_of`` are never opened; of the others only those with such a
    run are read whole.  Plain ledgers are read whole.
    """
    past = F.col("fixity_date") <= F.lit(as_of)
    if not storage.exists(_catalogue(path)):
        return read_ledger(spark, path).where(past)
    last = f"{MONTH}{as_of.astimezone(timezone.utc):%Y-%m}"
    partitions = [partition for run, partition in sorted(published(path).items()) if not run.startswith(MONTH) or run <= last]
    rows = _partitions(spark, path, partitions).where(past)
    return rows.where(F.col(RUN_ID).isin(partitions_with_latest_runs(rows, RUN_ID))).select(*schemas.LEDGER_COLUMNS)


def _materialize(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back."""
    folder = storage.scratch_dir(df.sparkSession, "ledger-rows")
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def register_views(spark: SparkSession, records: DataFrame) -> None:
    """Expose the ledger and its two history views to SQL."""
    records.createOrReplaceTempView("records")
    current_manifest(records).createOrReplaceTempView("current_manifest")
    file_operations(records).createOrReplaceTempView("file_operations")
