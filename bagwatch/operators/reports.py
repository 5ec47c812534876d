"""Reports over the fixity ledger and the history views.

Aggregations that need distinct counts are written as successive
``groupBy`` levels (file, then bag, then bucket) so that every level
aggregates partially on the map side; a hot bag or a checksum shared by
many files then shrinks before it is shuffled.  Comparisons between a
run and the run before it are equi-joins on ``(file, version)`` against
``(file, version + 1)``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bagwatch import schemas
from bagwatch.functions.paths import directories, extension, slash_count
from bagwatch.functions.timeutil import instant_from_utc_wall, month_starts, utc, utc_wall
from bagwatch.operators.history import (
    BAG,
    FILE,
    RUN,
    _file_cells,
    _file_rows,
    _in_runs,
    classify,
    current_manifest,
    file_operations,
    latest_runs,
    run_versions,
)

OPS = schemas.FILE_OPERATIONS_COLUMNS


# --------------------------------------------------------------------------
# Per bag and per file
# --------------------------------------------------------------------------


def bag_history(records: DataFrame) -> DataFrame:
    """One line per bag: runs, first and last run, files ever and files held now."""
    runs = run_versions(records).groupBy(*BAG).agg(
        F.count("*").alias("n_runs"),
        F.min("fixity_date").alias("first_fixity_date"),
        F.max("fixity_date").alias("last_fixity_date"),
    )
    ever = (
        records.where(F.col("file_name").isNotNull())
        .select(*FILE)
        .distinct()
        .groupBy(*BAG)
        .agg(F.count("*").alias("n_ever_files"))
    )
    held = (
        current_manifest(records)
        .groupBy(*FILE)
        .agg(F.sum("file_size").alias("bytes"))
        .groupBy(*BAG)
        .agg(F.count("*").alias("n_files"), F.sum("bytes").alias("total_bytes"))
    )
    return runs.join(ever, BAG, "left").join(held, BAG, "left").select(
        *BAG,
        F.col("n_runs").cast("long"),
        "first_fixity_date",
        "last_fixity_date",
        F.coalesce("n_ever_files", F.lit(0)).cast("long").alias("n_ever_files"),
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        F.coalesce("total_bytes", F.lit(0)).cast("long").alias("total_bytes"),
    )


def _bag_last_versions(records: DataFrame) -> DataFrame:
    return run_versions(records).groupBy(*BAG).agg(F.max("version").alias("bag_last_version"))


def file_history_stats(records: DataFrame) -> DataFrame:
    """Life of each file: first and last seen, distinct versions and runs, still held.

    Computed on the per-file histories: the aggregates run on the
    partitioning by file, and a file is current exactly when it has an MD5
    at its bag's latest run.
    """
    held = _file_cells(records, ["fixity_date", "file_md5sum"]).where(F.col("file_md5sum").isNotNull())
    stats = held.groupBy(*FILE).agg(
        F.min("fixity_date").alias("first_seen"),
        F.max("fixity_date").alias("last_seen"),
        F.countDistinct("file_md5sum").alias("n_md5"),
        F.countDistinct("version").alias("n_runs_present"),
        F.max("version").alias("last_version"),
    )
    return stats.join(_bag_last_versions(records), BAG).select(
        *FILE,
        "first_seen",
        "last_seen",
        F.col("n_md5").cast("long"),
        F.col("n_runs_present").cast("long"),
        (F.col("last_version") == F.col("bag_last_version")).alias("is_current"),
    )


def _consecutive(records: DataFrame, columns: list[str], join_on: list[str]) -> DataFrame:
    """Pairs of a file's rows at runs v - 1 and v with all ``columns`` present.

    Built from the per-file histories: a range window over the file's
    versions collects the rows at ``v - 1``, so the comparison needs no
    self-join and no shuffle beyond the one gathering the histories.
    Returns ``fixity_date`` (of run v), the shared ``join_on`` columns and
    ``old_``/``new_`` versions of the others.
    """
    cells = _file_cells(records, ["fixity_date", *columns])
    for c in columns:
        cells = cells.where(F.col(c).isNotNull())
    by_version = Window.partitionBy(*FILE).orderBy("version").rangeBetween(-1, -1)
    previous = F.collect_set(F.struct(*columns)).over(by_version)
    pairs = cells.withColumn("previous", previous).withColumn("old", F.explode("previous"))
    for c in join_on:
        pairs = pairs.where(F.col(c) == F.col(f"old.{c}"))
    others = [c for c in columns if c not in join_on]
    return pairs.select(
        *FILE,
        "fixity_date",
        *join_on,
        *[F.col(f"old.{c}").alias("old_" + c) for c in others],
        *[F.col(c).alias("new_" + c) for c in others],
    )


def silent_corruption(records: DataFrame) -> DataFrame:
    """Checksum changed between consecutive runs while size and update time stayed."""
    pairs = _consecutive(
        records, ["file_size", "file_updated_date", "file_md5sum"], ["file_size", "file_updated_date"]
    )
    return (
        pairs.where(F.col("old_file_md5sum") != F.col("new_file_md5sum"))
        .select(
            *FILE,
            "fixity_date",
            F.col("old_file_md5sum").alias("old_md5sum"),
            F.col("new_file_md5sum").alias("new_md5sum"),
            "file_size",
            "file_updated_date",
        )
        .distinct()
    )


def size_mismatch(records: DataFrame) -> DataFrame:
    """Checksum unchanged between consecutive runs while the recorded size changed."""
    pairs = _consecutive(records, ["file_size", "file_md5sum"], ["file_md5sum"])
    return (
        pairs.where(F.col("old_file_size") != F.col("new_file_size"))
        .select(
            *FILE,
            "fixity_date",
            "file_md5sum",
            F.col("old_file_size").alias("old_size"),
            F.col("new_file_size").alias("new_size"),
        )
        .distinct()
    )


def crc_md5_conflict(records: DataFrame) -> DataFrame:
    """MD5 values recorded with more than one CRC-32C, which equal bytes cannot give."""
    rows = records.where(F.col("file_md5sum").isNotNull() & F.col("file_crc32c").isNotNull())
    crcs = (
        rows.select("file_md5sum", "file_crc32c")
        .distinct()
        .groupBy("file_md5sum")
        .agg(F.count("*").alias("n_crc32c"))
        .where(F.col("n_crc32c") >= 2)
    )
    files = (
        rows.where(F.col("bucket").isNotNull() & F.col("bag").isNotNull() & F.col("file_name").isNotNull())
        .join(crcs, "file_md5sum", "left_semi")
        .select("file_md5sum", *FILE)
        .distinct()
        .groupBy("file_md5sum")
        .agg(F.count("*").alias("n_files"))
    )
    return crcs.join(files, "file_md5sum", "left").select(
        "file_md5sum",
        F.col("n_crc32c").cast("long"),
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
    )


def conflicting_run_rows(records: DataFrame) -> DataFrame:
    """Files that one run recorded with two or more different checksums."""
    return (
        _file_rows(records)
        .where(F.col("file_md5sum").isNotNull())
        .select(*FILE, "fixity_date", "file_md5sum")
        .distinct()
        .groupBy(*FILE, "fixity_date")
        .agg(F.count("*").alias("n_md5"))
        .where(F.col("n_md5") >= 2)
        .select(*FILE, "fixity_date", F.col("n_md5").cast("long"))
    )


# --------------------------------------------------------------------------
# Over file operations
# --------------------------------------------------------------------------


def rename_detection(operations: DataFrame) -> DataFrame:
    """A file deleted and another created with the same checksum in one run of a bag."""
    deleted = operations.where(F.col("operation") == schemas.FILE_DELETED).select(
        *RUN, F.col("file_name").alias("old_name"), F.col("old_md5sum").alias("file_md5sum")
    )
    created = operations.where(F.col("operation") == schemas.FILE_CREATED).select(
        *RUN, F.col("file_name").alias("new_name"), F.col("new_md5sum").alias("file_md5sum")
    )
    return (
        deleted.join(created, [*RUN, "file_md5sum"])
        .where(F.col("old_name") != F.col("new_name"))
        .select(*RUN, "old_name", "new_name", "file_md5sum")
        .distinct()
    )


def resurrected_files(operations: DataFrame) -> DataFrame:
    """Files created again after a deletion, and whether the content came back.

    ``operations`` arrive partitioned by file (as ``file_operations``
    produces them).  Each run of a file is summarised with the checksums it
    removed and created, and a range window over the file's runs carries the
    latest deletion strictly before each creation, so no join is needed.
    """
    deleted, created = F.col("operation") == schemas.FILE_DELETED, F.col("operation") == schemas.FILE_CREATED
    runs = (
        operations.where(deleted | created)
        .groupBy(*FILE, "fixity_date")
        .agg(
            F.collect_set(F.when(deleted, F.col("old_md5sum"))).alias("removed"),
            F.collect_set(F.when(created, F.col("new_md5sum"))).alias("added"),
        )
        .withColumn("deletion", F.when(F.size("removed") > 0, F.struct(F.col("fixity_date").alias("at"), "removed")))
    )
    earlier = (
        Window.partitionBy(*FILE)
        .orderBy(F.unix_micros("fixity_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    returns = runs.withColumn("previous", F.max("deletion").over(earlier)).where(F.col("previous").isNotNull())
    return returns.select(*FILE, "fixity_date", "previous", F.explode("added").alias("new_md5sum")).select(
        *FILE,
        "fixity_date",
        F.col("previous.at").alias("deleted_at"),
        "new_md5sum",
        F.array_contains("previous.removed", F.col("new_md5sum")).alias("same_content"),
    )


def latest_changes(operations: DataFrame, records: DataFrame) -> DataFrame:
    """Changes (not unchanged rows) at each bag's latest run."""
    return (
        operations.where(F.col("operation") != schemas.UNCHANGED)
        .join(latest_runs(records), RUN, "left_semi")
        .select(*OPS)
    )


def change_counts_per_run(operations: DataFrame, runs: DataFrame) -> DataFrame:
    """Created, deleted, new-version and unchanged counts at every run."""
    counts = operations.groupBy(*RUN).agg(
        F.count_if(F.col("operation") == schemas.FILE_CREATED).alias("n_created"),
        F.count_if(F.col("operation") == schemas.FILE_DELETED).alias("n_deleted"),
        F.count_if(F.col("operation") == schemas.NEW_VERSION_UPLOADED).alias("n_new_version"),
        F.count_if(F.col("operation") == schemas.UNCHANGED).alias("n_unchanged"),
    )
    names = ["n_created", "n_deleted", "n_new_version", "n_unchanged"]
    return runs.join(counts, RUN, "left").select(
        *RUN, "version", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in names]
    )


def change_log(operations: DataFrame) -> DataFrame:
    """File operations holding only real changes."""
    return operations.where(F.col("operation") != schemas.UNCHANGED)


def mass_deletion_runs(records: DataFrame, min_prev: int = 10, fraction: float = 0.5) -> DataFrame:
    """Runs in which at least ``fraction`` of the previous run's files disappeared."""
    held = (
        _file_cells(records, ["file_md5sum"])
        .where(F.col("file_md5sum").isNotNull())
        .select(*FILE, "version")
        .distinct()
        .groupBy(*BAG, "version")
        .agg(F.count("*").alias("n_prev"))
        .withColumn("version", F.col("version") + 1)
    )
    deleted = (
        file_operations(records)
        .where(F.col("operation") == schemas.FILE_DELETED)
        .select(*RUN, "file_name")
        .distinct()
        .groupBy(*RUN)
        .agg(F.count("*").alias("n_deleted"))
    )
    return (
        run_versions(records)
        .join(held, [*BAG, "version"])
        .join(deleted, RUN)
        .where((F.col("n_prev") >= min_prev) & (F.col("n_deleted") >= F.lit(fraction) * F.col("n_prev")))
        .select(
            *RUN,
            F.col("n_prev").cast("long"),
            F.col("n_deleted").cast("long"),
            (F.col("n_deleted") / F.col("n_prev")).cast("double").alias("deleted_fraction"),
        )
    )


def deletion_register(records: DataFrame) -> DataFrame:
    """Files once held but no longer: when last seen and when absence was first recorded.

    A file's last sighting is its latest version with an MD5; it is gone
    when that version is not its bag's latest run, and its absence was first
    recorded at the next run.  Everything is found within the per-file
    partitioning; the run table is joined at the end.
    """
    held = _file_cells(records, ["fixity_date", "file_md5sum"]).where(F.col("file_md5sum").isNotNull())
    last = held.withColumn("last_version", F.max("version").over(Window.partitionBy(*FILE)))
    at_last = last.where(F.col("version") == F.col("last_version"))
    gone = at_last.join(_bag_last_versions(records), BAG).where(F.col("version") < F.col("bag_last_version"))
    following = run_versions(records).select(
        *BAG, (F.col("version") - 1).alias("version"), F.col("fixity_date").alias("deleted_at")
    )
    return gone.join(following, [*BAG, "version"], "left").select(
        *FILE,
        F.col("fixity_date").alias("last_seen"),
        "deleted_at",
        F.col("file_md5sum").alias("last_md5sum"),
    )


# --------------------------------------------------------------------------
# States at points in time
# --------------------------------------------------------------------------


def _state_at(records: DataFrame, t: datetime) -> DataFrame:
    """Rows (file name present) of each bag's latest run at or before ``t``."""
    before = _in_runs(records).where(F.col("fixity_date") <= F.lit(t))
    latest = before.groupBy(*BAG).agg(F.max("fixity_date").alias("fixity_date"))
    return before.where(F.col("file_name").isNotNull()).join(latest, RUN, "left_semi")


def changes_between(records: DataFrame, t_from: datetime, t_to: datetime) -> DataFrame:
    """Net change of every file between the archive's states at two times."""
    old = _state_at(records, t_from).select(*FILE, F.col("file_md5sum").alias("old_md5sum")).distinct()
    new = _state_at(records, t_to).select(*FILE, F.col("file_md5sum").alias("new_md5sum")).distinct()
    pairs = old.join(new, FILE, "full_outer").withColumn(
        "operation", classify(F.col("old_md5sum"), F.col("new_md5sum"))
    )
    return (
        pairs.where(F.col("operation").isNotNull() & (F.col("operation") != schemas.UNCHANGED))
        .select(*FILE, "old_md5sum", "new_md5sum", "operation")
        .distinct()
    )


def pending_changes(payload: DataFrame, current: DataFrame) -> DataFrame:
    """What the next run would record as changed, from the listing against the ledger."""
    new = (
        payload.where(F.col("md5sum").isNotNull())
        .select(*BAG, F.col("name").alias("file_name"), F.col("md5sum").alias("new_md5sum"))
        .distinct()
    )
    old = current.select(*FILE, F.col("file_md5sum").alias("old_md5sum")).distinct()
    pairs = old.join(new, FILE, "full_outer").withColumn(
        "operation", classify(F.col("old_md5sum"), F.col("new_md5sum"))
    )
    return (
        pairs.where(F.col("operation").isNotNull() & (F.col("operation") != schemas.UNCHANGED))
        .select(*FILE, "old_md5sum", "new_md5sum", "operation")
        .distinct()
    )


def stale_bags(records: DataFrame, as_of: datetime, max_age: timedelta = timedelta(days=35)) -> DataFrame:
    """Bags whose last run is older than ``max_age`` at ``as_of``."""
    last = run_versions(records).groupBy(*BAG).agg(F.max("fixity_date").alias("last_fixity_date"))
    age = F.floor(
        (F.lit(int(as_of.timestamp() * 1_000_000)) - F.unix_micros("last_fixity_date")) / F.lit(86_400_000_000)
    ).cast("long")
    return last.where(F.col("last_fixity_date") < F.lit(as_of - max_age)).select(
        *BAG, "last_fixity_date", age.alias("age_days")
    )


def scheduled_sweeps(first: datetime, last: datetime, hour: int = 8) -> list[datetime]:
    """The default schedule: the 1st of every month at ``hour``:00 UTC."""
    return [m.replace(hour=hour) for m in month_starts(first, last)]


def missed_sweeps(
    records: DataFrame,
    first: datetime = utc(2024, 1, 1, 8),
    last: datetime = utc(2026, 6, 1, 8),
    hour: int = 8,
) -> DataFrame:
    """Scheduled sweeps a bag did not receive while it was being audited.

    A run covers the sweep scheduled at ``s`` when ``s <= fixity_date <
    s + 1 day``; the ``s`` a run can cover is derived from its own month, so
    the check is an anti-join on ``(bag, s)``.
    """
    schedule = F.array(*[F.lit(s) for s in scheduled_sweeps(first, last, hour)])
    runs = run_versions(records)
    span = runs.groupBy(*BAG).agg(F.min("fixity_date").alias("first"), F.max("fixity_date").alias("last"))
    due = (
        span.select(*BAG, "first", "last", F.explode(schedule).alias("scheduled_time"))
        .where((F.col("first") <= F.col("scheduled_time")) & (F.col("scheduled_time") <= F.col("last")))
    )
    slot = instant_from_utc_wall(F.date_trunc("month", utc_wall(F.col("fixity_date"))) + F.expr(f"interval {hour} hours"))
    covered = (
        runs.withColumn("scheduled_time", slot)
        .where(
            (F.col("fixity_date") >= F.col("scheduled_time"))
            & (F.col("fixity_date") < F.col("scheduled_time") + F.expr("interval 1 day"))
        )
        .select(*BAG, "scheduled_time")
        .distinct()
    )
    return due.join(covered, [*BAG, "scheduled_time"], "left_anti").select(*BAG, "scheduled_time")


def bucket_totals_by_month(
    records: DataFrame, first: datetime = utc(2024, 1, 1), last: datetime = utc(2026, 6, 1)
) -> DataFrame:
    """Files and bytes each bucket held at the end of every month.

    A bag's state at a month end is its latest run by then, so each run is
    the state for the month ends between it and the bag's next run.  Runs
    are summarised once and spread over the months they cover, instead of
    recomputing the manifest for every month.
    """
    months = month_starts(first, last)
    runs = run_versions(records)
    order = Window.partitionBy(*BAG).orderBy("fixity_date")
    spans = runs.withColumn("next_run", F.lead("fixity_date").over(order))
    state = _run_totals(records)
    ends = F.array(
        *[
            F.struct(F.lit(m.date()).alias("month"), F.lit(_next_month(m)).alias("end"))
            for m in months
        ]
    )
    covered = (
        spans.join(state, RUN, "left")
        .select(*BAG, "fixity_date", "next_run", "n_files", "bytes", F.explode(ends).alias("m"))
        .where(
            (F.col("fixity_date") < F.col("m.end"))
            & (F.col("next_run").isNull() | (F.col("next_run") >= F.col("m.end")))
        )
    )
    return (
        covered.groupBy("bucket", F.col("m.month").alias("month"))
        .agg(
            F.count("*").alias("n_bags"),
            F.sum(F.coalesce("n_files", F.lit(0))).alias("n_files"),
            F.sum("bytes").alias("total_bytes"),
        )
        .select(
            "bucket",
            "month",
            F.col("n_bags").cast("long"),
            F.col("n_files").cast("long"),
            F.col("total_bytes").cast("long"),
        )
    )


def _run_totals(records: DataFrame) -> DataFrame:
    """Per run: files held (name and MD5 present) and the bytes of their distinct rows."""
    return (
        _file_rows(records)
        .where(F.col("file_md5sum").isNotNull())
        .select(*schemas.CURRENT_MANIFEST_COLUMNS)
        .distinct()
        .groupBy(*FILE, "fixity_date")
        .agg(F.sum("file_size").alias("bytes"))
        .groupBy(*RUN)
        .agg(F.count("*").alias("n_files"), F.sum("bytes").alias("bytes"))
    )


def bag_run_totals(records: DataFrame) -> DataFrame:
    """Files and bytes each bag held at every one of its runs: the bag's growth curve.

    A run whose rows all lack a name or an MD5 holds 0 files and 0 bytes.
    """
    return run_versions(records).join(_run_totals(records), RUN, "left").select(
        *RUN,
        "version",
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("total_bytes"),
    )


def _next_month(m: datetime) -> datetime:
    return utc(m.year + 1, 1, 1) if m.month == 12 else utc(m.year, m.month + 1, 1)


# --------------------------------------------------------------------------
# Over the current manifest
# --------------------------------------------------------------------------


def bucket_summary(current: DataFrame) -> DataFrame:
    """Bags, files, bytes and latest run per bucket of what the archive holds now."""
    files = current.groupBy(*FILE).agg(F.sum("file_size").alias("bytes"), F.max("fixity_date").alias("last"))
    bags = files.groupBy(*BAG).agg(
        F.count("*").alias("n_files"), F.sum("bytes").alias("bytes"), F.max("last").alias("last")
    )
    return bags.groupBy("bucket").agg(
        F.count("*").cast("long").alias("n_bags"),
        F.sum("n_files").cast("long").alias("n_files"),
        F.sum("bytes").cast("long").alias("total_bytes"),
        F.max("last").alias("last_fixity_date"),
    )


def prefix_rollup(current: DataFrame) -> DataFrame:
    """Files and bytes under every directory prefix, disk-usage style."""
    files = current.groupBy("bucket", "file_name").agg(F.sum("file_size").alias("bytes"))
    exploded = files.select("bucket", "bytes", F.explode(directories(F.col("file_name"))).alias("directory"))
    totals = exploded.groupBy("bucket", "directory").agg(
        F.count("*").cast("long").alias("n_files"), F.sum("bytes").cast("long").alias("total_bytes")
    )
    return totals.select(
        "bucket", "directory", slash_count(F.col("directory")).cast("long").alias("depth"), "n_files", "total_bytes"
    )


def extension_profile(current: DataFrame) -> DataFrame:
    """Files and bytes per lowercased extension in each bucket."""
    return current.groupBy("bucket", extension(F.col("file_name")).alias("extension")).agg(
        F.count("*").cast("long").alias("n_files"), F.sum("file_size").cast("long").alias("total_bytes")
    )


def largest_files(current: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` largest files per bucket, ties with the last one kept.

    ``rank() <= top`` lets Spark keep only the top rows of every partition
    before the shuffle, so a bucket of any size sends at most ``top`` rows
    per task.
    """
    order = Window.partitionBy("bucket").orderBy(F.col("file_size").desc())
    return (
        current.where(F.col("file_size").isNotNull())
        .withColumn("size_rank", F.rank().over(order).cast("long"))
        .where(F.col("size_rank") <= top)
        .select("bucket", "bag", "file_name", "file_size", "file_md5sum", "size_rank")
    )


def duplicate_content(current: DataFrame) -> DataFrame:
    """Checksums held by two or more current files, with copies, bags and bytes."""
    files = current.groupBy("file_md5sum", *FILE).agg(F.sum("file_size").alias("bytes"))
    bags = files.groupBy("file_md5sum", *BAG).agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    return (
        bags.groupBy("file_md5sum")
        .agg(
            F.sum("n").cast("long").alias("n_copies"),
            F.count("*").cast("long").alias("n_bags"),
            F.sum("bytes").cast("long").alias("total_bytes"),
        )
        .where(F.col("n_copies") >= 2)
    )


def replica_divergence(current: DataFrame, primary: str, replica: str) -> DataFrame:
    """Files missing, extra or different in a replica bucket, for bags in both."""
    sides = {}
    for name, bucket in (("primary", primary), ("replica", replica)):
        sides[name] = (
            current.where(F.col("bucket") == bucket)
            .select("bag", "file_name", F.col("file_md5sum").alias(f"{name}_md5sum"))
            .distinct()
        )
    shared = sides["primary"].select("bag").distinct().join(sides["replica"].select("bag").distinct(), "bag")
    pairs = (
        sides["primary"]
        .join(shared, "bag", "left_semi")
        .join(sides["replica"].join(shared, "bag", "left_semi"), ["bag", "file_name"], "full_outer")
    )
    p, r = F.col("primary_md5sum"), F.col("replica_md5sum")
    status = (
        F.when(p.isNotNull() & r.isNull(), "missing_in_replica")
        .when(p.isNull() & r.isNotNull(), "extra_in_replica")
        .when(p != r, "different")
    )
    return pairs.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "bag", "file_name", "primary_md5sum", "replica_md5sum", "status"
    )


def approx_distinct_files(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct file names ever recorded per bucket."""
    return records.groupBy("bucket").agg(
        F.approx_count_distinct("file_name", rsd).cast("long").alias("approx_files")
    )


def approx_size_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of current file sizes per bucket."""
    q = F.percentile_approx("file_size", [0.5, 0.9, 0.99], accuracy)
    return (
        current.where(F.col("file_size").isNotNull())
        .groupBy("bucket")
        .agg(q.alias("q"))
        .select(
            "bucket",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def audit_sample(current: DataFrame, k: int = 5, seed: int = 20260624) -> DataFrame:
    """Current rows of ``min(k, n)`` files drawn uniformly from each bag.

    Each file gets a seeded 64-bit hash as its random key; the ``k``
    smallest keys of a bag form a uniform sample without replacement.
    The ``row_number() <= k`` filter is applied per partition before the
    shuffle, so a large bag sends only ``k`` candidates per task.
    """
    files = current.select(*FILE).distinct()
    key = F.xxhash64(F.lit(seed), "bucket", "bag", "file_name")
    order = Window.partitionBy(*BAG).orderBy(key, "file_name")
    picked = files.withColumn("pick", F.row_number().over(order)).where(F.col("pick") <= k).drop("pick")
    return current.join(picked, FILE, "left_semi").select(*schemas.CURRENT_MANIFEST_COLUMNS)


# --------------------------------------------------------------------------
# Ledger hygiene
# --------------------------------------------------------------------------

HEX32 = r"^[0-9a-f]{32}\z"
HEX8 = r"^[0-9a-f]{8}\z"


def validate_ledger(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ledger rows into ``(clean, quarantined)``; quarantined rows carry ``reasons``.

    Rules, in order: ``null_key``, ``bad_md5``, ``bad_crc``, ``outside_bag``,
    ``bad_size``, ``null_updated``.
    """
    c = F.col
    rules = [
        ("null_key", c("bucket").isNull() | c("bag").isNull() | c("file_name").isNull() | c("fixity_date").isNull()),
        ("bad_md5", c("file_md5sum").isNull() | ~c("file_md5sum").rlike(HEX32)),
        ("bad_crc", c("file_crc32c").isNull() | ~c("file_crc32c").rlike(HEX8)),
        ("outside_bag", ~c("file_name").startswith(F.concat(c("bag"), F.lit("/data/")))),
        ("bad_size", c("file_size").isNull() | (c("file_size") < 0)),
        ("null_updated", c("file_updated_date").isNull()),
    ]
    reasons = F.concat_ws(",", *[F.when(test, F.lit(name)) for name, test in rules])
    checked = records.select(*schemas.LEDGER_COLUMNS).withColumn("reasons", reasons)
    clean = checked.where(c("reasons") == "").drop("reasons")
    return clean, checked.where(c("reasons") != "")


def ledger_dedup(records: DataFrame) -> DataFrame:
    """Every distinct ledger row once; nulls compare equal."""
    return records.select(*schemas.LEDGER_COLUMNS).distinct()


def restore_plan(current: DataFrame, objects: DataFrame) -> DataFrame:
    """Recorded files that the store has lost or changed, each with a copy to restore it from.

    ``current`` is the current manifest and ``objects`` the listing with hex
    digests.  ``state`` is ``missing`` or ``changed``; an object listed without
    an MD5 proves nothing, so its file is left out.  ``n_copies`` counts the
    listed objects with the recorded MD5 anywhere, the first of which is the
    source.
    """
    listed = objects.select("bucket", F.col("name").alias("file_name"), "md5sum").distinct()
    places = listed.groupBy("bucket", "file_name").agg(
        F.collect_set("md5sum").alias("digests"), F.bool_or(F.col("md5sum").isNull()).alias("unproven")
    )
    state = F.when(F.col("digests").isNull(), "missing").when(
        ~F.col("unproven") & ~F.array_contains("digests", F.col("file_md5sum")), "changed"
    )
    lost = (
        current.select(*FILE, "file_md5sum")
        .distinct()
        .join(places, ["bucket", "file_name"], "left")
        .withColumn("state", state)
        .where(F.col("state").isNotNull())
    )
    copies = (
        listed.where(F.col("md5sum").isNotNull())
        .groupBy(F.col("md5sum").alias("file_md5sum"))
        .agg(F.count("*").alias("n_copies"), F.min(F.struct("bucket", "file_name")).alias("source"))
    )
    return lost.join(copies, "file_md5sum", "left").select(
        *FILE,
        "file_md5sum",
        "state",
        F.coalesce("n_copies", F.lit(0)).cast("long").alias("n_copies"),
        F.col("source.bucket").alias("source_bucket"),
        F.col("source.file_name").alias("source_name"),
    )


def relocated_bags(records: DataFrame) -> DataFrame:
    """Bags that moved: one's last holdings are the first holdings of another that starts later.

    Holdings are the distinct ``(path within the bag, MD5)`` of a run.  They are
    compared by their number and the sums of two 64-bit hashes, so no bag's list
    of files is ever gathered in one place.
    """
    ends = run_versions(records).groupBy(*BAG).agg(F.min("fixity_date").alias("first"), F.max("fixity_date").alias("last"))
    inside = F.startswith("file_name", F.concat("bag", F.lit("/")))
    path = F.when(inside, F.expr("substring(file_name, length(bag) + 2)")).otherwise(F.col("file_name"))
    entry = ["path", "file_md5sum"]
    sums = [F.xxhash64(*entry), F.xxhash64(F.lit(1), *entry)]
    held = (
        _file_rows(records)
        .where(F.col("file_md5sum").isNotNull())
        .join(ends, BAG)
        .where("fixity_date in (first, last)")
        .select(*RUN, "first", "last", path.alias("path"), "file_md5sum")
        .distinct()
        .groupBy(*RUN, "first", "last", "path")
        .agg(F.count("*").alias("entries"), *(F.sum(h.cast("decimal(38,0)")).alias(f"sum{i}") for i, h in enumerate(sums)))
        .groupBy(*RUN, "first", "last")
        .agg(F.count("*").alias("n_files"), *(F.sum(c).cast("decimal(38,0)").alias(c) for c in ("entries", "sum0", "sum1")))
    )
    same = ["n_files", "entries", "sum0", "sum1"]
    old = held.where("fixity_date = last").select(*same, F.col("bucket").alias("old_bucket"), F.col("bag").alias("old_bag"), F.col("last").alias("last_fixity_date"))
    new = held.where("fixity_date = first").select(*same, F.col("bucket").alias("new_bucket"), F.col("bag").alias("new_bag"), F.col("first").alias("first_fixity_date"))
    return (
        old.join(new, same)
        .where("first_fixity_date > last_fixity_date")
        .select("old_bucket", "old_bag", "new_bucket", "new_bag", "n_files", "last_fixity_date", "first_fixity_date")
    )
