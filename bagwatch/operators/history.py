"""History views over the fixity ledger.

The ledger stores full snapshots, not deltas: a run is the set of rows
sharing ``(bucket, bag, fixity_date)``, and a deletion is never stored but
inferred from a file's absence in a later run.

Versions number each bag's runs from 1 in time order.  The views are built
without the file x run grid wherever the result allows it, so their cost
follows the size of the ledger rather than files ever seen times runs:

* ``current_manifest`` keeps the rows of each bag's latest run with a
  semi-join against one row per bag;
* ``file_operations`` gathers each file's history with one shuffle and pairs its
  checksums at each run with those at the run before inside that history;
* only ``running_manifest`` materialises the grid, because the grid is
  what it returns.

Exact repeated ledger rows are removed by a distinct before any join, so a
group of copies collapses during the map-side partial aggregation instead
of travelling through the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bagwatch import schemas

BAG = ["bucket", "bag"]
FILE = ["bucket", "bag", "file_name"]
RUN = ["bucket", "bag", "fixity_date"]


def _in_runs(records: DataFrame) -> DataFrame:
    """Ledger rows that belong to a run: bucket, bag and run time all present."""
    return records.where(
        F.col("bucket").isNotNull() & F.col("bag").isNotNull() & F.col("fixity_date").isNotNull()
    )


def _file_rows(records: DataFrame) -> DataFrame:
    return _in_runs(records).where(F.col("file_name").isNotNull())


def run_versions(records: DataFrame) -> DataFrame:
    """One row per run: ``bucket, bag, fixity_date, version`` (1-based, no gaps).

    A row with a null file name still makes a run.  Each bag's distinct run
    times are gathered in one shuffle (the partial ``collect_set`` removes
    repeats map-side) and numbered in order; a bag has one entry per run,
    however many files it holds.
    """
    return _run_dates(records).select(*BAG, F.posexplode("dates").alias("position", "fixity_date")).select(
        *BAG, "fixity_date", (F.col("position") + 1).cast("long").alias("version")
    )


def _run_dates(records: DataFrame) -> DataFrame:
    """One row per bag: ``dates``, its distinct run times in order."""
    return _in_runs(records).groupBy(*BAG).agg(F.sort_array(F.collect_set("fixity_date")).alias("dates"))


def _following_runs(records: DataFrame) -> DataFrame:
    """One row per run: ``bucket, bag, fixity_date, next_run``, the bag's run after it (null: none)."""
    runs = F.transform("dates", lambda d, i: F.struct(d.alias("fixity_date"), F.get("dates", i + 1).alias("next_run")))
    return _run_dates(records).select(*BAG, F.inline(runs))


def with_versions(records: DataFrame) -> DataFrame:
    """Every ledger row of a run, repeats kept, tagged with its run's version."""
    return _in_runs(records).join(run_versions(records), RUN).select(
        *schemas.LEDGER_COLUMNS, "version"
    )


def classify(old: Column, new: Column) -> Column:
    """Operation label for a pair of checksums; null for two nulls."""
    return (
        F.when(old == new, F.lit(schemas.UNCHANGED))
        .when(old.isNull() & new.isNotNull(), F.lit(schemas.FILE_CREATED))
        .when(old.isNotNull() & new.isNull(), F.lit(schemas.FILE_DELETED))
        .when(old != new, F.lit(schemas.NEW_VERSION_UPLOADED))
    )


def latest_runs(records: DataFrame) -> DataFrame:
    """One row per bag: ``bucket, bag, fixity_date`` of its latest run."""
    return _in_runs(records).groupBy(*BAG).agg(F.max("fixity_date").alias("fixity_date"))


def recent_rows(records: DataFrame, runs: int) -> DataFrame:
    """Ledger rows of each bag's last ``runs`` runs."""
    dates = _in_runs(records).groupBy(*BAG).agg(F.sort_array(F.collect_set("fixity_date"), asc=False).alias("dates"))
    recent = dates.select(*BAG, F.explode(F.slice("dates", 1, runs)).alias("fixity_date"))
    return _in_runs(records).join(recent, RUN, "left_semi")


def current_manifest(records: DataFrame, match_on: str = "bag") -> DataFrame:
    """What the archive holds now.

    The distinct rows of each bag's latest run that have a file name and an
    MD5.  Files are matched on ``(bucket, bag, file_name)``; with
    ``match_on="file_name"`` the history is matched on the name alone, as
    older deployments of this view did (see ``current_manifest_by_name``).
    A bag whose files all vanished keeps its last files, since an empty run
    leaves no rows.
    """
    if match_on == "file_name":
        return current_manifest_by_name(records)
    if match_on != "bag":
        raise ValueError("match_on must be 'bag' or 'file_name'")
    held = _file_rows(records).where(F.col("file_md5sum").isNotNull())
    # Grouping without the run time shuffles once more, by file, so a large bag spreads over all tasks.
    keys = [c for c in schemas.CURRENT_MANIFEST_COLUMNS if c != "fixity_date"]
    return (
        held.join(latest_runs(records), RUN, "left_semi")
        .groupBy(*keys)
        .agg(F.max("fixity_date").alias("fixity_date"))
        .select(*schemas.CURRENT_MANIFEST_COLUMNS)
    )


def manifest_as_of(records: DataFrame, as_of: datetime) -> DataFrame:
    """The current manifest as it stood at ``as_of``: time travel over the ledger."""
    return current_manifest(records.where(F.col("fixity_date") <= F.lit(as_of)))


def content_timeline(records: DataFrame) -> DataFrame:
    """When each file held which content: one row per unbroken stretch of runs.

    ``valid_from`` is the stretch's first run and ``valid_to`` the bag's first
    run after it, null while the content is still there.  Each run's successor
    is looked up once, together with its version; the stretches of a file are
    then found on the partitioning its runs were gathered with.
    """
    following = F.lead("fixity_date").over(Window.partitionBy(*BAG).orderBy("version"))
    runs = run_versions(records).withColumn("next_run", following)
    content = [*FILE, "file_md5sum"]
    run = F.struct("version", "fixity_date", "next_run")
    held = (
        _file_rows(records)
        .where(F.col("file_md5sum").isNotNull())
        .join(runs, RUN)
        .groupBy(*content)
        .agg(F.array_sort(F.collect_set(run)).alias("runs"))
    )
    return (
        held.select(*content, F.posexplode("runs").alias("nth", "run"))
        .groupBy(*content, (F.col("run.version") - F.col("nth")).alias("stretch"))
        .agg(
            F.min("run.fixity_date").alias("valid_from"),
            F.max_by("run.next_run", "run.version").alias("valid_to"),
            F.count("*").alias("n_runs"),
        )
        .drop("stretch")
    )


def file_histories(records: DataFrame, columns: list[str]) -> DataFrame:
    """One row per file: ``hist``, the distinct ``(version, *columns)`` of its rows.

    This is the only shuffle of the file history: it is keyed by the file,
    so a large bag spreads over all tasks, and the partial ``collect_set``
    removes repeated rows before they leave the map side.  A file's history
    holds at most one entry per run and checksum, so it stays small.
    """
    rows = _file_rows(records).join(run_versions(records), RUN).select(*FILE, "version", *columns)
    entry = F.struct(F.col("version"), *[F.col(c) for c in columns])
    return rows.groupBy(*FILE).agg(F.sort_array(F.collect_set(entry)).alias("hist"))


def _file_cells(records: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct ``(file, version, *columns)`` rows, hash-partitioned by file.

    The rows come back out of ``file_histories`` without another shuffle,
    so windows over a file's versions run on the partitioning the history
    was gathered with.
    """
    entries = file_histories(records, columns).select(*FILE, F.explode("hist").alias("h"))
    return entries.select(*FILE, F.col("h.version").alias("version"), *[F.col(f"h.{c}").alias(c) for c in columns])


def file_operations(records: DataFrame, match_on: str = "bag") -> DataFrame:
    """What happened to each file at each run, against the bag's previous run.

    At each run the checksums of a file (nulls included) are paired with those
    at the bag's run before; a missing side counts as a single null.  Pairs
    give ``''`` (unchanged, kept), ``FILE_CREATED``, ``FILE_DELETED`` or
    ``NEW_VERSION_UPLOADED``; two nulls give no row.

    Each file's history is shuffled once and stays one row until its pairs are
    known, so no task sorts the ledger's rows.  Every entry carries the bag's next
    run, where a deletion is reported if the file has no row there.
    """
    if match_on == "file_name":
        return file_operations_by_name(records)
    if match_on != "bag":
        raise ValueError("match_on must be 'bag' or 'file_name'")
    entry = F.struct(F.col("fixity_date").alias("run"), F.col("next_run").alias("next"), "file_md5sum")
    histories = (
        _file_rows(records)
        .join(_following_runs(records), RUN)
        .groupBy(*FILE)
        .agg(F.sort_array(F.collect_set(entry)).alias("hist"))
    )
    return (
        _with_pairs(histories)
        .withColumnRenamed("run", "fixity_date")
        .withColumn("operation", classify(F.col("old_md5sum"), F.col("new_md5sum")))
        .where(F.col("operation").isNotNull())
        .select(*schemas.FILE_OPERATIONS_COLUMNS)
    )


def running_manifest(records: DataFrame) -> DataFrame:
    """Every file a bag ever held against every run of that bag.

    Each (file, run) cell carries the distinct ``(file_size,
    file_updated_date, file_md5sum)`` of the file at that run, or one
    all-null triple where it was absent.  The grid is the result, so it is
    built here, but from the per-file histories: the grid rows of a file
    are generated next to its history (the run table is joined by
    broadcast when it is small) and both are grouped per cell within the
    file's partition.
    """
    columns = ["file_size", "file_updated_date", "file_md5sum"]
    runs = run_versions(records)
    cells = _file_cells(records, columns)
    grid = cells.select(*FILE).distinct().join(runs, BAG).select(
        *FILE, "version", "fixity_date", F.lit(None).cast("struct<file_size:bigint,file_updated_date:timestamp,file_md5sum:string>").alias("values")
    )
    held = cells.select(
        *FILE, "version", F.lit(None).cast("timestamp").alias("fixity_date"), F.struct(*columns).alias("values")
    )
    per_cell = grid.unionByName(held).groupBy(*FILE, "version").agg(
        F.max("fixity_date").alias("fixity_date"), F.collect_set("values").alias("values")
    )
    return per_cell.select(
        "version", *FILE, "fixity_date", F.explode_outer("values").alias("v")
    ).select(
        "version", *FILE, "v.file_size", "v.file_updated_date", "fixity_date", "v.file_md5sum"
    )


def name_histories(records: DataFrame, columns: list[str]) -> DataFrame:
    """One row per file name: ``hist`` of ``(version, *columns)`` over every bag, and its ``bags``.

    Versions are each row's version in its own bag.  One shuffle keyed by the
    name gathers both arrays; a name occurs in few bags (one per bucket that
    repeats the path), so ``bags`` stays small.
    """
    rows = _file_rows(records).join(run_versions(records), RUN)
    entry = F.struct(F.col("version"), *[F.col(c) for c in columns])
    return rows.groupBy("file_name").agg(
        F.sort_array(F.collect_set(entry)).alias("hist"),
        F.collect_set(F.struct("bucket", "bag")).alias("bags"),
    )


def current_manifest_by_name(records: DataFrame) -> DataFrame:
    """Current manifest that matches history on the file name alone.

    Compatible with consumers of views that ignored bucket and bag when
    matching files: per file name the rows at the greatest version any of
    its bags reached are kept, with metadata taken from any row with that
    name and version.  Equals ``current_manifest`` when every file name
    occurs in one bag only.
    """
    columns = ["file_size", "file_updated_date", "file_md5sum"]
    last = run_versions(records).groupBy(*BAG).agg(
        F.max("version").alias("last_version"), F.max("fixity_date").alias("fixity_date")
    )
    names = name_histories(records, columns)
    per_bag = names.select("file_name", "hist", F.explode("bags").alias("b")).select(
        "file_name", "hist", F.col("b.bucket").alias("bucket"), F.col("b.bag").alias("bag")
    ).join(last, BAG)
    best = F.max("last_version").over(Window.partitionBy("file_name"))
    kept = per_bag.withColumn("best", best).where(F.col("last_version") == F.col("best"))
    values = kept.select(
        *BAG,
        "file_name",
        "fixity_date",
        F.explode(F.filter("hist", lambda h: h["version"] == F.col("best"))).alias("h"),
    )
    return (
        values.where(F.col("h.file_md5sum").isNotNull())
        .select(
            *BAG,
            "file_name",
            F.col("h.file_size").alias("file_size"),
            F.col("h.file_updated_date").alias("file_updated_date"),
            "fixity_date",
            F.col("h.file_md5sum").alias("file_md5sum"),
        )
        .distinct()
    )


def _with_pairs(histories: DataFrame) -> DataFrame:
    """Checksum pairs of each history: ``run, old_md5sum, new_md5sum`` in place of ``hist``.

    ``hist`` holds distinct ``(run, next, file_md5sum)`` in order, where ``next`` is
    the run after ``run`` (null: none).  Checksums are paired with those of the run
    before, or with a null where it has none; where ``next`` has no entry, they are
    paired with a null there.  The work grows with the length of the history.
    """
    none = F.lit(None).cast("string")
    size = F.size("hist")
    # Entries of one run stand together; a run starts where the entry before has another one.
    starts = F.filter(
        F.sequence(F.lit(0), size - 1), lambda i: ~F.get("hist", i - 1)["run"].eqNullSafe(F.get("hist", i)["run"])
    )

    def gathered(start: Column, nth: Column) -> Column:
        entries = F.slice("hist", start + 1, F.coalesce(F.get("starts", nth + 1), size) - start)
        first = F.get("hist", start)
        return F.struct(
            first["run"].alias("run"), first["next"].alias("next"), F.transform(entries, lambda e: e["file_md5sum"]).alias("md5sums")
        )

    def pair(run: Column, old: Column, new: Column) -> Column:
        return F.struct(run.alias("run"), old.alias("old_md5sum"), new.alias("new_md5sum"))

    def pairs(here: Column, nth: Column) -> Column:
        before, after = F.get("runs", nth - 1), F.get("runs", nth + 1)
        previous = F.when(before["next"] == here["run"], before["md5sums"]).otherwise(F.array(none))
        changes = F.transform(
            here["md5sums"], lambda new: F.transform(previous, lambda old: pair(here["run"], old, new))
        )
        gone = here["next"].isNotNull() & ~after["run"].eqNullSafe(here["next"])
        deletions = F.when(gone, F.transform(here["md5sums"], lambda old: pair(here["next"], old, none)))
        return F.concat(F.flatten(changes), F.coalesce(deletions, F.array()))

    keys = [c for c in histories.columns if c != "hist"]
    runs = histories.withColumn("starts", starts).withColumn("runs", F.transform("starts", gathered))
    return runs.select(*keys, F.explode(F.flatten(F.transform("runs", pairs))).alias("p")).select(*keys, "p.*")


def file_operations_by_name(records: DataFrame) -> DataFrame:
    """File operations that match history on file name and version alone.

    Compatible with consumers of views that ignored bucket and bag:
    checksums at ``(file_name, v)`` are collected from every bucket and
    bag, where ``v`` is each row's version in its own bag, and every bag
    holding the name reports the pair at each of its runs ``v``.  Pairs are
    derived once per name from its history and then attached to the name's
    bags that have a run ``v``.
    """
    names = name_histories(records, ["file_md5sum"])
    entries = F.transform(
        "hist", lambda h: F.struct(h["version"].alias("run"), (h["version"] + 1).alias("next"), h["file_md5sum"].alias("file_md5sum"))
    )
    pairs = _with_pairs(names.withColumn("hist", entries)).withColumnRenamed("run", "version")
    per_bag = pairs.select(
        "file_name", "version", "old_md5sum", "new_md5sum", F.explode("bags").alias("b")
    ).select(F.col("b.bucket").alias("bucket"), F.col("b.bag").alias("bag"), "file_name", "version", "old_md5sum", "new_md5sum")
    return (
        per_bag.join(run_versions(records), [*BAG, "version"])
        .withColumn("operation", classify(F.col("old_md5sum"), F.col("new_md5sum")))
        .where(F.col("operation").isNotNull())
        .select(*schemas.FILE_OPERATIONS_COLUMNS)
    )
