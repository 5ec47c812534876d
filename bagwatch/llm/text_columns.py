"""Column expressions over whole texts, all evaluated inside Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """Number of words between blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"{WORD}++")), F.lit(0)).cast("long")


def find_matches(rows: DataFrame, pattern: Column) -> DataFrame:
    """A row for each leftmost non-overlapping match of ``pattern`` in ``text``.

    Adds ``nth`` (0, 1, ... within the row), ``gap`` (text since the match
    before), ``value`` (the matched text) and ``after`` (text up to the next
    match) in place of ``text``.  Rows without a match are dropped early.
    """
    cut = rows.where(F.regexp_like("text", pattern)).withColumn("gaps", F.split("text", pattern, -1))
    found = F.arrays_zip(
        F.slice("gaps", 1, F.size("gaps") - 1).alias("gap"),
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("value"),
        F.slice("gaps", F.lit(2), F.size("gaps")).alias("after"),
    )
    kept = [c for c in rows.columns if c != "text"]
    return cut.select(*kept, F.posexplode(found).alias("nth", "m")).select(*kept, "nth", "m.gap", "m.value", "m.after")


def match_ends(found: DataFrame, *keys: str) -> DataFrame:
    """Add ``end``, where a match ends in its text, by a running sum over ``gap_size`` and ``size``."""
    so_far = Window.partitionBy(*keys).orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    return found.withColumn("end", F.sum(F.col("gap_size").cast("long") + F.col("size")).over(so_far))


def replace_matches(rows: DataFrame, pattern: str, valid: Callable[[Column], Column], label: str) -> DataFrame:
    """``rows`` with every match of ``pattern`` in ``text`` that is valid replaced by ``label``."""
    gaps = F.split("text", pattern, -1)
    values = F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), lambda v: F.when(valid(v), F.lit(label)).otherwise(v))
    joined = F.array_join(F.transform(F.arrays_zip(gaps.alias("gap"), values.alias("value")), lambda m: F.concat(m["gap"], F.coalesce(m["value"], F.lit("")))), "")
    return rows.withColumn("text", F.when(F.regexp_like("text", F.lit(pattern)), joined).otherwise(F.col("text")))
