"""Detect licence statements in whole texts with ordered signature rules.

A text is reduced to its words.  One scan for keywords decides which texts are
looked at further; each of them meets only the rules whose keyword it holds.
Of overlapping detections the one that contains the other wins, and of equal
ones the one whose rule comes first.  All of it is DataFrame expressions; rules
are a small table of fixed size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bagwatch.llm.license_rules import BASE, license_rules
from bagwatch.llm.tables import stored
from bagwatch.llm.text_columns import find_matches, match_ends

SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def license_texts(documents: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``n_words`` and, where a keyword occurs, ``text`` as lower-case words between single blanks."""
    # Most rules name a licence, so that one stem stands for their keywords.
    keywords = sorted({"licen" if "licen" in rule[2] and not rule[2].startswith("(?:the )?un") else rule[1] for rule in BASE + license_rules()})
    needed = [k for k in keywords if not any(other != k and k.startswith(other) for other in keywords)]
    gate = "(?i)(?<![0-9a-z])(?:" + "|".join(k.replace(" ", f"{SEPARATOR}++") for k in needed) + ")"
    count = F.regexp_count("text", F.lit(f"{LETTER}++"))
    words = F.concat(F.lit(" "), F.regexp_replace(F.translate("text", UPPER, LOWER), f"{SEPARATOR}++", " "), F.lit(" "))
    return documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.coalesce(count, F.lit(0)).cast("long").alias("n_words"),
        F.when(F.regexp_like("text", F.lit(gate)), F.regexp_replace(words, "  ++", " ")).alias("text"),
    )


def detect_licenses(texts: DataFrame) -> DataFrame:
    """Detections in ``license_texts``: ``row``, ``label``, ``base``, ``score``, ``first`` and ``last`` word (from 0).

    Phrases of ``BASE`` are always reported, all others only if no other
    detection contains them.
    """
    spark = texts.sparkSession
    rules = [(i, i < len(BASE), *rule) for i, rule in enumerate(BASE + license_rules())]
    table = spark.createDataFrame(rules, "priority int, base boolean, label string, keyword string, pattern string, score double")
    held = F.filter(F.array(*(F.lit(k) for k in sorted({r[3] for r in rules}))), lambda k: F.contains("text", k))
    met = texts.where("text is not null").select("row", "text", F.explode(held).alias("keyword")).join(table, "keyword")
    pattern = F.concat(F.lit("(?<= )(?:"), F.col("pattern"), F.lit(")(?= )"))
    blanks = lambda text: F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    found = find_matches(met.withColumn("wanted", pattern), F.col("wanted")).select(
        "row", "priority", "base", "label", "score", "nth", blanks(F.col("gap")).alias("gap_size"), blanks(F.col("value")).alias("size")
    )
    placed = match_ends(found, "row", "priority").select(
        "row", "priority", "base", "label", "score", (F.col("end") - F.col("size") - 1).alias("first"), (F.col("end") - 1).alias("last")
    )
    earlier = Window.partitionBy("row").orderBy("first", F.desc("last"), "base", "priority").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("reach", F.max("last").over(earlier)).where("base or reach is null or last > reach").drop("reach", "priority")


def license_report(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents(doc_id, text)``.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word`` of the base
    phrases; ``base_labels`` and ``labels``, distinct, sorted and joined by
    commas; ``score``, the highest of any detection.  Null and empty texts have
    no words and no labels.
    """
    texts = stored(license_texts(documents), "license-texts")
    base = F.col("base")
    found = (
        detect_licenses(texts)
        .groupBy("row")
        .agg(
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("first"))).alias("first_word"),
            F.max(F.when(base, F.col("first"))).alias("last_word"),
            F.array_join(F.sort_array(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
            F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
            F.max("score").alias("score"),
        )
    )
    none = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return texts.select("row", "doc_id", "n_words").join(found, "row", "left").fillna(none).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )
