"""Find and remove personal data, and the words that give it away.

Addresses and numbers are found by pattern.  Removing them is not enough if the
words around them identify the same person: following information-theoretic
sanitisation, the whole corpus tells how much a term reveals of each protected
value.  With ``n_ct`` occurrences of the value that have the term near them,
``n_t`` of the term anywhere and ``n_c`` of the value among all ``n`` words,
the term discloses ``log2(n * n_ct / (n_c * n_t))`` of the value's
``log2(n / n_c)`` bits.  Terms that disclose more than a set share of them are
removed wherever they stand.

Everything is a DataFrame expression.  Per match only numbers and a few context
words leave the scan, and term counts are summed before they are exchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bagwatch.llm.tables import numbered, stored
from bagwatch.llm.text_columns import find_matches, match_ends, replace_matches

LOCAL, HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
# A match starts where a run starts, or where the match before ended inside it.
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{HOST}++(?:\.{HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
TERM = "term"
NOT_LETTER = r"[^\p{L}]++"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: from the right, every second digit counts double, less 9 if above 9."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: d.try_cast("int"))
    counted = F.transform(
        F.filter(numbers, lambda d: d.isNotNull()),
        lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d),
    )
    return F.aggregate(counted, F.lit(0), lambda a, b: a + b) % 10 == 0


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) < 4) & (F.coalesce(F.right(p, F.lit(3)).try_cast("int"), F.lit(0)) < 256)),
    "card": lambda v: F.length(_digits(v)).between(13, 19) & _luhn(F.substring(_digits(v), 1, 19)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def private_spans(documents: DataFrame, context: int = 100, support: int = 3, share: float = 0.9) -> tuple[DataFrame, DataFrame]:
    """Spans of personal data and the terms to remove, for ``documents(doc_id, text)``.

    The first table has ``row`` (of ``numbered``), ``doc_id``, ``kind``,
    ``start`` and ``end`` (code points, end exclusive); kinds are those of
    ``PATTERNS`` and ``term``.  The second has ``row`` and ``terms``, the
    disclosing terms in that row's text.  ``context`` is how many characters on
    either side of a value are its context, ``support`` in how many different
    contexts a value and a term must meet before anything is inferred, and
    ``share`` the share of a value's information that a term may disclose.
    Null texts hold nothing; rows that repeat an id keep their own spans.
    """
    rows = documents.select("row", "doc_id", "text")
    found = stored(_find(rows, context), "private-matches")
    terms = stored(_disclosing_terms(rows, found, support, share), "disclosing-terms")
    inside = (
        rows.select("row", F.explode(F.array_distinct(F.split(F.lower("text"), NOT_LETTER))).alias("term"))
        .join(terms, "term")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("term")).alias("terms"))
    )
    inside = stored(inside, "rows-with-terms")
    again = find_matches(rows.join(inside, "row"), term_pattern(F.col("terms"))).select(
        "row", "doc_id", F.lit(TERM).alias("kind"), "nth", F.length("gap").alias("gap_size"), F.length("value").alias("size"), F.lit(True).alias("valid")
    )
    placed = match_ends(found.select(*again.columns).union(again), "row", "kind").where("valid")
    return placed.select("row", "doc_id", "kind", (F.col("end") - F.col("size")).alias("start"), "end"), inside


def term_pattern(terms: Column) -> Column:
    """A pattern for whole words of ``terms`` in any case; terms are letters only."""
    return F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(terms, "|"), F.lit(r")(?!\p{L})"))


def _find(rows: DataFrame, context: int) -> DataFrame:
    """All matches with their sizes; of valid ones also a hash of the value and the text around it."""
    kinds = []
    for kind, pattern in PATTERNS.items():
        found = find_matches(rows, F.lit(pattern)).withColumn("valid", VALID[kind](F.col("value")))
        around = F.concat(F.right("gap", F.lit(context)), F.lit(" "), F.left("after", F.lit(context)))
        kinds.append(
            found.select(
                "row",
                "doc_id",
                F.lit(kind).alias("kind"),
                "nth",
                F.length("gap").alias("gap_size"),
                F.length("value").alias("size"),
                "valid",
                F.when(F.col("valid"), F.xxhash64(F.lit(kind), F.lower("value"))).alias("value"),
                F.when(F.col("valid"), around).alias("context"),
            )
        )
    return reduce(DataFrame.union, kinds)


def _disclosing_terms(rows: DataFrame, found: DataFrame, support: int, share: float) -> DataFrame:
    contexts = found.where("valid").groupBy("value", "context").agg(F.count("*").alias("copies"))
    values = found.where("valid").groupBy("value").agg(F.count("*").alias("n_c"))
    together = (
        contexts.select("value", "copies", F.explode(F.array_distinct(F.split(F.lower("context"), NOT_LETTER))).alias("term"))
        .where("length(term) > 2")
        .groupBy("value", "term")
        .agg(F.count("*").alias("contexts"), F.sum("copies").alias("n_ct"))
        .where(F.col("contexts") >= support)
    )
    counts = (
        rows.select(F.explode(F.split(F.lower("text"), NOT_LETTER)).alias("term"))
        .where("length(term) > 2")
        .groupBy(F.xxhash64("term").alias("of"))
        .agg(F.count("*").alias("n_t"))
    )
    counts = stored(counts, "term-counts")
    words = F.lit(max(counts.agg(F.sum("n_t")).first()[0] or 1, 2))
    disclosed = F.log2(words * F.col("n_ct") / (F.col("n_c") * F.col("n_t")))
    return (
        together.join(values, "value")
        .join(counts, F.xxhash64("term") == F.col("of"))
        .where(disclosed >= share * F.log2(words / F.col("n_c")))
        .select("term")
        .distinct()
    )


def sanitise(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind in angle brackets.

    Disclosing terms become ``<TERM>``.  All other columns and rows stay, null
    texts included.
    """
    rows = numbered(documents)
    _, terms = private_spans(rows.select("row", "given.doc_id", "given.text"))
    joined = rows.join(terms, "row", "left").withColumn("text", F.col("given.text"))
    for kind, pattern in PATTERNS.items():
        joined = replace_matches(joined, pattern, VALID[kind], f"<{kind.upper()}>")
    general = F.regexp_replace("text", term_pattern(F.col("terms")), F.lit("<TERM>"))
    text = F.when(F.col("terms").isNull(), F.col("text")).otherwise(general).alias("text")
    return joined.select(*(text if c == "text" else F.col("given")[c].alias(c) for c in documents.columns))
