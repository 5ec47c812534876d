"""Path expressions over object names.

Object stores have a flat namespace; directories are the text before a
``/``.  A bag is the path above a ``data/`` directory.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The bag of an object: the shortest non-empty X with name = X + '/data/' + ...
BAG_PATTERN = r"(?s)^(.+?)/data/"


def bag_of(name: Column) -> Column:
    """Bag of an object name, or null when the name is under no ``data/``.

    The shortest match is taken, so ``a/data/x/data/f`` belongs to ``a``,
    and a whole ``data`` segment is required: ``metadata/`` and
    ``rawdata/`` are not data directories and a top-level ``data/`` has no
    bag above it.
    """
    return F.nullif(F.regexp_extract(name, BAG_PATTERN, 1), F.lit(""))


def _segments(name: Column) -> Column:
    return F.split(name, "/", -1)


def self_and_ancestors(name: Column) -> Column:
    """Every X such that name = X or name starts with X + '/'.

    These are the name itself and the text before each of its slashes,
    which is what a bag B must be for the name to lie inside it.
    """
    segments = _segments(name)
    return F.transform(
        F.sequence(F.lit(1), F.size(segments)),
        lambda i: F.array_join(F.slice(segments, 1, i), "/"),
    )


def directories(name: Column) -> Column:
    """Every directory containing the name: the text up to and including each '/'."""
    segments = _segments(name)
    return F.when(
        F.size(segments) > 1,
        F.transform(
            F.sequence(F.lit(1), F.size(segments) - 1),
            lambda i: F.concat(F.array_join(F.slice(segments, 1, i), "/"), F.lit("/")),
        ),
    ).otherwise(F.array().cast("array<string>"))


def slash_count(text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, "/", ""))


def extension(name: Column) -> Column:
    """Lowercased text after the last '.' of the last path segment, or ''."""
    last = F.substring_index(name, "/", -1)
    return F.when(
        (F.instr(last, ".") > 0) & ~last.endswith("."),
        F.lower(F.substring_index(last, ".", -1)),
    ).otherwise(F.lit(""))
