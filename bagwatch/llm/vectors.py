"""Arrays of numbers in Arrow columns as NumPy matrices."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id whose ``embedding`` is not null or empty and holds only finite numbers, as doubles, with its ``size``."""
    numbers = vectors.where("vec_id is not null").withColumn("vec_id", F.col("vec_id").cast("long")).withColumn(
        "embedding", F.col("embedding").cast("array<double>")
    )
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return numbers.withColumn("size", F.size("embedding")).where((F.col("size") > 0) & finite)


def whole_components(embedding: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, as doubles.

    ``floor`` returns 64-bit numbers; doubles above 2 ** 52 are whole as they are.
    """
    return F.transform(embedding, lambda x: F.when(F.abs(x * scale) < 1 << 52, F.floor(x * scale).cast("double")).otherwise(x * scale))


def matrix(column) -> np.ndarray:
    """A column of equally long arrays of doubles as the rows of a matrix."""
    flat = np.asarray(column.combine_chunks().flatten() if hasattr(column, "combine_chunks") else column.flatten())
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)
