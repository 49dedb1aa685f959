"""Vector columns as NumPy matrices, and which of their rows can be used."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is not null and holds only finite numbers.

    Of vectors of several lengths, those of the most common length stay, the
    longest one among equals. Empty vectors never stay.
    """

    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    length = F.size(vector)
    whole = df.where(F.col(vector).isNotNull() & (length > 0) & F.forall(vector, lambda x: finite(x.cast("double"))))
    common = whole.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(length == (common["length"] if common else 0))


def as_matrix(column: pa.Array) -> np.ndarray:
    """One row per vector of a column whose vectors have one length and no nulls."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
