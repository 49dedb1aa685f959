"""Whitening of whole-number vectors by their leading principal components.

Spark reduces the table to its distinct vectors, so that copies count once, and
sums the products of their centred entries. The covariance, as large as a
vector is long, is taken apart on the driver; the few components then go to all
tasks, which project every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylanes.llm.eigen import leading_eigenpairs
from skylanes.llm.text import stage
from skylanes.llm.vectors import as_matrix

COMPONENTS = 16
# Components with a smaller share of the largest variance are rounding errors, which cannot be scaled to one.
LEAST_VARIANCE = 1e-12


@dataclass
class Whitening:
    """Number and sums of the distinct vectors, and the components by falling variance.

    ``explained`` is each component's share of all variance. ``identity_error``
    is the largest difference between the whitened vectors' covariance and the
    identity matrix.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Whole numbers less their mean, rounded only once."""
        return (x * self.count - self.sums) / self.count

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.variances)[:, None]).T


def count_and_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and the exact sum of each entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = 0, np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                count, sums = count + batch.num_rows, as_matrix(batch.column(0)).sum(axis=0) + (sums if count else 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(sums)), pa.int32()), pa.array([count] * len(sums), pa.int64()), pa.array(sums, pa.int64())],
            ["place", "n", "total"],
        )

    parts = vectors.mapInArrow(add, "place int, n bigint, total bigint")
    rows = parts.groupBy("place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("place").collect()
    return (rows[0].n if rows else 0), np.array([r.total for r in rows], np.int64)


def covariance(vectors: DataFrame, model: Whitening, whitened: bool = False) -> np.ndarray:
    """Covariance of the centred or of the whitened vectors; each task adds up its own products first."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        size = len(m.components) if whitened else len(m.sums)
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                x = as_matrix(batch.column(0))
                y = m.whiten(x) if whitened else m.centred(x)
                total += y.T @ y
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(size), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["place", "products"]
        )

    def add(rows: pa.Table) -> pa.Table:
        total = as_matrix(rows["products"].combine_chunks()).sum(axis=0)
        return pa.table({"place": rows["place"][:1], "products": pa.array([total], pa.list_(pa.float64()))})

    kind = "place int, products array<double>"
    rows = vectors.mapInArrow(multiply, kind).groupBy("place").applyInArrow(add, kind).collect()
    return np.array([r.products for r in sorted(rows, key=lambda r: r.place)]) / model.count


def learn_whitening(df: DataFrame, vector: str = "vector", components: int = COMPONENTS) -> Whitening:
    """Learn from the distinct vectors of a column of ``array<bigint>``.

    All vectors have one length and no nulls, see ``usable_vectors``. There
    are as many components as have any variance, ``components`` at most; an
    empty table or one of equal vectors has none. Products of the number of
    vectors and an entry have to stay below 2**63.
    """
    distinct = stage(df.select(vector).distinct(), "distinct-vectors")
    count, sums = count_and_sums(distinct)
    none = Whitening(count, sums, np.zeros((0, len(sums))), np.zeros(0), np.zeros(0))
    if not count:
        return none
    whole = covariance(distinct, none)
    variances, axes = leading_eigenpairs(whole, components)
    kept = variances > LEAST_VARIANCE * max(variances[0], 0)
    if not kept.any():
        return none
    model = Whitening(count, sums, axes[kept], variances[kept], variances[kept] / np.trace(whole))
    model.identity_error = float(np.abs(covariance(distinct, model, whitened=True) - np.eye(kept.sum())).max())
    return model


def whitened_column(df: DataFrame, model: Whitening, vector: str = "vector") -> Column:
    """A struct for each vector: ``whitened``, an entry per component, and ``deviation``.

    ``deviation`` is the exact sum of (n * x - sum)**2 over the entries x, or
    null where a bigint cannot hold it.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("whitened", pa.list_(pa.float64())), ("deviation", pa.int64())])

    def deviations(x: np.ndarray, m: Whitening) -> list[int | None]:
        apart = x * m.count - m.sums
        if not apart.size or float(np.abs(apart).max()) ** 2 * apart.shape[1] < 2**62:
            return (apart * apart).sum(axis=1).tolist()
        exact = [sum(v * v for v in row) for row in apart.tolist()]
        return [v if v < 2**63 else None for v in exact]

    @F.arrow_udf("struct<whitened:array<double>,deviation:bigint>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = shared.value
        for batch in batches:
            x = as_matrix(batch) if len(batch) else np.zeros((0, len(m.sums)), np.int64)
            columns = [pa.array(list(m.whiten(x)), kind[0].type), pa.array(deviations(x, m), pa.int64())]
            yield pa.StructArray.from_arrays(columns, fields=list(kind))

    return project(F.col(vector))
