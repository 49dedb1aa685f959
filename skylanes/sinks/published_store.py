"""A writable store of published weekly edges.

Rows ``(orig, dest, cnt)`` are kept as Parquet partitioned by ``level`` and
``file_name`` (``YYYY-MM-DD.csv``), so one week of one level can be rewritten
with dynamic partition overwrite while every other week stays untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylanes.operators.joins import SMALL_BROADCAST_ROWS, bounded_broadcast
from skylanes.operators.published import compact_edges, weeks_with_repeats
from skylanes.sinks.layout import by_output_partition

STORE_KEYS = ("level", "file_name")


def snapshot_published(published: DataFrame, store: str) -> None:
    """Copy published edges into a new store, one partition per level and week file."""
    (
        by_output_partition(published.select(*STORE_KEYS, "orig", "dest", "cnt"), *STORE_KEYS)
        .write.mode("errorifexists")
        .partitionBy(*STORE_KEYS)
        .parquet(store)
    )


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store).select(*STORE_KEYS, "orig", "dest", "cnt")


def compact_store(spark: SparkSession, store: str, staging: str) -> int:
    """Merge repeated pairs in the weeks that hold them; returns the number of weeks rewritten.

    Only weeks with a repeated pair are recomputed, staged under ``staging``
    (which cuts the lineage to the store being replaced) and swapped in with
    dynamic partition overwrite. A rerun after a stop finds the already
    rewritten weeks clean and finishes the rest; a second run rewrites nothing.
    """
    current = read_store(spark, store)
    weeks = weeks_with_repeats(current)
    count = weeks.count()
    if count == 0:
        return 0
    touched = current.join(bounded_broadcast(weeks, SMALL_BROADCAST_ROWS * 10), list(STORE_KEYS), "left_semi")
    compact_edges(touched).write.mode("errorifexists").parquet(staging)
    (
        by_output_partition(spark.read.parquet(staging).select(*STORE_KEYS, "orig", "dest", "cnt"), *STORE_KEYS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*STORE_KEYS)
        .parquet(store)
    )
    return count


__all__ = ["compact_store", "read_store", "snapshot_published"]
