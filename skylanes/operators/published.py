"""Checks and repairs of published weekly edge lists.

Published edges arrive as ``(level, file_name, orig, dest, cnt)`` rows where
``file_name`` is ``YYYY-MM-DD.csv`` for the Monday of the week. Appended
batches are not merged, so one pair can appear several times in a week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylanes.functions.columns import file_date

EDGE_KEYS = ("level", "file_name", "orig", "dest")


def compact_edges(published: DataFrame) -> DataFrame:
    """One row per (level, file_name, orig, dest) with the summed count.

    NULL ids group as values; a group of only NULL counts stays NULL. The
    per-week totals are unchanged and compacting twice gives the same rows.
    """
    return published.groupBy(*EDGE_KEYS).agg(F.sum("cnt").alias("cnt"))


def weeks_with_repeats(published: DataFrame) -> DataFrame:
    """(level, file_name) of weeks holding a pair more than once."""
    return (
        published.groupBy(*EDGE_KEYS)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("level", "file_name")
        .distinct()
    )


def published_week_totals(published: DataFrame) -> DataFrame:
    """Per published week: rows, distinct and repeated pairs, and totals.

    ``unknown_cnt`` is the part of the total on pairs with an unknown area.
    """
    per_pair = published.groupBy(*EDGE_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("cnt").alias("cnt"),
        (F.col("orig").isNull() | F.col("dest").isNull()).alias("unknown"),
    )
    return per_pair.groupBy("level", "file_name").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(F.col("n") > 1, True)).alias("repeated_pairs"),
        F.sum("cnt").alias("cnt"),
        F.coalesce(F.sum(F.when(F.col("unknown"), F.col("cnt"))), F.lit(0)).alias("unknown_cnt"),
    )


def published_by_week(published: DataFrame) -> DataFrame:
    """Published counts per (level, week_start, orig, dest), repeats summed."""
    return (
        published.withColumn("week_start", file_date("file_name"))
        .groupBy("level", "week_start", "orig", "dest")
        .agg(F.sum("cnt").alias("cnt"))
    )


def drift(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Rows where published and recomputed counts per (level, week_start, orig, dest) differ.

    Both inputs have ``level, week_start, orig, dest, cnt``. The two sides are
    stacked and grouped once (NULL ids match NULL), so no outer join is needed;
    a missing side counts as 0.
    """
    keys = ["level", "week_start", "orig", "dest"]
    stacked = published.select(*keys, F.col("cnt").alias("p"), F.lit(None).cast("bigint").alias("r")).unionByName(
        recomputed.select(*keys, F.lit(None).cast("bigint").alias("p"), F.col("cnt").alias("r"))
    )
    totals = stacked.groupBy(*keys).agg(
        F.coalesce(F.sum("p"), F.lit(0)).alias("published"),
        F.coalesce(F.sum("r"), F.lit(0)).alias("recomputed"),
    )
    return totals.withColumn("diff", F.col("published") - F.col("recomputed")).where(F.col("diff") != 0)
