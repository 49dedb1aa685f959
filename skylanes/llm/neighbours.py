"""The next row of a whole table in the order of a key, without one task that sorts all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows in one range of keys, and the largest number of ranges.
RANGE_ROWS = 1_000
MOST_RANGES = 50_000


def range_of(key: Column, bounds: list) -> Column:
    """Number of ascending ``bounds`` up to the key, found by halving; 1 for a null key."""
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    table = F.lit(bounds)
    found = F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda at, step: F.when(F.get(table, at + step - 1) <= key, at + step).otherwise(at),
    )
    return F.greatest(found, F.lit(1))


def in_descending_ranges(df: DataFrame, key: str) -> tuple[DataFrame, Window]:
    """Prepare ``lead`` over all rows in descending order of a numeric key.

    Returns the rows spread over ranges of keys, and the window to use. The
    first row of each range also stands, with ``_guest`` true, at the end of
    the range before it, and the first row of all at the very end. Drop these
    guests after using the window. Null keys come last.
    """
    rows = df.count()
    ranges = max(1, min(MOST_RANGES, rows // RANGE_ROWS))
    cuts = df.agg(F.percentile_approx(key, [i / ranges for i in range(ranges)], 20 * ranges).alias("cuts")).first().cuts
    bounds = sorted(set(cuts or [0]))
    own = range_of(F.col(key), bounds)
    first = {r.at: r.first for r in df.groupBy(own.alias("at")).agg(F.max(key).alias("first")).collect()}
    used = sorted(first)
    host = dict(zip(used, used[1:] + used[:1]))
    firsts = F.lit([first.get(i) if first.get(i) is not None else bounds[0] for i in range(len(bounds) + 1)])
    hosts = F.lit([host.get(i, 0) for i in range(len(bounds) + 1)])
    home = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    visit = F.struct(F.get(hosts, F.col("_range")).alias("range"), F.lit(True).alias("guest"))
    spread = (
        df.withColumn("_range", own)
        .withColumn(
            "_stand", F.explode(F.when(F.col(key) == F.get(firsts, F.col("_range")), F.array(home, visit)).otherwise(F.array(home)))
        )
        .withColumns({"_range": F.col("_stand.range"), "_guest": F.col("_stand.guest")})
        .drop("_stand")
    )
    return spread, Window.partitionBy("_range").orderBy("_guest", F.col(key).desc_nulls_last())
