"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows for broadcasting the airport lookup (one row per airport
# code, a few short strings each). The world has well under this many airports.
LOOKUP_BROADCAST_ROWS = 500_000
# Upper bound for per-year calendar anchors and other tiny dimension tables.
SMALL_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, each time anew, since files
    can be rewritten under their old names. Beyond the bound the frame is
    returned as is and Spark plans a shuffle join, where adaptive execution
    splits skewed partitions.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
