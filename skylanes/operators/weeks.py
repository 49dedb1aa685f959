"""Dating flows from the data provider's week calendar.

The provider numbers weeks within a year from its own calendar file, not ISO
weeks. A year's week 1 starts on the date of that year's first line in file
order (even if a later week is listed first); week N starts ``7 * (N - 1)``
days later. The calendar has one row per week, so the per-year anchors are a
tiny table that is broadcast to the traffic rows after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylanes.functions.columns import date_label, week_start
from skylanes.operators.flows import MEASURE, level_ends, sum_measure
from skylanes.operators.joins import LOOKUP_BROADCAST_ROWS, SMALL_BROADCAST_ROWS, bounded_broadcast


def year_anchors(calendar: DataFrame, order_col: str = "line_no") -> DataFrame:
    """One row per year: ``anchor`` is the start date on the year's first line.

    ``order_col`` gives file order (``line_no`` of the table, or ``pos`` of a
    scanned calendar file).
    """
    return (
        calendar.where(F.col("nYear").isNotNull())
        .groupBy(F.col("nYear").alias("year"))
        .agg(F.min_by("datStart", order_col).alias("anchor"))
    )


def with_week_start(df: DataFrame, anchors: DataFrame) -> DataFrame:
    """Add ``week_start`` from each row's own year and week.

    A year without an anchor, or a NULL week, gives a NULL ``week_start``; the
    row is kept so callers can set it aside and count it.
    """
    small = bounded_broadcast(anchors.select("year", "anchor"), SMALL_BROADCAST_ROWS)
    return df.join(small, "year", "left").withColumn("week_start", week_start("anchor", "week")).drop("anchor")


def dated_flows(
    traffic: DataFrame,
    anchors: DataFrame,
    level: str = "admin0",
    admins: DataFrame | None = None,
    by: Sequence[str] = (),
    max_lookup_rows: int = LOOKUP_BROADCAST_ROWS,
) -> DataFrame:
    """Travellers per (``by``..., week_start, orig, dest) at ``level``.

    Each row is dated from its own year and week before the single
    aggregation, so rows of different years or files that land on the same
    week merge. Rows with a NULL week or no anchor are left out.
    """
    ends = level_ends(traffic.where(F.col("week").isNotNull()), level, admins, [*by, "year", "week", MEASURE], max_lookup_rows)
    dated = with_week_start(ends, anchors).where(F.col("week_start").isNotNull())
    return dated.groupBy(*by, "week_start", "orig", "dest").agg(sum_measure())


def weekly_edges(traffic: DataFrame, calendar: DataFrame) -> DataFrame:
    """Country-to-country travellers per dated provider week."""
    return dated_flows(traffic, year_anchors(calendar), "admin0")


def week_start_dates(flows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Give (year, week) flows their ``week_start`` and ``label``; undated rows keep NULLs."""
    dated = with_week_start(flows, anchors)
    return dated.withColumn("label", date_label("week_start"))
