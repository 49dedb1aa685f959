"""Origin-destination flows between countries or administrative areas.

admin0 groups on the extract's own country columns and needs no lookup.
Levels 1-5 give each end of a trip its area through the airport lookup with
two inner equi-joins: an airport absent from the lookup loses its rows, and a
code listed twice multiplies them. A NULL area id is a group value like any
other. The lookup is broadcast after a size check, so the large traffic side
is never shuffled for the joins; the only shuffle is the final aggregation,
which Spark combines map-side first (one hot airport or area pair is summed
within each task before it reaches the exchange).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylanes.operators.joins import LOOKUP_BROADCAST_ROWS, bounded_broadcast
from skylanes.schemas import parse_level

MEASURE = "traffic_estimation"


def lookup_end(admins: DataFrame, end: str, ids: Sequence[str]) -> DataFrame:
    """The lookup renamed for one end of a trip: ``<end>_airport`` plus the chosen ids.

    ``ids`` are lookup columns such as ``"id_3"``; they come out as ``o_id_3``
    for the origin end and ``d_id_3`` for the destination end.
    """
    prefix = "o_" if end == "origin" else "d_"
    return admins.select(
        F.col("iata_code").alias(f"{end}_airport"),
        *[F.col(i).alias(prefix + i) for i in ids],
    )


def attach_admins(
    traffic: DataFrame,
    admins: DataFrame,
    ids: Sequence[str] = ("id_0", "id_1", "id_2", "id_3", "id_4", "id_5"),
    max_lookup_rows: int = LOOKUP_BROADCAST_ROWS,
) -> DataFrame:
    """Join the lookup to both airports of every traffic row (exact code match).

    Rows whose origin or destination code is missing from the lookup are
    dropped; a code listed k times yields k rows.
    """
    origins = bounded_broadcast(lookup_end(admins, "origin", ids), max_lookup_rows)
    destinations = bounded_broadcast(lookup_end(admins, "destination", ids), max_lookup_rows)
    return traffic.join(origins, "origin_airport", "inner").join(destinations, "destination_airport", "inner")


def level_ends(
    traffic: DataFrame,
    level: str,
    admins: DataFrame | None = None,
    keep: Sequence[str] = ("year", "week", MEASURE),
    max_lookup_rows: int = LOOKUP_BROADCAST_ROWS,
) -> DataFrame:
    """Traffic rows with ``orig`` and ``dest`` set to the two ends at ``level``.

    ``keep`` lists the traffic columns to carry along. admin0 takes the
    country columns; levels 1-5 take ``id_N`` of the matching lookup rows.
    """
    depth = parse_level(level)
    keep = list(dict.fromkeys(keep))
    if depth == 0:
        return traffic.select(
            *keep,
            F.col("origin_country").alias("orig"),
            F.col("destination_country").alias("dest"),
        )
    if admins is None:
        raise ValueError(f"level {level} needs the airport lookup")
    id_col = f"id_{depth}"
    needed = list(dict.fromkeys([*keep, "origin_airport", "destination_airport"]))
    joined = attach_admins(traffic.select(*needed), admins.select("iata_code", id_col), [id_col], max_lookup_rows)
    return joined.select(*keep, F.col(f"o_{id_col}").alias("orig"), F.col(f"d_{id_col}").alias("dest"))


def sum_measure(measure: str = MEASURE) -> F.Column:
    """Sum that ignores NULLs and is NULL only when every input is NULL."""
    return F.sum(measure).alias("cnt")


def airport_pair_sums(traffic: DataFrame, keys: Sequence[str] = ("year", "week")) -> DataFrame:
    """Travellers per ``keys``, airport pair and the airports' countries.

    The columns keep their names, so flows at any level come out the same from
    this much smaller table as from the traffic rows.
    """
    ends = ("origin_airport", "destination_airport", "origin_country", "destination_country")
    return traffic.groupBy(*keys, *ends).agg(F.sum(MEASURE).alias(MEASURE))


def od_flows(
    traffic: DataFrame,
    level: str,
    admins: DataFrame | None = None,
    keys: Sequence[str] = ("year", "week"),
    max_lookup_rows: int = LOOKUP_BROADCAST_ROWS,
) -> DataFrame:
    """Travellers per ``keys`` and (orig, dest) at ``level``.

    Zero totals and self-loops stay; pairs with no input rows are absent.
    """
    ends = level_ends(traffic, level, admins, [*keys, MEASURE], max_lookup_rows)
    return ends.groupBy(*keys, "orig", "dest").agg(sum_measure())


def od_flows_with_sample(
    traffic: DataFrame,
    level: str,
    admins: DataFrame,
    keys: Sequence[str] = ("year", "week"),
    max_lookup_rows: int = LOOKUP_BROADCAST_ROWS,
) -> DataFrame:
    """Level flows plus one real airport pair per group.

    The pair is the smallest (origin_airport, destination_airport) of the
    group compared as text, origin first, so it is the same on every run. It is
    taken from the sums per airport pair, so only those are sorted.
    """
    ends = level_ends(
        airport_pair_sums(traffic, keys), level, admins, [*keys, MEASURE, "origin_airport", "destination_airport"], max_lookup_rows
    )
    grouped = ends.groupBy(*keys, "orig", "dest").agg(
        sum_measure(),
        F.min(F.struct("origin_airport", "destination_airport")).alias("sample"),
    )
    return grouped.select(
        *keys,
        "orig",
        "dest",
        "cnt",
        F.col("sample.origin_airport").alias("origin_airport"),
        F.col("sample.destination_airport").alias("destination_airport"),
    )


def sort_by_week(flows: DataFrame) -> DataFrame:
    """Ascending week, then year, orig and dest, NULLs first in each.

    Week leads, as the original aggregation ordered its output; year only
    breaks ties, so week 1 of two years sit next to each other.
    """
    return flows.orderBy(
        F.asc_nulls_first("week"),
        F.asc_nulls_first("year"),
        F.asc_nulls_first("orig"),
        F.asc_nulls_first("dest"),
    )


def traffic_with_admins(
    traffic: DataFrame, admins: DataFrame, max_lookup_rows: int = LOOKUP_BROADCAST_ROWS
) -> DataFrame:
    """Every traffic row with all six ids of both airports (``o_id_*``, ``d_id_*``)."""
    ids = [f"id_{i}" for i in range(6)]
    base = traffic.select("origin_airport", "destination_airport", "year", "week", MEASURE, "source_file")
    joined = attach_admins(base, admins, ids, max_lookup_rows)
    return joined.select(
        "origin_airport",
        "destination_airport",
        "year",
        "week",
        MEASURE,
        "source_file",
        *[f"o_{i}" for i in ids],
        *[f"d_{i}" for i in ids],
    )


def airport_pair_weekly(traffic: DataFrame) -> DataFrame:
    """Travellers, rows and distinct routes per week and exact airport pair."""
    return traffic.groupBy("year", "week", "origin_airport", "destination_airport").agg(
        sum_measure(),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("route").alias("routes"),
    )


def lookup_level_ends(
    traffic: DataFrame,
    admins: DataFrame,
    levels: Sequence[str] = ("admin1", "admin2", "admin3", "admin4", "admin5"),
    keep: Sequence[str] = ("year", "week", MEASURE),
    max_lookup_rows: int = LOOKUP_BROADCAST_ROWS,
) -> DataFrame:
    """Rows with ``level, orig, dest`` for several lookup levels from one scan.

    The lookup is joined once with all needed ids, then each joined row is
    exploded into one row per level, so N levels cost one pass over the
    traffic instead of N.
    """
    depths = [parse_level(lv) for lv in levels]
    if 0 in depths:
        raise ValueError("admin0 takes the country columns; use level_ends for it")
    ids = [f"id_{d}" for d in sorted(set(depths))]
    keep = list(dict.fromkeys(keep))
    needed = list(dict.fromkeys([*keep, "origin_airport", "destination_airport"]))
    joined = attach_admins(traffic.select(*needed), admins.select("iata_code", *ids), ids, max_lookup_rows)
    per_level = F.explode(
        F.array(
            *[
                F.struct(F.lit(lv).alias("level"), F.col(f"o_id_{d}").alias("orig"), F.col(f"d_id_{d}").alias("dest"))
                for lv, d in zip(levels, depths)
            ]
        )
    )
    return joined.select(*keep, per_level.alias("_e")).select(*keep, "_e.level", "_e.orig", "_e.dest")
