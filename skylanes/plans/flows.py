"""Jobs for level flows, calendar anchors and dated weekly edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylanes.operators import flows as fl
from skylanes.operators import weeks as wk
from skylanes.schemas import parse_level
from skylanes.sources.tables import read_table

# Reference SQL (DuckDB dialect, tables registered as views under their names).
# Weekly country-to-country totals straight from the extract's country columns.
COUNTRY_FLOWS_SQL = """
SELECT year, week, origin_country AS orig, destination_country AS dest,
       CAST(sum(traffic_estimation) AS BIGINT) AS cnt
FROM traffic_extract
GROUP BY year, week, origin_country, destination_country
"""

# Weekly area-to-area totals through the airport lookup; {id_column} is id_1 ... id_5.
AREA_FLOWS_SQL = """
SELECT t.year, t.week, o.{id_column} AS orig, d.{id_column} AS dest,
       CAST(sum(t.traffic_estimation) AS BIGINT) AS cnt
FROM traffic_extract t
JOIN airport_admins o ON o.iata_code = t.origin_airport
JOIN airport_admins d ON d.iata_code = t.destination_airport
GROUP BY t.year, t.week, o.{id_column}, d.{id_column}
"""

# Area flows with the smallest airport pair of each group; {id_column} is id_1 ... id_5.
AREA_FLOWS_WITH_SAMPLE_SQL = """
SELECT t.year, t.week, o.{id_column} AS orig, d.{id_column} AS dest,
       CAST(sum(t.traffic_estimation) AS BIGINT) AS cnt,
       min({{'a': t.origin_airport, 'b': t.destination_airport}}).a AS origin_airport,
       min({{'a': t.origin_airport, 'b': t.destination_airport}}).b AS destination_airport
FROM traffic_extract t
JOIN airport_admins o ON o.iata_code = t.origin_airport
JOIN airport_admins d ON d.iata_code = t.destination_airport
GROUP BY t.year, t.week, o.{id_column}, d.{id_column}
"""

# Every traffic row with all six ids of both matched lookup rows.
TRAFFIC_WITH_ADMINS_SQL = """
SELECT t.origin_airport, t.destination_airport, t.year, t.week, t.traffic_estimation, t.source_file,
       o.id_0 AS o_id_0, o.id_1 AS o_id_1, o.id_2 AS o_id_2, o.id_3 AS o_id_3, o.id_4 AS o_id_4, o.id_5 AS o_id_5,
       d.id_0 AS d_id_0, d.id_1 AS d_id_1, d.id_2 AS d_id_2, d.id_3 AS d_id_3, d.id_4 AS d_id_4, d.id_5 AS d_id_5
FROM traffic_extract t
JOIN airport_admins o ON o.iata_code = t.origin_airport
JOIN airport_admins d ON d.iata_code = t.destination_airport
"""

# Each year's week-1 date: datStart of its first calendar line.
YEAR_ANCHORS_SQL = """
SELECT nYear AS year, arg_min(datStart, line_no) AS anchor
FROM week_definitions WHERE nYear IS NOT NULL GROUP BY nYear
"""

# Country flows with their week start date and label; undated rows keep NULLs.
WEEK_START_DATES_SQL = """
WITH anchors AS (
  SELECT nYear AS year, arg_min(datStart, line_no) AS anchor
  FROM week_definitions WHERE nYear IS NOT NULL GROUP BY nYear
), flows AS (
  SELECT year, week, origin_country AS orig, destination_country AS dest,
         CAST(sum(traffic_estimation) AS BIGINT) AS cnt
  FROM traffic_extract GROUP BY year, week, origin_country, destination_country
)
SELECT f.year, f.week, f.orig, f.dest, f.cnt,
       CAST(a.anchor + 7 * (f.week - 1) AS DATE) AS week_start,
       strftime(CAST(a.anchor + 7 * (f.week - 1) AS DATE), '%Y-%m-%d') AS label
FROM flows f LEFT JOIN anchors a ON f.year = a.year
"""

# Country-to-country travellers per dated provider week.
WEEKLY_COUNTRY_EDGES_SQL = """
WITH anchors AS (
  SELECT nYear AS year, arg_min(datStart, line_no) AS anchor
  FROM week_definitions WHERE nYear IS NOT NULL GROUP BY nYear
)
SELECT CAST(a.anchor + 7 * (t.week - 1) AS DATE) AS week_start,
       t.origin_country AS orig, t.destination_country AS dest,
       CAST(sum(t.traffic_estimation) AS BIGINT) AS cnt
FROM traffic_extract t JOIN anchors a ON t.year = a.year
WHERE t.week IS NOT NULL
GROUP BY 1, 2, 3
"""

# Area-to-area travellers per dated provider week; {id_column} is id_1 ... id_5.
WEEKLY_AREA_EDGES_SQL = """
WITH anchors AS (
  SELECT nYear AS year, arg_min(datStart, line_no) AS anchor
  FROM week_definitions WHERE nYear IS NOT NULL GROUP BY nYear
)
SELECT CAST(a.anchor + 7 * (t.week - 1) AS DATE) AS week_start,
       o.{id_column} AS orig, d.{id_column} AS dest,
       CAST(sum(t.traffic_estimation) AS BIGINT) AS cnt
FROM traffic_extract t
JOIN airport_admins o ON o.iata_code = t.origin_airport
JOIN airport_admins d ON d.iata_code = t.destination_airport
JOIN anchors a ON t.year = a.year
WHERE t.week IS NOT NULL
GROUP BY 1, 2, 3
"""

# Travellers, rows and distinct routes per week and exact airport pair.
AIRPORT_PAIR_WEEKLY_SQL = """
SELECT year, week, origin_airport, destination_airport,
       CAST(sum(traffic_estimation) AS BIGINT) AS cnt, count(*) AS rows, count(DISTINCT route) AS routes
FROM traffic_extract GROUP BY year, week, origin_airport, destination_airport
"""


def _tables(spark: SparkSession, data_dir: str, level: str) -> tuple[DataFrame, DataFrame | None]:
    traffic = read_table(spark, data_dir, "traffic_extract")
    admins = read_table(spark, data_dir, "airport_admins") if parse_level(level) > 0 else None
    return traffic, admins


def level_flows(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    """Weekly (year, week, orig, dest, cnt) flows at any level."""
    traffic, admins = _tables(spark, data_dir, level)
    return fl.od_flows(traffic, level, admins)


def od_admin0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly country-to-country travellers from the extract's country columns."""
    return level_flows(spark, data_dir, "admin0")


def od_admin1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly travellers between level-1 areas through the airport lookup."""
    return level_flows(spark, data_dir, "admin1")


def od_admin2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly travellers between level-2 areas through the airport lookup."""
    return level_flows(spark, data_dir, "admin2")


def od_admin3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly travellers between level-3 areas through the airport lookup."""
    return level_flows(spark, data_dir, "admin3")


def od_admin4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly travellers between level-4 areas through the airport lookup."""
    return level_flows(spark, data_dir, "admin4")


def od_admin5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly travellers between level-5 areas through the airport lookup."""
    return level_flows(spark, data_dir, "admin5")


def traffic_with_admins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract row with the areas of both airports attached."""
    traffic, admins = _tables(spark, data_dir, "admin1")
    return fl.traffic_with_admins(traffic, admins)


def od_sample_airports(spark: SparkSession, data_dir: str, level: str = "admin1") -> DataFrame:
    """Level flows that also name the smallest real airport pair of each group."""
    parse_level(level)
    if level == "admin0":
        raise ValueError("sample airports need a lookup level, admin1 ... admin5")
    traffic, admins = _tables(spark, data_dir, level)
    return fl.od_flows_with_sample(traffic, level, admins)


def od_sorted_by_week(spark: SparkSession, data_dir: str, level: str = "admin1") -> DataFrame:
    """Level flows in ascending week order, then year, orig and dest."""
    return fl.sort_by_week(level_flows(spark, data_dir, level))


def airport_pair_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly totals at the finest grain the extract carries: airport pairs."""
    return fl.airport_pair_weekly(read_table(spark, data_dir, "traffic_extract"))


def year_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's week-1 date from the first calendar line of that year."""
    return wk.year_anchors(read_table(spark, data_dir, "week_definitions"))


def week_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-level weekly flows with their start date and date label."""
    anchors = wk.year_anchors(read_table(spark, data_dir, "week_definitions"))
    return wk.week_start_dates(level_flows(spark, data_dir, "admin0"), anchors)


def weekly_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-to-country travellers per dated provider week."""
    return wk.weekly_edges(
        read_table(spark, data_dir, "traffic_extract"), read_table(spark, data_dir, "week_definitions")
    )


def dated_level_flows(spark: SparkSession, data_dir: str, level: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Travellers per (by..., week_start, orig, dest) at ``level``."""
    traffic, admins = _tables(spark, data_dir, level)
    anchors = wk.year_anchors(read_table(spark, data_dir, "week_definitions"))
    return wk.dated_flows(traffic, anchors, level, admins, by)
