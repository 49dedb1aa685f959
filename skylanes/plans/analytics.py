"""Jobs for weekly and yearly travel analytics on country flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylanes.operators import analytics as an
from skylanes.operators import itineraries as it
from skylanes.operators import placement
from skylanes.sources.tables import read_table

_ANCHORS = """anchors AS (
  SELECT nYear AS year, arg_min(datStart, line_no) AS anchor
  FROM week_definitions WHERE nYear IS NOT NULL GROUP BY nYear
)"""

# Reference SQL (DuckDB dialect, tables registered as views under their names).
# Node strengths per country and week.
NODE_STRENGTH_SQL = """
WITH t AS (
  SELECT * FROM traffic_extract WHERE year IS NOT NULL AND week IS NOT NULL AND traffic_estimation IS NOT NULL
), e AS (
  SELECT year, week, origin_country AS country,
         CASE WHEN destination_country IS DISTINCT FROM origin_country THEN traffic_estimation ELSE 0 END AS outbound,
         0 AS inbound,
         CASE WHEN destination_country = origin_country THEN traffic_estimation ELSE 0 END AS internal
  FROM t WHERE origin_country IS NOT NULL
  UNION ALL
  SELECT year, week, destination_country, 0, traffic_estimation, 0
  FROM t WHERE destination_country IS NOT NULL AND origin_country IS DISTINCT FROM destination_country
)
SELECT year, week, country, CAST(sum(outbound) AS BIGINT) AS outbound, CAST(sum(inbound) AS BIGINT) AS inbound,
       CAST(sum(internal) AS BIGINT) AS internal
FROM e GROUP BY year, week, country
"""

# Travellers each way and net flow per unordered country pair and week.
NET_FLOW_PAIRS_SQL = """
WITH f AS (
  SELECT year, week, origin_country AS o, destination_country AS d, sum(traffic_estimation) AS cnt
  FROM traffic_extract
  WHERE year IS NOT NULL AND week IS NOT NULL AND origin_country IS NOT NULL
    AND destination_country IS NOT NULL AND origin_country <> destination_country
  GROUP BY year, week, origin_country, destination_country
)
SELECT year, week, least(o, d) AS a, greatest(o, d) AS b,
       CAST(coalesce(sum(CASE WHEN o < d THEN cnt END), 0) AS BIGINT) AS a_to_b,
       CAST(coalesce(sum(CASE WHEN o > d THEN cnt END), 0) AS BIGINT) AS b_to_a,
       CAST(coalesce(sum(CASE WHEN o < d THEN cnt END), 0) - coalesce(sum(CASE WHEN o > d THEN cnt END), 0) AS BIGINT) AS net
FROM f GROUP BY year, week, least(o, d), greatest(o, d)
"""

# Share of departing travellers staying in the same country, per week.
DOMESTIC_SHARE_SQL = """
SELECT year, week, origin_country, CAST(sum(traffic_estimation) AS BIGINT) AS departing,
       CAST(sum(CASE WHEN destination_country = origin_country THEN traffic_estimation ELSE 0 END) AS BIGINT) AS domestic,
       CASE WHEN sum(traffic_estimation) <> 0
            THEN sum(CASE WHEN destination_country = origin_country THEN traffic_estimation ELSE 0 END)::DOUBLE
                 / sum(traffic_estimation)::DOUBLE END AS share
FROM traffic_extract
WHERE origin_country IS NOT NULL AND year IS NOT NULL AND week IS NOT NULL AND traffic_estimation IS NOT NULL
GROUP BY year, week, origin_country
"""

_DATED_EDGES = """e AS (
  SELECT CAST(a.anchor + 7 * (t.week - 1) AS DATE) AS ws, t.origin_country AS orig, t.destination_country AS dest,
         sum(t.traffic_estimation) AS cnt
  FROM traffic_extract t JOIN anchors a ON t.year = a.year
  WHERE t.week IS NOT NULL AND t.traffic_estimation IS NOT NULL
  GROUP BY 1, 2, 3
)"""

# Each dated country edge against the same pair one calendar week earlier.
WEEK_OVER_WEEK_SQL = (
    "WITH " + _ANCHORS + ", " + _DATED_EDGES + """
SELECT e.ws AS week_start, e.orig, e.dest, CAST(e.cnt AS BIGINT) AS cnt,
       CAST(coalesce(p.cnt, 0) AS BIGINT) AS prev_cnt, CAST(e.cnt - coalesce(p.cnt, 0) AS BIGINT) AS change
FROM e LEFT JOIN e p
  ON p.orig IS NOT DISTINCT FROM e.orig AND p.dest IS NOT DISTINCT FROM e.dest AND p.ws = e.ws - 7
"""
)

# Dated weekly country flows rolled up to calendar months.
MONTHLY_OD_ROLLUP_SQL = (
    "WITH " + _ANCHORS + """
SELECT strftime(CAST(a.anchor + 7 * (t.week - 1) AS DATE), '%Y-%m') AS month,
       t.origin_country AS orig, t.destination_country AS dest,
       CAST(sum(t.traffic_estimation) AS BIGINT) AS cnt,
       count(DISTINCT CAST(a.anchor + 7 * (t.week - 1) AS DATE)) AS weeks
FROM traffic_extract t JOIN anchors a ON t.year = a.year
WHERE t.week IS NOT NULL
GROUP BY 1, 2, 3
"""
)

# Ten destination countries with the most travellers per origin and year.
TOP_DESTINATIONS_SQL = """
WITH s AS (
  SELECT year, origin_country, destination_country, sum(traffic_estimation) AS travellers
  FROM traffic_extract
  WHERE year IS NOT NULL AND origin_country IS NOT NULL AND destination_country IS NOT NULL
    AND traffic_estimation IS NOT NULL
  GROUP BY year, origin_country, destination_country
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year, origin_country
                               ORDER BY travellers DESC, destination_country ASC) AS rank
  FROM s
)
SELECT year, origin_country, CAST(rank AS INT) AS rank, destination_country, CAST(travellers AS BIGINT) AS travellers
FROM r WHERE rank <= 10
"""

# Weekly travellers through each stopover airport.
TRANSIT_HUB_VOLUME_SQL = """
WITH t AS (
  SELECT * FROM traffic_extract WHERE year IS NOT NULL AND week IS NOT NULL AND traffic_estimation IS NOT NULL
), h AS (
  SELECT year, week, via_airport_1 AS airport, traffic_estimation FROM t WHERE via_airport_1 IS NOT NULL
  UNION ALL
  SELECT year, week, via_airport_2, traffic_estimation FROM t
  WHERE via_airport_2 IS NOT NULL AND via_airport_2 IS DISTINCT FROM via_airport_1
)
SELECT year, week, airport, CAST(sum(traffic_estimation) AS BIGINT) AS travellers, count(*) AS itineraries
FROM h GROUP BY year, week, airport
"""

# First dated week of each airport pair carrying travellers.
NEW_ROUTES_SQL = (
    "WITH " + _ANCHORS + """, w AS (
  SELECT t.origin_airport, t.destination_airport, CAST(a.anchor + 7 * (t.week - 1) AS DATE) AS ws,
         sum(t.traffic_estimation) AS tr
  FROM traffic_extract t JOIN anchors a ON t.year = a.year
  WHERE t.week IS NOT NULL AND t.origin_airport IS NOT NULL AND t.destination_airport IS NOT NULL
    AND t.traffic_estimation > 0
  GROUP BY 1, 2, 3
)
SELECT origin_airport, destination_airport, min(ws) AS first_week, CAST(arg_min(tr, ws) AS BIGINT) AS travellers,
       count(*) - 1 AS later_weeks
FROM w GROUP BY origin_airport, destination_airport
"""
)

# Country-pair weeks far above the pair's previous eight weeks.
FLOW_ANOMALIES_SQL = (
    "WITH " + _ANCHORS + """, e AS (
  SELECT CAST(a.anchor + 7 * (t.week - 1) AS DATE) AS ws, t.origin_country AS orig, t.destination_country AS dest,
         CAST(sum(t.traffic_estimation) AS HUGEINT) AS cnt
  FROM traffic_extract t JOIN anchors a ON t.year = a.year
  WHERE t.week IS NOT NULL AND t.traffic_estimation IS NOT NULL
    AND t.origin_country IS NOT NULL AND t.destination_country IS NOT NULL
  GROUP BY 1, 2, 3
), h AS (
  SELECT e.ws, e.orig, e.dest, e.cnt, coalesce(sum(p.cnt), 0) AS s1, coalesce(sum(p.cnt * p.cnt), 0) AS s2
  FROM e LEFT JOIN e p ON p.orig = e.orig AND p.dest = e.dest AND p.ws BETWEEN e.ws - 56 AND e.ws - 7
  GROUP BY e.ws, e.orig, e.dest, e.cnt
)
SELECT ws AS week_start, orig, dest, CAST(cnt AS BIGINT) AS cnt, s1::DOUBLE / 8 AS mean,
       sqrt(greatest((8 * s2 - s1 * s1)::DOUBLE, 0)) / 8 AS sd,
       CASE WHEN 8 * s2 - s1 * s1 <> 0
            THEN (cnt::DOUBLE - s1::DOUBLE / 8) / (sqrt((8 * s2 - s1 * s1)::DOUBLE) / 8) END AS z
FROM h
WHERE cnt >= 10 AND 8 * cnt - s1 > 0 AND (8 * cnt - s1) * (8 * cnt - s1) > 9 * (8 * s2 - s1 * s1)
"""
)

# Travellers leaving and arriving per country and year, and distinct destinations.
YEARLY_COUNTRY_TOTALS_SQL = """
WITH t AS (SELECT * FROM traffic_extract WHERE year IS NOT NULL),
c AS (
  SELECT year, origin_country AS country FROM t WHERE origin_country IS NOT NULL
  UNION SELECT year, destination_country FROM t WHERE destination_country IS NOT NULL
), o AS (
  SELECT year, origin_country AS country, sum(traffic_estimation) AS outbound,
         count(DISTINCT destination_country) AS destinations
  FROM t WHERE origin_country IS NOT NULL GROUP BY year, origin_country
), i AS (
  SELECT year, destination_country AS country, sum(traffic_estimation) AS inbound
  FROM t WHERE destination_country IS NOT NULL GROUP BY year, destination_country
)
SELECT c.year, c.country, CAST(coalesce(o.outbound, 0) AS BIGINT) AS outbound,
       CAST(coalesce(i.inbound, 0) AS BIGINT) AS inbound, coalesce(o.destinations, 0) AS destinations
FROM c LEFT JOIN o ON o.year = c.year AND o.country = c.country
       LEFT JOIN i ON i.year = c.year AND i.country = c.country
"""

# Weekly country-to-country travellers per cabin class.
CABIN_CLASS_FLOWS_SQL = """
SELECT year, week, origin_country AS orig, destination_country AS dest,
       CAST(sum(traffic_estimation_first) AS BIGINT) AS first,
       CAST(sum(traffic_estimation_business) AS BIGINT) AS business,
       CAST(sum(traffic_estimation_economy) AS BIGINT) AS economy,
       CAST(sum(traffic_estimation) AS BIGINT) AS total
FROM traffic_extract GROUP BY year, week, origin_country, destination_country
"""


# Travellers per flown leg and week; a station is the next one that is not NULL.
FLIGHT_LEG_FLOWS_SQL = """
WITH t AS (
  SELECT year, week, traffic_estimation AS m, coalesce(via_airport_1, via_airport_2) IS NOT NULL AS stops,
         list_filter([origin_airport, via_airport_1, via_airport_2, destination_airport], lambda x: x IS NOT NULL) AS s
  FROM traffic_extract WHERE year IS NOT NULL AND week IS NOT NULL AND traffic_estimation IS NOT NULL
), legs AS (
  SELECT year, week, m, stops, s[i] AS from_airport, s[i + 1] AS to_airport
  FROM t, (SELECT unnest([1, 2, 3]) AS i) WHERE i < len(s)
)
SELECT year, week, from_airport, to_airport, CAST(sum(m) AS BIGINT) AS travellers,
       CAST(sum(CASE WHEN stops THEN m ELSE 0 END) AS BIGINT) AS connecting
FROM legs WHERE from_airport <> to_airport GROUP BY year, week, from_airport, to_airport
"""

# Shares of travellers with one and with two stopovers per week and country pair.
ROUTE_STOPOVER_SHARE_SQL = """
WITH t AS (
  SELECT year, week, origin_country AS orig, destination_country AS dest, coalesce(traffic_estimation, 0) AS m,
         (via_airport_1 IS NOT NULL)::INT + (via_airport_2 IS NOT NULL)::INT AS stops
  FROM traffic_extract
)
SELECT year, week, orig, dest, CAST(sum(m) AS BIGINT) AS travellers,
       sum(CASE WHEN stops = 1 THEN m ELSE 0 END)::DOUBLE / nullif(sum(m), 0) AS one_stop_share,
       sum(CASE WHEN stops = 2 THEN m ELSE 0 END)::DOUBLE / nullif(sum(m), 0) AS two_stop_share
FROM t GROUP BY year, week, orig, dest
"""

# What each delivery added to a week, and how complete the week was then.
WEEK_COMPLETENESS_SQL = "WITH " + _ANCHORS + """, steps AS (
  SELECT CAST(a.anchor + 7 * (t.week - 1) AS DATE) AS week_start, f.delivered_at,
         coalesce(sum(t.traffic_estimation), 0) AS added
  FROM traffic_extract t JOIN anchors a ON t.year = a.year JOIN extract_files f ON f.file_name = t.source_file
  WHERE t.week IS NOT NULL AND a.anchor IS NOT NULL GROUP BY 1, 2
), sums AS (
  SELECT *, sum(added) OVER (PARTITION BY week_start ORDER BY delivered_at) AS so_far,
         sum(added) OVER (PARTITION BY week_start) AS total
  FROM steps
)
SELECT week_start, delivered_at, CAST(added AS BIGINT) AS added, CAST(so_far AS BIGINT) AS so_far,
       so_far::DOUBLE / nullif(total, 0) AS complete
FROM sums
"""

# Pairs, travellers and share of unknown areas per level and week.
OD_ADMIN_LEVELS_SUMMARY_SQL = """
WITH j AS (
  SELECT t.year, t.week, t.traffic_estimation AS m, o.id_1 AS o1, o.id_2 AS o2, o.id_3 AS o3, o.id_4 AS o4,
         o.id_5 AS o5, d.id_1 AS d1, d.id_2 AS d2, d.id_3 AS d3, d.id_4 AS d4, d.id_5 AS d5
  FROM traffic_extract t JOIN airport_admins o ON o.iata_code = t.origin_airport
       JOIN airport_admins d ON d.iata_code = t.destination_airport
), e AS (
  SELECT 'admin0' AS level, year, week, origin_country AS orig, destination_country AS dest, traffic_estimation AS m
  FROM traffic_extract
  UNION ALL SELECT 'admin1', year, week, o1, d1, m FROM j
  UNION ALL SELECT 'admin2', year, week, o2, d2, m FROM j
  UNION ALL SELECT 'admin3', year, week, o3, d3, m FROM j
  UNION ALL SELECT 'admin4', year, week, o4, d4, m FROM j
  UNION ALL SELECT 'admin5', year, week, o5, d5, m FROM j
), p AS (
  SELECT level, year, week, orig, dest, coalesce(sum(m), 0) AS m FROM e GROUP BY level, year, week, orig, dest
)
SELECT level, year, week, count(*) AS pairs, CAST(sum(m) AS BIGINT) AS travellers,
       sum(CASE WHEN orig IS NULL OR dest IS NULL THEN m ELSE 0 END)::DOUBLE / nullif(sum(m), 0) AS unknown_share
FROM p GROUP BY level, year, week
"""


def _traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_extract")


def _calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "week_definitions")


def node_strength_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travellers leaving, arriving and staying inside each country per week."""
    return an.node_strength_weekly(_traffic(spark, data_dir))


def net_flow_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travellers each way and net flow per unordered country pair and week."""
    return an.net_flow_pairs(_traffic(spark, data_dir))


def domestic_share_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each country's departing travellers who stay in the country, per week."""
    return an.domestic_share_weekly(_traffic(spark, data_dir))


def week_over_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dated country edge against the previous calendar week."""
    return an.week_over_week_change(_traffic(spark, data_dir), _calendar(spark, data_dir))


def monthly_od_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated weekly country flows rolled up to calendar months."""
    return an.monthly_od_rollup(_traffic(spark, data_dir), _calendar(spark, data_dir))


def top_destinations_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten destination countries with the most travellers per origin country and year."""
    return an.top_destinations_per_origin(_traffic(spark, data_dir))


def transit_hub_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly travellers through each stopover airport."""
    return an.transit_hub_volume(_traffic(spark, data_dir))


def new_routes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport pairs with the first dated week they carry travellers."""
    return an.new_routes_report(_traffic(spark, data_dir), _calendar(spark, data_dir))


def flow_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-pair weeks far above that pair's previous eight weeks."""
    return an.flow_anomalies(_traffic(spark, data_dir), _calendar(spark, data_dir))


def yearly_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travellers leaving and arriving per country and year, and distinct destinations."""
    return an.yearly_country_totals(_traffic(spark, data_dir))


def cabin_class_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly country-to-country travellers per cabin class."""
    return an.cabin_class_flows(_traffic(spark, data_dir))


def flight_leg_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly travellers on each flown leg, stopovers included: people who share a flight."""
    return it.flight_leg_flows(_traffic(spark, data_dir))


def route_stopover_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and country pair, the shares of travellers with one and with two stopovers."""
    return it.route_stopover_share(_traffic(spark, data_dir))


def screening_airports(spark: SparkSession, data_dir: str, airports: int = 20) -> DataFrame:
    """Airports where health screening would meet the most travellers of each year, each trip counted once."""
    return it.screening_airports(_traffic(spark, data_dir), airports)


def week_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete each travel week was after every delivery."""
    return an.week_completeness(_traffic(spark, data_dir), read_table(spark, data_dir, "extract_files"), _calendar(spark, data_dir))


def od_admin_levels_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six levels compared week by week, in pairs, travellers and unknown areas."""
    return an.od_admin_levels_summary(_traffic(spark, data_dir), read_table(spark, data_dir, "airport_admins"))


def place_unknown_areas(spark: SparkSession, data_dir: str, level: str = "admin1") -> DataFrame:
    """Yearly travellers between areas, with those of unknown areas spread over the known ones."""
    return placement.place_unknown_areas(_traffic(spark, data_dir), read_table(spark, data_dir, "airport_admins"), level)
