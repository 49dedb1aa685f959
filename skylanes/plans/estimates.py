"""Jobs that estimate rather than count exactly: sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylanes.operators import sketches as sk
from skylanes.sources.tables import read_table

# Reference SQL (DuckDB dialect): airport pairs carrying at least a thousandth of
# all travellers, with their exact totals.
HEAVY_HITTER_PAIRS_SQL = """
WITH p AS (
  SELECT origin_airport, destination_airport, sum(traffic_estimation) AS travellers
  FROM traffic_extract GROUP BY origin_airport, destination_airport
)
SELECT origin_airport, destination_airport, CAST(travellers AS BIGINT) AS travellers FROM p
WHERE travellers > 0 AND travellers >= 0.001 * (SELECT sum(traffic_estimation) FROM traffic_extract)
"""


def approx_distinct_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct destination airports per origin country and week."""
    return sk.approx_distinct_destinations(read_table(spark, data_dir, "traffic_extract"))


def approx_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and upper quantiles of weekly country-pair totals."""
    return sk.approx_flow_quantiles(read_table(spark, data_dir, "traffic_extract"))


def heavy_hitter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport pairs that each carry at least a thousandth of all travellers."""
    return sk.heavy_hitter_pairs(read_table(spark, data_dir, "traffic_extract"))


def sampled_country_totals(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """Yearly travellers leaving each country, estimated from a one-percent row sample."""
    return sk.sampled_country_totals(read_table(spark, data_dir, "traffic_extract"), 0.01, seed)
