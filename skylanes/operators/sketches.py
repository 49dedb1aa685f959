"""Estimates: distinct counts, quantiles, heavy hitters and sampled totals.

These use Spark's mergeable aggregate sketches (HyperLogLog for distinct
counts, Greenwald-Khanna for quantiles), which combine map-side like a sum, so
no group's raw values are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylanes.operators.flows import MEASURE

# The distinct-count sketch has 2^14 registers, for a standard error of under one percent.
DISTINCT_REGISTERS = 14
# Quantile sketch accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_destinations(traffic: DataFrame, registers: int = DISTINCT_REGISTERS) -> DataFrame:
    """Estimated distinct destination airports per origin country and week, from one mergeable sketch per group."""
    keys = ["year", "week", "origin_country"]
    rows = traffic.dropna(subset=[*keys, "destination_airport"])
    sketch = F.hll_sketch_agg("destination_airport", registers)
    return rows.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("destinations"))


def approx_flow_quantiles(traffic: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per week: number of country pairs and estimated p50, p90 and p99 of their totals."""
    flows = (
        traffic.where(
            F.col("year").isNotNull()
            & F.col("week").isNotNull()
            & F.col("origin_country").isNotNull()
            & F.col("destination_country").isNotNull()
        )
        .groupBy("year", "week", "origin_country", "destination_country")
        .agg(F.coalesce(F.sum(MEASURE), F.lit(0)).alias("cnt"))
    )
    q = F.percentile_approx("cnt", [0.5, 0.9, 0.99], accuracy)
    return (
        flows.groupBy("year", "week")
        .agg(F.count(F.lit(1)).alias("pairs"), q.alias("q"))
        .select(
            "year",
            "week",
            "pairs",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def heavy_hitter_pairs(traffic: DataFrame, share: float = 0.001) -> DataFrame:
    """Airport pairs carrying at least ``share`` of all travellers, with their totals.

    Pair totals come from one map-side-combined aggregation (bounded by the
    number of routes); the grand total is a single scalar. The totals are
    exact, so every pair at or above the share is kept and none below it.
    """
    pairs = traffic.groupBy("origin_airport", "destination_airport").agg(F.sum(MEASURE).alias("travellers"))
    total = traffic.agg(F.sum(MEASURE)).first()[0] or 0
    return pairs.where(F.col("travellers") >= F.lit(share) * F.lit(total)).where(F.col("travellers") > 0)


def sampled_country_totals(traffic: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Yearly travellers leaving each country, estimated from a Bernoulli row sample.

    Each row is kept independently with probability ``fraction``; the estimate
    scales the sampled sum by ``1 / fraction``, which is unbiased. A hash of
    the row's place in its file decides, so the same seed gives the same rows
    however the files are split. ``traffic`` must be a plain scan of files.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    kept = traffic.where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40)))
    return (
        kept.where(F.col("year").isNotNull() & F.col("origin_country").isNotNull())
        .groupBy("year", "origin_country")
        .agg(
            F.round(F.coalesce(F.sum(MEASURE), F.lit(0)) / F.lit(fraction)).cast("bigint").alias("estimate"),
            F.count(F.lit(1)).alias("sample_rows"),
        )
    )
