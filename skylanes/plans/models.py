"""Jobs that fit models to the weekly flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylanes.operators import models as md
from skylanes.sources.tables import read_table


def gravity_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the gravity model of country-to-country travel fitted by least squares."""
    return md.gravity_fit(read_table(spark, data_dir, "traffic_extract"))


def flow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-week travellers per country pair for the last eight dated weeks, from earlier weeks only."""
    return md.forecast_next_week(
        read_table(spark, data_dir, "traffic_extract"), read_table(spark, data_dir, "week_definitions")
    )


def travel_pattern_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Countries clustered by the seasonal shape of their weekly outbound travel."""
    return md.cluster_shapes(md.seasonal_shapes(read_table(spark, data_dir, "traffic_extract")), k)
