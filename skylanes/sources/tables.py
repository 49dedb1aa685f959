"""Parquet tables of a data set folder.

A data set folder holds one ``<name>.parquet`` per table. Reading through
``read_table`` keeps the scan lazy, so Catalyst prunes columns and pushes
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "traffic_extract",
    "airport_admins",
    "week_definitions",
    "extract_files",
    "load_ledger",
    "published_edges",
    "flow_parts",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one table of a data set folder."""
    return spark.read.parquet(table_path(data_dir, name))
