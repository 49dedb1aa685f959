"""Listings of delivered extracts, published outputs and the load ledger.

These tables hold one row per file or load, so they are small next to the
traffic; joins against them are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylanes.functions.columns import WEEKLY_MARKER, dataset_name, file_date, is_weekly_extract, month_token
from skylanes.operators.joins import SMALL_BROADCAST_ROWS, bounded_broadcast
from skylanes.sinks.layout import exists


def list_delivered_files(spark: SparkSession, folder: str, pattern: str = f"*{WEEKLY_MARKER}*") -> DataFrame:
    """List a delivery folder as ``file_name, size_bytes, delivered_at, path``.

    The listing runs on the executors through the ``binaryFile`` source with
    only metadata columns selected, so file contents are not read.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return listing.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("delivered_at"),
        "path",
    )


def list_weekly_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the weekly edge lists below an output folder as ``file_name``, such as ``2015-01-05.csv``.

    A list is either one file of that name or all files of a folder
    ``week_start=2015-01-05``. A folder that is not there has none.
    """
    if not exists(spark, folder):
        return spark.createDataFrame([], "file_name string")
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true").load(folder)
    week = F.regexp_extract("path", r"/week_start=([^/]+)/[^/]+$", 1)
    name = F.when(week != "", F.concat(week, F.lit(".csv"))).otherwise(F.element_at(F.split("path", "/"), -1))
    return listing.select(name.alias("file_name")).distinct()


def input_manifest(extract_files: DataFrame) -> DataFrame:
    """Weekly extracts with their dataset name (no ``.gz``) and ``YYYY-MM`` month.

    A weekly extract has ``_W_`` and a ``YYYY_MM`` run in its name, compared
    case-sensitively; zero-byte files are listed too.
    """
    return extract_files.where(is_weekly_extract("file_name")).select(
        "file_name",
        dataset_name("file_name").alias("dataset"),
        month_token("file_name").alias("month"),
        "size_bytes",
        "delivered_at",
    )


def processed_manifest(published_edges: DataFrame) -> DataFrame:
    """Published weekly files per level, with the week they name and their row count."""
    return (
        published_edges.where(F.col("file_name").contains(".csv"))
        .groupBy("level", "file_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("level", "file_name", file_date("file_name").alias("week_start"), "rows")
    )


def pending_by_month(extract_files: DataFrame, published_edges: DataFrame, level: str) -> DataFrame:
    """Weekly extracts whose month appears in no published file name of ``level``.

    This is the month rule of a folder-based incremental run: a month counts
    as done once any published name contains it, so files sharing a month are
    pending or done together.
    """
    names = published_edges.where(F.col("level") == F.lit(level)).select("file_name")
    return without_published_month(extract_files, names).select("file_name", "month")


def without_published_month(extract_files: DataFrame, names: DataFrame) -> DataFrame:
    """Weekly extracts, with their ``month``, whose month stands in no ``file_name`` of ``names``."""
    weekly = extract_files.where(is_weekly_extract("file_name")).withColumn("month", month_token("file_name"))
    months = F.regexp_extract_all("file_name", F.lit(r"(?=(\d{4}-\d{2}))"), F.lit(1))  # those that overlap, too
    done = names.select(F.explode(months).alias("month")).distinct()
    return weekly.join(bounded_broadcast(done, SMALL_BROADCAST_ROWS), "month", "left_anti")


def ledger_current_state(load_ledger: DataFrame, extract_files: DataFrame) -> DataFrame:
    """One entry per (level, source_file) of the ledger, and whether the file is still delivered."""
    state = load_ledger.groupBy("level", "source_file").agg(
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        F.count(F.lit(1)).alias("loads"),
    )
    delivered = bounded_broadcast(
        extract_files.select(F.col("file_name").alias("source_file"), F.lit(True).alias("_d")).distinct(),
        SMALL_BROADCAST_ROWS * 10,
    )
    return state.join(delivered, "source_file", "left").select(
        "level", "source_file", "first_loaded", "last_loaded", "loads", F.col("_d").isNotNull().alias("still_delivered")
    )


def loaded_files(load_ledger: DataFrame, level: str) -> DataFrame:
    """Distinct files the ledger records as loaded at ``level``."""
    return load_ledger.where(F.col("level") == F.lit(level)).select("source_file").distinct()


def pending_files(extract_files: DataFrame, load_ledger: DataFrame, level: str) -> DataFrame:
    """Weekly extracts with no ledger entry for ``level`` (the ledger form of the pending rule)."""
    done = bounded_broadcast(loaded_files(load_ledger, level), SMALL_BROADCAST_ROWS * 10)
    weekly = extract_files.where(is_weekly_extract("file_name"))
    return weekly.join(done, F.col("file_name") == F.col("source_file"), "left_anti")


def extract_file_summary(extract_files: DataFrame, traffic: DataFrame) -> DataFrame:
    """Per delivered file: rows, travellers, NULL measures and the weeks it covers."""
    year_week = F.when(F.col("year").isNotNull() & F.col("week").isNotNull(), F.col("year") * 100 + F.col("week"))
    per_file = traffic.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("traffic_estimation").alias("travellers"),
        F.count(F.when(F.col("traffic_estimation").isNull(), True)).alias("null_measures"),
        F.min(year_week).alias("first_year_week"),
        F.max(year_week).alias("last_year_week"),
    )
    return extract_files.join(per_file, F.col("file_name") == F.col("source_file"), "left").select(
        "file_name",
        "size_bytes",
        "delivered_at",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("travellers", F.lit(0)).alias("travellers"),
        F.coalesce("null_measures", F.lit(0)).alias("null_measures"),
        F.col("first_year_week").cast("int").alias("first_year_week"),
        F.col("last_year_week").cast("int").alias("last_year_week"),
    )
