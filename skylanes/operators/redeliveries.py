"""Extract lines of files that were delivered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylanes.operators.flows import MEASURE
from skylanes.operators.joins import SMALL_BROADCAST_ROWS, bounded_broadcast
from skylanes.operators.quality import line_digest
from skylanes.session import work_dir
from skylanes.sinks.layout import stage

# What flows are made from.
FLOW_INPUTS = ("origin_airport", "destination_airport", "origin_country", "destination_country", "year", "week")


def first_delivery(source_file: str) -> Column:
    """The name a file was first delivered under: without ``_r`` and digits right before ``.csv``."""
    return F.regexp_replace(source_file, r"_r\d+(?=\.csv)", "")


def without_repeats(traffic: DataFrame) -> DataFrame:
    """Rows to compute flows from, with the overlap of re-delivered files counted once.

    Among a file and its re-deliveries, a line counts as often as in the file
    that holds it most often: repeats within one file stay, and delivering a
    file again, whole or in part, adds nothing. Lines are equal if all provider
    columns are. Such lines become one row with their travellers multiplied.

    Only files with re-deliveries are compared line by line; all others pass
    without a shuffle. The names of the former are found once and staged.
    """
    files = traffic.select("source_file").distinct().groupBy(first_delivery("source_file").alias("delivery"))
    several = files.agg(F.collect_set("source_file").alias("files")).where(F.size("files") > 1)
    names = several.select(F.explode("files").alias("source_file"), "delivery")
    again = bounded_broadcast(stage(names, work_dir(traffic.sparkSession, "redelivered_files")), SMALL_BROADCAST_ROWS)
    line = ["delivery", "_line", *FLOW_INPUTS, MEASURE]
    merged = (
        traffic.join(again, "source_file")
        .select("source_file", "delivery", line_digest().alias("_line"), *FLOW_INPUTS, MEASURE)
        .groupBy(*line, "source_file")
        .agg(F.count("*").alias("_times"))
        .groupBy(*line)
        .agg(F.max("_times").alias("_times"))
        .select(*FLOW_INPUTS, (F.col(MEASURE) * F.col("_times")).alias(MEASURE))
    )
    return traffic.join(again, "source_file", "left_anti").select(*FLOW_INPUTS, MEASURE).unionByName(merged)
