"""Streaming jobs over a delivery folder.

Each ``*_stream`` function runs the stream until every file available now is
consumed (``availableNow``), in batches of ``max_files_per_trigger`` files,
keeping its checkpoint and tables below ``state``; running it again resumes
from the checkpoint. Each returns its result table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylanes.operators.flows import MEASURE, od_flows
from skylanes.operators.joins import LOOKUP_BROADCAST_ROWS, SMALL_BROADCAST_ROWS, bounded_broadcast
from skylanes.operators.quality import QUARANTINE_COLUMNS, classify_rows
from skylanes.operators.redeliveries import FLOW_INPUTS
from skylanes.plans.incremental import publish_files, read_published, record_loads, staged_files
from skylanes.schemas import parse_level
from skylanes.sinks.layout import stage
from skylanes.sinks.load_state import LoadState, adopt_existing
from skylanes.streaming.files import (
    append_new,
    exists,
    extract_stream,
    replace_file_partitions,
    replace_files_in_place,
    run_to_end,
)

FILE_BROADCAST_ROWS = SMALL_BROADCAST_ROWS * 10


def weekly_flows_stream(
    spark: SparkSession, folder: str, state: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running weekly country-to-country totals over every file consumed so far.

    Each batch stores its files' weekly sums per file; the totals are the sum
    over stored files, so rows arriving late for an old week land in that week.
    """
    store = f"{state}/by_file"

    def handle(batch: DataFrame, _epoch: int) -> None:
        sums = od_flows(batch, "admin0", keys=("source_file", "year", "week"))
        replace_file_partitions(sums, store)

    columns = ("origin_country", "destination_country", "year", "week", MEASURE)
    run_to_end(extract_stream(spark, folder, max_files_per_trigger, columns), handle, f"{state}/checkpoint")
    return weekly_totals(spark, store)


def weekly_totals(spark: SparkSession, store: str) -> DataFrame:
    if not exists(spark, store):
        return spark.createDataFrame([], "year int, week int, orig string, dest string, cnt bigint")
    stored = spark.read.schema("year int, week int, orig string, dest string, cnt bigint, source_file string").parquet(store)
    return stored.groupBy("year", "week", "orig", "dest").agg(F.sum("cnt").alias("cnt"))


def stream_file_audit(
    spark: SparkSession, folder: str, manifest: DataFrame, state: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append one audit row per consumed file: rows, travellers, NULL measures, delivery time.

    ``manifest`` lists delivered files (``file_name``, ``delivered_at``). A file
    already audited is never appended again, even when a batch is replayed.
    """
    audit = f"{state}/audit"
    delivered = manifest.select(F.col("file_name").alias("source_file"), "delivered_at")

    def handle(batch: DataFrame, _epoch: int) -> None:
        counts = batch.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(MEASURE), F.lit(0)).alias("travellers"),
            F.count(F.when(F.col(MEASURE).isNull(), True)).alias("null_measures"),
        )
        rows = counts.join(bounded_broadcast(delivered, FILE_BROADCAST_ROWS), "source_file", "left")
        append_new(rows.select("source_file", "delivered_at", "rows", "travellers", "null_measures"), audit, ["source_file"])

    columns = (MEASURE,)
    run_to_end(extract_stream(spark, folder, max_files_per_trigger, columns), handle, f"{state}/checkpoint")
    schema = "source_file string, delivered_at timestamp, rows bigint, travellers bigint, null_measures bigint"
    if not exists(spark, audit):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(audit)


def stream_quarantine(
    spark: SparkSession, folder: str, calendar: DataFrame, state: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Split arriving rows into a clean table and a quarantine with reasons.

    Both are written in one pass over the files, below ``status=clean`` and
    ``status=quarantine``, partitioned by source file; each batch replaces its
    files' partitions. Returns the quarantine.
    """
    store = f"{state}/rows"

    def handle(batch: DataFrame, _epoch: int) -> None:
        status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
        split = classify_rows(batch, calendar).withColumn("status", status)
        replace_files_in_place(split, store, ("status", "source_file"))

    run_to_end(extract_stream(spark, folder, max_files_per_trigger), handle, f"{state}/checkpoint")
    schema = T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("origin_airport", T.StringType()),
            T.StructField("destination_airport", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("week", T.IntegerType()),
            T.StructField(MEASURE, T.LongType()),
            T.StructField("reason", T.StringType()),
            T.StructField("status", T.StringType()),
        ]
    )
    stored = spark.read.schema(schema).parquet(store) if exists(spark, store) else spark.createDataFrame([], schema)
    return stored.where(F.col("status") == "quarantine").select(*QUARANTINE_COLUMNS)


def stream_unmapped_airports(
    spark: SparkSession,
    folder: str,
    admins: DataFrame,
    manifest: DataFrame,
    state: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Airport codes missing from the lookup, with the earliest-delivered file using each.

    Each batch stores, per file, the rows using each unknown code, and
    appends codes never seen before to ``alerts/`` (each code once, when
    first seen). The result is reduced from the per-file store.
    """
    by_file, alerts = f"{state}/by_file", f"{state}/alerts"
    codes = bounded_broadcast(admins.select("iata_code").distinct(), LOOKUP_BROADCAST_ROWS)
    delivered = manifest.select(F.col("file_name").alias("source_file"), "delivered_at")

    def handle(batch: DataFrame, _epoch: int) -> None:
        used = batch.select(
            "source_file", F.explode(F.array_distinct(F.array("origin_airport", "destination_airport"))).alias("airport")
        ).where(F.col("airport").isNotNull())
        unknown = used.join(codes, F.col("airport") == F.col("iata_code"), "left_anti")
        per_file = unknown.groupBy("source_file", "airport").agg(F.count(F.lit(1)).alias("rows"))
        per_file = per_file.join(bounded_broadcast(delivered, FILE_BROADCAST_ROWS), "source_file", "left").persist()
        replace_file_partitions(per_file, by_file)
        first = per_file.groupBy("airport").agg(
            F.min(F.struct("delivered_at", "source_file")).alias("f")
        ).select("airport", F.col("f.source_file").alias("first_file"), F.col("f.delivered_at").alias("first_seen"))
        append_new(first, alerts, ["airport"])
        per_file.unpersist()

    columns = ("origin_airport", "destination_airport")
    run_to_end(extract_stream(spark, folder, max_files_per_trigger, columns), handle, f"{state}/checkpoint")
    if not exists(spark, by_file):
        return spark.createDataFrame([], "airport string, first_file string, first_seen timestamp, rows bigint")
    schema = "airport string, rows bigint, delivered_at timestamp, source_file string"
    stored = spark.read.schema(schema).parquet(by_file)
    return stored.groupBy("airport").agg(
        F.min(F.struct("delivered_at", "source_file")).alias("f"), F.sum("rows").alias("rows")
    ).select("airport", F.col("f.source_file").alias("first_file"), F.col("f.delivered_at").alias("first_seen"), "rows")


def incremental_stream(
    spark: SparkSession,
    folder: str,
    level: str,
    admins: DataFrame | None,
    calendar: DataFrame,
    state: str,
    ledger: DataFrame | None = None,
    published: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The incremental load as a stream: each batch publishes the files it brings.

    Files the ledger already lists for ``level`` count as consumed. The state
    folder adopts ``ledger`` and ``published`` once; the checkpoint is kept per
    level. Returns, for every week touched by files consumed through this
    state, the merged published edges.
    """
    parse_level(level)
    load_state = LoadState(f"{state}/{level}")
    if ledger is not None and published is not None:
        adopt_existing(spark, load_state, ledger, published, level)
    touched_log = f"{load_state.root}/touched"

    def handle(batch: DataFrame, _epoch: int) -> None:
        batch = stage(batch, f"{load_state.staging(uuid.uuid4().hex)}/rows")  # the files are read and parsed once
        done = load_state.read_ledger(spark).where(F.col("level") == F.lit(level)).select("source_file")
        new = batch.select("source_file").distinct().join(done, "source_file", "left_anti")
        files = staged_files(load_state, new)
        if files.isEmpty():
            return
        rows = batch.join(bounded_broadcast(files, FILE_BROADCAST_ROWS), "source_file", "left_semi")
        run, merged = publish_files(spark, load_state, level, rows, admins, calendar)
        append_new(merged.select("week_start").distinct(), touched_log, ["week_start"])
        record_loads(spark, load_state, level, files, run)

    columns = (*FLOW_INPUTS, MEASURE)
    run_to_end(extract_stream(spark, folder, max_files_per_trigger, columns), handle, f"{load_state.root}/checkpoint")
    if not exists(spark, touched_log):
        return spark.createDataFrame([], "week_start date, orig string, dest string, cnt bigint")
    touched = bounded_broadcast(spark.read.parquet(touched_log), SMALL_BROADCAST_ROWS)
    return read_published(spark, load_state, level).join(touched, "week_start", "left_semi")
