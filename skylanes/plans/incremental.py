"""Incremental loading: publish only extract files not yet loaded at a level.

Steps, each safe to repeat after a stop:

1. Pending files are weekly extracts with no ledger entry for the level.
2. Their rows are dated and summed per (file, week, orig, dest) and stored by
   week under a new load number.
3. Every week those files touch is recomputed as baseline plus all stored
   flows of that week, staged, and swapped into the published CSVs. No other
   week is read or written.
4. The ledger gets one entry per newly loaded file, last. Only then do the
   stored flows count for later loads.

Only the pending file names (one per delivered file) reach the driver; all
row data stays in Spark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylanes.operators.joins import SMALL_BROADCAST_ROWS, bounded_broadcast
from skylanes.operators.weeks import dated_flows, year_anchors
from skylanes.plans.pipeline import LEVEL_PARTITIONS
from skylanes.schemas import parse_level
from skylanes.session import work_dir
from skylanes.sinks import edges as sk
from skylanes.sinks.load_state import LEDGER_SCHEMA, LoadState, adopt_existing
from skylanes.sources.manifest import pending_files
from skylanes.sources.tables import read_table

EDGE_COLUMNS = ("week_start", "orig", "dest", "cnt")

# Reference SQL (DuckDB dialect): the merged weeks after loading the pending
# files at a lookup level; {level} is the level text, {id_column} its id column.
INCREMENTAL_AREA_LOAD_SQL = """
WITH anchors AS (
  SELECT nYear AS year, arg_min(datStart, line_no) AS anchor
  FROM week_definitions WHERE nYear IS NOT NULL GROUP BY nYear
), pending AS (
  SELECT file_name FROM extract_files
  WHERE contains(file_name, '_W_') AND regexp_matches(file_name, '\\d{{4}}_\\d{{2}}')
    AND file_name NOT IN (SELECT source_file FROM load_ledger WHERE level = '{level}')
), new AS (
  SELECT CAST(a.anchor + 7 * (t.week - 1) AS DATE) AS week_start, o.{id_column} AS orig, d.{id_column} AS dest,
         t.traffic_estimation AS cnt
  FROM traffic_extract t
  JOIN pending p ON p.file_name = t.source_file
  JOIN anchors a ON t.year = a.year
  JOIN airport_admins o ON o.iata_code = t.origin_airport
  JOIN airport_admins d ON d.iata_code = t.destination_airport
  WHERE t.week IS NOT NULL
), old AS (
  SELECT CAST(try_strptime(substr(file_name, 1, 10), '%Y-%m-%d') AS DATE) AS week_start, orig, dest, cnt
  FROM published_edges WHERE level = '{level}'
)
SELECT week_start, orig, dest, CAST(sum(cnt) AS BIGINT) AS cnt
FROM (SELECT * FROM new UNION ALL SELECT * FROM old WHERE week_start IN (SELECT week_start FROM new))
GROUP BY week_start, orig, dest
"""
EDGES_DDL = "week_start date, orig string, dest string, cnt bigint"
FILE_BROADCAST_ROWS = SMALL_BROADCAST_ROWS * 10


def publish_files(
    spark: SparkSession,
    state: LoadState,
    level: str,
    rows: DataFrame,
    admins: DataFrame | None,
    calendar: DataFrame,
) -> tuple[int, DataFrame]:
    """Store the flows of some files and republish the weeks they touch.

    ``rows`` are the traffic rows of those files. Returns the load's number
    and the merged edges of the touched weeks, read from a staged copy so
    later steps do not depend on the replaced data.
    """
    run = state.begin_run(spark)
    staging = state.staging(uuid.uuid4().hex)
    flows = dated_flows(rows, year_anchors(calendar), level, admins, by=("source_file",))
    weeks = state.store_flows(flows, level, run)
    merged = state.week_parts(spark, level, weeks, run).groupBy("week_start", "orig", "dest").agg(F.sum("cnt").alias("cnt"))
    merged.write.parquet(f"{staging}/edges")
    edges = spark.read.parquet(f"{staging}/edges")
    sk.write_weekly_edges(edges.withColumn("level", F.lit(level)), state.published, mode="overwrite", partition_by=("level", "week_start"))
    return run, edges


def staged_files(state: LoadState, files: DataFrame) -> DataFrame:
    """Write the distinct names in ``files`` (``source_file``) below the state folder and read them back."""
    path = f"{state.staging(uuid.uuid4().hex)}/files"
    files.select("source_file").distinct().write.parquet(path)
    return files.sparkSession.read.schema("source_file string").parquet(path)


def record_loads(spark: SparkSession, state: LoadState, level: str, files: DataFrame, run: int) -> None:
    """Append one ledger entry of load ``run`` per file of ``files`` (``source_file``) not yet recorded at ``level``.

    Entry ids rise above the existing ones; they are unique but may skip numbers.
    """
    ledger = state.read_ledger(spark)
    done = ledger.where(F.col("level") == F.lit(level)).select("source_file")
    top = state.read_entries(spark).agg(F.max("entry_id")).first()[0] or 0
    entries = files.join(done, "source_file", "left_anti").select(
        (F.lit(top + 1) + F.monotonically_increasing_id()).alias("entry_id"),
        F.lit(run).cast("long").alias("run_id"),
        F.lit(level).alias("level"),
        "source_file",
        F.current_timestamp().alias("loaded_at"),
    )
    new = f"{state.staging(uuid.uuid4().hex)}/ledger"
    entries.write.parquet(new)  # the ledger is read for the entries, so they are staged before it grows
    spark.read.schema(LEDGER_SCHEMA).parquet(new).write.mode("append").parquet(state.ledger)


def read_published(spark: SparkSession, state: LoadState, level: str) -> DataFrame:
    """Published edges of one level from the state folder."""
    edges = sk.read_weekly_edges(spark, state.published, LEVEL_PARTITIONS)
    return edges.where(F.col("level") == F.lit(level)).select(*EDGE_COLUMNS)


def load_pending(
    spark: SparkSession,
    state: LoadState,
    level: str,
    extract_files: DataFrame,
    traffic: DataFrame,
    admins: DataFrame | None,
    calendar: DataFrame,
) -> DataFrame:
    """Load every pending file at ``level``; returns the merged edges of the touched weeks.

    With no pending files nothing is written and the result is empty.
    """
    pending = pending_files(extract_files, state.read_ledger(spark), level)
    if pending.isEmpty():
        return spark.createDataFrame([], EDGES_DDL)
    files = staged_files(state, pending.select(F.col("file_name").alias("source_file")))
    rows = traffic.join(bounded_broadcast(files, FILE_BROADCAST_ROWS), "source_file", "left_semi")
    run, merged = publish_files(spark, state, level, rows, admins, calendar)
    record_loads(spark, state, level, files, run)
    return merged.select(*EDGE_COLUMNS)


def incremental_load(spark: SparkSession, data_dir: str, level: str = "admin1", state: str | None = None) -> DataFrame:
    """Load extract files not yet loaded at ``level`` and merge them into the published weeks.

    The state folder (a fresh one below the shared folder by default) first
    adopts the ledger and published edges of the data set, then the pending
    files are loaded. Returns, for every touched week, the merged edges. With
    no pending files nothing is written, not even the adopted state.
    """
    depth = parse_level(level)
    load_state = LoadState(state or work_dir(spark, "incremental_load"))
    ledger = load_state.read_ledger(spark) if load_state.has_ledger(spark) else read_table(spark, data_dir, "load_ledger")
    if pending_files(read_table(spark, data_dir, "extract_files"), ledger, level).isEmpty():
        return spark.createDataFrame([], EDGES_DDL)
    adopt_existing(
        spark, load_state, read_table(spark, data_dir, "load_ledger"), read_table(spark, data_dir, "published_edges"), level
    )
    return load_pending(
        spark,
        load_state,
        level,
        read_table(spark, data_dir, "extract_files"),
        read_table(spark, data_dir, "traffic_extract"),
        read_table(spark, data_dir, "airport_admins") if depth > 0 else None,
        read_table(spark, data_dir, "week_definitions"),
    )
