"""State of incremental loading, kept in one folder.

Layout below the state folder:

- ``ledger/``: one row per (level, source_file) load, appended after publishing.
- ``baseline/``: weekly edges published before this state took over, by level
  and week (repeated pairs summed).
- ``flows/``: dated flows per loaded file, partitioned by level, week and load.
- ``runs/``: the numbers of all loads begun. Flows count once the ledger has
  their load's number, so what a stopped load left behind is never read.
- ``undone/``: loads taken back, and the files whose flows no longer count.
- ``published/``: the weekly edge lists, CSV, one folder per level and week.

A week's published edges are always recomputed as baseline plus stored file
flows, never read back from the published copy, so repeating a step after a
stop gives the same result. Both are partitioned by week, so a load reads only
the weeks it touches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylanes.functions.columns import file_date
from skylanes.operators.joins import SMALL_BROADCAST_ROWS, bounded_broadcast
from skylanes.sinks.layout import by_output_partition, exists

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType(), False),
        T.StructField("run_id", T.LongType(), False),
        T.StructField("level", T.StringType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
)
FLOW_SCHEMA = "source_file string, orig string, dest string, cnt bigint, level string, week_start date, run_id bigint"
BASELINE_SCHEMA = "level string, week_start date, orig string, dest string, cnt bigint"
# A load taken back at a level (no source_file), or a file whose flows from that load no longer count.
UNDONE_DDL = "level string, run_id bigint, source_file string"
UNDATED_DDL = "file_name string, orig string, dest string, cnt bigint, level string"


def read_stored_flows(spark: SparkSession, path: str) -> DataFrame:
    """Flows stored per level and source file; the schema is declared, so an empty store reads as no rows."""
    stored = spark.read.schema("week_start date, orig string, dest string, cnt bigint, level string, source_file string")
    return stored.parquet(path).select("level", "source_file", "week_start", "orig", "dest", "cnt")


@dataclass(frozen=True)
class LoadState:
    """Paths of one incremental-load state folder."""

    root: str

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def baseline(self) -> str:
        return f"{self.root}/baseline"

    @property
    def flows(self) -> str:
        return f"{self.root}/flows"

    @property
    def runs(self) -> str:
        return f"{self.root}/runs"

    @property
    def undone(self) -> str:
        return f"{self.root}/undone"

    @property
    def set_aside(self) -> str:
        return f"{self.root}/set_aside"

    @property
    def undated(self) -> str:
        return f"{self.root}/undated"

    @property
    def published(self) -> str:
        return f"{self.root}/published"

    def staging(self, run: str) -> str:
        return f"{self.root}/staging/{run}"

    def has_ledger(self, spark: SparkSession) -> bool:
        return exists(spark, self.ledger)

    def read_undated(self, spark: SparkSession) -> DataFrame:
        """Adopted rows whose file name holds no date; they belong to no week."""
        if not exists(spark, self.undated):
            return spark.createDataFrame([], UNDATED_DDL)
        return spark.read.schema(UNDATED_DDL).parquet(self.undated)

    def read_ledger(self, spark: SparkSession) -> DataFrame:
        """Entries of the loads that count, without those taken back."""
        entries = self.read_entries(spark)
        if not exists(spark, self.undone):
            return entries
        undone = self.read_undone(spark).where("source_file IS NULL").select("level", "run_id").distinct()
        kept = entries.join(bounded_broadcast(undone, SMALL_BROADCAST_ROWS), ["level", "run_id"], "left_anti")
        return kept.select(*LEDGER_SCHEMA.fieldNames())

    def read_undone(self, spark: SparkSession) -> DataFrame:
        if exists(spark, self.undone):
            return spark.read.schema(UNDONE_DDL).parquet(self.undone)
        return spark.createDataFrame([], UNDONE_DDL)

    def read_runs(self, spark: SparkSession) -> DataFrame:
        """Numbers of all loads that this state began."""
        if exists(spark, self.runs):
            return spark.read.schema("run_id bigint").parquet(self.runs)
        return spark.createDataFrame([], "run_id bigint")

    def read_entries(self, spark: SparkSession) -> DataFrame:
        """All entries ever made, also of loads taken back."""
        if exists(spark, self.ledger):
            return spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger)
        return spark.createDataFrame([], LEDGER_SCHEMA)

    def read_baseline(self, spark: SparkSession) -> DataFrame:
        if exists(spark, self.baseline):
            stored = spark.read.schema("orig string, dest string, cnt bigint, level string, week_start date")
            return stored.parquet(self.baseline).select("level", "week_start", "orig", "dest", "cnt")
        return spark.createDataFrame([], BASELINE_SCHEMA)

    def read_flows(self, spark: SparkSession) -> DataFrame:
        if exists(spark, self.flows):
            return spark.read.schema(FLOW_SCHEMA).parquet(self.flows)
        return spark.createDataFrame([], FLOW_SCHEMA)

    def begin_run(self, spark: SparkSession) -> int:
        """A number that no load has had, stopped ones included."""
        begun = self.read_entries(spark).select("run_id").unionByName(self.read_runs(spark))
        run = (begun.agg(F.max("run_id")).first()[0] or 0) + 1
        spark.createDataFrame([(run,)], "run_id bigint").coalesce(1).write.mode("append").parquet(self.runs)
        return run

    def store_flows(self, flows: DataFrame, level: str, run: int) -> list[date]:
        """Keep the dated flows of one load; returns the weeks they touch, as many as the calendar has at most."""
        rows = flows.select("source_file", "orig", "dest", "cnt", F.lit(level).alias("level"), "week_start", F.lit(run).cast("long").alias("run_id"))
        keys = ("level", "week_start", "run_id")
        by_output_partition(rows, *keys).write.mode("append").partitionBy(*keys).parquet(self.flows)
        own = self.read_flows(flows.sparkSession).where((F.col("level") == level) & (F.col("run_id") == run))
        return sorted(r[0] for r in own.select("week_start").distinct().collect())

    def counted_flows(self, spark: SparkSession, level: str, run: int | None = None) -> DataFrame:
        """Stored flows of finished loads, and of ``run``, whose files have not been taken back."""
        finished = self.read_entries(spark).where(F.col("level") == level).select("run_id")
        if run is not None:
            finished = finished.unionByName(spark.range(run, run + 1).toDF("run_id"))
        flows = self.read_flows(spark).where(F.col("level") == level)
        flows = flows.join(bounded_broadcast(finished.distinct(), SMALL_BROADCAST_ROWS), "run_id", "left_semi")
        if not exists(spark, self.undone):
            return flows
        return without_files(flows, self.read_undone(spark).where(F.col("level") == level))

    def week_parts(
        self, spark: SparkSession, level: str, weeks: Sequence[date], run: int | None = None, leaving: DataFrame | None = None
    ) -> DataFrame:
        """All that ``weeks`` are made of: the baseline, the flows of finished loads and those of ``run``.

        ``leaving`` (``run_id, source_file``) names files to leave out. Other
        weeks' partitions are not read.
        """
        chosen = (F.col("level") == level) & F.col("week_start").isin(list(weeks))
        flows = self.counted_flows(spark, level, run).where(chosen)
        if leaving is not None:
            flows = without_files(flows, leaving)
        columns = ("week_start", "orig", "dest", "cnt")
        return self.read_baseline(spark).where(chosen).select(*columns).unionByName(flows.select(*columns))


def without_files(flows: DataFrame, files: DataFrame) -> DataFrame:
    """``flows`` without those that the loads in ``files`` (``run_id, source_file``) stored for the named files."""
    named = files.where("source_file IS NOT NULL").select("run_id", "source_file").distinct()
    return flows.join(bounded_broadcast(named, SMALL_BROADCAST_ROWS), ["run_id", "source_file"], "left_anti")


def adopt_existing(
    spark: SparkSession, state: LoadState, ledger: DataFrame, published: DataFrame, level: str | None = None
) -> None:
    """Take over an earlier system's ledger and published edges.

    The ledger rows are copied once. For ``level`` (or every level present in
    ``published``), the published rows become that level's baseline (summed
    per pair and week, the week from ``YYYY-MM-DD.csv`` names) and are also
    written, unmerged, as its initial published CSVs, so weeks no load
    touches stay exactly as they were. Rows of files without a date in their
    name are kept apart, see ``LoadState.read_undated``. A level's partitions are written with
    dynamic overwrite and a marker is written last, so a stop during
    adoption is repaired by running it again.
    """
    if not exists(spark, state.ledger):
        ledger.select(*LEDGER_SCHEMA.fieldNames()).write.mode("overwrite").parquet(state.ledger)
    if level is None:
        levels = [r[0] for r in published.select("level").distinct().collect()]
    else:
        levels = [level]
    for lv in levels:
        marker = f"{state.root}/adopted/level={lv}"
        if exists(spark, marker):
            continue
        own = published.where(F.col("level") == F.lit(lv)).withColumn("week_start", file_date("file_name"))
        dated = own.where(F.col("week_start").isNotNull())
        (
            own.where(F.col("week_start").isNull())
            .select("file_name", "orig", "dest", "cnt", "level")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("level")
            .parquet(state.undated)
        )
        (
            by_output_partition(
                dated.groupBy("level", "week_start", "orig", "dest").agg(F.sum("cnt").alias("cnt")), "level", "week_start"
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("level", "week_start")
            .parquet(state.baseline)
        )
        (
            by_output_partition(dated.select("level", "week_start", "orig", "dest", "cnt"), "level", "week_start")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .partitionBy("level", "week_start")
            .csv(state.published)
        )
        spark.createDataFrame([(lv,)], "level string").write.mode("overwrite").parquet(marker)
