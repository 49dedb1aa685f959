"""Jobs that correct what was loaded: taking a load back, and merging deliveries that overlap."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylanes.operators.redeliveries import without_repeats
from skylanes.operators.weeks import dated_flows, year_anchors
from skylanes.plans.incremental import EDGE_COLUMNS, EDGES_DDL
from skylanes.schemas import parse_level
from skylanes.session import work_dir
from skylanes.sinks import edges as sk
from skylanes.sinks.layout import stage
from skylanes.sinks.load_state import LoadState


def undo_load(spark: SparkSession, state: LoadState, level: str = "admin0", run: int | None = None) -> DataFrame:
    """Take a load's files back out of a level's published weeks and out of the ledger.

    ``run`` is the load's number, by default that of the latest load. Files
    that another load also holds stay. Only the weeks that the leaving files
    touch are computed and written again; a week with nothing left keeps an
    empty edge list. The load is marked as undone last, so a stopped job can
    run again, and undoing a load twice changes nothing. Its files then count
    as not loaded, so the next load takes them anew.

    Returns the edges of the touched weeks. Loads that an adopted ledger names
    cannot be undone, since their flows were never stored by file; they raise
    before anything is written.
    """
    parse_level(level)
    entries = state.read_ledger(spark).where(F.col("level") == level)
    if run is None:
        latest = entries.orderBy(F.desc("loaded_at"), F.desc("run_id")).first()
        run = latest and latest.run_id
    own = entries.where(F.col("run_id") == F.lit(run)).select("source_file").distinct()
    if own.isEmpty():
        return spark.createDataFrame([], EDGES_DDL)
    if state.read_runs(spark).where(F.col("run_id") == run).isEmpty():
        raise ValueError(f"the flows of load {run} were not stored by file, so it cannot be undone")

    staging = state.staging(uuid.uuid4().hex)
    leaving = own.join(entries.where(F.col("run_id") != run), "source_file", "left_anti")
    stored = state.read_entries(spark).where(F.col("level") == level).join(leaving, "source_file", "left_semi")
    leaving = stage(stored.select("level", "run_id", "source_file").distinct(), f"{staging}/leaving")
    touched = state.counted_flows(spark, level).join(leaving.select("run_id", "source_file"), ["run_id", "source_file"], "left_semi")
    weeks = [r[0] for r in touched.select("week_start").distinct().collect()]  # as many as the calendar has at most
    parts = state.week_parts(spark, level, weeks, leaving=leaving)
    edges = stage(parts.groupBy("week_start", "orig", "dest").agg(F.sum("cnt").alias("cnt")), f"{staging}/edges")
    sk.write_weekly_edges(edges.withColumn("level", F.lit(level)), state.published, mode="overwrite", partition_by=("level", "week_start"))
    left = {r[0] for r in edges.select("week_start").distinct().collect()}
    for week in set(weeks) - left:
        sk.write_empty_list(spark, f"{state.published}/level={level}/week_start={week}")

    undone = leaving.unionByName(spark.createDataFrame([(level, run, None)], leaving.schema))
    undone.coalesce(1).write.mode("append").parquet(state.undone)
    return edges.select(*EDGE_COLUMNS)


def merge_redeliveries(
    spark: SparkSession,
    traffic: DataFrame,
    calendar: DataFrame,
    level: str = "admin0",
    admins: DataFrame | None = None,
    output: str | None = None,
) -> DataFrame:
    """Weekly edge lists from deliveries that overlap, counting the overlap once.

    A file and its re-deliveries (``..._r2.csv``) count as one delivery, see
    ``without_repeats``. Writes one edge list per week to ``output``, by default
    a new folder, and returns the edges.
    """
    if parse_level(level) and admins is None:
        raise ValueError(f"level {level} needs the airport lookup")
    flows = dated_flows(without_repeats(traffic), year_anchors(calendar), level, admins)
    edges = stage(flows, work_dir(spark, "merged_edges")).select(*EDGE_COLUMNS)
    sk.write_weekly_edges(edges, output or work_dir(spark, "merged_weeks"))
    return edges
