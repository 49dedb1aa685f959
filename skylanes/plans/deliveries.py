"""Jobs over folders: new deliveries to weekly edge lists, and older weekly files to a load state."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylanes.operators import flows as fl
from skylanes.operators import quality as qa
from skylanes.operators.weeks import dated_flows, year_anchors
from skylanes.schemas import parse_level
from skylanes.session import work_dir
from skylanes.sinks import edges as sk
from skylanes.sinks.layout import exists, stage
from skylanes.sinks.load_state import LEDGER_SCHEMA, LoadState, adopt_existing
from skylanes.sources.files import read_traffic_text
from skylanes.sources.manifest import list_delivered_files, list_weekly_files, without_published_month


def new_deliveries(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Delivered weekly extracts, with ``month`` and ``path``, whose month has no edge list in ``output`` yet.

    Months whose files touched no week named after them are known from the
    log that ``new_deliveries_to_edges`` keeps.
    """
    names = list_weekly_files(spark, output)
    if exists(spark, f"{output}/_loaded_months"):
        loaded = spark.read.schema("month string").parquet(f"{output}/_loaded_months")
        names = names.unionByName(loaded.select(F.col("month").alias("file_name")))
    return without_published_month(list_delivered_files(spark, folder), names)


def new_deliveries_to_edges(
    spark: SparkSession, folder: str, output: str, calendar: DataFrame, level: str = "admin0", admins: DataFrame | None = None
) -> DataFrame:
    """Add the flows of newly delivered months to a level's weekly edge lists.

    ``folder`` holds tab-separated extracts, plain or gzip; ``output`` the
    weekly edge lists of ``level``, one folder ``week_start=YYYY-MM-DD`` each.
    A month counts as published once a week named after it is there, so all
    files of a month have to arrive before the job runs. Rows are added to
    lists that exist, without merging equal pairs. At levels 1-5 the airports
    that cannot be placed are written to ``_unmapped_airports`` below
    ``output``. If no file is pending, nothing is written.

    Returns the added edges. Only the paths of pending files pass through the
    Spark driver.
    """
    if parse_level(level) and admins is None:
        raise ValueError(f"level {level} needs the airport lookup")
    pending = new_deliveries(spark, folder, output).select("path", "month").collect()
    if not pending:
        return spark.createDataFrame([], "week_start date, orig string, dest string, cnt bigint")
    pairs = stage(fl.airport_pair_sums(read_traffic_text(spark, [r.path for r in pending])), work_dir(spark, "airport_pairs"))
    edges = stage(dated_flows(pairs, year_anchors(calendar), level, admins), work_dir(spark, "staged_edges"))
    if parse_level(level):
        qa.airports_without_admin(pairs, admins, level).write.parquet(f"{output}/_unmapped_airports/{uuid.uuid4().hex}")
    sk.write_weekly_edges(edges, output, mode="append")
    months = spark.createDataFrame(sorted({(r.month,) for r in pending}), "month string")
    months.coalesce(1).write.mode("append").parquet(f"{output}/_loaded_months")
    return edges.select("week_start", "orig", "dest", "cnt")


def adopt_weekly_files(spark: SparkSession, folder: str, state: str, ledger: DataFrame | None = None) -> DataFrame:
    """Take flat weekly files, ``<level>/YYYY-MM-DD.csv`` below ``folder``, into a load state.

    Later incremental loads of ``state`` then add to their weeks. ``ledger``
    names the extract files whose flows they hold; without it, a later load
    counts all delivered files as new. Lines that are no edges, and all lines
    of files without a date in their name, are kept in the state's
    ``set_aside`` table with the reason.

    Returns ``level, week_start, orig, dest, cnt``, a row per line; equal
    lines stay separate.
    """
    load_state = LoadState(state)
    lines = stage(sk.read_flat_weekly_lines(spark, folder), f"{load_state.staging(uuid.uuid4().hex)}/lines")
    lines.where(F.col("problem").isNotNull()).select("level", "file_name", "line", "problem").write.mode("overwrite").parquet(
        load_state.set_aside
    )
    edges = lines.where(F.col("problem").isNull())
    adopt_existing(spark, load_state, spark.createDataFrame([], LEDGER_SCHEMA) if ledger is None else ledger, edges)
    return edges.select("level", "week_start", "orig", "dest", "cnt")
