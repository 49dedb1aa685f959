"""End-to-end jobs: from delivered extracts to published weekly edge lists.

Each job keeps one lazy plan from scan to sink. Outputs go to a folder the
caller names, or to a fresh folder below the session's shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylanes.operators import flows as fl
from skylanes.operators import quality as qa
from skylanes.operators.weeks import dated_flows, with_week_start, year_anchors
from skylanes.schemas import DEFAULT_PART_FIELDS, LEVELS, parse_level
from skylanes.session import work_dir
from skylanes.sinks import edges as sk
from skylanes.sinks.layout import by_output_partition, stage
from skylanes.sinks.load_state import read_stored_flows
from skylanes.sources.flow_parts import parse_flow_lines, read_part_lines
from skylanes.sources.tables import read_table

LEVEL_PARTITIONS = {"level": T.StringType(), "week_start": T.DateType()}

_ANCHORS = """anchors AS (
  SELECT nYear AS year, arg_min(datStart, line_no) AS anchor
  FROM week_definitions WHERE nYear IS NOT NULL GROUP BY nYear
)"""

# Reference SQL (DuckDB dialect, tables registered as views under their names).
# One file's flows with the smallest airport pair per group; {id_column} is id_1 ... id_5.
FILE_AREA_FLOWS_SQL = """
WITH f AS (SELECT min(source_file) AS name FROM traffic_extract)
SELECT t.year, t.week, CAST(sum(t.traffic_estimation) AS BIGINT) AS cnt, o.{id_column} AS orig, d.{id_column} AS dest,
       min({{'a': t.origin_airport, 'b': t.destination_airport}}).a AS origin_airport,
       min({{'a': t.origin_airport, 'b': t.destination_airport}}).b AS destination_airport
FROM traffic_extract t
JOIN f ON t.source_file = f.name
JOIN airport_admins o ON o.iata_code = t.origin_airport
JOIN airport_admins d ON d.iata_code = t.destination_airport
GROUP BY t.year, t.week, o.{id_column}, d.{id_column}
"""

# Area flows in part-file column order; {id_column} is id_1 ... id_5.
AREA_FLOW_PARTS_SQL = """
SELECT t.year, t.week, CAST(sum(t.traffic_estimation) AS BIGINT) AS cnt, o.{id_column} AS orig, d.{id_column} AS dest
FROM traffic_extract t
JOIN airport_admins o ON o.iata_code = t.origin_airport
JOIN airport_admins d ON d.iata_code = t.destination_airport
GROUP BY t.year, t.week, o.{id_column}, d.{id_column}
"""

# Dated flows of all six levels.
ALL_LEVEL_EDGES_SQL = "WITH " + _ANCHORS + """, t AS (
  SELECT t.*, CAST(a.anchor + 7 * (t.week - 1) AS DATE) AS week_start
  FROM traffic_extract t JOIN anchors a ON t.year = a.year WHERE t.week IS NOT NULL
), j AS (
  SELECT t.week_start, t.traffic_estimation AS m, o.id_1 AS o1, o.id_2 AS o2, o.id_3 AS o3, o.id_4 AS o4,
         o.id_5 AS o5, d.id_1 AS d1, d.id_2 AS d2, d.id_3 AS d3, d.id_4 AS d4, d.id_5 AS d5
  FROM t JOIN airport_admins o ON o.iata_code = t.origin_airport
         JOIN airport_admins d ON d.iata_code = t.destination_airport
), e AS (
  SELECT 'admin0' AS level, week_start, origin_country AS orig, destination_country AS dest,
         traffic_estimation AS m FROM t
  UNION ALL SELECT 'admin1', week_start, o1, d1, m FROM j
  UNION ALL SELECT 'admin2', week_start, o2, d2, m FROM j
  UNION ALL SELECT 'admin3', week_start, o3, d3, m FROM j
  UNION ALL SELECT 'admin4', week_start, o4, d4, m FROM j
  UNION ALL SELECT 'admin5', week_start, o5, d5, m FROM j
)
SELECT level, week_start, orig, dest, CAST(sum(m) AS BIGINT) AS cnt FROM e GROUP BY level, week_start, orig, dest
"""

# Dated area flows per extract file; {id_column} is id_1 ... id_5.
FILE_DATED_AREA_FLOWS_SQL = "WITH " + _ANCHORS + """
SELECT t.source_file, CAST(a.anchor + 7 * (t.week - 1) AS DATE) AS week_start,
       o.{id_column} AS orig, d.{id_column} AS dest, CAST(sum(t.traffic_estimation) AS BIGINT) AS cnt
FROM traffic_extract t
JOIN anchors a ON t.year = a.year
JOIN airport_admins o ON o.iata_code = t.origin_airport
JOIN airport_admins d ON d.iata_code = t.destination_airport
WHERE t.week IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def _inputs(spark: SparkSession, data_dir: str, level: str):
    traffic = read_table(spark, data_dir, "traffic_extract")
    admins = read_table(spark, data_dir, "airport_admins") if parse_level(level) > 0 else None
    calendar = read_table(spark, data_dir, "week_definitions")
    return traffic, admins, calendar


def set_aside_unanchored(traffic: DataFrame, calendar: DataFrame, path: str) -> int:
    """Write rows whose year has no calendar anchor to ``path`` and return how many there are."""
    classified = qa.classify_rows(traffic, calendar)
    classified.where(F.col("reason") == "no_anchor").drop("reason").write.mode("errorifexists").parquet(path)
    return traffic.sparkSession.read.parquet(path).count()


def extract_to_weekly_edges(
    spark: SparkSession, data_dir: str, level: str = "admin1", output: str | None = None
) -> DataFrame:
    """Turn the table of all extract rows into dated weekly edge lists at ``level``, see ``publish_extracts``."""
    parse_level(level)
    traffic, admins, calendar = _inputs(spark, data_dir, level)
    return publish_extracts(traffic, admins, calendar, level, output or work_dir(spark, "extract_to_weekly_edges"))


def publish_extracts(traffic: DataFrame, admins: DataFrame | None, calendar: DataFrame, level: str, output: str) -> DataFrame:
    """Publish the dated weekly edge lists of extract rows at ``level``.

    Writes, below ``output``: ``edges/`` with one CSV per week (header
    ``orig,dest,cnt``), ``set_aside/`` with rows whose year has no calendar
    anchor (their number goes to ``set_aside_count/``) and, at levels 1-5,
    ``unmapped_airports/`` with airports that cannot be placed. Returns the
    published edges, from the staged copy they were written from.
    """
    parse_level(level)
    spark = traffic.sparkSession
    set_aside = set_aside_unanchored(traffic, calendar, f"{output}/set_aside")
    spark.createDataFrame([(level, set_aside)], "level string, rows bigint").write.mode("errorifexists").parquet(
        f"{output}/set_aside_count"
    )
    pairs = stage(fl.airport_pair_sums(traffic), work_dir(spark, "airport_pairs"))
    if admins is not None:
        qa.airports_without_admin(pairs, admins, level).write.mode("errorifexists").parquet(
            f"{output}/unmapped_airports"
        )
    edges = stage(dated_flows(pairs, year_anchors(calendar), level, admins), work_dir(spark, "staged_edges"))
    sk.write_weekly_edges(edges, f"{output}/edges")
    return edges.select("week_start", "orig", "dest", "cnt")


def aggregate_extract_file(
    spark: SparkSession,
    data_dir: str,
    source_file: str | None = None,
    level: str = "admin1",
    output: str | None = None,
) -> DataFrame:
    """Aggregate one delivered extract file into stored part files.

    Sums per (year, week, orig, dest) and, at levels 1-5, keeps the smallest
    airport pair of each group; writes headerless CSV parts (failing if the
    folder exists) and the file's unmapped airports. ``source_file`` defaults
    to the first file name in the extract. Returns the parts as read back.
    """
    depth = parse_level(level)
    output = output or work_dir(spark, "aggregate_extract_file")
    traffic, admins, _ = _inputs(spark, data_dir, level)
    if source_file is None:
        source_file = traffic.agg(F.min("source_file")).first()[0]
    rows = traffic.where(F.col("source_file") == F.lit(source_file))
    if depth == 0:
        flows = fl.od_flows(rows, level)
        sk.write_flow_parts(flows, f"{output}/parts")
    else:
        flows = fl.od_flows_with_sample(rows, level, admins)
        sk.write_flow_parts(flows, f"{output}/parts", sample_airports=True)
        qa.airports_without_admin(rows, admins, level).write.mode("errorifexists").parquet(
            f"{output}/unmapped_airports"
        )
    fields = (*sk.PART_COLUMNS, "origin_airport", "destination_airport")
    return sk.read_flow_parts(spark, f"{output}/parts", fields).select(
        "year", "week", "cnt", "orig", "dest", "origin_airport", "destination_airport"
    )


def flow_parts_roundtrip(
    spark: SparkSession, data_dir: str, level: str = "admin1", output: str | None = None
) -> DataFrame:
    """Store one level's flows as headerless CSV parts and read them back."""
    parse_level(level)
    output = output or work_dir(spark, "flow_parts")
    traffic, admins, _ = _inputs(spark, data_dir, level)
    sk.write_flow_parts(fl.od_flows(traffic, level, admins), output)
    return sk.read_flow_parts(spark, output)


def flow_parts_field_mapping(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = DEFAULT_PART_FIELDS
) -> DataFrame:
    """Stored aggregate lines with columns named by position from ``fields``."""
    parsed = parse_flow_lines(read_table(spark, data_dir, "flow_parts"), fields)
    return parsed.select("part_path", "line_no", "year", "week", "count", "origin", "destination")


def dated_part_edges(lines: DataFrame, calendar: DataFrame, fields: Sequence[str] = DEFAULT_PART_FIELDS) -> DataFrame:
    """Stored aggregate lines as dated edges, one per line (repeats are not merged).

    The level is the path segment after ``stage/``. Lines with an empty week
    and lines whose year has no calendar anchor are dropped; week 0 stays.
    """
    parsed = parse_flow_lines(lines, fields).where(F.col("week").isNotNull())
    dated = with_week_start(parsed, year_anchors(calendar)).where(F.col("week_start").isNotNull())
    return dated.select(
        F.regexp_extract("part_path", r"^(?:.*/)?stage/([^/]+)/", 1).alias("level"),
        "week_start",
        F.col("origin").alias("orig"),
        F.col("destination").alias("dest"),
        F.col("count").alias("cnt"),
    )


def publish_flow_parts(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = DEFAULT_PART_FIELDS,
    output: str | None = None,
) -> DataFrame:
    """Publish the table of stored aggregate part lines, see ``publish_part_lines``."""
    lines, calendar = read_table(spark, data_dir, "flow_parts"), read_table(spark, data_dir, "week_definitions")
    return publish_part_lines(lines, calendar, output or work_dir(spark, "publish_flow_parts"), fields)


def publish_part_folder(
    spark: SparkSession, folder: str, calendar: DataFrame, output: str, fields: Sequence[str] = DEFAULT_PART_FIELDS
) -> DataFrame:
    """Publish the part files below ``folder``, whose paths hold ``stage/<level>/``, see ``publish_part_lines``.

    Marker files, empty parts and files whose names do not end in ``csv`` are ignored.
    """
    return publish_part_lines(read_part_lines(spark, folder), calendar, output, fields)


def publish_part_lines(
    lines: DataFrame, calendar: DataFrame, output: str, fields: Sequence[str] = DEFAULT_PART_FIELDS
) -> DataFrame:
    """Date stored aggregate lines (``part_path, line``) and publish them as weekly edge lists per level.

    Equal lines stay separate. Returns the published edges, from the staged
    copy they were written from.
    """
    edges = stage(dated_part_edges(lines, calendar, fields), work_dir(lines.sparkSession, "staged_edges"))
    sk.write_weekly_edges(edges, output, partition_by=("level", "week_start"))
    return edges.select("level", "week_start", "orig", "dest", "cnt")


def all_level_flows(traffic: DataFrame, admins: DataFrame, calendar: DataFrame) -> DataFrame:
    """Dated flows of all six levels with a ``level`` column, from two scans of ``traffic``.

    admin0 needs every row (country columns); levels 1-5 share one lookup join
    that is exploded per level. Both feed a single aggregation.
    """
    anchors = year_anchors(calendar)
    base = traffic.where(F.col("week").isNotNull())
    country = fl.level_ends(base, "admin0", None, ["year", "week", fl.MEASURE]).withColumn("level", F.lit("admin0"))
    areas = fl.lookup_level_ends(base, admins, LEVELS[1:], ["year", "week", fl.MEASURE])
    ends = country.unionByName(areas)
    dated = with_week_start(ends, anchors).where(F.col("week_start").isNotNull())
    return dated.groupBy("level", "week_start", "orig", "dest").agg(fl.sum_measure())


def backfill_all_levels(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rebuild the dated weekly edge lists of all six levels in one run.

    The traffic is read once, for its sums per airport pair; all levels come
    from those.
    The output folder is replaced as a whole (static overwrite), so no week
    of an earlier build survives at any level. Returns the edges, from the
    staged copy they were written from.
    """
    output = output or work_dir(spark, "backfill_all_levels")
    traffic, admins, calendar = _inputs(spark, data_dir, "admin1")
    pairs = stage(fl.airport_pair_sums(traffic), work_dir(spark, "airport_pairs"))
    edges = stage(all_level_flows(pairs, admins, calendar), work_dir(spark, "staged_edges"))
    sk.write_weekly_edges(edges, output, mode="overwrite", partition_by=("level", "week_start"), overwrite="static")
    return edges.select("level", "week_start", "orig", "dest", "cnt")


def write_file_flows(flows: DataFrame, store: str, level: str) -> None:
    """Store per-file dated flows partitioned by level and source file.

    Dynamic partition overwrite replaces only the files present in ``flows``.
    """
    (
        by_output_partition(
            flows.select(F.lit(level).alias("level"), "source_file", "week_start", "orig", "dest", "cnt"),
            "level",
            "source_file",
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("level", "source_file")
        .parquet(store)
    )


def flows_by_source_file(
    spark: SparkSession, data_dir: str, level: str = "admin1", store: str | None = None
) -> DataFrame:
    """Dated level flows kept per extract file, stored partitioned by level and file.

    Summing over files gives the weekly edge lists; a re-delivered or late file
    is merged by rewriting its partition alone. Only files that still have
    datable rows in the extract are returned; the partitions of withdrawn ones
    stay in the store.
    """
    parse_level(level)
    store = store or work_dir(spark, "flows_by_source_file")
    traffic, admins, calendar = _inputs(spark, data_dir, level)
    flows = dated_flows(traffic, year_anchors(calendar), level, admins, by=("source_file",))
    flows = stage(flows, work_dir(spark, "file_flows"))
    write_file_flows(flows, store, level)
    stored = read_stored_flows(spark, store).where(F.col("level") == F.lit(level))
    stored = stored.join(flows.select("source_file").distinct(), "source_file", "left_semi")
    return stored.select("source_file", "week_start", "orig", "dest", "cnt")


def weekly_csv_sink(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish country-level weekly edges as one CSV per week and read them back."""
    output = output or work_dir(spark, "weekly_csv_sink")
    traffic = read_table(spark, data_dir, "traffic_extract")
    edges = dated_flows(traffic, year_anchors(read_table(spark, data_dir, "week_definitions")), "admin0")
    sk.write_weekly_edges(edges, output)
    return sk.read_weekly_edges(spark, output).select("week_start", "orig", "dest", "cnt")
