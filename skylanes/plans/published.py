"""Jobs on the published weekly edge lists: totals, compaction and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylanes.operators import published as pb
from skylanes.operators.joins import SMALL_BROADCAST_ROWS, bounded_broadcast
from skylanes.operators import flows as fl
from skylanes.operators.weeks import with_week_start, year_anchors
from skylanes.schemas import LEVELS
from skylanes.session import work_dir
from skylanes.sinks import published_store as ps
from skylanes.sources.tables import read_table

# Reference SQL (DuckDB dialect, tables registered as views under their names).
# Per published week: rows, pairs, repeated pairs and totals.
PUBLISHED_WEEK_TOTALS_SQL = """
WITH p AS (
  SELECT level, file_name, orig, dest, count(*) AS n, sum(cnt) AS cnt
  FROM published_edges GROUP BY level, file_name, orig, dest
)
SELECT level, file_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS pairs,
       count(*) FILTER (WHERE n > 1) AS repeated_pairs, CAST(sum(cnt) AS BIGINT) AS cnt,
       CAST(coalesce(sum(cnt) FILTER (WHERE orig IS NULL OR dest IS NULL), 0) AS BIGINT) AS unknown_cnt
FROM p GROUP BY level, file_name
"""

# Published edges with repeated pairs merged.
COMPACT_PUBLISHED_SQL = """
SELECT level, file_name, orig, dest, CAST(sum(cnt) AS BIGINT) AS cnt
FROM published_edges GROUP BY level, file_name, orig, dest
"""

# Published edges against flows recomputed from the files the ledger lists as loaded.
PUBLISHED_DRIFT_SQL = """
WITH anchors AS (
  SELECT nYear AS year, arg_min(datStart, line_no) AS anchor
  FROM week_definitions WHERE nYear IS NOT NULL GROUP BY nYear
), lv AS (
  SELECT DISTINCT level, source_file FROM load_ledger
), t AS (
  SELECT t.*, CAST(a.anchor + 7 * (t.week - 1) AS DATE) AS week_start
  FROM traffic_extract t JOIN anchors a ON t.year = a.year WHERE t.week IS NOT NULL
), rec AS (
  SELECT lv.level, t.week_start, t.origin_country AS orig, t.destination_country AS dest, t.traffic_estimation AS m
  FROM t JOIN lv ON lv.source_file = t.source_file AND lv.level = 'admin0'
  UNION ALL
  SELECT lv.level, t.week_start,
         CASE lv.level WHEN 'admin1' THEN o.id_1 WHEN 'admin2' THEN o.id_2 WHEN 'admin3' THEN o.id_3
                       WHEN 'admin4' THEN o.id_4 WHEN 'admin5' THEN o.id_5 END,
         CASE lv.level WHEN 'admin1' THEN d.id_1 WHEN 'admin2' THEN d.id_2 WHEN 'admin3' THEN d.id_3
                       WHEN 'admin4' THEN d.id_4 WHEN 'admin5' THEN d.id_5 END,
         t.traffic_estimation
  FROM t JOIN lv ON lv.source_file = t.source_file
                AND lv.level IN ('admin1', 'admin2', 'admin3', 'admin4', 'admin5')
         JOIN airport_admins o ON o.iata_code = t.origin_airport
         JOIN airport_admins d ON d.iata_code = t.destination_airport
), s AS (
  SELECT level, week_start, orig, dest, NULL::HUGEINT AS p, m::HUGEINT AS r FROM rec
  UNION ALL
  SELECT level,
         CASE WHEN regexp_matches(substr(file_name, 1, 10), '^\\d{4}-\\d{2}-\\d{2}$')
              THEN CAST(try_strptime(substr(file_name, 1, 10), '%Y-%m-%d') AS DATE) END,
         orig, dest, cnt::HUGEINT, NULL::HUGEINT
  FROM published_edges
), g AS (
  SELECT level, week_start, orig, dest, coalesce(sum(p), 0) AS published, coalesce(sum(r), 0) AS recomputed
  FROM s GROUP BY level, week_start, orig, dest
)
SELECT level, week_start, orig, dest, CAST(published AS BIGINT) AS published, CAST(recomputed AS BIGINT) AS recomputed,
       CAST(published - recomputed AS BIGINT) AS diff
FROM g WHERE published <> recomputed
"""


def published_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, pairs, repeated pairs and totals per level and published week."""
    return pb.published_week_totals(read_table(spark, data_dir, "published_edges"))


def compact_published_weeks(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge repeated pairs that appends left in the published weeks.

    The published edges are taken into a store (a fresh one below the shared
    folder unless ``store`` names an existing one), then only weeks holding a
    repeated pair are rewritten in place. Returns the compacted store.
    """
    if store is None:
        store = work_dir(spark, "published_store")
        ps.snapshot_published(read_table(spark, data_dir, "published_edges"), store)
    ps.compact_store(spark, store, work_dir(spark, "compact_staging"))
    return ps.read_store(spark, store)


def recomputed_loaded_flows(
    traffic: DataFrame, admins: DataFrame, calendar: DataFrame, ledger: DataFrame, levels: list[str]
) -> DataFrame:
    """Dated flows per level over the files the ledger records as loaded at that level.

    At most two scans of the traffic: one for admin0 (country columns) and
    one whose lookup join is exploded over the requested levels 1-5. Rows are
    first cut to files loaded at any level, then to the (level, file) pairs
    of the ledger, a small broadcast table.
    """
    loaded = ledger.where(F.col("level").isin(levels)).select("level", "source_file").distinct()
    loaded = bounded_broadcast(loaded, SMALL_BROADCAST_ROWS * 10)
    files = bounded_broadcast(loaded.select("source_file").distinct(), SMALL_BROADCAST_ROWS * 10)
    rows = traffic.where(F.col("week").isNotNull()).join(files, "source_file", "left_semi")
    keep = ["source_file", "year", "week", fl.MEASURE]
    parts = []
    if "admin0" in levels:
        parts.append(fl.level_ends(rows, "admin0", None, keep).withColumn("level", F.lit("admin0")))
    areas = [lv for lv in levels if lv != "admin0"]
    if areas:
        parts.append(fl.lookup_level_ends(rows, admins, areas, keep))
    ends = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    ends = ends.join(loaded, ["level", "source_file"], "left_semi")
    dated = with_week_start(ends, year_anchors(calendar)).where(F.col("week_start").isNotNull())
    return dated.groupBy("level", "week_start", "orig", "dest").agg(fl.sum_measure())


def published_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published weekly edges that differ from flows recomputed from the loaded files."""
    published = read_table(spark, data_dir, "published_edges")
    ledger = read_table(spark, data_dir, "load_ledger")
    present = ledger.select("level").unionByName(published.select("level")).distinct()
    levels = sorted({r[0] for r in present.collect()} & set(LEVELS))
    by_week = pb.published_by_week(published)
    if not levels:
        return pb.drift(by_week, by_week.limit(0))
    recomputed = recomputed_loaded_flows(
        read_table(spark, data_dir, "traffic_extract"),
        read_table(spark, data_dir, "airport_admins"),
        read_table(spark, data_dir, "week_definitions"),
        ledger,
        levels,
    )
    return pb.drift(by_week, recomputed)
