"""Jobs that audit the extract, the airport lookup, the calendar and the deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylanes.operators import quality as qa
from skylanes.session import work_dir
from skylanes.sources import manifest as mf
from skylanes.sources.tables import read_table

# Reference SQL (DuckDB dialect, tables registered as views under their names).
# Airports that cannot be placed at a level; {id_column} is id_1 ... id_5.
AIRPORTS_WITHOUT_ADMIN_SQL = """
WITH airports AS (
  SELECT origin_airport AS airport FROM traffic_extract WHERE origin_airport IS NOT NULL
  UNION SELECT destination_airport FROM traffic_extract WHERE destination_airport IS NOT NULL
), matched AS (
  SELECT origin_airport, destination_airport FROM traffic_extract
  WHERE origin_airport IN (SELECT iata_code FROM airport_admins)
    AND destination_airport IN (SELECT iata_code FROM airport_admins)
), matched_airports AS (
  SELECT origin_airport AS airport FROM matched UNION SELECT destination_airport FROM matched
)
SELECT airport, 'not_in_lookup' AS reason FROM airports
WHERE airport NOT IN (SELECT iata_code FROM airport_admins)
UNION ALL
SELECT airport, 'null_admin' FROM matched_airports
WHERE airport IN (SELECT iata_code FROM airport_admins WHERE {id_column} IS NULL)
"""

# Quarantined extract rows with the first reason that applies.
QUARANTINED_ROWS_SQL = """
SELECT * FROM (
  SELECT source_file, origin_airport, destination_airport, year, week, traffic_estimation,
         CASE WHEN year IS NULL THEN 'no_year'
              WHEN week IS NULL THEN 'no_week'
              WHEN year NOT IN (SELECT nYear FROM week_definitions WHERE nYear IS NOT NULL) THEN 'no_anchor'
              WHEN traffic_estimation IS NULL THEN 'no_measure' END AS reason
  FROM traffic_extract
) WHERE reason IS NOT NULL
"""

# Groups of identical extract lines over all 35 provider columns.
DUPLICATE_EXTRACT_ROWS_SQL = """
SELECT origin_airport, destination_airport, year, week, route, traffic_estimation,
       count(*) AS copies, count(DISTINCT source_file) AS files,
       traffic_estimation * (count(*) - 1) AS extra_travellers
FROM traffic_extract
GROUP BY origin_airport, origin_city, origin_country, origin_continent, origin_iata_region, origin_unwto_region,
         destination_airport, destination_city, destination_country, destination_continent,
         destination_iata_region, destination_unwto_region,
         via_airport_1, via_city_1, via_country_1, via_continent_1, via_iata_region_1, via_unwto_region_1,
         via_airport_2, via_city_2, via_country_2, via_continent_2, via_iata_region_2, via_unwto_region_2,
         traffic_estimation, traffic_estimation_first, traffic_estimation_business, traffic_estimation_economy,
         route, operating_carrier_1, operating_carrier_2, operating_carrier_3, day_pattern, year, week
HAVING count(*) > 1
"""

# Rows delivered in a file of a later month than their travel week.
LATE_ROWS_SQL = """
WITH anchors AS (
  SELECT nYear AS year, arg_min(datStart, line_no) AS anchor
  FROM week_definitions WHERE nYear IS NOT NULL GROUP BY nYear
), r AS (
  SELECT t.source_file, t.traffic_estimation,
         CAST(a.anchor + 7 * (t.week - 1) AS DATE) AS week_start,
         replace(regexp_extract(t.source_file, '\\d{4}_\\d{2}', 0), '_', '-') AS file_month
  FROM traffic_extract t JOIN anchors a ON t.year = a.year
  WHERE t.week IS NOT NULL
)
SELECT source_file, week_start, count(*) AS rows,
       CAST(coalesce(sum(traffic_estimation), 0) AS BIGINT) AS travellers,
       CAST(max(CAST(substr(file_month, 1, 4) AS INT) * 12 + CAST(substr(file_month, 6, 2) AS INT)
                - (year(week_start + 3) * 12 + month(week_start + 3))) AS INT) AS months_late
FROM r
WHERE file_month <> '' AND strftime(week_start + 3, '%Y-%m') < file_month
GROUP BY source_file, week_start
"""

# Lookup codes listed more than once.
LOOKUP_DUPLICATE_CODES_SQL = """
SELECT iata_code, count(*) AS listings,
       count(DISTINCT {'a': id_0, 'b': id_1, 'c': id_2, 'd': id_3, 'e': id_4, 'f': id_5}) AS variants,
       count(DISTINCT {'a': id_0, 'b': id_1, 'c': id_2, 'd': id_3, 'e': id_4, 'f': id_5}) > 1 AS conflicting
FROM airport_admins GROUP BY iata_code HAVING count(*) > 1
"""

# Per level 1-5: traffic placed, lost and in unknown areas.
LOOKUP_COVERAGE_SQL = """
WITH t AS (SELECT * FROM traffic_extract WHERE traffic_estimation IS NOT NULL),
base AS (
  SELECT sum(traffic_estimation) AS total,
         sum(CASE WHEN origin_airport IS NULL OR destination_airport IS NULL
                    OR origin_airport NOT IN (SELECT iata_code FROM airport_admins)
                    OR destination_airport NOT IN (SELECT iata_code FROM airport_admins)
                  THEN traffic_estimation ELSE 0 END) AS lost
  FROM t
), j AS (
  SELECT t.traffic_estimation AS m, o.id_1 AS o1, o.id_2 AS o2, o.id_3 AS o3, o.id_4 AS o4, o.id_5 AS o5,
         d.id_1 AS d1, d.id_2 AS d2, d.id_3 AS d3, d.id_4 AS d4, d.id_5 AS d5
  FROM t JOIN airport_admins o ON o.iata_code = t.origin_airport
         JOIN airport_admins d ON d.iata_code = t.destination_airport
), lv AS (
  SELECT 'admin1' AS level, sum(CASE WHEN o1 IS NOT NULL AND d1 IS NOT NULL THEN m ELSE 0 END) AS mapped,
         sum(CASE WHEN o1 IS NULL OR d1 IS NULL THEN m ELSE 0 END) AS unknown FROM j
  UNION ALL
  SELECT 'admin2', sum(CASE WHEN o2 IS NOT NULL AND d2 IS NOT NULL THEN m ELSE 0 END),
         sum(CASE WHEN o2 IS NULL OR d2 IS NULL THEN m ELSE 0 END) FROM j
  UNION ALL
  SELECT 'admin3', sum(CASE WHEN o3 IS NOT NULL AND d3 IS NOT NULL THEN m ELSE 0 END),
         sum(CASE WHEN o3 IS NULL OR d3 IS NULL THEN m ELSE 0 END) FROM j
  UNION ALL
  SELECT 'admin4', sum(CASE WHEN o4 IS NOT NULL AND d4 IS NOT NULL THEN m ELSE 0 END),
         sum(CASE WHEN o4 IS NULL OR d4 IS NULL THEN m ELSE 0 END) FROM j
  UNION ALL
  SELECT 'admin5', sum(CASE WHEN o5 IS NOT NULL AND d5 IS NOT NULL THEN m ELSE 0 END),
         sum(CASE WHEN o5 IS NULL OR d5 IS NULL THEN m ELSE 0 END) FROM j
)
SELECT lv.level, CAST(coalesce(base.total, 0) AS BIGINT) AS total, CAST(coalesce(base.lost, 0) AS BIGINT) AS lost,
       CAST(coalesce(lv.mapped, 0) AS BIGINT) AS mapped, CAST(coalesce(lv.unknown, 0) AS BIGINT) AS unknown
FROM lv, base
"""

# The provider calendar checked per year.
CALENDAR_CHECK_SQL = """
WITH s AS (
  SELECT nYear, arg_min(datStart, line_no) AS anchor, min(datStart) AS earliest,
         count(*) AS lines, count(DISTINCT datStart) AS weeks
  FROM week_definitions GROUP BY nYear
), d AS (
  SELECT DISTINCT nYear, datStart FROM week_definitions WHERE datStart IS NOT NULL
), g AS (
  SELECT nYear, count(*) FILTER (WHERE gap <> 7) AS irregular_gaps
  FROM (SELECT nYear, datStart - lag(datStart) OVER (PARTITION BY nYear ORDER BY datStart) AS gap FROM d)
  GROUP BY nYear
)
SELECT s.nYear, anchor, earliest, lines, weeks, lines - weeks AS repeated_lines,
       anchor IS DISTINCT FROM earliest AS first_not_earliest, coalesce(irregular_gaps, 0) AS irregular_gaps
FROM s LEFT JOIN g ON s.nYear IS NOT DISTINCT FROM g.nYear
"""

# Weekly totals at country level against the lookup levels.
LEVEL_RECONCILIATION_SQL = """
WITH a0 AS (
  SELECT year, week, coalesce(sum(traffic_estimation), 0) AS admin0_total
  FROM traffic_extract GROUP BY year, week
), l AS (
  SELECT t.year, t.week, sum(t.traffic_estimation) AS level_total
  FROM traffic_extract t
  JOIN airport_admins o ON o.iata_code = t.origin_airport
  JOIN airport_admins d ON d.iata_code = t.destination_airport
  GROUP BY t.year, t.week
)
SELECT a0.year, a0.week, CAST(admin0_total AS BIGINT) AS admin0_total,
       CAST(coalesce(level_total, 0) AS BIGINT) AS level_total,
       CAST(admin0_total - coalesce(level_total, 0) AS BIGINT) AS lost
FROM a0 LEFT JOIN l ON a0.year IS NOT DISTINCT FROM l.year AND a0.week IS NOT DISTINCT FROM l.week
"""

# Rows whose cabin counts do not add up to the total, per file and week.
CABIN_SPLIT_MISMATCH_SQL = """
SELECT source_file, year, week, count(*) AS rows,
       CAST(sum(traffic_estimation_first + traffic_estimation_business + traffic_estimation_economy
                - traffic_estimation) AS BIGINT) AS gap
FROM traffic_extract
WHERE traffic_estimation_first + traffic_estimation_business + traffic_estimation_economy <> traffic_estimation
GROUP BY source_file, year, week
"""

# Extract codes that miss the lookup only through case or surrounding spaces.
AIRPORT_CODE_VARIANTS_SQL = """
WITH v AS (
  SELECT origin_airport AS code FROM traffic_extract UNION SELECT destination_airport FROM traffic_extract
), cand AS (
  SELECT code FROM v
  WHERE code IS NOT NULL AND code NOT IN (SELECT iata_code FROM airport_admins)
    AND upper(trim(code)) IN (SELECT upper(trim(iata_code)) FROM airport_admins)
)
SELECT c.code, upper(trim(c.code)) AS canonical,
       (SELECT count(*) FROM traffic_extract t WHERE t.origin_airport = c.code OR t.destination_airport = c.code) AS rows
FROM cand c
"""

# Delivered weekly extracts with dataset name and month.
INPUT_MANIFEST_SQL = """
SELECT file_name, regexp_replace(file_name, '\\.gz$', '') AS dataset,
       replace(regexp_extract(file_name, '\\d{4}_\\d{2}', 0), '_', '-') AS month, size_bytes, delivered_at
FROM extract_files
WHERE contains(file_name, '_W_') AND regexp_matches(file_name, '\\d{4}_\\d{2}')
"""

# Published weekly files per level.
PROCESSED_MANIFEST_SQL = """
SELECT level, file_name,
       CASE WHEN regexp_matches(substr(file_name, 1, 10), '^\\d{4}-\\d{2}-\\d{2}$')
            THEN CAST(try_strptime(substr(file_name, 1, 10), '%Y-%m-%d') AS DATE) END AS week_start,
       count(*) AS rows
FROM published_edges WHERE contains(file_name, '.csv') GROUP BY level, file_name
"""

# Weekly extracts whose month is in no published file name of a level; {level} is the level text.
PENDING_BY_MONTH_SQL = """
WITH c AS (
  SELECT file_name, replace(regexp_extract(file_name, '\\d{{4}}_\\d{{2}}', 0), '_', '-') AS month
  FROM extract_files WHERE contains(file_name, '_W_') AND regexp_matches(file_name, '\\d{{4}}_\\d{{2}}')
), done AS (
  SELECT DISTINCT file_name AS f FROM published_edges WHERE level = '{level}'
)
SELECT file_name, month FROM c WHERE NOT EXISTS (SELECT 1 FROM done WHERE contains(done.f, c.month))
"""

# The ledger reduced to one entry per level and file.
LEDGER_CURRENT_STATE_SQL = """
SELECT level, source_file, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded, count(*) AS loads,
       source_file IN (SELECT file_name FROM extract_files) AS still_delivered
FROM load_ledger GROUP BY level, source_file
"""

# Per delivered file: rows, travellers, NULL measures and weeks covered.
EXTRACT_FILE_SUMMARY_SQL = """
WITH s AS (
  SELECT source_file, count(*) AS rows, sum(traffic_estimation) AS travellers,
         count(*) FILTER (WHERE traffic_estimation IS NULL) AS null_measures,
         min(CASE WHEN year IS NOT NULL AND week IS NOT NULL THEN year * 100 + week END) AS fyw,
         max(CASE WHEN year IS NOT NULL AND week IS NOT NULL THEN year * 100 + week END) AS lyw
  FROM traffic_extract GROUP BY source_file
)
SELECT f.file_name, f.size_bytes, f.delivered_at, coalesce(s.rows, 0) AS rows,
       CAST(coalesce(s.travellers, 0) AS BIGINT) AS travellers, coalesce(s.null_measures, 0) AS null_measures,
       CAST(s.fyw AS INT) AS first_year_week, CAST(s.lyw AS INT) AS last_year_week
FROM extract_files f LEFT JOIN s ON s.source_file = f.file_name
"""


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def airports_without_admin(spark: SparkSession, data_dir: str, level: str = "admin1") -> DataFrame:
    """Airports in the extracts that cannot be placed in an area at ``level``, with the reason."""
    return qa.airports_without_admin(_t(spark, data_dir, "traffic_extract"), _t(spark, data_dir, "airport_admins"), level)


def validate_extract_rows(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Split extract rows into a typed valid table and a quarantine with reasons.

    Both are written as one Parquet table partitioned by ``status`` (below
    ``output``, or a fresh folder under the shared folder), each part on its
    own, since a write of both at once would first sort all rows by status.
    The quarantined rows are returned from what was written.
    """
    output = output or work_dir(spark, "validate_extract_rows")
    classified = qa.classify_rows(_t(spark, data_dir, "traffic_extract"), _t(spark, data_dir, "week_definitions"))
    status = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    split = classified.withColumn("status", status)
    for part in ("valid", "quarantine"):
        split.where(F.col("status") == part).drop("status").write.mode("errorifexists").parquet(f"{output}/status={part}")
    stored = spark.read.schema(split.schema).parquet(output)
    return stored.where(F.col("status") == "quarantine").select(*qa.QUARANTINE_COLUMNS)


def duplicate_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines delivered more than once, within a file or across re-deliveries."""
    return qa.duplicate_extract_rows(_t(spark, data_dir, "traffic_extract"))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered in a file of a later month than their travel week."""
    return qa.late_rows_report(_t(spark, data_dir, "traffic_extract"), _t(spark, data_dir, "week_definitions"))


def lookup_duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport codes listed more than once in the lookup."""
    return qa.lookup_duplicate_codes(_t(spark, data_dir, "airport_admins"))


def lookup_coverage_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per level, traffic placed in named areas, lost, or in unknown areas."""
    return qa.lookup_coverage_by_level(_t(spark, data_dir, "traffic_extract"), _t(spark, data_dir, "airport_admins"))


def calendar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchor, earliest start, week count and irregular gaps per calendar year."""
    return qa.calendar_check(_t(spark, data_dir, "week_definitions"))


def level_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly totals at country level against the lookup levels."""
    return qa.level_reconciliation(_t(spark, data_dir, "traffic_extract"), _t(spark, data_dir, "airport_admins"))


def cabin_split_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and weeks with rows whose cabin counts do not add up to the total."""
    return qa.cabin_split_mismatch(_t(spark, data_dir, "traffic_extract"))


def airport_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract codes that miss the lookup only through case or surrounding spaces."""
    return qa.airport_code_variants(_t(spark, data_dir, "traffic_extract"), _t(spark, data_dir, "airport_admins"))


def input_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered weekly extracts with dataset name and month."""
    return mf.input_manifest(_t(spark, data_dir, "extract_files"))


def processed_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly output files already published per level."""
    return mf.processed_manifest(_t(spark, data_dir, "published_edges"))


def pending_files(spark: SparkSession, data_dir: str, level: str = "admin1") -> DataFrame:
    """Weekly extracts whose month appears in no published file name of ``level``."""
    return mf.pending_by_month(_t(spark, data_dir, "extract_files"), _t(spark, data_dir, "published_edges"), level)


def ledger_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ledger entry per level and file, and whether the file is still delivered."""
    return mf.ledger_current_state(_t(spark, data_dir, "load_ledger"), _t(spark, data_dir, "extract_files"))


def extract_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, travellers and weeks per delivered file, for load auditing."""
    return mf.extract_file_summary(_t(spark, data_dir, "extract_files"), _t(spark, data_dir, "traffic_extract"))
