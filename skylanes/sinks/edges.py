"""CSV outputs: headerless aggregate part files and weekly edge lists.

Weekly edge lists are written under one folder per week,
``week_start=YYYY-MM-DD/part-*.csv``, with the header ``orig,dest,cnt``,
standard CSV quoting (an id holding a comma survives) and NULL as an empty
field. Rows are hash-partitioned by week before writing, so each week is
written by one task (``files_per_week`` spreads a week over more tasks when
its edge list is large).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylanes.functions.columns import file_date
from skylanes.schemas import EDGE_SCHEMA, FLOW_PART_TYPES
from skylanes.sinks.layout import by_output_partition

# A reader takes quoted empty text as text only if NULL has another spelling; an unquoted empty field stays NULL.
NULL_TEXT = "\\N"
# First line of the flat weekly files of the original program.
FLAT_HEADER = "orig, dest, cnt"
PART_COLUMNS = ("year", "week", "cnt", "orig", "dest")


def write_flow_parts(flows: DataFrame, path: str, sample_airports: bool = False) -> None:
    """Store flows as headerless CSV parts: year, week, cnt, orig, dest[, airports].

    Refuses to write into an existing folder. NULL is written as an empty
    field and empty text as a quoted one.
    """
    cols = [*PART_COLUMNS, *(("origin_airport", "destination_airport") if sample_airports else ())]
    _keep_spaces(flows.select(*cols).write.mode("errorifexists")).csv(path)


def _keep_spaces(writer):
    """CSV writers trim leading and trailing spaces by default; codes may carry them."""
    return writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)


def part_schema(fields: Sequence[str]) -> T.StructType:
    """Positional schema for part files: ``fields`` name the columns in file order."""
    return T.StructType([T.StructField(f, FLOW_PART_TYPES.get(f, T.StringType()), True) for f in fields])


def read_flow_parts(spark: SparkSession, path: str, fields: Sequence[str] = PART_COLUMNS) -> DataFrame:
    """Read headerless part files, naming columns by position from ``fields``.

    Only files whose names end in ``csv`` are read. Surplus columns in a file
    are dropped, and empty parts contribute no rows.
    """
    reader = spark.read.schema(part_schema(fields)).option("mode", "PERMISSIVE").option("nullValue", NULL_TEXT)
    return reader.option("pathGlobFilter", "*csv").csv(path)


def _check_dated(edges: DataFrame) -> None:
    """Raise if any edge lacks a week. Free when the plan already proves the column non-NULL."""
    if not edges.schema["week_start"].nullable:
        return
    if edges.where(F.col("week_start").isNull()).limit(1).count():
        raise ValueError("edges without a week_start (year missing from the calendar) cannot be published")


def write_weekly_edges(
    edges: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = ("week_start",),
    files_per_week: int = 1,
    max_records_per_file: int | None = None,
    overwrite: str = "dynamic",
) -> None:
    """Publish edges as one CSV edge list per week (and per any leading partition key).

    ``mode="append"`` adds a batch to weeks that already exist without merging
    equal pairs; ``"overwrite"`` replaces only the weeks present in ``edges``
    (``overwrite="dynamic"``) or the whole folder (``overwrite="static"``).
    Undated edges raise before anything is written.
    """
    _check_dated(edges)
    keys = [F.col(c) for c in partition_by]
    if files_per_week > 1:
        keys.append(F.pmod(F.xxhash64("orig", "dest"), F.lit(files_per_week)))
    writer = _keep_spaces(
        by_output_partition(edges.select(*partition_by, "orig", "dest", "cnt"), *keys)
        .write.mode(mode)
        .option("header", True)
        .option("partitionOverwriteMode", overwrite)
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.partitionBy(*partition_by).csv(path)


def write_empty_list(spark: SparkSession, path: str) -> None:
    """Replace the edge list of one week, in folder ``path``, by one with a header only."""
    spark.createDataFrame([], EDGE_SCHEMA).coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_weekly_edges(spark: SparkSession, path: str, partition_types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Read weekly edge lists back; ``week_start`` (and ``level``) come from folder names."""
    partition_types = partition_types or {"week_start": T.DateType()}
    schema = T.StructType(
        EDGE_SCHEMA.fields + [T.StructField(name, t, True) for name, t in partition_types.items()]
    )
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").option("nullValue", NULL_TEXT).csv(path)


def read_flat_weekly_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read flat weekly files, ``<level>/YYYY-MM-DD.csv``, line by line.

    Such a file begins with the line ``orig, dest, cnt`` and holds batches of
    ``orig,dest,cnt`` without quoting, each followed by an empty line. An
    empty field is NULL and text is kept as it stands. Returns ``level,
    file_name, week_start, orig, dest, cnt, line, problem`` with a row for each
    line but headers and empty ones. ``problem`` says why a line is no edge:
    ``no_date`` in the file's name, ``not_three_fields`` or ``no_number`` as the
    count; it is NULL for edges.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    fields = F.split("line", ",", -1)

    def field(place: int):
        return F.nullif(F.get(fields, F.lit(place)), F.lit(""))

    named = lines.where(~F.col("value").isin("", "\r", FLAT_HEADER, FLAT_HEADER + "\r")).select(
        F.element_at(F.split("_metadata.file_path", "/"), -2).alias("level"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
    )
    parsed = named.select(
        "level", "file_name", file_date("file_name").alias("week_start"),
        field(0).alias("orig"), field(1).alias("dest"), field(2).try_cast("long").alias("cnt"), "line",
    )
    problem = (
        F.when(F.col("week_start").isNull(), "no_date")
        .when(F.size(fields) != 3, "not_three_fields")
        .when(F.col("cnt").isNull() & (F.trim(field(2)) != ""), "no_number")
    )
    return parsed.withColumn("problem", problem)
