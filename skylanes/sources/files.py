"""Readers for delivered text files: traffic extracts, the airport lookup and the week calendar.

Extracts are tab-separated with a header and read with the declared schema
(no inference pass). The text ``NULL`` is NULL in every column, while ``NA``
stays text (it is a country code). ``enforceSchema=False`` checks the header
against the schema, so a file with reordered columns fails instead of
silently swapping origin and destination, and ``FAILFAST`` rejects malformed
lines. Gzip files are decompressed by the executors as they scan; a gzip file
cannot be split, so scan parallelism is one task per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylanes.functions.columns import dataset_name
from skylanes.schemas import ADMIN_COLUMNS, TRAFFIC_SCHEMA


def read_traffic_text(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType = TRAFFIC_SCHEMA,
    sep: str = "\t",
    pattern: str | None = None,
) -> DataFrame:
    """Typed extract rows tagged with ``source_file`` (the file's name) and ``dataset``."""
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("nullValue", "NULL")
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
    )
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    name = F.col("_metadata.file_name")
    return df.withColumn("source_file", name).withColumn("dataset", dataset_name(name))


def read_traffic_inferred(spark: SparkSession, paths: Sequence[str], sep: str = "\t") -> DataFrame:
    """Extract rows with types inferred per file and columns bound by header name.

    For extracts whose column order is not fixed: each file is read on its
    own (a multi-file inferred read would bind later files by position) and
    the files are stacked by column name. Inference costs an extra pass over
    every file, so the declared-schema reader is the default.
    """
    frames = []
    for path in paths:
        df = (
            spark.read.option("header", True)
            .option("sep", sep)
            .option("nullValue", "NULL")
            .option("inferSchema", True)
            .option("mode", "FAILFAST")
            .csv(path)
        )
        frames.append(df.withColumn("source_file", F.col("_metadata.file_name")))
    if not frames:
        raise ValueError("no extract files given")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def read_airport_admins_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """The airport lookup from a CSV with a header, columns bound by header name.

    All columns are text; an empty field is NULL and a quoted id may hold the
    separator. Other columns in the file are ignored.
    """
    df = spark.read.option("header", True).option("sep", sep).option("mode", "FAILFAST").csv(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in ADMIN_COLUMNS])


def read_week_calendar_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """The provider's week calendar from one CSV file, keeping file order in ``pos``.

    ``pos`` increases with the line's position in the file: the file's splits
    are numbered in offset order and rows keep their order within a split.
    Repeated lines each give a row.
    """
    df = spark.read.option("header", True).option("sep", sep).option("mode", "FAILFAST").csv(path)
    return df.select(
        F.col("nYear").cast("int").alias("nYear"),
        F.to_date("datStart", "yyyy-MM-dd").alias("datStart"),
        F.monotonically_increasing_id().alias("pos"),
    )
