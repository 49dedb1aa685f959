"""Parsing stored aggregate lines.

A stored part line is one comma-separated record without a header:
``year,week,count,origin,destination`` and, for levels 1-5, two sample
airports. Double quotes enclose a field that holds a comma; an empty field is
NULL. Parsing uses the native ``from_csv`` expression, so it runs in the scan
stage with no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylanes.schemas import DEFAULT_PART_FIELDS, FLOW_PART_TYPES

# Fields every parsed line exposes, whatever the configured order.
STANDARD_FIELDS = ("year", "week", "count", "origin", "destination")


def read_part_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``part_path, line`` of all part files below ``folder``: files whose names end in ``csv``."""
    reader = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*csv")
    return reader.text(folder).select(F.col("_metadata.file_path").alias("part_path"), F.col("value").alias("line"))


def parse_flow_lines(lines: DataFrame, fields: Sequence[str] = DEFAULT_PART_FIELDS, line_col: str = "line") -> DataFrame:
    """Parse non-empty lines, naming fields by position from ``fields``.

    Fields beyond the list are ignored. Swapping ``origin`` and
    ``destination`` in ``fields`` reverses every edge. Standard fields missing
    from ``fields`` come out NULL.
    """
    schema = T.StructType(
        [T.StructField(f"_f{i}", FLOW_PART_TYPES.get(f, T.StringType()), True) for i, f in enumerate(fields)]
    )
    parsed = lines.where(F.col(line_col) != "").withColumn("_rec", F.from_csv(F.col(line_col), schema.simpleString()))
    named = {f: F.col(f"_rec._f{i}") for i, f in enumerate(fields)}
    out = [
        (named[f] if f in named else F.lit(None)).cast(FLOW_PART_TYPES[f]).alias(f) for f in STANDARD_FIELDS
    ]
    extras = [named[f].alias(f) for f in fields if f not in STANDARD_FIELDS]
    return parsed.select(*[c for c in lines.columns if c != line_col], *out, *extras)
