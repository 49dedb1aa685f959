"""Streaming over delivered extract files.

Files are read with the declared extract schema as they land, oldest
modification time first, and only weekly extract names are consumed. Every
job merges a micro-batch in ``foreachBatch`` by replacing per-file partitions
(dynamic partition overwrite) or appending rows absent so far, so a replayed
batch or a restart from the checkpoint never counts a file twice. Late files
count however old they are: there is no watermark, and the file age limit is
lifted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylanes.functions.columns import WEEKLY_MARKER
from skylanes.schemas import TRAFFIC_COLUMNS, TRAFFIC_SCHEMA
from skylanes.sinks.layout import by_output_partition, exists


_MONTH_GLOB = "[0-9]" * 4 + "_" + "[0-9]" * 2
# The names that ``is_weekly_extract`` accepts, tested once per file instead of once per row.
WEEKLY_GLOB = f"{{*{WEEKLY_MARKER}*{_MONTH_GLOB}*,*{_MONTH_GLOB}*{WEEKLY_MARKER}*}}"
# Open files a task may have before it sorts its rows by output partition.
OPEN_FILES = 32


def extract_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    columns: Sequence[str] = tuple(TRAFFIC_COLUMNS),
) -> DataFrame:
    """A streaming DataFrame of the extract's ``columns`` and ``source_file``.

    A batch cannot drop columns from the read any more, so jobs name the ones
    they use. The header and each line's number of fields are always checked;
    only values of the named columns are converted.
    """
    reader = (
        spark.readStream.schema(TRAFFIC_SCHEMA)
        .option("header", True)
        .option("sep", "\t")
        .option("nullValue", "NULL")
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("maxFileAge", "36500d")
        .option("latestFirst", False)
        .option("columnPruning", False)
        .option("pathGlobFilter", WEEKLY_GLOB)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder).select(*columns, F.col("_metadata.file_name").alias("source_file"))


def run_to_end(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
) -> None:
    """Process every file available now, in as many batches as the source allows, then stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {name or ''} failed: {error}")


def replace_file_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("source_file",)) -> None:
    """Write ``df`` replacing only the partitions it holds (one per source file)."""
    (
        by_output_partition(df, *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_files_in_place(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Like ``replace_file_partitions``, for rows as they come from the delivered files.

    Each task reads whole files or parts of one, so it writes to few
    partitions: rows are neither shuffled nor sorted.
    """
    df.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES)  # of the batch's own session
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def append_new(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append rows whose ``keys`` are not yet in the table at ``path`` (NULL-free keys)."""
    spark = df.sparkSession
    if exists(spark, path):
        df = df.join(spark.read.parquet(path).select(*keys).distinct(), keys, "left_anti")
    df.write.mode("append").parquet(path)
