"""Shuffling rows into the layout of a partitioned output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system Spark can reach."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def by_output_partition(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Hash-partition ``df`` by its output partition keys before a partitioned write.

    Each output folder is then written by one task. The partition count is
    the session's ``spark.sql.shuffle.partitions``, given explicitly: a
    repartition without a count may be merged by adaptive execution into a
    single task, which would then write every folder one after another.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as a plain Parquet table and return it read back.

    Later steps (checks, partitioned publishing, the job's result) then read
    the staged rows instead of recomputing the plan or listing many published
    folders, and the lineage is cut at this point.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
