"""Jobs: each takes a SparkSession and a data set folder and returns a DataFrame.

The folder holds one Parquet file per table (see ``skylanes.sources.tables``).
Jobs that also write files put them in a fresh folder below the session's
``spark.checkpoint.dir``.
"""
