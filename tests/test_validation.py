"""Writing validated extract rows."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from skylanes.plans import quality
from tests import fixtures
from tests.test_folders import trips


def test_valid_rows_are_written_unsorted(spark, scratch, monkeypatch):
    def sorts(*args):
        raise AssertionError("a partitioned write sorts all rows")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", sorts)
    rows = trips(spark, 1, "2015_01").unionByName(trips(spark, None, "2015_01"))
    rows.write.parquet(f"{scratch}/traffic_extract.parquet")
    fixtures.sample_calendar(spark).write.parquet(f"{scratch}/week_definitions.parquet")
    found = quality.validate_extract_rows(spark, scratch, f"{scratch}/split")
    assert [r.reason for r in found.collect()] == ["no_week"]
    assert spark.read.parquet(f"{scratch}/split").where("status = 'valid'").count() == 1
