"""Delivered extract files through batch and streaming jobs, also when there is nothing to report."""

from __future__ import annotations

import datetime as dt
import os

from skylanes.plans import incremental, pipeline
from skylanes.schemas import TRAFFIC_COLUMNS
from skylanes.sinks import edges
from skylanes.sources.files import read_traffic_text
from skylanes.streaming import jobs
from tests import fixtures
from tests.support import assert_same_rows, data_dir, spark_rows


def deliver(spark, folder):
    """Write the sample extract as one delivered file and return its folder."""
    rows = fixtures.sample_traffic(spark).select(*TRAFFIC_COLUMNS).coalesce(1)
    rows.write.option("header", True).option("sep", "\t").option("nullValue", "NULL").csv(f"{folder}/od_traffic_W_2015_01.csv")
    return f"{folder}/od_traffic_W_2015_01.csv"


def test_quarantine_of_valid_rows_is_empty(spark, scratch):
    found = jobs.stream_quarantine(spark, deliver(spark, scratch), fixtures.sample_calendar(spark), f"{scratch}/state")
    assert found.count() == 0
    assert "reason" in found.columns


def test_no_unmapped_airports_when_all_are_known(spark, scratch):
    manifest = spark.createDataFrame([("x", dt.datetime(2015, 2, 1))], "file_name string, delivered_at timestamp")
    found = jobs.stream_unmapped_airports(
        spark, deliver(spark, scratch), fixtures.sample_lookup(spark), manifest, f"{scratch}/state"
    )
    assert found.count() == 0


def test_delivered_files_give_the_edges_of_the_table(spark, scratch):
    admins, calendar = fixtures.sample_lookup(spark), fixtures.sample_calendar(spark)
    folder = deliver(spark, scratch)
    from_files = pipeline.publish_extracts(read_traffic_text(spark, folder), admins, calendar, "admin1", f"{scratch}/a")
    from_table = pipeline.publish_extracts(fixtures.sample_traffic(spark), admins, calendar, "admin1", f"{scratch}/b")
    assert_same_rows(spark_rows(from_files), spark_rows(from_table))


def test_empty_text_and_null_ids_survive_files(spark, scratch):
    rows = [(2015, 1, 5, "", None), (2015, 1, 6, None, "a,b"), (2015, 1, 7, " x ", "")]
    flows = spark.createDataFrame(rows, "year int, week int, cnt bigint, orig string, dest string")
    edges.write_flow_parts(flows, f"{scratch}/parts")
    assert sorted(map(str, edges.read_flow_parts(spark, f"{scratch}/parts").collect())) == sorted(map(str, flows.collect()))
    dated = flows.selectExpr("date '2015-01-05' AS week_start", "orig", "dest", "cnt")
    edges.write_weekly_edges(dated, f"{scratch}/weeks")
    read = edges.read_weekly_edges(spark, f"{scratch}/weeks").select(*dated.columns)
    assert sorted(map(str, read.collect())) == sorted(map(str, dated.collect()))


def test_load_without_pending_files_writes_nothing(spark, scratch):
    source = data_dir("sf0.001")
    state = f"{scratch}/state"
    incremental.incremental_load(spark, source, "admin1", state)
    before = sum(len(files) for _, _, files in os.walk(state))
    assert incremental.incremental_load(spark, source, "admin1", state).count() == 0
    assert sum(len(files) for _, _, files in os.walk(state)) == before
