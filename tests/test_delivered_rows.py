"""Rows of delivered files on their way into tables: which files count, and what is written without a sort."""

from __future__ import annotations

import os

import pytest

from skylanes.functions.columns import is_weekly_extract
from skylanes.schemas import TRAFFIC_COLUMNS
from skylanes.streaming import jobs
from skylanes.streaming.files import extract_stream
from tests import fixtures
from tests.support import spark_rows

# Made up: names that are and are not weekly extracts.
NAMES = ("a_W_2015_01.csv", "2015_01_W_.csv", "a_W_201_01.csv", "a_M_2015_01.csv", "a_W_12015_012.csv", "a_w_2015_01.csv", "2015_01_W.csv")


def deliver(folder: str, name: str, *rows: dict) -> None:
    """Write made-up extract rows as one delivered file."""
    lines = ["\t".join(TRAFFIC_COLUMNS)] + ["\t".join(str(row.get(c, "NULL")) for c in TRAFFIC_COLUMNS) for row in rows]
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")


def test_streams_take_weekly_names_only(spark, scratch):
    folder = scratch.removeprefix("file:") + "/landing"
    for name in NAMES:
        deliver(folder, name, {"year": 2015, "week": 1, "origin_airport": "JFK"})
    listed = spark.createDataFrame([(n,) for n in NAMES], "name string")
    weekly = {r.name for r in listed.where(is_weekly_extract("name")).collect()}
    calendar = fixtures.sample_calendar(spark)
    assert {r.source_file for r in jobs.stream_quarantine(spark, folder, calendar, f"{scratch}/state").collect()} == weekly
    assert extract_stream(spark, folder, columns=("year",)).columns == ["year", "source_file"]


def test_quarantine_stream_writes_both_tables_at_once_without_a_shuffle(spark, scratch, monkeypatch):
    folder = scratch.removeprefix("file:") + "/landing"
    good = {"year": 2015, "week": 1, "traffic_estimation": 5, "origin_airport": "JFK"}
    deliver(folder, "a_W_2015_01.csv", good, good | {"year": "NULL"})
    plans, write = [], jobs.replace_files_in_place

    def watched(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *args)

    monkeypatch.setattr(jobs, "replace_files_in_place", watched)
    found = jobs.stream_quarantine(spark, folder, fixtures.sample_calendar(spark), f"{scratch}/state")
    assert spark_rows(found) == [("a_W_2015_01.csv", "JFK", None, None, 1, 5, "no_year")]
    assert spark.read.parquet(f"{scratch}/state/rows").where("status = 'clean'").count() == 1
    assert len(plans) == 1 and "Exchange hashpartitioning(source_file" not in plans[0]


def test_lines_with_missing_fields_stop_a_stream(spark, scratch):
    folder = scratch.removeprefix("file:") + "/landing"
    deliver(folder, "a_W_2015_01.csv")
    with open(f"{folder}/a_W_2015_01.csv", "a", encoding="utf-8") as file:
        file.write("JFK\tNew York\n")  # made up: a line cut off
    with pytest.raises(Exception):
        jobs.weekly_flows_stream(spark, folder, f"{scratch}/state")
