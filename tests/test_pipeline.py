"""Pipeline jobs: outputs against reference SQL or a brute-force parse, and rerun safety."""

from __future__ import annotations

import csv
import datetime as dt
import io

import duckdb
import pytest

from skylanes.plans import flows as fj
from skylanes.plans import incremental as inc
from skylanes.plans import pipeline as pl
from skylanes.schemas import DEFAULT_PART_FIELDS
from skylanes.sinks.load_state import LoadState, adopt_existing
from skylanes.sources.tables import read_table
from tests.support import assert_same_rows, data_dir, duckdb_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_extract_to_weekly_edges(spark, folder, scratch):
    d = data_dir(folder)
    out = pl.extract_to_weekly_edges(spark, d, "admin1", scratch)
    assert_same_rows(spark_rows(out), duckdb_rows(fj.WEEKLY_AREA_EDGES_SQL.format(id_column="id_1"), d))
    set_aside = spark.read.parquet(f"{scratch}/set_aside").count()
    expected = duckdb_rows(
        "SELECT count(*) FROM traffic_extract WHERE year IS NOT NULL AND week IS NOT NULL "
        "AND year NOT IN (SELECT nYear FROM week_definitions WHERE nYear IS NOT NULL)",
        d,
    )[0][0]
    assert set_aside == expected
    assert spark.read.parquet(f"{scratch}/set_aside_count").first()["rows"] == expected
    assert spark.read.parquet(f"{scratch}/unmapped_airports").count() > 0


def test_invalid_level_fails_before_reading(spark):
    for job in (pl.extract_to_weekly_edges, pl.flows_by_source_file, inc.incremental_load, pl.flow_parts_roundtrip):
        with pytest.raises(ValueError):
            job(spark, "/nonexistent/folder", "Admin1")


def test_aggregate_extract_file(spark, scratch):
    d = data_dir("sf0.01")
    out = pl.aggregate_extract_file(spark, d, None, "admin1", scratch)
    assert_same_rows(spark_rows(out), duckdb_rows(pl.FILE_AREA_FLOWS_SQL.format(id_column="id_1"), d))
    with pytest.raises(Exception):
        pl.aggregate_extract_file(spark, d, None, "admin1", scratch)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flow_parts_roundtrip(spark, folder):
    d = data_dir(folder)
    out = pl.flow_parts_roundtrip(spark, d, "admin1")
    assert_same_rows(spark_rows(out), duckdb_rows(pl.AREA_FLOW_PARTS_SQL.format(id_column="id_1"), d))


def test_roundtrip_keeps_commas_quotes_and_nulls(spark, scratch):
    from skylanes.sinks import edges as sk

    # An empty field is NULL in part files, so empty text is not a value they can carry.
    rows = [(2015, 1, 3, "a,b", None), (2015, 2, None, 'q"uote', "y"), (None, None, 0, None, "x")]
    flows = spark.createDataFrame(rows, "year int, week int, cnt bigint, orig string, dest string")
    sk.write_flow_parts(flows, scratch)
    assert_same_rows(spark_rows(sk.read_flow_parts(spark, scratch)), rows)


def _parsed_lines(folder, fields=DEFAULT_PART_FIELDS):
    con = duckdb.connect()
    lines = con.execute(f"SELECT part_path, line_no, line FROM read_parquet('{folder}/flow_parts.parquet')").fetchall()
    out = []
    for path, no, line in lines:
        if line == "":
            continue
        rec = next(csv.reader(io.StringIO(line)))
        named = {f: (rec[i] if i < len(rec) and rec[i] != "" else None) for i, f in enumerate(fields)}

        def num(v):
            try:
                return int(v) if v is not None else None
            except ValueError:
                return None

        out.append((path, no, num(named.get("year")), num(named.get("week")), num(named.get("count")),
                    named.get("origin"), named.get("destination")))
    return out


@pytest.mark.parametrize("fields", [DEFAULT_PART_FIELDS, ("year", "week", "count", "destination", "origin")])
def test_flow_parts_field_mapping(spark, fields):
    d = data_dir("sf0.01")
    out = pl.flow_parts_field_mapping(spark, d, fields)
    assert_same_rows(spark_rows(out), _parsed_lines(d, fields))


def test_publish_flow_parts_matches_line_parse(spark, scratch):
    d = data_dir("sf0.01")
    anchors = dict(duckdb_rows(fj.YEAR_ANCHORS_SQL, d))
    expected = []
    for path, _no, year, week, count, origin, dest in _parsed_lines(d):
        if week is None or year not in anchors:
            continue
        level = path.split("stage/", 1)[1].split("/", 1)[0]
        expected.append((level, anchors[year] + dt.timedelta(days=7 * (week - 1)), origin, dest, count))
    out = pl.publish_flow_parts(spark, d, output=scratch)
    assert_same_rows(spark_rows(out), expected)


def test_backfill_all_levels(spark, scratch):
    d = data_dir("sf0.001")
    out = pl.backfill_all_levels(spark, d, scratch)
    rows = spark_rows(out)
    assert_same_rows(rows, duckdb_rows(pl.ALL_LEVEL_EDGES_SQL, d))
    again = pl.backfill_all_levels(spark, d, scratch)
    assert_same_rows(spark_rows(again), rows)


def test_flows_by_source_file(spark, scratch):
    d = data_dir("sf0.001")
    out = pl.flows_by_source_file(spark, d, "admin1", scratch)
    assert_same_rows(spark_rows(out), duckdb_rows(pl.FILE_DATED_AREA_FLOWS_SQL.format(id_column="id_1"), d))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_load_matches_sql_and_rerun_changes_nothing(spark, folder, scratch):
    d = data_dir(folder)
    out = inc.incremental_load(spark, d, "admin1", scratch)
    expected = duckdb_rows(inc.INCREMENTAL_AREA_LOAD_SQL.format(level="admin1", id_column="id_1"), d)
    assert_same_rows(spark_rows(out), expected)
    state = LoadState(scratch)
    before = spark_rows(inc.read_published(spark, state, "admin1"))
    again = inc.incremental_load(spark, d, "admin1", scratch)
    assert again.count() == 0
    assert_same_rows(spark_rows(inc.read_published(spark, state, "admin1")), before)


def test_incremental_in_two_runs_equals_one(spark, scratch):
    d = data_dir("sf0.001")
    one = LoadState(f"{scratch}/one")
    two = LoadState(f"{scratch}/two")
    ledger, published = read_table(spark, d, "load_ledger"), read_table(spark, d, "published_edges")
    files = read_table(spark, d, "extract_files")
    traffic, admins = read_table(spark, d, "traffic_extract"), read_table(spark, d, "airport_admins")
    calendar = read_table(spark, d, "week_definitions")
    for s in (one, two):
        adopt_existing(spark, s, ledger, published, "admin1")
    inc.load_pending(spark, one, "admin1", files, traffic, admins, calendar)
    first = files.where("file_name < 'od_traffic_W_2016'")
    inc.load_pending(spark, two, "admin1", first, traffic, admins, calendar)
    inc.load_pending(spark, two, "admin1", files, traffic, admins, calendar)
    assert_same_rows(
        spark_rows(inc.read_published(spark, two, "admin1")), spark_rows(inc.read_published(spark, one, "admin1"))
    )
    assert inc.load_pending(spark, two, "admin1", files, traffic, admins, calendar).count() == 0


def test_publishing_undated_edges_raises_before_writing(spark, scratch):
    import os

    from skylanes.sinks import edges as sk

    rows = [(None, "a", "b", 1), (dt.date(2015, 1, 5), "a", "b", 2)]
    edges = spark.createDataFrame(rows, "week_start date, orig string, dest string, cnt bigint")
    with pytest.raises(ValueError):
        sk.write_weekly_edges(edges, scratch)
    assert not os.path.exists(scratch.removeprefix("file:"))


def test_weekly_csv_keeps_spaces_quotes_and_nulls(spark, scratch):
    from skylanes.sinks import edges as sk

    # Made-up ids exercising quoting, surrounding spaces and unknown areas.
    rows = [(dt.date(2015, 1, 5), "a,b", " x ", 1), (dt.date(2015, 1, 12), None, "y", None)]
    edges = spark.createDataFrame(rows, "week_start date, orig string, dest string, cnt bigint")
    sk.write_weekly_edges(edges, scratch)
    back = sk.read_weekly_edges(spark, scratch).select("week_start", "orig", "dest", "cnt")
    assert_same_rows(spark_rows(back), rows)
    header = spark.read.text(f"{scratch}/week_start=2015-01-05").first()[0]
    assert header == "orig,dest,cnt"


def test_compaction_second_run_rewrites_nothing(spark, scratch):
    from skylanes.plans import published as pj
    from skylanes.sinks import published_store as ps

    d = data_dir("sf0.001")
    store = f"{scratch}/store"
    ps.snapshot_published(read_table(spark, d, "published_edges"), store)
    first = ps.compact_store(spark, store, f"{scratch}/stage1")
    assert first > 0
    rows = spark_rows(ps.read_store(spark, store))
    assert ps.compact_store(spark, store, f"{scratch}/stage2") == 0
    assert_same_rows(spark_rows(pj.compact_published_weeks(spark, d, store)), rows)


def test_rewriting_one_file_leaves_other_files(spark, scratch):
    from pyspark.sql import functions as F

    d = data_dir("sf0.001")
    before = spark_rows(pl.flows_by_source_file(spark, d, "admin1", scratch))
    one = sorted({r[0] for r in before})[0]
    changed = spark.createDataFrame(
        [(one, dt.date(2015, 1, 5), "x", "y", 7)], "source_file string, week_start date, orig string, dest string, cnt bigint"
    )
    pl.write_file_flows(changed, scratch, "admin1")
    after = spark.read.parquet(scratch).where(F.col("level") == "admin1").select("source_file", "week_start", "orig", "dest", "cnt")
    expected = [r for r in before if r[0] != one] + [(one, dt.date(2015, 1, 5), "x", "y", 7)]
    assert_same_rows(spark_rows(after), expected)


def test_withdrawn_file_is_not_returned(spark, scratch):
    d = data_dir("sf0.001")
    before = spark_rows(pl.flows_by_source_file(spark, d, "admin1", f"{scratch}/store"))
    one = min(r[0] for r in before)
    for table in ("traffic_extract", "airport_admins", "week_definitions"):
        rows = read_table(spark, d, table)
        rows = rows.where(rows["source_file"] != one) if table == "traffic_extract" else rows
        rows.write.parquet(f"{scratch}/data/{table}.parquet")
    after = pl.flows_by_source_file(spark, f"{scratch}/data", "admin1", f"{scratch}/store")
    assert_same_rows(spark_rows(after), [r for r in before if r[0] != one])
