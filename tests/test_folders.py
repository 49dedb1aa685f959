"""Jobs over folders of files: new deliveries, adopted weekly files, stored parts and interrupted loads."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from skylanes.plans import deliveries, incremental, pipeline
from skylanes.schemas import TRAFFIC_COLUMNS
from skylanes.sinks.edges import read_weekly_edges
from skylanes.sinks.load_state import LEDGER_SCHEMA, LoadState
from tests import fixtures
from tests.support import assert_same_rows, spark_rows

WEEKS = [dt.date(2015, 1, 5) + dt.timedelta(days=7 * i) for i in range(12)]


def trips(spark, week, month, cnt=3, year=2015):
    """Rows of one made-up extract file."""
    return fixtures.sample_traffic(spark, [("ORH", "US", "KBP", "UA", cnt)], year=year, week=week, source_file=f"t_W_{month}.csv.gz")


def deliver(rows, folder, name):
    """Write rows as one delivered file."""
    rows.select(*TRAFFIC_COLUMNS).coalesce(1).write.option("header", True).option("sep", "\t").option("nullValue", "NULL").csv(f"{folder}-parts/{name}")
    local = folder.removeprefix("file:")
    os.makedirs(local, exist_ok=True)
    parts = f"{local}-parts/{name}"
    part = next(f for f in os.listdir(parts) if f.startswith("part-"))
    os.rename(f"{parts}/{part}", f"{local}/{name}")


def files_below(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder.removeprefix("file:")) for f in names}


def test_new_deliveries_add_to_weekly_lists_once(spark, scratch):
    folder, output, calendar = f"{scratch}/in", f"{scratch}/out", fixtures.sample_calendar(spark)
    load = lambda: spark_rows(deliveries.new_deliveries_to_edges(spark, folder, output, calendar))
    deliver(trips(spark, 1, "2015_01"), folder, "t_W_2015_01.csv")
    deliver(trips(spark, 6, "x"), folder, "t_W_latest.csv")  # no month
    deliver(trips(spark, 6, "x"), folder, "t_M_2015_02.csv")  # not weekly
    assert load() == [(WEEKS[0], "US", "UA", 3)]
    before = files_below(output)
    assert load() == [] and files_below(output) == before
    deliver(trips(spark, 1, "2015_03", 4), folder, "t_W_2015_03.csv")  # all its rows are late
    deliver(trips(spark, 6, "2015_01", 5), folder, "t_W_2015_01_r2.csv")  # its month is done
    assert load() == [(WEEKS[0], "US", "UA", 4)]
    before = files_below(output)
    assert load() == [] and files_below(output) == before
    lists = read_weekly_edges(spark, output).select("week_start", "orig", "dest", "cnt")
    assert_same_rows(spark_rows(lists), [(WEEKS[0], "US", "UA", 3), (WEEKS[0], "US", "UA", 4)])


def test_new_deliveries_report_unplaced_airports(spark, scratch):
    calendar, lookup = fixtures.sample_calendar(spark), fixtures.sample_lookup(spark).where("iata_code <> 'KBP'")
    deliver(fixtures.sample_traffic(spark), f"{scratch}/in", "t_W_2015_01.csv")
    added = deliveries.new_deliveries_to_edges(spark, f"{scratch}/in", f"{scratch}/out", calendar, "admin1", lookup)
    expected = [(WEEKS[0], *row) for row in fixtures.EXPECTED_ADMIN1 if row[1] != "ukr_240_12_gadm2-8"]
    assert_same_rows(spark_rows(added), expected)
    report = spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/out/_unmapped_airports")
    assert {r.airport for r in report.collect()} == {"KBP"}
    with pytest.raises(ValueError):
        deliveries.new_deliveries_to_edges(spark, "/nonexistent", scratch, calendar, "Admin0")
    with pytest.raises(ValueError):
        deliveries.new_deliveries_to_edges(spark, "/nonexistent", scratch, calendar, "admin1")


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as file:
        file.write(text)


def test_adopted_weekly_files_feed_the_next_load(spark, tmp_path, scratch):
    # Made up for the test: two batches that repeat a pair, quotes that are plain text, and lines that are no edges.
    week = 'orig, dest, cnt\nUS,UA,3\n,b,1\n,,\n\nUS,UA,3\n"c,d",a,0\n"q", x ,\na,b,many\n\n'
    write(f"{tmp_path}/admin0/2015-01-05.csv", week)
    write(f"{tmp_path}/admin0/2015-01-12.csv", "orig, dest, cnt\na,b,7\n\n")
    write(f"{tmp_path}/admin1/2015-01-05.csv", "orig, dest, cnt\nx_1,y_2,5\n\n")
    write(f"{tmp_path}/admin0/notes.csv", "orig, dest, cnt\nx,y,9\n")
    adopted = spark_rows(deliveries.adopt_weekly_files(spark, str(tmp_path), scratch))
    first = [("US", "UA", 3), (None, "b", 1), (None, None, None), ("US", "UA", 3), ('"q"', " x ", None)]
    expected = [("admin0", WEEKS[0], *row) for row in first] + [("admin0", WEEKS[1], "a", "b", 7), ("admin1", WEEKS[0], "x_1", "y_2", 5)]
    assert_same_rows(adopted, expected)
    state = LoadState(scratch)
    aside = spark.read.parquet(state.set_aside).collect()
    assert {(r.line, r.problem) for r in aside} == {('"c,d",a,0', "not_three_fields"), ("a,b,many", "no_number"), ("x,y,9", "no_date")}
    files = spark.createDataFrame([("t_W_2015_01.csv.gz", 1, dt.datetime(2015, 2, 1))], "file_name string, size_bytes bigint, delivered_at timestamp")
    merged = incremental.load_pending(spark, state, "admin0", files, trips(spark, 1, "2015_01", 4), None, fixtures.sample_calendar(spark))
    assert ("US", "UA", 10) in [(r.orig, r.dest, r.cnt) for r in merged.collect()]
    published = spark_rows(incremental.read_published(spark, state, "admin0"))
    assert (WEEKS[1], "a", "b", 7) in published and (WEEKS[0], "US", "UA", 10) in published


def test_part_folder_with_markers_and_foreign_files(spark, tmp_path, scratch):
    folder = tmp_path / "a stage" / "stage"
    write(f"{folder}/admin0/t_W_2015_01/part-0.csv", "2015,1,5,US,UA\n2015,1,5,US,UA\n\n")
    write(f"{folder}/admin0/t_W_2015_01/part-1.csv", "")
    write(f"{folder}/admin0/t_W_2015_01/_SUCCESS", "")
    write(f"{folder}/admin0/t_W_2015_01/readme.txt", "2015,1,9,no,edge\n")
    write(f"{folder}/admin1/t_W_2015_01/part-0.csv", '2015,0,2,"a,b",,AAA,BBB\n,1,1,x,y\n2015,,1,x,y\n1999,1,1,x,y\n')
    found = pipeline.publish_part_folder(spark, str(tmp_path), fixtures.sample_calendar(spark), scratch)
    week_0 = WEEKS[0] - dt.timedelta(days=7)
    expected = [("admin0", WEEKS[0], "US", "UA", 5)] * 2 + [("admin1", week_0, "a,b", None, 2)]
    assert_same_rows(spark_rows(found), expected)
    lists = read_weekly_edges(spark, scratch, pipeline.LEVEL_PARTITIONS).select("level", "week_start", "orig", "dest", "cnt")
    assert_same_rows(spark_rows(lists), expected)


def listing(spark, names):
    rows = [(f"t_W_{m}.csv.gz", 1, dt.datetime(2015, 2, 1)) for m in names]
    return spark.createDataFrame(rows, "file_name string, size_bytes bigint, delivered_at timestamp")


@pytest.mark.parametrize("step", ["store_flows", "week_parts", "write_weekly_edges", "record_loads"])
def test_load_stopped_at_a_step_and_run_again(spark, scratch, monkeypatch, step):
    calendar, state = fixtures.sample_calendar(spark), LoadState(scratch)
    load = lambda months, rows: incremental.load_pending(spark, state, "admin0", listing(spark, months), rows, None, calendar)
    one, two = trips(spark, 1, "2015_01"), trips(spark, 1, "2015_02", 4).unionByName(trips(spark, 6, "2015_02", 5))
    load(["2015_01"], one)
    owner = {"store_flows": LoadState, "week_parts": LoadState, "write_weekly_edges": incremental.sk}.get(step, incremental)
    real = getattr(owner, step)

    def stop(*args, **kwargs):
        if step != "record_loads":
            real(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(owner, step, stop)
        with pytest.raises(RuntimeError):
            load(["2015_01", "2015_02"], one.unionByName(two))
    load(["2015_01", "2015_02"], one.unionByName(two))
    expected = [(WEEKS[0], "US", "UA", 7), (WEEKS[5], "US", "UA", 5)]
    assert_same_rows(spark_rows(incremental.read_published(spark, state, "admin0")), expected)
    assert load(["2015_01", "2015_02"], one.unionByName(two)).count() == 0
    assert state.read_ledger(spark).schema.fieldNames() == LEDGER_SCHEMA.fieldNames()


def test_a_load_reads_only_the_weeks_it_touches(spark, scratch):
    calendar, state = fixtures.sample_calendar(spark), LoadState(scratch)
    for month, week in (("2015_01", 1), ("2015_02", 6)):
        incremental.load_pending(spark, state, "admin0", listing(spark, [month]), trips(spark, week, month), None, calendar)
    parts = state.week_parts(spark, "admin0", [WEEKS[5]], 2)
    plan = parts._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(level" in plan and "(week_start" in plan.split("PartitionFilters:")[1]
    flows = state.read_flows(spark).where("level = 'admin0' AND week_start = DATE '2015-02-09'")
    read = {r[0].rsplit("/week_start=", 1)[1][:10] for r in flows.selectExpr("_metadata.file_path").collect()}
    assert read == {"2015-02-09"}
    assert spark_rows(parts) == [(WEEKS[5], "US", "UA", 3)]
