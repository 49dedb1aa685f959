"""Level flows: golden sample results, edge cases and the reference SQL."""

from __future__ import annotations

import pytest

from skylanes.operators import flows as fl
from skylanes.operators import weeks as wk
from skylanes.plans import flows as jobs
from tests import fixtures as fx
from tests.support import assert_same_rows, data_dir, duckdb_rows, spark_rows


def test_admin0_golden(spark):
    out = fl.od_flows(fx.sample_traffic(spark), "admin0")
    assert_same_rows(spark_rows(out.select("orig", "dest", "cnt")), fx.EXPECTED_ADMIN0)
    assert out.agg({"cnt": "sum"}).first()[0] == 21


def test_admin1_golden(spark):
    out = fl.od_flows(fx.sample_traffic(spark), "admin1", fx.sample_lookup(spark))
    assert_same_rows(spark_rows(out.select("orig", "dest", "cnt")), fx.EXPECTED_ADMIN1)


def test_admin3_golden_null_ids_group(spark):
    out = fl.od_flows(fx.sample_traffic(spark), "admin3", fx.sample_lookup(spark))
    assert_same_rows(spark_rows(out.select("orig", "dest", "cnt")), fx.EXPECTED_ADMIN3)


def test_weekly_edges_golden(spark):
    out = wk.weekly_edges(fx.sample_traffic(spark), fx.sample_calendar(spark))
    expected = [(fx.ANCHOR_2015, o, d, c) for o, d, c in fx.EXPECTED_ADMIN0]
    assert_same_rows(spark_rows(out.select("week_start", "orig", "dest", "cnt")), expected)


@pytest.mark.parametrize("level", ["admin6", "Admin1", "", None, "admin 1"])
def test_invalid_level_rejected(spark, level):
    with pytest.raises(ValueError):
        fl.od_flows(fx.sample_traffic(spark), level, fx.sample_lookup(spark))


def test_edge_cases(spark):
    trips = [
        ("AAA", "XA", "BBB", "XB", 3),
        ("BBB", "XB", "AAA", "XA", 4),  # both directions stay separate
        ("AAA", "NA", "ZZZ", "XB", None),  # all-NULL group keeps a NULL total; NA is a country
        ("QQQ", "XA", "BBB", "XB", 7),  # QQQ is not in the lookup
    ]
    lookup = {"AAA": ("a1", None), "BBB": ("b1", None), "ZZZ": ("z1", None)}
    traffic = fx.sample_traffic(spark, trips)
    admin0 = spark_rows(fl.od_flows(traffic, "admin0").select("orig", "dest", "cnt"))
    assert_same_rows(admin0, [("XA", "XB", 10), ("XB", "XA", 4), ("NA", "XB", None)])
    admin1 = spark_rows(fl.od_flows(traffic, "admin1", fx.sample_lookup(spark, lookup)).select("orig", "dest", "cnt"))
    assert_same_rows(admin1, [("a1", "b1", 3), ("b1", "a1", 4), ("a1", "z1", None)])


def test_repeated_lookup_code_multiplies(spark):
    traffic = fx.sample_traffic(spark, [("AAA", "X", "BBB", "Y", 5)])
    lookup = fx.sample_lookup(spark, {"AAA": ("a1", None), "BBB": ("b1", None)})
    lookup = lookup.unionByName(lookup.where("iata_code = 'AAA'"))
    out = spark_rows(fl.od_flows(traffic, "admin1", lookup).select("orig", "dest", "cnt"))
    assert out == [("a1", "b1", 10)]


def test_sample_airports_smallest_pair(spark):
    trips = [("ORH", "US", "BQN", "PR", 0), ("ACV", "US", "BQN", "PR", 1)]
    lookup = {"ORH": ("u", None), "ACV": ("u", None), "BQN": ("p", None)}
    out = fl.od_flows_with_sample(fx.sample_traffic(spark, trips), "admin1", fx.sample_lookup(spark, lookup))
    assert spark_rows(out.select("orig", "dest", "cnt", "origin_airport", "destination_airport")) == [
        ("u", "p", 1, "ACV", "BQN")
    ]


def test_week_dates_follow_own_year(spark):
    import datetime as dt

    cal = fx.sample_calendar(
        spark,
        [
            (1, 2015, 2, dt.date(2015, 1, 12), dt.date(2015, 1, 18)),  # listed first: wins as anchor
            (2, 2015, 1, dt.date(2015, 1, 5), dt.date(2015, 1, 11)),
            (3, 2016, 1, dt.date(2016, 1, 4), dt.date(2016, 1, 10)),
        ],
    )
    t15 = fx.traffic_rows([("A", "X", "B", "Y", 1)], year=2015, week=1)
    t16 = fx.traffic_rows([("A", "X", "B", "Y", 2)], year=2016, week=1)
    t0 = fx.traffic_rows([("A", "X", "B", "Y", 4)], year=2015, week=0)
    tn = fx.traffic_rows([("A", "X", "B", "Y", 8)], year=2015, week=None)
    t20 = fx.traffic_rows([("A", "X", "B", "Y", 16)], year=2020, week=1)
    traffic = spark.createDataFrame(t15 + t16 + t0 + tn + t20, fx.TRAFFIC_TABLE_SCHEMA)
    out = spark_rows(wk.weekly_edges(traffic, cal).select("week_start", "cnt"))
    assert_same_rows(out, [(dt.date(2015, 1, 12), 1), (dt.date(2016, 1, 4), 2), (dt.date(2015, 1, 5), 4)])


def test_sort_by_week_order(spark):
    out = jobs.od_sorted_by_week(spark, data_dir("sf0.001"), "admin0")
    keys = [(r.week, r.year, r.orig, r.dest) for r in out.collect()]

    def k(t):
        return tuple((v is not None, v) for v in t)

    assert keys == sorted(keys, key=k)


def test_plan_broadcasts_lookup_and_has_no_python(spark):
    df = jobs.od_admin1(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan
    plan0 = jobs.od_admin0(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan0


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.od_admin0, jobs.COUNTRY_FLOWS_SQL),
        (jobs.od_admin1, jobs.AREA_FLOWS_SQL.format(id_column="id_1")),
        (jobs.od_admin3, jobs.AREA_FLOWS_SQL.format(id_column="id_3")),
        (jobs.od_admin5, jobs.AREA_FLOWS_SQL.format(id_column="id_5")),
        (jobs.traffic_with_admins, jobs.TRAFFIC_WITH_ADMINS_SQL),
        (jobs.od_sample_airports, jobs.AREA_FLOWS_WITH_SAMPLE_SQL.format(id_column="id_1")),
        (jobs.year_anchors, jobs.YEAR_ANCHORS_SQL),
        (jobs.week_start_dates, jobs.WEEK_START_DATES_SQL),
        (jobs.weekly_edges, jobs.WEEKLY_COUNTRY_EDGES_SQL),
        (jobs.airport_pair_weekly, jobs.AIRPORT_PAIR_WEEKLY_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    d = data_dir(folder)
    assert_same_rows(spark_rows(job(spark, d)), duckdb_rows(sql, d))
