"""Estimates against exact answers computed in DuckDB."""

from __future__ import annotations

import math

from skylanes.plans import estimates as es
from tests.support import data_dir, duckdb_rows


import pytest


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_bounds(spark, folder):
    d = data_dir(folder)
    exact = {
        (y, w, c): n
        for y, w, c, n in duckdb_rows(
            "SELECT year, week, origin_country, count(DISTINCT destination_airport) FROM traffic_extract "
            "WHERE year IS NOT NULL AND week IS NOT NULL AND origin_country IS NOT NULL "
            "AND destination_airport IS NOT NULL GROUP BY ALL",
            d,
        )
    }
    got = {(r.year, r.week, r.origin_country): r.destinations for r in es.approx_distinct_destinations(spark, d).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n < 10:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.1 * n


def test_approx_quantiles_rank_within_tolerance(spark):
    d = data_dir("sf0.01")
    rows = duckdb_rows(
        "SELECT year, week, list(cnt ORDER BY cnt) FROM (SELECT year, week, origin_country, destination_country, "
        "coalesce(sum(traffic_estimation), 0) AS cnt FROM traffic_extract WHERE year IS NOT NULL AND week IS NOT NULL "
        "AND origin_country IS NOT NULL AND destination_country IS NOT NULL GROUP BY ALL) GROUP BY year, week",
        d,
    )
    sorted_cnts = {(y, w): c for y, w, c in rows}
    got = es.approx_flow_quantiles(spark, d).collect()
    assert len(got) == len(sorted_cnts)
    for r in got:
        cnts = sorted_cnts[(r.year, r.week)]
        assert r.pairs == len(cnts)
        slack = max(1, math.ceil(0.01 * len(cnts)))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(cnts))
            ranks = [i + 1 for i, c in enumerate(cnts) if c == v]
            assert ranks and min(abs(rank - target) for rank in ranks) <= slack


def test_heavy_hitters_exact_threshold(spark):
    d = data_dir("sf0.01")
    total = duckdb_rows("SELECT sum(traffic_estimation) FROM traffic_extract", d)[0][0]
    pairs = duckdb_rows(
        "SELECT origin_airport, destination_airport, sum(traffic_estimation) FROM traffic_extract GROUP BY ALL", d
    )
    must = {(o, de) for o, de, s in pairs if s is not None and s >= 0.001 * total}
    never = {(o, de) for o, de, s in pairs if s is None or s < 0.0005 * total}
    true = {(o, de): s for o, de, s in pairs}
    got = {(r.origin_airport, r.destination_airport): r.travellers for r in es.heavy_hitter_pairs(spark, d).collect()}
    assert must <= got.keys()
    assert not (never & got.keys())
    for k, v in got.items():
        assert true[k] <= v <= true[k] + 0.0005 * total


def test_sampled_totals_repeatable_and_close(spark):
    d = data_dir("sf0.1")
    a = sorted(map(tuple, es.sampled_country_totals(spark, d, seed=5).collect()))
    b = sorted(map(tuple, es.sampled_country_totals(spark, d, seed=5).collect()))
    assert a == b
    sample_rows = sum(r[3] for r in a)
    all_rows = duckdb_rows("SELECT count(*) FROM traffic_extract WHERE year IS NOT NULL AND origin_country IS NOT NULL", d)[0][0]
    assert abs(sample_rows - 0.01 * all_rows) < 5 * math.sqrt(0.01 * all_rows)


def test_heavy_hitters_match_sql(spark):
    from tests.support import assert_same_rows, spark_rows

    for folder in ("sf0.01", "odd"):
        d = data_dir(folder)
        assert_same_rows(spark_rows(es.heavy_hitter_pairs(spark, d)), duckdb_rows(es.HEAVY_HITTER_PAIRS_SQL, d))
