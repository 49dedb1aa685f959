"""Models against numpy least squares and the naive forecast."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np

import pytest

from skylanes.plans import flows as fj
from skylanes.plans import models as mj
from skylanes.operators.models import cluster_shapes, seasonal_shapes
from skylanes.plans.quality import validate_extract_rows
from tests import fixtures
from tests.support import data_dir, duckdb_rows


def test_gravity_matches_numpy_lstsq(spark):
    d = data_dir("sf0.01")
    rows = duckdb_rows(
        "SELECT year, origin_country, destination_country, sum(traffic_estimation) FROM traffic_extract "
        "WHERE year IS NOT NULL AND origin_country IS NOT NULL AND destination_country IS NOT NULL "
        "AND origin_country <> destination_country AND traffic_estimation IS NOT NULL GROUP BY ALL",
        d,
    )
    by_year = defaultdict(list)
    for y, o, de, f in rows:
        by_year[y].append((o, de, float(f)))
    got = {r.year: r for r in mj.gravity_model_fit(spark, d).collect()}
    for y, pairs in by_year.items():
        out, inn = defaultdict(float), defaultdict(float)
        for o, de, f in pairs:
            out[o] += f
            inn[de] += f
        used = [(o, de, f) for o, de, f in pairs if f > 0]
        if len(used) < 3:
            assert y not in got
            continue
        x = np.array([[1.0, np.log(out[o]), np.log(inn[de])] for o, de, _ in used])
        yv = np.array([np.log(f) for _, _, f in used])
        coef, *_ = np.linalg.lstsq(x, yv, rcond=None)
        pred = x @ coef
        r2 = 1 - ((yv - pred) ** 2).sum() / ((yv - yv.mean()) ** 2).sum()
        r = got[y]
        assert r.pairs == len(used)
        assert np.allclose([r.k, r.alpha, r.beta, r.r2], [coef[0], coef[1], coef[2], r2], atol=1e-8)


def test_forecast_beats_last_week(spark):
    d = data_dir("sf0.01")
    sql = fj.WEEKLY_COUNTRY_EDGES_SQL.replace(
        "WHERE t.week IS NOT NULL",
        "WHERE t.week IS NOT NULL AND t.traffic_estimation IS NOT NULL "
        "AND t.origin_country IS NOT NULL AND t.destination_country IS NOT NULL",
    )
    edges = {(w, o, de): c for w, o, de, c in duckdb_rows(sql, d)}
    weeks = sorted({w for w, _, _ in edges})
    tests = set(weeks[-8:])
    rows = mj.flow_forecast(spark, d).collect()
    assert {r.week_start for r in rows} == tests
    expected_keys = set()
    for t in tests:
        for (w, o, de) in edges:
            if dt.timedelta(days=7) <= t - w <= dt.timedelta(days=364):
                expected_keys.add((t, o, de))
    assert {(r.week_start, r.orig, r.dest) for r in rows} == expected_keys
    assert all(r.predicted >= 0 and r.actual == edges.get((r.week_start, r.orig, r.dest), 0) for r in rows)
    mae = sum(abs(r.predicted - r.actual) for r in rows) / len(rows)
    naive = sum(abs(edges.get((r.week_start - dt.timedelta(days=7), r.orig, r.dest), 0) - r.actual) for r in rows) / len(rows)
    assert mae <= naive


def test_clusters_assign_every_country_once(spark):
    d = data_dir("sf0.01")
    rows = mj.travel_pattern_clusters(spark, d).collect()
    countries = [r.country for r in rows]
    assert len(countries) == len(set(countries))
    expected = {
        r[0]
        for r in duckdb_rows(
            "SELECT origin_country FROM traffic_extract WHERE origin_country IS NOT NULL AND week BETWEEN 1 AND 53 "
            "AND traffic_estimation IS NOT NULL GROUP BY 1 HAVING sum(traffic_estimation) > 0",
            d,
        )
    }
    assert set(countries) == expected
    assert {r.cluster for r in rows} <= {0, 1, 2, 3}
    again = {r.country: r.cluster for r in mj.travel_pattern_clusters(spark, d).collect()}
    assert again == {r.country: r.cluster for r in rows}


@pytest.mark.parametrize("trips", [[], fixtures.SAMPLE_TRIPS[3:4], fixtures.SAMPLE_TRIPS])
def test_seasonal_clusters_of_few_countries(spark, trips):
    found = cluster_shapes(seasonal_shapes(fixtures.sample_traffic(spark, trips))).collect()
    assert {r.country for r in found} == {t[1] for t in trips if t[4] > 0}
    assert all(r.peak_week == 1 for r in found)


def test_validation_of_an_empty_extract(spark, scratch):
    fixtures.sample_traffic(spark, []).write.parquet(f"{scratch}/traffic_extract.parquet")
    fixtures.sample_calendar(spark).write.parquet(f"{scratch}/week_definitions.parquet")
    assert validate_extract_rows(spark, scratch).count() == 0
