"""Placing travellers of unknown areas, and choosing airports for screening."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from skylanes.operators.itineraries import screening_airports
from skylanes.operators.placement import spread_unknown
from skylanes.plans import analytics
from tests import fixtures
from tests.support import data_dir, duckdb_rows


def group(rows):
    """Made-up flows between two countries."""
    return pd.DataFrame(rows, columns=["orig", "dest", "observed"]).astype({"orig": object, "dest": object})


def fitted(rows, **options):
    found = spread_unknown(group(rows), **options)
    return {(o if isinstance(o, str) else None, d if isinstance(d, str) else None): t for o, d, _, t in found.itertuples(index=False)}


def test_unknown_travellers_follow_the_final_shares():
    rows = [("a", "x", 10), ("a", "y", 30), ("b", "x", 5), ("a", None, 40), (None, "x", 15), (None, None, 20), ("c", None, 7), (None, "z", 2)]
    found = fitted(rows)
    assert abs(sum(found.values()) - sum(r[2] for r in rows)) < 1e-6
    assert found.pop(("c", None)) == 7 and found.pop((None, "z")) == 2
    in_a, in_x, whole = found["a", "x"] + found["a", "y"], found["a", "x"] + found["b", "x"], sum(found.values())
    for (o, d, n), t in zip(rows[:3], found.values()):
        expected = n + (o == "a") * 40 * t / in_a + (d == "x") * 15 * t / in_x + 20 * t / whole
        assert abs(t - expected) < 1e-7


def test_groups_without_anything_to_place():
    assert fitted([("a", "x", 3)]) == {("a", "x"): 3}
    assert fitted([(None, None, 3), ("a", None, 1)]) == {(None, None): 3, ("a", None): 1}


def test_mostly_unknown_travellers_settle_or_fail():
    rows = [("a", "x", 1), ("a", "y", 1), ("b", "y", 1), ("a", None, 2000), (None, "y", 3000), (None, None, 500)]
    assert abs(sum(fitted(rows).values()) - 5503) < 1e-4
    with pytest.raises(ValueError):
        fitted(rows, rounds=5)


def test_group_totals_stay(spark):
    d = data_dir("sf0.001")
    totals = defaultdict(float)
    for r in analytics.place_unknown_areas(spark, d).collect():
        totals[r.year, r.orig_country, r.dest_country] += r.travellers
    expected = duckdb_rows(
        "SELECT year, origin_country, destination_country, sum(traffic_estimation) FROM traffic_extract "
        "WHERE traffic_estimation > 0 GROUP BY ALL", d,
    )
    assert totals.keys() == {tuple(r[:3]) for r in expected}
    assert all(abs(totals[tuple(r[:3])] - float(r[3])) < 1e-6 * float(r[3]) for r in expected)


def test_screening_against_plain_greedy_choice(spark):
    draw = np.random.default_rng(4)
    codes = [None, *"ABCDEFG"]
    trips = []
    for _ in range(60):
        a, v, w, b = (codes[i] for i in draw.integers(0, 8, 4))
        trips.append((a, "US", b, "UA", int(draw.integers(0, 9)), {"via_airport_1": v, "via_airport_2": w}))
    found = screening_airports(fixtures.sample_traffic(spark, trips), 4).orderBy("position").collect()
    left = [({t[0], t[2], *t[5].values()} - {None}, t[4]) for t in trips if t[4]]
    total, met = sum(w for _, w in left), 0
    for row in found:
        added = {c: sum(w for at, w in left if c in at) for c in codes[1:]}
        best = min(added, key=lambda c: (-added[c], c))
        met += added[best]
        assert (row.airport, row.added) == (best, added[best])
        assert abs(row.met - met / total) < 1e-12
        left = [(at, w) for at, w in left if best not in at]
    assert len(found) == 4
