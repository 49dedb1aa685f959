"""Graph jobs against brute-force computations on the same edges."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict, deque

import numpy as np

from skylanes.operators import communities
from skylanes.plans import graphs as gj
from tests.support import data_dir, duckdb_rows

YEAR = 2016


def _country_weights(d, self_pairs):
    cond = "" if self_pairs else "AND origin_country <> destination_country"
    rows = duckdb_rows(
        f"SELECT origin_country, destination_country, sum(traffic_estimation) FROM traffic_extract "
        f"WHERE year = {YEAR} AND origin_country IS NOT NULL AND destination_country IS NOT NULL "
        f"AND traffic_estimation IS NOT NULL {cond} GROUP BY ALL",
        d,
    )
    return {(a, b): float(w) for a, b, w in rows if w > 0}


def test_pagerank_matches_power_iteration(spark):
    d = data_dir("sf0.001")
    nodes = sorted(
        r[0]
        for r in duckdb_rows(
            f"SELECT DISTINCT c FROM (SELECT origin_country c FROM traffic_extract WHERE year = {YEAR} "
            f"UNION SELECT destination_country FROM traffic_extract WHERE year = {YEAR}) WHERE c IS NOT NULL",
            d,
        )
    )
    idx = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), v in _country_weights(d, False).items():
        w[idx[a], idx[b]] = v
    out = w.sum(axis=1)
    s = np.full(n, 1 / n)
    for _ in range(2000):
        y = np.zeros(n)
        for a in range(n):
            y += s[a] * (w[a] / out[a] if out[a] > 0 else np.full(n, 1 / n))
        s = 0.15 / n + 0.85 * y
    got = gj.country_pagerank(spark, d, YEAR).collect()
    assert len(got) == n
    assert abs(sum(r.score for r in got) - 1) < 1e-9
    for r in got:
        assert abs(r.score - s[idx[r.country]]) < 1e-8
    ranks = sorted(got, key=lambda r: (-r.score, r.country))
    assert [r.rank for r in ranks] == list(range(1, n + 1))


def test_importation_risk_matches_matrix_steps(spark):
    d = data_dir("sf0.001")
    weights = _country_weights(d, True)
    out = defaultdict(float)
    for (a, _b), v in weights.items():
        out[a] += v
    seed = sorted(out, key=lambda c: (-out[c], c))[0]
    mass = {seed: 1.0}
    for _ in range(3):
        nxt = defaultdict(float)
        for a, m in mass.items():
            if out[a] == 0:
                nxt[a] += m
                continue
            for (x, b), v in weights.items():
                if x == a:
                    nxt[b] += m * v / out[a]
        mass = nxt
    got = {r.country: r.risk for r in gj.importation_risk(spark, d, YEAR, 3).collect()}
    expected = {c: m for c, m in mass.items() if m > 0}
    assert got.keys() == expected.keys()
    for c, m in expected.items():
        assert abs(got[c] - m) < 1e-12
    assert abs(sum(got.values()) - 1) < 1e-9


def _area_flows(d, where=""):
    return duckdb_rows(
        "SELECT t.year, t.week, o.id_1, d.id_1, sum(t.traffic_estimation) FROM traffic_extract t "
        "JOIN airport_admins o ON o.iata_code = t.origin_airport "
        f"JOIN airport_admins d ON d.iata_code = t.destination_airport {where} GROUP BY ALL",
        d,
    )


def test_spread_reach_hops_matches_bfs(spark):
    d = data_dir("sf0.01")
    totals = defaultdict(float)
    for _y, _w, a, b, c in _area_flows(d, f"WHERE t.year = {YEAR}"):
        if a is not None and b is not None and a != b and c is not None:
            totals[(a, b)] += c
    out = defaultdict(float)
    for (a, _b), v in totals.items():
        out[a] += v
    seed = sorted(out, key=lambda x: (-out[x], x))[0]
    for threshold in (100, 1):
        adj = defaultdict(set)
        for (a, b), v in totals.items():
            if v >= threshold:
                adj[a].add(b)
        hops, queue = {seed: 0}, deque([seed])
        while queue:
            v = queue.popleft()
            for u in adj[v]:
                if u not in hops:
                    hops[u] = hops[v] + 1
                    queue.append(u)
        got = {r.area: r.hops for r in gj.spread_reach_hops(spark, d, YEAR, None, threshold).collect()}
        assert got == hops


def test_components_match_union_find(spark):
    d = data_dir("sf0.001")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for y, w, a, b, c in _area_flows(d, "WHERE t.year IS NOT NULL AND t.week IS NOT NULL"):
        for v in (a, b):
            if v is not None:
                parent.setdefault((y, w, v), (y, w, v))
        if a is not None and b is not None and a != b and c is not None and c > 0:
            ra, rb = find((y, w, a)), find((y, w, b))
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for k in parent:
        groups[find(k)].append(k)
    expected = {k: min(m[2] for m in members) for members in groups.values() for k in members}
    got = {(r.year, r.week, r.area): r.component for r in gj.flow_graph_components(spark, d).collect()}
    assert got == expected


def test_communities_cover_every_country(spark):
    d = data_dir("sf0.001")
    rows = gj.travel_communities(spark, d, YEAR).collect()
    countries = {r.country for r in rows}
    assert len(countries) == len(rows)
    assert all(r.community in countries for r in rows)
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.community] += 1
    assert all(r.members == sizes[r.community] for r in rows)


def modularity(weights, label):
    """Modularity of a grouping, the plain way."""
    total = 2 * sum(weights.values())
    strength = defaultdict(float)
    for (a, b), w in weights.items():
        strength[a] += w
        strength[b] += w
    inside = sum(2 * w for (a, b), w in weights.items() if label[a] == label[b])
    sizes = defaultdict(float)
    for node, s in strength.items():
        sizes[label[node]] += s
    return inside / total - sum((s / total) ** 2 for s in sizes.values())


def test_planted_communities_and_rising_modularity(spark, monkeypatch):
    draw = np.random.default_rng(5)
    # Made-up graph: four groups of different sizes that mostly travel among themselves, and a node without travel.
    group = {f"n{i:02d}": i % 9 % 4 for i in range(30)}
    names = sorted(group)
    weights = {
        (a, b): int(draw.integers(20, 60) if group[a] == group[b] else draw.integers(1, 6))
        for i, a in enumerate(names) for b in names[i + 1 :]
    }
    history = []

    def watched(links, labels, total):
        if labels.count() == len(names) + 1:  # later rounds move merged nodes
            history.append(modularity(weights, {r.node: r.label for r in labels.collect()}))
        return chosen_moves(links, labels, total)

    chosen_moves = communities.chosen_moves
    monkeypatch.setattr(communities, "chosen_moves", watched)
    edges = spark.createDataFrame([(a, b, w) if w % 2 else (b, a, w) for (a, b), w in weights.items()], "src string, dst string, w bigint")
    nodes = spark.createDataFrame([(n,) for n in [*names, "alone"]], "node string")
    found = {r.node: r.community for r in communities.modularity_communities(edges, nodes).collect()}
    assert found.pop("alone") == "alone"
    assert len(set(found.values())) == 4 == len({(group[n], c) for n, c in found.items()})
    assert all(found[c] == c for c in found.values())
    assert len(history) > 3 and all(a < b for a, b in zip(history, history[1:]))
    assert modularity(weights, found) >= history[-1] - 1e-12
    assert communities.modularity_communities(edges.limit(0), nodes).count() == len(names) + 1


def test_effective_distance_equals_dijkstra(spark):
    d = data_dir("sf0.001")
    travel = defaultdict(dict)
    for y, a, b, w in duckdb_rows(
        "SELECT year, origin_country, destination_country, sum(traffic_estimation) FROM traffic_extract "
        "WHERE year IS NOT NULL AND origin_country <> destination_country GROUP BY ALL HAVING sum(traffic_estimation) > 0", d,
    ):
        travel[y, a][b] = float(w)
    expected = {}
    for year, source in travel:
        queue, done = [(0.0, source)], set()
        while queue:
            far, at = heapq.heappop(queue)
            if at in done:
                continue
            done.add(at)
            if at != source:
                expected[year, source, at] = far
            out = travel.get((year, at), {})
            for to, w in out.items():
                heapq.heappush(queue, (far + 1 - math.log(w / sum(out.values())), to))
    got = {(r.year, r.source, r.country): r.distance for r in gj.effective_distance(spark, d).collect()}
    assert got.keys() == expected.keys()
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-9
    assert min(got.values()) >= 1
