"""Whitening and hard negatives against NumPy and brute force, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from skylanes.llm.eigen import leading_eigenpairs
from skylanes.llm.hard_negatives import mine_hard_negatives
from skylanes.llm.vectors import usable_vectors
from skylanes.llm.whitening import learn_whitening, whitened_column

SCHEMA = "id bigint, label int, vector array<bigint>, score string"


def table(spark, vectors, labels=None):
    labels = labels or [0] * len(vectors)
    return spark.createDataFrame([(i, y, v, "kept") for i, (v, y) in enumerate(zip(vectors, labels))], SCHEMA)


@pytest.mark.parametrize(
    "matrix",
    [
        np.cov(np.random.default_rng(1).normal(size=(9, 40)) @ np.diag(np.arange(1, 41)), rowvar=False),
        np.diag([3.0, 3.0, 3.0, 1.0, 0.0]),
        np.kron(np.eye(4), [[2.0, 1.0], [1.0, 2.0]]),
        np.array([[5.0]]),
        np.array([[2.0, 1e-9], [1e-9, 2.0]]),
        np.ones((6, 6)) + 1e-7 * np.diag(range(6)),
    ],
)
def test_eigenpairs_solve_the_matrix(matrix):
    values, vectors = leading_eigenpairs(matrix, 5)
    expected = np.sort(np.linalg.eigvalsh(matrix))[::-1][:5]
    scale = np.abs(expected).max()
    assert np.abs(values - expected).max() < 1e-13 * scale
    assert np.abs(vectors @ matrix - values[:, None] * vectors).max() < 1e-12 * scale
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max() < 1e-11


def test_whitened_vectors_have_unit_covariance(spark):
    draw = np.random.default_rng(2)
    x = np.floor(draw.normal(size=(300, 12)) @ draw.normal(size=(12, 12)) * 20).astype(int) + 1_000_000
    vectors = [*x.tolist(), *[x[0].tolist()] * 200]  # copies count once
    df = table(spark, vectors)
    model = learn_whitening(df, components=5)
    distinct = np.unique(x, axis=0)
    assert (model.count, model.sums.tolist()) == (len(distinct), distinct.sum(axis=0).tolist())
    values = np.sort(np.linalg.eigvalsh(np.cov(distinct, rowvar=False, bias=True)))[::-1]
    assert np.allclose(model.explained, values[:5] / values.sum(), rtol=1e-9)
    assert model.identity_error < 1e-9
    rows = df.select("id", whitened_column(df, model).alias("f")).orderBy("id").collect()
    assert [r.f.deviation for r in rows] == [sum((len(distinct) * v - int(s)) ** 2 for v, s in zip(u, model.sums)) for u in vectors]
    white = np.array([r.f.whitened for r in rows])[np.unique(x, axis=0, return_index=True)[1]]
    assert np.abs(white.T @ white / len(white) - np.eye(5)).max() < 1e-9


@pytest.mark.parametrize("vectors", [[], [[1, 2]], [[1, 2]] * 5, [[1, 2], [3, 2]]])
def test_whitening_of_degenerate_tables(spark, vectors):
    df = table(spark, vectors)
    model = learn_whitening(df)
    found = [r[0].whitened for r in df.select(whitened_column(df, model)).collect()]
    assert [len(w) for w in found] == [int(len({tuple(v) for v in vectors}) > 1)] * len(vectors)


def test_usable_vectors(spark):
    odd = [[1.0, 2.0], None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0], [0.0, 0.0]]
    df = spark.createDataFrame(list(enumerate(odd)), "id int, v array<float>")
    assert {r.id for r in usable_vectors(df, "v").collect()} == {0, 7}
    assert usable_vectors(df.limit(0), "v").count() == 0


def brute_force(vectors, labels, anchors, positives, negatives):
    """All scores of all pairs, the plain way."""
    rows = [(i, y, v) for i, (v, y) in enumerate(zip(vectors, labels)) if y is not None]
    score = lambda v, w: sum(a * b for a, b in zip(v, w))
    found = set()
    for i, y, v in rows:
        if i not in anchors:
            continue
        ranked = sorted((-score(v, w), j, z) for j, z, w in rows if j != i)
        for s, j, z in [r for r in ranked if r[2] == y][:positives]:
            fits = [r for r in ranked if r[2] != y and 80 * -s <= 100 * -r[0] <= 100 * -s][:negatives]
            found |= {(i, j, rank, k, -s, -t) for rank, (t, k, _) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("smooth", [False, True])
def test_hard_negatives_against_brute_force(spark, monkeypatch, smooth):
    monkeypatch.setattr("skylanes.llm.hard_negatives.ANCHORS_AT_ONCE", 20)
    monkeypatch.setattr("skylanes.llm.hard_negatives.ROWS_IN_STEP", 50)
    draw = np.random.default_rng(3)
    x = np.repeat(draw.integers(-9, 10, (400, 3)), 7, axis=1) if smooth else draw.integers(-9, 10, (400, 21))
    x[100:160] = x[100]  # a third of a label's rows are copies
    labels = [None if i % 50 == 7 else int(y) for i, y in enumerate(draw.integers(0, 3, 400))]
    df = table(spark, x.tolist(), labels)
    found = mine_hard_negatives(df, df.where("id % 10 = 0"), positives=3, negatives=4)
    expected = brute_force(x.tolist(), labels, set(range(0, 400, 10)), 3, 4)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected and len(expected) > 100


def test_hard_negatives_of_few_rows(spark):
    df = table(spark, [[1, 1], [1, 2], [2, 1]], [0, 0, 1])
    assert mine_hard_negatives(df.limit(0), df).count() == 0
    assert mine_hard_negatives(df, df.limit(0)).count() == 0
    assert [tuple(r) for r in mine_hard_negatives(df, df.where("id = 0")).collect()] == [(0, 1, 1, 2, 3, 3)]
