"""Eigenvectors by contour integration and whitened vectors, against plain linear algebra."""

import numpy as np
import pytest

from txrisk.llm import feast
from txrisk.llm.whitening import whitened

RNG = np.random.default_rng(4)
MIXED = RNG.normal(size=(400, 12))
MATRICES = {
    "close eigenvalues": np.cov(RNG.normal(size=(4000, 48)).T),
    "repeated eigenvalues": np.diag(np.repeat([7.0, 3.0], 20)),
    "one eigenvalue": np.eye(20) * 2,
    "rank one": np.outer(np.arange(30.0), np.arange(30.0)),
    "dependent columns": np.cov(np.c_[MIXED, MIXED[:, :4]].T),
    "one by one": np.eye(1) * 3,
    "negative": -np.cov(RNG.normal(size=(50, 9)).T),
}


@pytest.mark.parametrize("name", MATRICES)
def test_leading_eigenvectors(name):
    a = MATRICES[name]
    values, vectors = feast.leading(a, 10)
    scale = np.abs(np.linalg.eigvalsh(a)).max()
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:10], rtol=0, atol=1e-12 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(a @ vectors, vectors * values, atol=1e-11 * scale)


def test_inertia_counts():
    a = np.diag([5.0, 3.0, 3.0, -1.0, 0.0])
    parts = feast.tridiagonal(a)
    assert [feast.count_above(*parts, shift) for shift in (6, 4, 2, -0.5, -2)] == [0, 1, 3, 4, 5]


def test_whitened_vectors_match_numpy(spark):
    x = RNG.normal(size=(700, 10)) @ RNG.normal(size=(10, 10)) / 4
    x[50:60] = x[50]
    odd = [(900, None), (901, [float("nan")] + [1.0] * 9), (902, [None] + [1.0] * 9), (903, [float("inf")] * 10), (904, [])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd + [(3, x[3].tolist()), (None, x[4].tolist())]
    table = spark.createDataFrame([(i, v, 1.0) for i, v in rows], "vec_id long, embedding array<double>, whitened double")
    got = whitened(table.repartition(5), components=6).collect()

    steps = np.floor(64 * np.concatenate([x, x[3:5]])) + 1_000_000
    centred = steps - steps.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(steps))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == 702 * 6 and {r.n for r in got} == {702}
    assert got[0].identity_error == max(r.identity_error for r in got) < 1e-9
    totals = steps.astype(int).sum(axis=0)
    exact = ((702 * steps.astype(int) - totals) ** 2).sum(axis=1)
    expected = centred @ vectors / np.sqrt(values)
    for component in range(6):
        mine = {r.vec_id: r for r in got if r.component == component + 1}
        assert mine[0].explained == pytest.approx(values[component] / values.sum(), rel=1e-9)
        assert all(mine[i].deviation == exact[i] for i in range(700))
        column = np.array([mine[i].whitened for i in range(700)])
        sign = np.sign(column[0] * expected[0, component])
        assert np.allclose(column * sign, expected[:700, component], atol=1e-8)


def test_nothing_to_whiten(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitened(spark.createDataFrame([], schema)).count() == 0
    assert whitened(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    far = whitened(spark.createDataFrame([(1, [1e9, 0.0]), (2, [-1e9, 0.0])], schema)).collect()
    assert [r.deviation for r in far] == [None, None]
    assert sorted(r.whitened for r in far) == pytest.approx([-1, 1])
