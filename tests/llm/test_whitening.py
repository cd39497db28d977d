"""Whitening against a dense eigenvalue solver."""

import numpy as np
import pytest

from offerscope.llm import whitening

SCHEMA = "vec_id long, x array<long>, n string, whitened string"


@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_components_equal_those_of_a_dense_solver(size):
    points = np.random.default_rng(size).standard_normal((200, size)) * np.linspace(3, 0.5, size)
    matrix = points.T @ points / 200
    values, vectors = whitening.leading_components(matrix, 5)
    expected, basis = np.linalg.eigh(matrix)
    assert np.allclose(values, expected[::-1][:5], rtol=1e-13)
    assert np.allclose(np.abs((vectors * basis[:, ::-1][:, :5]).sum(axis=0)), 1, atol=1e-12)


@pytest.mark.parametrize("matrix", [np.eye(6), np.diag([3, 3, 3, 1.0, 0]), np.ones((4, 4)), np.zeros((3, 3))])
def test_components_of_equal_eigenvalues_are_orthogonal(matrix):
    values, vectors = whitening.leading_components(matrix, 4)
    assert len(values) == min(4, np.linalg.matrix_rank(matrix))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-14)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-14)


def test_rows_are_white_and_exact(spark):
    x = np.random.default_rng(1).integers(-50, 50, (300, 6)) * np.array([9, 7, 5, 3, 2, 1])
    x[100:200] = x[50]  # copies count once
    rows = [(i, [int(c) for c in v], None, None) for i, v in enumerate(x)]
    odd = [(900, None, None, None), (901, [None] * 6, None, None), (902, [], None, None), (903, [1, 2], None, None)]
    found = whitening.whiten(spark.createDataFrame([*rows, *odd, rows[3]], SCHEMA), 3).collect()
    assert len(found) == 301 * 3
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    for r in found:
        e, u = values[-r.component], basis[:, -r.component]
        assert r.n == n and r.deviation == sum(int(d) ** 2 for d in n * x[r.vec_id] - total)
        assert abs(abs(r.whitened) - abs((x[r.vec_id] - total / n) @ u) / np.sqrt(e)) < 1e-10
        assert abs(r.explained - e / values.sum()) < 1e-12 and r.identity_error < 1e-12


def test_large_numbers_stay_exact(spark):
    big = 1 << 38
    rows = [(i, [big + i, -big * i], None, None) for i in range(3)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), 1).collect()
    total = (3 * big + 3, -3 * big)
    exact = {i: sum((3 * c - t) ** 2 for c, t in zip(x, total)) for i, x, *_ in rows}
    assert {r.vec_id: int(r.deviation) for r in found} == exact


def test_vectors_without_variance_give_no_components(spark):
    same = spark.createDataFrame([(i, [4, 5], None, None) for i in range(5)], SCHEMA)
    assert whitening.whiten(same).count() == whitening.whiten(same.limit(0)).count() == 0
    assert whitening.whiten(same).columns == whitening.whiten(same.limit(0)).columns
