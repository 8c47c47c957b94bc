"""Whitening against numpy's eigenvectors, and its exact parts against plain whole numbers."""

from __future__ import annotations

from decimal import localcontext

import numpy as np
import pytest

from ledgerlight.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def result(spark, vectors, components=16):
    rows = [(i, v, "clash", "clash") for i, v in enumerate(vectors)]
    found = {}
    for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), components=components).collect():
        found.setdefault(r.vec_id, {})[r.component] = r
    return found


def test_equals_numpy(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 12)) @ np.diag(np.linspace(0.2, 3, 12)) + 5).astype("float32").tolist()
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0]]
    got = result(spark, vectors + vectors[:50] + odd, components=5)
    assert sorted(got) == list(range(350))
    x = np.floor(np.array(vectors) * 64)
    fit = np.unique(x, axis=0)
    values, parts = np.linalg.eigh(np.cov(fit.T, bias=True))
    exact = [[int(len(fit) * c - s) for c, s in zip(row, fit.sum(0))] for row in x]
    for k in range(1, 6):
        expected = (x - fit.mean(0)) @ parts[:, -k] / values[-k] ** 0.5
        found = np.array([got[i][k].whitened for i in range(300)])
        assert np.allclose(found * np.sign(found @ expected), expected, atol=1e-9)
        assert np.isclose(got[0][k].explained, values[-k] / values.sum(), rtol=1e-12)
    assert all(got[i][1].deviation == sum(c * c for c in exact[i]) for i in range(300))
    assert {(r.n, len(got[0])) for g in got.values() for r in g.values()} == {(len(fit), 5)}
    assert 0 <= got[0][1].identity_error < 1e-9


def test_repeated_eigenvalues_and_missing_variance(spark):
    """Four corners of a square: two equal eigenvalues, and a third entry that never changes."""
    got = result(spark, [[a, b, 7.0] for a in (0.0, 1.0) for b in (0.0, 1.0)])
    points = np.array([[got[i][k].whitened for k in (1, 2)] for i in range(4)])
    assert np.allclose(points.T @ points / 4, np.eye(2)) and all(len(g) == 2 for g in got.values())


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, vectors):
    assert result(spark, vectors) == {}


def test_very_large_entries(spark):
    got = result(spark, [[3e38, 0.0], [-3e38, 1.0], [1e6, -2.0]], components=2)
    assert len(got) == 3 and got[0][1].identity_error < 1e-4


def test_products_are_exact():
    rows = np.array([[2**62, -(2**63)], [-1, 5], [12345678901, -98765432109]])
    plain = [[sum(int(a) * int(b) for a, b in zip(x, y)) for y in rows.T] for x in rows.T]
    assert whitening.products(rows).tolist() == plain


def test_characteristic_polynomial_and_roots(spark):
    turn = np.array([[1, 2, 2], [2, 1, -2], [2, -2, 1]], dtype=object)  # three times a reflection
    matrix = turn @ np.diag(np.array([7, 7, 10**20], dtype=object)) @ turn.T
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    a, b = 9 * 7, 9 * 10**20
    assert polynomial == [-a * a * b, a * a + 2 * a * b, -2 * a - b, 1]
    assert [whitening.roots_above(polynomial, t) for t in (0, a - 1, a, b - 1, b)] == [3, 3, 1, 1, 0]
    with localcontext(prec=50):
        assert [round(r) for r in whitening.largest_roots(polynomial, 3)] == [b, a, a]
