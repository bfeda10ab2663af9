"""Whitened components against a floating-point solver, and the exact spectrum where eigenvalues coincide."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm.exact_spectrum import characteristic_polynomial, largest_eigenpairs, largest_roots, roots_above
from tessera.llm.whitening import fit_whitening, identity_error, whiten

VECTORS = "vec_id long, embedding array<float>, width string"


def test_components_match_a_floating_point_solver(spark):
    rng = np.random.default_rng(5)
    rows = (rng.normal(size=(300, 7)) @ rng.normal(size=(7, 7))).astype(np.float32)
    odd = [(900, None, "x"), (901, [1.0, None] + [0.0] * 5, "x"), (902, [float("nan")] * 7, "x"), (903, [float("inf")] * 7, "x"),
           (904, [1.0, 2.0], "x"), (905, [], "x"), (906, [3e30] * 7, "x"), (None, rows[0].tolist(), None), (3, rows[3].tolist(), "x")]
    table = spark.createDataFrame([(i, r.tolist(), "x") for i, r in enumerate(rows)] + odd, VECTORS).repartition(5)
    model = fit_whitening(table, most=5)
    got = {r.vec_id: r for r in whiten(table, model).collect()}
    used = np.floor(64 * np.concatenate([rows, rows[[0, 3]]]).astype(float))
    values, vectors = np.linalg.eigh(np.cov(used.T, bias=True))
    assert model.n == 302 and set(got) == {*range(300), None}
    assert np.allclose(np.array(model.values) / 302 ** 2, values[::-1][:5], rtol=1e-12)
    assert np.allclose(model.explained, values[::-1][:5] / values.sum(), rtol=1e-12)
    want = (used - used.mean(0)) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    mine = np.array([got[i].whitened for i in range(300)])
    assert np.allclose(mine * np.sign((mine * want[:300]).sum(0)), want[:300], atol=1e-9)
    exact = ((302 * used.astype(int) - used.astype(int).sum(0)) ** 2).sum(1)
    assert [got[i].deviation for i in range(300)] == exact[:300].tolist()
    assert identity_error(whiten(table, model), model.n, 5) < 1e-12


def test_tables_without_differences_have_no_components(spark):
    assert fit_whitening(spark.createDataFrame([(1, None, "x")], VECTORS)) is None
    same = spark.createDataFrame([(i, [0.5, 1.5], "x") for i in range(4)], VECTORS)
    model = fit_whitening(same)
    assert model.n == 4 and not model.values
    assert [(r.deviation, r.whitened) for r in whiten(same, model).collect()] == [(0, [])] * 4


def test_large_entries_stay_exact(spark):
    # Entries whose squares exceed 64 bits; sums must not round.
    rows = [[2.0 ** 40, 1.0], [2.0 ** 41, 2.0], [0.0, -3.0]]
    table = spark.createDataFrame([(i, r, "x") for i, r in enumerate(rows)], "vec_id long, embedding array<double>, width string")
    model = fit_whitening(table)
    x = [[int(64 * v) for v in r] for r in rows]
    sums = [sum(c) for c in zip(*x)]
    apart = [[3 * v - s for v, s in zip(r, sums)] for r in x]
    assert model.sums == sums and model.trace == sum(v * v for r in apart for v in r) // 3
    squares = [sum(v * v for v in r) for r in apart]
    assert {r.vec_id: r.deviation for r in whiten(table, model).collect()} == {i: s if s < 1 << 63 else None for i, s in enumerate(squares)}


@pytest.mark.parametrize("values", [[9, 9, 4, 0], [5, 5, 5, 5], [1, 0, 0, 0], [10 ** 12, 10 ** 12 - 1, 3, 3]])
def test_equal_and_close_eigenvalues(spark, values):
    # A permuted signed basis keeps the matrix integer while mixing its columns.
    basis = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)
    matrix = basis.T @ np.diag(np.array(values, object)) @ basis  # eigenvalues are four times the given ones
    polynomial = characteristic_polynomial(spark, matrix)
    assert [roots_above(polynomial, 4 * v) for v in values] == [sum(w > v for w in values) for v in values]
    assert largest_roots(polynomial, 4, 4 * sum(values)) == [
        (4 * v << 128, values.count(v)) for v in sorted({v for v in values if v}, reverse=True)]
    found, vectors = largest_eigenpairs(spark, matrix, 3)
    assert found == [4.0 * v for v in sorted(values, reverse=True) if v][:3]
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-14)
    assert np.allclose(vectors @ matrix.astype(float), np.array(found)[:, None] * vectors, rtol=1e-12, atol=1e-3)
