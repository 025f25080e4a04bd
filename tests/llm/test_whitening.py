"""Whitened vectors against a direct eigendecomposition."""

import numpy as np
import pytest

from orebody.llm.whitening import fit_whitening, leading_eigenpairs, whiten


def test_eigenpairs_of_a_flat_and_a_steep_spectrum():
    chance = np.random.default_rng(1)
    for values in (np.linspace(60, 65, 90), 2.0 ** -np.arange(90), np.r_[np.ones(3), np.zeros(87)]):
        turn = np.linalg.qr(chance.standard_normal((90, 90)))[0]
        matrix = turn * values @ turn.T
        found, vectors = leading_eigenpairs(lambda q: matrix @ q, 90, 8)
        assert found == pytest.approx(np.sort(values)[::-1][:8], abs=1e-11 * values.max())
        assert abs(matrix @ vectors - vectors * found).max() < 1e-9 * values.max()


def test_whitened_rows_equal_a_direct_decomposition(spark):
    rows = np.random.default_rng(2).standard_normal((300, 40)) * np.linspace(1, 5, 40) + 1e6
    made = [(i, r.tolist(), "kept") for i, r in enumerate(rows)]
    odd = [(900, None, "a"), (901, [None] * 40, "b"), (902, [float("nan")] * 40, "c"), (903, [1.0], "d"), (904, [], "e")]
    frame = spark.createDataFrame(made + odd, "id long, v array<double>, whitened string")
    model = fit_whitening(frame, "v", components=5)
    centred = rows - rows.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    expected = centred @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = {r.id: r.whitened for r in whiten(frame, model, "v").collect()}
    assert {i for i, w in got.items() if w is None} == {900, 901, 902, 903, 904}
    found = np.array([got[i] for i in range(300)])
    assert abs(found * np.sign((found * expected).sum(0)) - expected).max() < 1e-6
    assert model.rows == 300 and model.identity_error < 1e-9


def test_tables_without_variance(spark):
    frame = spark.createDataFrame([(1, [2.0, 3.0]), (1, [2.0, 3.0])], "id long, v array<double>")
    assert fit_whitening(frame, "v") is None and fit_whitening(frame.limit(0), "v") is None
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(9)], "id long, v array<double>")
    assert len(fit_whitening(line, "v").variances) == 1
