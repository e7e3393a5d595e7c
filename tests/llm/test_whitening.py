"""Whitening against NumPy's own eigenvalues, and against whole-number sums in plain Python."""

import math

import numpy as np
import pytest

from canvass.llm import whitening


def _matrix(values, seed=0):
    q, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return (q * values) @ q.T


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1], [7, 7, 7, 2, 2, 1], [1, 0, 0, 0], [0, 0], [3], [1e6, 1, 1e-3], list(np.geomspace(1, 1e-4, 90)),
    [1 + 1e-13, 1, 1 - 1e-13, 0.5], list(np.random.default_rng(5).random(150)), [2, 1, -1, -2]])
def test_leading_eigenpairs(values):
    m = _matrix(np.array(values, float))
    m = (m + m.T) / 2
    found, vectors = whitening.leading_eigenpairs(m, 16)
    want = np.linalg.eigvalsh(m)[::-1][:16]
    want = want[want > 1e-12 * max(map(abs, values))]
    assert np.allclose(found, want, rtol=1e-12, atol=1e-13 * max(map(abs, values)))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(m @ vectors, vectors * found, atol=1e-11 * max(map(abs, values)))


def test_counts_of_eigenvalues():
    values = np.random.default_rng(2).normal(size=200)
    m = _matrix(values)
    assert [whitening.count_above((m + m.T) / 2, s) for s in (-9, -1, 0, 0.5, 9)] == [int((values > s).sum()) for s in (-9, -1, 0, 0.5, 9)]
    assert whitening.positive_pivots(np.array([[0.0, 1], [1, 0]])) == 1 and whitening.positive_pivots(np.zeros((3, 3))) == 0


def test_whitened_rows(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(300, 6)) * [9, 5, 3, 2, 1, 0.5]).round(3)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, vectors[0].tolist())] * 50 + [(None, vectors[1].tolist())]
    odd = [(901, None), (902, []), (903, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (904, [math.nan] * 6), (905, [math.inf] * 6), (906, [1.0]), (907, [1e300] * 6)]
    table = spark.createDataFrame([(i, v, 3) for i, v in rows + odd], "vec_id long, embedding array<double>, n int")
    found = whitening.whiten(table.repartition(5), components=4, scale=64, offset=1000).collect()
    assert len(found) == len(rows)
    whole = {i: [math.floor(64 * x) + 1000 for x in v] for i, v in rows}
    fit = np.array(sorted({tuple(v) for v in whole.values()}))
    sums, n = fit.sum(axis=0).tolist(), len(fit)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    got = {r["vec_id"]: r for r in found}
    signs = np.sign([got[0]["whitened"][k] * ((np.array(whole[0]) - fit.mean(axis=0)) @ axes[:, k]) for k in range(4)])
    for r in found:
        x = whole[r["vec_id"]]
        assert r["n"] == n and r["deviation"] == sum((n * a - s) ** 2 for a, s in zip(x, sums)) and r["identity_error"] < 1e-9
        assert np.allclose(r["whitened"], (np.array(x) - fit.mean(axis=0)) @ axes / np.sqrt(values) * signs, atol=1e-9)
        assert np.allclose(r["explained"], values / np.cov(fit.T, bias=True).trace())


def test_few_or_equal_vectors(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert whitening.whiten(frame([])).count() == whitening.whiten(frame([(1, None), (2, [])])).count() == 0
    same = whitening.whiten(frame([(1, [1.0, 2.0])] * 3)).collect()
    assert [(r["n"], r["deviation"], r["whitened"]) for r in same] == [(1, 0, [])] * 3
    line = whitening.whiten(frame([(1, [0.0, 0.0]), (2, [1.0, 1.0])])).collect()
    assert sorted(round(r["whitened"][0], 9) for r in line) == [-1, 1] and len(line[0]["explained"]) == 1


def test_deviations_beyond_eight_bytes():
    x, n, sums = np.array([[10 ** 6, 0], [1, 2]]), 10 ** 10, np.array([5, 7])
    assert whitening.exact_deviations(x, n, sums) == [sum((n * a - s) ** 2 for a, s in zip(row, [5, 7])) for row in x.tolist()]
