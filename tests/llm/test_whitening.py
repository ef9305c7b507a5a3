"""Whitening against a dense decomposition, on invented vectors."""

from __future__ import annotations

import numpy as np
import pytest

from wardline.llm import whitening


def whitened(spark, vectors, components=4):
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, vector array<long>, n string").repartition(3)
    return {(r.vec_id, r.component): r for r in whitening.whiten(table, components).collect()}


def test_components_equal_the_dense_decomposition(spark):
    rng = np.random.default_rng(4)
    x = (rng.standard_normal((300, 7)) * [90, 60, 40, 25, 9, 4, 2]).astype(int) + 50
    rows = [*x.tolist(), x[3].tolist(), x[3].tolist(), None]
    got = whitened(spark, rows)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert {i for i, _ in got} == set(range(302)) and len(got) == 302 * 4
    for c in range(4):
        value, axis = values[-1 - c], axes[:, -1 - c]
        want = (np.array(rows[:302]) - sums / n) @ axis / np.sqrt(value)
        have = np.array([got[i, c + 1].whitened for i in range(302)])
        assert np.allclose(have, want * np.sign(want @ have), atol=1e-9)
        assert got[5, c + 1].explained == pytest.approx(value / values.sum(), rel=1e-9)
    first = got[7, 1]
    assert (first.n, first.deviation) == (n, int(((n * x[7] - sums) ** 2).sum())) and first.identity_error < 1e-9


def test_equal_variances_are_all_found(spark):
    rows = [[s * (9 if i == j else 0) for j in range(5)] for i in range(5) for s in (1, -1)]
    got = whitened(spark, rows)
    assert len(got) == 40 and got[0, 1].identity_error < 1e-9
    assert all(r.explained == pytest.approx(0.2) for r in got.values())


def test_odd_vectors(spark):
    assert whitened(spark, [[1, 2], [1, 2]]) == {}  # nothing varies
    assert whitened(spark, []) == {} and whitened(spark, [None, []]) == {}
    line = whitened(spark, [[0, 0], [2, 4], [4], [4, 8]])
    assert {c for _, c in line} == {1, 2} and line[2, 1].n == 4
    large = whitened(spark, [[2**40], [0], [1]])
    assert large[0, 1].deviation is None and large[0, 1].explained == pytest.approx(1.0)


def test_deviations_are_exact():
    x = np.array([[2**31, 1], [5, 7]])
    assert whitening.deviations(x, 1, [1, 1]) == [(2**31 - 1) ** 2, 52]
