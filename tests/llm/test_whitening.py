"""Whitening against the full decomposition of the covariance."""

import math

import numpy as np
import pytest

from wellspring.llm import eigen, whitening

COLUMNS = "vec_id long, embedding array<double>, component string"


def whitened(spark, rows, count=8):
    frame = spark.createDataFrame([(*row, "x") for row in rows], COLUMNS).repartition(3)
    return sorted(whitening.whiten(frame, count).collect())


@pytest.mark.parametrize("size, count", [(3, 8), (40, 8), (200, 3)])
def test_leading_pairs_reach_double_precision(size, count):
    made = np.random.default_rng(size).standard_normal((2 * size, size))
    matrix = made.T @ made
    values, vectors = eigen.leading_pairs(lambda block: matrix @ block, size, count)
    count = min(size, count)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], rtol=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * values[0]
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-13


def test_equal_eigenvalues_are_all_found():
    matrix = np.diag([5.0] * 6 + [2.0] * 30)
    values, vectors = eigen.leading_pairs(lambda block: matrix @ block, 36, 7)
    assert np.allclose(values, [5] * 6 + [2]) and np.allclose(vectors.T @ vectors, np.eye(7))


def test_same_as_full_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 7)
    made = np.random.default_rng(4)
    rows = [(n, [float(x) for x in made.standard_normal(12) * np.linspace(1, 0.2, 12)]) for n in range(90)]
    rows += rows[:2]
    odd = [(200, None), (201, [1.0, None]), (202, [math.inf] * 12), (203, [math.nan] * 12), (None, [1.0] * 12)]
    x = np.floor(1024 * np.array([v for _, v in rows])) + 100000
    n, sums = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - sums / n) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = whitened(spark, rows + odd)
    assert len(found) == 8 * n and {r["n"] for r in found} == {n}
    ids = np.array([v for v, _ in rows])
    for component in range(8):
        own = {r["vec_id"]: r for r in found if r["component"] == component + 1}
        got = np.array([own[i]["whitened"] for i in ids])
        assert np.allclose(got, expected[:, component] * np.sign(got[0] * expected[0, component]), atol=1e-9)
        assert [own[i]["deviation"] for i in ids] == [
            sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
        assert own[0]["explained"] == pytest.approx(values[::-1][component] / values.sum(), rel=1e-9)
        assert own[0]["identity_error"] < 1e-10


def test_odd_tables(spark):
    assert whitened(spark, []) == [] and whitened(spark, [(1, None), (2, [])]) == []
    same = whitened(spark, [(1, [0.5, 1.0]), (2, [0.5, 1.0])])
    assert [(r["whitened"], r["explained"], r["deviation"]) for r in same] == [(None, None, 0)] * 4
    line = whitened(spark, [(1, [0.0, 0.0]), (2, [1.0]), (3, [2.0, 0.0])])
    assert [round(r["whitened"], 4) if r["whitened"] is not None else None for r in line if r["component"] == 2] == [None] * 3
    assert sorted(round(abs(r["whitened"]), 4) for r in line if r["component"] == 1) == [0.0, 1.2247, 1.2247]
    huge = whitened(spark, [(1, [1e9]), (2, [-1e9])])
    assert [r["deviation"] for r in huge] == [None, None]


def test_query_over_a_folder(spark, odd_dir):
    found = whitening.whitened_vectors(spark, odd_dir)
    first = found.first()
    assert found.count() == 8 * first["n"] and first["identity_error"] < 1e-4
