"""Whitening against double-precision eigenvectors, and exact spectra of small matrices."""

from __future__ import annotations

import numpy as np
import pytest

from lakeledger.llm import characteristic, whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def whiten(spark, vectors):
    rows = spark.createDataFrame([(i, v, "clash", 0) for i, v in enumerate(vectors)], SCHEMA)
    grid = whitening.on_grid(rows, "embedding")
    return whitening.whiten(grid, whitening.fit(grid, "embedding"), "vec_id", "embedding").toPandas()


def test_equals_plain_whitening_and_leaves_out_odd_vectors(spark):
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(80, 7)) @ rng.normal(size=(7, 7))).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 6, [float("nan")] + [0.0] * 6, [float("inf")] * 7, [None] + [1.0] * 6]
    found = whiten(spark, good + odd + good[:1] * 30)
    assert sorted(set(found.vec_id)) == [*range(80), *range(86, 116)]
    x = np.floor(256 * np.array(good)).astype(np.int64)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(1, 5):
        own = found[(found.component == k) & (found.vec_id < 80)].sort_values("vec_id")
        want = (x - x.mean(0)) @ vectors[:, -k] / np.sqrt(values[-k])
        assert np.allclose(np.abs(own.whitened), np.abs(want), atol=1e-9)
        assert np.allclose(own.explained, values[-k] / values.sum())
        assert own.deviation.tolist() == ((80 * x - x.sum(0)) ** 2).sum(1).tolist()
    assert found.n.eq(80).all() and found.identity_error.max() < 1e-9


def test_huge_entries_stay_exact(spark):
    found = whiten(spark, [[2.0**40, 1.0], [-(2.0**40), 1.0], [0.0, 5.0]])
    assert sorted(set(found.component)) == [1, 2] and found.deviation.isna().sum() == 4
    assert found.identity_error.max() < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_no_spread_gives_no_rows(spark, vectors):
    assert len(whiten(spark, vectors)) == 0


def test_spectrum_of_known_matrices():
    assert characteristic.characteristic_polynomial([[2, 1], [1, 2]]) == [3, -4, 1]
    assert characteristic.characteristic_polynomial([[0, 0, 7], [0, 5, 0], [7, 0, 0]]) == [245, -49, -5, 1]
    roots, vectors = characteristic.leading_pairs([[3 * (i == j) for j in range(5)] for i in range(5)], 4)
    assert [float(r) for r in roots] == [3.0] * 4
    assert np.allclose(np.array(vectors, float) @ np.array(vectors, float).T, np.eye(4))
