"""Whitening against exact fractions and a plain covariance."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from fleetlake.llm.whitening import whiten


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int")


def test_equals_exact_sums_and_plain_covariance(spark):
    draw = np.random.default_rng(1)
    mixed = draw.normal(size=(300, 4)) @ draw.normal(size=(4, 4))
    vectors = [[float(np.float32(c)) for c in row] for row in mixed]
    vectors += vectors[:50]  # repeated rows count once in the fit
    odd = [None, [], [1.0, None, 0.0, 0.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = [(i, vector, 0) for i, vector in enumerate(vectors + odd)]
    found = whiten(table(spark, rows), components=3).collect()

    x = np.array([[math.floor(64 * c) + 1_000_000 for c in vector] for vector in vectors])
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    covariance = np.cov(distinct.T, bias=True)
    values = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    assert len(found) == 3 * len(vectors)
    whitened = np.zeros((len(vectors), 3))
    for row in found:
        deviation = sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[row["vec_id"]], sums))
        assert (row["n"], row["deviation"]) == (n, deviation)
        assert row["explained"] == pytest.approx(values[row["component"] - 1] / values.sum(), rel=1e-9)
        assert row["identity_error"] < 1e-9
        whitened[row["vec_id"], row["component"] - 1] = row["whitened"]
    once = whitened[np.unique(x, axis=0, return_index=True)[1]]
    assert np.abs(once.mean(0)).max() < 1e-9
    assert np.abs(np.cov(once.T, bias=True) - np.eye(3)).max() < 1e-9
    projected = (x - sums / n) @ covariance
    assert np.linalg.matrix_rank(np.hstack([projected, whitened]), tol=1e-3) == 4  # within the span of the data


def test_sums_of_large_entries_stay_exact(spark):
    vectors = [[1e9, 0.0], [-1e9, 1.0], [5e8, 2.0]]
    found = whiten(table(spark, [(i, v, 0) for i, v in enumerate(vectors)])).collect()
    x = [[math.floor(Fraction(c) * 64) + 1_000_000 for c in v] for v in vectors]
    sums = [sum(column) for column in zip(*x)]
    exact = [sum((3 * a - s) ** 2 for a, s in zip(row, sums)) for row in x]
    for row in found:
        want = exact[row["vec_id"]]
        assert row["deviation"] == (want if want < 2**63 else None)


def test_without_vectors_or_variance(spark):
    assert whiten(table(spark, [])).collect() == []
    assert whiten(table(spark, [(1, None, 0)])).collect() == []
    assert whiten(table(spark, [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)])).collect() == []
