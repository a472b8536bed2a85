"""Whitened embeddings against plain numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crossgrowth.llm import whitening as WH


@pytest.mark.parametrize("largest", [1, 9, 5_000, 2 ** 40])
def test_cross_products_are_exact(largest):
    x = np.random.default_rng(largest).integers(-largest, largest + 1, (333, 5))
    exact = x.astype(object).T @ x.astype(object)
    assert (WH.cross_products(x) == exact).all()


def table(spark, x, odd=()):
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + list(odd)
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(700, 40)) @ rng.normal(size=(40, 40)) * 0.3
    odd = [(900, None), (901, []), (902, [None] + [0.5] * 39), (903, [float("nan")] * 40), (904, [float("inf")] * 40),
           (905, [1.0, 2.0])]
    got = {r.vec_id: r for r in WH.whiten(table(spark, x, odd).withColumn("v", F.lit(0))).collect()}
    assert sorted(got) == list(range(700))
    steps = np.floor(x * 64).astype(int)
    total = [int(t) for t in steps.sum(0)]
    centred = steps - steps.mean(0)
    variance, basis = np.linalg.eigh(centred.T @ centred / 700)
    variance, basis = variance[::-1][:32], basis[:, ::-1][:, :32]
    expected = centred @ basis / np.sqrt(variance)
    w = np.array([got[i].whitened for i in range(700)])
    np.testing.assert_allclose(w * np.sign((w * expected).sum(0)), expected, atol=1e-7)
    np.testing.assert_allclose(got[0].explained, variance / np.trace(centred.T @ centred / 700), rtol=1e-9)
    assert {(r.n, r.identity_error) for r in got.values()} == {(700, got[0].identity_error)}
    assert got[0].identity_error < 1e-9
    for i in range(0, 700, 50):
        assert got[i].deviation == sum((700 * int(a) - t) ** 2 for a, t in zip(steps[i], total))


def test_few_equal_and_very_large_vectors(spark):
    flat = WH.whiten(table(spark, np.ones((5, 3)))).collect()
    assert len(flat) == 5 and all(r.whitened == [] and r.deviation == 0 for r in flat)
    assert WH.whiten(table(spark, np.ones((5, 3))).limit(0)).count() == 0
    large = WH.whiten(table(spark, np.array([[1e12, 1.0], [-1e12, 2.0], [0.0, 4.0]]))).collect()
    assert all(len(r.whitened) >= 1 for r in large) and large[0].deviation is None
