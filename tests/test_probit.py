"""Weighted probit: a closed-form case, weight scaling, and a NumPy re-fit."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sondeo.operators.probit import ProbitModels, marginal_effects


def _fit(spark, rows, scale=1.0):
    df = spark.createDataFrame(rows, "g int, xv double, y int, w double, cl string")
    d = df.withColumn("w", F.col("w") * scale).withColumn("x", F.array(F.lit(1.0), F.col("xv")))
    return ProbitModels(d, ["g"], {(1,): ["Intercept", "x"]}, response="y", weight="w", cluster="cl").fit()[(1,)]


HAND = [(1, 0.0, 1, 1.0, "a"), (1, 0.0, 0, 3.0, "b"), (1, 1.0, 1, 3.0, "a"), (1, 1.0, 0, 2.0, "b")]


def test_saturated_model_closed_form(spark):
    f = _fit(spark, HAND)
    assert f.converged and not f.problems
    assert f.beta[0] == pytest.approx(-0.674490, abs=1e-6)
    assert f.beta[1] == pytest.approx(0.927837, abs=1e-6)
    assert -2 * f.loglik == pytest.approx(11.228798, abs=1e-6)
    assert marginal_effects(f)[1][0] == pytest.approx(0.326654, abs=1e-6)
    assert marginal_effects(f, weighted=True)[1][0] == pytest.approx(0.330188, abs=1e-6)


def _numpy_fit(x, y, w, groups):
    """Independent Newton fit and clustered covariance with NumPy and math.erfc."""
    cdf = np.vectorize(lambda t: 0.5 * math.erfc(-t / math.sqrt(2)))
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        eta = x @ beta
        mu, phi = cdf(eta), np.exp(-eta ** 2 / 2) / math.sqrt(2 * math.pi)
        lam = y * phi / mu - (1 - y) * phi / (1 - mu)
        h = (x * (w * lam * (lam + eta))[:, None]).T @ x
        step = np.linalg.solve(h, x.T @ (w * lam))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    eta = x @ beta
    mu, phi = cdf(eta), np.exp(-eta ** 2 / 2) / math.sqrt(2 * math.pi)
    lam = y * phi / mu - (1 - y) * phi / (1 - mu)
    h = (x * (w * lam * (lam + eta))[:, None]).T @ x
    scores = {}
    for gi, row in zip(groups, x * (w * lam)[:, None]):
        scores[gi] = scores.get(gi, 0) + row
    meat = sum(np.outer(s, s) for s in scores.values())
    n, k, c = len(y), x.shape[1], len(scores)
    inv = np.linalg.inv(h)
    return beta, c / (c - 1) * (n - 1) / (n - k) * inv @ meat @ inv


def test_matches_numpy_and_weight_scaling(spark):
    rng = np.random.default_rng(5)
    n = 600
    xv = rng.normal(size=n)
    z = rng.integers(0, 2, size=n).astype(float)
    y = (0.3 + 0.8 * xv - 0.5 * z + rng.normal(size=n) > 0).astype(int)
    w = rng.uniform(1, 20, size=n)
    cl = rng.integers(0, 40, size=n)
    rows = [(1, float(a), float(b), int(c), float(d), str(e)) for a, b, c, d, e in zip(xv, z, y, w, cl)]
    df = spark.createDataFrame(rows, "g int, xv double, zv double, y int, w double, cl string")
    d = df.withColumn("x", F.array(F.lit(1.0), F.col("xv"), F.col("zv")))
    fit = ProbitModels(d, ["g"], {(1,): ["Intercept", "x", "z"]}, response="y", weight="w",
                       cluster="cl").fit()[(1,)]
    x = np.column_stack([np.ones(n), xv, z])
    beta, cov = _numpy_fit(x, y.astype(float), w, list(cl))
    assert fit.beta == pytest.approx(beta, rel=1e-8, abs=1e-10)
    assert np.sqrt(np.diag(fit.cov)) == pytest.approx(np.sqrt(np.diag(cov)), rel=1e-7)
    scaled = ProbitModels(d.withColumn("w", F.col("w") * 7.0), ["g"], {(1,): ["Intercept", "x", "z"]},
                          response="y", weight="w", cluster="cl").fit()[(1,)]
    assert scaled.beta == pytest.approx(fit.beta, rel=1e-8)
    assert np.sqrt(np.diag(scaled.cov)) == pytest.approx(np.sqrt(np.diag(fit.cov)), rel=1e-7)


def test_single_cluster_is_reported(spark):
    rows = [(1, float(i % 5), i % 2, 1.0, "only") for i in range(40)]
    with pytest.warns(UserWarning):
        f = _fit(spark, rows)
    assert not f.ok
