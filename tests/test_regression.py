"""The descent recurrence against pyspark.mllib, the exact solvers, and the metrics."""

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.regression import LabeledPoint, LassoWithSGD, LinearRegressionWithSGD, RidgeRegressionWithSGD

from stormlink.operators.metrics import regression_metrics
from stormlink.operators.regression import (
    LASSO_REG, LIN_REG, RIDGE_REG, collect_moments, converged_fit, descend,
)


def planted(seed=3, n=400):
    """Made-up rows with one type flag, one severity flag, small precipitation and a known signal."""
    rng = np.random.default_rng(seed)
    X = np.zeros((n, 14))
    X[np.arange(n), rng.integers(0, 7, n)] = 1.0
    X[np.arange(n), 7 + rng.integers(0, 6, n)] = 1.0
    X[:, 13] = rng.uniform(0, 0.5, n)
    y = 2.0 * X[:, 6] + 1.0 * X[:, 10] + 3.0 * X[:, 13] + rng.normal(0, 0.5, n)
    return X, y


def frame(spark, X, y):
    return spark.createDataFrame([(float(a), [float(v) for v in x]) for x, a in zip(X, y)], "label double, features array<double>")


@pytest.mark.parametrize("kind,reg,trainer", [
    (LIN_REG, 0.0, lambda rdd: LinearRegressionWithSGD.train(rdd, iterations=300, step=1.0, intercept=True)),
    (LASSO_REG, 0.1, lambda rdd: LassoWithSGD.train(rdd, iterations=300, step=1.0, regParam=0.1, intercept=True)),
    (RIDGE_REG, 0.1, lambda rdd: RidgeRegressionWithSGD.train(rdd, iterations=300, step=1.0, regParam=0.1, intercept=True)),
])
def test_descent_matches_mllib(spark, kind, reg, trainer):
    X, y = planted()
    df = frame(spark, X, y)
    mom = collect_moments(df, "features", "label", 14)[None]
    fit = descend(mom.G, mom.c, [kind], [reg], iterations=300)[0]
    ref = trainer(spark.sparkContext.parallelize([LabeledPoint(a, x) for x, a in zip(X, y)], 3))
    ours = X @ fit.weights + fit.intercept
    theirs = X @ np.array(ref.weights) + ref.intercept
    assert np.max(np.abs(ours - theirs)) < 1e-8


def test_large_ridge_penalty_diverges_and_stops():
    X, y = planted()
    Xa = np.hstack([X, np.ones((len(y), 1))])
    G, c = Xa.T @ Xa / len(y), Xa.T @ y / len(y)
    fit = descend(G, c, [RIDGE_REG], [1000.0], iterations=10000)[0]
    assert fit.diverged and fit.iterations < 10000


def test_lasso_zero_is_positive_zero():
    X, y = planted()
    Xa = np.hstack([X, np.ones((len(y), 1))])
    fit = descend(Xa.T @ Xa / len(y), Xa.T @ y / len(y), [LASSO_REG], [10.0])[0]
    assert all(np.copysign(1.0, w) == 1.0 for w in fit.weights if w == 0.0)


def test_converged_solvers(spark):
    X, y = planted()
    df = frame(spark, X, y)
    mom = collect_moments(df, "features", "label", 14)[None]
    w, b, obj, rmse = converged_fit(mom, LIN_REG, 0.0)
    Xa = np.hstack([X, np.ones((len(y), 1))])
    exact = np.linalg.lstsq(Xa, y, rcond=None)[0]
    assert np.allclose(X @ w + b, Xa @ exact, atol=1e-8)
    assert abs(rmse - np.sqrt(np.mean((Xa @ exact - y) ** 2))) < 1e-9
    vec = df.select("label", array_to_vector("features").alias("fv"))
    mx, my = X.mean(axis=0), y.mean()
    cxx = (X - mx).T @ (X - mx) / len(y)
    cxy = (X - mx).T @ (y - my) / len(y)
    w, b, obj, _ = converged_fit(mom, RIDGE_REG, 0.1)
    assert np.allclose(w, np.linalg.solve(cxx + 0.1 * np.eye(14), cxy), atol=1e-9)
    w, b, obj, _ = converged_fit(mom, LASSO_REG, 0.1)
    grad = cxy - cxx @ w  # lasso optimality: |grad_j| <= lambda, = lambda * sign(w_j) where w_j != 0
    assert np.all(np.abs(grad) <= 0.1 + 1e-9)
    nz = w != 0
    assert np.allclose(grad[nz], 0.1 * np.sign(w[nz]), atol=1e-9)
    ml = LinearRegression(featuresCol="fv", regParam=0.1, elasticNetParam=1.0, standardization=False, tol=1e-12, maxIter=1000).fit(vec)
    wm = np.array(ml.coefficients)
    ml_obj = 0.5 * np.mean((y - X @ wm - ml.intercept) ** 2) + 0.1 * np.abs(wm).sum()
    assert obj <= ml_obj + 1e-9


def test_metrics_example(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (4.0, 5.0), (0.0, 3.0)], "prediction double, label double")
    r = regression_metrics(df).first()
    assert r.explained_variance == pytest.approx(3.75)
    assert r.mae == pytest.approx(1.25) and r.mse == pytest.approx(2.75)
    assert r.rmse == pytest.approx(1.658312, abs=1e-6) and r.r2 == pytest.approx(-0.833333, abs=1e-6)
    const = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0)], "prediction double, label double")
    assert regression_metrics(const).first().r2 is None


def test_without_intercept_matches_mllib(spark):
    from stormlink.operators.regression import fit

    X, y = planted()
    ours = fit(frame(spark, X, y), RIDGE_REG, 0.1, iterations=200, intercept=False)
    ref = RidgeRegressionWithSGD.train(
        spark.sparkContext.parallelize([LabeledPoint(a, x) for x, a in zip(X, y)], 2),
        iterations=200, step=1.0, regParam=0.1, intercept=False,
    )
    assert ours.intercept == 0.0 and ref.intercept == 0.0
    assert np.max(np.abs(X @ ours.weights - X @ np.array(ref.weights))) < 1e-8
    exact = fit(frame(spark, X, y), LIN_REG, solver="exact")
    Xa = np.hstack([X, np.ones((len(y), 1))])
    assert np.allclose(X @ exact.weights + exact.intercept, Xa @ np.linalg.lstsq(Xa, y, rcond=None)[0], atol=1e-8)
