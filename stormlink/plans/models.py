"""Regression jobs on saved training sets: fits, scores, metrics, holdout and cross-validation.

Every job makes at most two passes over the rows after they are assigned to folds or roles:
one aggregation for the moment sums (grouped by fold or role) and one for the error sums of
all models at once. The descent itself runs on the (15×15) moments.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlink.functions.vocab import FEATURE_NAMES, INTERCEPT_TERM, N_FEATURES, encode_features
from stormlink.operators import sampling
from stormlink.operators.metrics import METRIC_COLUMNS
from stormlink.operators.metrics import regression_metrics as metrics_of
from stormlink.operators.regression import (
    LASSO_REG, LIN_REG, RIDGE_REG, Fit, Moments, collect_moments, converged_fit, descend, prediction,
)
from stormlink.plans.stored import DEFAULT_SEED, RECORD_ID, stored_set, warn_of_unknown_values
from stormlink.sources.stored import TRAINING_COLUMNS, parse_stored
from stormlink import tables

FEATURES = "features"
DEFAULT_ITERATIONS = 10000
DEFAULT_REG = 0.1
SWEEP_PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0, 10000.0)
CONVERGED_PENALTIES = (0.01, 0.1, 1.0, 10.0)

FIT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("reg_param", T.DoubleType()),
    T.StructField("iterations", T.IntegerType()), T.StructField("intercept", T.DoubleType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
])


def encoded(rows: DataFrame) -> DataFrame:
    """Training rows with their 14 features."""
    return rows.withColumn(FEATURES, encode_features("wx_type", "severity", "precip"))


def encoded_set(spark: SparkSession, folder: str, run_dir: str | None = None, keep_id: bool = False) -> DataFrame:
    """One saved set's rows with their 14 features."""
    return encoded(stored_set(spark, folder, run_dir, keep_id=keep_id))


def fit_on(df: DataFrame, specs: Sequence[tuple[str, float]], iterations: int = DEFAULT_ITERATIONS) -> list[Fit]:
    """Fit each (kind, reg_param) on all rows of ``df`` with one moment pass."""
    mom = collect_moments(df, FEATURES, "label", N_FEATURES)[None]
    return descend(mom.G, mom.c, [k for k, _ in specs], [r for _, r in specs], iterations)


def _fit_rows(spark: SparkSession, fits: Sequence[Fit]) -> DataFrame:
    rows = [(f.kind, f.reg_param, f.iterations, float(f.intercept), [float(x) for x in f.weights]) for f in fits]
    return spark.createDataFrame(rows, FIT_SCHEMA)


def _single_fit(spark, folder, kind, reg, run_dir, iterations) -> DataFrame:
    return _fit_rows(spark, fit_on(encoded_set(spark, folder, run_dir), [(kind, reg)], iterations))


def fit_linear_gd(spark: SparkSession, folder: str, run_dir: str | None = None, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Least squares by the fixed full-batch descent; one row with weights and intercept."""
    return _single_fit(spark, folder, LIN_REG, 0.0, run_dir, iterations)


def fit_lasso_gd(
    spark: SparkSession, folder: str, reg_param: float = DEFAULT_REG, run_dir: str | None = None,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """L1-penalised descent (intercept penalised too)."""
    return _single_fit(spark, folder, LASSO_REG, reg_param, run_dir, iterations)


def fit_ridge_gd(
    spark: SparkSession, folder: str, reg_param: float = DEFAULT_REG, run_dir: str | None = None,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """L2-penalised descent (intercept penalised too); stops when the weights stop being finite."""
    return _single_fit(spark, folder, RIDGE_REG, reg_param, run_dir, iterations)


def score_rows(
    spark: SparkSession, folder: str, weights: Sequence[float] | None = None, intercept: float | None = None
) -> DataFrame:
    """``w·x + b`` for every labelled row of every saved set.

    Without weights the linear model fitted on the newest saved set is used.
    """
    if weights is None or intercept is None:
        fit = fit_on(encoded_set(spark, folder), [(LIN_REG, 0.0)])[0]
        weights, intercept = fit.weights, fit.intercept
    parsed = parse_stored(tables.stored_examples(spark, folder))
    pts = parsed.select("run_dir", "label", encode_features("wx_type", "severity", "precip").alias(FEATURES))
    return pts.select("run_dir", "label", prediction(FEATURES, weights, intercept).alias("prediction"))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Explained variance, MAE, MSE, RMSE and R² of the scored rows, per saved set."""
    return metrics_of(score_rows(spark, folder), by=["run_dir"])


def model_coefficients(
    spark: SparkSession, folder: str, reg_param: float = DEFAULT_REG, run_dir: str | None = None,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Weight per named feature (and the intercept) of the linear, lasso and ridge fits."""
    fits = fit_on(encoded_set(spark, folder, run_dir), [(LIN_REG, 0.0), (LASSO_REG, reg_param), (RIDGE_REG, reg_param)], iterations)
    rows = []
    for f in fits:
        rows += [(f.kind, name, float(w)) for name, w in zip(FEATURE_NAMES, f.weights)]
        rows.append((f.kind, INTERCEPT_TERM, float(f.intercept)))
    return spark.createDataFrame(rows, "model string, term string, weight double")


def converged_least_squares(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Exact minimisers (intercept unpenalised) over a small grid: objective and training RMSE."""
    mom = collect_moments(encoded_set(spark, folder, run_dir), FEATURES, "label", N_FEATURES)[None]
    grid = [(LIN_REG, 0.0)] + [(k, r) for k in (LASSO_REG, RIDGE_REG) for r in CONVERGED_PENALTIES]
    rows = []
    for kind, reg in grid:
        _, _, objective, rmse = converged_fit(mom, kind, reg)
        rows.append((kind, float(reg), float(objective), float(rmse)))
    return spark.createDataFrame(rows, "model string, reg_param double, objective double, train_rmse double")


# --- scoring many models in one pass ------------------------------------------------------

def _predictions(features: Column, weights: Column, intercepts: Column, m: int) -> list[Column]:
    """Prediction of each of ``m`` models whose weights sit in ``weights[j]``."""
    out = []
    for j in range(m):
        expr = intercepts[j]
        for i in range(N_FEATURES):
            expr = expr + features[i] * weights[j][i]
        out.append(expr)
    return out


def error_sums(rows: DataFrame, models: DataFrame, key: str, m: int) -> dict:
    """Per ``key`` group, sums of p, p², |p-y|, (p-y)² for each of ``m`` models, and of y, y², n.

    ``models`` has one row per key value with ``weights`` (m arrays) and ``intercepts``; it is
    at most (folds) rows, so it is broadcast. No row is duplicated per model.
    """
    joined = rows.join(F.broadcast(models), key)
    preds = _predictions(F.col(FEATURES), F.col("weights"), F.col("intercepts"), m)
    y = F.col("label")
    aggs = []
    for j, p in enumerate(preds):
        aggs += [F.sum(p).alias(f"sp_{j}"), F.sum(p * p).alias(f"spp_{j}"), F.sum(F.abs(p - y)).alias(f"sa_{j}"),
                 F.sum((p - y) * (p - y)).alias(f"se_{j}")]
    aggs += [F.sum(y).alias("sy"), F.var_pop(y).alias("var_y"), F.count(F.lit(1)).alias("n")]
    return {r[key]: r for r in joined.groupBy(key).agg(*aggs).collect()}


def metrics_from_sums(r, j: int) -> dict:
    n = r["n"]
    ybar = r["sy"] / n
    mse = r[f"se_{j}"] / n
    ev = r[f"spp_{j}"] / n - 2 * ybar * r[f"sp_{j}"] / n + ybar * ybar
    return {
        "explained_variance": ev, "mae": r[f"sa_{j}"] / n, "mse": mse, "rmse": math.sqrt(mse) if mse >= 0 else None,
        "r2": 1 - mse / r["var_y"] if r["var_y"] else None,
    }


# --- holdout --------------------------------------------------------------------------------

def compare_on_holdout(
    spark: SparkSession, rows: DataFrame, split: float = 0.8, iterations: int = DEFAULT_ITERATIONS,
    reg_param: float = DEFAULT_REG, subset: float = 1.0, seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit linear, lasso and ridge on a seeded share ``split`` of encoded rows and score each on the rest."""
    rows = sampling.bernoulli(rows, subset, seed, RECORD_ID)
    rows = sampling.random_roles(rows, split, seed, RECORD_ID).withColumn("__k", F.lit(0))
    mom = collect_moments(rows, FEATURES, "label", N_FEATURES, by="role")
    train = mom.get("train")
    if train is None:
        raise ValueError("the split left no training rows")
    specs = [(LIN_REG, 0.0), (LASSO_REG, reg_param), (RIDGE_REG, reg_param)]
    fits = descend(train.G, train.c, [k for k, _ in specs], [r for _, r in specs], iterations)
    for f in fits:
        print(f"{f.kind} reg_param={f.reg_param} weights={[float(x) for x in f.weights]} intercept={f.intercept}")
    models = spark.createDataFrame(
        [(0, [[float(x) for x in f.weights] for f in fits], [float(f.intercept) for f in fits])],
        "__k int, weights array<array<double>>, intercepts array<double>",
    )
    sums = error_sums(rows.filter(F.col("role") == "test"), models, "__k", len(fits)).get(0)
    n_test = int(mom["test"].n) if "test" in mom else 0
    out = []
    for j, f in enumerate(fits):
        m = metrics_from_sums(sums, j) if sums is not None and not f.diverged else dict.fromkeys(METRIC_COLUMNS)
        weights = [float(x) for x in f.weights]
        out.append((f.kind, f.reg_param, int(train.n), n_test, *[m[c] for c in METRIC_COLUMNS], float(f.intercept), weights))
    return spark.createDataFrame(
        out, "model string, reg_param double, n_train bigint, n_test bigint, explained_variance double, "
        "mae double, mse double, rmse double, r2 double, intercept double, weights array<double>",
    )


def holdout_model_comparison(
    spark: SparkSession, folder: str, run_dir: str | None = None, split: float = 0.8,
    iterations: int = DEFAULT_ITERATIONS, reg_param: float = DEFAULT_REG, subset: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """:func:`compare_on_holdout` on one saved set.

    Weather values of the set that the encoder doesn't know are logged first.
    """
    warn_of_unknown_values(spark, folder, run_dir)
    rows = encoded_set(spark, folder, run_dir, keep_id=True)
    return compare_on_holdout(spark, rows, split, iterations, reg_param, subset, seed).drop("intercept", "weights")


# --- cross-validation -------------------------------------------------------------------------

CV_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("reg_param", T.DoubleType()),
    T.StructField("fold", T.IntegerType()), T.StructField("n_test", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in METRIC_COLUMNS],
    T.StructField("intercept", T.DoubleType()), T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("diverged", T.BooleanType()),
])


def cross_validate(
    spark: SparkSession, rows: DataFrame, grid: Sequence[tuple[str, float]], k: int, seed: int,
    iterations: int = DEFAULT_ITERATIONS, intercept: bool = True, subset: float = 1.0,
) -> DataFrame:
    """K-fold metrics and coefficients per grid point and fold, all on the same folds.

    ``subset`` (0 < p < 1) first keeps each row with probability p.
    Two passes over the fold-assigned rows whatever the grid size: moments by fold, then the
    error sums of every (grid point) model by fold.
    """
    rows = sampling.bernoulli(rows, subset, seed, RECORD_ID)
    folds = sampling.assign_folds(rows, k, seed, list(TRAINING_COLUMNS), RECORD_ID).select(
        "fold", "label", FEATURES
    )
    folds = folds.persist()
    try:
        by_fold = collect_moments(folds, FEATURES, "label", N_FEATURES, by="fold")
        total = sum(by_fold.values(), Moments(0.0, np.zeros((N_FEATURES + 1,) * 2), np.zeros(N_FEATURES + 1), 0.0))
        order = sorted(by_fold)
        train = {f: total - by_fold[f] for f in order}
        kinds, regs, G, c, where = [], [], [], [], []
        for f in order:
            for kind, reg in grid:
                kinds.append(kind)
                regs.append(reg)
                G.append(train[f].G)
                c.append(train[f].c)
                where.append(f)
        fits = descend(np.array(G), np.array(c), kinds, regs, iterations, intercept=intercept)
        m = len(grid)
        per_fold = []
        for f in order:
            mine = fits[order.index(f) * m:(order.index(f) + 1) * m]
            per_fold.append((f, [[float(x) for x in ft.weights] for ft in mine], [float(ft.intercept) for ft in mine]))
        models = spark.createDataFrame(per_fold, "fold int, weights array<array<double>>, intercepts array<double>")
        sums = error_sums(folds, models, "fold", m)
    finally:
        folds.unpersist()
    out = []
    for idx, ft in enumerate(fits):
        f = where[idx]
        j = idx % m
        ok = not ft.diverged
        met = metrics_from_sums(sums[f], j) if ok and f in sums else dict.fromkeys(METRIC_COLUMNS)
        out.append((
            ft.kind, ft.reg_param, int(f), int(by_fold[f].n), *[met[c] for c in METRIC_COLUMNS],
            float(ft.intercept),
            [float(x) for x in ft.weights], ft.diverged,
        ))
    return spark.createDataFrame(out, CV_SCHEMA)


def single_grid(model: str, reg_param: float = DEFAULT_REG) -> list[tuple[str, float]]:
    """The grid of one model type; the linear model has no penalty."""
    if model not in (LIN_REG, LASSO_REG, RIDGE_REG):
        raise ValueError(f"unknown model {model!r}")
    return [(model, 0.0 if model == LIN_REG else reg_param)]


def sweep_grid(penalties: Sequence[float] = SWEEP_PENALTIES) -> list[tuple[str, float]]:
    """Linear once, lasso and ridge with each penalty."""
    return [(LIN_REG, 0.0)] + [(LASSO_REG, p) for p in penalties] + [(RIDGE_REG, p) for p in penalties]


def cross_validate_regression(
    spark: SparkSession, folder: str, model: str = LIN_REG, k: int = 4, seed: int = DEFAULT_SEED,
    reg_param: float = DEFAULT_REG, iterations: int = DEFAULT_ITERATIONS, run_dir: str | None = None,
    intercept: bool = True, subset: float = 1.0,
) -> DataFrame:
    """Held-out metrics and coefficients per fold for one model type (no averaging)."""
    grid = single_grid(model, reg_param)
    rows = encoded_set(spark, folder, run_dir, keep_id=True)
    return cross_validate(spark, rows, grid, k, seed, iterations, intercept, subset).drop("diverged")


def regularisation_sweep(
    spark: SparkSession, folder: str, k: int = 4, seed: int = DEFAULT_SEED,
    penalties: Sequence[float] = SWEEP_PENALTIES, iterations: int = DEFAULT_ITERATIONS, run_dir: str | None = None,
    intercept: bool = True, subset: float = 1.0,
) -> DataFrame:
    """Linear once, lasso and ridge over ``penalties``, all cross-validated on the same folds."""
    rows = encoded_set(spark, folder, run_dir, keep_id=True)
    return cross_validate(spark, rows, sweep_grid(penalties), k, seed, iterations, intercept, subset)
