"""Jobs without a fixed answer, checked by exact values, brute force and round trips."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from stormlink import tables
from stormlink.functions.vocab import encode_features
from stormlink.operators.regression import LASSO_REG, LIN_REG, RIDGE_REG
from stormlink.plans import flights, models, stored, training, weather
from stormlink.sources.stored import parse_stored
from sqlcheck import tables_in


def duck(folder, sql):
    con = duckdb.connect()
    for t in ("departures", "weather_events", "stored_examples"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.fixture(scope="module")
def folder(data_dir):
    return tables_in(data_dir, "odd")


def test_distinct_tails_within_five_percent(spark, folder):
    exact = dict(duck(folder, """SELECT substr(source_file, 1, 3), count(DISTINCT upper(trim(tail_number)))
        FROM departures WHERE NOT coalesce(starts_with(carrier, ' SOURCE'), false) AND tail_number IS NOT NULL GROUP BY 1"""))
    got = {r.origin: r.tails_estimate for r in flights.approx_distinct_tails_per_airport(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_have_ranks_near_the_target(spark, folder):
    got = {r.origin: r for r in flights.approx_weather_delay_quantiles(spark, folder).collect()}
    values = {}
    for origin, v in duck(folder, """SELECT substr(source_file, 1, 3), weather_delay FROM departures
            WHERE NOT coalesce(starts_with(carrier, ' SOURCE'), false) AND weather_delay IS NOT NULL"""):
        values.setdefault(origin, []).append(v)
    for origin, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, v in ((0.5, got[origin].p50), (0.9, got[origin].p90), (0.99, got[origin].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_one_hot_against_brute_force(spark, folder):
    raw = tables.weather_events(spark, folder).select("event_id", "wx_type", "severity", "start_time").collect()
    early = [r for r in raw if r.start_time and r.start_time[:4] in ("2016", "2017")]
    types = sorted({r.wx_type for r in early if r.wx_type is not None})
    sevs = sorted({r.severity for r in early if r.severity is not None})
    want = {r.event_id: ([1.0 if r.wx_type == v else 0.0 for v in types], [1.0 if r.severity == v else 0.0 for v in sevs]) for r in raw}
    got = {r.event_id: (r.type_vec, r.severity_vec) for r in weather.one_hot_encode_categories(spark, folder).collect()}
    assert got == want


def descend_numpy(X, y, kind, lam, iters=10000, tol=0.001):
    """An independent, row-level statement of the recurrence."""
    Xa = np.hstack([X, np.ones((len(y), 1))])
    w = np.zeros(Xa.shape[1])
    w[-1] = 1.0
    for t in range(1, iters + 1):
        g = Xa.T @ (Xa @ w - y) / len(y)
        s = 1 / math.sqrt(t)
        if kind == RIDGE_REG:
            new = (1 - s * lam) * w - s * g
        else:
            new = w - s * g
            if kind == LASSO_REG:
                new = np.sign(new) * np.maximum(np.abs(new) - s * lam, 0.0)
        done = not np.all(np.isfinite(new)) or (t >= 2 and np.linalg.norm(new - w) < tol * max(np.linalg.norm(new), 1.0))
        w = new
        if done:
            break
    return w


@pytest.mark.parametrize("kind", [LIN_REG, LASSO_REG])
def test_cross_validation_against_row_level_recomputation(spark, folder, kind):
    cv = {r.fold: r for r in models.cross_validate_regression(spark, folder, model=kind, k=4, seed=7).collect()}
    rows = stored.assign_folds(spark, folder, k=4, seed=7).withColumn(
        "features", encode_features("wx_type", "severity", "precip")).select("fold", "label", "features").collect()
    fold = np.array([r.fold for r in rows])
    X = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    for f in range(4):
        w = descend_numpy(X[fold != f], y[fold != f], kind, 0.1)
        p = X[fold == f] @ w[:-1] + w[-1]
        yt = y[fold == f]
        assert cv[f].n_test == len(yt)
        assert cv[f].intercept == pytest.approx(w[-1], rel=1e-6, abs=1e-9)
        assert cv[f].mae == pytest.approx(np.mean(np.abs(p - yt)), rel=1e-6)
        assert cv[f].rmse == pytest.approx(np.sqrt(np.mean((p - yt) ** 2)), rel=1e-6)


def test_sweep_shape_and_divergence(spark, folder):
    sweep = models.regularisation_sweep(spark, folder, k=4, seed=3).collect()
    assert len(sweep) == 15 * 4
    by_fold = {}
    for r in sweep:
        by_fold.setdefault(r.fold, set()).add(r.n_test)
        if r.diverged:
            assert r.mae is None and r.model == RIDGE_REG
    assert all(len(v) == 1 for v in by_fold.values())


def test_holdout_counts(spark, folder):
    out = models.holdout_model_comparison(spark, folder).collect()
    n = stored.load_stored_training_set(spark, folder).count()
    assert {r.model for r in out} == {LIN_REG, LASSO_REG, RIDGE_REG}
    assert all(r.n_train + r.n_test == n for r in out)


def test_stored_format_round_trips(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = training.build_training_set(spark, folder).filter(F.col("precip").isNotNull())
    kv = training.save_stored_set_format(spark, folder)
    back = parse_stored(kv.filter(~F.col("value").endswith("None)")).withColumnRenamed("key", "label"))
    norm = lambda df: sorted(tuple(r) for r in df.select("label", "airport", "sched_ts", "wx_type", "severity", "precip").collect())
    assert norm(back) == norm(rows)


def test_model_coefficients_and_scores(spark, folder):
    coef = models.model_coefficients(spark, folder).collect()
    assert len(coef) == 45 and {r.term for r in coef} >= {"Cold", "UNK", "precip", "intercept"}
    lin = {r.term: r.weight for r in coef if r.model == LIN_REG}
    scored = models.score_rows(spark, folder).first()
    assert scored.prediction is not None and math.isfinite(lin["intercept"])


@pytest.mark.parametrize("job,kind", [(models.fit_linear_gd, LIN_REG), (models.fit_lasso_gd, LASSO_REG), (models.fit_ridge_gd, RIDGE_REG)])
def test_fitted_models_against_row_level_recomputation(spark, folder, job, kind):
    got = job(spark, folder).first()
    rows = models.encoded_set(spark, folder).select("label", "features").collect()
    X = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    w = descend_numpy(X, y, kind, 0.1)
    assert got.model == kind and got.intercept == pytest.approx(w[-1], rel=1e-7, abs=1e-10)
    assert np.allclose(got.weights, w[:-1], rtol=1e-7, atol=1e-10)


def test_scores_and_metrics_against_numpy(spark, folder):
    w = np.linspace(-1, 1, 14)
    scored = models.score_rows(spark, folder, weights=list(w), intercept=0.5).collect()
    pts = stored.labelled_points(spark, folder).collect()
    assert sorted((r.run_dir, r.label, round(r.prediction, 9)) for r in scored) == sorted(
        (p.run_dir, p.label, round(float(np.dot(p.features, w) + 0.5), 9)) for p in pts)
    metrics = {r.run_dir: r for r in models.regression_metrics(spark, folder).collect()}
    default = models.score_rows(spark, folder).collect()
    for run_dir, m in metrics.items():
        p = np.array([r.prediction for r in default if r.run_dir == run_dir])
        y = np.array([r.label for r in default if r.run_dir == run_dir])
        assert m.mae == pytest.approx(np.mean(np.abs(p - y)), rel=1e-9)
        assert m.explained_variance == pytest.approx(np.mean((p - y.mean()) ** 2), rel=1e-9)
        assert m.r2 == pytest.approx(1 - np.mean((p - y) ** 2) / np.var(y), rel=1e-9)


def test_tail_lookup_reports_no_match(spark, folder, caplog):
    caplog.set_level("WARNING")
    found = flights.tail_number_lookup(spark, folder, tail="NOT-A-TAIL")
    assert found.count() == 0
    assert any("no departure lines" in r.getMessage() for r in caplog.records)
    exact = flights.tail_number_lookup(spark, folder, tail="N123AB ")  # trailing space: an exact match only
    assert all(r.source_file for r in exact.collect())
