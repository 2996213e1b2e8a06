"""Jobs that choose, fit and use delay models, against plain versions of the same computation."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormlink import tables
from stormlink.functions.vocab import N_FEATURES
from stormlink.operators import quantiles
from stormlink.operators.quantiles import fit_quantiles
from stormlink.operators.regression import LIN_REG, descend, prediction
from stormlink.plans import forecasts, models, training, weather_effects
from stormlink.plans.sql_parts import DATA_LINES, FEATURES, PARSED, STORED, TRAINING_ROWS, WEATHER, nearest_ctes, with_ctes

from sqlcheck import duck_rows, tables_in


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_feature_importance_equals_least_squares_on_all_rows(spark, data_dir, table_set):
    folder = tables_in(data_dir, table_set)
    rows = duck_rows(folder, TRAINING_ROWS + f""" SELECT weather_delay, {FEATURES},
      (epoch_us(end_ts) - epoch_us(start_ts)) / 60000000.0 FROM best WHERE isfinite(weather_delay)""")
    y = np.array([r[0] for r in rows])
    x = np.array([[*map(float, r[1]), r[2], 1.0] for r in rows])
    got = {r.dropped: r for r in weather_effects.storm_feature_importance(spark, folder).collect()}
    assert set(got) == set(weather_effects.FEATURE_GROUPS)
    for name, group in weather_effects.FEATURE_GROUPS.items():
        kept = np.delete(x, list(group), axis=1)
        mse = np.mean((y - kept @ np.linalg.lstsq(kept, y, rcond=None)[0]) ** 2)
        assert got[name].n == len(rows)
        assert got[name].mse == pytest.approx(mse, rel=1e-7)
        assert got[name].r2 == pytest.approx(1 - mse / y.var(), abs=1e-7)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_from_raw_exports_trains_on_every_built_row(spark, data_dir, table_set):
    folder = tables_in(data_dir, table_set)
    expected = duck_rows(folder, TRAINING_ROWS + " SELECT count(*) FILTER (WHERE isfinite(weather_delay)) FROM best")[0][0]
    rows = forecasts.train_from_raw_exports(spark, folder).collect()
    assert len(rows) == 3
    for r in rows:
        assert r.set_rows == r.n_train + r.n_test == expected
        assert len(r.weights) == N_FEATURES and r.rmse == pytest.approx(math.sqrt(r.mse))


def test_predictions_follow_the_weather_alone(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    fit = models.fit_on(models.encoded_set(spark, folder, forecasts.last_named_set(spark, folder)), [(LIN_REG, 0.0)])[0]
    near = models.encoded(training.build_training_set_keep_unmatched(spark, folder))
    by_weather = near.select("airport", "sched_ts", prediction("features", fit.weights, fit.intercept).alias("p"))
    expected = {(r.airport, r.sched_ts): r.p for r in by_weather.collect()}
    got = forecasts.predict_departure_delays(spark, folder).collect()
    assert len({(r.source_file, r.line_no) for r in got}) == len(got)
    assert {(r.origin, r.sched_ts) for r in got} == set(expected)
    assert all(r.predicted_delay == pytest.approx(expected[r.origin, r.sched_ts]) for r in got)


def test_chosen_model_has_the_least_error_and_can_be_loaded(spark, data_dir, tmp_path):
    folder, path = f"{data_dir}/sf0.001", str(tmp_path / "model")
    rows = forecasts.choose_delay_model(spark, folder, out_dir=path).collect()
    chosen, = [r for r in rows if r.chosen]
    assert len(rows) == 15 and chosen.cv_rmse == min(r.cv_rmse for r in rows if r.cv_rmse is not None)
    assert all(r.weights is None for r in rows if not r.chosen)
    assert forecasts.load_model(spark, path) == (chosen.weights, chosen.intercept)
    fit = models.fit_on(models.encoded_set(spark, folder, chosen.run_dir), [(chosen.model, chosen.reg_param)])[0]
    assert chosen.weights == pytest.approx(list(fit.weights))


def test_airport_models_equal_fits_on_that_airport_alone(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = forecasts.delay_model_by_airport(spark, folder).collect()
    records = models.encoded_set(spark, folder, forecasts.last_named_set(spark, folder))
    sizes = Counter(r.airport for r in records.select("airport").collect())
    assert Counter({r.airport: r.n for r in rows}) == sizes and len(rows) == 3 * len(sizes)
    for airport, _ in sizes.most_common(2):
        own = records.where(F.col("airport") == airport)
        for r in (r for r in rows if r.airport == airport):
            fit = models.fit_on(own, [(r.model, r.reg_param)])[0]
            assert r.weights == pytest.approx(list(fit.weights)) and r.intercept == pytest.approx(fit.intercept)
            assert r.iterations == fit.iterations


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_each_month_is_forecast_from_earlier_ones(spark, data_dir, table_set):
    folder = tables_in(data_dir, table_set)
    name = forecasts.last_named_set(spark, folder)
    rows = duck_rows(folder, with_ctes(STORED) + f"""SELECT CAST(date_trunc('month', sched_ts) AS DATE), label, {FEATURES}
      FROM stored WHERE parsed AND isfinite(label) AND run_dir = '{name}'""")
    got = forecasts.forecast_by_month(spark, folder).orderBy("month").collect()
    months = sorted({r[0] for r in rows})
    assert [r.month for r in got] == months[1:]
    for r in (got[0], got[len(got) // 2], got[-1]):
        past, now = [x for x in rows if x[0] < r.month], [x for x in rows if x[0] == r.month]
        x, y = (np.array([[*map(float, f), 1.0] for _, _, f in part]) for part in (past, now))
        label, truth = (np.array([v for _, v, _ in part]) for part in (past, now))
        fit = descend(x.T @ x / len(x), x.T @ label / len(x), [LIN_REG], [0.0])[0]
        off = y @ np.append(fit.weights, fit.intercept) - truth
        assert (r.n_train, r.n_test) == (len(past), len(now))
        assert r.mae == pytest.approx(np.abs(off).mean(), rel=1e-6) and r.rmse == pytest.approx(np.sqrt((off**2).mean()), rel=1e-6)
        assert r.baseline_mae == pytest.approx(np.abs(label.mean() - truth).mean(), rel=1e-9)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_match_windows_equal_least_squares_on_all_lines(spark, data_dir, table_set):
    folder = tables_in(data_dir, table_set)
    for r in weather_effects.choose_match_window(spark, folder).collect():
        match = nearest_ctes(how="left").replace("INTERVAL 1 HOUR", f"INTERVAL {r.window_minutes} MINUTE")
        rows = duck_rows(folder, with_ctes(DATA_LINES, PARSED, WEATHER, match) + f"""SELECT weather_delay, wx_id IS NOT NULL,
          {FEATURES.replace("coalesce(precip, 0.0)", "CASE WHEN isfinite(precip) THEN precip ELSE 0.0 END")} FROM best WHERE isfinite(weather_delay)""")
        y, hit = np.array([v[0] for v in rows]), np.array([v[1] for v in rows])
        x = np.array([[*map(float, v[2]), 1.0] for v in rows])
        mse = np.mean((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2)
        assert (r.lines, r.matched) == (len(y), hit.sum())
        assert r.mean_matched_delay == pytest.approx(y[hit].mean()) and r.mse == pytest.approx(mse, rel=1e-7)
        assert r.r2 == pytest.approx(1 - mse / y.var(), abs=1e-7)


def least_cost(x, y, q):
    """The least mean cost among all planes through as many rows as there are coefficients; one of them is the best."""
    costs = []
    for rows in map(list, combinations(range(len(y)), x.shape[1])):
        if np.linalg.matrix_rank(x[rows]) == x.shape[1]:
            rest = y - x @ np.linalg.solve(x[rows], y[rows])
            costs.append(np.mean(np.where(rest >= 0, q * rest, (q - 1) * rest)))
    return min(costs)


def test_quantile_fits_cost_no_more_than_the_best_plane(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(0, 2, 24), rng.integers(0, 9, 24) / 4.0]).astype(float)
    y = np.round(np.maximum(0, 5 * x[:, 0] * x[:, 1] + rng.normal(0, 8, 24)))
    rows = spark.createDataFrame([(v.tolist(), float(label)) for v, label in zip(x, y)], "features array<double>, label double")
    for fit in fit_quantiles(rows, [0.25, 0.5, 0.9]):
        q, rest = fit.quantile, y - x @ fit.weights - fit.intercept
        assert fit.loss == pytest.approx(np.mean(np.where(rest >= 0, q * rest, (q - 1) * rest)))
        assert fit.loss <= least_cost(np.column_stack([x, np.ones(24)]), y, q) * (1 + 1e-4)
        assert fit.baseline_loss == pytest.approx(least_cost(np.ones((24, 1)), y, q))
    assert fit_quantiles(rows.limit(0), [0.5]) == []


def test_delay_quantiles_of_a_saved_set(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = forecasts.fit_delay_quantiles(spark, folder).collect()
    points = models.encoded_set(spark, folder, rows[0].run_dir).select("features", "label").collect()
    x, y = np.array([p.features for p in points]), np.array([p.label for p in points])
    for r in rows:
        rest = y - x @ np.array(r.weights) - r.intercept
        assert r.n == len(y)
        assert r.loss == pytest.approx(np.mean(np.where(rest >= 0, r.quantile * rest, (r.quantile - 1) * rest)))
        assert r.loss <= r.baseline_loss * (1 + 1e-4)


def test_passes_over_few_rows_are_not_spread_over_many_tasks(spark, monkeypatch):
    tasks, evaluate = [], quantiles._evaluate
    monkeypatch.setattr(quantiles, "_evaluate", lambda rows, *rest: tasks.append(rows.rdd.getNumPartitions()) or evaluate(rows, *rest))
    rows = spark.range(40).select(F.array(F.col("id") % 3.0).alias("features"), (F.col("id") % 7).cast("double").alias("label"))
    assert fit_quantiles(rows, [0.5])[0].n == 40
    assert set(tasks) == {1}


def test_arrival_weather_parses_the_exports_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = training.two_ended_rows(tables.departures(spark, folder), tables.weather_events(spark, folder))
    assert not [f for f in rows.inputFiles() if folder in f]
