"""Delay models in use: from raw exports to models, choosing one, and predicting departures."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlink import tables
from stormlink.functions.vocab import N_FEATURES
from stormlink.operators.quantiles import fit_quantiles
from stormlink.operators.regression import (
    LASSO_REG, LIN_REG, RIDGE_REG, collect_moments, descend, moment_columns, moments_from_row, prediction,
)
from stormlink.plans import flights, stored, training, weather
from stormlink.plans.matching import prepared_events, with_nearest_event
from stormlink.plans.models import (
    DEFAULT_ITERATIONS, DEFAULT_REG, FEATURES, SWEEP_PENALTIES, compare_on_holdout, cross_validate, encoded, encoded_set,
    error_sums, fit_on, sweep_grid,
)
from stormlink.session import new_output_path
from stormlink.sources.departures import parse_departures

log = logging.getLogger(__name__)


def last_named_set(spark: SparkSession, folder: str) -> str:
    """The saved set whose name is the greatest as text."""
    name = tables.stored_examples(spark, folder).agg(F.max("run_dir")).first()[0]
    if name is None:
        raise ValueError("there are no saved training sets")
    return name


def with_finite_label(rows: DataFrame) -> DataFrame:
    """Rows whose label is a number."""
    return rows.where(~F.isnan("label") & (F.abs("label") != float("inf")))


def train_from_raw_exports(
    spark: SparkSession, folder: str, split: float = 0.8, iterations: int = DEFAULT_ITERATIONS,
    reg_param: float = DEFAULT_REG, seed: int = stored.DEFAULT_SEED,
) -> DataFrame:
    """Clean both inputs, build and save a set from the cleaned files alone, and score models on it.

    Weather values of the set that the encoder doesn't know are logged before training. Rows
    whose label is null or not finite take no part.
    """
    prepared = new_output_path(spark, "prepared")
    flights.combine_departure_exports(spark, folder, f"{prepared}/{training.COMBINED_DEPARTURES}")
    weather.clean_weather_events(spark, folder, f"{prepared}/{training.CLEANED_WEATHER}")
    built = training.build_from_prepared(spark, prepared)
    log.info("training on %s", built.path)
    rows = with_finite_label(stored.built_set(spark, built.path))
    stored.log_unknown_values(rows, built.path)
    scores = compare_on_holdout(spark, encoded(rows), split, iterations, reg_param, seed=seed)
    return scores.select(
        "model", "reg_param", (F.col("n_train") + F.col("n_test")).alias("set_rows"), *scores.columns[2:]
    )


def predict_departure_delays(
    spark: SparkSession, folder: str, run_dir: str | None = None, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Predicted weather delay of every departure, by the linear model of one saved set; written as a table.

    Departures without weather nearby get the model's intercept.
    """
    target = run_dir or last_named_set(spark, folder)
    fit = fit_on(encoded_set(spark, folder, target), [(LIN_REG, 0.0)], iterations)[0]
    about = ("source_file", "line_no", "origin", "carrier", "flight_number", "tail_number", "dest", "sched_ts")
    lines = parse_departures(tables.departures(spark, folder), about).dropDuplicates(["source_file", "line_no"])
    events = prepared_events(tables.weather_events(spark, folder), event_cols=("wx_type", "severity", "precip"))
    near = with_nearest_event(lines, events, how="left").select(*about, *training.weather_or_none())
    path = new_output_path(spark, "predicted_delays")
    encoded(near).select(
        *about, F.lit(target).alias("run_dir"), prediction(FEATURES, fit.weights, fit.intercept).alias("predicted_delay")
    ).write.parquet(path)
    return spark.read.parquet(path)


# --- choosing a model -------------------------------------------------------------------------

def choose_delay_model(
    spark: SparkSession, folder: str, run_dir: str | None = None, k: int = 4, seed: int = stored.DEFAULT_SEED,
    penalties: Sequence[float] = SWEEP_PENALTIES, iterations: int = DEFAULT_ITERATIONS, out_dir: str | None = None,
) -> DataFrame:
    """Cross-validated error of each model type and penalty; the best is refitted on the whole set and saved.

    The row marked ``chosen`` carries the refitted model. :func:`load_model` reads the saved
    one back, for scoring without a new fit. Nothing is chosen or saved if every fit diverges.
    """
    target = run_dir or last_named_set(spark, folder)
    rows = encoded_set(spark, folder, target, keep_id=True)
    grid = sweep_grid(penalties)
    folds = cross_validate(spark, rows, grid, k, seed, iterations).groupBy("model", "reg_param").agg(
        F.sum("n_test").alias("n"), F.sum(F.col("mse") * F.col("n_test")).alias("squares"), F.bool_or("diverged").alias("diverged")
    )
    errors = {}
    for r in folds.collect():
        usable = not r.diverged and r.squares is not None and math.isfinite(r.squares)
        errors[r.model, r.reg_param] = math.sqrt(r.squares / r.n) if usable else None
    size = encoded_set(spark, folder, target).agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("label").alias("spread")).first()
    usable = [point for point in grid if errors[point] is not None]
    chosen = min(usable, key=errors.get) if usable else None
    best = fit_on(encoded_set(spark, folder, target), [chosen], iterations)[0] if chosen else None
    out = []
    for kind, reg in grid:
        model = (float(best.intercept), [float(w) for w in best.weights]) if (kind, reg) == chosen else (None, None)
        out.append((target, kind, reg, size.n, errors[kind, reg], size.spread, (kind, reg) == chosen, *model))
    table = spark.createDataFrame(
        out, "run_dir string, model string, reg_param double, n bigint, cv_rmse double, baseline_rmse double, "
        "chosen boolean, intercept double, weights array<double>",
    )
    if chosen:
        path = out_dir or new_output_path(spark, "delay_model")
        table.where("chosen").write.parquet(path)
        log.info("the chosen model is in %s", path)
    return table


def load_model(spark: SparkSession, path: str) -> tuple[list[float], float]:
    """Weights and intercept of a model that :func:`choose_delay_model` saved."""
    model = spark.read.parquet(path).first()
    return model["weights"], model["intercept"]


# --- one model per airport --------------------------------------------------------------------

AIRPORT_FIT = (
    "run_dir string, airport string, model string, reg_param double, n bigint, mean_label double, iterations int, "
    "intercept double, weights array<double>"
)


def delay_model_by_airport(
    spark: SparkSession, folder: str, run_dir: str | None = None, reg_param: float = DEFAULT_REG,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Linear, lasso and ridge fits of each airport's records in one saved set.

    One aggregation gives each airport's moment sums, a row of fixed size; the fits then run
    on those rows in parallel, however many airports there are.
    """
    target = run_dir or last_named_set(spark, folder)
    kinds, penalties = [LIN_REG, LASSO_REG, RIDGE_REG], [0.0, reg_param, reg_param]

    def fits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                mom = moments_from_row(row, N_FEATURES)
                for f in descend(mom.G, mom.c, kinds, penalties, iterations):
                    out.append((
                        target, row["airport"], f.kind, f.reg_param, int(mom.n), mom.xy[-1] / mom.n, f.iterations,
                        float(f.intercept), [float(w) for w in f.weights],
                    ))
            yield pd.DataFrame(out, columns=[part.split()[0] for part in AIRPORT_FIT.split(", ")])

    sums = encoded_set(spark, folder, target).groupBy("airport").agg(*moment_columns(FEATURES, "label", N_FEATURES))
    return sums.mapInPandas(fits, AIRPORT_FIT)


# --- testing over time, and beyond the mean ---------------------------------------------------

MONTH_SCORES = "run_dir string, month date, n_train bigint, n_test bigint, mae double, rmse double, baseline_mae double, baseline_rmse double"


def forecast_by_month(
    spark: SparkSession, folder: str, run_dir: str | None = None, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Errors on each month of the linear model learned from all earlier months, and of their mean label.

    One pass collects each month's moment sums; running totals of them give every month's
    training data, and a second pass scores all months at once. The first month has no row.
    """
    target = run_dir or last_named_set(spark, folder)
    rows = with_finite_label(encoded_set(spark, folder, target)).withColumn("month", F.trunc("sched_ts", "month"))
    by_month = collect_moments(rows, FEATURES, "label", N_FEATURES, by="month")
    months = sorted(by_month)
    earlier = dict(zip(months[1:], accumulate(by_month[m] for m in months), strict=False))
    if not earlier:
        return spark.createDataFrame([], MONTH_SCORES)
    kinds, penalties = [LIN_REG] * len(earlier), [0.0] * len(earlier)
    fits = descend(np.array([m.G for m in earlier.values()]), np.array([m.c for m in earlier.values()]), kinds, penalties, iterations)
    models = spark.createDataFrame(
        [(month, [[float(w) for w in fit.weights], [0.0] * N_FEATURES], [float(fit.intercept), float(past.xy[-1] / past.n)])
         for (month, past), fit in zip(earlier.items(), fits, strict=True)],
        "month date, weights array<array<double>>, intercepts array<double>",
    )
    sums = error_sums(rows, models, "month", 2)
    out = []
    for (month, past), fit in zip(earlier.items(), fits, strict=True):
        r = sums[month]
        errors = [(r[f"sa_{j}"] / r["n"], math.sqrt(r[f"se_{j}"] / r["n"])) for j in (0, 1)]
        out.append((target, month, int(past.n), r["n"], *((None, None) if fit.diverged else errors[0]), *errors[1]))
    return spark.createDataFrame(out, MONTH_SCORES)


def fit_delay_quantiles(
    spark: SparkSession, folder: str, run_dir: str | None = None, quantiles: Sequence[float] = (0.5, 0.9)
) -> DataFrame:
    """For each quantile, the linear function of the weather features that this share of delays stays under.

    ``loss`` is the mean cost of its predictions and ``baseline_loss`` that of the best constant.
    """
    target = run_dir or last_named_set(spark, folder)
    fits = fit_quantiles(with_finite_label(encoded_set(spark, folder, target)), quantiles, FEATURES)
    return spark.createDataFrame(
        [(target, f.quantile, f.n, f.intercept, [float(w) for w in f.weights], float(f.loss), float(f.baseline_loss)) for f in fits],
        "run_dir string, quantile double, n bigint, intercept double, weights array<double>, loss double, baseline_loss double",
    )
