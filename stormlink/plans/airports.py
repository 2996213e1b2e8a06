"""How an airport's usual delay moves over time."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlink import tables
from stormlink.operators.sphere import finite
from stormlink.plans.aircraft import latest_figures


def daily_delays(raw_departures: DataFrame) -> DataFrame:
    """Mean departure delay of each origin and day with flights: ``(origin, day, delay)``; each flight counts once."""
    flights = latest_figures(raw_departures, "dep_delay").where(finite("dep_delay"))
    return flights.groupBy("origin", F.to_date("sched_ts").alias("day")).agg(F.avg("dep_delay").alias("delay"))


def best_segments(values: np.ndarray, least: int, penalty: float) -> list[int]:
    """Where each segment of the cheapest cut of ``values`` begins.

    A cut costs the squared differences from its segments' means, and ``penalty`` times ln(n) times the
    variance of all values for each segment. The cheapest cut of the first j values ends with some
    segment i to j, before which lies the cheapest cut of the first i values. Of cuts that cost
    the same but for rounding, the one with the fewest segments is taken.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    values = values - values.mean()
    sums, squares = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(values**2))
    each, slack = penalty * np.log(n) * squares[-1] / n, 1e-10 * squares[-1] + 1e-18 * n
    cost, segments, before = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0
    for j in range(least, n + 1):
        i = np.arange(j - least + 1)
        total = cost[i] + squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i) + each
        close = np.flatnonzero(total <= total.min() + slack)
        before[j] = close[segments[close].argmin()]
        cost[j], segments[j] = total[before[j]], segments[before[j]] + 1
    starts, j = [], n
    while j:
        j = int(before[j])
        starts.append(j)
    return starts[::-1]


def _segment_rows(least: int, penalty: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def rows(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        values, days = series["delay"].to_numpy(), series["day"].to_numpy()
        starts = best_segments(values, least, penalty)
        ends = [*starts[1:], len(values)]
        means = np.array([values[a:b].mean() for a, b in zip(starts, ends, strict=True)])
        return pd.DataFrame({
            "origin": series["origin"].iloc[0], "segment": np.arange(1, len(starts) + 1), "first_day": days[starts], "last_day": days[np.array(ends) - 1],
            "days": np.diff([*starts, len(values)]), "mean_delay": means, "shift": [None, *np.diff(means)],
        })

    return rows


def airport_delay_shifts(spark: SparkSession, folder: str, least_days: int = 30, penalty: float = 2.0) -> DataFrame:
    """The stretches of days between which an airport's usual departure delay changed, and by how much.

    Flights are averaged by day first, so a task holds one number for each day of an airport's
    history, whatever its traffic.
    """
    schema = "origin string, segment int, first_day date, last_day date, days bigint, mean_delay double, shift double"
    return daily_delays(tables.departures(spark, folder)).groupBy("origin").applyInPandas(_segment_rows(least_days, penalty), schema)


#: Days between a leader's delays and those that they announce.
LAGS = (1, 2, 3)


def leading_series(leaders: np.ndarray, followers: np.ndarray, least_days: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of common days and correlation of every leader with every follower, for each lag in ``LAGS``.

    Both are (airports, days) with NaN on days without flights. Pairs with too few common days, or
    with a side that is constant on them, have correlation NaN.
    """
    days, correlations = [], []
    centred = [x - np.nanmean(x, axis=1, keepdims=True) for x in (leaders, followers)]
    for lag in LAGS:
        a, b = centred[0][:, :-lag], centred[1][:, lag:]
        has_a, has_b = (~np.isnan(a)).astype(float), (~np.isnan(b)).astype(float)
        a, b = np.nan_to_num(a), np.nan_to_num(b)
        n = has_a @ has_b.T
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_a, mean_b = a @ has_b.T / n, has_a @ b.T / n
            square_a, square_b = a**2 @ has_b.T / n, has_a @ (b**2).T / n
            var_a, var_b = square_a - mean_a**2, square_b - mean_b**2
            found = (a @ b.T / n - mean_a * mean_b) / np.sqrt(var_a * var_b)
        usable = (n >= least_days) & (var_a > 1e-12 * square_a) & (var_b > 1e-12 * square_b)
        days.append(n)
        correlations.append(np.where(usable, found, np.nan))
    return np.array(days), np.array(correlations)


def delay_followers(spark: SparkSession, folder: str, least_days: int = 30, block: int = 256) -> DataFrame:
    """For each airport, the other one whose daily delays best announce its own one to three days later.

    All pairs of airports count. Airports fall into blocks, and a task compares two blocks of daily
    series by matrix products; only the best leader of each follower leaves it.
    """
    daily = daily_delays(tables.departures(spark, folder))
    first, last, airports = daily.agg(F.min("day"), F.max("day"), F.count_distinct("origin")).first()
    schema = "follower string, leader string, lag_days int, days bigint, correlation double"
    if not airports or (last - first).days < max(LAGS):
        return spark.createDataFrame([], schema)
    length, blocks = (last - first).days + 1, -(-airports // block)
    at = F.datediff("day", F.lit(first)).alias("at")
    series = daily.groupBy("origin").agg(F.collect_list(F.struct(at, "delay")).alias("series")).withColumn("own", F.pmod(F.xxhash64("origin"), F.lit(blocks)))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))
    sides = series.select("origin", "series", F.lit(True).alias("leads"), F.col("own").alias("i"), every.alias("j")).union(
        series.select("origin", "series", F.lit(False), every.alias("i"), F.col("own").alias("j")))

    def best(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("origin")
        dense = np.full((len(pair), length), np.nan)
        for k, values in enumerate(pair["series"]):
            dense[k, [v["at"] for v in values]] = [v["delay"] for v in values]
        leads, names = pair["leads"].to_numpy(), pair["origin"].to_numpy()
        leaders, followers = names[leads], names[~leads]
        out = []
        if len(leaders) and len(followers):
            days, found = leading_series(dense[leads], dense[~leads], least_days)
            found[:, leaders[:, None] == followers] = np.nan
            for f in np.flatnonzero((np.nan_to_num(found) > 0).any(axis=(0, 1))):
                lag, leader = np.unravel_index(np.nanargmax(found[:, :, f]), found.shape[:2])
                out.append((followers[f], leaders[leader], LAGS[lag], int(days[lag, leader, f]), found[lag, leader, f]))
        return pd.DataFrame(out, columns=["follower", "leader", "lag_days", "days", "correlation"])

    found = sides.groupBy("i", "j").applyInPandas(best, schema)
    rank = F.struct("correlation", (-F.col("lag_days")).alias("sooner"))
    top = found.groupBy("follower").agg(F.max(rank).alias("top"))
    return (
        found.join(top, "follower").where((F.col("correlation") == F.col("top.correlation")) & (F.col("lag_days") == -F.col("top.sooner")))
        .groupBy("follower").agg(F.min(F.struct("leader", "lag_days", "days", "correlation")).alias("best")).select("follower", "best.*")
    )
