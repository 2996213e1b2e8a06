"""Shifts in daily delays and leading airports, against plain versions on series made up for these tests."""

import itertools
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from stormlink.plans import airports

from sqlcheck import tables_in


def cost_of(values: np.ndarray, starts: tuple, penalty: float) -> float:
    ends = [*starts[1:], len(values)]
    spread = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(starts, ends, strict=True))
    return spread + len(starts) * penalty * np.log(len(values)) * values.var()


@pytest.mark.parametrize("seed", range(6))
def test_segments_are_the_cheapest_of_all(seed):
    draw = np.random.default_rng(seed)
    values = np.concatenate([draw.normal(m, 1, n) for m, n in ((0, 5), (4, 7), (draw.choice([4, 9]), 4))])
    least, penalty = 3, 0.3
    cuts = [(0, *c) for k in range(5) for c in itertools.combinations(range(least, len(values) - least + 1), k)]
    cuts = [c for c in cuts if np.diff([*c, len(values)]).min() >= least]
    found = tuple(airports.best_segments(values, least, penalty))
    assert cost_of(values, found, penalty) == pytest.approx(min(cost_of(values, c, penalty) for c in cuts))
    assert found == tuple(airports.best_segments(values + 1000, least, penalty))


def test_constant_and_short_series_stay_whole():
    assert airports.best_segments(np.full(200, 3.3), 30, 2.0) == [0]
    assert airports.best_segments(np.array([0.0] * 29 + [50.0] * 30), 30, 2.0) == [0]
    assert airports.best_segments(np.array([0.0] * 30 + [50.0] * 30), 30, 0.1) == [0, 30]


def best_leaders(daily: pd.DataFrame, least: int) -> dict:
    series = {o: dict(zip(g.day, g.delay, strict=True)) for o, g in daily.groupby("origin")}
    best = {}
    for follower, leader, lag in itertools.product(series, series, (1, 2, 3)):
        pairs = [(x, series[follower][d + timedelta(days=lag)]) for d, x in series[leader].items() if d + timedelta(days=lag) in series[follower]]
        if follower == leader or len(pairs) < least:
            continue
        a, b = np.array(pairs).T
        if np.ptp(a) and np.ptp(b) and (r := np.corrcoef(a, b)[0, 1]) > 0:
            key = (-round(r, 9), lag, leader, len(pairs))
            best[follower] = min(best.get(follower, key), key)
    return best


@pytest.mark.parametrize("block", [256, 3])
def test_leaders_equal_all_pairs(spark, data_dir, block):
    folder = tables_in(data_dir, "sf0.001")
    daily = airports.daily_delays(spark.read.parquet(f"{folder}/departures.parquet")).toPandas()
    got = {r.follower: (-round(r.correlation, 9), r.lag_days, r.leader, r.days) for r in airports.delay_followers(spark, folder, 10, block).collect()}
    assert got and got == best_leaders(daily, 10)


def test_shifts_cover_every_day_once(spark, data_dir):
    folder = tables_in(data_dir, "odd")
    daily = airports.daily_delays(spark.read.parquet(f"{folder}/departures.parquet")).toPandas()
    got = airports.airport_delay_shifts(spark, folder, 30, 0.2).toPandas()
    assert (got.groupby("origin").days.sum() == daily.groupby("origin").size()).all() and (got.segment > 1).any()
    for r in got.itertuples():
        own = daily[(daily.origin == r.origin) & (daily.day >= r.first_day) & (daily.day <= r.last_day)]
        assert len(own) == r.days and own.delay.mean() == pytest.approx(r.mean_delay)
        assert pd.isna(r.shift) == (r.segment == 1)
