"""What weather does to delays: departures during events, and which event features matter."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormlink import tables
from stormlink.functions.times import micros_between
from stormlink.functions.vocab import N_FEATURES, SEVERITIES, WEATHER_TYPES, encode_features
from stormlink.operators.regression import Moments, moments_from_row
from stormlink.plans.matching import MATCH, departures_for_matching, match_key_totals
from stormlink.plans.sql_parts import DATA_LINES, PARSED, WEATHER, with_ctes
from stormlink.sources.weather import parse_weather

KIND = ("wx_type", "severity")


def covered_time(events: DataFrame, days: DataFrame) -> DataFrame:
    """Disjoint spans ``[from, to)`` per airport, day and kind of event in which such an event is in progress.

    ``days`` bounds each airport's first and last day, so an event with a far-off end gives no
    more pieces than there are days of flights. Equal starts collapse to the longest piece
    before the shuffle, and each piece is cut where earlier ones already reach.
    """
    pieces = (
        events.where("end_ts > start_ts").join(days, "airport")
        .withColumn("first", F.greatest(F.to_date("start_ts"), "first_day"))
        .withColumn("last", F.least(F.to_date("end_ts"), "last_day"))
        .where("first <= last")
        .select("airport", *KIND, "start_ts", "end_ts", F.explode(F.sequence("first", "last")).alias("day"))
        .groupBy("airport", "day", *KIND, F.greatest("start_ts", F.col("day").cast("timestamp_ntz")).alias("from"))
        .agg(F.max("end_ts").alias("to"))
    )
    earlier = Window.partitionBy("airport", "day", *KIND).orderBy("from").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn("from", F.greatest("from", F.max("to").over(earlier))).where("from < to")


def delay_during_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, mean delay and delayed lines by the kind of event in progress at the schedule.

    A line counts once under each kind of event that covers it; lines that no event covers
    make one more row without a kind. Only airports with events take part. Lines are totalled
    per (airport, schedule) first, so the join sees each schedule once.
    """
    label = F.col("weather_delay")
    slots = (
        departures_for_matching(tables.departures(spark, folder)).where(label.isNotNull())
        .groupBy(F.col("origin").alias("airport"), "sched_ts")
        .agg(F.count(label).alias("n"), F.sum(label).alias("total"), F.count_if(label > 0).alias("late"))
        .withColumn("day", F.to_date("sched_ts"))
    )
    events = parse_weather(tables.weather_events(spark, folder)).select("airport", *KIND, "start_ts", "end_ts")
    days = slots.groupBy("airport").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    spans = covered_time(events, days).withColumn("covered", F.lit(True))
    slots = slots.join(events.select("airport").distinct(), "airport", "left_semi")
    inside = (F.col("s.sched_ts") >= F.col("w.from")) & (F.col("s.sched_ts") < F.col("w.to"))
    same = (F.col("s.airport") == F.col("w.airport")) & (F.col("s.day") == F.col("w.day"))
    return (
        slots.alias("s").join(spans.alias("w"), same & inside, "left")
        .groupBy("covered", *KIND)
        .agg(F.sum("n").alias("lines"), (F.sum("total") / F.sum("n")).alias("mean_delay"), F.sum("late").alias("delayed"))
        .drop("covered")
    )


# --- feature importance -----------------------------------------------------------------------

# Feature slots of each group; the event's duration follows the encoded features.
FEATURE_GROUPS = {
    "nothing": range(0),
    "wx_type": range(len(WEATHER_TYPES)),
    "severity": range(len(WEATHER_TYPES), len(WEATHER_TYPES) + len(SEVERITIES)),
    "precip": range(N_FEATURES - 1, N_FEATURES),
    "duration": range(N_FEATURES, N_FEATURES + 1),
}


def explained_share(mom: Moments, slots: Sequence[int]) -> float:
    """Share of the label's variance that the best linear function of the features in ``slots`` explains.

    Features are scaled to unit deviation, so units don't matter; constant ones are left out.
    """
    n, s = mom.n, list(slots)
    mean = mom.xx[s, -1] / n
    squares = mom.xx[s, s] / n
    var = squares - mean**2
    use = var > 1e-12 * squares
    s, mean, dev = np.array(s)[use], mean[use], np.sqrt(var[use])
    label_mean = mom.xy[-1] / n
    label_dev = np.sqrt(mom.yy / n - label_mean**2)
    corr = (mom.xx[np.ix_(s, s)] / n - np.outer(mean, mean)) / np.outer(dev, dev)
    with_label = (mom.xy[s] / n - mean * label_mean) / (dev * label_dev)
    return float(with_label @ np.linalg.lstsq(corr, with_label, rcond=1e-10)[0]) if len(s) else 0.0


def finite(column: str) -> Column:
    """The column's value, or null where it isn't a number."""
    value = F.col(column)
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def label_totals() -> list[Column]:
    """Number, sum, sum of squares and range of the weather delays that are numbers."""
    label = finite("weather_delay")
    return [
        F.count(label).alias("n"), F.sum(label).alias("y"), F.sum(label * label).alias("yy"),
        F.min(label).alias("least"), F.max(label).alias("most"),
    ]


def storm_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the best linear fit of weather delay without each group of event features.

    Lines are totalled per (airport, schedule) before matching; the fits need only the sums of
    products of features and label, one row for the whole table.
    """
    matched = match_key_totals(
        tables.departures(spark, folder), tables.weather_events(spark, folder), label_totals(), event_cols=(*KIND, "precip")
    ).where("n > 0")
    minutes = micros_between(F.col(f"{MATCH}.start_ts"), F.col(f"{MATCH}.end_ts")) / 60_000_000
    encoded = encode_features(*(f"{MATCH}.{c}" for c in (*KIND, "precip")))
    rows = matched.select("n", "y", "yy", "least", "most", F.concat(encoded, F.array(minutes)).alias("x"))
    d = N_FEATURES + 1
    sums = rows.agg(*weighted_moments("x", "n", "y", "yy", d), F.min("least").alias("least"), F.max("most").alias("most")).first()
    schema = "dropped string, n bigint, mse double, r2 double"
    if not sums["n"]:
        return spark.createDataFrame([(name, 0, None, None) for name in FEATURE_GROUPS], schema)
    mom = moments_from_row(sums, d)
    constant = sums["least"] == sums["most"]
    var = 0.0 if constant else mom.yy / mom.n - (mom.xy[-1] / mom.n) ** 2
    out = []
    for name, group in FEATURE_GROUPS.items():
        share = 0.0 if constant else min(max(explained_share(mom, [i for i in range(d) if i not in group]), 0.0), 1.0)
        out.append((name, int(mom.n), float(var * (1 - share)), None if constant else share))
    return spark.createDataFrame(out, schema)


# --- the width of the match -------------------------------------------------------------------

MATCH_WINDOWS = (15, 30, 60, 120, 240)


def choose_match_window(spark: SparkSession, folder: str, windows: Sequence[int] = MATCH_WINDOWS) -> DataFrame:
    """How well the nearest event explains weather delay when it must start within so many minutes.

    The nearest event stays the same in every window that reaches it, so one match with the
    widest window serves all. Its moment sums by the narrowest window that holds the event add
    up to those of each window; lines without an event there have all-zero features.
    """
    windows = sorted(windows)
    keys = match_key_totals(
        tables.departures(spark, folder), tables.weather_events(spark, folder), label_totals(), how="left",
        event_cols=(*KIND, "precip"), tolerance=timedelta(minutes=windows[-1]),
    ).where("n > 0")
    away = F.abs(micros_between(F.col("sched_ts"), F.col(f"{MATCH}.start_ts")))
    narrowest = F.coalesce(*(F.when(away < w * 60_000_000, F.lit(w)) for w in windows))
    x = encode_features(f"{MATCH}.wx_type", f"{MATCH}.severity", finite(f"{MATCH}.precip"))
    sums = keys.select(narrowest.alias("window"), x.alias("x"), "n", "y", "yy", "least", "most").groupBy("window").agg(
        *weighted_moments("x", "n", "y", "yy", N_FEATURES), F.min("least").alias("least"), F.max("most").alias("most")
    ).collect()
    none = Moments(0.0, np.zeros((N_FEATURES + 1,) * 2), np.zeros(N_FEATURES + 1), 0.0)
    parts = {r["window"]: moments_from_row(r, N_FEATURES) for r in sums}
    every = sum(parts.values(), none)
    constant = not sums or min(r["least"] for r in sums) == max(r["most"] for r in sums)
    variance = 0.0 if constant else every.yy / every.n - (every.xy[-1] / every.n) ** 2
    out, near = [], none
    for w in windows:
        near = near + parts.get(w, none)
        xx, xy = near.xx.copy(), near.xy.copy()
        xx[-1, -1], xy[-1] = every.n, every.xy[-1]
        share = 0.0 if constant else min(max(explained_share(Moments(every.n, xx, xy, every.yy), range(N_FEATURES)), 0.0), 1.0)
        mean = float(near.xy[-1] / near.n) if near.n else None
        out.append((w, int(every.n), int(near.n), mean, float(variance * (1 - share)) if every.n else None, None if constant else share))
    return spark.createDataFrame(out, "window_minutes int, lines bigint, matched bigint, mean_matched_delay double, mse double, r2 double")


def weighted_moments(features: str, n: str, y: str, yy: str, d: int) -> list:
    """Moment sums (see ``operators.regression``) of rows that stand for ``n`` rows with equal features.

    ``y`` and ``yy`` hold the sums of those rows' labels and squared labels.
    """
    x = [F.col(features)[i] for i in range(d)] + [F.lit(1.0)]
    out = [F.sum(x[i] * x[j] * F.col(n)).alias(f"xx_{i}_{j}") for i in range(d + 1) for j in range(i, d + 1) if i < d]
    out += [F.sum(x[i] * F.col(y)).alias(f"xy_{i}") for i in range(d + 1)]
    return [*out, F.sum(yy).alias("yy"), F.sum(n).cast("double").alias("n")]


DELAY_DURING_WEATHER_SQL = with_ctes(DATA_LINES, PARSED, WEATHER).rstrip() + """,
ev AS (SELECT * FROM wx WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL),
lines AS (SELECT row_number() OVER () AS rid, origin, sched_ts, weather_delay FROM parsed
  WHERE weather_delay IS NOT NULL AND origin IN (SELECT airport FROM ev WHERE airport IS NOT NULL)),
hits AS (SELECT DISTINCT rid, weather_delay, wx_type, severity FROM lines
  JOIN ev ON airport = origin AND start_ts <= sched_ts AND sched_ts < end_ts)
SELECT wx_type, severity, count(*) AS lines, avg(weather_delay) AS mean_delay,
  count(*) FILTER (WHERE weather_delay > 0) AS delayed
FROM (SELECT * FROM hits UNION ALL
  SELECT rid, weather_delay, NULL, NULL FROM lines WHERE rid NOT IN (SELECT rid FROM hits))
GROUP BY ALL"""
