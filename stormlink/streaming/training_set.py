"""A training set that follows the flights table: each flight once, at its latest figures.

Each run merges newly exported lines into the flights table (see :mod:`.incremental`), then
matches weather for the months of it that have changed and writes only those anew. The set's
commit names the flights version it was made from. A run that stops between the two commits is
caught up by the next one, which compares the month folders of both versions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlink import tables
from stormlink.functions.times import month_text
from stormlink.plans.matching import MATCH, prepared_events, with_nearest_event
from stormlink.plans.sql_parts import TRAINING_ROWS
from stormlink.session import new_output_path
from stormlink.sources import versioned
from stormlink.sources.departures import FLIGHT_KEY
from stormlink.streaming.incremental import MONTH, ingest_all, parts_by_month, run_marks

WEATHER = ("wx_type", "severity", "precip")
ROWS_SCHEMA = (
    "origin string, carrier string, flight_number bigint, sched_ts timestamp_ntz, label double, "
    "wx_type string, severity string, precip double"
)


def flight_rows(flights: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Flights with weather within an hour, the weather as stored; a null label stays."""
    near = with_nearest_event(flights.select(*FLIGHT_KEY, "weather_delay"), prepared_events(raw_events, event_cols=WEATHER))
    return near.select(*FLIGHT_KEY, F.col("weather_delay").alias("label"), *(F.col(f"{MATCH}.{c}").alias(c) for c in WEATHER))


def refresh_rows(spark: SparkSession, raw_events: DataFrame, flights_root: str, rows_root: str) -> None:
    """Match the months of the flights table that changed since the training set's last commit."""
    history = {c.version: c for c in versioned.commits(spark, flights_root)}
    if not history:
        return
    now, last = history[max(history)], versioned.last_commit(spark, rows_root)
    if last is not None and int(last.mark) == now.version:
        return
    seen = parts_by_month(history[int(last.mark)]) if last else {}
    changed = {month: part for month, part in parts_by_month(now).items() if seen.get(month) != part}
    kept = {month: part for month, part in parts_by_month(last).items() if month not in changed}
    path = versioned.attempt_path(rows_root, f"v={now.version}")
    if changed:
        rows = flight_rows(spark.read.parquet(*changed.values()), raw_events).withColumn(MONTH, month_text("sched_ts"))
        rows.hint("rebalance", MONTH).write.partitionBy(MONTH).mode("errorifexists").parquet(path)
        # A month without any match has no folder; the list of those written has an entry per calendar month.
        written = spark.read.schema(f"{ROWS_SCHEMA}, {MONTH} string").parquet(path).select(MONTH).distinct().collect()
        kept |= {month: f"{path}/{MONTH}={month}" for month, in written}
    versioned.commit(spark, rows_root, now.version, str(now.version), path, [kept[m] for m in sorted(kept)])


def read_rows(spark: SparkSession, rows_root: str) -> DataFrame:
    """The training set of the last commit (empty before the first one)."""
    last = versioned.last_commit(spark, rows_root)
    return versioned.read_commit(spark, last) if last and last.parts else spark.createDataFrame([], ROWS_SCHEMA)


def keep_training_set(
    spark: SparkSession, raw_departures: DataFrame, raw_events: DataFrame, root: str, marks: Sequence[datetime]
) -> DataFrame:
    """One run up to each mark, from where the last run stopped; returns the saved set."""
    for mark in marks:
        ingest_all(spark, raw_departures, f"{root}/flights", [mark])
        refresh_rows(spark, raw_events, f"{root}/flights", f"{root}/rows")
    return read_rows(spark, f"{root}/rows")


def current_training_set(spark: SparkSession, folder: str, root: str | None = None, runs: int = 3) -> DataFrame:
    """Take in all departure lines in ``runs`` export-time slices and return the training set after the last."""
    raw = tables.departures(spark, folder)
    return keep_training_set(spark, raw, tables.weather_events(spark, folder), root or new_output_path(spark, "current_training_set"), run_marks(raw, runs))


CURRENT_TRAINING_ROWS_SQL = TRAINING_ROWS + """
SELECT origin, carrier, flight_number, sched_ts, weather_delay AS label, wx_type, severity, precip
FROM best WHERE flight_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY origin, carrier, flight_number, sched_ts
                           ORDER BY exported_at DESC, source_file DESC, line_no DESC) = 1"""
