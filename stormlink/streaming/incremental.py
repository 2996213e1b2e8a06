"""Incremental merge of newly exported departure lines into the current flights table.

The table is kept by month of the scheduled time. Each run takes the lines exported after the
last committed mark (and up to the run's own mark), and for the months those lines touch it
merges them with that month's current rows by flight key (latest export wins, ties by the
greatest source_file and line_no) and writes the months anew. The new version is the list of
month folders, old ones for untouched months, and is committed together with the new mark
only after the write. A run that stops before its commit leaves no visible change, so
restarting from the last mark neither loses nor repeats lines; repeating lines would not
change the result anyway, since keeping the latest row per key is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlink import tables
from stormlink.functions.times import epoch_seconds, month_text
from stormlink.operators.latest import latest_per_key
from stormlink.session import new_output_path
from stormlink.sources import versioned
from stormlink.sources.departures import FLIGHT_KEY, parse_departures

LATEST_ORDER = ("exported_at", "source_file", "line_no")
MARK_FORMAT = "%Y-%m-%d %H:%M:%S.%f"
EPOCH = datetime(1970, 1, 1)
FLIGHTS_SCHEMA = (
    "source_file string, line_no int, exported_at timestamp_ntz, origin string, carrier string, "
    "flight_number bigint, tail_number string, dest string, sched_ts timestamp_ntz, dep_delay double, "
    "carrier_delay double, weather_delay double, nas_delay double, security_delay double, late_aircraft_delay double"
)


def _mark_text(mark: datetime) -> str:
    return mark.strftime(MARK_FORMAT)


def _ts(text: str):
    """A zone-less timestamp literal (a Python datetime literal would pick up the local zone)."""
    return F.lit(text).cast("timestamp_ntz")


def flight_lines(raw_departures: DataFrame) -> DataFrame:
    """Typed lines that identify a flight (non-null flight number)."""
    return parse_departures(raw_departures).filter(F.col("flight_number").isNotNull())


MONTH = "__month"


def _month() -> "F.Column":
    return month_text("sched_ts")


def parts_by_month(c: versioned.Commit | None) -> dict:
    if c is None or not c.parts:
        return {}
    return {p.rsplit(f"{MONTH}=", 1)[1]: p for p in c.parts}


def _merge(
    spark: SparkSession, root: str, updates: DataFrame, mark: str | None, commit: bool, key: Sequence[str] = FLIGHT_KEY
) -> versioned.Commit:
    """Merge ``updates`` into the months they touch, by ``key``, and write a new version.

    The run's lines are read twice (their months, then the merge), so they are kept for the
    duration of the run instead of being parsed again.
    """
    updates = updates.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        last = versioned.last_commit(spark, root)
        old = parts_by_month(last)
        # The touched months are a short list (one entry per calendar month), needed to pick folders.
        touched = sorted(r[0] for r in updates.select(_month()).distinct().collect() if r[0] is not None)
        current = [old[m] for m in touched if m in old]
        merged = updates if not current else spark.read.parquet(*current).select(*updates.columns).unionByName(updates)
        version = 1 if last is None else last.version + 1
        path = versioned.attempt_path(root, f"v={version}")
        latest_per_key(merged, key, LATEST_ORDER).withColumn(MONTH, _month()).hint("rebalance", MONTH).write.partitionBy(MONTH).mode(
            "errorifexists"
        ).parquet(path)
    finally:
        updates.unpersist()
    parts = {**old, **{m: f"{path}/{MONTH}={m}" for m in touched}}
    keep_mark = mark if mark is not None else (last.mark if last else None)
    done = versioned.Commit(version, keep_mark, path, [parts[m] for m in sorted(parts)])
    if commit:
        versioned.commit(spark, root, done.version, done.mark, done.path, done.parts)
    return done


def read_flights(spark: SparkSession, c: versioned.Commit | None) -> DataFrame:
    """The flights table of a commit (empty before the first one)."""
    if c is None or not c.parts:
        return spark.createDataFrame([], FLIGHTS_SCHEMA)
    return versioned.read_commit(spark, c)


def merge_into_table(
    spark: SparkSession, updates: DataFrame, root: str, mark: str | None = None, key: Sequence[str] = FLIGHT_KEY
) -> DataFrame:
    """Upsert ``updates`` by ``key`` into the month-partitioned table at ``root``; returns the new version."""
    return read_flights(spark, _merge(spark, root, updates, mark, commit=True, key=key))


def ingest_run(
    spark: SparkSession, raw_departures: DataFrame, root: str, until: datetime, commit: bool = True
) -> int:
    """One run: merge lines exported in (last mark, until]. Returns the version written.

    With ``commit=False`` the run writes its data but stops before committing, as a run that
    is interrupted would; the next run ignores that data and does the work again.
    """
    last = versioned.last_commit(spark, root)
    # Filtered before parsing, so the condition reaches the scan.
    fresh = raw_departures.filter(F.col("exported_at") <= _ts(_mark_text(until)))
    if last is not None and last.mark is not None:
        fresh = fresh.filter(F.col("exported_at") > _ts(last.mark))
    return _merge(spark, root, flight_lines(fresh), _mark_text(until), commit).version


def run_marks(raw_departures: DataFrame, runs: int) -> list[datetime]:
    """Run boundaries: ``runs`` export-time quantiles, the last one the latest export."""
    secs = raw_departures.select(epoch_seconds("exported_at").alias("s"))
    probs = [i / runs for i in range(1, runs)]
    cuts = secs.approxQuantile("s", probs, 0.001) if probs else []
    latest = raw_departures.agg(F.max("exported_at")).first()[0]
    marks = sorted({EPOCH + timedelta(seconds=int(c)) for c in cuts if c is not None})
    return [m for m in marks if m < latest] + [latest]


def ingest_all(spark: SparkSession, raw_departures: DataFrame, root: str, marks: Sequence[datetime]) -> DataFrame:
    """Run the ingest up to each mark in turn, resuming after the last committed one."""
    last = versioned.last_commit(spark, root)
    done = datetime.strptime(last.mark, MARK_FORMAT) if last and last.mark else None
    for mark in marks:
        if done is None or mark > done:
            ingest_run(spark, raw_departures, root, mark)
    return read_flights(spark, versioned.last_commit(spark, root))


def incremental_departure_ingest(spark: SparkSession, folder: str, root: str | None = None, runs: int = 4) -> DataFrame:
    """Ingest all departure lines in ``runs`` export-time slices into a versioned flights table."""
    raw = tables.departures(spark, folder)
    return ingest_all(spark, raw, root or new_output_path(spark, "flights_table"), run_marks(raw, runs))
