"""Building training sets: matched departures with the weather they met."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlink import tables
from stormlink.functions.times import micros_between
from stormlink.functions.vocab import NO_EVENT, SEVERITIES, WEATHER_TYPES, encode_features
from stormlink.operators.sampling import preview
from stormlink.plans.matching import MATCH, match_key_totals, match_weather, prepared_events, with_nearest_event
from stormlink.plans.sql_parts import DATA_LINES, FEATURES, PARSED, WEATHER, nearest_ctes, with_ctes
from stormlink.session import new_output_path
from stormlink.sources.departures import as_raw_lines, parse_departures, quarantine_departures, read_combined_csv
from stormlink.sources.stored import stored_records, write_stored_records
from stormlink.sources.weather import read_weather_csv, weather_problems

# Folders that preparing raw CSV files writes and building reads.
COMBINED_DEPARTURES, CLEANED_WEATHER = "combined_departures", "cleaned_weather"
TRAINING_COLUMNS = ("label", "airport", "sched_ts", "wx_type", "severity", "precip")


def training_rows(raw_departures: DataFrame, raw_events: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """``label, airport, sched_ts, wx_type, severity, precip`` per departure line.

    Matched lines only by default; with ``keep_unmatched`` every parsed line gives a row and
    unmatched ones carry ``None``/``None``/0.0 as weather.
    """
    m = match_weather(
        raw_departures, raw_events, how="left" if keep_unmatched else "inner", event_cols=("wx_type", "severity", "precip")
    )
    return m.select(
        F.col("weather_delay").alias("label"),
        F.col("origin").alias("airport"),
        "sched_ts",
        *weather_or_none(),
    )


def weather_or_none(match: str = MATCH, prefix: str = "") -> list[Column]:
    """The matched event's type, severity and precipitation; ``None``/``None``/0.0 without one."""
    hit = F.col(match).isNotNull()
    absent = {"wx_type": F.lit(NO_EVENT), "severity": F.lit(NO_EVENT), "precip": F.lit(0.0)}
    return [F.when(hit, F.col(f"{match}.{c}")).otherwise(other).alias(prefix + c) for c, other in absent.items()]


@dataclass
class BuildResult:
    """What a build wrote: the training set, its quarantine tables, its size and a sample."""

    path: str
    rows: int
    sample: list
    quarantined_lines_path: str
    quarantined_events_path: str


def save_training_set(
    raw_deps: DataFrame,
    raw_events: DataFrame,
    *,
    keep_unmatched: bool = False,
    out_base: str | None = None,
    sample_size: int = 5,
    seed: int = 0,
) -> BuildResult:
    """Build, quarantine, save to a new timestamp-suffixed folder, and report count and sample."""
    spark = raw_deps.sparkSession
    name = "data_set_departure_all" if keep_unmatched else "data_set_departure"
    path = new_output_path(spark, name, out_base)
    lines_q = quarantine_departures(raw_deps).filter(F.col("reason") == "bad_schedule")
    events_q = weather_problems(raw_events).filter(F.col("problem") == "bad_time")
    lines_q.write.parquet(path + "_quarantine_lines")
    events_q.write.parquet(path + "_quarantine_events")
    training_rows(raw_deps, raw_events, keep_unmatched).write.parquet(path)
    saved = spark.read.parquet(path)
    sample_df, n = preview(saved, k=sample_size, seed=seed)
    return BuildResult(path, n, [r.asDict() for r in sample_df.collect()], path + "_quarantine_lines", path + "_quarantine_events")


def build_training_set_job(spark: SparkSession, folder: str, **options) -> BuildResult:
    """:func:`save_training_set` on the tables of a folder."""
    return save_training_set(tables.departures(spark, folder), tables.weather_events(spark, folder), **options)


def build_from_prepared(spark: SparkSession, folder: str, **options) -> BuildResult:
    """:func:`save_training_set` on the combined departures and cleaned weather CSV tables of a folder."""
    lines = as_raw_lines(read_combined_csv(spark, f"{folder}/{COMBINED_DEPARTURES}"))
    return save_training_set(lines, read_weather_csv(spark, f"{folder}/{CLEANED_WEATHER}", header=False), **options)


def build_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Matched training rows, as written by :func:`build_training_set_job`."""
    return spark.read.parquet(build_training_set_job(spark, folder).path)


def build_training_set_keep_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows for every parsed line, unmatched ones marked ``None``."""
    return spark.read.parquet(build_training_set_job(spark, folder, keep_unmatched=True).path)


def two_ended_rows(raw_departures: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Training rows of all parsed lines, with the weather near the arrival airport as well.

    The scheduled arrival is the schedule plus the scheduled elapsed minutes, both as written;
    lines without a destination or elapsed time have no arrival weather.
    """
    lines = parse_departures(raw_departures, ("origin", "sched_ts", "weather_delay", "dest", "sched_elapsed"))
    seconds = F.when(~F.isnan("sched_elapsed"), F.col("sched_elapsed") * 60).try_cast("decimal(18,6)")
    lines = lines.withColumn("sched_arrival", F.col("sched_ts") + F.make_dt_interval(secs=seconds)).drop("sched_elapsed")
    # Both matches read the lines and the events several times, so they are parsed once and kept.
    lines = tables.kept_table(lines, "scheduled_lines")
    events = tables.kept_table(prepared_events(raw_events, event_cols=("wx_type", "severity", "precip")), "parsed_events")
    both = with_nearest_event(lines, events, how="left")
    both = with_nearest_event(both, events, "dest", "sched_arrival", how="left", match_col="arr")
    return both.select(
        F.col("weather_delay").alias("label"), F.col("origin").alias("airport"), "sched_ts", *weather_or_none(),
        "dest", "sched_arrival", *weather_or_none("arr", "arr_"),
    )


def arrival_weather_job(spark: SparkSession, folder: str, out_base: str | None = None) -> str:
    """Save :func:`two_ended_rows` to a new timestamp-suffixed folder and return its path."""
    path = new_output_path(spark, "data_set_both_ends", out_base)
    two_ended_rows(tables.departures(spark, folder), tables.weather_events(spark, folder)).write.parquet(path)
    return path


def arrival_weather_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """The training set with weather at both ends, as written by :func:`arrival_weather_job`."""
    return spark.read.parquet(arrival_weather_job(spark, folder))


def _matched_rows(spark: SparkSession, folder: str) -> DataFrame:
    return training_rows(tables.departures(spark, folder), tables.weather_events(spark, folder))


def encode_weather_features(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with their 14-number feature vector."""
    rows = _matched_rows(spark, folder)
    return rows.withColumn("features", encode_features("wx_type", "severity", "precip"))


def unknown_weather_values(spark: SparkSession, folder: str) -> DataFrame:
    """Type and severity texts in the training rows that the encoder does not know, with counts.

    Lines are totalled per (airport, scheduled time) before matching; the counts are summed.
    """
    m = match_key_totals(
        tables.departures(spark, folder), tables.weather_events(spark, folder), [F.count(F.lit(1)).alias("n")],
        event_cols=("wx_type", "severity"),
    )
    pairs = m.select(
        "n",
        F.explode(
            F.array(
                F.struct(F.lit("wx_type").alias("field"), F.col(f"{MATCH}.wx_type").alias("value")),
                F.struct(F.lit("severity").alias("field"), F.col(f"{MATCH}.severity").alias("value")),
            )
        ).alias("p"),
    ).select("n", "p.field", "p.value")
    known = F.when(F.col("field") == "wx_type", F.col("value").isin(*WEATHER_TYPES, NO_EVENT)).otherwise(
        F.col("value").isin(*SEVERITIES, NO_EVENT)
    )
    return pairs.filter(F.col("value").isNotNull() & ~known).groupBy("field", "value").agg(F.sum("n").alias("rows"))


def mean_delay_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Mean weather delay of matched departures per event type and severity.

    Lines are first totalled per (airport, scheduled time); only those keys are matched.
    """
    label = F.col("weather_delay")
    totals = [
        F.count(F.lit(1)).alias("n"), F.sum(label).alias("s"), F.count(label).alias("c"),
        F.count_if(label > 0).alias("d"),
    ]
    m = match_key_totals(
        tables.departures(spark, folder), tables.weather_events(spark, folder), totals,
        event_cols=("wx_type", "severity"),
    )
    return m.groupBy(F.col(f"{MATCH}.wx_type").alias("wx_type"), F.col(f"{MATCH}.severity").alias("severity")).agg(
        F.sum("n").alias("departures"),
        F.try_divide(F.sum("s"), F.sum("c")).alias("mean_delay"),
        F.sum("d").alias("delayed"),
    )


def mean_delay_by_match_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Mean weather delay of matched departures by whole minutes from the schedule to the event
    start (negative when the event began earlier): how the delay effect fades with distance."""
    label = F.col("weather_delay")
    totals = [
        F.count(F.lit(1)).alias("n"), F.sum(label).alias("s"), F.count(label).alias("c"),
        F.count_if(label > 0).alias("d"),
    ]
    m = match_key_totals(tables.departures(spark, folder), tables.weather_events(spark, folder), totals)
    minutes = (micros_between(F.col("sched_ts"), F.col(f"{MATCH}.start_ts")) / F.lit(60_000_000)).cast("int")
    return m.groupBy(minutes.alias("offset_minutes")).agg(
        F.sum("n").alias("departures"),
        F.try_divide(F.sum("s"), F.sum("c")).alias("mean_delay"),
        F.sum("d").alias("delayed"),
    )


def save_stored_set_job(spark: SparkSession, folder: str, out_base: str | None = None) -> str:
    """Write the matched training rows as key/value records to a new timestamp-suffixed folder
    and return its path."""
    records = stored_records(_matched_rows(spark, folder))
    return write_stored_records(records, new_output_path(spark, "data_set_departure_kv", out_base))


def save_stored_set_format(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows written in the key/value text form of saved sets; returns what was written."""
    return spark.read.parquet(save_stored_set_job(spark, folder))


# --- DuckDB statements of what the jobs above return -------------------------------------

_MATCHED = with_ctes(DATA_LINES, PARSED, WEATHER, nearest_ctes())
_ALL_LINES = with_ctes(DATA_LINES, PARSED, WEATHER, nearest_ctes(how="left"))

TRAINING_ROWS_SQL = _MATCHED + "SELECT weather_delay AS label, origin AS airport, sched_ts, wx_type, severity, precip FROM best"

TRAINING_ROWS_ALL_LINES_SQL = _ALL_LINES + """SELECT weather_delay AS label, origin AS airport, sched_ts,
  CASE WHEN wx_id IS NULL THEN 'None' ELSE wx_type END AS wx_type,
  CASE WHEN wx_id IS NULL THEN 'None' ELSE severity END AS severity,
  CASE WHEN wx_id IS NULL THEN 0.0 ELSE precip END AS precip
FROM best"""

ENCODED_ROWS_SQL = _MATCHED + f"""SELECT weather_delay AS label, origin AS airport, sched_ts, wx_type, severity, precip,
  {FEATURES} AS features FROM best"""

_TYPES = ", ".join(f"'{v}'" for v in (*WEATHER_TYPES, NO_EVENT))
_SEVS = ", ".join(f"'{v}'" for v in (*SEVERITIES, NO_EVENT))
UNKNOWN_VALUES_SQL = _MATCHED + f"""SELECT field, value, count(*) AS rows FROM (
  SELECT 'wx_type' AS field, wx_type AS value FROM best WHERE wx_type IS NOT NULL AND wx_type NOT IN ({_TYPES})
  UNION ALL
  SELECT 'severity', severity FROM best WHERE severity IS NOT NULL AND severity NOT IN ({_SEVS}))
GROUP BY ALL"""

DELAY_BY_WEATHER_SQL = _MATCHED + """SELECT wx_type, severity, count(*) AS departures, avg(weather_delay) AS mean_delay,
  count(*) FILTER (WHERE weather_delay > 0) AS delayed FROM best GROUP BY ALL"""

STORED_FORMAT_SQL = _MATCHED + """SELECT weather_delay AS key,
  '(''' || origin || ''', ''' || strftime(sched_ts, '%Y-%m-%d %H:%M:%S') || ''', ''' || wx_type || ''', '''
  || severity || ''', ' || coalesce(CAST(precip AS VARCHAR), 'None') || ')' AS value FROM best"""

DELAY_BY_OFFSET_SQL = _MATCHED + """SELECT
  CAST(trunc((epoch_us(start_ts) - epoch_us(sched_ts)) / 60000000.0) AS INTEGER) AS offset_minutes,
  count(*) AS departures, avg(weather_delay) AS mean_delay,
  count(*) FILTER (WHERE weather_delay > 0) AS delayed
FROM best GROUP BY ALL"""

BOTH_ENDS_SQL = _ALL_LINES.replace("line_no, exported_at, origin,", "line_no, exported_at, sched_elapsed, origin,").rstrip() + """,
both_ends AS (
  SELECT *, CASE WHEN NOT isnan(sched_elapsed)
    THEN sched_ts + to_microseconds(CAST(round(sched_elapsed * 60000000) AS BIGINT)) END AS sched_arrival FROM best),
arrival AS (
  SELECT b.rid, w.wx_type, w.severity, w.precip FROM both_ends b JOIN ev w
    ON b.dest = w.airport AND year(b.sched_arrival) = year(w.start_ts)
   AND abs(epoch_us(w.start_ts) - epoch_us(b.sched_arrival)) < 3600000000
  QUALIFY row_number() OVER (PARTITION BY b.rid ORDER BY
    abs(epoch_us(w.start_ts) - epoch_us(b.sched_arrival)), w.start_ts >= b.sched_arrival,
    CASE WHEN w.start_ts >= b.sched_arrival THEN epoch_us(w.end_ts) ELSE -epoch_us(w.end_ts) END,
    CASE WHEN w.start_ts >= b.sched_arrival THEN w.wx_id ELSE -w.wx_id END) = 1)
SELECT weather_delay AS label, origin AS airport, sched_ts,
  CASE WHEN wx_id IS NULL THEN 'None' ELSE b.wx_type END AS wx_type,
  CASE WHEN wx_id IS NULL THEN 'None' ELSE b.severity END AS severity,
  CASE WHEN wx_id IS NULL THEN 0.0 ELSE b.precip END AS precip, dest, sched_arrival,
  CASE WHEN a.rid IS NULL THEN 'None' ELSE a.wx_type END AS arr_wx_type,
  CASE WHEN a.rid IS NULL THEN 'None' ELSE a.severity END AS arr_severity,
  CASE WHEN a.rid IS NULL THEN 0.0 ELSE a.precip END AS arr_precip
FROM both_ends b LEFT JOIN arrival a ON a.rid = b.rid"""
