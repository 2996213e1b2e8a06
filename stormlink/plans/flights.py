"""Jobs over departure export lines: combining, cleaning, numbering, revisions and reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlink import tables
from stormlink.functions.times import micros_between
from stormlink.operators.latest import latest_per_key
from stormlink.operators.positions import with_global_position
from stormlink.plans.sql_parts import DATA_LINES, NOT_FOOTER, PARSED, with_ctes
from stormlink.session import new_output_path
from stormlink.streaming.incremental import merge_into_table
from stormlink.sources.departures import (
    DATA_COLUMNS,
    FLIGHT_KEY,
    DATA_SCHEMA,
    combined_lines,
    data_lines,
    parse_departures,
    quarantine_departures,
)
from stormlink.sources.csv_text import EXACT_TEXT

log = logging.getLogger(__name__)

# Within one flight key, the line of the latest export wins; equal exports fall back to the
# greatest (source_file, line_no).
LATEST_ORDER = ("exported_at", "source_file", "line_no")
COMBINED_SCHEMA = T.StructType(DATA_SCHEMA.fields + [T.StructField("origin", T.StringType())])


def combine_departure_exports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """All export data lines as one headerless table (17 data columns plus origin), written as CSV."""
    path = out_dir or new_output_path(spark, "combined_departures")
    combined_lines(tables.departures(spark, folder)).write.mode("errorifexists").options(**EXACT_TEXT).option(
        "header", "false"
    ).csv(path)
    return read_combined_csv_text(spark, path)


def read_combined_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the combined table back with text kept exactly (no trimming)."""
    return spark.read.schema(COMBINED_SCHEMA).options(**EXACT_TEXT).option("header", "false").csv(path)


def dedupe_departure_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (source_file, line_no): drops the copies of files loaded twice."""
    raw = tables.departures(spark, folder)
    return raw.select("source_file", "line_no", "exported_at", "carrier", "weather_delay", "dep_delay").dropDuplicates(
        ["source_file", "line_no"]
    )


def parse_departure_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed departures (origin, scheduled timestamp, whole flight number), written as Parquet."""
    path = out_dir or new_output_path(spark, "typed_departures")
    parse_departures(tables.departures(spark, folder)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def quarantine_bad_departure_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Data lines kept out of training, with the reason, written as a quarantine table."""
    path = out_dir or new_output_path(spark, "quarantined_departures")
    quarantine_departures(tables.departures(spark, folder)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def row_numbering(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive ``row_id`` from 0 in file order (source_file, line_no)."""
    raw = tables.departures(spark, folder).select("source_file", "line_no")
    numbered = with_global_position(raw, ["source_file", "line_no"], "row_id")
    return numbered.select("row_id", "source_file", "line_no")


def first_rows(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """The first ``n`` lines in file order (a distributed top-n, not a full sort)."""
    raw = tables.departures(spark, folder)
    return raw.orderBy("source_file", "line_no").limit(n).select("source_file", "line_no", "carrier")


def current_flights(raw_departures: DataFrame) -> DataFrame:
    """One row per flight key: the line of its latest export."""
    typed = parse_departures(raw_departures).filter(F.col("flight_number").isNotNull())
    return latest_per_key(typed, FLIGHT_KEY, LATEST_ORDER)


def upsert_revised_departures(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Merge all lines into the current flights table by flight key; the latest export wins.

    ``table_dir`` names the current table; when it exists its rows take part in the merge and
    a new version is written beside it.
    """
    updates = parse_departures(tables.departures(spark, folder)).filter(F.col("flight_number").isNotNull())
    return merge_into_table(spark, updates, table_dir or new_output_path(spark, "current_flights"))


def revised_export_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Flights exported more than once, with the first and latest weather delay."""
    cols = (*FLIGHT_KEY, "exported_at", "source_file", "line_no", "weather_delay")
    typed = parse_departures(tables.departures(spark, folder), cols).filter(F.col("flight_number").isNotNull())
    exported_us = micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("exported_at"))
    grouped = typed.groupBy(*FLIGHT_KEY).agg(
        F.count_distinct("exported_at").alias("versions"),
        F.max_by("weather_delay", F.struct((-exported_us).alias("e"), "source_file", "line_no")).alias(
            "first_weather_delay"
        ),
        F.max_by("weather_delay", F.struct(*LATEST_ORDER)).alias("latest_weather_delay"),
    )
    return grouped.filter(F.col("versions") >= 2).select(
        *FLIGHT_KEY,
        "versions",
        "first_weather_delay",
        "latest_weather_delay",
        (~F.col("first_weather_delay").eqNullSafe(F.col("latest_weather_delay"))).alias("changed"),
    )


def late_export_report(spark: SparkSession, folder: str, late_after_days: int = 60) -> DataFrame:
    """Per export file: lines, last flight, export time and how many days later it was written."""
    typed = parse_departures(tables.departures(spark, folder), ("source_file", "origin", "sched_ts", "exported_at"))
    per_file = typed.groupBy("source_file").agg(
        F.first("origin").alias("origin"),
        F.count(F.lit(1)).alias("lines"),
        F.max("sched_ts").alias("last_flight"),
        F.max("exported_at").alias("exported_at"),
    )
    lag = F.datediff(F.to_date("exported_at"), F.to_date("last_flight"))
    return per_file.select(
        "source_file", "origin", "lines", "last_flight", "exported_at", lag.alias("lag_days"),
        (lag > late_after_days).alias("late"),
    )


def delay_cause_totals_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Delay minutes by cause per carrier and year, each flight once at its latest figures."""
    flights = current_flights(tables.departures(spark, folder))
    return flights.groupBy("carrier", F.year("sched_ts").alias("year")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("carrier_delay").alias("carrier_min"),
        F.sum("weather_delay").alias("weather_min"),
        F.sum("nas_delay").alias("nas_min"),
        F.sum("security_delay").alias("security_min"),
        F.sum("late_aircraft_delay").alias("late_aircraft_min"),
        F.avg("dep_delay").alias("mean_dep_delay"),
    )


def weather_delay_by_airport_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly weather-delay figures per origin, each flight once at its latest figures."""
    flights = current_flights(tables.departures(spark, folder))
    return flights.groupBy("origin", F.trunc(F.to_date("sched_ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("weather_delay") > 0).alias("weather_delayed"),
        F.avg("weather_delay").alias("mean_weather_delay"),
    )


def approx_distinct_tails_per_airport(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct aircraft per origin (tails trimmed and upper-cased)."""
    lines = data_lines(tables.departures(spark, folder))
    tail = F.upper(F.trim("tail_number"))
    return (
        lines.filter(tail.isNotNull())
        .groupBy("origin")
        .agg(F.approx_count_distinct(tail, rsd).cast("double").alias("tails_estimate"))
    )


def approx_weather_delay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of weather delay per origin (mergeable sketch)."""
    lines = data_lines(tables.departures(spark, folder)).filter(F.col("weather_delay").isNotNull())
    q = F.percentile_approx("weather_delay", [0.5, 0.9, 0.99], accuracy)
    return lines.groupBy("origin").agg(q.alias("q")).select(
        "origin", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def standardise_elapsed(spark: SparkSession, folder: str) -> DataFrame:
    """z-scores of scheduled and actual elapsed minutes (population deviation) per data line.

    The four statistics come from one aggregate and are applied as literals, so the scoring
    pass is a plain projection.
    """
    lines = data_lines(tables.departures(spark, folder))
    stats = lines.agg(
        F.avg("sched_elapsed").alias("ms"), F.stddev_pop("sched_elapsed").alias("ss"),
        F.avg("actual_elapsed").alias("ma"), F.stddev_pop("actual_elapsed").alias("sa"),
    ).first()

    def z(c: str, mean, sd):
        if mean is None or sd is None or sd == 0:
            return F.lit(None).cast("double")
        return (F.col(c) - F.lit(mean)) / F.lit(sd)

    return lines.select(
        "source_file", "line_no",
        z("sched_elapsed", stats["ms"], stats["ss"]).alias("sched_elapsed_z"),
        z("actual_elapsed", stats["ma"], stats["sa"]).alias("actual_elapsed_z"),
    )


def most_frequent_tail(lines: DataFrame) -> str | None:
    """The tail number on the most data lines (ties: smallest text), as a default lookup target."""
    row = (
        lines.filter(F.col("tail_number").isNotNull())
        .groupBy("tail_number").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "tail_number").limit(1).first()
    )
    return row["tail_number"] if row else None


def tail_number_lines(raw_departures: DataFrame, tail: str) -> DataFrame:
    lines = data_lines(raw_departures)
    return lines.filter(F.col("tail_number") == F.lit(tail)).select(
        "source_file", "line_no", "origin", "carrier", "flight_number", "dest", "flight_date", "sched_time"
    )


def tail_number_lookup(spark: SparkSession, folder: str, tail: str | None = None) -> DataFrame:
    """All data lines flown by one tail number (exact text); logs explicitly when there are none."""
    raw = tables.departures(spark, folder)
    target = tail if tail is not None else most_frequent_tail(data_lines(raw))
    found = tail_number_lines(raw, target) if target is not None else tail_number_lines(raw, "").limit(0)
    if found.isEmpty():
        log.warning("no departure lines for tail number %r", target)
    return found


# --- DuckDB statements of what the jobs above return -------------------------------------

COMBINED_LINES_SQL = f"""SELECT {', '.join(DATA_COLUMNS)}, substr(source_file, 1, 3) AS origin
FROM departures
WHERE source_file LIKE '%Detailed_Statistics_Departures%' AND {NOT_FOOTER}"""

DISTINCT_LINES_SQL = """SELECT DISTINCT source_file, line_no, exported_at, carrier, weather_delay, dep_delay
FROM departures"""

TYPED_DEPARTURES_SQL = with_ctes(DATA_LINES, PARSED) + "SELECT * FROM parsed"

QUARANTINED_LINES_SQL = with_ctes(DATA_LINES) + """SELECT source_file, line_no, flight_date, sched_time,
  CASE WHEN sched_ts IS NULL THEN 'bad_schedule' ELSE 'missing_label' END AS reason
FROM data_lines WHERE sched_ts IS NULL OR weather_delay IS NULL"""

ROW_IDS_SQL = """SELECT row_number() OVER (ORDER BY source_file, line_no) - 1 AS row_id, source_file, line_no
FROM departures"""

FIRST_LINE_SQL = "SELECT source_file, line_no, carrier FROM departures ORDER BY source_file, line_no LIMIT 1"

_CURRENT = """current AS (
  SELECT * FROM parsed WHERE flight_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY origin, carrier, flight_number, sched_ts
                             ORDER BY exported_at DESC, source_file DESC, line_no DESC) = 1
)"""

CURRENT_FLIGHTS_SQL = with_ctes(DATA_LINES, PARSED, _CURRENT) + "SELECT * FROM current"

REVISED_FLIGHTS_SQL = with_ctes(DATA_LINES, PARSED) + """SELECT origin, carrier, flight_number, sched_ts,
  count(DISTINCT exported_at) AS versions,
  arg_max_null(weather_delay, (-epoch_us(exported_at), source_file, line_no)) AS first_weather_delay,
  arg_max_null(weather_delay, (exported_at, source_file, line_no)) AS latest_weather_delay,
  first_weather_delay IS DISTINCT FROM latest_weather_delay AS changed
FROM parsed WHERE flight_number IS NOT NULL
GROUP BY origin, carrier, flight_number, sched_ts
HAVING count(DISTINCT exported_at) >= 2"""

LATE_EXPORTS_SQL = with_ctes(DATA_LINES, PARSED) + """SELECT source_file, any_value(origin) AS origin,
  count(*) AS lines, max(sched_ts) AS last_flight, max(exported_at) AS exported_at,
  CAST(date_diff('day', CAST(max(sched_ts) AS DATE), CAST(max(exported_at) AS DATE)) AS INTEGER) AS lag_days,
  date_diff('day', CAST(max(sched_ts) AS DATE), CAST(max(exported_at) AS DATE)) > 60 AS late
FROM parsed GROUP BY source_file"""

CAUSE_TOTALS_SQL = with_ctes(DATA_LINES, PARSED, _CURRENT) + """SELECT carrier,
  CAST(year(sched_ts) AS INTEGER) AS year, count(*) AS flights,
  sum(carrier_delay) AS carrier_min, sum(weather_delay) AS weather_min, sum(nas_delay) AS nas_min,
  sum(security_delay) AS security_min, sum(late_aircraft_delay) AS late_aircraft_min,
  avg(dep_delay) AS mean_dep_delay
FROM current GROUP BY ALL"""

MONTHLY_WEATHER_DELAY_SQL = with_ctes(DATA_LINES, PARSED, _CURRENT) + """SELECT origin,
  CAST(date_trunc('month', sched_ts) AS DATE) AS month, count(*) AS flights,
  count(*) FILTER (WHERE weather_delay > 0) AS weather_delayed, avg(weather_delay) AS mean_weather_delay
FROM current GROUP BY ALL"""

ELAPSED_Z_SQL = with_ctes(DATA_LINES) + """, s AS (
  SELECT avg(sched_elapsed) ms, stddev_pop(sched_elapsed) ss, avg(actual_elapsed) ma, stddev_pop(actual_elapsed) sa
  FROM data_lines)
SELECT source_file, line_no,
  CASE WHEN ss > 0 THEN (sched_elapsed - ms) / ss END AS sched_elapsed_z,
  CASE WHEN sa > 0 THEN (actual_elapsed - ma) / sa END AS actual_elapsed_z
FROM data_lines, s"""

TAIL_LINES_SQL = with_ctes(DATA_LINES) + """, t AS (
  SELECT tail_number FROM data_lines WHERE tail_number IS NOT NULL
  GROUP BY tail_number ORDER BY count(*) DESC, tail_number LIMIT 1)
SELECT source_file, line_no, origin, carrier, flight_number, dest, flight_date, sched_time
FROM data_lines WHERE tail_number = (SELECT tail_number FROM t)"""

DAILY_TOTALS_SQL = with_ctes(DATA_LINES, PARSED) + """SELECT origin, CAST(sched_ts AS DATE) AS flight_day,
  count(*) AS flights, count(*) FILTER (WHERE weather_delay > 0) AS weather_delayed,
  sum(weather_delay) AS weather_delay_minutes
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM parsed) GROUP BY ALL"""
