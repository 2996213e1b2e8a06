"""Jobs over weather events: parsing, cleaning, validation, vocabularies and encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormlink import tables
from stormlink.functions.codes import strip_every_k, strip_k_prefix
from stormlink.functions.times import clock_text, epoch_seconds, parse_iso_seconds
from stormlink.functions.vocab import SEVERITIES, WEATHER_TYPES, severity_slot, type_slot
from stormlink.plans.sql_parts import DATA_LINES, EVERY_K, PREFIX_K, WEATHER, with_ctes
from stormlink.session import new_output_path
from stormlink.sources.departures import data_lines
from stormlink.sources.csv_text import EXACT_TEXT
from stormlink.sources.weather import RAW_COLUMNS, clean_weather, parse_weather, read_weather_csv, weather_problems


def parse_weather_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events (wx_id, K-stripped airport, UTC start and end) whose times parse."""
    return parse_weather(tables.weather_events(spark, folder))


def clean_weather_events(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """All events with every K removed from the station code, written as headerless CSV."""
    path = out_dir or new_output_path(spark, "cleaned_weather")
    clean_weather(tables.weather_events(spark, folder)).write.mode("errorifexists").options(**EXACT_TEXT).csv(path)
    return read_weather_csv(spark, path, header=False)


def validate_weather_events(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One row per event and broken rule, written as a quarantine table."""
    path = out_dir or new_output_path(spark, "weather_problems")
    weather_problems(tables.weather_events(spark, folder)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def normalise_airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Both code rules side by side, and whether each finds a departure origin.

    Both sides of the join are distinct codes, so it stays small however many lines there are.
    """
    origins = data_lines(tables.departures(spark, folder)).select("origin").distinct()
    codes = tables.weather_events(spark, folder).groupBy("airport_code").agg(F.count(F.lit(1)).alias("events"))
    codes = codes.select(
        "airport_code", strip_every_k("airport_code").alias("every_k"),
        strip_k_prefix("airport_code").alias("prefix"), "events",
    )
    o1 = origins.select(F.col("origin").alias("o1"))
    o2 = origins.select(F.col("origin").alias("o2"))
    return (
        codes.join(o1, codes.every_k == o1.o1, "left")
        .join(o2, codes.prefix == o2.o2, "left")
        .select(
            "airport_code", "every_k", "prefix", "events",
            F.col("o1").isNotNull().alias("every_k_found"), F.col("o2").isNotNull().alias("prefix_found"),
        )
    )


def split_event_date_time(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar date and ``HH:mm:ss`` clock of each event's start and end."""
    raw = tables.weather_events(spark, folder)
    start, end = parse_iso_seconds("start_time"), parse_iso_seconds("end_time")
    return raw.select(
        "event_id",
        F.to_date(start).alias("start_date"), clock_text(start).alias("start_clock"),
        F.to_date(end).alias("end_date"), clock_text(end).alias("end_clock"),
    )


def location_label(spark: SparkSession, folder: str) -> DataFrame:
    """``city, county, state`` (null parts left out) and precipitation as two-decimal text."""
    raw = tables.weather_events(spark, folder)
    return raw.select(
        "event_id",
        F.concat_ws(", ", "city", "county", "state").alias("location"),
        F.when(F.col("precip").isNotNull(), F.format_string("%.2f", F.round("precip", 2))).alias("precip_text"),
    )


def weather_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Events by the whole hours they last, and the share that last no longer.

    An event that ends before it starts counts below zero. The running share is taken over one
    row per number of hours, not over events.
    """
    events = parse_weather(tables.weather_events(spark, folder))
    hours = F.floor((epoch_seconds("end_ts") - epoch_seconds("start_ts")) / 3600).cast("bigint")
    counts = events.groupBy(hours.alias("hours")).agg(F.count(F.lit(1)).alias("events"))
    up_to = F.sum("events").over(Window.orderBy("hours"))
    return counts.select("hours", "events", (up_to / F.sum("events").over(Window.partitionBy())).alias("share_up_to"))


def _field_values(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("wx_type").alias("field"), F.col("wx_type").alias("value")),
                F.struct(F.lit("severity").alias("field"), F.col("severity").alias("value")),
            )
        ).alias("p")
    ).select("p.field", "p.value").filter(F.col("value").isNotNull())


def weather_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct type and severity text with the number of events carrying it."""
    return _field_values(tables.weather_events(spark, folder)).groupBy("field", "value").agg(
        F.count(F.lit(1)).alias("events")
    )


def category_index_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Feature slot of each distinct type and severity text (null when the encoder ignores it)."""
    values = _field_values(tables.weather_events(spark, folder)).distinct()
    slot = F.when(F.col("field") == "wx_type", type_slot("value")).otherwise(severity_slot("value"))
    return values.select("field", "value", slot.cast("int").alias("slot"))


def learned_vocabulary(events: DataFrame, column: str, train_filter) -> list[str]:
    """Distinct non-null texts of ``column`` among training events, sorted by code point.

    A vocabulary is one entry per distinct category, small by nature, and is needed on the
    driver to fix the vector layout.
    """
    rows = events.filter(train_filter & F.col(column).isNotNull()).select(column).distinct().collect()
    return sorted(r[0] for r in rows)


def one_hot(column: str, vocabulary: list[str]):
    """0/1 doubles, one per vocabulary entry; unseen or null values give all zeros."""
    if not vocabulary:
        return F.array().cast("array<double>")
    return F.array(*[F.when(F.col(column) == F.lit(v), 1.0).otherwise(0.0) for v in vocabulary])


def one_hot_encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Type and severity one-hot vectors with vocabularies learned from 2016-2017 events."""
    raw = tables.weather_events(spark, folder)
    earlier = F.col("start_time").startswith("2016") | F.col("start_time").startswith("2017")
    types = learned_vocabulary(raw, "wx_type", earlier)
    sevs = learned_vocabulary(raw, "severity", earlier)
    return raw.select(
        "event_id", one_hot("wx_type", types).alias("type_vec"), one_hot("severity", sevs).alias("severity_vec")
    )


# --- DuckDB statements of what the jobs above return -------------------------------------

PARSED_EVENTS_SQL = with_ctes(WEATHER) + """SELECT wx_id, airport, wx_type, severity, start_ts, end_ts, precip, time_zone
FROM wx WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL"""

DURATION_HOURS_SQL = with_ctes(WEATHER) + """SELECT
  CAST(floor((epoch_us(end_ts) - epoch_us(start_ts)) / 3600000000.0) AS BIGINT) AS hours, count(*) AS events,
  sum(count(*)) OVER (ORDER BY hours) / sum(count(*)) OVER () AS share_up_to
FROM wx WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL GROUP BY hours"""

CLEANED_EVENTS_SQL = "SELECT " + ", ".join(
    f"{EVERY_K} AS airport_code" if c == "airport_code" else c for c in RAW_COLUMNS
) + " FROM weather_events"

_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
_TYPES = ", ".join(f"'{v}'" for v in WEATHER_TYPES)
_SEVS = ", ".join(f"'{v}'" for v in SEVERITIES)
EVENT_PROBLEMS_SQL = f"""WITH p AS (
  SELECT event_id, wx_type, severity, precip,
    CASE WHEN regexp_full_match(start_time, {_ISO}) THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') END AS s,
    CASE WHEN regexp_full_match(end_time, {_ISO}) THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') END AS e
  FROM weather_events)
SELECT event_id, 'bad_time' AS problem FROM p WHERE s IS NULL OR e IS NULL
UNION ALL SELECT event_id, 'end_before_start' FROM p WHERE e < s
UNION ALL SELECT event_id, 'unknown_type' FROM p WHERE wx_type IS NULL OR wx_type NOT IN ({_TYPES})
UNION ALL SELECT event_id, 'unknown_severity' FROM p WHERE severity IS NULL OR severity NOT IN ({_SEVS})
UNION ALL SELECT event_id, 'null_precip' FROM p WHERE precip IS NULL"""

CODE_RULES_SQL = with_ctes(DATA_LINES) + f""", o AS (SELECT DISTINCT origin FROM data_lines)
SELECT airport_code, {EVERY_K} AS every_k, {PREFIX_K} AS prefix, count(*) AS events,
  {EVERY_K} IN (SELECT origin FROM o) AS every_k_found,
  {PREFIX_K} IN (SELECT origin FROM o) AS prefix_found
FROM weather_events GROUP BY airport_code"""

EVENT_DATE_CLOCK_SQL = f"""WITH p AS (
  SELECT event_id,
    CASE WHEN regexp_full_match(start_time, {_ISO}) THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') END AS s,
    CASE WHEN regexp_full_match(end_time, {_ISO}) THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') END AS e
  FROM weather_events)
SELECT event_id, CAST(s AS DATE) AS start_date, strftime(s, '%H:%M:%S') AS start_clock,
  CAST(e AS DATE) AS end_date, strftime(e, '%H:%M:%S') AS end_clock FROM p"""

LOCATION_LABEL_SQL = """SELECT event_id, concat_ws(', ', city, county, state) AS location,
  CASE WHEN precip IS NOT NULL THEN printf('%.2f', round(precip, 2)) END AS precip_text
FROM weather_events"""

_FIELD_VALUES = """fv AS (
  SELECT 'wx_type' AS field, wx_type AS value FROM weather_events WHERE wx_type IS NOT NULL
  UNION ALL SELECT 'severity', severity FROM weather_events WHERE severity IS NOT NULL)"""

VOCABULARY_COUNTS_SQL = with_ctes(_FIELD_VALUES) + "SELECT field, value, count(*) AS events FROM fv GROUP BY ALL"

_SLOT_CASES = " ".join(f"WHEN field = 'wx_type' AND value = '{v}' THEN {i}" for i, v in enumerate(WEATHER_TYPES)) + " " + " ".join(
    f"WHEN field = 'severity' AND value = '{v}' THEN {i + len(WEATHER_TYPES)}" for i, v in enumerate(SEVERITIES)
)
FEATURE_SLOTS_SQL = with_ctes(_FIELD_VALUES) + f"""SELECT DISTINCT field, value, CAST(CASE {_SLOT_CASES} END AS INTEGER) AS slot
FROM fv"""

