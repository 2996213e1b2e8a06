"""Matching departures to the weather event starting nearest in time at their airport.

The rule (per departure at scheduled time ``t``): candidates share the airport and, by
default, the calendar year of ``t``; the predecessor is the greatest ``(start, end, wx_id)``
with ``start < t`` and the successor the least with ``start >= t``; the nearer start wins, the
predecessor on a tie, and only if it is strictly less than one hour away.
"""

from __future__ import annotations

from datetime import timedelta
from zoneinfo import available_timezones

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlink import tables
from stormlink.functions.times import micros_between, utc_to_local
from stormlink.operators.asof import nearest_join
from stormlink.plans.sql_parts import (
    DATA_LINES, LOCAL_WEATHER, PARSED, PREFIX_K, WEATHER, nearest_ctes, weather_cte, with_ctes,
)
from stormlink.sources.departures import parse_departures
from stormlink.sources.weather import parse_weather

MATCH = "wx"
MATCH_KEYS = ("wx_id", "airport", "start_ts", "end_ts")


def departures_for_matching(raw_departures: DataFrame) -> DataFrame:
    return parse_departures(raw_departures, ("source_file", "line_no", "origin", "sched_ts", "weather_delay"))


def events_in_local_time(events: DataFrame, spark: SparkSession) -> DataFrame:
    """Shift event start and end from UTC to the wall clock of their ``time_zone``.

    Events with a null or unknown zone are dropped. The distinct zones are a handful of
    names, so checking them on the driver is cheap and bounded.
    """
    zones = [r[0] for r in events.select("time_zone").distinct().filter(F.col("time_zone").isNotNull()).collect()]
    if not available_timezones():
        raise RuntimeError("this machine has no time-zone database, so event times can't be moved to local time")
    known = sorted(set(zones) & available_timezones())
    valid = events.filter(F.col("time_zone").isin(*known)) if known else events.limit(0)
    return valid.withColumn("start_ts", utc_to_local(F.col("start_ts"), F.col("time_zone"))).withColumn(
        "end_ts", utc_to_local(F.col("end_ts"), F.col("time_zone"))
    )


def prepared_events(
    raw_events: DataFrame,
    code_rule: str = "every_k",
    local_time: bool = False,
    spark: SparkSession | None = None,
    event_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Parsed events with the match keys and the requested extra columns."""
    events = parse_weather(raw_events, code_rule)
    if local_time:
        events = events_in_local_time(events, spark or raw_events.sparkSession)
    keep = ["wx_id", "airport", "start_ts", "end_ts"] + [c for c in event_cols if c not in MATCH_KEYS]
    return events.select(*keep)


def match_key_totals(
    raw_departures: DataFrame, raw_events: DataFrame, totals: list, *, how: str = "inner",
    event_cols: tuple[str, ...] = (), tolerance: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Per distinct (origin, sched_ts): the ``totals`` aggregates of its lines and the match.

    Reports that only count or sum over matched lines need no line-level join: lines are
    aggregated per key (map-side), the keys are matched, and the totals are summed per output
    group.
    """
    keys = departures_for_matching(raw_departures).groupBy("origin", "sched_ts").agg(*totals)
    return nearest_join(
        keys, prepared_events(raw_events, event_cols=event_cols), [("origin", "airport")], "sched_ts", "start_ts",
        tie_break=("end_ts", "wx_id"), how=how, match_col=MATCH, null_keys=False, tolerance=tolerance,
    )


def match_weather(
    raw_departures: DataFrame,
    raw_events: DataFrame,
    *,
    how: str = "inner",
    same_year: bool = True,
    code_rule: str = "every_k",
    local_time: bool = False,
    spark: SparkSession | None = None,
    event_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Parsed departures with the matched event (struct column ``wx``).

    The match carries ``wx_id``, ``airport``, ``start_ts``, ``end_ts`` and any ``event_cols``;
    naming only what is used keeps the event scan and the shuffled rows narrow.
    """
    deps = departures_for_matching(raw_departures)
    events = prepared_events(raw_events, code_rule, local_time, spark, event_cols)
    return with_nearest_event(deps, events, how=how, same_year=same_year)


def with_nearest_event(
    lines: DataFrame, events: DataFrame, airport: str = "origin", time: str = "sched_ts", *, how: str = "inner",
    same_year: bool = True, match_col: str = MATCH,
) -> DataFrame:
    """Lines with the event nearest to their ``time`` at their ``airport`` as struct ``match_col``.

    The match depends only on (airport, time). Matching the distinct keys first collapses
    copied lines and shared schedule slots map-side, so no group of identical departures can
    load one window task; the lines then join their key's single match, a join whose hot keys
    adaptive execution splits. With ``how="left"`` lines without an event, or without an
    airport or time, keep a null match.
    """
    keys = lines.select(airport, time).distinct()
    matched = nearest_join(
        keys, events, [(airport, "airport")], time, "start_ts",
        tie_break=("end_ts", "wx_id"), same_year=same_year, match_col=match_col,
    )
    return lines.join(matched, [airport, time], how)


def _pairs(matched: DataFrame) -> DataFrame:
    return matched.select("source_file", "line_no", F.col(f"{MATCH}.wx_id").alias("wx_id"))


def nearest_weather_match(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, line_no, wx_id) for every matched departure line; repeats each give a row."""
    return _pairs(match_weather(tables.departures(spark, folder), tables.weather_events(spark, folder)))


def nearest_weather_match_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed departure line with its matched event id, null when none is within an hour."""
    m = match_weather(tables.departures(spark, folder), tables.weather_events(spark, folder), how="left")
    return m.select("source_file", "line_no", "sched_ts", F.col(f"{MATCH}.wx_id").alias("wx_id"))


def nearest_weather_match_across_years(spark: SparkSession, folder: str) -> DataFrame:
    """As the nearest match, but candidates need not start in the departure's calendar year."""
    return _pairs(
        match_weather(tables.departures(spark, folder), tables.weather_events(spark, folder), same_year=False)
    )


def nearest_weather_match_prefix_codes(spark: SparkSession, folder: str) -> DataFrame:
    """As the nearest match, with only the leading K of four-character station codes removed."""
    return _pairs(
        match_weather(tables.departures(spark, folder), tables.weather_events(spark, folder), code_rule="prefix")
    )


def nearest_weather_match_local_time(spark: SparkSession, folder: str) -> DataFrame:
    """As the nearest match, after moving event times from UTC to the airport's local clock."""
    return _pairs(
        match_weather(
            tables.departures(spark, folder), tables.weather_events(spark, folder), local_time=True, spark=spark
        )
    )


def match_distance_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Matched lines per airport and whole-minute offset of the event start from the schedule."""
    m = match_key_totals(
        tables.departures(spark, folder), tables.weather_events(spark, folder), [F.count(F.lit(1)).alias("n")]
    )
    offset_us = micros_between(F.col("sched_ts"), F.col(f"{MATCH}.start_ts"))
    # Integer division truncates toward zero, as the offset definition requires.
    minutes = (offset_us / F.lit(60_000_000)).cast("int")
    return (
        m.groupBy(F.col("origin").alias("airport"), minutes.alias("offset_minutes"))
        .agg(F.sum("n").alias("pairs"))
    )


def matched_weather_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each matched line with its event's parsed fields.

    The fields travel with the match through the window, so no join back to the events is
    needed.
    """
    m = match_weather(
        tables.departures(spark, folder), tables.weather_events(spark, folder),
        event_cols=("wx_type", "severity", "precip"),
    )
    return m.select(
        "source_file",
        "line_no",
        *[F.col(f"{MATCH}.{c}").alias(c) for c in ("wx_id", "wx_type", "severity", "start_ts", "end_ts", "precip")],
    )


def event_reuse_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many departure lines each matched event serves."""
    m = match_key_totals(
        tables.departures(spark, folder), tables.weather_events(spark, folder), [F.count(F.lit(1)).alias("n")]
    )
    return m.groupBy(F.col(f"{MATCH}.wx_id").alias("wx_id"), F.col(f"{MATCH}.airport").alias("airport")).agg(
        F.sum("n").alias("lines")
    )


def match_rate_by_airport_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of parsed departure lines with a weather event within an hour, per airport and year."""
    m = match_key_totals(
        tables.departures(spark, folder), tables.weather_events(spark, folder), [F.count(F.lit(1)).alias("n")],
        how="left",
    )
    hit = F.when(F.col(f"{MATCH}.wx_id").isNotNull(), F.col("n")).otherwise(F.lit(0))
    return (
        m.groupBy("origin", F.year("sched_ts").alias("year"))
        .agg(F.sum("n").alias("lines"), F.sum(hit).alias("matched"))
        .withColumn("rate", F.col("matched") / F.col("lines"))
    )


def event_match_share_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per event type and severity: parsed events, events serving at least one departure line,
    and their share, to see which kinds of events the one-hour rule never links."""
    raw_events = tables.weather_events(spark, folder)
    m = match_key_totals(tables.departures(spark, folder), raw_events, [F.count(F.lit(1)).alias("n")])
    used = m.select(F.col(f"{MATCH}.wx_id").alias("wx_id")).distinct().withColumn("__used", F.lit(1))
    events = prepared_events(raw_events, event_cols=("wx_type", "severity"))
    return (
        events.join(used, "wx_id", "left")
        .groupBy("wx_type", "severity")
        .agg(F.count(F.lit(1)).alias("events"), F.count("__used").alias("matched_events"))
        .withColumn("share", F.col("matched_events") / F.col("events"))
    )


def departures_by_airport_year(spark: SparkSession, folder: str) -> DataFrame:
    """One time-ordered list of departures per airport and year.

    The list is the requested output, so the whole group is collected; ``collect_list`` is a
    partial-then-final aggregate and ``array_sort`` orders each list in place.
    """
    deps = parse_departures(tables.departures(spark, folder), ("origin", "sched_ts", "source_file", "line_no"))
    grouped = deps.groupBy(F.col("origin").alias("airport"), F.year("sched_ts").alias("year")).agg(
        F.array_sort(F.collect_list(F.struct("sched_ts", "source_file", "line_no"))).alias("departures")
    )
    return grouped.select("airport", "year", F.size("departures").cast("bigint").alias("n"), "departures")


def weather_by_airport_year(spark: SparkSession, folder: str) -> DataFrame:
    """One list of events per airport and start year, sorted by (start, end, wx_id)."""
    events = parse_weather(tables.weather_events(spark, folder))
    grouped = events.groupBy("airport", F.year("start_ts").alias("year")).agg(
        F.array_sort(F.collect_list(F.struct("start_ts", "end_ts", "wx_id"))).alias("events")
    )
    return grouped.select("airport", "year", F.size("events").cast("bigint").alias("n"), "events")


def departures_by_airport_day(spark: SparkSession, folder: str) -> DataFrame:
    """One time-ordered list of departures per airport and day of the schedule.

    A list holds at most what one airport handles in a day, however many years are loaded.
    """
    deps = parse_departures(tables.departures(spark, folder), ("origin", "sched_ts", "source_file", "line_no"))
    grouped = deps.groupBy(F.col("origin").alias("airport"), F.to_date("sched_ts").alias("day")).agg(
        F.array_sort(F.collect_list(F.struct("sched_ts", "source_file", "line_no"))).alias("departures")
    )
    return grouped.select("airport", "day", F.size("departures").cast("bigint").alias("n"), "departures")


def weather_by_airport_day(spark: SparkSession, folder: str) -> DataFrame:
    """One list of events per airport and day (UTC) of their start, sorted by (start, end, wx_id)."""
    events = parse_weather(tables.weather_events(spark, folder))
    grouped = events.groupBy("airport", F.to_date("start_ts").alias("day")).agg(
        F.array_sort(F.collect_list(F.struct("start_ts", "end_ts", "wx_id"))).alias("events")
    )
    return grouped.select("airport", "day", F.size("events").cast("bigint").alias("n"), "events")


def airport_year_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Airport-years with both departures and events: the only places a match can happen.

    Both sides are aggregated to one row per airport-year before the join, so the join is
    between two small tables whatever the input size.
    """
    deps = parse_departures(tables.departures(spark, folder), ("origin", "sched_ts")).groupBy(
        F.col("origin").alias("airport"), F.year("sched_ts").alias("year")
    ).agg(F.count(F.lit(1)).alias("departures"))
    events = parse_weather(tables.weather_events(spark, folder)).groupBy(
        "airport", F.year("start_ts").alias("year")
    ).agg(F.count(F.lit(1)).alias("events"))
    return deps.join(events, ["airport", "year"], "inner").select("airport", "year", "departures", "events")


# --- DuckDB statements of what the jobs above return -------------------------------------


NEAREST_MATCH_PAIRS_SQL = with_ctes(DATA_LINES, PARSED, WEATHER, nearest_ctes()) + (
    "SELECT source_file, line_no, wx_id FROM best"
)
NEAREST_MATCH_ALL_LINES_SQL = with_ctes(DATA_LINES, PARSED, WEATHER, nearest_ctes(how="left")) + (
    "SELECT source_file, line_no, sched_ts, wx_id FROM best"
)
NEAREST_MATCH_ANY_YEAR_SQL = with_ctes(DATA_LINES, PARSED, WEATHER, nearest_ctes(same_year=False)) + (
    "SELECT source_file, line_no, wx_id FROM best"
)
NEAREST_MATCH_PREFIX_CODES_SQL = with_ctes(DATA_LINES, PARSED, weather_cte(airport=PREFIX_K), nearest_ctes()) + (
    "SELECT source_file, line_no, wx_id FROM best"
)
NEAREST_MATCH_LOCAL_TIME_SQL = with_ctes(DATA_LINES, PARSED, WEATHER, LOCAL_WEATHER, nearest_ctes("wx_local")) + (
    "SELECT source_file, line_no, wx_id FROM best"
)
MATCH_OFFSET_MINUTES_SQL = with_ctes(DATA_LINES, PARSED, WEATHER, nearest_ctes()) + """
SELECT origin AS airport,
       CAST(trunc((epoch_us(start_ts) - epoch_us(sched_ts)) / 60000000.0) AS INTEGER) AS offset_minutes,
       count(*) AS pairs
FROM best GROUP BY ALL"""
MATCHED_EVENT_FIELDS_SQL = with_ctes(DATA_LINES, PARSED, WEATHER, nearest_ctes()) + (
    "SELECT source_file, line_no, wx_id, wx_type, severity, start_ts, end_ts, precip FROM best"
)
EVENT_REUSE_SQL = with_ctes(DATA_LINES, PARSED, WEATHER, nearest_ctes()) + (
    "SELECT wx_id, wx_airport AS airport, count(*) AS lines FROM best GROUP BY ALL"
)
MATCH_RATE_SQL = with_ctes(DATA_LINES, PARSED, WEATHER, nearest_ctes(how="left")) + """
SELECT origin, CAST(year(sched_ts) AS INTEGER) AS year, count(*) AS lines, count(wx_id) AS matched,
       count(wx_id) / count(*) AS rate
FROM best GROUP BY ALL"""
DEPARTURE_LISTS_SQL = with_ctes(DATA_LINES, PARSED) + """
SELECT origin AS airport, CAST(year(sched_ts) AS INTEGER) AS year, count(*) AS n,
       list({'sched_ts': sched_ts, 'source_file': source_file, 'line_no': line_no}
            ORDER BY sched_ts, source_file, line_no) AS departures
FROM parsed GROUP BY ALL"""
EVENT_LISTS_SQL = with_ctes(WEATHER) + """
SELECT airport, CAST(year(start_ts) AS INTEGER) AS year, count(*) AS n,
       list({'start_ts': start_ts, 'end_ts': end_ts, 'wx_id': wx_id} ORDER BY start_ts, end_ts, wx_id) AS events
FROM wx WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL GROUP BY ALL"""
DAILY_DEPARTURE_LISTS_SQL = with_ctes(DATA_LINES, PARSED) + """
SELECT origin AS airport, CAST(sched_ts AS DATE) AS day, count(*) AS n,
       list({'sched_ts': sched_ts, 'source_file': source_file, 'line_no': line_no}
            ORDER BY sched_ts, source_file, line_no) AS departures
FROM parsed GROUP BY ALL"""
DAILY_EVENT_LISTS_SQL = with_ctes(WEATHER) + """
SELECT airport, CAST(start_ts AS DATE) AS day, count(*) AS n,
       list({'start_ts': start_ts, 'end_ts': end_ts, 'wx_id': wx_id} ORDER BY start_ts, end_ts, wx_id) AS events
FROM wx WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL GROUP BY ALL"""
AIRPORT_YEAR_OVERLAP_SQL = with_ctes(DATA_LINES, PARSED, WEATHER) + """
SELECT d.airport, d.year, d.departures, e.events
FROM (SELECT origin AS airport, CAST(year(sched_ts) AS INTEGER) AS year, count(*) AS departures
      FROM parsed GROUP BY ALL) d
JOIN (SELECT airport, CAST(year(start_ts) AS INTEGER) AS year, count(*) AS events
      FROM wx WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL GROUP BY ALL) e
USING (airport, year)"""

EVENT_MATCH_SHARE_SQL = with_ctes(DATA_LINES, PARSED, WEATHER, nearest_ctes()) + """, used AS (SELECT DISTINCT wx_id FROM best)
SELECT wx_type, severity, count(*) AS events, count(u.wx_id) AS matched_events, count(u.wx_id) / count(*) AS share
FROM (SELECT * FROM wx WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL) LEFT JOIN used u USING (wx_id)
GROUP BY ALL"""
