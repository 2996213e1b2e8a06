"""Delays that aircraft hand on from flight to flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlink import tables
from stormlink.functions.times import micros_between
from stormlink.operators.latest import latest_per_key
from stormlink.operators.running import with_running
from stormlink.plans.sql_parts import DATA_LINES, PARSED, with_ctes
from stormlink.sources.departures import FLIGHT_KEY, parse_departures

#: Order of an aircraft's flights.
LEG_ORDER = ("sched_ts", "origin", "carrier", "flight_number")


def latest_figures(raw_departures: DataFrame, *columns: str) -> DataFrame:
    """Each flight once, with ``columns`` as its latest export has them."""
    order = ("exported_at", "source_file", "line_no")
    typed = parse_departures(raw_departures, (*FLIGHT_KEY, *order, *columns)).where("flight_number is not null")
    return latest_per_key(typed, FLIGHT_KEY, order).select(*FLIGHT_KEY, *columns)


def legs_of_days(flights: DataFrame, rest_hours: float = 8.0) -> DataFrame:
    """Split each flight's delay into minutes inherited from its aircraft's flight before and new ones.

    ``flights`` holds the flight key, ``aircraft`` and ``dep_delay``. An aircraft's day ends where
    its next flight is scheduled more than ``rest_hours`` later. A tail number that stands for
    many aircraft may have a large share of all flights, so its history is worked on by date.
    """
    known = F.col("dep_delay").isNotNull() & ~F.isnan("dep_delay")
    flights = flights.withColumn("date", F.to_date("sched_ts")).withColumn("delay_min", F.when(known, F.greatest("dep_delay", F.lit(0.0))))
    before = {"last": ("max", F.struct(*LEG_ORDER, "delay_min")), "earlier": ("sum", F.lit(1))}
    legs = with_running(flights, ["aircraft"], "date", LEG_ORDER, before, before=True).withColumn("earlier", F.coalesce("earlier", F.lit(0)))

    rested = F.col("last").isNull() | (micros_between(F.col("last.sched_ts"), F.col("sched_ts")) > int(rest_hours * 3_600_000_000))
    inherited = F.when(rested, 0.0).otherwise(F.least("delay_min", F.coalesce("last.delay_min", F.lit(0.0))))
    legs = legs.withColumn("inherited_min", F.when(F.col("delay_min").isNotNull(), inherited)).withColumn("rested", rested).drop("last")
    legs = tables.kept_table(legs, "legs")

    late = F.coalesce(F.col("inherited_min") > 0, F.lit(False))
    since = {"day_start": ("max", F.when(F.col("rested"), F.col("earlier"))), "on_time": ("max", F.when(~late, F.col("earlier")))}
    return with_running(legs, ["aircraft"], "date", LEG_ORDER, since).select(
        *FLIGHT_KEY, "aircraft", (F.col("earlier") - F.col("day_start") + 1).cast("int").alias("leg"), "delay_min", "inherited_min",
        (F.col("delay_min") - F.col("inherited_min")).alias("new_min"), (F.col("earlier") - F.col("on_time")).cast("int").alias("late_legs"))


def handed_on_delay(spark: SparkSession, folder: str, rest_hours: float = 8.0) -> DataFrame:
    """Each flight with its place in its aircraft's day and how much of its delay the flight before handed on.

    Flights count once, at their latest figures; those without a tail number are left out. A
    flight without a delay figure hands nothing on.
    """
    flights = latest_figures(tables.departures(spark, folder), "tail_number", "dep_delay")
    flights = flights.withColumn("aircraft", F.upper(F.trim("tail_number"))).where("aircraft != ''")
    return legs_of_days(flights.drop("tail_number"), rest_hours)


HANDED_ON_DELAY_SQL = with_ctes(DATA_LINES, PARSED).rstrip() + """,
flights AS (SELECT * FROM parsed WHERE flight_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY origin, carrier, flight_number, sched_ts ORDER BY exported_at DESC, source_file DESC, line_no DESC) = 1),
named AS (SELECT origin, carrier, flight_number, sched_ts, upper(trim(tail_number)) AS aircraft,
    CASE WHEN dep_delay IS NOT NULL AND NOT isnan(dep_delay) THEN greatest(dep_delay, 0) END AS delay_min
  FROM flights WHERE trim(tail_number) <> ''),
ordered AS (SELECT *, lag(sched_ts) OVER w AS last_ts, lag(delay_min) OVER w AS last_min, row_number() OVER w AS k
  FROM named WINDOW w AS (PARTITION BY aircraft ORDER BY sched_ts, origin, carrier, flight_number)),
split AS (SELECT *, last_ts IS NULL OR sched_ts - last_ts > INTERVAL 8 HOUR AS rested,
    CASE WHEN delay_min IS NULL THEN NULL WHEN last_ts IS NULL OR sched_ts - last_ts > INTERVAL 8 HOUR THEN 0.0
      ELSE least(delay_min, coalesce(last_min, 0)) END AS inherited_min FROM ordered)
SELECT origin, carrier, flight_number, sched_ts, aircraft,
  k - max(CASE WHEN rested THEN k END) OVER w + 1 AS leg, delay_min, inherited_min, delay_min - inherited_min AS new_min,
  k - max(CASE WHEN coalesce(inherited_min, 0) = 0 THEN k END) OVER w AS late_legs
FROM split WINDOW w AS (PARTITION BY aircraft ORDER BY k)"""
