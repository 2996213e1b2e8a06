"""Weather seen beyond a single event: storms across airports, peaks, and weather at stations near by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlink import tables
from stormlink.functions.times import epoch_seconds, micros_between
from stormlink.operators.components import components
from stormlink.operators.running import with_running
from stormlink.operators.sphere import finite, positions_within
from stormlink.plans.matching import MATCH, with_nearest_event
from stormlink.plans.sql_parts import DATA_LINES, PARSED, WEATHER, nearest_ctes, weather_cte, with_ctes
from stormlink.sources.departures import parse_departures
from stormlink.sources.weather import parse_weather

PLACE = ("lat", "lng")
SPELL_KEY = (*PLACE, "wx_type")


def spells(events: DataFrame) -> DataFrame:
    """Each start of ``events`` at a position, by type, with the unbroken spell of weather that it belongs to.

    A spell lasts while at least one event of its type is in progress; ``spell`` is its start. Equal
    starts collapse to the longest event first, so a busy station adds a row for each moment only.
    """
    starts = events.groupBy(*SPELL_KEY, "start_ts").agg(F.max("end_ts").alias("end_ts"), F.min("wx_id").alias("wx_id")).withColumn("date", F.to_date("start_ts"))
    reached = with_running(starts, SPELL_KEY, "date", ["start_ts"], {"until": ("max", F.col("end_ts"))}, before=True)
    fresh = F.when(F.col("until").isNull() | (F.col("start_ts") >= F.col("until")), F.col("start_ts"))
    return with_running(reached, SPELL_KEY, "date", ["start_ts"], {"spell": ("max", fresh)}).drop("date", "until")


def spell_links(spells: DataFrame, km: float) -> DataFrame:
    """Links ``(u, v)`` between spells of one type that overlap in time at positions at most ``km`` apart.

    ``spells`` holds the position, ``wx_type``, ``start_ts``, ``end_ts`` and ``node``. Of two that overlap,
    one is in progress when the other starts. Each spell's start is therefore looked up among the
    spells of every position near by. They never overlap at one position, so the last one to start
    is the only candidate, and links grow with the spells rather than with their pairs.
    """
    places = spells.select(*PLACE).distinct()
    near = positions_within(places, places, km).where("lat != other_lat or lng != other_lng").drop("km")
    own = F.struct("start_ts", "end_ts", "node")
    guests = spells.join(near, list(PLACE)).select(
        F.col("other_lat").alias("lat"), F.col("other_lng").alias("lng"), "wx_type", "start_ts", F.lit(1).alias("guest"), "node",
        F.lit(None).cast(spells.select(own.alias("own")).schema["own"].dataType).alias("own"))
    rows = spells.select(*SPELL_KEY, "start_ts", F.lit(0).alias("guest"), "node", own.alias("own")).unionByName(guests)
    found = with_running(rows.withColumn("date", F.to_date("start_ts")), SPELL_KEY, "date", ["start_ts", "guest"], {"host": ("max", F.col("own"))})
    return found.where("guest = 1 and host.end_ts > start_ts").select(F.col("host.node").alias("u"), F.col("node").alias("v"))


def with_storms(events: DataFrame, km: float = 100.0) -> DataFrame:
    """Add ``storm_id``, the least ``wx_id`` of all events that overlaps connect with this one.

    Two events are linked if they are of one type, in progress at the same moment and at most
    ``km`` apart. Events that don't end after they start, or lack a number, a type or a finite
    position, stay alone.
    """
    able = finite(*PLACE) & (F.col("end_ts") > F.col("start_ts")) & F.col("wx_id").isNotNull() & F.col("wx_type").isNotNull()
    starts = tables.kept_table(spells(events.where(able)), "spell_starts")
    whole = starts.groupBy(*SPELL_KEY, F.col("spell").alias("start_ts")).agg(F.max("end_ts").alias("end_ts"), F.min("wx_id").alias("node"))
    whole = tables.kept_table(whole, "spells")
    storms = components(spell_links(whole, km))
    named = whole.join(storms, "node", "left").select(*SPELL_KEY, F.col("start_ts").alias("spell"), F.coalesce("component", "node").alias("storm"))
    members = starts.join(named, [*SPELL_KEY, "spell"]).select(*SPELL_KEY, "start_ts", "storm").withColumn("able", F.lit(True))
    tagged = events.withColumn("able", able)
    return tagged.join(members, [*SPELL_KEY, "start_ts", "able"], "left").withColumn("storm_id", F.coalesce("storm", "wx_id")).drop("able", "storm")


def storm_tracks(spark: SparkSession, folder: str, km: float = 100.0) -> DataFrame:
    """Every event with the storm it belongs to, and the storm's start, events and airports."""
    events = parse_weather(tables.weather_events(spark, folder), also=PLACE).select("wx_id", "wx_type", "airport", "start_ts", "end_ts", *PLACE)
    events = tables.kept_table(with_storms(events, km), "storm_events")
    # Airports are counted in two steps, so a storm of many events is never in one task.
    by_airport = events.where("storm_id is not null").groupBy("storm_id", "airport").agg(F.min("start_ts").alias("first"), F.count(F.lit(1)).alias("n"))
    storms = by_airport.groupBy("storm_id").agg(
        F.min("first").alias("storm_start"), F.sum("n").alias("storm_events"), F.count("airport").alias("storm_airports"))
    alone = {"storm_start": F.col("start_ts"), "storm_events": F.lit(1), "storm_airports": F.lit(1)}  # an event without a number
    return events.join(storms, "storm_id", "left").select(
        "wx_id", "storm_id", "wx_type", "airport", "start_ts", "end_ts", *(F.coalesce(name, value).cast(storms.schema[name].dataType).alias(name) for name, value in alone.items()))


def peak_weather_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """The most events in progress at once at each airport, when that was first so, and for how long in all.

    Starts add one and ends take one away. Changes at one moment are added up before they are
    shuffled, and the running number is carried from day to day.
    """
    events = parse_weather(tables.weather_events(spark, folder)).where("end_ts > start_ts")
    change = lambda time, n: F.struct(F.col(time).alias("at"), F.lit(n).alias("change"))
    changes = events.select("airport", F.inline(F.array(change("start_ts", 1), change("end_ts", -1))))
    changes = changes.groupBy("airport", "at").agg(F.sum("change").alias("change")).where("change != 0").withColumn("date", F.to_date("at"))
    numbers = with_running(changes, ["airport"], "date", ["at"], {"peak": ("sum", F.col("change"))})
    stretches = with_running(numbers, ["airport"], "date", ["at"], {"until": ("min", F.col("at"))}, before=True, backwards=True)
    minutes = micros_between(F.col("at"), F.col("until")) / 60_000_000
    by_number = stretches.where("peak > 0").groupBy("airport", "peak").agg(F.min(F.struct("at", "until")).alias("first"), F.sum(minutes).alias("minutes"))
    best = by_number.groupBy("airport").agg(F.max(F.struct("peak", "first", "minutes")).alias("best"))
    return best.select(
        "airport", "best.peak", F.col("best.first.at").alias("first_start"), F.col("best.first.until").alias("first_end"), F.col("best.minutes").alias("peak_minutes"))


def nearest_elsewhere(moments: DataFrame, events: DataFrame, km: float = 100.0) -> DataFrame:
    """For ``(origin, sched_ts)``, the event starting within the hour at the nearest other airport that has one.

    ``events`` holds ``wx_id``, ``airport``, ``start_ts`` and a finite position; an airport lies where its
    event with the least ``wx_id`` does. Of the events that start near an origin at one moment only the
    nearest is kept. So a moment meets a few hours' distinct start times, whatever the number of events.
    """
    homes = events.groupBy(F.col("airport").alias("origin")).agg(F.min_by(F.struct(*PLACE), "wx_id").alias("home")).select("origin", "home.*")
    near = positions_within(homes.select(*PLACE).distinct(), events.select(*PLACE).distinct(), km)
    near = homes.join(near, list(PLACE)).select("origin", F.col("other_lat").alias("lat"), F.col("other_lng").alias("lng"), "km")
    starts = (
        events.groupBy("airport", *PLACE, "start_ts").agg(F.min("wx_id").alias("wx_id")).join(near, list(PLACE)).where("airport != origin")
        .groupBy("origin", "start_ts").agg(F.min(F.struct("km", "wx_id", F.col("airport").alias("station"))).alias("event"))
    )
    hour = lambda time, add: F.floor((epoch_seconds(time) + add) / 3600)
    starts = starts.withColumn("hour", F.explode(F.sequence(hour("start_ts", -3600), hour("start_ts", 3600))))
    apart = F.abs(micros_between(F.col("start_ts"), F.col("sched_ts")))
    pairs = moments.withColumn("hour", hour("sched_ts", 0)).join(starts, ["origin", "hour"]).where((apart < 3_600_000_000) & (F.year("start_ts") == F.year("sched_ts")))
    best = F.struct("event.km", apart.alias("apart"), "event.wx_id", "event.station")
    return pairs.groupBy("origin", "sched_ts").agg(F.min(best).alias("best")).select("origin", "sched_ts", "best.wx_id", "best.station", "best.km")


def nearby_station_weather(spark: SparkSession, folder: str, km: float = 100.0) -> DataFrame:
    """Departure lines without weather of their own airport within the hour, with that of the nearest other station."""
    events = parse_weather(tables.weather_events(spark, folder), also=PLACE)
    lines = parse_departures(tables.departures(spark, folder), ("source_file", "line_no", "origin", "sched_ts"))
    own = with_nearest_event(lines.select("origin", "sched_ts").distinct(), events.select("wx_id", "airport", "start_ts", "end_ts"), how="left")
    found = nearest_elsewhere(own.where(F.col(MATCH).isNull()).select("origin", "sched_ts"), events.where(finite(*PLACE)), km)
    return lines.join(found, ["origin", "sched_ts"]).select("source_file", "line_no", "origin", "sched_ts", "wx_id", "station", "km")


PEAK_WEATHER_SQL = with_ctes(WEATHER).rstrip() + """,
ev AS (SELECT airport, start_ts, end_ts FROM wx WHERE end_ts > start_ts),
changes AS (SELECT airport, t, sum(d) AS d FROM (SELECT airport, start_ts AS t, 1 AS d FROM ev UNION ALL SELECT airport, end_ts, -1 FROM ev) GROUP BY ALL HAVING sum(d) <> 0),
numbers AS (SELECT airport, t, sum(d) OVER w AS n, lead(t) OVER w AS until FROM changes WINDOW w AS (PARTITION BY airport ORDER BY t))
SELECT airport, n AS peak, min(t) AS first_start, min(until) AS first_end, sum(epoch_us(until) - epoch_us(t)) / 60e6 AS peak_minutes
FROM numbers GROUP BY airport, n QUALIFY row_number() OVER (PARTITION BY airport ORDER BY n DESC) = 1"""

NEARBY_WEATHER_SQL = with_ctes(DATA_LINES, PARSED, weather_cte(), nearest_ctes(how="left")).rstrip() + """,
placed AS (SELECT replace(airport_code, 'K', '') AS airport, CAST(substr(event_id, 3) AS BIGINT) AS wx_id, lat, lng FROM weather_events WHERE isfinite(lat) AND isfinite(lng)),
located AS (SELECT e.wx_id, e.airport, e.start_ts, p.lat, p.lng FROM ev e JOIN placed p USING (wx_id)),
homes AS (SELECT airport AS origin, min_by(lat, wx_id) AS lat, min_by(lng, wx_id) AS lng FROM located GROUP BY ALL),
near AS (SELECT * FROM (SELECT h.origin, l.wx_id, l.airport AS station, l.start_ts,
    2 * 6371 * asin(sqrt(least(1, pow(sin(radians(l.lat - h.lat) / 2), 2) + cos(radians(h.lat)) * cos(radians(l.lat)) * pow(sin(radians(l.lng - h.lng) / 2), 2)))) AS km
  FROM homes h JOIN located l ON h.origin <> l.airport) WHERE km <= 100)
SELECT source_file, line_no, b.origin, sched_ts, n.wx_id, station, km
FROM best b JOIN near n ON n.origin = b.origin AND abs(epoch_us(n.start_ts) - epoch_us(sched_ts)) < 3600000000 AND year(n.start_ts) = year(sched_ts)
WHERE b.wx_id IS NULL
QUALIFY row_number() OVER (PARTITION BY rid ORDER BY km, abs(epoch_us(n.start_ts) - epoch_us(sched_ts)), n.wx_id) = 1"""

STORM_TRACKS_SQL = "WITH RECURSIVE " + with_ctes(WEATHER).removeprefix("WITH ").rstrip() + """,
events AS (SELECT wx.*, lat, lng FROM wx JOIN (SELECT CAST(substr(event_id, 3) AS BIGINT) AS wx_id, lat, lng FROM weather_events) USING (wx_id)
  WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL),
able AS (SELECT * FROM events WHERE end_ts > start_ts AND isfinite(lat) AND isfinite(lng)),
links AS (SELECT a.wx_id AS u, b.wx_id AS v FROM able a JOIN able b ON a.wx_type = b.wx_type AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts AND a.wx_id <> b.wx_id
  WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) <= 100),
reached AS (SELECT wx_id AS event, wx_id AS other FROM events UNION SELECT event, v FROM reached JOIN links ON u = other),
storms AS (SELECT event AS wx_id, min(other) AS storm_id FROM reached GROUP BY event)
SELECT wx_id, storm_id, wx_type, airport, start_ts, end_ts, min(start_ts) OVER w AS storm_start, count(*) OVER w AS storm_events, count(DISTINCT airport) OVER w AS storm_airports
FROM events JOIN storms USING (wx_id) WINDOW w AS (PARTITION BY storm_id)"""
