"""Aircraft days, storms, peaks and nearby stations on crowded tables made up for these tests."""

import math
import random
from datetime import datetime, timedelta

import pytest

from stormlink.operators.components import components
from stormlink.plans import aircraft, storms
from stormlink.sources.departures import DATA_SCHEMA
from stormlink.sources.weather import RAW_SCHEMA

from sqlcheck import duck_rows, same_rows

START = datetime(2017, 12, 30)


def crowded_weather(n: int, seed: int) -> list[tuple]:
    """Overlapping events at a few stations, some of them odd: no position, no length, equal times."""
    draw = random.Random(seed)
    stations = [("KAAA", 40.0, -100.0), ("KBBB", 40.5, -100.4), ("KCCC", 41.2, -100.4), ("KDDD", 44.0, -100.0), ("KEEE", 40.0, -100.0), ("KFFF", 40.0, None), ("KGGG", math.nan, 3.0)]
    rows = []
    for i in range(n):
        code, lat, lng = draw.choice(stations)
        start = START + timedelta(minutes=10 * draw.randrange(900))
        end = start + timedelta(minutes=10 * draw.choice([-1, 0, 1, 2, 3, 6]))
        rows.append((f"W-{n - i}", draw.choice(["Rain", "Snow"]), "Light", str(start), str(end), 0.1, "US/Central", code, lat, lng, "x", None, "NE", None))
    return rows


def departures(n: int, seed: int) -> list[tuple]:
    """Flights of a few aircraft, one of which has half of all flights."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        when = START + timedelta(minutes=5 * draw.randrange(2500))
        tail = draw.choice(["N1", "n1 ", "N1", "N2", "N3", None, "  "])
        delay = draw.choice([None, math.nan, -4.0, 0.0, 3.0, 12.5, 40.0])
        own = {"carrier": "XX", "flight_date": f"{when:%m/%d/%Y}", "sched_time": f"{when:%H:%M}", "flight_number": float(i % 40), "tail_number": tail, "dep_delay": delay}
        rows.append((f"{draw.choice(['AAA', 'BBB', 'DDD'])}_x.csv", i, START, *(own.get(f.name) for f in DATA_SCHEMA.fields)))
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("crowded"))
    schema = "source_file string, line_no int, exported_at timestamp_ntz, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DATA_SCHEMA.fields)
    spark.createDataFrame(crowded_weather(500, 3), RAW_SCHEMA).coalesce(1).write.parquet(f"{path}/weather")
    spark.createDataFrame(departures(1500, 4), schema).coalesce(1).write.parquet(f"{path}/departures")
    return path


@pytest.fixture
def crowded(folder, monkeypatch, spark):
    """The tables above in place of a data folder's."""
    from stormlink import tables

    monkeypatch.setattr(tables, "read_table", lambda spark, where, name: spark.read.parquet(f"{where}/{name.removesuffix('_events')}"))
    return folder


@pytest.mark.parametrize("job, sql", [
    (aircraft.handed_on_delay, aircraft.HANDED_ON_DELAY_SQL), (storms.storm_tracks, storms.STORM_TRACKS_SQL),
    (storms.peak_weather_by_airport, storms.PEAK_WEATHER_SQL), (storms.nearby_station_weather, storms.NEARBY_WEATHER_SQL),
])
def test_crowded_tables_match_their_statement(spark, crowded, job, sql):
    files = sql.replace("FROM departures", f"FROM read_parquet('{crowded}/departures/*.parquet')").replace("FROM weather_events", f"FROM read_parquet('{crowded}/weather/*.parquet')")
    rows = job(spark, crowded).collect()
    assert len(rows) > 2
    assert same_rows(rows, duck_rows(None, files))[0]


def test_a_worked_day(spark):
    at = lambda h: datetime(2018, 5, 1) + timedelta(hours=h)
    legs = [(at(6), 10.0), (at(8), 25.0), (at(10), 5.0), (at(12), 0.0), (at(14), None), (at(16), 7.0), (at(25), 9.0)]
    flights = spark.createDataFrame([("AAA", "XX", 1, t, "N1", d) for t, d in legs], "origin string, carrier string, flight_number bigint, sched_ts timestamp_ntz, aircraft string, dep_delay double")
    got = [tuple(r)[5:] for r in aircraft.legs_of_days(flights).orderBy("sched_ts").collect()]
    assert got == [(1, 10, 0, 10, 0), (2, 25, 10, 15, 1), (3, 5, 5, 0, 2), (4, 0, 0, 0, 0), (5, None, None, None, 0), (6, 7, 0, 7, 0), (1, 9, 0, 9, 0)]


def test_a_long_chain_is_one_component(spark):
    edges = [(i, i + 1) for i in range(100)] + [(300, 200), (200, 200), (200, 300)]
    got = dict(components(spark.createDataFrame(edges, "u int, v int")).collect())
    assert got == {i: 0 for i in range(101)} | {200: 200, 300: 200}
