"""Parsing and formatting of departures, weather events and saved-set values."""

from datetime import datetime

from pyspark.sql import types as T

from stormlink.functions.codes import strip_every_k, strip_k_prefix
from stormlink.functions.times import parse_iso_seconds, parse_us_schedule
from stormlink.sources.departures import DATA_SCHEMA, data_lines, parse_departures, quarantine_departures
from stormlink.sources.stored import parse_stored, rejected_stored, stored_records
from stormlink.sources.weather import parse_weather, weather_problems


def test_schedule_parsing(spark):
    rows = [("1/2/2016", "4:54"), ("01/02/2016", "24:00"), ("2/30/2016", "10:00"), ("12/31/2017", "23:59"),
            (None, "10:00"), ("01/02/2016", "4:5"), ("x", "y")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(parse_us_schedule("d", "t")).collect()]
    assert got == [datetime(2016, 1, 2, 4, 54), None, None, datetime(2017, 12, 31, 23, 59), None,
                   datetime(2016, 1, 2, 4, 5), None]


def test_iso_parsing(spark):
    df = spark.createDataFrame([("2016-01-06 23:14:00",), ("2016-1-6 23:14:00",), (None,), ("2016-02-30 00:00:00",)], "s string")
    got = [r[0] for r in df.select(parse_iso_seconds("s")).collect()]
    assert got == [datetime(2016, 1, 6, 23, 14), None, None, None]


def test_station_codes(spark):
    df = spark.createDataFrame([("KATL",), ("K04V",), ("KJFK",), ("PHNL",), ("KAKB",), ("AKB",), ("K04",), ("kabc",)], "c string")
    every = [r[0] for r in df.select(strip_every_k("c")).collect()]
    prefix = [r[0] for r in df.select(strip_k_prefix("c")).collect()]
    assert every == ["ATL", "04V", "JF", "PHNL", "AB", "AB", "04", "kabc"]
    assert prefix == ["ATL", "04V", "JFK", "PHNL", "AKB", "AKB", "K04", "kabc"]


def _departure_rows(spark):
    # Made-up export lines for the test: a footer, a real "SOURCE:" row, a bad hour and a copy.
    schema = T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
         T.StructField("exported_at", T.TimestampNTZType())] + DATA_SCHEMA.fields
    )
    exp = datetime(2017, 1, 20)
    given = [
        ("ATL_x.csv", 9, exp, "AA", "01/01/2016", 139.0, "N1", "MIA", "04:54", 0.0),
        ("ATL_x.csv", 9, exp, "AA", "01/01/2016", 139.0, "N1", "MIA", "04:54", 0.0),
        ("ATL_x.csv", 10, exp, "SOURCE: revised", "1/2/2016", None, None, "BOS", "5:00", None),
        ("ATL_x.csv", 11, exp, "AA", "01/02/2016", 140.0, "N2", "BOS", "24:00", 1.0),
        ("ATL_x.csv", 12, exp, " SOURCE: made-up footer", None, None, None, None, None, None),
    ]
    names = ("source_file", "line_no", "exported_at", "carrier", "flight_date", "flight_number", "tail_number",
             "dest", "sched_time", "weather_delay")
    rows = [tuple(dict(zip(names, g)).get(f.name) for f in schema.fields) for g in given]
    return spark.createDataFrame(rows, schema)


def test_footers_schedules_and_quarantine(spark):
    raw = _departure_rows(spark)
    assert data_lines(raw).count() == 4
    typed = parse_departures(raw)
    assert sorted(r.line_no for r in typed.collect()) == [9, 9, 10]
    assert typed.filter("line_no = 10").first().flight_number is None
    q = {(r.line_no, r.reason) for r in quarantine_departures(raw).collect()}
    assert q == {(11, "bad_schedule"), (10, "missing_label")}


def test_weather_parsing_and_problems(spark):
    cols = "event_id string, wx_type string, severity string, start_time string, end_time string, precip double, time_zone string, airport_code string"
    rows = [
        ("W-1", "Snow", "Light", "2018-05-02 06:10:00", "2018-05-02 09:45:00", 0.0, "US/Pacific", "K12X"),
        ("W-2", "Hail", "Heavyy", "2017-09-11 10:00:00", "2017-09-11 11:30:00", None, "US/Eastern", "KATL"),
        ("W-3", " Rain", "Light", "2016-01-08 13:54:00", "2016-01-01 15:54:00", 0.1, "US/Eastern", "KATL"),
        ("W-4", "None", "UNK", "2016-01-08 13:54:00", None, 0.1, "US/Eastern", "KATL"),
    ]
    raw = spark.createDataFrame(rows, cols)
    parsed = {r.wx_id: r.airport for r in parse_weather(raw).collect()}
    assert parsed == {1: "12X", 2: "ATL", 3: "ATL"}
    problems = {(r.event_id, r.problem) for r in weather_problems(raw).collect()}
    assert problems == {
        ("W-2", "unknown_severity"), ("W-2", "null_precip"), ("W-3", "unknown_type"),
        ("W-3", "end_before_start"), ("W-4", "unknown_type"), ("W-4", "bad_time"),
    }


def test_stored_values_round_trip(spark):
    values = [
        "('ATL', '2016-01-08 14:20:00', 'Storm', 'Light', 0.0)",
        "('EBM', '2018-07-19 10:25:00', 'Cold', 'Moderate', np.float64(0.03))",
        "('SVY', '2016-11-03 13:35:00', 'None', 'None', 0.0)",
        "('RZX', '2017-07-26 0",  # made up: a value cut short
        "('RZX', '2017-07-26 01:00:00', ' Rain', 'light ', 12.5)",
    ]
    recs = spark.createDataFrame([("r", float(i), v) for i, v in enumerate(values)], "run_dir string, label double, value string")
    rows = parse_stored(recs).orderBy("label").collect()
    assert len(rows) == 4 and rejected_stored(recs).count() == 1
    assert rows[1].precip == 0.03 and rows[1].wx_type == "Cold"
    assert rows[3].wx_type == " Rain" and rows[3].severity == "light "
    again = stored_records(parse_stored(recs).drop("run_dir")).select("value").collect()
    assert {r.value for r in again} == {
        "('ATL', '2016-01-08 14:20:00', 'Storm', 'Light', 0.0)",
        "('EBM', '2018-07-19 10:25:00', 'Cold', 'Moderate', 0.03)",
        "('SVY', '2016-11-03 13:35:00', 'None', 'None', 0.0)",
        "('RZX', '2017-07-26 01:00:00', ' Rain', 'light ', 12.5)",
    }


def test_texts_of_times_ignore_the_session_time_zone(spark):
    from stormlink.functions.times import clock_text, datetime_text, month_text

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:58 on 12 March 2017 does not exist in New York; zone-less text must keep it.
        df = spark.sql("SELECT timestamp_ntz'2017-03-12 02:58:07' AS t UNION ALL SELECT CAST(NULL AS timestamp_ntz)")
        got = df.select(clock_text("t"), datetime_text("t"), month_text("t")).collect()
        assert tuple(got[0]) == ("02:58:07", "2017-03-12 02:58:07", "2017-03")
        assert tuple(got[1]) == (None, None, None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
