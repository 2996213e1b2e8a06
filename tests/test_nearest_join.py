"""The nearest-time join: every tie rule, the year rule, and a brute-force comparison."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stormlink.operators.asof import nearest_join

DEP = "dep_id long, airport string, t timestamp_ntz"
EV = "wx_id long, airport string, start_ts timestamp_ntz, end_ts timestamp_ntz"
NOON = datetime(2016, 6, 1, 12, 0, 0)


def at(hms: str) -> datetime:
    h, m, s = map(int, hms.split(":"))
    return NOON.replace(hour=h, minute=m, second=s)


def match_one(spark, events):
    """Match the single noon departure against events given as 'start-end' strings."""
    deps = spark.createDataFrame([(1, "ATL", NOON)], DEP)
    rows = [(i, "ATL", at(e.split("-")[0]), at(e.split("-")[1])) for i, e in enumerate(events)]
    evs = spark.createDataFrame(rows, EV)
    out = nearest_join(deps, evs, "airport", "t", "start_ts", tie_break=("end_ts", "wx_id"), how="left")
    return out.select(F.col("match.wx_id")).first()[0]


CASES = [
    ("same instant", ["12:00:00-12:30:00"], 0),
    ("just inside before", ["11:00:01-11:30:00"], 0),
    ("just inside after", ["12:59:59-13:30:00"], 0),
    ("exactly one hour before", ["11:00:00-11:30:00"], None),
    ("exactly one hour after", ["13:00:00-13:30:00"], None),
    ("equal distance", ["12:30:00-13:00:00", "11:30:00-11:45:00"], 1),
    ("later event is nearer", ["11:20:00-11:45:00", "12:10:00-13:00:00"], 1),
    ("same earlier start greatest end", ["11:30:00-13:00:00", "11:30:00-11:45:00"], 0),
    ("same later start least end", ["12:30:00-14:00:00", "12:30:00-12:45:00"], 1),
    ("both at instant least end", ["12:00:00-13:00:00", "12:00:00-12:15:00"], 1),
    ("identical earlier greatest id", ["11:30:00-11:45:00", "11:30:00-11:45:00"], 1),
    ("identical later least id", ["12:30:00-12:45:00", "12:30:00-12:45:00"], 0),
    ("in progress but started long ago", ["09:00:00-15:00:00"], None),
]


@pytest.mark.parametrize("name,events,expected", CASES, ids=[c[0] for c in CASES])
def test_tie_rules(spark, name, events, expected):
    assert match_one(spark, events) == expected


def test_other_airport_new_year_and_sharing(spark):
    deps = spark.createDataFrame(
        [
            (1, "ATL", datetime(2016, 12, 31, 23, 50)),
            (2, "ATL", datetime(2016, 6, 1, 12, 0)),
            (3, "ATL", datetime(2016, 6, 1, 12, 5)),
            (4, "BOS", datetime(2016, 6, 1, 12, 0)),
        ],
        DEP,
    )
    evs = spark.createDataFrame(
        [
            (10, "ATL", datetime(2017, 1, 1, 0, 5), datetime(2017, 1, 1, 1, 0)),
            (11, "ATL", datetime(2016, 6, 1, 12, 2), datetime(2016, 6, 1, 13, 0)),
            (12, "JFK", datetime(2016, 6, 1, 12, 0), datetime(2016, 6, 1, 13, 0)),
        ],
        EV,
    )
    same_year = nearest_join(deps, evs, "airport", "t", "start_ts", tie_break=("end_ts", "wx_id"), how="left")
    got = {r.dep_id: r.wx_id for r in same_year.select("dep_id", "match.wx_id").collect()}
    assert got == {1: None, 2: 11, 3: 11, 4: None}
    any_year = nearest_join(deps, evs, "airport", "t", "start_ts", tie_break=("end_ts", "wx_id"), same_year=False)
    got = {r.dep_id: r.wx_id for r in any_year.select("dep_id", "match.wx_id").collect()}
    assert got == {1: 10, 2: 11, 3: 11}


def brute_force(deps, evs, tol=timedelta(hours=1)):
    out = {}
    for d_id, d_ap, t in deps:
        pred = max(((s, e, i) for i, ap, s, e in evs if ap == d_ap and s < t and s.year == t.year), default=None)
        succ = min(((s, e, i) for i, ap, s, e in evs if ap == d_ap and s >= t and s.year == t.year), default=None)
        best = None
        if pred and (succ is None or t - pred[0] <= succ[0] - t):
            best, dist = pred, t - pred[0]
        elif succ:
            best, dist = succ, succ[0] - t
        out[d_id] = best[2] if best and dist < tol else None
    return out


@pytest.mark.parametrize("seed,bucket_minutes", [(1, 60), (2, 360), (3, 10)])
def test_matches_brute_force_on_a_coarse_grid(spark, seed, bucket_minutes):
    rng = random.Random(seed)
    base = datetime(2016, 12, 31, 20, 0)
    grid = [base + timedelta(minutes=10 * k) for k in range(60)]  # crosses New Year; ties are common
    deps = [(i, rng.choice("AB"), rng.choice(grid)) for i in range(150)]
    evs = []
    for i in range(80):
        s = rng.choice(grid)
        evs.append((i, rng.choice("AB"), s, s + timedelta(minutes=rng.choice([0, 10, 30]))))
    got_df = nearest_join(
        spark.createDataFrame(deps, DEP).repartition(3),
        spark.createDataFrame(evs, EV).repartition(2),
        "airport", "t", "start_ts", tie_break=("end_ts", "wx_id"), how="left", bucket_minutes=bucket_minutes,
    )
    got = {r.dep_id: r.wx_id for r in got_df.select("dep_id", "match.wx_id").collect()}
    assert got == brute_force(deps, evs)


def test_plan_has_no_cartesian_product_or_python(spark):
    deps = spark.createDataFrame([(1, "ATL", NOON)], DEP)
    evs = spark.createDataFrame([(0, "ATL", NOON, NOON)], EV)
    plan = nearest_join(deps, evs, "airport", "t", "start_ts", tie_break=("end_ts", "wx_id"))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" in plan


def test_distances_ignore_the_session_time_zone(spark):
    # 2016-03-13 02:00 does not exist in New York; wall-clock distances must not care.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        deps = spark.createDataFrame([(1, "ATL", datetime(2016, 3, 13, 3, 10))], DEP)
        evs = spark.createDataFrame([(0, "ATL", datetime(2016, 3, 13, 1, 50), datetime(2016, 3, 13, 4, 0))], EV)
        out = nearest_join(deps, evs, "airport", "t", "start_ts", tie_break=("end_ts", "wx_id"), how="left")
        assert out.select("match.wx_id").first()[0] is None  # 80 minutes apart on the wall clock
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_copied_lines_are_matched_once_per_key(spark):
    from pyspark.sql import types as T

    from stormlink.plans.matching import match_weather
    from stormlink.sources.departures import DATA_SCHEMA
    from stormlink.sources.weather import RAW_SCHEMA

    dep_schema = T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
         T.StructField("exported_at", T.TimestampNTZType())] + DATA_SCHEMA.fields
    )
    blank = {f.name: None for f in dep_schema.fields}

    def line(no, date, clock):
        row = dict(blank, source_file="ATL_made_up.csv", line_no=no, exported_at=datetime(2017, 1, 1),
                   carrier="AA", flight_date=date, sched_time=clock, weather_delay=1.0)
        return tuple(row[f.name] for f in dep_schema.fields)

    # Made-up lines: one line copied many times (a file loaded over and over) and one other line.
    rows = [line(9, "06/01/2016", "12:00")] * 3000 + [line(10, "06/01/2016", "15:00")]
    deps = spark.createDataFrame(rows, dep_schema)
    ev_blank = {f.name: None for f in RAW_SCHEMA.fields}
    ev = dict(ev_blank, event_id="W-7", wx_type="Rain", severity="Light", start_time="2016-06-01 12:20:00",
              end_time="2016-06-01 13:00:00", precip=0.1, time_zone="US/Eastern", airport_code="KATL")
    events = spark.createDataFrame([tuple(ev[f.name] for f in RAW_SCHEMA.fields)], RAW_SCHEMA)
    out = match_weather(deps, events, how="left")
    got = out.groupBy("line_no", F.col("wx.wx_id").alias("wx_id")).count().collect()
    assert {(r.line_no, r.wx_id, r["count"]) for r in got} == {(9, 7, 3000), (10, None, 1)}
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.index("HashAggregate") > plan.index("Window")  # keys are deduplicated below the window


def test_property_against_brute_force(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    base = datetime(2016, 12, 31, 22, 0)
    minute = st.integers(min_value=0, max_value=300).map(lambda m: base + timedelta(minutes=m))
    airport = st.sampled_from(["A", "B", None])
    deps_st = st.lists(st.tuples(airport, st.one_of(minute, st.none())), min_size=1, max_size=25)
    evs_st = st.lists(st.tuples(airport, minute, st.integers(min_value=0, max_value=90)), min_size=0, max_size=25)

    @settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(deps_st, evs_st)
    def check(deps_raw, evs_raw):
        deps = [(i, ap, t) for i, (ap, t) in enumerate(deps_raw)]
        evs = [(i, ap, s, s + timedelta(minutes=d)) for i, (ap, s, d) in enumerate(evs_raw)]
        got_df = nearest_join(
            spark.createDataFrame(deps, DEP), spark.createDataFrame(evs, EV), "airport", "t", "start_ts",
            tie_break=("end_ts", "wx_id"), how="left", bucket_minutes=30,
        )
        got = {r.dep_id: r.wx_id for r in got_df.select("dep_id", "match.wx_id").collect()}
        valid_deps = [d for d in deps if d[1] is not None and d[2] is not None]
        valid_evs = [e for e in evs if e[1] is not None]
        want = {d[0]: None for d in deps} | brute_force(valid_deps, valid_evs)
        assert got == want

    check()


def test_distances_are_compared_without_taking_intervals_apart(spark):
    times = spark.sql("SELECT 'a' AS k, timestamp_ntz'2018-03-11 02:30:00' AS t")
    joined = nearest_join(times, times, "k", "t", "t")
    assert joined.collect()[0].match.t == joined.collect()[0].t
    assert "extract" not in joined._jdf.queryExecution().optimizedPlan().toString().lower()
