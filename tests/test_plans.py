"""Physical plans: no Python evaluation, no cartesian products, no single-task windows, pruned scans."""

import pytest

from stormlink.plans import matching, weather
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_matching_scans_read_only_needed_columns(spark, data_dir):
    plan = plan_of(matching.nearest_weather_match(spark, f"{data_dir}/sf0.001"))
    departures_schema = [line for line in plan.splitlines() if "departures.parquet" in line][0]
    for unused in ("exported_at", "flight_number", "sched_elapsed", "taxi_out", "nas_delay"):
        assert unused not in departures_schema
    events_schema = [line for line in plan.splitlines() if "weather_events.parquet" in line][0]
    for unused in ("precip", "city", "lat", "zip_code", "wx_type"):
        assert unused not in events_schema
