"""Text kept exactly, layout-independent samples, complete streams and complete reports."""

import math
import shutil

import pytest
from pyspark.sql import functions as F

from stormlink.functions.times import parse_iso_seconds
from stormlink.operators.latest import latest_per_key
from stormlink.plans import flights, models, stored, weather
from stormlink.session import build_session
from stormlink.sources.stored import parse_stored, python_float_text
from stormlink.streaming.daily_totals import counted_lines, daily_totals, run_daily_totals

ODD_TEXTS = (" lead", "trail ", "", None, 'say "x"', "back\\slash", "two\nlines", "a,b", "\t", '\\"')


def test_csv_jobs_keep_texts(spark, data_dir, tmp_path):
    events = spark.read.parquet(f"{data_dir}/sf0.001/weather_events.parquet").limit(len(ODD_TEXTS)).collect()
    rows = [{**r.asDict(), "county": t, "wx_type": t or "Rain"} for r, t in zip(events, ODD_TEXTS, strict=True)]
    schema = spark.read.parquet(f"{data_dir}/sf0.001/weather_events.parquet").schema
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "weather_events.parquet"))
    back = weather.clean_weather_events(spark, str(tmp_path))
    assert sorted(map(repr, (r.county for r in back.collect()))) == sorted(map(repr, ODD_TEXTS))

    records = [("set_1", 0.5, t) for t in ODD_TEXTS if t is not None]
    spark.createDataFrame(records, "run_dir string, label double, value string").write.parquet(str(tmp_path / "stored_examples.parquet"))
    assert sorted(r.value for r in stored.export_training_csv(spark, str(tmp_path)).collect()) == sorted(t for *_, t in records)


def test_combined_exports_keep_texts(spark, data_dir, tmp_path):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/departures.parquet").where("flight_date IS NOT NULL")
    rows = [{**r.asDict(), "tail_number": t} for r, t in zip(raw.limit(len(ODD_TEXTS)).collect(), ODD_TEXTS, strict=True)]
    spark.createDataFrame(rows, raw.schema).write.parquet(str(tmp_path / "departures.parquet"))
    back = flights.combine_departure_exports(spark, str(tmp_path))
    assert sorted(map(repr, (r.tail_number for r in back.collect()))) == sorted(map(repr, ODD_TEXTS))


def test_samples_ignore_file_layout(spark, data_dir, tmp_path):
    table = spark.read.parquet(f"{data_dir}/sf0.001/stored_examples.parquet")
    table.repartition(5, "value").sortWithinPartitions("label").write.parquet(str(tmp_path / "stored_examples.parquet"))
    for job in (stored.bernoulli_subset, stored.holdout_split):
        first, second = (sorted(map(repr, job(spark, folder).collect())) for folder in (f"{data_dir}/sf0.001", str(tmp_path)))
        assert first == second and first


def test_totals_count_late_exports_and_table_folders(spark, data_dir, tmp_path):
    table = spark.read.parquet(f"{data_dir}/sf0.001/departures.parquet")
    middle = table.agg(F.expr("percentile_approx(unix_micros(cast(exported_at as timestamp)), 0.5)")).first()[0]
    newer = F.expr(f"unix_micros(cast(exported_at as timestamp)) > {middle}")
    folder, out, mark = tmp_path / "tables", str(tmp_path / "out"), str(tmp_path / "mark")
    table.where(newer).repartition(2).write.parquet(str(folder / "departures_1.parquet"))
    run_daily_totals(spark, str(folder), out, mark)
    # The older half lands after a restart, with some lines of the newer half again.
    table.where(~newer).union(table.where(newer).limit(50)).write.parquet(str(tmp_path / "older"))
    shutil.move(tmp_path / "older", folder / "departures_2.parquet")
    got = run_daily_totals(spark, str(folder), out, mark)
    want = daily_totals(counted_lines(table))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_strict_times_and_numbers(spark):
    times = spark.createDataFrame([("2016-01-01 10:00:60",), ("2016-01-01 10:00:59\n",), ("2016-01-01 10:00:59",)], "t string")
    assert [r[0] is not None for r in times.select(parse_iso_seconds("t")).collect()] == [False, False, True]
    value = "('ATL', '2016-01-08 14:20:00', 'Storm', 'Light', {})"
    records = spark.createDataFrame([(0.0, value.format(x)) for x in ("nan", "inf", "np.float64(nan)", "0.5")], "label double, value string")
    assert [r.precip for r in parse_stored(records).collect()] == [0.5]
    numbers = spark.createDataFrame([(x,) for x in (0.0005, 0.00002, 0.03, 3.0, 12000000.0)], "x double")
    assert [r[0] for r in numbers.select(python_float_text(F.col("x"))).collect()] == ["0.0005", "0.00002", "0.03", "3.0", "12000000.0"]


def test_constant_labels_have_no_r2(spark, tmp_path):
    value = "('ATL', '2016-01-08 14:20:00', '{}', 'Light', {})"
    rows = [("set_1", 1.1, value.format(("Storm", "Rain", "Snow")[k % 3], k / 100)) for k in range(90)]
    spark.createDataFrame(rows, "run_dir string, label double, value string").write.parquet(str(tmp_path / "stored_examples.parquet"))
    found = models.holdout_model_comparison(spark, str(tmp_path), iterations=50).collect()
    assert found and all(r.r2 is None and math.isfinite(r.mse) for r in found)


def test_session_keeps_given_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.master
    same = build_session()
    assert (same.conf.get("spark.sql.shuffle.partitions"), same.sparkContext.master) == before


def test_values_that_the_encoder_does_not_know(spark, tmp_path):
    value = "('ATL', '2016-01-08 14:20:00', '{}', '{}', 0.0)"
    kinds = [("Rain", "Light"), ("Rain", "Light"), ("rain", "Rain"), ("None", "None"), ("", "UNK")]
    rows = [("set_1", 0.0, value.format(*k)) for k in kinds] + [("set_1", 0.0, "cut sh")]
    spark.createDataFrame(rows, "run_dir string, label double, value string").write.parquet(str(tmp_path / "stored_examples.parquet"))
    found = {tuple(r)[1:] for r in stored.saved_set_weather_values(spark, str(tmp_path)).collect()}
    assert found == {
        ("wx_type", "Rain", 2, "known"), ("wx_type", "rain", 1, "unknown"), ("wx_type", "None", 1, "absent"), ("wx_type", "", 1, "unknown"),
        ("severity", "Light", 2, "known"), ("severity", "Rain", 1, "unknown"), ("severity", "None", 1, "absent"), ("severity", "UNK", 1, "known"),
    }
    assert len(stored.warn_of_unknown_values(spark, str(tmp_path))) == 3


@pytest.mark.parametrize("delays", [(5.0, 9.0), (9.0, 5.0)])
def test_latest_row_does_not_depend_on_the_order_of_equal_exports(spark, delays):
    rows = spark.createDataFrame([("a", 1, d) for d in delays], "flight string, exported int, delay double").coalesce(1)
    assert [tuple(r) for r in latest_per_key(rows, ["flight"], ["exported"]).collect()] == [("a", 1, 9.0)]
