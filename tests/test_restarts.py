"""Incremental and streaming jobs survive stops: no line lost, none applied twice."""

from pyspark.sql import functions as F

from stormlink import tables
from stormlink.plans.flights import current_flights
from stormlink.plans.training import training_rows
from stormlink.streaming.daily_totals import counted_lines, daily_totals, run_daily_totals
from stormlink.streaming.incremental import ingest_all, ingest_run, run_marks
from stormlink.streaming.matching import run_stream_matching
from stormlink.streaming.revisions import run_flight_revisions
from stormlink.streaming.training_set import flight_rows, keep_training_set

from sqlcheck import norm
from sqlcheck import tables_in


def rows_of(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def test_ingest_resumes_after_a_stopped_run(spark, data_dir, tmp_path):
    raw = tables.departures(spark, tables_in(data_dir, "odd"))
    root = str(tmp_path / "flights")
    marks = run_marks(raw, 4)
    ingest_run(spark, raw, root, marks[0])
    ingest_run(spark, raw, root, marks[1], commit=False)  # stops before its commit
    final = ingest_all(spark, raw, root, marks)
    assert rows_of(final) == rows_of(current_flights(raw))
    again = ingest_all(spark, raw, root, marks)  # nothing left to do
    assert rows_of(again) == rows_of(final)


def test_daily_totals_restart_counts_each_line_once(spark, data_dir, tmp_path):
    folder = tables_in(data_dir, "odd")
    out, ckpt = str(tmp_path / "totals"), str(tmp_path / "ckpt")
    first = rows_of(run_daily_totals(spark, folder, out, ckpt))
    second = rows_of(run_daily_totals(spark, folder, out, ckpt))
    batch = rows_of(daily_totals(counted_lines(tables.departures(spark, folder))))
    assert first == batch and second == batch


def test_stream_matching_equals_batch_build(spark, data_dir, tmp_path):
    folder = tables_in(data_dir, "odd")
    got = run_stream_matching(spark, folder, str(tmp_path / "rows"), str(tmp_path / "ckpt"))
    want = training_rows(tables.departures(spark, folder), tables.weather_events(spark, folder))
    assert rows_of(got) == rows_of(want)
    assert got.filter(F.col("airport").isNull()).count() == 0


def test_a_replayed_batch_is_counted_once(spark, tmp_path):
    from stormlink.sources import versioned
    from stormlink.streaming.matching import read_training_table

    root = str(tmp_path / "rows")
    # Made-up training rows for the test.
    rows = spark.createDataFrame(
        [(1.0, "ATL", None, "Rain", "Light", 0.1)],
        "label double, airport string, sched_ts timestamp_ntz, wx_type string, severity string, precip double",
    )
    for _ in range(2):  # the same batch written and committed twice, as after a replay
        versioned.commit(spark, root, 0, None, versioned.write_attempt(rows, root, "batch=0"))
    versioned.write_attempt(rows, root, "batch=1")  # written, never committed: a stopped attempt
    assert read_training_table(spark, root).count() == 1


def test_runs_rewrite_only_touched_months(spark, data_dir, tmp_path):
    from stormlink.sources import versioned
    from stormlink.streaming.incremental import flight_lines

    raw = tables.departures(spark, tables_in(data_dir, "odd"))
    root = str(tmp_path / "flights")
    ingest_all(spark, raw, root, run_marks(raw, 4))
    history = versioned.commits(spark, root)
    lines = flight_lines(raw)
    reused = 0
    for prev, cur in zip(history, history[1:]):
        window = (F.col("exported_at") > F.lit(prev.mark).cast("timestamp_ntz")) & (
            F.col("exported_at") <= F.lit(cur.mark).cast("timestamp_ntz"))
        touched = {r[0] for r in lines.filter(window).select(F.date_format("sched_ts", "yyyy-MM")).distinct().collect()}
        rewritten = {p.rsplit("=", 1)[1] for p in cur.parts if p.startswith(cur.path)}
        assert rewritten == touched
        reused += sum(1 for p in cur.parts if not p.startswith(cur.path))
    assert reused > 0


def test_streams_pick_up_new_files_after_a_restart(spark, data_dir, tmp_path):
    import shutil

    src = tables_in(data_dir, "odd")
    folder = tmp_path / "landing"
    folder.mkdir()
    shutil.copy(f"{src}/weather_events.parquet", folder / "weather_events.parquet")
    raw = tables.departures(spark, src).toPandas()
    cut = raw["exported_at"].median()
    raw[raw["exported_at"] <= cut].to_parquet(folder / "departures-1.parquet", index=False, coerce_timestamps="us")
    later = raw[raw["exported_at"] > cut]

    rows_out, rows_ckpt = str(tmp_path / "rows"), str(tmp_path / "rows_ckpt")
    totals_out, totals_ckpt = str(tmp_path / "totals"), str(tmp_path / "totals_ckpt")
    run_stream_matching(spark, str(folder), rows_out, rows_ckpt)
    run_daily_totals(spark, str(folder), totals_out, totals_ckpt)
    later.to_parquet(folder / "departures-2.parquet", index=False, coerce_timestamps="us")  # a new export lands
    rows = run_stream_matching(spark, str(folder), rows_out, rows_ckpt)
    totals = run_daily_totals(spark, str(folder), totals_out, totals_ckpt)

    both = tables.departures(spark, src)
    assert rows_of(rows) == rows_of(training_rows(both, tables.weather_events(spark, src)))
    assert rows_of(totals) == rows_of(daily_totals(counted_lines(both)))


def test_revisions_are_reported_once_in_any_order(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()

    def land(name, day, delay, weather):
        # Made-up export lines of one flight for the test.
        spark.sql(f"""SELECT 'ATL_{name}.csv' AS source_file, 9 AS line_no, timestamp_ntz'2017-02-{day} 00:00:00' AS exported_at,
          'AA' AS carrier, '01/05/2017' AS flight_date, 7D AS flight_number, 'N1' AS tail_number, 'JFK' AS dest, '10:00' AS sched_time,
          '10:00' AS actual_time, 60D AS sched_elapsed, 60D AS actual_elapsed, {delay} AS dep_delay, '10:10' AS wheels_off, 5D AS taxi_out,
          0D AS carrier_delay, {weather} AS weather_delay, 0D AS nas_delay, 0D AS security_delay, 0D AS late_aircraft_delay
        """).toPandas().to_parquet(folder / f"departures-{name}-{day}.parquet", index=False, coerce_timestamps="us")

    def report():
        got = run_flight_revisions(spark, str(folder), str(tmp_path / "out"), str(tmp_path / "ckpt"))
        return sorted((r.exported_at.day, r.old_dep_delay, r.new_dep_delay, r.old_weather_delay, r.new_weather_delay) for r in got.collect())

    land("first", "01", "5D", "0D")
    land("third", "20", "5D", "0D")
    assert report() == []
    land("second", "10", "8D", "0D")  # late: it lies between two versions that are equal
    land("again", "20", "5D", "0D")  # the same version in another file
    there_and_back = [(10, 5.0, 8.0, 0.0, 0.0), (20, 8.0, 5.0, 0.0, 0.0)]
    assert report() == there_and_back
    assert report() == there_and_back
    land("fourth", "25", "5D", "CAST(NULL AS DOUBLE)")
    assert report() == [*there_and_back, (25, 5.0, 5.0, 0.0, None)]


def test_revision_stream_in_small_batches_equals_one_pass(spark, data_dir, tmp_path):
    src = tables_in(data_dir, "odd")
    folder = tmp_path / "landing"
    folder.mkdir()
    raw = tables.departures(spark, src).toPandas()
    for i in range(3):  # lines of all files in each part, so versions arrive out of order
        raw[i::3].to_parquet(folder / f"departures-{i}.parquet", index=False, coerce_timestamps="us")
    got = run_flight_revisions(spark, str(folder), str(tmp_path / "out"), str(tmp_path / "ckpt"), max_files_per_trigger=1)
    whole = run_flight_revisions(spark, src, str(tmp_path / "out2"), str(tmp_path / "ckpt2"))
    assert rows_of(got) == rows_of(whole) != []


def test_training_set_catches_up_after_a_stop_between_its_commits(spark, data_dir, tmp_path):
    src = tables_in(data_dir, "odd")
    raw, events = tables.departures(spark, src), tables.weather_events(spark, src)
    root, marks = str(tmp_path / "set"), run_marks(raw, 3)
    keep_training_set(spark, raw, events, root, marks[:1])
    ingest_run(spark, raw, f"{root}/flights", marks[1])  # stops before it renews the training set
    want = rows_of(flight_rows(current_flights(raw), events))
    assert rows_of(keep_training_set(spark, raw, events, root, marks)) == want
    assert rows_of(keep_training_set(spark, raw, events, root, marks)) == want
