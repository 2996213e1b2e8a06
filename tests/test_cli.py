"""The command line: cross-validation on a tables folder, and the way from raw CSV files to model metrics."""

import json

import pytest

from stormlink.__main__ import main


def test_validate_command(spark, data_dir, tmp_path, capsys):
    out = tmp_path / "cv"
    main(["validate", "--tables", f"{data_dir}/sf0.001", "--model", "RIDGE_REG", "--folds", "3", "--out", str(out)])
    assert "RIDGE_REG" in capsys.readouterr().out
    assert spark.read.parquet(str(out)).count() == 3


def test_from_raw_files_to_models(spark, tmp_path, capsys):
    # Made-up flights and events for the test: rain delays by 10 minutes, snow by 30.
    kinds = {"Rain": 10, "Snow": 30}
    header = "Detailed Statistics\nCarrier Code,Date (MM/DD/YYYY)\n"
    lines, events = [], ["EventId,Type,Severity,StartTime(UTC),EndTime(UTC),Precipitation(in),TimeZone,AirportCode,LocationLat,LocationLng,City,County,State,ZipCode"]
    for day in range(1, 29):
        for hour, (kind, delay) in zip((6, 15), kinds.items()):
            lines.append(f"ZZ,02/{day:02d}/2017,{day},N{day}QQ,DEN,{hour:02d}:20,{hour:02d}:20,90,90,{delay},{hour:02d}:40,10,0,{delay},0,0,0")
            events.append(f"W-{day * 100 + hour},{kind},Light,2017-02-{day:02d} {hour:02d}:05:00,2017-02-{day:02d} {hour:02d}:50:00,0.0,US/Eastern,KATL,33.6,-84.4,Town,County,GA,30301")
    # Nothing is near this flight, so the set leaves it out.
    lines.append("ZZ,03/05/2017,900,N900QQ,DEN,06:20,06:20,90,90,0,06:40,10,0,0,0,0,0")
    exports, clean = tmp_path / "exports", str(tmp_path / "clean")
    exports.mkdir()
    (exports / "ATL_Detailed_Statistics_Departures_2017.csv").write_text(header + "\n".join(lines) + "\n SOURCE: made-up footer\n")
    (tmp_path / "weather.csv").write_text("\n".join(events) + "\n")

    main(["prepare", "--exports", str(exports), "--weather", str(tmp_path / "weather.csv"), "--out", clean])
    capsys.readouterr()
    main(["build", "--prepared", clean, "--out", str(tmp_path / "sets")])
    built = json.loads(capsys.readouterr().out)
    assert built["rows"] == 56
    saved = spark.read.parquet(built["path"])
    assert {tuple(r) for r in saved.select("wx_type", "label", "airport").distinct().collect()} == {("Rain", 10.0, "ATL"), ("Snow", 30.0, "ATL")}

    for job, models in (("train", 3), ("validate", 1), ("sweep", 15)):
        out = str(tmp_path / job)
        main([job, "--set", built["path"], "--iterations", "2000", "--out", out])
        found = spark.read.parquet(out)
        assert found.select("model", "reg_param").distinct().count() == models
        assert all(r.rmse < 0.5 for r in found.where("model = 'LIN_REG'").collect())


def test_model_jobs_need_one_source(spark, tmp_path):
    for source in ([], ["--tables", "a", "--set", "b"]):
        with pytest.raises(SystemExit):
            main(["train", *source])
