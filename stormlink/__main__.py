"""Command line: ``python -m stormlink <job> --tables FOLDER [options]``.

Jobs:
  prepare    combine raw departure export CSVs (--exports) into one headerless table and clean
             a raw weather CSV (--weather), writing both under --out
  build      match departures to weather and save a training set (prints its path, size, sample)
  train      holdout comparison of linear, lasso and ridge on a saved set
  validate   K-fold cross-validation of one model type
  sweep      cross-validate linear, and lasso and ridge over a penalty grid, on shared folds

``build`` reads a tables folder or what ``prepare`` wrote (--prepared); the model jobs read a
saved set of the tables folder or the folder that ``build`` printed (--set).

The tables folder holds ``departures``, ``weather_events`` and ``stored_examples`` as Parquet.
Results of ``train``, ``validate`` and ``sweep`` are printed and, with ``--out``, written as Parquet.
"""

from __future__ import annotations

import argparse
import json

from stormlink.plans import models, stored, training
from stormlink.session import build_session
from stormlink.sources.departures import read_export_files, write_combined_csv
from stormlink.sources.weather import clean_weather, read_weather_csv, write_weather_csv


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stormlink")
    parser.add_argument("job", choices=["prepare", "build", "train", "validate", "sweep"])
    parser.add_argument("--tables", help="folder with the input tables")
    parser.add_argument("--prepared", help="build: folder that prepare wrote, instead of --tables")
    parser.add_argument("--set", help="train, validate, sweep: folder of a set that build saved, instead of --tables")
    parser.add_argument("--exports", help="prepare: folder of raw departure export CSV files")
    parser.add_argument("--weather", help="prepare: raw weather CSV file or folder (with header)")
    parser.add_argument("--master", help="Spark master; the default is what spark-submit or the configuration says")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--run-dir", help="saved set to use (default: the newest)")
    parser.add_argument("--keep-unmatched", action="store_true", help="build: keep departures without weather")
    parser.add_argument("--model", default="LIN_REG", choices=["LIN_REG", "LASSO_REG", "RIDGE_REG"])
    parser.add_argument("--reg-param", type=float, default=0.1)
    parser.add_argument("--iterations", type=int, default=10000)
    parser.add_argument("--folds", type=int, default=4)
    parser.add_argument("--seed", type=int, default=5)
    parser.add_argument("--split", type=float, default=0.8)
    parser.add_argument("--subset", type=float, default=1.0)
    parser.add_argument("--no-intercept", action="store_true", help="validate, sweep: fit without an intercept")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.job == "prepare":
        if not (args.exports and args.weather and args.out):
            parser.error("prepare needs --exports, --weather and --out")
        combined = write_combined_csv(
            read_export_files(spark, args.exports).drop("source_file"), f"{args.out}/{training.COMBINED_DEPARTURES}"
        )
        cleaned = write_weather_csv(clean_weather(read_weather_csv(spark, args.weather)), f"{args.out}/{training.CLEANED_WEATHER}")
        print(json.dumps({"combined_departures": combined, "cleaned_weather": cleaned}))
        return
    if args.job == "build":
        if bool(args.tables) == bool(args.prepared):
            parser.error("build needs either --tables or --prepared")
        build = training.build_from_prepared if args.prepared else training.build_training_set_job
        res = build(spark, args.prepared or args.tables, keep_unmatched=args.keep_unmatched, out_base=args.out)
        print(json.dumps({"path": res.path, "rows": res.rows, "sample": res.sample}, default=str, indent=1))
        return
    if bool(args.tables) == bool(args.set):
        parser.error(f"{args.job} needs either --tables or --set")
    source = stored.built_set(spark, args.set) if args.set else stored.stored_set(spark, args.tables, args.run_dir, keep_id=True)
    stored.log_unknown_values(source, args.set or args.run_dir or "the newest set")
    rows = models.encoded(source)
    if args.job == "train":
        df = models.compare_on_holdout(spark, rows, args.split, args.iterations, args.reg_param, args.subset, args.seed)
    else:
        grid = models.single_grid(args.model, args.reg_param) if args.job == "validate" else models.sweep_grid()
        df = models.cross_validate(spark, rows, grid, args.folds, args.seed, args.iterations, not args.no_intercept, args.subset)
    df.show(100, truncate=False)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
