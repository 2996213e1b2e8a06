"""Jobs over saved training sets: loading, counting, exporting, sampling and splitting.

A saved set is the group of ``stored_examples`` records sharing a ``run_dir``. Jobs that work
on one set take ``run_dir``; by default they use the newest set (greatest epoch suffix).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlink import tables
from stormlink.functions.vocab import NO_EVENT, SEVERITIES, WEATHER_TYPES, encode_features
from stormlink.operators import sampling
from stormlink.plans.sql_parts import FEATURES, NEWEST_RUN, STORED, with_ctes
from stormlink.session import new_output_path
from stormlink.sources.csv_text import EXACT_TEXT
from stormlink.sources.stored import (
    TRAINING_COLUMNS, keep_parsed, parse_stored, rejected_stored, with_parsed_value, write_key_value_csv,
)

log = logging.getLogger(__name__)

# Columns that identify a single stored record: its content, and its number among equal records.
RECORD_ID = ("__record", "__copy")
DEFAULT_SEED = 5


def records(spark: SparkSession, folder: str) -> DataFrame:
    """All stored records, each with an identity that doesn't depend on how files hold them.

    Equal records are counted first and then numbered by unfolding the count.
    """
    counted = tables.stored_examples(spark, folder).groupBy("run_dir", "label", "value").agg(F.count(F.lit(1)).alias("__n"))
    record = F.concat_ws("|", F.col("label").cast("string"), "value")
    return counted.select("run_dir", "label", "value", record.alias("__record"), F.explode(F.sequence(F.lit(1).cast("bigint"), "__n")).alias("__copy"))


def newest_run_dir(spark: SparkSession, folder: str) -> str:
    """The saved set with the greatest epoch suffix (ties: greatest name)."""
    suffix = F.regexp_extract("run_dir", r"(\d+)$", 1)
    row = (
        tables.stored_examples(spark, folder).select("run_dir").distinct()
        .orderBy(F.when(suffix != "", suffix.cast("bigint")).desc_nulls_last(), F.desc("run_dir")).limit(1).first()
    )
    if row is None:
        raise ValueError("there are no saved training sets")
    return row["run_dir"]


def stored_set(spark: SparkSession, folder: str, run_dir: str | None = None, keep_id: bool = False) -> DataFrame:
    """Parsed training rows of one saved set (repeats kept)."""
    target = run_dir or newest_run_dir(spark, folder)
    recs = (records if keep_id else tables.stored_examples)(spark, folder).filter(F.col("run_dir") == F.lit(target))
    return keep_parsed(with_parsed_value(recs), [*TRAINING_COLUMNS, *(RECORD_ID if keep_id else ())])


def built_set(spark: SparkSession, path: str) -> DataFrame:
    """Training rows of the set that a build saved under ``path``, identified like stored records.

    Rows without a label can't train or test a model and are left out.
    """
    rows = spark.read.parquet(path).where("label IS NOT NULL").groupBy(*TRAINING_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
    record = F.to_json(F.struct(*(F.col(c).cast("string") for c in TRAINING_COLUMNS)))
    return rows.select(*TRAINING_COLUMNS, record.alias("__record"), F.explode(F.sequence(F.lit(1).cast("bigint"), "__n")).alias("__copy"))


def load_stored_set_with_rejects(spark: SparkSession, folder: str, run_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(typed rows, records that do not parse) of one saved set."""
    target = run_dir or newest_run_dir(spark, folder)
    recs = tables.stored_examples(spark, folder).filter(F.col("run_dir") == F.lit(target))
    return parse_stored(recs).drop("run_dir"), rejected_stored(recs)


def load_stored_training_set(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Typed training rows of one saved set; records that don't parse are written to a table of rejects."""
    rows, rejects = load_stored_set_with_rejects(spark, folder, run_dir)
    path = new_output_path(spark, "stored_rejects")
    rejects.write.parquet(path)
    log.info("records that don't parse are in %s", path)
    return rows


def labelled_points(spark: SparkSession, folder: str) -> DataFrame:
    """(run_dir, label, features) for every parsed record of every saved set."""
    parsed = parse_stored(tables.stored_examples(spark, folder))
    return parsed.select("run_dir", "label", encode_features("wx_type", "severity", "precip").alias("features"))


def mean_delay_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved set: rows, mean label and the RMSE of always predicting the mean."""
    parsed = parse_stored(tables.stored_examples(spark, folder))
    return parsed.groupBy("run_dir").agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("mean_label"),
        F.sqrt(F.var_pop("label")).alias("baseline_rmse"),
    )


def training_set_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved set: all records, parsed, rejected and unmatched (type and severity ``None``)."""
    recs = with_parsed_value(tables.stored_examples(spark, folder))
    unmatched = F.col("parsed") & (F.col("wx_type") == NO_EVENT) & (F.col("severity") == NO_EVENT)
    return recs.groupBy("run_dir").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("parsed").alias("parsed"),
        F.count_if(~F.col("parsed")).alias("rejected"),
        F.count_if(unmatched).alias("unmatched"),
    )


def weather_values(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Weather types and severities of training rows, counted, and whether the encoder knows them.

    ``status`` is ``known``, ``absent`` for the mark of unmatched departures, or ``unknown``:
    such values encode as zeros, so a model trained on the set can't tell them apart.
    """
    fields = F.array(*(F.struct(F.lit(name).alias("field"), F.col(name).alias("value")) for name in ("wx_type", "severity")))
    counts = rows.select(*by, F.inline(fields)).groupBy(*by, "field", "value").agg(F.count(F.lit(1)).alias("rows"))
    known = F.when(F.col("field") == "wx_type", F.col("value").isin(*WEATHER_TYPES)).otherwise(F.col("value").isin(*SEVERITIES))
    return counts.withColumn("status", F.when(known, "known").when(F.col("value") == NO_EVENT, "absent").otherwise("unknown"))


def saved_set_weather_values(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`weather_values` of each saved set."""
    return weather_values(parse_stored(tables.stored_examples(spark, folder)), ["run_dir"])


def log_unknown_values(rows: DataFrame, name: str) -> list[str]:
    """Log the most frequent weather values that the encoder doesn't know; returns the log lines."""
    unknown = weather_values(rows).where("status = 'unknown'")
    lines = [f"{r.field} {r.value!r}: {r.rows} records" for r in unknown.orderBy(F.desc("rows"), "field", "value").limit(20).collect()]
    for line in lines:
        log.warning("%s holds an unknown value, %s", name, line)
    return lines


def warn_of_unknown_values(spark: SparkSession, folder: str, run_dir: str | None = None) -> list[str]:
    """:func:`log_unknown_values` of one saved set."""
    target = run_dir or newest_run_dir(spark, folder)
    return log_unknown_values(stored_set(spark, folder, target), target)


def export_training_csv(spark: SparkSession, folder: str, run_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write one saved set as ``key,value`` CSV with a header; returns the CSV read back."""
    target = run_dir or newest_run_dir(spark, folder)
    recs = tables.stored_examples(spark, folder).filter(F.col("run_dir") == F.lit(target))
    path = write_key_value_csv(recs.select(F.col("label").alias("key"), "value"), out_dir or new_output_path(spark, "training_csv"))
    schema = T.StructType([T.StructField("key", T.DoubleType()), T.StructField("value", T.StringType())])
    return spark.read.schema(schema).options(**EXACT_TEXT).option("header", "true").csv(path)


def preview_sample(spark: SparkSession, folder: str, k: int = 5, seed: int = DEFAULT_SEED, run_dir: str | None = None) -> DataFrame:
    """The set's size and ``min(k, n)`` rows drawn at random without replacement."""
    rows = stored_set(spark, folder, run_dir)
    picked, n = sampling.preview(rows, k, seed, list(TRAINING_COLUMNS))
    log.info("saved set has %d rows", n)
    return picked


def bernoulli_subset(spark: SparkSession, folder: str, fraction: float = 0.25, seed: int = DEFAULT_SEED, run_dir: str | None = None) -> DataFrame:
    """Each row kept independently with probability ``fraction``."""
    rows = stored_set(spark, folder, run_dir, keep_id=True)
    return sampling.bernoulli(rows, fraction, seed, RECORD_ID).select(*TRAINING_COLUMNS)


def holdout_split(spark: SparkSession, folder: str, fraction: float = 0.8, seed: int = DEFAULT_SEED, run_dir: str | None = None) -> DataFrame:
    """Every row with role ``train`` (probability ``fraction``) or ``test``."""
    rows = stored_set(spark, folder, run_dir, keep_id=True)
    return sampling.random_roles(rows, fraction, seed, RECORD_ID).select(*TRAINING_COLUMNS, "role")


def exact_size_split(spark: SparkSession, folder: str, test_fraction: float = 0.2, seed: int = 42, run_dir: str | None = None) -> DataFrame:
    """The first ``ceil(test_fraction * n)`` rows of a seeded shuffle are ``test``."""
    rows = stored_set(spark, folder, run_dir, keep_id=True)
    split = sampling.exact_size_split(rows, test_fraction, seed, list(TRAINING_COLUMNS), RECORD_ID)
    return split.select(*TRAINING_COLUMNS, "role")


def seeded_permutation(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, run_dir: str | None = None) -> DataFrame:
    """A distinct random position per row; seed -1 draws (and reports) a seed below 100000."""
    used = sampling.resolve_seed(seed)
    rows = stored_set(spark, folder, run_dir, keep_id=True)
    perm = sampling.permutation(rows, used, list(TRAINING_COLUMNS), RECORD_ID)
    return perm.select(*TRAINING_COLUMNS, "position", F.lit(used).cast("bigint").alias("seed"))


def assign_folds(spark: SparkSession, folder: str, k: int = 4, seed: int = DEFAULT_SEED, run_dir: str | None = None) -> DataFrame:
    """Seeded positions and folds of ``ceil(n/k)`` rows, the last fold taking the rest."""
    rows = stored_set(spark, folder, run_dir, keep_id=True)
    folds = sampling.assign_folds(rows, k, seed, list(TRAINING_COLUMNS), RECORD_ID)
    return folds.select(*TRAINING_COLUMNS, "position", "fold")


def fold_train_test_rows(
    spark: SparkSession, folder: str, fold: int = 0, k: int = 4, seed: int = DEFAULT_SEED, run_dir: str | None = None
) -> DataFrame:
    """Rows of fold ``fold`` as ``test`` and all others as ``train``."""
    if not 0 <= fold < k:
        raise ValueError(f"fold must be in [0, {k})")
    rows = stored_set(spark, folder, run_dir, keep_id=True)
    folds = sampling.assign_folds(rows, k, seed, list(TRAINING_COLUMNS), RECORD_ID)
    role = F.when(F.col("fold") == fold, F.lit("test")).otherwise(F.lit("train"))
    return folds.select(*TRAINING_COLUMNS, "fold", role.alias("role"))


# --- DuckDB statements of what the jobs above return -------------------------------------



LOADED_SET_SQL = with_ctes(STORED, NEWEST_RUN) + """SELECT label, airport, sched_ts, wx_type, severity, precip
FROM stored WHERE parsed AND run_dir = (SELECT run_dir FROM newest)"""

LABELLED_POINTS_SQL = with_ctes(STORED) + f"SELECT run_dir, label, {FEATURES} AS features FROM stored WHERE parsed"

BASELINE_SQL = with_ctes(STORED) + """SELECT run_dir, count(*) AS n, avg(label) AS mean_label,
  sqrt(var_pop(label)) AS baseline_rmse FROM stored WHERE parsed GROUP BY run_dir"""

SET_COUNTS_SQL = with_ctes(STORED) + """SELECT run_dir, count(*) AS records, count(*) FILTER (WHERE parsed) AS parsed,
  count(*) FILTER (WHERE NOT parsed) AS rejected,
  count(*) FILTER (WHERE parsed AND wx_type = 'None' AND severity = 'None') AS unmatched
FROM stored GROUP BY run_dir"""

KEY_VALUE_EXPORT_SQL = with_ctes(NEWEST_RUN) + """SELECT label AS key, value FROM stored_examples
WHERE run_dir = (SELECT run_dir FROM newest)"""
