"""Saved training sets: key/value records whose value is the text of a tuple.

A value reads ``('ATL', '2016-01-08 14:20:00', 'Storm', 'Light', 0.0)``: origin airport,
scheduled time, then the matched event's type, severity and precipitation. Some saved sets
spell the number ``np.float64(0.0)``. Values are parsed with a regular expression, never by
evaluating them, and records that do not parse (cut-short values, for instance) are set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormlink.functions.times import datetime_text, parse_iso_seconds
from stormlink.operators.rows import keep_where
from stormlink.sources.csv_text import EXACT_TEXT

_Q = r"'([^']*)'"
_NUM = r"(-?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)"
VALUE_PATTERN = rf"^\({_Q}, {_Q}, {_Q}, {_Q}, (?:np\.float64\({_NUM}\)|{_NUM})\)\z"

TRAINING_COLUMNS = ("label", "airport", "sched_ts", "wx_type", "severity", "precip")


_SEP = "\u0001"
# One regular-expression pass rewrites a well-formed value as its five fields joined by _SEP.
_CANONICAL = f"$1{_SEP}$2{_SEP}$3{_SEP}$4{_SEP}$5$6"


def with_parsed_value(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed tuple fields and ``parsed`` (true when the whole value is well formed).

    The regular expression runs once per row, unconditionally, into its own column; the
    fields are then cheap array lookups on it.
    """
    v = F.col(value_col)
    canon = records.withColumn("__f", F.split(F.regexp_replace(v, VALUE_PATTERN, _CANONICAL), _SEP))
    ok = (F.size("__f") == 5) & ~v.contains(_SEP)
    sched = parse_iso_seconds(F.when(ok, F.col("__f")[1]))
    precip = F.when(ok, F.col("__f")[4]).try_cast("double")
    return canon.select(
        *[F.col(c) for c in records.columns],
        F.when(ok, F.col("__f")[0]).alias("airport"),
        sched.alias("sched_ts"),
        F.when(ok, F.col("__f")[2]).alias("wx_type"),
        F.when(ok, F.col("__f")[3]).alias("severity"),
        precip.alias("precip"),
        F.coalesce(ok & sched.isNotNull() & precip.isNotNull(), F.lit(False)).alias("parsed"),
    )


def keep_parsed(parsed: DataFrame, cols) -> DataFrame:
    """Rows whose value parsed, projected to ``cols`` (the parse runs once per row)."""
    return keep_where(parsed, "parsed", cols)


def parse_stored(records: DataFrame, label_col: str = "label") -> DataFrame:
    """Typed training rows of the records whose value parses (repeats kept)."""
    extra = [c for c in ("run_dir",) if c in records.columns]
    parsed = with_parsed_value(records).withColumnRenamed(label_col, "label") if label_col != "label" else with_parsed_value(records)
    return keep_parsed(parsed, [*extra, "label", *TRAINING_COLUMNS[1:]])


def rejected_stored(records: DataFrame) -> DataFrame:
    """Records whose value does not parse, as stored."""
    return with_parsed_value(records).filter(~F.col("parsed")).select(*records.columns)


def python_float_text(x: Column) -> Column:
    """Shortest decimal text of a double with at least one fraction digit (``0.0``, ``0.0005``)."""
    plain = F.regexp_replace(x.try_cast("decimal(38,18)").cast("string"), "(\\.[0-9]+?)0+$", "$1")
    s = F.when(x.cast("string").contains("E"), F.coalesce(plain, x.cast("string"))).otherwise(x.cast("string"))
    return F.when(x.isNull(), F.lit("None")).when(s.contains(".") | s.contains("E") | s.contains("N") | s.contains("I"), s).otherwise(
        F.concat(s, F.lit(".0"))
    )


def format_value(airport: Column, sched_ts: Column, wx_type: Column, severity: Column, precip: Column) -> Column:
    """The tuple text of a training row."""
    return F.concat(
        F.lit("('"),
        airport,
        F.lit("', '"),
        datetime_text(sched_ts),
        F.lit("', '"),
        wx_type,
        F.lit("', '"),
        severity,
        F.lit("', "),
        python_float_text(precip),
        F.lit(")"),
    )


def stored_records(training: DataFrame) -> DataFrame:
    """``key`` (the label) and ``value`` (the tuple text) for each training row."""
    return training.select(
        F.col("label").alias("key"),
        format_value(F.col("airport"), F.col("sched_ts"), F.col("wx_type"), F.col("severity"), F.col("precip")).alias(
            "value"
        ),
    )


def write_stored_records(records: DataFrame, path: str) -> str:
    """Write key/value records to a new folder and return its path."""
    records.write.mode("errorifexists").parquet(path)
    return path


def write_key_value_csv(records: DataFrame, path: str) -> str:
    """Write ``key,value`` records as CSV with a header line; values with commas are quoted.

    Quotes inside values are doubled (RFC 4180), so other tools read the file as written.
    """
    records.select("key", "value").write.mode("errorifexists").options(**EXACT_TEXT).option("header", "true").csv(path)
    return path


def write_sequence_file(records: DataFrame, path: str) -> str:
    """Write key/value records as a Hadoop SequenceFile (double keys, text values).

    This is the format of older saved sets. DataFrames have no SequenceFile writer, so the
    records go through the RDD API (and Python serialisation): use it to hand sets to older
    tools, not on the main path, where Parquet is the format.
    """
    records.select("key", "value").rdd.map(lambda r: (float(r[0]), r[1])).saveAsSequenceFile(path)
    return path


def read_sequence_file(spark, path: str) -> DataFrame:
    """Read a SequenceFile of saved records back as ``label double, value string``."""
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.DoubleWritable", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(rdd, "label double, value string")
