"""Departure-statistics exports.

An export file covers one origin airport and one calendar year. Its lines arrive as rows of
the ``departures`` table (``source_file``, ``line_no``, ``exported_at`` and the 17 data
columns) or as raw CSV files with a preamble, a header and a footer. The footer's first cell
starts with ``" SOURCE"`` (with the leading space); a data cell reading ``"SOURCE: ..."``
without the space is a real row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlink.functions.codes import origin_from_file
from stormlink.functions.times import US_DATE, parse_us_schedule
from stormlink.operators.rows import keep_where
from stormlink.sources.csv_text import EXACT_TEXT, UNTRIMMED

FOOTER_PREFIX = " SOURCE"
EXPORT_NAME_MARK = "Detailed_Statistics_Departures"

# The 17 data columns of an export line, in file order.
DATA_COLUMNS = (
    "carrier", "flight_date", "flight_number", "tail_number", "dest", "sched_time", "actual_time",
    "sched_elapsed", "actual_elapsed", "dep_delay", "wheels_off", "taxi_out", "carrier_delay",
    "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay",
)
_STRING_DATA = {"carrier", "flight_date", "tail_number", "dest", "sched_time", "actual_time", "wheels_off"}
DATA_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType() if c in _STRING_DATA else T.DoubleType()) for c in DATA_COLUMNS]
)
DELAY_COLUMNS = ("carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay")

# Columns of a typed departure line.
TYPED_COLUMNS = (
    "source_file", "line_no", "exported_at", "origin", "carrier", "flight_number", "tail_number", "dest",
    "sched_ts", "dep_delay", "carrier_delay", "weather_delay", "nas_delay", "security_delay",
    "late_aircraft_delay",
)
# A flight is identified by these typed columns; re-exports repeat it with revised figures.
FLIGHT_KEY = ("origin", "carrier", "flight_number", "sched_ts")


def is_footer(df: DataFrame) -> Column:
    """True when any text cell of the line starts with the footer prefix."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    tests = [F.coalesce(F.col(c).startswith(FOOTER_PREFIX), F.lit(False)) for c in text_cols]
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def data_lines(raw: DataFrame) -> DataFrame:
    """Export lines without footers, tagged with ``origin`` from the file name."""
    return raw.filter(~is_footer(raw)).withColumn("origin", origin_from_file("source_file"))


def with_schedule(lines: DataFrame) -> DataFrame:
    """Add ``sched_ts`` (null when the date or time does not parse, hour 24 included)."""
    return lines.withColumn("sched_ts", parse_us_schedule("flight_date", "sched_time"))


def typed_lines(lines: DataFrame, columns: Sequence[str] = TYPED_COLUMNS) -> DataFrame:
    """Project scheduled data lines to typed departure columns."""
    return lines.select(*[F.col(c).cast("bigint").alias(c) if c == "flight_number" else F.col(c) for c in columns])


def parse_departures(raw: DataFrame, columns: Sequence[str] = TYPED_COLUMNS) -> DataFrame:
    """Typed departures: one row per data line whose schedule parses; repeats kept.

    ``columns`` (typed columns, or other data columns as they are) is what the caller needs;
    naming it keeps the Parquet scan down to the columns those depend on.
    """
    lines = typed_lines(with_schedule(data_lines(raw)), list(dict.fromkeys([*columns, "sched_ts"]))).withColumn("__ok", F.col("sched_ts").isNotNull())
    return keep_where(lines, "__ok", columns)


def quarantine_departures(raw: DataFrame) -> DataFrame:
    """Data lines that cannot enter a training set, each with its reason.

    ``bad_schedule`` when the schedule does not parse, otherwise ``missing_label`` when the
    weather delay (the model's label) is null.
    """
    lines = with_schedule(data_lines(raw))
    reason = (
        F.when(F.col("sched_ts").isNull(), F.lit("bad_schedule"))
        .when(F.col("weather_delay").isNull(), F.lit("missing_label"))
    )
    return (
        lines.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("source_file", "line_no", "flight_date", "sched_time", "reason")
    )


def combined_lines(raw: DataFrame) -> DataFrame:
    """The 17 data columns, untouched, plus ``origin``: the combined headerless layout."""
    only_exports = raw.filter(F.col("source_file").contains(EXPORT_NAME_MARK))
    return data_lines(only_exports).select(*DATA_COLUMNS, "origin")


def _number(column: str, fail: bool) -> Column:
    """The number in a text column; blank is null, and other text fails the job or becomes null."""
    text = F.nullif(F.trim(column), F.lit(""))
    value = text.try_cast("double")
    if not fail:
        return value
    wrong = F.raise_error(F.concat(F.lit(f"not a number in {column}: "), text)).cast("double")
    return F.when(text.isNotNull() & value.isNull(), wrong).otherwise(value)


def read_export_files(spark: SparkSession, directory: str, fail_on_bad_numbers: bool = True) -> DataFrame:
    """Scan raw export CSV files of one folder (not recursive).

    A data line with text where a number belongs fails the job that reads that column; without
    ``fail_on_bad_numbers`` the value becomes null.

    Only files whose name contains the export mark are read. Preamble, header and footer lines
    are dropped by shape: a data line has a date-shaped second field. Spark splits large
    files; the shape rule needs no line counting, so every split is read independently.
    """
    raw = (
        spark.read.schema(", ".join(f"{c} string" for c in DATA_COLUMNS))
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .options(**UNTRIMMED)
        .option("pathGlobFilter", f"*{EXPORT_NAME_MARK}*")
        .option("recursiveFileLookup", "false")
        .csv(directory)
        .withColumn("source_file", F.col("_metadata.file_name"))
    )
    lines = raw.filter(F.trim(F.col("flight_date")).rlike(US_DATE))
    typed = [F.col(c) if c in _STRING_DATA else _number(c, fail_on_bad_numbers).alias(c) for c in DATA_COLUMNS]
    return lines.select(*typed, "source_file", origin_from_file("source_file").alias("origin"))


def read_combined_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a combined headerless table (17 data columns and origin)."""
    schema = T.StructType(DATA_SCHEMA.fields + [T.StructField("origin", T.StringType())])
    return spark.read.schema(schema).options(**EXACT_TEXT).csv(path)


def as_raw_lines(combined: DataFrame) -> DataFrame:
    """Lines of a combined table in the layout of the ``departures`` table.

    A combined table doesn't say which file a line came from, so ``source_file`` holds the
    origin airport alone, and ``line_no`` and ``exported_at`` are null.
    """
    return combined.select(
        F.col("origin").alias("source_file"), F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("timestamp_ntz").alias("exported_at"), *DATA_COLUMNS,
    )


def write_combined_csv(lines: DataFrame, path: str) -> str:
    """Write the combined headerless table and return its path."""
    lines.write.mode("errorifexists").options(**EXACT_TEXT).csv(path)
    return path
