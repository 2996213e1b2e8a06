"""Weather events near airports, in UTC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlink.functions.codes import CODE_RULES
from stormlink.functions.times import ISO_SECONDS, parse_iso_seconds
from stormlink.functions.vocab import SEVERITIES, WEATHER_TYPES
from stormlink.sources.csv_text import EXACT_TEXT, UNTRIMMED

# The 14 raw columns, in file order.
RAW_COLUMNS = (
    "event_id", "wx_type", "severity", "start_time", "end_time", "precip", "time_zone", "airport_code",
    "lat", "lng", "city", "county", "state", "zip_code",
)
RAW_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c in {"precip", "lat", "lng"} else T.StringType())
        for c in RAW_COLUMNS
    ]
)
EVENT_ID = r"^W-(\d+)$"


def event_number(event_id: Column | str = "event_id") -> Column:
    """The whole number after ``W-``, or null."""
    c = F.col(event_id) if isinstance(event_id, str) else event_id
    return F.when(c.rlike(EVENT_ID), F.substring(c, 3, 1 << 20).try_cast("bigint"))


def parse_weather(raw: DataFrame, code_rule: str = "every_k", also: Sequence[str] = ()) -> DataFrame:
    """Typed events whose start and end both parse.

    ``airport`` comes from the station code by ``code_rule``: ``every_k`` removes every ``K``
    (the historical behaviour), ``prefix`` removes only the ``K`` of a four-character code.
    An event that ends before it starts is kept. ``also`` names raw columns to carry along.
    """
    to_airport = CODE_RULES[code_rule]
    return (
        raw.select(
            event_number("event_id").alias("wx_id"),
            to_airport("airport_code").alias("airport"),
            "wx_type",
            "severity",
            parse_iso_seconds("start_time").alias("start_ts"),
            parse_iso_seconds("end_time").alias("end_ts"),
            "precip",
            "time_zone",
            *also,
        )
        .filter(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
    )


def clean_weather(raw: DataFrame) -> DataFrame:
    """All 14 columns with every ``K`` removed from the station code."""
    return raw.select(
        *[CODE_RULES["every_k"]("airport_code").alias(c) if c == "airport_code" else F.col(c) for c in RAW_COLUMNS]
    )


def weather_problems(raw: DataFrame) -> DataFrame:
    """One ``(event_id, problem)`` row per rule an event breaks."""
    start = parse_iso_seconds("start_time")
    end = parse_iso_seconds("end_time")
    checks = [
        ("bad_time", start.isNull() | end.isNull()),
        ("end_before_start", start.isNotNull() & end.isNotNull() & (end < start)),
        ("unknown_type", ~F.coalesce(F.col("wx_type").isin(*WEATHER_TYPES), F.lit(False))),
        ("unknown_severity", ~F.coalesce(F.col("severity").isin(*SEVERITIES), F.lit(False))),
        ("null_precip", F.col("precip").isNull()),
    ]
    flagged = F.array(*[F.when(test, F.lit(name)) for name, test in checks])
    return (
        raw.select("event_id", F.explode(F.array_compact(flagged)).alias("problem"))
    )


def read_weather_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read raw (with header) or cleaned (headerless) weather CSV by position."""
    return spark.read.schema(RAW_SCHEMA).options(**(UNTRIMMED if header else EXACT_TEXT)).option("header", str(header).lower()).csv(path)


def write_weather_csv(df: DataFrame, path: str, header: bool = False) -> str:
    df.select(*RAW_COLUMNS).write.mode("errorifexists").options(**EXACT_TEXT).option("header", str(header).lower()).csv(path)
    return path


__all__ = ["ISO_SECONDS", "parse_weather", "clean_weather", "weather_problems", "read_weather_csv"]
