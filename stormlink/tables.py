"""Reading the input tables of a data folder, and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormlink.session import new_output_path

DEPARTURES = "departures"
WEATHER_EVENTS = "weather_events"
STORED_EXAMPLES = "stored_examples"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def departures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DEPARTURES)


def weather_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WEATHER_EVENTS)


def stored_examples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STORED_EXAMPLES)


def kept_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    This cuts the lineage: later passes read the files, also after an executor is lost.
    """
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
