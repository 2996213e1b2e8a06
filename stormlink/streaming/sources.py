"""Streaming reads of the departure lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormlink import tables


def departure_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Departure lines of ``folder`` as a stream: every Parquet file or table folder named
    ``departures*``, including those that land later (schema taken from what is present)."""
    pattern = f"{folder.rstrip('/')}/{tables.DEPARTURES}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(pattern).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)
