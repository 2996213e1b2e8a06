"""Matching departure lines to weather events as the lines stream in.

Events are a static table; departure lines arrive as a stream. Each micro-batch is matched
with the same window plan as the batch build; its training rows go to a new folder, which is
then committed under the batch id. The stream's checkpoint records finished batches; a batch
replayed after a restart is committed again with equal rows, and readers take one commit per
batch id, so the table holds every row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlink import tables
from stormlink.plans.training import TRAINING_COLUMNS, training_rows
from stormlink.session import new_output_path
from stormlink.sources import versioned

TRAINING_SCHEMA = (
    "label double, airport string, sched_ts timestamp_ntz, wx_type string, severity string, precip double"
)
from stormlink.streaming.sources import departure_stream


def run_stream_matching(
    spark: SparkSession, folder: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    events = tables.weather_events(spark, folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        path = versioned.write_attempt(training_rows(batch, events), out_dir, f"batch={batch_id}")
        versioned.commit(spark, out_dir, batch_id, None, path)

    query = (
        departure_stream(spark, folder, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_training_table(spark, out_dir)


def read_training_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The committed rows, one commit per micro-batch."""
    paths = [c.path for c in versioned.one_per_version(spark, out_dir)]
    if not paths:
        return spark.createDataFrame([], TRAINING_SCHEMA)
    return spark.read.parquet(*paths).select(*[F.col(c) for c in TRAINING_COLUMNS])


def stream_weather_matching(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output_path(spark, "streamed_training_rows")
    return run_stream_matching(spark, folder, out, out + "_checkpoint")
