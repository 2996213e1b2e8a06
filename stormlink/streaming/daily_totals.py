"""Per airport and day flight counts and weather-delay totals, maintained as lines stream in.

A file may be appended twice, days or months apart. Each micro-batch therefore drops the lines
that earlier batches have committed, by ``(source_file, line_no)``, and commits the rest; the
totals are the sums over all committed lines. Lines count however late they were exported, and
no state is kept between batches but the committed lines themselves. Progress lives in the
checkpoint folder: a restarted query resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlink.session import new_output_path
from stormlink.sources import versioned
from stormlink.sources.departures import data_lines, with_schedule
from stormlink.streaming.sources import departure_stream

LINE_KEY = ("source_file", "line_no")
LINES_SCHEMA = "source_file string, line_no int, origin string, flight_day date, weather_delay double"


def counted_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose schedule parses, one for each file and line number, reduced to what is totalled."""
    parsed = with_schedule(data_lines(lines)).filter(F.col("sched_ts").isNotNull())
    return parsed.select(*LINE_KEY, "origin", F.to_date("sched_ts").alias("flight_day"), "weather_delay").dropDuplicates([*LINE_KEY])


def daily_totals(lines: DataFrame) -> DataFrame:
    """Flights and weather delay for each airport and day of :func:`counted_lines`."""
    return lines.groupBy("origin", "flight_day").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("weather_delay") > 0).alias("weather_delayed"),
        F.sum("weather_delay").alias("weather_delay_minutes"),
    )


def _committed_lines(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """Lines committed by all batches, or by those before batch ``before``."""
    paths = [c.path for c in versioned.one_per_version(spark, out_dir) if before is None or c.version < before]
    return spark.read.schema(LINES_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], LINES_SCHEMA)


def run_daily_totals(spark: SparkSession, folder: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Process every available line (``availableNow``) and return the totals table.

    A replayed batch compares its lines with earlier batches only, so it commits equal rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = _committed_lines(spark, out_dir, batch_id).select(*LINE_KEY)
        path = versioned.write_attempt(counted_lines(batch).join(earlier, [*LINE_KEY], "left_anti"), out_dir, f"batch={batch_id}")
        versioned.commit(spark, out_dir, batch_id, None, path)

    query = (
        departure_stream(spark, folder)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return daily_totals(_committed_lines(spark, out_dir))


def stream_daily_delay_totals(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output_path(spark, "daily_delay_totals")
    return run_daily_totals(spark, folder, out, out + "_checkpoint")
