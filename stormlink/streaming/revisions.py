"""Changes to flights' delay figures, reported as revised exports stream in.

The stream keeps a table with one row per flight and export time, the version's figures. Each
micro-batch merges its versions into the months they touch and commits. The changes are the
neighbouring versions of a flight whose figures differ. So a version that arrives late falls
into its place among the others, and a repeated line or a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormlink.plans.sql_parts import DATA_LINES, PARSED, with_ctes
from stormlink.session import new_output_path
from stormlink.sources import versioned
from stormlink.sources.departures import FLIGHT_KEY, parse_departures
from stormlink.streaming.incremental import merge_into_table, read_flights
from stormlink.streaming.sources import departure_stream

VERSION_KEY = (*FLIGHT_KEY, "exported_at")
FIGURES = ("dep_delay", "weather_delay")


def flight_versions(raw_departures: DataFrame) -> DataFrame:
    """Delay figures of each line that identifies a flight, with the line's file and number."""
    columns = (*VERSION_KEY, "source_file", "line_no", *FIGURES)
    return parse_departures(raw_departures, columns).filter(F.col("flight_number").isNotNull())


def changes(versions: DataFrame) -> DataFrame:
    """Versions whose figures differ from those of the flight's version before, with both figures.

    ``versions`` has one row per flight and export time. Null differs from a number, not from null.
    """
    in_order = Window.partitionBy(*FLIGHT_KEY).orderBy("exported_at")
    before = F.lag(F.struct(*FIGURES)).over(in_order)
    pairs = versions.select(*VERSION_KEY, F.struct(*FIGURES).alias("new"), before.alias("old")).where(F.col("old").isNotNull())
    return pairs.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        *VERSION_KEY, *(F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in FIGURES for side in ("old", "new"))
    )


def run_flight_revisions(
    spark: SparkSession, folder: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in every available line (``availableNow``) and return all changes so far."""

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_into_table(spark, flight_versions(batch), out_dir, key=VERSION_KEY)

    query = (
        departure_stream(spark, folder, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return changes(read_flights(spark, versioned.last_commit(spark, out_dir)))


def stream_flight_revisions(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output_path(spark, "flight_versions")
    return run_flight_revisions(spark, folder, out, out + "_checkpoint")


FIGURE_CHANGES_SQL = with_ctes(DATA_LINES, PARSED, """versions AS (
  SELECT * FROM parsed WHERE flight_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY origin, carrier, flight_number, sched_ts, exported_at
                             ORDER BY source_file DESC, line_no DESC) = 1)""", """pairs AS (
  SELECT *, row_number() OVER flight AS version, lag(dep_delay) OVER flight AS old_dep_delay,
    lag(weather_delay) OVER flight AS old_weather_delay
  FROM versions WINDOW flight AS (PARTITION BY origin, carrier, flight_number, sched_ts ORDER BY exported_at))""") + """
SELECT origin, carrier, flight_number, sched_ts, exported_at, old_dep_delay, dep_delay AS new_dep_delay,
  old_weather_delay, weather_delay AS new_weather_delay
FROM pairs WHERE version > 1
  AND (old_dep_delay IS DISTINCT FROM dep_delay OR old_weather_delay IS DISTINCT FROM weather_delay)"""
