"""Continuous ingest of landed feed files with Structured Streaming.

Every stream reads its landing location with a fixed schema (never inferred)
and keeps its progress in a checkpoint folder. After a stop or a crash, the
same call with the same checkpoint resumes at the first file not yet
committed:

* the turnstile and trip streams append typed rows through the file sink,
  whose commit log makes each micro-batch visible exactly once;
* the hourly link speed stream merges each micro-batch into the hourly table
  with an idempotent partition merge (``plans.maintain``), so a micro-batch
  replayed after a restart, or a reading landing again in a later month's
  file, is counted once, however late it arrives.

``run`` processes what has landed and returns (``availableNow``); a service
would pass a processing-time trigger instead and keep the query running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from metroflux.plans import maintain, ridership, trips
from metroflux.session import stage_path
from metroflux.sources import sinks
from metroflux.sources.feeds import not_header, trip_records
from metroflux.functions import parse
from metroflux.sources.tables import LINK_SCHEMA, TRIP_SCHEMA, TURNSTILE_SCHEMA, table_path

#: Files in a micro-batch of a stream that only appends.
FILES_PER_BATCH = 16


def landed(spark: SparkSession, source: str, schema: str, merged: bool = False) -> DataFrame:
    """A stream of the Parquet files landing in the folder ``source``.

    A single landed file is streamed from its folder with a file-name filter. For a stream
    that is ``merged`` into monthly tables, all that has landed is one micro-batch: each
    batch derives the months that it touches anew, so that with more batches over the same
    months the work would grow with the square of the input.
    """
    reader = spark.readStream.schema(schema)
    if not merged:
        reader = reader.option("maxFilesPerTrigger", FILES_PER_BATCH)
    if sinks.is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def run(writer: DataStreamWriter, target: str | None = None) -> None:
    """Process everything landed so far, then stop."""
    query = writer.trigger(availableNow=True).start(target) if target else writer.trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------- turnstile readings

READING_COLUMNS = ["ca", "unit", "scp", "station", "reading_at", "entries", "exits", "source_file", "line_number"]
READING_SCHEMA = (
    "ca string, unit string, scp string, station string, reading_at timestamp_ntz, entries long, "
    "exits long, source_file string, line_number long"
)


def turnstile_ingest(spark: SparkSession, source: str, table: str, checkpoint: str) -> None:
    """Append every non-header landed turnstile row, typed, to the readings table."""
    rows = not_header(landed(spark, source, TURNSTILE_SCHEMA)).select(
        "ca", "unit", "scp",
        parse.trim_text("station").alias("station"),
        parse.combine_date_time("date_text", "time_text").alias("reading_at"),
        "entries", "exits", "source_file", "line_number",
    )
    run(rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append"), table)


def stream_turnstile_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the landed turnstile table as a stream, stop, restart, and return the readings table."""
    base = out or stage_path(spark, "turnstile_stream")
    table, checkpoint = os.path.join(base, "table"), os.path.join(base, "checkpoint")
    source = table_path(root, "turnstile_readings")
    turnstile_ingest(spark, source, table, checkpoint)
    turnstile_ingest(spark, source, table, checkpoint)
    return sinks.read_back(spark, table, READING_SCHEMA)


# ---------------------------------------------------------------- trips

TRIP_COLUMNS = ["fleet", "pickup_at", "dropoff_at", "passengers", "distance", "pu_location_id", "do_location_id"]
TRIP_TABLE_SCHEMA = (
    "fleet string, pickup_at timestamp_ntz, dropoff_at timestamp_ntz, passengers long, distance double, "
    "pu_location_id long, do_location_id long, year int"
)


def trip_ingest(spark: SparkSession, source: str, table: str, checkpoint: str) -> None:
    """Append typed trip rows to the trip table, partitioned by fleet and file year."""
    typed = trip_records(landed(spark, source, TRIP_SCHEMA))
    rows = typed.select(*TRIP_COLUMNS, F.year("file_month").alias("year"))
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).partitionBy("fleet", "year")
    run(writer.outputMode("append"), table)


def stream_trip_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the landed trip table as a stream, stop, restart, and return the trip table."""
    base = out or stage_path(spark, "trip_stream")
    table, checkpoint = os.path.join(base, "table"), os.path.join(base, "checkpoint")
    source = table_path(root, "cab_trips")
    trip_ingest(spark, source, table, checkpoint)
    trip_ingest(spark, source, table, checkpoint)
    return sinks.read_back(spark, table, TRIP_TABLE_SCHEMA).select(*TRIP_COLUMNS)


# ---------------------------------------------------------------- hourly link speed


def hourly_speed_stream(spark: SparkSession, source: str, base: str, checkpoint: str) -> None:
    """Merge each micro-batch of landed link readings into the hourly speed table under ``base``."""
    store, table = os.path.join(base, "readings"), os.path.join(base, "hourly")

    def merge(batch: DataFrame, batch_id: int) -> None:
        maintain.merge_link_batch(batch.sparkSession, batch, store, table)

    run(landed(spark, source, LINK_SCHEMA, merged=True).writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge))


def stream_hourly_link_speed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly mean speed and reading count per link, maintained from the reading stream."""
    base = out or stage_path(spark, "hourly_speed_stream")
    checkpoint = os.path.join(base, "checkpoint")
    source = table_path(root, "link_speeds")
    hourly_speed_stream(spark, source, base, checkpoint)
    hourly_speed_stream(spark, source, base, checkpoint)
    return maintain.hourly_table(spark, os.path.join(base, "hourly")).select("link_id", "hour", "speed", "n")


# ---------------------------------------------------------------- reference SQL

STREAMED_READINGS_SQL = "WITH " + ridership.READINGS_CTE + """
SELECT ca, unit, scp, station, reading_at, entries, exits, source_file, line_number FROM readings
"""

STREAMED_TRIPS_SQL = """
SELECT fleet, pickup_at, dropoff_at, passengers, distance, pu_location_id, do_location_id
FROM (""" + trips.INGESTED_TRIPS_SQL + ")"

STREAMED_HOURLY_SPEED_SQL = "SELECT link_id, hour, speed, n FROM (" + maintain.MERGED_HOURLY_SPEED_SQL + ")"
