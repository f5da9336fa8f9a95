"""Access to the landed feed tables under a root folder.

Every feed is landed as one Parquet table named after the feed
(``<root>/<name>.parquet``). Readers select only the columns a job needs so
that Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed layouts of the three large feeds (Spark DDL).
TURNSTILE_SCHEMA = (
    "ca string, unit string, scp string, station string, line_names string, division string, "
    "date_text string, time_text string, description string, entries long, exits long, "
    "source_file string, line_number long"
)
TRIP_SCHEMA = (
    "source_file string, vendor_id long, pickup_datetime string, dropoff_datetime string, "
    "passenger_count long, trip_distance double, pickup_longitude double, pickup_latitude double, "
    "dropoff_longitude double, dropoff_latitude double, pu_location_id long, do_location_id long, "
    "payment_type long, fare_amount double, total_amount double"
)
LINK_SCHEMA = (
    "reading_id long, link_id long, speed double, travel_time double, status long, "
    "data_as_of string, source_file string"
)
SCHEMAS = {"turnstile_readings": TURNSTILE_SCHEMA, "cab_trips": TRIP_SCHEMA, "link_speeds": LINK_SCHEMA}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed feed table; the large feeds have a fixed schema, which is never inferred."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(root, name))
