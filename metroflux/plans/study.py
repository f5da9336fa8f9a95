"""The whole study from published files: what moves each station's ridership."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.plans import compare, dropoffs, published, ridership
from metroflux.session import stage_path
from metroflux.sources import sinks
from metroflux.sources.feeds import DEVICE
from metroflux.sources.tables import LINK_SCHEMA, TRIP_SCHEMA, TURNSTILE_SCHEMA, read_table, table_path

#: Tables that the study takes as they are.
REFERENCES = ["subway_stations", "taxi_zones", "road_links", "fuel_prices", "weather_daily"]

#: What the fits call each covariate, by comparison and fleet.
COVARIATES = {"tripsgreen": "gcabs", "tripsyellow": "ycabs", "traffic": "traffic", "fuel_price": "gas", "temperature": "weather"}


def land(rows: DataFrame, root: str, name: str, schema: str) -> None:
    """Store typed rows in the layout of a landed feed table: times are text again, and columns that the files lack are null."""
    have = set(rows.columns)
    columns = [part.strip().rsplit(" ", 1) for part in schema.split(",")]
    rows.select(*[(F.col(c) if c in have else F.lit(None)).cast(t).alias(c) for c, t in columns]).write.parquet(table_path(root, name))


def file_name() -> Column:
    return F.element_at(F.split("path", "/"), -1).alias("source_file")


def as_text(ts: str) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def land_trips(spark: SparkSession, root: str, raw: str, to: str) -> None:
    """Load the trip files, store the cleaned trips, and land them under ``to``: all of them name their zones, so none is located again."""
    trips = published.load_trip_files(spark, root).select(
        file_name(), as_text("pickup_at").alias("pickup_datetime"), as_text("dropoff_at").alias("dropoff_datetime"),
        F.col("passengers").alias("passenger_count"), F.col("distance").alias("trip_distance"),
        F.col("pu_longitude").alias("pickup_longitude"), F.col("pu_latitude").alias("pickup_latitude"),
        F.col("do_longitude").alias("dropoff_longitude"), F.col("do_latitude").alias("dropoff_latitude"),
        "pu_location_id", "do_location_id",
    )
    land(trips, raw, "cab_trips", TRIP_SCHEMA)
    read_table(spark, root, "taxi_zones").write.parquet(table_path(raw, "taxi_zones"))
    located = dropoffs.clean_trip_records(spark, raw, out=f"{raw}/clean_trips").select(
        F.concat("fleet", F.lit("_tripdata.csv")).alias("source_file"), as_text("pudatetime").alias("pickup_datetime"),
        as_text("dodatetime").alias("dropoff_datetime"), F.col("passengers").alias("passenger_count"), F.col("distance").alias("trip_distance"),
        F.col("pulocationid").alias("pu_location_id"), F.col("dolocationid").alias("do_location_id"),
    )
    land(located, to, "cab_trips", TRIP_SCHEMA)


def land_readings(spark: SparkSession, root: str, to: str) -> None:
    """Load the turnstile and speed files and land them under ``to``. Every line of a speed file is a reading of its own."""
    readings = published.load_turnstile_files(spark, root).fillna("", DEVICE).select(
        *DEVICE, "station", F.date_format("reading_at", "MM/dd/yyyy").alias("date_text"), F.date_format("reading_at", "HH:mm:ss").alias("time_text"),
        "entries", "exits", file_name(), "line_number",
    )
    land(readings, to, "turnstile_readings", TURNSTILE_SCHEMA)
    links = published.load_speed_files(spark, root).where("link_id is not null").select(
        F.monotonically_increasing_id().alias("reading_id"), "link_id", "speed", "travel_time",
        F.date_format("reading_at", "M/d/yyyy H:mm:ss").alias("data_as_of"), file_name(),
    )
    land(links, to, "link_speeds", LINK_SCHEMA)


def station_study_from_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lines of every covariate against entries and exits, per station, from the published files under ``root``."""
    base = out or stage_path(spark, "station_study")
    land_trips(spark, root, f"{base}/trips", f"{base}/landed")
    land_readings(spark, root, f"{base}/landed")
    for name in REFERENCES:
        read_table(spark, root, name).write.parquet(table_path(f"{base}/landed", name))
    clean = ridership.clean_ridership(spark, f"{base}/landed", out=f"{base}/clean_ridership")
    fits = compare.station_covariate_fits(spark, f"{base}/landed", clean)
    names = F.create_map(*[F.lit(x) for pair in COVARIATES.items() for x in pair])
    named = fits.select(
        "station", F.element_at(names, F.concat("covariate", "fleet")).alias("covariate"), "measure", "n", "slope", "intercept", "r2", "slope_se"
    )
    return sinks.store(named, f"{base}/fits")
