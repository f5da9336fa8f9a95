"""Trips located in zones, drop-off series and their station neighbourhoods.

Coordinate-era trips get zone ids by a point-in-polygon join on the zone
grid (see ``operators.spatial``); zone-era trips keep the ids they carry and
skip the spatial test. Drop-off series are partial aggregates per (fleet,
bucket, zone), so a zone holding a large share of all trips collapses on
each executor before the shuffle. Station neighbourhoods join these small
series to the proximity bridge, never the raw trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroflux.functions import parse
from metroflux.functions.buckets import FREQ_CODES
from metroflux.operators.relational import attach_proximity as join_bridge
from metroflux.operators.relational import weight_by_distance as weighted_value
from metroflux.operators.resample import densify, resample_count, resample_sum
from metroflux.operators.spatial import BROADCAST_LIMIT_BYTES, assign_zone, zone_lookup_checked
from metroflux.plans.geography import zone_bridge, zones_in_degrees
from metroflux.session import stage_path
from metroflux.sources import sinks
from metroflux.sources.tables import read_table


def _zones(spark: SparkSession, root: str) -> DataFrame:
    return zones_in_degrees(spark, root).select("location_id", "rings")


def located_trips(spark: SparkSession, root: str, broadcast_limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``fleet, pudatetime, dodatetime, passengers, distance, pulocationid, dolocationid``.

    Rows that carry coordinates and no zone ids are located in the zone
    polygons; the others pass through with their ids. The zone lookup is
    broadcast when its measured size is under ``broadcast_limit`` bytes.
    """
    raw = read_table(spark, root, "cab_trips").select(
        parse.fleet_of("source_file").alias("fleet"),
        parse.parse_iso_timestamp("pickup_datetime").alias("pudatetime"),
        parse.parse_iso_timestamp("dropoff_datetime").alias("dodatetime"),
        F.col("passenger_count").alias("passengers"),
        F.col("trip_distance").alias("distance"),
        "pickup_longitude",
        "pickup_latitude",
        "dropoff_longitude",
        "dropoff_latitude",
        F.col("pu_location_id").alias("pulocationid"),
        F.col("do_location_id").alias("dolocationid"),
    )
    has_ids = F.col("pulocationid").isNotNull() | F.col("dolocationid").isNotNull()
    has_coords = F.lit(False)
    for c in ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"):
        has_coords = has_coords | F.col(c).isNotNull()
    coordinate_era = ~has_ids & has_coords
    cols = ["fleet", "pudatetime", "dodatetime", "passengers", "distance", "pulocationid", "dolocationid"]

    zones = _zones(spark, root)
    lookup, broadcast = zone_lookup_checked(zones, "location_id", broadcast_limit=broadcast_limit)
    if broadcast:
        # One pass over the trips: only coordinate-era rows get lookup coordinates, so the
        # broadcast lookup finds nothing for the others and their ids pass through.
        marked = raw.withColumn("__coord", coordinate_era)
        for side in ("pickup", "dropoff"):
            for axis in ("longitude", "latitude"):
                marked = marked.withColumn(f"__{side}_{axis}", F.when(F.col("__coord"), F.col(f"{side}_{axis}")))
        located = assign_zone(marked, "__pickup_longitude", "__pickup_latitude", zones, "location_id", "__pu", lookup=lookup)
        located = assign_zone(located, "__dropoff_longitude", "__dropoff_latitude", zones, "location_id", "__do", lookup=lookup)
        return located.select(
            *cols[:5],
            F.when(F.col("__coord"), F.col("__pu")).otherwise(F.col("pulocationid")).alias("pulocationid"),
            F.when(F.col("__coord"), F.col("__do")).otherwise(F.col("dolocationid")).alias("dolocationid"),
        )
    # A lookup too large to broadcast is joined by a shuffle; only coordinate-era rows take part.
    located = assign_zone(raw.filter(coordinate_era), "pickup_longitude", "pickup_latitude", zones, "location_id", "__pu", lookup=lookup)
    located = assign_zone(located, "dropoff_longitude", "dropoff_latitude", zones, "location_id", "__do", lookup=lookup)
    located = located.withColumn("pulocationid", F.col("__pu")).withColumn("dolocationid", F.col("__do"))
    return located.select(*cols).unionByName(raw.filter(~coordinate_era).select(*cols))


def clean_trip_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Six trip columns per fleet with both zone ids; stored partitioned by fleet and year."""
    trips = located_trips(spark, root).withColumn("year", F.year("dodatetime"))
    stored = sinks.store(trips, out or stage_path(spark, "clean_trips"), ["fleet", "year"])
    return stored.drop("year")


def assign_zones(spark: SparkSession, root: str) -> DataFrame:
    """Drop-off zone of every coordinate-era trip; every such trip is kept."""
    trips = read_table(spark, root, "cab_trips").filter(F.col("dropoff_longitude").isNotNull()).select(
        "dropoff_longitude", "dropoff_latitude"
    )
    return assign_zone(trips, "dropoff_longitude", "dropoff_latitude", _zones(spark, root), "location_id", "zone")


def trip_series(
    spark: SparkSession, root: str, freq: str = "week", weekday_filter: int | None = None
) -> DataFrame:
    """Sparse passengers per (fleet, bucket, dolocationid, pulocationid)."""
    trips = located_trips(spark, root).filter(F.col("pulocationid").isNotNull())
    s = resample_sum(trips, "dodatetime", freq, ["fleet", "dolocationid", "pulocationid"], ["passengers"], weekday_filter)
    return s.select("fleet", "bucket", "dolocationid", "pulocationid", F.col("passengers").cast("long"))


def resample_trip_passengers(
    spark: SparkSession,
    root: str,
    freq: str = "week",
    weekday_filter: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Passengers per fleet, bucket and zone pair over all years at once; stored by year, freq and filter."""
    s = trip_series(spark, root, freq, weekday_filter)
    tagged = s.select(
        "*",
        F.year("bucket").alias("year"),
        F.lit(FREQ_CODES[freq]).alias("freq"),
        F.lit("all" if weekday_filter is None else str(weekday_filter)).alias("filter"),
    )
    stored = sinks.store(tagged, out or stage_path(spark, "trip_series"), ["year", "freq", "filter"])
    return stored.select("fleet", "bucket", "dolocationid", "pulocationid", "passengers")


def monthly_dropoff_point_counts(spark: SparkSession, root: str) -> DataFrame:
    """Dense monthly trip counts per exact drop-off coordinate."""
    trips = read_table(spark, root, "cab_trips").select(
        "dropoff_longitude", "dropoff_latitude", parse.parse_iso_timestamp("dropoff_datetime").alias("at")
    )
    counts = resample_count(trips, "at", "month", ["dropoff_longitude", "dropoff_latitude"], "trips")
    return counts.select("dropoff_longitude", "dropoff_latitude", "bucket", F.col("trips").cast("long"))


def zone_dropoffs(spark: SparkSession, root: str, freq: str = "week") -> DataFrame:
    """Passengers per (fleet, bucket, dolocationid), summed over pick-up zones."""
    trips = located_trips(spark, root).filter(F.col("pulocationid").isNotNull())
    s = resample_sum(trips, "dodatetime", freq, ["fleet", "dolocationid"], ["passengers"])
    return s.select("fleet", "bucket", "dolocationid", F.col("passengers").cast("long"))


def attach_proximity(spark: SparkSession, root: str) -> DataFrame:
    """Every weekly zone drop-off row with each station near that zone and its weight."""
    bridge = zone_bridge(spark, root).select("station_id", F.col("locationid").alias("dolocationid"), "weight")
    joined = join_bridge(zone_dropoffs(spark, root), bridge, "dolocationid")
    return joined.select("station_id", "fleet", "bucket", "dolocationid", "passengers", "weight")


def nearby_rollup(spark: SparkSession, root: str, freq: str = "week") -> DataFrame:
    """Dense per-station drop-offs of neighbour zones with the lowest-id zone's weight."""
    bridge = zone_bridge(spark, root).select("station_id", F.col("locationid").alias("dolocationid"), "weight")
    near = join_bridge(zone_dropoffs(spark, root, freq), bridge, "dolocationid")
    sparse = near.groupBy("station_id", "fleet", "bucket").agg(
        F.sum("passengers").cast("long").alias("passengers"),
        F.min_by("weight", "dolocationid").alias("weight"),
    )
    return densify(sparse, ["station_id", "fleet"], freq, {"passengers": 0}).select(
        "station_id", "fleet", "bucket", "passengers", "weight"
    )


def rollup_nearby(spark: SparkSession, root: str) -> DataFrame:
    return nearby_rollup(spark, root)


def nearby_trip_distance(spark: SparkSession, root: str) -> DataFrame:
    """Dense weekly passengers and miles of the trips that end in each station's neighbour zones, per fleet."""
    measures = ["passengers", "distance"]
    trips = located_trips(spark, root).filter(F.col("pulocationid").isNotNull())
    per_zone = resample_sum(trips, "dodatetime", "week", ["fleet", "dolocationid"], measures)
    bridge = zone_bridge(spark, root).select("station_id", F.col("locationid").alias("dolocationid"))
    near = join_bridge(per_zone, bridge, "dolocationid").groupBy("station_id", "fleet", "bucket")
    sums = near.agg(F.sum("passengers").cast("long").alias("passengers"), F.sum("distance").alias("distance"))
    return densify(sums, ["station_id", "fleet"], "week", {"passengers": 0, "distance": 0.0})


def weight_by_distance(spark: SparkSession, root: str) -> DataFrame:
    """Neighbour drop-offs divided once by 1.5 times the ring radius."""
    r = nearby_rollup(spark, root)
    return r.withColumn("weighted", weighted_value(F.col("passengers"), F.col("weight")))


def series_for_stations(spark: SparkSession, root: str, stations: Sequence[int] | None = None) -> DataFrame:
    """Weekly drop-off series of the zones bridged to the listed stations only."""
    bridge = zone_bridge(spark, root)
    if stations is None:
        listed = (
            read_table(spark, root, "subway_stations").select("station_id").distinct().orderBy("station_id").limit(10)
        )
    else:
        listed = spark.createDataFrame([(int(s),) for s in stations], "station_id long")
    zones = bridge.join(listed, "station_id", "left_semi").select(F.col("locationid").alias("dolocationid")).distinct()
    return trip_series(spark, root).join(zones, "dolocationid", "left_semi").select(
        "fleet", "bucket", "dolocationid", "pulocationid", "passengers"
    )


def fleet_share_near_stations(spark: SparkSession, root: str) -> DataFrame:
    """Weekly green and yellow passengers dropped near each station, and the green share."""
    trips = located_trips(spark, root).filter(F.col("dolocationid").isNotNull())
    per_zone = resample_sum(trips, "dodatetime", "week", ["fleet", "dolocationid"], ["passengers"])
    bridge = zone_bridge(spark, root).select("station_id", F.col("locationid").alias("dolocationid"))
    near = per_zone.join(bridge, "dolocationid")
    weekly = near.groupBy("station_id", "bucket").agg(
        F.sum(F.when(F.col("fleet") == "green", F.col("passengers")).otherwise(0)).cast("long").alias("green"),
        F.sum(F.when(F.col("fleet") == "yellow", F.col("passengers")).otherwise(0)).cast("long").alias("yellow"),
    )
    total = F.col("green") + F.col("yellow")
    return weekly.withColumn("share", F.when(total != 0, F.col("green") / total))


def station_feeder_zones(spark: SparkSession, root: str) -> DataFrame:
    """The pick-up zones of all trips that end near each station, ranked by passengers, with their share of the station's."""
    trips = located_trips(spark, root).where("dodatetime is not null and dolocationid is not null and pulocationid is not null")
    between = trips.groupBy("dolocationid", "pulocationid").agg(F.coalesce(F.sum("passengers"), F.lit(0)).alias("passengers"))
    bridge = zone_bridge(spark, root).select("station_id", F.col("locationid").alias("dolocationid"))
    fed = between.join(bridge, "dolocationid").groupBy("station_id", "pulocationid").agg(F.sum("passengers").alias("passengers"))
    of_station = Window.partitionBy("station_id")
    names = read_table(spark, root, "taxi_zones").select(F.col("location_id").alias("pulocationid"), "zone_name", "borough")
    ranked = fed.select(
        "*",
        F.row_number().over(of_station.orderBy(F.desc("passengers"), "pulocationid")).alias("rank"),
        F.try_divide("passengers", F.sum("passengers").over(of_station)).alias("share"),
    )
    return ranked.join(names, "pulocationid", "left").select("station_id", "pulocationid", "rank", "zone_name", "borough", "passengers", "share")


# ---------------------------------------------------------------- reference SQL

DROPOFF_POINT_COUNTS_SQL = r"""
WITH t AS (
  SELECT dropoff_longitude, dropoff_latitude,
         last_day(CASE WHEN regexp_full_match(dropoff_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                       THEN try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') END::DATE) AS bucket
  FROM cab_trips WHERE dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
),
m AS (SELECT dropoff_longitude, dropoff_latitude, bucket, count(*) AS trips FROM t WHERE bucket IS NOT NULL GROUP BY ALL),
spine AS (
  SELECT dropoff_longitude, dropoff_latitude,
         unnest(generate_series(date_trunc('month', min(bucket)), date_trunc('month', max(bucket)), INTERVAL 1 MONTH)) AS m0
  FROM m GROUP BY dropoff_longitude, dropoff_latitude
)
SELECT s.dropoff_longitude, s.dropoff_latitude, last_day(s.m0::DATE) AS bucket, coalesce(m.trips, 0)::BIGINT AS trips
FROM spine s LEFT JOIN m ON m.dropoff_longitude = s.dropoff_longitude AND m.dropoff_latitude = s.dropoff_latitude
                        AND m.bucket = last_day(s.m0::DATE)
"""
