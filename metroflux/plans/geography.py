"""Reference geography: zones, stations and road links, rings and proximity bridges.

These dimensions have a fixed size (hundreds of rows) whatever the size of
the fact feeds. The spatial joins still run as grid-cell equi-joins, never as
nested loops, so a finer zone or link table does not change the plan shape.

The proximity bridges sweep ring radii: radii are rows, so the sweep is one
join and one aggregation that keeps the smallest matching radius per pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from metroflux.functions.geometry import geodesic_ring, make_point, parse_polyline, polyline_dropped, polyline_kept, polyline_vertices, reproject_rings
from metroflux.operators.spatial import nearest_radius, ring_line_matches, ring_polygon_matches
from metroflux.session import stage_path
from metroflux.sources import sinks
from metroflux.sources.tables import read_table

DEFAULT_RADIUS = 0.5
SWEEP = (0.25, 1.5, 0.25)
NEAREST_RADII = (0.25, 0.5, 0.75, 1.0, 1.25)


def sweep_radii(minimum: float, maximum: float, step: float) -> list[float]:
    """Radii ``minimum + i*step`` below ``maximum``, rounded so equal radii compare equal."""
    out, i = [], 0
    while True:
        r = round(minimum + i * step, 10)
        if r >= maximum - 1e-12:
            return out
        out.append(r)
        i += 1


# ---------------------------------------------------------------- zones


def zones_in_degrees(spark: SparkSession, root: str) -> DataFrame:
    """``location_id, borough, zone_name, rings`` with rings converted to degrees."""
    z = read_table(spark, root, "taxi_zones")
    return z.select("location_id", "borough", "zone_name", reproject_rings("rings").alias("rings"))


def reproject_zones(spark: SparkSession, root: str) -> DataFrame:
    """One row per vertex of every ring, in degrees."""
    z = read_table(spark, root, "taxi_zones").filter(F.col("rings").isNotNull())
    rings = z.select("location_id", F.posexplode(reproject_rings("rings")).alias("ring_index", "ring"))
    return rings.select(
        "location_id",
        F.col("ring_index").cast("int"),
        F.posexplode("ring").alias("vertex_index", "p"),
    ).select("location_id", "ring_index", F.col("vertex_index").cast("int"), "p.lon", "p.lat")


def build_zone_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Zone id, borough, name and polygon in degrees; stored as the zone geometry table."""
    zones = zones_in_degrees(spark, root)
    return sinks.store(zones, out or stage_path(spark, "zones"))


FEATURE_SCHEMA = StructType(
    [
        StructField("type", StringType()),
        StructField(
            "properties",
            StructType([StructField("location_id", LongType()), StructField("zone_name", StringType())]),
        ),
        StructField(
            "geometry",
            StructType(
                [
                    StructField("type", StringType()),
                    StructField("coordinates", ArrayType(ArrayType(ArrayType(DoubleType())))),
                ]
            ),
        ),
    ]
)


def write_zone_features(zones: DataFrame, path: str) -> None:
    """One GeoJSON Feature per line: id and name as properties, rings as polygon coordinates."""
    coords = F.transform("rings", lambda ring: F.transform(ring, lambda p: F.array(p["lon"], p["lat"])))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct("location_id", "zone_name").alias("properties"),
        F.when(F.col("rings").isNotNull(), F.struct(F.lit("Polygon").alias("type"), coords.alias("coordinates"))).alias(
            "geometry"
        ),
    )
    zones.select(F.to_json(feature).alias("value")).write.mode("overwrite").text(path)


def read_zone_features(spark: SparkSession, path: str) -> DataFrame:
    """Zones back from GeoJSON Feature lines."""
    f = spark.read.text(path).select(F.from_json("value", FEATURE_SCHEMA).alias("f"))
    rings = F.transform(
        F.col("f.geometry.coordinates"),
        lambda ring: F.transform(ring, lambda c: F.struct(c[0].alias("lon"), c[1].alias("lat"))),
    )
    return f.select(F.col("f.properties.location_id").alias("location_id"), F.col("f.properties.zone_name").alias("zone_name"), rings.alias("rings"))


def export_zone_geometry(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store zones as GeoJSON features and return what reading them back gives."""
    zones = zones_in_degrees(spark, root).select("location_id", "zone_name", "rings")
    path = out or stage_path(spark, "zone_features")
    write_zone_features(zones, path)
    return read_zone_features(spark, path)


# ---------------------------------------------------------------- stations


def located_stations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct station rows with both coordinates."""
    s = read_table(spark, root, "subway_stations")
    return s.filter(F.col("gtfs_latitude").isNotNull() & F.col("gtfs_longitude").isNotNull()).select(
        "station_id",
        F.col("gtfs_stop_id").alias("stop_id"),
        "stop_name",
        "borough",
        F.col("gtfs_latitude").alias("latitude"),
        F.col("gtfs_longitude").alias("longitude"),
    ).distinct()


def dedupe_stations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clean station rows with a (lon, lat) point."""
    return located_stations(spark, root).select(
        "station_id", "stop_id", "stop_name", "borough", make_point("longitude", "latitude").alias("point")
    )


def station_rings(spark: SparkSession, root: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Closed 20-point ring of ``radius`` miles around each station."""
    s = located_stations(spark, root).select("station_id", "longitude", "latitude").distinct()
    return s.select("station_id", geodesic_ring("longitude", "latitude", radius, closed=True).alias("ring"))


def _sites(stations: DataFrame, radii: Sequence[float]) -> DataFrame:
    """One row per (station, radius) with the ring's distinct vertices."""
    with_r = stations.select("station_id", "longitude", "latitude").distinct().withColumn(
        "radius", F.explode(F.array(*[F.lit(float(r)) for r in radii]))
    )
    return with_r.select("station_id", "radius", geodesic_ring("longitude", "latitude", F.col("radius")).alias("ring"))


def zone_matches(stations: DataFrame, zones: DataFrame, radii: Sequence[float]) -> DataFrame:
    """``station_id, radius, location_id`` for every ring that touches a zone."""
    return ring_polygon_matches(_sites(stations, radii), ["station_id", "radius"], "ring", zones, "location_id")


def link_matches(stations: DataFrame, links: DataFrame, radii: Sequence[float]) -> DataFrame:
    """``station_id, radius, link_id`` for every ring that a link polyline touches."""
    return ring_line_matches(_sites(stations, radii), ["station_id", "radius"], "ring", links, "link_id", "polyline")


def ring_zone_matches(spark: SparkSession, root: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    m = zone_matches(located_stations(spark, root), zones_in_degrees(spark, root), [radius])
    return m.select("station_id", "location_id", F.col("radius").alias("weight"))


def ring_link_matches(spark: SparkSession, root: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    m = link_matches(located_stations(spark, root), link_dimension(spark, root), [radius])
    return m.select("station_id", "link_id", F.col("radius").alias("weight"))


def _station_attributes(stations: DataFrame) -> DataFrame:
    """Smallest non-NULL stop name and borough per station."""
    return stations.groupBy("station_id").agg(F.min("stop_name").alias("stop_name"), F.min("borough").alias("borough"))


def nearest_zone_radius(spark: SparkSession, root: str, radii: Sequence[float] = NEAREST_RADII) -> DataFrame:
    """Smallest matching radius per station and zone over a fixed list of radii."""
    stations = located_stations(spark, root)
    best = nearest_radius(zone_matches(stations, zones_in_degrees(spark, root), radii), ["station_id", "location_id"])
    return best.join(_station_attributes(stations), "station_id").select(
        "station_id", "location_id", "stop_name", "borough", "weight"
    )


def zone_bridge(spark: SparkSession, root: str, sweep: tuple[float, float, float] = SWEEP) -> DataFrame:
    """``station_id, stop_name, borough, locationid, weight``: smallest touching radius per pair."""
    stations = located_stations(spark, root)
    best = nearest_radius(zone_matches(stations, zones_in_degrees(spark, root), sweep_radii(*sweep)), ["station_id", "location_id"])
    return best.join(_station_attributes(stations), "station_id").select(
        "station_id", "stop_name", "borough", F.col("location_id").alias("locationid"), "weight"
    )


def link_bridge(spark: SparkSession, root: str, sweep: tuple[float, float, float] = SWEEP) -> DataFrame:
    """``station_id, stop_name, borough, linkid, weight``: smallest touching radius per pair."""
    stations = located_stations(spark, root)
    best = nearest_radius(link_matches(stations, link_dimension(spark, root), sweep_radii(*sweep)), ["station_id", "link_id"])
    return best.join(_station_attributes(stations), "station_id").select(
        "station_id", "stop_name", "borough", F.col("link_id").alias("linkid"), "weight"
    )


def build_zone_proximity(
    spark: SparkSession, root: str, sweep: tuple[float, float, float] = SWEEP, out: str | None = None
) -> DataFrame:
    """The station-zone bridge, stored."""
    return sinks.store(zone_bridge(spark, root, sweep), out or stage_path(spark, "zone_bridge"))


def build_link_proximity(
    spark: SparkSession, root: str, sweep: tuple[float, float, float] = SWEEP, out: str | None = None
) -> DataFrame:
    """The station-link bridge, stored."""
    return sinks.store(link_bridge(spark, root, sweep), out or stage_path(spark, "link_bridge"))


# ---------------------------------------------------------------- links


def parse_link_polylines(spark: SparkSession, root: str) -> DataFrame:
    """Kept and dropped coordinate pairs per link, and the parsed vertices."""
    links = read_table(spark, root, "road_links")
    v = polyline_vertices("link_points")
    return links.select(
        "link_id",
        polyline_kept("link_points").cast("int").alias("kept"),
        polyline_dropped("link_points").cast("int").alias("dropped"),
        F.when(F.size(v) >= 2, v).alias("vertices"),
    )


def link_dimension(spark: SparkSession, root: str) -> DataFrame:
    links = read_table(spark, root, "road_links")
    return links.select("link_id", "borough", "link_name", parse_polyline("link_points").alias("polyline"))


def build_link_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Link id, borough, name and polyline; stored as the link geometry table."""
    return sinks.store(link_dimension(spark, root), out or stage_path(spark, "links"))
