"""Stations and road links as GeoJSON features, one a line, which map tools read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.plans import geography, stations
from metroflux.session import stage_path

PROPERTIES = ["layer", "feature_id", "name", "borough", "tsstations"]


def station_shapes(spark: SparkSession, root: str) -> DataFrame:
    """One row per located station: its properties and its point as the only vertex."""
    place = F.min(F.struct("stop_name", "borough", F.struct(F.col("longitude").alias("lon"), F.col("latitude").alias("lat")).alias("point")))
    found = stations.station_dimension(spark, root).groupBy("station_id").agg(
        place.alias("at"), F.array_sort(F.collect_set("tsstation")).alias("tsstations")
    )
    return found.select(
        F.lit("station").alias("layer"), F.col("station_id").alias("feature_id"), F.col("at.stop_name").alias("name"),
        "at.borough", "tsstations", F.array("at.point").alias("vertices"),
    )


def link_shapes(spark: SparkSession, root: str) -> DataFrame:
    """One row per road link with a polyline: its properties and its vertices."""
    return geography.link_dimension(spark, root).where("polyline is not null").select(
        F.lit("link").alias("layer"), F.col("link_id").alias("feature_id"), F.col("link_name").alias("name"),
        "borough", F.lit(None).cast("array<string>").alias("tsstations"), F.col("polyline").alias("vertices"),
    )


def write_features(shapes: DataFrame, path: str, kind: str) -> None:
    """Write each shape as a GeoJSON feature: a ``Point`` has one position, a ``LineString`` a list of them."""
    positions = F.transform("vertices", lambda v: F.array(v["lon"], v["lat"]))
    geometry = F.struct(F.lit(kind).alias("type"), (positions[0] if kind == "Point" else positions).alias("coordinates"))
    feature = F.struct(F.lit("Feature").alias("type"), F.struct(*PROPERTIES).alias("properties"), geometry.alias("geometry"))
    shapes.select(F.to_json(feature)).write.text(path)


def read_features(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The shapes that ``write_features`` wrote."""
    position = "array<double>"
    schema = (
        "properties struct<layer: string, feature_id: bigint, name: string, borough: string, tsstations: array<string>>, "
        f"geometry struct<coordinates: {position if kind == 'Point' else f'array<{position}>'}>"
    )
    found = spark.read.text(path).select(F.from_json("value", schema).alias("f")).select("f.properties.*", "f.geometry.coordinates")
    positions = F.array("coordinates") if kind == "Point" else F.col("coordinates")
    return found.select(*PROPERTIES, F.transform(positions, lambda p: F.struct(p[0].alias("lon"), p[1].alias("lat"))).alias("vertices"))


def publish_station_link_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write stations as points and road links as lines, and return what reading them back gives."""
    path = out or stage_path(spark, "features")
    write_features(station_shapes(spark, root), f"{path}/stations", "Point")
    write_features(link_shapes(spark, root), f"{path}/links", "LineString")
    return read_features(spark, f"{path}/stations", "Point").union(read_features(spark, f"{path}/links", "LineString"))
