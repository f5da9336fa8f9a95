"""Stations and links written as map features come back unchanged."""

from metroflux.plans import features
from tests.compare import rows_of


def test_features_are_read_back_as_written(spark, root):
    shapes = features.station_shapes(spark, root).union(features.link_shapes(spark, root))
    assert rows_of(features.publish_station_link_features(spark, root), 15) == rows_of(shapes, 15)


def test_odd_names_and_coordinates_keep_every_letter_and_digit(spark, tmp_path):
    rows = [("link", 1, 'A "B"\\\nC \u00e9', None, [], [(-73.12345678901234, 1e-7), (0.1, -40.0)])]
    columns = "layer string, feature_id long, name string, borough string, tsstations array<string>, vertices array<struct<lon: double, lat: double>>"
    shapes = spark.createDataFrame(rows, columns)
    features.write_features(shapes, f"{tmp_path}/links", "LineString")
    assert features.read_features(spark, f"{tmp_path}/links", "LineString").collect() == shapes.collect()
