"""Plans that must hold for long series and large fact tables, and strict reading of text."""

import datetime as dt

from pyspark.sql import functions as F

from metroflux.functions import parse
from metroflux.operators.fences import filter_tukey
from metroflux.operators.resample import densify
from metroflux.plans.reference import cross_stations


def test_yearly_fences_leave_rows_where_they_are(spark):
    rows = spark.range(1000).select((F.col("id") % 3 + 2015).cast("int").alias("year"), F.col("id").alias("x"), F.lit("fact").alias("device"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = filter_tukey(rows, ["x"], ["year"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_long_city_series_reaches_every_station(spark):
    series = spark.range(50_000).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).alias("bucket"), F.col("id").alias("price"))
    stations = spark.createDataFrame([("a",), ("b",)], "station string")
    assert cross_stations(stations, series, "price").count() == 100_000


def test_empty_buckets_are_filled_between_a_keys_own(spark):
    day = lambda n: dt.date(2016, 1, n)
    sparse = spark.createDataFrame([("a", day(1), 5, 1.0), ("a", day(4), None, 2.0), ("b", day(2), 7, None)], "k string, bucket date, n int, m double")
    rows = densify(sparse, ["k"], "day", {"n": 0}).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [("a", day(1), 5, 1.0), ("a", day(2), 0, None), ("a", day(3), 0, None), ("a", day(4), 0, 2.0), ("b", day(2), 7, None)], key=str
    )


def test_text_is_read_strictly(spark):
    row = spark.createDataFrame([("2016-01-01 00:00:00\n", "\tBowery/1 \n")], "t string, s string")
    found = row.select(parse.parse_iso_timestamp("t").alias("t"), parse.normalise_key("s").alias("s")).first()
    assert tuple(found) == (None, "BOWERY 1")
