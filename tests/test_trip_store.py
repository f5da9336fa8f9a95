"""The trip archive's order, and yearly refreshes of stored series."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from metroflux.plans import dropoffs, trip_store
from metroflux.sources.tables import read_table
from tests.compare import rows_of


def _fresh():
    return tempfile.mkdtemp(prefix="run-trips-")


def test_archive_is_in_time_order(spark, root):
    path = _fresh()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        archive = trip_store.archive_trips_in_time_order(spark, root, out=path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = archive.withColumn("file", F.input_file_name()).collect()
    files = {}
    for r in rows:
        files.setdefault(os.path.basename(r.file), []).append(r)
    assert len(files) > 1
    in_order = [r for name in sorted(files) for r in files[name]]
    assert [r.position for r in in_order] == list(range(1, len(rows) + 1))
    assert all(a.dodatetime <= b.dodatetime for a, b in zip(in_order, in_order[1:]))
    assert rows_of(archive.drop("position")) == rows_of(dropoffs.located_trips(spark, root).filter("dodatetime is not null"))


def test_weeks_of_a_year():
    assert trip_store.weeks_of([2017]) == [dt.date(2017, 1, 1) + dt.timedelta(7 * n) for n in range(53)]
    both = trip_store.weeks_of([2015, 2016])
    assert (both[0], both[-1], len(both)) == (dt.date(2015, 1, 4), dt.date(2017, 1, 1), 105)


def test_refresh_after_files_were_delivered_again(spark, sf_root):
    """Made-up delivery: of one month the trips are gone, those of another carry more people, and 2016 has changed too."""
    base, again = _fresh(), _fresh()
    whole = dropoffs.trip_series(spark, sf_root)
    weeks = F.col("bucket").isin(trip_store.weeks_of([2017]))
    assert rows_of(trip_store.refresh_trip_years(spark, sf_root, out=base)) == rows_of(whole.filter(weeks))
    assert rows_of(trip_store.read_series(spark, f"{base}/weekly")) == rows_of(whole)

    trips = read_table(spark, sf_root, "cab_trips").filter("dropoff_datetime not like '2017-03%'")
    more = F.col("dropoff_datetime").rlike("^(2017-06|2016-08)")
    trips = trips.withColumn("passenger_count", F.when(more, F.col("passenger_count") + 5).otherwise(F.col("passenger_count")))
    trips.write.parquet(f"{again}/cab_trips.parquet")
    read_table(spark, sf_root, "taxi_zones").write.parquet(f"{again}/taxi_zones.parquet")
    want = rows_of(dropoffs.trip_series(spark, again).filter(weeks))
    for _ in range(2):
        assert rows_of(trip_store.refresh_trip_years(spark, again, out=base)) == want
        assert rows_of(trip_store.read_series(spark, f"{base}/weekly").filter(~weeks)) == rows_of(whole.filter(~weeks))


def test_only_wanted_years_are_read(spark, sf_root):
    path = _fresh()
    trips = dropoffs.located_trips(spark, sf_root).withColumn("year", F.year("dodatetime"))
    trips.write.partitionBy("year").parquet(path, mode="overwrite")
    some = trip_store.read_trip_years(spark, path, [2017])
    assert "PartitionFilters: [isnotnull(year" in some._jdf.queryExecution().executedPlan().toString()
    opened = some.select(F.input_file_name().alias("f")).distinct().collect()
    assert opened and all("year=2017" in r.f for r in opened)
    assert some.count() == trips.filter("year = 2017").count()
