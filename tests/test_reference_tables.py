"""Station, link and zone tables against plain Python, and comparisons by other frequencies."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from metroflux.plans import compare, dropoffs, geography, reference, stations
from metroflux.sources.tables import read_table
from tests.compare import rows_of


def test_link_dimension(spark, root):
    pair = re.compile(r"-?\d*\.\d{4,},-?\d*\.\d{4,}")
    want = {}
    for r in read_table(spark, root, "road_links").collect():
        kept = [p.split(",") for p in (r.link_points or "").split(" ") if pair.fullmatch(p)]
        want[r.link_id] = (r.borough, r.link_name, [(float(lon), float(lat)) for lat, lon in kept] if len(kept) > 1 else None)
    rows = geography.build_link_dimension(spark, root).collect()
    assert {r.link_id: (r.borough, r.link_name, r.polyline and [tuple(p) for p in r.polyline]) for r in rows} == want


def test_distinct_stations_with_points(spark, root):
    raw = read_table(spark, root, "subway_stations").collect()
    located = [r for r in raw if r.gtfs_latitude is not None and r.gtfs_longitude is not None]
    want = {(r.station_id, r.gtfs_stop_id, r.stop_name, r.borough, (r.gtfs_longitude, r.gtfs_latitude)) for r in located}
    rows = geography.dedupe_stations(spark, root).collect()
    assert {(*r[:4], tuple(r.point)) for r in rows} == want and len(rows) == len(want)


def test_aliases_keep_every_station(spark, root):
    names = {}
    for r in stations.fuzzy_station_names(spark, root).collect():
        names.setdefault(r.stop_name, []).append(r.feed_name)
    distinct = read_table(spark, root, "subway_stations").distinct().collect()
    want = sorted((r.station_id, r.stop_name, a or "") for r in distinct for a in names.get(r.stop_name, [None]))
    assert sorted((r.station_id, r.stop_name, r.tsstation or "") for r in stations.attach_station_aliases(spark, root).collect()) == want


def test_zone_series_near_stations(spark, sf_root):
    near = {}
    for r in geography.zone_bridge(spark, sf_root).collect():
        near.setdefault(r.locationid, {})[r.station_id] = r.weight
    want = [(s, r.fleet, r.bucket, r.dolocationid, r.passengers, w) for r in dropoffs.zone_dropoffs(spark, sf_root).collect() for s, w in near.get(r.dolocationid, {}).items()]
    assert sorted(map(tuple, dropoffs.attach_proximity(spark, sf_root).collect())) == sorted(want)

    chosen = sorted({s for of in near.values() for s in of})[3:5]
    zones = [z for z, of in near.items() if set(chosen) & set(of)]
    series = dropoffs.series_for_stations(spark, sf_root, [*chosen, -5])
    assert rows_of(series) == rows_of(dropoffs.trip_series(spark, sf_root).filter(F.col("dolocationid").isin(zones)))


@pytest.mark.parametrize("agg", ["mean", "sum"])
def test_monthly_prices(spark, sf_root, agg):
    price = compare.fenced_price(spark, sf_root, "month", agg=agg).collect()
    by_month = {}
    for r in compare.filter_tukey_strict(compare.filter_date_range(reference.load_fuel_prices(spark, sf_root), "date", *compare.RANGE), "price").collect():
        by_month.setdefault((r.date.year, r.date.month), []).append(r.price)
    assert price
    for r in price:
        of = by_month[r.bucket.year, r.bucket.month]
        assert r.price == pytest.approx(sum(of) / (len(of) if agg == "mean" else 1))


def test_monthly_comparisons(spark, sf_root):
    """Months of fares and weather meet months of ridership, not only label days."""
    rides = {(r.station, r.bucket): r.delent for r in compare.feed_ridership(spark, sf_root, "month").collect()}
    days = {}
    for r in reference.load_daily_weather(spark, sf_root).filter("temp is not null").collect():
        days.setdefault((r.date.year, r.date.month), []).append(r.temp)
    weather = compare.compare_weather(spark, sf_root, freq="month").collect()
    assert {(r.station, r.bucket) for r in weather} <= set(rides) and len(weather) > 12
    for r in weather:
        assert r.delent == rides[r.station, r.bucket] and r.temp == pytest.approx(sum(t := days[r.bucket.year, r.bucket.month]) / len(t))

    riders = {}
    for r in compare.fare_mix(spark, sf_root).collect():
        month = (r.bucket.replace(day=28) + dt.timedelta(4)).replace(day=1) - dt.timedelta(1)
        riders[r.station, month, r.fare_type] = riders.get((r.station, month, r.fare_type), 0) + r.total_users
    fares = compare.compare_fare_mix(spark, sf_root, freq="month").collect()
    assert fares and all(riders[r.station, r.bucket, r.fare_type] == r.total_users for r in fares)
