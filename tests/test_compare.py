"""Covariate comparisons, trend fits and city-wide series."""

from __future__ import annotations

import pandas as pd
import pytest

from metroflux.operators.regression import fit_trend
from metroflux.plans import compare
from tests.compare import assert_matches

CASES = [
    (compare.compare_fare_mix, compare.FARE_MIX_COMPARISON_SQL),
    (compare.compare_fuel_price, compare.FUEL_PRICE_COMPARISON_SQL),
    (compare.compare_weather, compare.WEATHER_COMPARISON_SQL),
    (compare.citywide_weekly_series, compare.CITYWIDE_WEEKLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, job, sql):
    assert_matches(job(spark, root), root, sql)


def test_fit_example(spark):
    df = spark.createDataFrame([("s", 1.0, 2.0), ("s", 2.0, 4.0), ("s", 3.0, 5.0), ("s", 4.0, 9.0), ("s", 5.0, None)], "g string, x double, y double")
    r = fit_trend(df, "x", "y", ["g"]).first()
    assert r.n == 4
    assert r.slope == pytest.approx(2.2)
    assert r.intercept == pytest.approx(-0.5)
    assert r.r2 == pytest.approx(0.930769, abs=1e-6)
    # residuals 0.3, 0.1, -1.1, 0.7: SSR 1.8; Sxx 5
    assert r.slope_se == pytest.approx((1.8 / 2 / 5) ** 0.5)


def test_degenerate_groups_have_no_fit(spark):
    df = spark.createDataFrame([("two", 1.0, 1.0), ("two", 2.0, 2.0), ("flat", 3.0, 1.0), ("flat", 3.0, 2.0), ("flat", 3.0, 4.0)], "g string, x double, y double")
    rows = {r.g: r for r in fit_trend(df, "x", "y", ["g"]).collect()}
    for g in ("two", "flat"):
        assert rows[g].slope is None and rows[g].r2 is None and rows[g].slope_se is None


def _strict_inside(values: pd.Series) -> pd.Series:
    q1, q3 = values.quantile(0.25), values.quantile(0.75)
    iqr = q3 - q1
    return (values > q1 - 1.5 * iqr) & (values < q3 + 1.5 * iqr)


def test_trip_comparison_is_the_strict_fence_of_the_alignment(spark, sf_root):
    aligned = compare.trips_nearby(spark, sf_root).toPandas()
    fenced = compare.compare_trips_nearby(spark, sf_root).toPandas()
    expected = []
    for _, g in aligned.dropna(subset=["covariate"]).groupby(["station_id", "fleet"]):
        expected.append(g[_strict_inside(g["covariate"])])
    want = pd.concat(expected).sort_values(["station_id", "fleet", "bucket"]).reset_index(drop=True)
    got = fenced.sort_values(["station_id", "fleet", "bucket"]).reset_index(drop=True)
    assert len(got) == len(want)
    pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)


def test_trip_covariate_is_weighted_once(spark, sf_root):
    rows = compare.trips_nearby(spark, sf_root).dropna(subset=["covariate"]).limit(200)
    roll = {(r.station_id, r.fleet, r.bucket): r for r in compare.dropoffs.nearby_rollup(spark, sf_root).collect()}
    for r in rows.collect():
        base = roll[(r.station_id, r.fleet, r.bucket)]
        assert r.covariate == pytest.approx(base.passengers / (1.5 * base.weight))


def test_fits_cover_every_comparison(spark, sf_root):
    fits = compare.station_covariate_fits(spark, sf_root)
    kinds = {r.covariate for r in fits.select("covariate").distinct().collect()}
    assert kinds <= {"trips", "traffic", "fuel_price", "temperature"}
    assert {"fuel_price", "temperature"} <= kinds
    assert fits.groupBy("station", "covariate", "fleet", "measure").count().filter("count > 1").count() == 0


def test_traffic_comparison_is_the_strict_fence_of_the_alignment(spark, sf_root):
    near = compare.filter_date_range(compare.nearby_speed(spark, sf_root), "bucket", *compare.RANGE).toPandas()
    near["covariate"] = near["speed"] / (1.5 * near["weight"])
    fenced = compare.compare_traffic_nearby(spark, sf_root).toPandas()
    kept = []
    for _, g in near.dropna(subset=["covariate"]).groupby("station_id"):
        kept.append(g[_strict_inside(g["covariate"])])
    want = pd.concat(kept)
    assert sorted(zip(want.station_id, want.bucket)) == sorted(zip(fenced.station_id, fenced.bucket))


def test_panel_agrees_with_its_parts(spark, sf_root):
    panel = compare.station_weekly_panel(spark, sf_root)
    assert panel.groupBy("station_id", "bucket").count().filter("count > 1").count() == 0
    rides = {(r.station_id, r.bucket): (r.delent, r.delex) for r in compare.station_ridership(spark, sf_root).collect()}
    city = {r.bucket: (r.price, r.temp) for r in compare.citywide_weekly_series(spark, sf_root, ("2015-12-27", "2018-01-07")).collect()}
    for r in panel.collect():
        assert rides.get((r.station_id, r.bucket), (None, None)) == (r.delent, r.delex)
        price, temp = city.get(r.bucket, (None, None))
        assert r.price == pytest.approx(price) if price is not None else r.price is None
        assert r.temp == pytest.approx(temp) if temp is not None else r.temp is None


def test_radius_cut_offs_grow_neighbourhoods(spark, sf_root):
    fits = compare.radius_sensitivity_fits(spark, sf_root).toPandas()
    assert not fits.duplicated(["station_id", "fleet", "radius", "measure"]).any()
    assert set(fits.radius) <= {0.25, 0.5, 0.75, 1.0, 1.25}
    bridge = compare.geography.zone_bridge(spark, sf_root).toPandas()
    for (sid, radius), _ in fits.groupby(["station_id", "radius"]):
        assert (bridge[(bridge.station_id == sid)].weight <= radius).any()
