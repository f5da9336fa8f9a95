"""Effects of weather and weekday on ridership, and models of several covariates."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from metroflux.functions.parse import parse_iso_timestamp
from metroflux.operators.regression import fit_linear
from metroflux.plans import compare, dropoffs, effects
from metroflux.sources.tables import read_table
from tests.compare import assert_matches, rows_of


def test_weather_effect_matches_sql(spark, root):
    assert_matches(effects.weather_ridership_effect(spark, root), root, effects.WEATHER_EFFECT_SQL)


def test_linear_model_recovers_known_terms(spark):
    rng = np.random.default_rng(3)
    a, b, noise = rng.normal(50, 9, 40), rng.normal(2, 1, 40), rng.normal(0, 1, 40)
    rows = [("fit", float(x), float(z), float(5 + 2 * x - 3 * z + e)) for x, z, e in zip(a, b, noise)]
    rows += [("fit", None, 1.0, 1.0), ("empty", None, 1.0, 1.0)]
    rows += [("dependent", float(n), 2.0 * n + 1, float(n % 3)) for n in range(9)]
    rows += [("constant", float(n), 4.1, float(n % 3)) for n in range(9)]
    rows += [("short", float(n), float(n * n), 1.0) for n in range(3)]
    df = spark.createDataFrame(rows, "g string, a double, b double, y double")
    found = {(r.g, r.term): r for r in fit_linear(df, ["a", "b"], "y", ["g"]).collect()}
    x = np.stack([np.ones(40), a, b], axis=1)
    y = 5 + 2 * a - 3 * b + noise
    estimates = np.linalg.solve(x.T @ x, x.T @ y)
    residual = y - x @ estimates
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * (residual @ residual) / 37)
    for term, estimate, error in zip(["intercept", "a", "b"], estimates, errors):
        r = found["fit", term]
        assert (r.n, r.coefficient, r.std_error) == (40, pytest.approx(estimate), pytest.approx(error))
        assert r.r2 == pytest.approx(1 - residual @ residual / np.sum((y - y.mean()) ** 2))
        for g in ("dependent", "constant", "short"):
            assert found[g, term].coefficient is None and found[g, term].std_error is None and found[g, term].r2 is None
    assert {g for g, _ in found} == {"fit", "dependent", "constant", "short"}


def test_wednesdays_alone_equal_a_comparison_of_wednesday_trips(spark, sf_root, tmp_path):
    for name in ("turnstile_readings", "subway_stations", "taxi_zones"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf_root}/{name}.parquet")
    trips = read_table(spark, sf_root, "cab_trips")
    trips.where(F.dayofweek(parse_iso_timestamp("dropoff_datetime")) == 4).write.parquet(f"{tmp_path}/cab_trips.parquet")
    alone = compare.compare_trips_nearby(spark, str(tmp_path)).select("station_id", F.concat(F.substring("fleet", 1, 1), F.lit("cabs")), "bucket", "covariate")
    found = effects.weekday_comparisons(spark, sf_root).where("weekday = 2 and covariate <> 'traffic'")
    assert rows_of(found.select("station_id", "covariate", "bucket", "x")) == rows_of(alone)


def test_weekday_covariates_are_computed_once(spark, sf_root, tmp_path):
    for name in ("turnstile_readings", "subway_stations", "taxi_zones", "link_speeds", "road_links"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf_root}/{name}.parquet")
    read_table(spark, sf_root, "cab_trips").limit(0).write.parquet(f"{tmp_path}/cab_trips.parquet")
    found = effects.weekday_comparisons(spark, str(tmp_path))
    assert not [f for f in found.inputFiles() if "cab_trips" in f or "link_speeds" in f]
    assert [r.covariate for r in found.select("covariate").distinct().collect()] == ["traffic"]


def test_trip_distance_is_summed_over_neighbour_zones(spark, sf_root):
    found = dropoffs.nearby_trip_distance(spark, sf_root)
    assert rows_of(found.drop("distance")) == rows_of(dropoffs.nearby_rollup(spark, sf_root).drop("weight"))
    trips = dropoffs.located_trips(spark, sf_root).where("dodatetime is not null and pulocationid is not null").toPandas()
    bridge = dropoffs.zone_bridge(spark, sf_root).toPandas()
    want = trips.merge(bridge, left_on="dolocationid", right_on="locationid").groupby(["station_id", "fleet"])["distance"].sum()
    got = found.toPandas().groupby(["station_id", "fleet"])["distance"].sum()
    assert got.to_dict() == pytest.approx(want.to_dict())
