"""Jobs that follow the study's rows: losses, feeder zones, fare types in the weather, forecasts, and the run from files."""

import datetime as dt
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from metroflux.functions import parse
from metroflux.plans import compare, dropoffs, effects, forecast, geography, losses, ridership, stations, study
from metroflux.sources.tables import read_table
from tests.compare import assert_matches, rows_of
from tests.conftest import data_root


def test_fare_types_in_the_weather(spark, root):
    assert_matches(effects.fare_weather_response(spark, root), root, effects.FARE_WEATHER_SQL)
    monthly = effects.fare_weather_response(spark, root, "month").agg(F.max("n")).first()[0]
    assert 12 <= monthly <= 25


def test_feeder_zones(spark, root):
    near = defaultdict(set)
    for r in geography.zone_bridge(spark, root).collect():
        near[r.locationid].add(r.station_id)
    fed = defaultdict(Counter)
    for t in dropoffs.located_trips(spark, root).filter("dodatetime is not null").collect():
        if t.pulocationid is not None:
            for station in near.get(t.dolocationid, ()):
                fed[station][t.pulocationid] += t.passengers or 0
    want = set()
    for station, zones in fed.items():
        total = sum(zones.values())
        ranked = sorted(zones.items(), key=lambda z: (-z[1], z[0]))
        want |= {(station, z, rank, n, n / total if total else None) for rank, (z, n) in enumerate(ranked, 1)}
    rows = dropoffs.station_feeder_zones(spark, root).collect()
    assert {(r.station_id, r.pulocationid, r["rank"], r.passengers, r.share) for r in rows} == want and len(rows) == len(want)
    names = {r.location_id: (r.zone_name, r.borough) for r in read_table(spark, root, "taxi_zones").collect()}
    assert all((r.zone_name, r.borough) == names.get(r.pulocationid, (None, None)) for r in rows)


def test_every_row_has_one_outcome(spark, root):
    report = {(r.feed, r.outcome): r.rows for r in losses.study_loss_report(spark, root).collect()}
    assert set(report) == {(f, o) for f, outcomes in losses.OUTCOMES.items() for o in outcomes}
    tables = {"trips": "cab_trips", "turnstile": "turnstile_readings", "speeds": "link_speeds", "fares": "fare_reports"}
    for feed, table in tables.items():
        assert sum(n for (f, _), n in report.items() if f == feed) == read_table(spark, root, table).count()

    trips = dropoffs.located_trips(spark, root)
    assert report["trips", "no_time"] == trips.filter("dodatetime is null").count()
    assert report["trips", "no_zone"] == trips.filter("dodatetime is not null and (pulocationid is null or dolocationid is null)").count()
    clean = ridership.cleaned(spark, root)
    assert report["turnstile", "fenced"] == ridership.deltas(spark, root).count() - clean.count()
    names = {r.tsstation for r in stations.station_dimension(spark, root).collect()} - {None}
    assert report["turnstile", "used"] == clean.filter(F.col("station").isin(sorted(names))).count()
    assert report["speeds", "repeat"] == read_table(spark, root, "link_speeds").count() - read_table(spark, root, "link_speeds").select("reading_id").distinct().count()
    feed = {r[0] for r in stations.feed_names(spark, root).collect()}
    fares = read_table(spark, root, "fare_reports").select(parse.trim_text("station")).collect()
    assert report["fares", "used"] == sum(r[0] in feed for r in fares)


# ---------------------------------------------------------------- forecasts

END = dt.date(2017, 12, 31)


def history(spark, values):
    """Made-up weekly series, each given by its last weeks up to END; None is a week without a row."""
    rows = [(s, END - dt.timedelta(7 * (len(v) - 1 - n)), x, 2 * x) for s, v in values.items() for n, x in enumerate(v) if x is not None]
    return spark.createDataFrame(rows, "station string, bucket date, delent long, delex long")


def forecasts(spark, values):
    return {(r.station, r.bucket): r for r in forecast.forecasts_of(history(spark, values), END, 8).collect()}


def test_forecasts_of_known_series(spark):
    values = {"even": [100] * 30, "gaps": [80, None] * 10, "new": [50] * 10, "late": [9] * 8, "gone": [70] * 5 + [None] * 30}
    found = forecasts(spark, values)
    assert {s for s, _ in found} == {"even", "gaps", "new", "gone"} and len(found) == 4 * 16
    for (station, bucket), r in found.items():
        level = {"even": 100, "gaps": 40, "new": 50, "gone": 0 if bucket > END else 0}[station]
        assert (r.delent_forecast, r.delex_forecast) == (pytest.approx(level), pytest.approx(2 * level))
        assert (r.delent is None) == (bucket > END)
    assert found["gaps", END].delent == 0 and found["even", END].delex == 200


def test_held_out_weeks_do_not_reach_their_forecasts(spark):
    rng = np.random.default_rng(1)
    values = {s: rng.integers(50, 500, 70).tolist() for s in "abc"}
    changed = {s: v[:-8] + [9999] * 8 for s, v in values.items()}
    one, other = forecasts(spark, values), forecasts(spark, changed)
    held_out = [k for k in one if k[1] <= END]
    assert len(held_out) == 24 and all(one[k].delent_forecast == other[k].delent_forecast for k in held_out)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecasts_beat_or_match_the_recent_mean(spark, folder):
    base = tempfile.mkdtemp(prefix="run-forecast-")
    rows = forecast.forecast_station_ridership(spark, data_root(folder), out=base).collect()
    weekly = {(r.station, r.bucket): r for r in ridership.weekly_series(spark, data_root(folder)).collect()}
    first, last = END - dt.timedelta(7 * 15), END - dt.timedelta(7 * 8)
    naive = error = 0
    for r in (r for r in rows if r.bucket <= END):
        for m in ("delent", "delex"):
            weeks = [w for w in (first + dt.timedelta(7 * n) for n in range(8)) if w >= min(b for s, b in weekly if s == r.station)]
            mean = sum(getattr(weekly.get((r.station, w)), m, 0) for w in weeks) / len(weeks)
            naive += abs(r[m] - mean)
            error += abs(r[m] - r[f"{m}_forecast"])
    assert weeks[-1] == last and error <= 1.05 * naive
    assert spark.read.parquet(f"{base}/error").first().error == pytest.approx(error)


# ---------------------------------------------------------------- from files


def test_study_from_files(spark, sf_root):
    base = tempfile.mkdtemp(prefix="run-study-")
    fits = study.station_study_from_files(spark, sf_root, out=base)
    assert {r.covariate for r in fits.select("covariate").distinct().collect()} == set(study.COVARIATES.values())
    again = compare.station_covariate_fits(spark, f"{base}/landed")
    assert rows_of(fits.select("station", "measure", "n", "slope")) == rows_of(again.select("station", "measure", "n", "slope"))
    published = spark.read.parquet(f"{base}/trips/clean_trips")
    landed = dropoffs.located_trips(spark, f"{base}/landed")
    assert rows_of(landed) == rows_of(published.select(*landed.columns))
