"""Speed, fare, fuel and weather jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from metroflux.plans import fares, reference, speeds
from tests.compare import assert_matches

CASES = [
    (speeds.parse_speed_timestamps, speeds.SPEED_LAYOUTS_SQL),
    (speeds.ingest_link_speeds, speeds.INGESTED_SPEEDS_SQL),
    (speeds.resample_link_speeds, speeds.WEEKLY_LINK_SPEED_SQL),
    (speeds.hourly_link_speed, speeds.HOURLY_LINK_SPEED_SQL),
    (speeds.monthly_median_speed, speeds.MONTHLY_MEDIAN_SPEED_SQL),
    (speeds.strict_fence_covariate, speeds.STRICT_WEEKLY_SPEED_SQL),
    (fares.ingest_fare_reports, fares.INGESTED_FARES_SQL),
    (fares.melt_fare_counts, fares.MELTED_FARES_SQL),
    (fares.fare_totals, fares.FARE_TOTALS_SQL),
    (fares.parse_fare_counts, fares.FARE_COUNT_CHECKS_SQL),
    (fares.shift_fare_dates, fares.FARE_FILE_DATES_SQL),
    (fares.normalise_station_keys, fares.STATION_KEYS_SQL),
    (fares.map_fare_complexes, fares.FARE_COMPLEXES_SQL),
    (reference.load_fuel_prices, reference.FUEL_PRICES_SQL),
    (reference.load_daily_weather, reference.DAILY_WEATHER_SQL),
    (reference.melt_price_matrix, reference.MONTHLY_PRICES_SQL),
    (reference.align_series, reference.ALIGNED_PRICE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, job, sql):
    assert_matches(job(spark, root), root, sql)


def test_approx_speed_quartiles_within_rank_band(spark, sf_root):
    from pyspark.sql import functions as F

    from metroflux.functions.buckets import month_label

    readings = speeds.timed_readings(spark, sf_root).filter("speed is not null").select(
        "link_id", month_label("reading_at").alias("bucket"), "speed"
    )
    groups: dict = {}
    for r in readings.collect():
        groups.setdefault((r.link_id, r.bucket), []).append(r.speed)
    for row in speeds.approx_speed_quartiles(spark, sf_root).collect():
        values = sorted(groups[(row.link_id, row.bucket)])
        n = len(values)
        assert row.n == n
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            ranks = [i for i, v in enumerate(values, start=1) if v == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1
    assert F is not None


def test_fare_date_example(spark):
    from pyspark.sql import functions as F

    from metroflux.functions.parse import file_date

    df = spark.createDataFrame([("fares_160116.csv",)], "f string")
    row = df.select(file_date("f").alias("d")).select(
        F.date_add("d", -14).alias("load"), F.date_add("d", -6).alias("label"), F.dayofweek(F.date_add("d", -6)).alias("dow")
    ).first()
    assert str(row.load) == "2016-01-02" and str(row.label) == "2016-01-10" and row.dow == 1


def test_number_parsing_examples(spark):
    from metroflux.functions.parse import to_number

    # Made-up cell texts covering padding, exponents and malformed numbers.
    texts = ["0005", "12  ", "1e3", "", "abc", "1,000", "nan", "1d"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(to_number("t").alias("v")).collect()]
    assert got == [5.0, 12.0, 1000.0, None, None, None, None, None]
