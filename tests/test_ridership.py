"""Ridership jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from metroflux.plans import ridership as r
from tests.compare import assert_matches

CASES = [
    (r.combine_reading_time, r.COMBINE_READING_TIME_SQL),
    (r.ingest_turnstile_readings, r.INGESTED_READINGS_SQL),
    (r.counter_deltas, r.COUNTER_DELTAS_SQL),
    (r.delta_quartiles, r.DELTA_QUARTILES_SQL),
    (r.tukey_fence_deltas, r.TUKEY_FENCED_DELTAS_SQL),
    (r.clean_ridership, r.CLEAN_RIDERSHIP_SQL),
    (r.resample_ridership, r.WEEKLY_RIDERSHIP_SQL),
    (r.filter_weekday_readings, r.WEDNESDAY_RIDERSHIP_SQL),
    (r.ridership_date_slice, r.WEEKLY_RIDERSHIP_2016_SQL),
    (r.dense_weekly_ridership, r.DENSE_WEEKLY_RIDERSHIP_SQL),
    (r.ridership_value_range, r.WEEKLY_RIDERSHIP_RANGE_SQL),
    (r.weekday_ridership_profile, r.WEEKDAY_PROFILE_SQL),
    (r.counter_anomaly_report, r.COUNTER_ANOMALIES_SQL),
    (r.regroup_series_by_key, r.WEEKLY_RIDERSHIP_SQL),
    (r.export_resampled_csv, r.RESAMPLED_SERIES_ALL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, job, sql):
    assert_matches(job(spark, root), root, sql)


def test_approx_fences_within_rank_band(spark, sf_root):
    exact = {(x.year, x.measure): x for x in r.delta_quartiles(spark, sf_root).collect()}
    deltas = r.deltas(spark, sf_root).select("year", "delent", "delex").collect()
    for row in r.approx_delta_fences(spark, sf_root).collect():
        values = sorted(getattr(d, row.measure) for d in deltas if d.year == row.year)
        n = len(values)
        assert row.n == n == exact[(row.year, row.measure)].n
        for p, q in ((0.25, row.q1), (0.75, row.q3)):
            ranks = [i for i, v in enumerate(values, start=1) if v == q]
            assert ranks, q
            assert min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1
        assert row.lower == pytest.approx(row.q1 - 1.5 * (row.q3 - row.q1))


def test_deltas_telescope(spark, sf_root):
    deltas = r.deltas(spark, sf_root)
    readings = r.readings(spark, sf_root).filter("reading_at is not null")
    from pyspark.sql import functions as F
    per_device = deltas.groupBy("ca", "unit", "scp").agg(F.sum("delent").alias("s"))
    spans = readings.groupBy("ca", "unit", "scp").agg(
        (F.max_by("entries", F.struct("reading_at", "source_file", "line_number"))
         - F.min_by("entries", F.struct("reading_at", "source_file", "line_number"))).alias("span"),
        F.count(F.when(F.col("entries").isNull(), 1)).alias("nulls"),
    )
    for row in per_device.join(spans, ["ca", "unit", "scp"]).collect():
        if row.nulls == 0:
            assert row.s == row.span
