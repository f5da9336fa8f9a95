"""Trip feed jobs and the feed quality report against DuckDB statements."""

from __future__ import annotations

import pytest

from metroflux.plans import dropoffs, quality, trips
from tests.compare import assert_matches

CASES = [
    (trips.parse_trip_timestamps, trips.TRIP_TIMESTAMPS_SQL),
    (trips.ingest_trip_records, trips.INGESTED_TRIPS_SQL),
    (trips.select_trip_periods, trips.TRIP_PERIODS_2016_SQL),
    (trips.fill_missing_coordinates, trips.FILLED_COORDINATES_SQL),
    (trips.describe_trip_measures, trips.TRIP_MEASURES_SQL),
    (trips.iqr_cap_trips, trips.IQR_CAPPED_TRIPS_SQL),
    (quality.feed_quality_report, quality.FEED_QUALITY_SQL),
    (dropoffs.monthly_dropoff_point_counts, dropoffs.DROPOFF_POINT_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, job, sql):
    assert_matches(job(spark, root), root, sql)


def test_trip_location_is_the_same_with_or_without_broadcast(spark, root):
    from tests.compare import rows_of

    one_pass = dropoffs.located_trips(spark, root)
    split = dropoffs.located_trips(spark, root, broadcast_limit=0)
    assert rows_of(one_pass) == rows_of(split)
    zone_era = one_pass.filter("pulocationid is not null").count()
    assert zone_era > 0
