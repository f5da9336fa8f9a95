"""Counter alerts of a stream, whatever order the readings arrive in."""

import shutil
import tempfile

from pyspark.sql import functions as F

from metroflux.plans import maintain
from metroflux.sources.tables import read_table
from metroflux.streaming import alerts, ingest
from tests.compare import assert_matches, rows_of


def test_alerts_match_sql(spark, root):
    got = alerts.stream_counter_alerts(spark, root, out=tempfile.mkdtemp(prefix="run-alerts-"))
    assert got.count() > 0
    assert_matches(got, root, alerts.COUNTER_ALERTS_SQL)


def test_late_readings_correct_alerts(spark, sf_root):
    """Readings arrive in three parts, cut across devices and time; the stream stops after each."""
    base = tempfile.mkdtemp(prefix="run-alerts-")
    raw = read_table(spark, sf_root, "turnstile_readings")
    part = F.pmod(F.xxhash64("source_file", "line_number"), F.lit(3))
    stood = []
    for n in range(3):
        raw.filter(part == n).coalesce(1).write.parquet(f"{base}/parts/{n}")
        source = f"{base}/landing"
        shutil.copytree(f"{base}/parts/{n}", source, dirs_exist_ok=True, ignore=shutil.ignore_patterns("_*", ".*"))
        alerts.watch_counters(spark, source, f"{base}/out")
        stood.append(set(rows_of(alerts.read_alerts(spark, f"{base}/out"))))
    assert stood[0] - stood[2], "some early alerts are withdrawn"
    assert_matches(alerts.read_alerts(spark, f"{base}/out"), sf_root, alerts.COUNTER_ALERTS_SQL)


def test_months_are_derived_once_however_many_files_landed(spark, sf_root, tmp_path):
    """Each of the files holds readings of all months."""
    for table in ("turnstile_readings", "link_speeds"):
        read_table(spark, sf_root, table).repartition(40).write.parquet(f"{tmp_path}/{table}.parquet")
    got = alerts.stream_counter_alerts(spark, str(tmp_path), out=f"{tmp_path}/alerts")
    assert_matches(got, sf_root, alerts.COUNTER_ALERTS_SQL)
    speeds = ingest.stream_hourly_link_speed(spark, str(tmp_path), out=f"{tmp_path}/speeds")
    assert_matches(speeds, sf_root, ingest.STREAMED_HOURLY_SPEED_SQL)
    for stream in ("alerts", "speeds"):
        assert [p.name for p in (tmp_path / stream / "checkpoint" / "commits").glob("[0-9]*")] == ["0"]


def test_nothing_landed(spark, sf_root, tmp_path):
    read_table(spark, sf_root, "turnstile_readings").limit(0).write.parquet(f"{tmp_path}/turnstile_readings.parquet")
    assert alerts.stream_counter_alerts(spark, str(tmp_path), out=f"{tmp_path}/out").count() == 0
    assert maintain.merge_weekly_ridership(spark, str(tmp_path)).count() == 0
