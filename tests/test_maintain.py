"""Incremental merges and streams end where a one-shot computation ends, however they are fed."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from metroflux.operators.fences import value_counts
from metroflux.plans import counter_store, maintain, ridership
from metroflux.sources.feeds import turnstile_readings
from metroflux.sources.tables import read_table
from metroflux.streaming import ingest
from tests.compare import assert_matches, rows_of


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-merge-")


def test_weekly_merge_equals_one_shot(spark, root):
    assert_matches(maintain.merge_weekly_ridership(spark, root, out=_fresh()), root, ridership.WEEKLY_RIDERSHIP_SQL)


def test_weekly_merge_ignores_batching_and_replays(spark, sf_root):
    base = _fresh()
    store, table = os.path.join(base, "readings"), os.path.join(base, "weekly")
    raw = read_table(spark, sf_root, "turnstile_readings")
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    # Newest files first, in uneven batches, with one batch merged twice.
    order = files[::-1]
    batches = [order[:3], order[3:40], order[3:40], order[40:]]
    for names in batches:
        maintain.merge_ridership_batch(spark, raw.filter(F.col("source_file").isin(names)), store, table)
    merged = spark.read.parquet(table).select("station", "bucket", "delent", "delex")
    assert rows_of(merged) == rows_of(ridership.weekly_series(spark, sf_root))


def test_merge_stopped_while_it_replaces_a_partition(spark, sf_root, monkeypatch):
    base = _fresh()
    store, table = os.path.join(base, "readings"), os.path.join(base, "weekly")
    raw = read_table(spark, sf_root, "turnstile_readings")
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    early, late = (raw.filter(F.col("source_file").isin(names)) for names in (files[:60], files[60:]))
    maintain.merge_ridership_batch(spark, early, store, table)

    def stop(df, path, by):
        for r in df.select(*by).distinct().collect():
            shutil.rmtree(os.path.join(path, f"{by[0]}={r[0]}"), ignore_errors=True)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(maintain, "overwrite_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            maintain.merge_ridership_batch(spark, late, store, table)
    maintain.merge_ridership_batch(spark, late, store, table)
    merged = spark.read.parquet(table).select("station", "bucket", "delent", "delex")
    assert rows_of(merged) == rows_of(ridership.weekly_series(spark, sf_root))


def test_files_and_readings_without_a_date(spark, sf_root):
    """Made-up file name without a date, and readings whose time can't be read."""
    base = _fresh()
    store, table = os.path.join(base, "counters"), os.path.join(base, "weekly")
    raw = read_table(spark, sf_root, "turnstile_readings")
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    undated = raw.withColumn("source_file", F.when(F.col("source_file") == files[3], "resent.txt").otherwise(F.col("source_file")))
    undated = undated.withColumn("time_text", F.when(F.col("line_number") % 50 == 7, "?").otherwise(F.col("time_text")))
    undated.write.parquet(f"{base}/turnstile_readings.parquet")
    maintain.merge_ridership_batch(spark, undated.filter("time_text = '?'"), store, table)
    assert not os.path.exists(table)
    assert rows_of(maintain.merge_weekly_ridership(spark, base)) == rows_of(ridership.weekly_series(spark, base))


def test_fences_come_from_stored_counts(spark, sf_root):
    """Value counts equal those of all deltas after every batch, and only changed months are written."""
    base = _fresh()
    raw = read_table(spark, sf_root, "turnstile_readings")
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    seen = []
    for names in (files[10:30], files[40:44], files[:10], files[44:46]):
        seen += names
        months = counter_store.add_readings(turnstile_readings(raw.filter(F.col("source_file").isin(names))), base)
        assert len(months) <= len(names) // 4 + 3
        so_far = turnstile_readings(raw.filter(F.col("source_file").isin(seen)))
        deltas = ridership.deltas_of(so_far.dropDuplicates(["source_file", "line_number"])).withColumn("year", F.year("reading_at"))
        counts = counter_store.delta_counts(spark, base).groupBy("year", "measure", "value").agg(F.sum("cnt").alias("cnt"))
        assert rows_of(counts) == rows_of(value_counts(deltas, ["delent", "delex"], ["year"]))


def test_readings_that_landed_twice_have_one_delta(spark):
    at = lambda day, hour: dt.datetime(2016, 5, day, hour)
    rows = [("A", at(1, 0), 10, "f", 1), ("A", at(1, 4), 15, "f", 2), ("A", at(2, 0), 35, "f", 3), ("B", at(1, 0), 7, "f", 4), ("B", at(1, 0), 8, "g", 4)]
    unnumbered = [("C", at(1, 0), 1, "f", None), ("C", at(1, 4), 5, "f", None)]
    df = spark.createDataFrame(rows * 3 + unnumbered, "ca string, reading_at timestamp_ntz, entries long, source_file string, line_number long")
    df = df.select("*", F.lit("u").alias("unit"), F.lit("s").alias("scp"), F.col("entries").alias("exits"))
    found = counter_store.deltas_of_landed(df)
    assert sorted((r.ca, r.line_number, r.delent, r.previous_at) for r in found.collect()) == [
        ("A", 2, 5, at(1, 0)), ("A", 3, 20, at(1, 4)), ("B", 4, 1, at(1, 0))
    ]
    # Only readings without a number are brought together by file and line.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [source_file") == plan.count("isnull(line_number") > 0


def test_a_month_can_lose_its_last_delta(spark):
    """Made-up readings: one without counters comes late, between two others."""
    base = _fresh()
    at = lambda month, day: dt.datetime(2016, month, day)
    row = lambda when, n, count: ("a", "b", "c", "X", when, count, count, "f.txt", n)
    schema = "ca string, unit string, scp string, station string, reading_at timestamp_ntz, entries long, exits long, source_file string, line_number long"
    add = lambda rows: counter_store.add_readings(spark.createDataFrame(rows, schema), base)
    assert add([row(at(1, 5), 1, 10), row(at(3, 5), 2, 30)]) == {"2016-01", "2016-03"}
    assert [r.delent for r in counter_store.read_deltas(spark, base).collect()] == [20]
    assert add([row(at(2, 5), 3, None)]) == {"2016-02", "2016-03"}
    assert counter_store.read_deltas(spark, base).count() == 0 == counter_store.delta_counts(spark, base).count()


def test_link_merge_counts_a_reading_once(spark, sf_root):
    base = _fresh()
    store, table = os.path.join(base, "readings"), os.path.join(base, "hourly")
    raw = read_table(spark, sf_root, "link_speeds")
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    for names in (files[len(files) // 2 :], files, files[: len(files) // 2]):
        maintain.merge_link_batch(spark, raw.filter(F.col("source_file").isin(names)), store, table)
    assert_matches(maintain.hourly_table(spark, table), sf_root, maintain.MERGED_HOURLY_SPEED_SQL)


def test_streams_survive_restart(spark, sf_root):
    base = _fresh()
    table, checkpoint = os.path.join(base, "t"), os.path.join(base, "c")
    source = os.path.join(sf_root, "turnstile_readings.parquet")
    for _ in range(3):
        ingest.turnstile_ingest(spark, source, table, checkpoint)
    got = spark.read.parquet(table)
    assert got.count() == got.select("source_file", "line_number").distinct().count()
    assert_matches(got.select(*ingest.READING_COLUMNS), sf_root, ingest.STREAMED_READINGS_SQL)


def test_trip_stream_matches_typed_trips(spark, root):
    assert_matches(ingest.stream_trip_ingest(spark, root, out=_fresh()), root, ingest.STREAMED_TRIPS_SQL)


def test_hourly_stream_matches_sql(spark, root):
    assert_matches(ingest.stream_hourly_link_speed(spark, root, out=_fresh()), root, ingest.STREAMED_HOURLY_SPEED_SQL)
