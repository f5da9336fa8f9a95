"""Tables kept current as feed files keep landing.

A merge may be stopped at any point and run again, and a batch may be merged twice:

* landed rows are appended to a row store partitioned by time, which is never
  rewritten. A row that landed twice is read once, by the feed's own identity
  (``source_file, line_number`` for turnstile readings, ``reading_id`` for link readings);
* derived tables are recomputed from the store for the partitions that a batch touches,
  and only these are replaced. If a crash loses one, merging the batch again restores it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.functions.buckets import hour_label
from metroflux.functions.parse import file_date, file_month_compact
from metroflux.plans import counter_store, ridership, speeds
from metroflux.session import stage_path
from metroflux.sources import sinks
from metroflux.sources.feeds import link_readings, turnstile_readings
from metroflux.sources.sinks import overwrite_partitions
from metroflux.sources.tables import read_table


def add_to_store(new_rows: DataFrame, store: str, partition: str) -> list:
    """Append ``new_rows`` to the partitioned row store; return the partition values touched."""
    new_rows.write.mode("append").partitionBy(partition).parquet(store)
    return [r[0] for r in new_rows.select(partition).distinct().collect()]


# ---------------------------------------------------------------- weekly ridership


def merge_ridership_batch(spark: SparkSession, batch_raw: DataFrame, store: str, table: str) -> None:
    """Merge one batch of landed turnstile rows and refresh the weekly station table.

    The store brings the deltas and value counts of the changed months up to date
    (``counter_store``). A changed month moves its year's fences, so the weeks of that
    year are summed anew from the stored deltas; no reading is differenced again. A
    week labelled early in a year also holds the last days of the year before.
    """
    changed = counter_store.add_readings(turnstile_readings(batch_raw), store)
    if not changed:
        return
    years = {int(m[:4]) + n for m in changed for n in (0, 1)}
    months = {f"{y}-{m:02}" for y in years for m in range(1, 13)} | {f"{y - 1}-12" for y in years}
    counts = counter_store.delta_counts(spark, store).filter(F.col("year").isin(sorted({int(m[:4]) for m in months})))
    weekly = ridership.series_of(ridership.cleaned_of(counter_store.read_deltas(spark, store, months), counts=counts))
    overwrite_partitions(weekly.withColumn("year", F.year("bucket")).filter(F.col("year").isin(sorted(years))), table, ["year"])


def merge_weekly_ridership(spark: SparkSession, root: str, out: str | None = None, batch_months: int = 3) -> DataFrame:
    """Build the weekly station ridership table by merging turnstile files in landing order.

    Files are grouped into batches of ``batch_months`` months of file dates and
    merged one batch after another, as they would arrive.
    """
    base = out or stage_path(spark, "weekly_ridership_merge")
    store, table = os.path.join(base, "counters"), os.path.join(base, "weekly")
    raw = read_table(spark, root, "turnstile_readings")
    sinks.ensure_table(spark, table, WEEKLY_SCHEMA, ["year"])
    files = raw.select("source_file", file_date("source_file").alias("landed"))
    for names in file_batches(files, batch_months):
        merge_ridership_batch(spark, raw.filter(F.col("source_file").isin(names)), store, table)
    return sinks.read_back(spark, table, WEEKLY_SCHEMA).select("station", "bucket", "delent", "delex")


WEEKLY_SCHEMA = "station string, bucket date, delent long, delex long, year int"


def file_batches(files: DataFrame, batch_months: int) -> list[list[str]]:
    """Landed file names (``source_file, landed`` date) in consecutive batches of ``batch_months`` months.

    Only the list of file names, one per landed file, reaches the driver.
    Files without a readable date form a last batch.
    """
    groups: dict[int | None, list[str]] = {}
    for name, landed in files.distinct().collect():
        key = None if landed is None else (landed.year * 12 + landed.month - 1) // batch_months
        groups.setdefault(key, []).append(name)
    return [sorted(groups[k]) for k in sorted(groups, key=lambda k: (k is None, k or 0))]


# ---------------------------------------------------------------- hourly link speed


HOURLY_COLUMNS = ["link_id", "hour", "speed", "travel_time", "n"]


def merge_link_batch(spark: SparkSession, batch_raw: DataFrame, store: str, table: str) -> None:
    """Merge one batch of landed link readings and refresh the hourly table for the months touched.

    A reading repeated in a later file (same ``reading_id``) counts once.
    """
    typed = link_readings(batch_raw).filter(F.col("reading_at").isNotNull())
    rows = typed.withColumn("month", F.date_format("reading_at", "yyyy-MM"))
    touched = add_to_store(rows, store, "month")
    if not touched:
        return
    stored = sinks.read_back(spark, store, rows.schema).filter(F.col("month").isin(touched))
    stored = stored.dropDuplicates(["reading_id"])
    hourly = stored.groupBy("link_id", hour_label("reading_at").alias("hour"), "month").agg(
        F.avg("speed").alias("speed"), F.avg("travel_time").alias("travel_time"), F.count("*").alias("n")
    )
    overwrite_partitions(hourly, table, ["month"])


def hourly_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*HOURLY_COLUMNS)


def merge_late_link_readings(spark: SparkSession, root: str, out: str | None = None, batch_months: int = 3) -> DataFrame:
    """Build the hourly link speed table by merging monthly files in landing order, ``batch_months`` files at a time."""
    base = out or stage_path(spark, "hourly_speed_merge")
    store, table = os.path.join(base, "readings"), os.path.join(base, "hourly")
    raw = read_table(spark, root, "link_speeds")
    files = raw.select("source_file", file_month_compact("source_file").alias("landed"))
    for names in file_batches(files, batch_months):
        merge_link_batch(spark, raw.filter(F.col("source_file").isin(names)), store, table)
    return hourly_table(spark, table)


# ---------------------------------------------------------------- reference SQL

MERGED_HOURLY_SPEED_SQL = "WITH " + speeds._READINGS + """
SELECT link_id, date_trunc('hour', reading_at) AS hour, avg(speed) AS speed, avg(travel_time) AS travel_time,
       count(*) AS n
FROM timed WHERE reading_at IS NOT NULL GROUP BY ALL
"""
