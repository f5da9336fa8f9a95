"""Turnstile readings that keep landing, with everything derived from them kept current month by month.

Under one folder lie four tables, each partitioned by the month of the reading:

* ``readings``: all readings with a time, only ever appended to. One that landed twice is read once;
* ``latest``: each device's last reading of the month, the state that the next month's first delta needs;
* ``deltas``: entries and exits since the device's reading before;
* ``counts``: how often each value of a delta occurs. Added up over a year they give
  its fences, without any of its deltas being read.

``add_readings`` replaces the derived tables for the months that a batch changes and leaves
all others alone. It may be stopped anywhere and run again, and may get a batch twice.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from metroflux.operators.fences import value_counts
from metroflux.operators.window import counter_delta
from metroflux.sources import sinks
from metroflux.sources.feeds import DEVICE

READING_ORDER = ["reading_at", "source_file", "line_number"]
MEASURES = ["delent", "delex"]

READINGS = "ca string, unit string, scp string, station string, reading_at timestamp_ntz, entries long, exits long, source_file string, line_number long, month string"
DELTAS = "ca string, unit string, scp string, station string, reading_at timestamp_ntz, previous_at timestamp_ntz, source_file string, line_number long, delent long, delex long, year int, month string"
COUNTS = "year int, measure string, value double, cnt long, month string"


def month_of(ts: str):
    return F.date_format(ts, "yyyy-MM")


def add_readings(rows: DataFrame, base: str) -> set[str]:
    """Add typed readings to the store under ``base`` and return the months whose deltas they may change.

    These are the months of the readings, and for each device the next month in which
    it has any. Readings without a time make no delta and are left out.
    """
    spark = rows.sparkSession
    landed = Observation()
    timed = rows.filter(F.col("reading_at").isNotNull()).withColumn("month", month_of("reading_at"))
    columns = [c.split(" ")[0] for c in READINGS.split(", ")]
    observed = timed.select(*columns).observe(landed, F.collect_set("month").alias("months"))
    observed.write.mode("append").partitionBy("month").parquet(f"{base}/readings")
    touched = set(landed.get["months"])
    if not touched:
        return set()

    readings = sinks.read_back(spark, f"{base}/readings", READINGS)
    order = F.struct(*READING_ORDER)
    whole = F.struct(*columns)
    last = readings.filter(F.col("month").isin(sorted(touched))).groupBy(*DEVICE, "month").agg(F.max_by(whole, order).alias("r"))
    sinks.overwrite_partitions(last.select("r.*"), f"{base}/latest", ["month"])

    latest = sinks.read_back(spark, f"{base}/latest", READINGS)
    months = Window.partitionBy(*DEVICE).orderBy("month")
    following = latest.select("month", F.lead("month").over(months).alias("next")).filter(F.col("month").isin(sorted(touched)))
    changed = touched | {r.next for r in following.select("next").dropna().distinct().collect()}

    in_changed = F.col("month").isin(sorted(changed))
    before = latest.select("month", F.lag(whole).over(months).alias("r")).filter(in_changed & F.col("r").isNotNull())
    deltas = deltas_of_landed(readings.filter(in_changed).unionByName(before.select("r.*")))
    deltas = deltas.filter(in_changed).withColumn("year", F.year("reading_at")).drop("entries", "exits")
    sinks.replace_partitions(deltas, f"{base}/deltas", "month", changed)
    counts = value_counts(read_deltas(spark, base, changed), MEASURES, ["year", "month"])
    sinks.replace_partitions(counts, f"{base}/counts", "month", changed)
    return changed


def deltas_of_landed(readings: DataFrame) -> DataFrame:
    """Deltas of readings of which some are there more than once, without a shuffle to find the copies.

    Copies follow each other in the order of readings, so only the first one has a delta
    that counts. Of a file's readings without a line number, one is taken.
    """
    numbered = F.col("line_number").isNotNull()
    once = readings.filter(~numbered).dropDuplicates(["source_file", "line_number"])
    previous = {"reading_at": "previous_at", "source_file": "previous_file", "line_number": "previous_line"}
    found = counter_delta(readings.filter(numbered).union(once), {"entries": "delent", "exits": "delex"}, DEVICE, READING_ORDER, previous=previous)
    copy = F.col("source_file").eqNullSafe(F.col("previous_file")) & F.col("line_number").eqNullSafe(F.col("previous_line"))
    return found.filter(~copy).drop("previous_file", "previous_line")


def read_deltas(spark: SparkSession, base: str, months: Iterable[str] | None = None) -> DataFrame:
    """Stored deltas, of the given months or all."""
    return sinks.read_partitions(spark, f"{base}/deltas", DELTAS, "month", months, never_null="reading_at")


def delta_counts(spark: SparkSession, base: str) -> DataFrame:
    """``year, measure, value, cnt`` of all stored deltas; a value has a row for each month."""
    return sinks.read_partitions(spark, f"{base}/counts", COUNTS, "month", never_null="measure").drop("month")
