"""Cleaned trips kept in storage: an archive in time order, and weekly series that are redone year by year."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroflux.operators.resample import resample_sum
from metroflux.plans.dropoffs import located_trips
from metroflux.session import stage_path
from metroflux.sources import sinks

TRIPS = (
    "fleet string, pudatetime timestamp_ntz, dodatetime timestamp_ntz, passengers long, distance double, "
    "pulocationid long, dolocationid long"
)
SERIES = "fleet string, dolocationid long, pulocationid long, passengers long, bucket date"


# ---------------------------------------------------------------- archive


def number_in_order(df: DataFrame, ts: str, out: str = "position") -> DataFrame:
    """Number rows from 1 in order of ``ts``, without a task that sees them all.

    Rows are numbered within their hour, after the number of rows in all hours before.
    """
    hour = F.date_trunc("hour", F.col(ts).cast("timestamp_ntz"))
    keyed = df.withColumn("__hour", hour)
    hours = keyed.groupBy("__hour").agg(F.count("*").alias("__rows"))
    earlier = Window.orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    starts = hours.select("__hour", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    own = F.row_number().over(Window.partitionBy("__hour").orderBy(ts))
    return keyed.withColumn("__own", own).join(starts, "__hour").select((F.col("__before") + F.col("__own")).alias(out), *df.columns)


def archive_trips_in_time_order(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store all cleaned trips with a drop-off time in its order, and return the archive.

    Files follow one another in time, so a replay reads them by name, and a stretch of time lies in few of them.
    """
    path = out or stage_path(spark, "trip_archive")
    located = sinks.store(located_trips(spark, root).filter(F.col("dodatetime").isNotNull()), stage_path(spark, "located_trips"))
    numbered = number_in_order(located, "dodatetime")
    sinks.write_in_order(numbered, path, ["position"])
    return sinks.read_back(spark, path, numbered.schema)


# ---------------------------------------------------------------- yearly refresh


def read_trip_years(spark: SparkSession, path: str, years: Iterable[int] | None = None) -> DataFrame:
    """Stored trips, or only those that ended in ``years``: no other year's files are opened."""
    return sinks.read_partitions(spark, path, TRIPS + ", year int", "year", years, never_null="fleet")


def weeks_of(years: Iterable[int]) -> list[dt.date]:
    """Sundays of all Monday-to-Sunday weeks with a day in one of ``years``."""
    weeks = set()
    for year in years:
        first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
        sunday = first + dt.timedelta(6 - first.weekday())
        weeks |= {sunday + dt.timedelta(7 * n) for n in range((last - sunday).days // 7 + 2) if sunday + dt.timedelta(7 * n - 6) <= last}
    return sorted(weeks)


def weekly_passengers(trips: DataFrame) -> DataFrame:
    """Passengers per fleet, week, drop-off and pick-up zone of trips with both zones."""
    series = resample_sum(trips.filter(F.col("pulocationid").isNotNull()), "dodatetime", "week", ["fleet", "dolocationid", "pulocationid"], ["passengers"])
    return series.select("fleet", "dolocationid", "pulocationid", F.col("passengers").cast("long").alias("passengers"), "bucket")


def redo_weeks(spark: SparkSession, trips: str, series: str, years: Iterable[int]) -> DataFrame:
    """Replace the weeks of ``years`` in the stored series by what the stored trips now give, and return them.

    A week at the turn of a year also takes its trips from the year beside it. Weeks that have lost their trips end up empty.
    """
    weeks = weeks_of(years)
    touched = {day.year for w in weeks for day in (w, w - dt.timedelta(6))}
    redone = weekly_passengers(read_trip_years(spark, trips, touched)).filter(F.col("bucket").isin(weeks))
    sinks.replace_partitions(redone, series, "bucket", weeks)
    return read_series(spark, series, weeks)


def read_series(spark: SparkSession, series: str, weeks: Iterable[dt.date] | None = None) -> DataFrame:
    stored = sinks.read_partitions(spark, series, SERIES, "bucket", weeks, never_null="fleet")
    return stored.select("fleet", "bucket", "dolocationid", "pulocationid", "passengers")


def refresh_trip_years(spark: SparkSession, root: str, years: Iterable[int] = (2017,), out: str | None = None) -> DataFrame:
    """Bring the stored trips of ``years`` and the weekly series of their weeks up to date with the landed trips; return these weeks.

    A folder without stored trips is filled with all years and weeks first.
    """
    base, years = out or stage_path(spark, "trip_years"), sorted(set(years))
    trips, series = f"{base}/trips", f"{base}/weekly"
    landed = located_trips(spark, root).withColumn("year", F.year("dodatetime")).filter(F.col("year").isNotNull())
    if sinks.exists(spark, trips):
        sinks.replace_partitions(landed.filter(F.col("year").isin(years)), trips, "year", years)
    else:
        sinks.ensure_table(spark, trips, TRIPS + ", year int", ["year"])
        sinks.overwrite_partitions(landed, trips, ["year"])
        sinks.ensure_table(spark, series, SERIES, ["bucket"])
        others = weekly_passengers(read_trip_years(spark, trips)).filter(~F.col("bucket").isin(weeks_of(years)))
        sinks.overwrite_partitions(others, series, ["bucket"])
    return redo_weeks(spark, trips, series, years)
