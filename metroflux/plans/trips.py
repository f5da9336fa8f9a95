"""Taxi trip feed: typed records, period selection, profiling and caps.

Jobs read the landed ``cab_trips`` table (both fleets, both schema eras: pick-up
and drop-off coordinates until June 2016, zone ids from July 2016). Fleet and
file month come only from the file name, so selecting periods is a filter on
``source_file`` that Parquet can push down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.functions import parse
from metroflux.operators import fences as fence_ops
from metroflux.session import stage_path
from metroflux.sources import sinks
from metroflux.sources.feeds import trip_records
from metroflux.sources.tables import read_table

FLEETS = ("green", "yellow")
COORDINATES = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
# First month of the zone-id era; earlier files carry coordinates.
ZONE_ERA_START = "2016-07-01"


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cab_trips")


def ingest_trip_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One typed row per trip record; stored partitioned by fleet and file year."""
    typed = trip_records(_raw(spark, root)).withColumn("file_year", F.year("file_month"))
    path = out or stage_path(spark, "trips")
    return sinks.store(typed, path, ["fleet", "file_year"]).drop("file_year")


def parse_trip_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Strictly read pick-up and drop-off times and the trip length in minutes."""
    raw = _raw(spark, root)
    pu = parse.parse_iso_timestamp("pickup_datetime")
    do = parse.parse_iso_timestamp("dropoff_datetime")
    return raw.select("pickup_datetime", "dropoff_datetime", pu.alias("pickup_at"), do.alias("dropoff_at")).withColumn(
        "minutes", F.expr("timestampdiff(SECOND, pickup_at, dropoff_at)") / 60.0
    )


def _months_between(start: str, end: str) -> list[str]:
    y0, m0 = map(int, start.split("-"))
    y1, m1 = map(int, end.split("-"))
    out = []
    while (y0, m0) <= (y1, m1):
        out.append(f"{y0:04d}-{m0:02d}")
        y0, m0 = (y0 + 1, 1) if m0 == 12 else (y0, m0 + 1)
    return out


def trip_file_names(fleets: Sequence[str], months: Sequence[str]) -> list[str]:
    """File names of the monthly trip files for the given fleets and ``yyyy-MM`` months."""
    return [f"{fleet}_tripdata_{month}.csv" for fleet in fleets for month in months]


def select_trip_periods(
    spark: SparkSession,
    root: str,
    fleets: Sequence[str] = FLEETS,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Rows per chosen (fleet, file month), and how many were picked up in another month."""
    months = list(months) if months is not None else _months_between("2016-01", "2016-12")
    raw = _raw(spark, root).filter(F.col("source_file").isin(trip_file_names(fleets, months)))
    file_month = F.regexp_extract("source_file", r"(\d{4}-\d{2})\.csv$", 1)
    pickup_month = F.date_format(parse.parse_iso_timestamp("pickup_datetime"), "yyyy-MM")
    other = F.coalesce(pickup_month != file_month, F.lit(True))
    return raw.groupBy(parse.fleet_of("source_file").alias("fleet"), file_month.alias("file_month")).agg(
        F.count("*").alias("rows"),
        F.sum(F.when(other, 1).otherwise(0)).cast("long").alias("other_month_rows"),
    )


def fill_missing_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Coordinate-era files: rows, rows with a missing fix, and rows with a zero after filling."""
    raw = _raw(spark, root)
    era = raw.filter(parse.file_month_iso("source_file") < F.lit(ZONE_ERA_START).cast("date"))
    any_null = F.lit(False)
    for c in COORDINATES:
        any_null = any_null | F.col(c).isNull()
    filled = era.withColumn("__filled", any_null).fillna(0.0, subset=COORDINATES)
    any_zero = F.lit(False)
    for c in COORDINATES:
        any_zero = any_zero | (F.col(c) == 0.0)
    return filled.groupBy("source_file").agg(
        F.count("*").alias("rows"),
        F.sum(F.col("__filled").cast("long")).alias("filled"),
        F.sum(any_zero.cast("long")).alias("zeros"),
    )


def describe_trip_measures(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles per fleet and measure."""
    raw = _raw(spark, root).select(
        parse.fleet_of("source_file").alias("fleet"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("passenger_count").cast("double").alias("passenger_count"),
    )
    measures = ["trip_distance", "passenger_count"]
    long = raw.select(
        "fleet",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])).alias("m"),
    ).select("fleet", "m.measure", "m.value")
    moments = long.groupBy("fleet", "measure").agg(
        F.count("*").alias("rows"),
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = fence_ops.quartiles(raw, measures, ["fleet"], probabilities=(0.25, 0.5, 0.75))
    q = q.select("fleet", "measure", *[F.col("q")[i].alias(n) for i, n in enumerate(("q1", "median", "q3"))])
    return moments.join(q, ["fleet", "measure"], "left").select(
        "fleet", "measure", "rows", "count", "mean", "stddev", "min", "q1", "median", "q3", "max"
    )


def iqr_cap_trips(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Drop negative or implausibly large distance, then passengers, each capped at k*IQR."""
    raw = _raw(spark, root).select("source_file", "pickup_datetime", "passenger_count", "trip_distance")
    return fence_ops.filter_iqr_cap(raw, ["trip_distance", "passenger_count"], k=k)


# ---------------------------------------------------------------- reference SQL

_ISO_TS = r"""CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
     THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"""

TRIP_TIMESTAMPS_SQL = f"""
SELECT pickup_datetime, dropoff_datetime, p AS pickup_at, d AS dropoff_at,
       date_diff('second', p, d) / 60.0 AS minutes
FROM (SELECT *, {_ISO_TS.format(c='pickup_datetime')} AS p, {_ISO_TS.format(c='dropoff_datetime')} AS d
      FROM cab_trips)
"""

INGESTED_TRIPS_SQL = f"""
SELECT regexp_extract(source_file, '^(green|yellow)_', 1) AS fleet,
       strptime(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})\\.csv$', 1) || '-01', '%Y-%m-%d')::DATE AS file_month,
       {_ISO_TS.format(c='pickup_datetime')} AS pickup_at,
       {_ISO_TS.format(c='dropoff_datetime')} AS dropoff_at,
       passenger_count AS passengers, trip_distance AS distance,
       pickup_longitude AS pu_longitude, pickup_latitude AS pu_latitude,
       dropoff_longitude AS do_longitude, dropoff_latitude AS do_latitude,
       pu_location_id, do_location_id
FROM cab_trips
"""

TRIP_PERIODS_2016_SQL = f"""
SELECT regexp_extract(source_file, '^(green|yellow)_', 1) AS fleet,
       regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})\\.csv$', 1) AS file_month,
       count(*) AS rows,
       count(*) FILTER (WHERE coalesce(strftime({_ISO_TS.format(c='pickup_datetime')}, '%Y-%m')
                               <> regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})\\.csv$', 1), true)) AS other_month_rows
FROM cab_trips
WHERE regexp_full_match(source_file, '(green|yellow)_tripdata_2016-\\d{{2}}\\.csv')
GROUP BY ALL
"""

FILLED_COORDINATES_SQL = r"""
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE pickup_longitude IS NULL OR pickup_latitude IS NULL
                        OR dropoff_longitude IS NULL OR dropoff_latitude IS NULL) AS filled,
       count(*) FILTER (WHERE coalesce(pickup_longitude, 0) = 0 OR coalesce(pickup_latitude, 0) = 0
                        OR coalesce(dropoff_longitude, 0) = 0 OR coalesce(dropoff_latitude, 0) = 0) AS zeros
FROM cab_trips
WHERE regexp_extract(source_file, '(\d{4}-\d{2})\.csv$', 1) < '2016-07'
GROUP BY source_file
"""

TRIP_MEASURES_SQL = r"""
WITH long AS (
  SELECT regexp_extract(source_file, '^(green|yellow)_', 1) AS fleet, 'trip_distance' AS measure,
         trip_distance::DOUBLE AS v FROM cab_trips
  UNION ALL
  SELECT regexp_extract(source_file, '^(green|yellow)_', 1), 'passenger_count', passenger_count::DOUBLE FROM cab_trips
)
SELECT fleet, measure, count(*) AS rows, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM long GROUP BY ALL
"""

IQR_CAPPED_TRIPS_SQL = r"""
WITH t AS (SELECT source_file, pickup_datetime, passenger_count, trip_distance FROM cab_trips),
c1 AS (SELECT 3 * (quantile_cont(trip_distance, 0.75) - quantile_cont(trip_distance, 0.25)) AS cap FROM t),
s1 AS (SELECT t.* FROM t, c1 WHERE NOT coalesce(trip_distance < 0 OR trip_distance > cap, false)),
c2 AS (SELECT 3 * (quantile_cont(passenger_count, 0.75) - quantile_cont(passenger_count, 0.25)) AS cap FROM s1)
SELECT s1.* FROM s1, c2 WHERE NOT coalesce(passenger_count < 0 OR passenger_count > cap, false)
"""
