"""Turnstile ridership: cumulative counters to clean per-station series.

The chain is: typed readings -> per-device deltas in time order -> yearly
Tukey fences -> sums per station and calendar bucket. Every job reads the
landed ``turnstile_readings`` table under ``root``; jobs that store a stage
write it under the session's checkpoint folder unless ``out`` is given, and
return the stored rows.

Scale notes: the delta window is segmented by device-day (see
``operators.window``); fences are one row per year and measure and are joined
back as a broadcast after adaptive execution measures them; series
aggregation is partial (map-side) before the shuffle on (station, bucket).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.functions import parse
from metroflux.functions.buckets import FREQ_CODES, time_bucket, weekday
from metroflux.operators import fences as fence_ops
from metroflux.operators.relational import filter_date_range, value_range
from metroflux.operators.resample import densify, resample_sum
from metroflux.operators.window import counter_delta
from metroflux.plans.counter_store import MEASURES, READING_ORDER
from metroflux.session import stage_path
from metroflux.sources import sinks
from metroflux.sources.feeds import DEVICE, turnstile_readings
from metroflux.sources.tables import read_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "turnstile_readings")


def readings(spark: SparkSession, root: str) -> DataFrame:
    return turnstile_readings(_raw(spark, root))


def deltas_of(readings_df: DataFrame) -> DataFrame:
    """Per-device deltas in (reading_at, source_file, line_number) order."""
    timed = readings_df.filter(F.col("reading_at").isNotNull())
    return counter_delta(timed, {"entries": "delent", "exits": "delex"}, DEVICE, READING_ORDER)


def deltas(spark: SparkSession, root: str) -> DataFrame:
    return deltas_of(readings(spark, root)).withColumn("year", F.year("reading_at"))


def stored_deltas(spark: SparkSession, root: str) -> DataFrame:
    """The deltas, stored: fences read them more than once, and their window should run once."""
    return sinks.store(deltas(spark, root), stage_path(spark, "counter_deltas"))


def cleaned_of(delta_df: DataFrame, k: float = 1.5, counts: DataFrame | None = None) -> DataFrame:
    """Drop rows outside the inclusive yearly fences on either delta; ``counts`` are stored counts of the deltas' values."""
    return fence_ops.filter_tukey(delta_df, MEASURES, ["year"], k=k, counts=counts)


def cleaned(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    return cleaned_of(stored_deltas(spark, root), k)


def series_of(clean_df: DataFrame, freq: str = "week", weekday_filter: int | None = None) -> DataFrame:
    """Sparse sums of deltas per (station, bucket)."""
    return resample_sum(clean_df, "reading_at", freq, ["station"], MEASURES, weekday_filter).select(
        "station", "bucket", F.col("delent").cast("long"), F.col("delex").cast("long")
    )


def weekly_series(spark: SparkSession, root: str) -> DataFrame:
    return series_of(cleaned(spark, root), "week")


def dense_weekly_series(spark: SparkSession, root: str) -> DataFrame:
    return densify(weekly_series(spark, root), ["station"], "week", {"delent": 0, "delex": 0})


# ---------------------------------------------------------------- jobs


def ingest_turnstile_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed readings with device, file and line; stored partitioned by file year."""
    df = readings(spark, root).withColumn("file_year", F.year("file_date"))
    path = out or stage_path(spark, "turnstile_readings")
    stored = sinks.store(df, path, ["file_year"])
    return stored.drop("file_year")


def combine_reading_time(spark: SparkSession, root: str) -> DataFrame:
    """Reading timestamp of every row, headers included (they read as NULL)."""
    return _raw(spark, root).select(
        "source_file", "line_number", parse.combine_date_time("date_text", "time_text").alias("reading_at")
    )


def counter_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Entry and exit deltas of every reading that has a previous reading."""
    return deltas(spark, root).select(
        "source_file", "line_number", *DEVICE, "reading_at", "delent", "delex"
    )


def delta_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact yearly quartiles and IQR of each delta."""
    t = fence_ops.iqr_table(stored_deltas(spark, root), MEASURES, ["year"])
    return t.select(F.col("year").cast("int"), "measure", "n", "q1", "q3", "iqr")


def approx_delta_fences(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Yearly fences from approximate quartiles (fixed memory per group)."""
    t = fence_ops.iqr_table(deltas(spark, root), MEASURES, ["year"], exact=False)
    return t.select(
        F.col("year").cast("int"),
        "measure",
        "n",
        "q1",
        "q3",
        (F.col("q1") - k * F.col("iqr")).alias("lower"),
        (F.col("q3") + k * F.col("iqr")).alias("upper"),
    )


def tukey_fence_deltas(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Deltas inside the inclusive yearly fences of both measures."""
    return cleaned(spark, root, k).select("source_file", "line_number", "reading_at", "delent", "delex")


def clean_ridership(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Plausible per-interval entries and exits per device; stored partitioned by year."""
    df = cleaned(spark, root).select(*DEVICE, "station", "reading_at", "delent", "delex", "year")
    path = out or stage_path(spark, "clean_ridership")
    return sinks.store(df, path, ["year"]).drop("year")


def resample_ridership(
    spark: SparkSession,
    root: str,
    freq: str = "week",
    weekday_filter: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Station sums per bucket over all years at once; stored under year, freq and filter."""
    series = series_of(cleaned(spark, root), freq, weekday_filter)
    tagged = series.select(
        "*",
        F.year("bucket").alias("year"),
        F.lit(FREQ_CODES[freq]).alias("freq"),
        F.lit("all" if weekday_filter is None else str(weekday_filter)).alias("filter"),
    )
    path = out or stage_path(spark, "ridership_series")
    return sinks.store(tagged, path, ["year", "freq", "filter"]).select("station", "bucket", "delent", "delex")


def filter_weekday_readings(spark: SparkSession, root: str, weekday_filter: int = 2) -> DataFrame:
    """Daily station sums on one weekday only (Monday 0)."""
    return series_of(cleaned(spark, root), "day", weekday_filter).withColumnRenamed("bucket", "date")


def ridership_date_slice(
    spark: SparkSession, root: str, start: str | dt.date = "2016-01-01", end: str | dt.date = "2016-12-31"
) -> DataFrame:
    """Weekly station series whose Sunday label lies in [start, end]."""
    return filter_date_range(weekly_series(spark, root), "bucket", start, end)


def dense_weekly_ridership(spark: SparkSession, root: str) -> DataFrame:
    """Every week from each station's first to last, empty weeks 0."""
    return dense_weekly_series(spark, root)


def ridership_value_range(spark: SparkSession, root: str) -> DataFrame:
    """Per-station extremes of weekly entries and exits, for shared axes."""
    return value_range(weekly_series(spark, root), ["station"], MEASURES).select(
        "station", "min_delent", "max_delent", "min_delex", "max_delex"
    )


def weekday_ridership_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily entries and exits per station and weekday."""
    daily = series_of(cleaned(spark, root), "day")
    return daily.groupBy("station", weekday("bucket").alias("weekday")).agg(
        F.count("*").alias("days"),
        F.avg("delent").alias("mean_delent"),
        F.avg("delex").alias("mean_delex"),
    ).select("station", F.col("weekday").cast("int"), "days", "mean_delent", "mean_delex")


def counter_anomaly_report(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Per device: readings, negative and huge deltas, and rows the fences drop.

    The fenced rows are stored as a quarantine table.
    """
    raw_readings = readings(spark, root)
    flagged = fence_ops.tukey_flags(stored_deltas(spark, root), MEASURES, ["year"])
    path = quarantine or stage_path(spark, "counter_quarantine")
    sinks.write_parquet(
        flagged.filter("fenced").select(*DEVICE, "station", "reading_at", "source_file", "line_number", *MEASURES, "year"),
        path,
        ["year"],
    )
    huge = (F.abs(F.col("delent")) > 100000) | (F.abs(F.col("delex")) > 100000)
    per_device = flagged.groupBy(*DEVICE).agg(
        F.sum(F.when(F.col("delent") < 0, 1).otherwise(0)).alias("negative_entries"),
        F.sum(F.when(F.col("delex") < 0, 1).otherwise(0)).alias("negative_exits"),
        F.sum(F.when(huge, 1).otherwise(0)).alias("huge"),
        F.sum(F.when(F.col("fenced"), 1).otherwise(0)).alias("fenced"),
    )
    counts = raw_readings.groupBy(*DEVICE).agg(F.count("*").alias("readings"))
    report = counts.join(per_device, DEVICE, "left")
    return report.select(
        *DEVICE,
        "readings",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("negative_entries", "negative_exits", "huge", "fenced")],
    )


def regroup_series_by_key(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the weekly series as one time-ordered folder per station and read it back."""
    series = weekly_series(spark, root)
    path = out or stage_path(spark, "ridership_by_station")
    sinks.regroup_by_key(series, path, "station", ["bucket"])
    return sinks.read_back(spark, path, series.schema)


def read_station_series(spark: SparkSession, path: str, station: str, schema) -> DataFrame:
    """One station's stored series; partition pruning reads only its folder."""
    return sinks.read_back(spark, path, schema).filter(F.col("station") == station)


def export_resampled_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every (frequency, weekday filter) series in one pass, stored as CSV folders.

    Each cleaned row is tagged with the three frequencies times two filters it
    belongs to (all days, and its own weekday), then one partial aggregation
    produces all 24 series together.
    """
    clean = cleaned(spark, root).select("station", "reading_at", *MEASURES)
    freqs = [("day", "D"), ("week", "W"), ("month", "M")]
    tags = F.array(
        *[
            F.struct(F.lit(code).alias("freq"), time_bucket("reading_at", f).alias("bucket"), filt.alias("filter"))
            for f, code in freqs
            for filt in (F.lit("all"), weekday("reading_at").cast("string"))
        ]
    )
    tagged = clean.select("station", *MEASURES, F.explode(tags).alias("t")).select(
        "station", "t.freq", "t.filter", "t.bucket", *MEASURES
    )
    series = tagged.groupBy("freq", "filter", "station", "bucket").agg(
        *[F.sum(c).cast("long").alias(c) for c in MEASURES]
    )
    table = series.select(F.year("bucket").alias("year"), "freq", "filter", "station", "bucket", *MEASURES)
    path = out or stage_path(spark, "ridership_csv")
    sinks.write_csv(table, path, ["year", "freq", "filter"])
    return sinks.read_back(spark, path, table.schema, fmt="csv")



# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables that state what the jobs return.

READINGS_CTE = r"""
readings AS (
  SELECT ca, unit, scp,
         regexp_replace(station, '^\s+|\s+$', '', 'g') AS station,
         CASE WHEN regexp_full_match(date_text || ' ' || time_text,
                   '\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M:%S') END AS reading_at,
         description, entries, exits, source_file, line_number
  FROM turnstile_readings
  WHERE date_text IS DISTINCT FROM 'DATE'
),
ordered AS (
  SELECT *,
         entries - lag(entries) OVER w AS delent,
         exits - lag(exits) OVER w AS delex,
         row_number() OVER w AS rn
  FROM readings WHERE reading_at IS NOT NULL
  WINDOW w AS (PARTITION BY ca, unit, scp ORDER BY reading_at, source_file, line_number)
),
deltas AS (
  SELECT *, year(reading_at)::INT AS year FROM ordered
  WHERE rn > 1 AND delent IS NOT NULL AND delex IS NOT NULL
),
fences AS (
  SELECT year,
         quantile_cont(delent, 0.25) AS e1, quantile_cont(delent, 0.75) AS e3,
         quantile_cont(delex, 0.25) AS x1, quantile_cont(delex, 0.75) AS x3
  FROM deltas GROUP BY year
),
flagged AS (
  SELECT d.*,
         (d.delent < f.e1 - 1.5 * (f.e3 - f.e1) OR d.delent > f.e3 + 1.5 * (f.e3 - f.e1)
          OR d.delex < f.x1 - 1.5 * (f.x3 - f.x1) OR d.delex > f.x3 + 1.5 * (f.x3 - f.x1)) AS fenced
  FROM deltas d JOIN fences f USING (year)
),
clean AS (SELECT * FROM flagged WHERE NOT fenced),
weekly AS (
  SELECT station, (reading_at::DATE + (7 - isodow(reading_at))::INT) AS bucket,
         sum(delent)::BIGINT AS delent, sum(delex)::BIGINT AS delex
  FROM clean GROUP BY ALL
)
"""

COMBINE_READING_TIME_SQL = r"""
SELECT source_file, line_number,
       CASE WHEN regexp_full_match(date_text || ' ' || time_text, '\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M:%S') END AS reading_at
FROM turnstile_readings
"""

INGESTED_READINGS_SQL = "WITH " + READINGS_CTE + r"""
SELECT ca, unit, scp, station, reading_at, description, entries, exits, source_file,
       make_date(2000 + substr(regexp_extract(source_file, '(\d{6})\.', 1), 1, 2)::INT,
                 substr(regexp_extract(source_file, '(\d{6})\.', 1), 3, 2)::INT,
                 substr(regexp_extract(source_file, '(\d{6})\.', 1), 5, 2)::INT) AS file_date,
       line_number
FROM readings
"""

COUNTER_DELTAS_SQL = "WITH " + READINGS_CTE + """
SELECT source_file, line_number, ca, unit, scp, reading_at, delent, delex FROM deltas
"""

DELTA_QUARTILES_SQL = "WITH " + READINGS_CTE + """,
long AS (SELECT year, 'delent' AS measure, delent::DOUBLE AS v FROM deltas
         UNION ALL SELECT year, 'delex', delex::DOUBLE FROM deltas)
SELECT year, measure, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
       quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
FROM long GROUP BY year, measure
"""

TUKEY_FENCED_DELTAS_SQL = "WITH " + READINGS_CTE + """
SELECT source_file, line_number, reading_at, delent, delex FROM clean
"""

CLEAN_RIDERSHIP_SQL = "WITH " + READINGS_CTE + """
SELECT ca, unit, scp, station, reading_at, delent, delex FROM clean
"""

WEEKLY_RIDERSHIP_SQL = "WITH " + READINGS_CTE + """
SELECT station, bucket, delent, delex FROM weekly
"""

WEDNESDAY_RIDERSHIP_SQL = "WITH " + READINGS_CTE + """
SELECT station, reading_at::DATE AS date, sum(delent)::BIGINT AS delent, sum(delex)::BIGINT AS delex
FROM clean WHERE isodow(reading_at) = 3 GROUP BY ALL
"""

WEEKLY_RIDERSHIP_2016_SQL = "WITH " + READINGS_CTE + """
SELECT station, bucket, delent, delex FROM weekly
WHERE bucket >= DATE '2016-01-01' AND bucket <= DATE '2016-12-31'
"""

DENSE_WEEKLY_RIDERSHIP_SQL = "WITH " + READINGS_CTE + """,
spans AS (SELECT station, min(bucket) AS lo, max(bucket) AS hi FROM weekly GROUP BY station),
spine AS (SELECT station, unnest(generate_series(lo, hi, INTERVAL 7 DAY))::DATE AS bucket FROM spans)
SELECT s.station, s.bucket, coalesce(w.delent, 0)::BIGINT AS delent, coalesce(w.delex, 0)::BIGINT AS delex
FROM spine s LEFT JOIN weekly w USING (station, bucket)
"""

WEEKLY_RIDERSHIP_RANGE_SQL = "WITH " + READINGS_CTE + """
SELECT station, min(delent) AS min_delent, max(delent) AS max_delent,
       min(delex) AS min_delex, max(delex) AS max_delex
FROM weekly GROUP BY station
"""

WEEKDAY_PROFILE_SQL = "WITH " + READINGS_CTE + """,
daily AS (SELECT station, reading_at::DATE AS d, sum(delent) AS e, sum(delex) AS x FROM clean GROUP BY ALL)
SELECT station, (isodow(d) - 1)::INT AS weekday, count(*) AS days, avg(e) AS mean_delent, avg(x) AS mean_delex
FROM daily GROUP BY ALL
"""

COUNTER_ANOMALIES_SQL = "WITH " + READINGS_CTE + """,
per_device AS (
  SELECT ca, unit, scp,
         count(*) FILTER (WHERE delent < 0) AS negative_entries,
         count(*) FILTER (WHERE delex < 0) AS negative_exits,
         count(*) FILTER (WHERE abs(delent) > 100000 OR abs(delex) > 100000) AS huge,
         count(*) FILTER (WHERE fenced) AS fenced
  FROM flagged GROUP BY ALL
),
devices AS (SELECT ca, unit, scp, count(*) AS readings FROM readings GROUP BY ALL)
SELECT ca, unit, scp, readings,
       coalesce(negative_entries, 0) AS negative_entries, coalesce(negative_exits, 0) AS negative_exits,
       coalesce(huge, 0) AS huge, coalesce(fenced, 0) AS fenced
FROM devices LEFT JOIN per_device USING (ca, unit, scp)
"""

RESAMPLED_SERIES_ALL_SQL = "WITH " + READINGS_CTE + """,
tagged AS (
  SELECT station, delent, delex, f.freq, f.bucket, w.filter
  FROM clean,
       LATERAL (VALUES ('D', reading_at::DATE),
                       ('W', reading_at::DATE + (7 - isodow(reading_at))::INT),
                       ('M', last_day(reading_at::DATE))) AS f(freq, bucket),
       LATERAL (VALUES ('all'), ((isodow(reading_at) - 1)::VARCHAR)) AS w(filter)
)
SELECT year(bucket)::INT AS year, freq, filter, station, bucket,
       sum(delent)::BIGINT AS delent, sum(delex)::BIGINT AS delex
FROM tagged GROUP BY ALL
"""
