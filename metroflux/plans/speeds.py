"""Road-link speed readings: typed readings, resampled and dense series, fences.

Readings repeat whole rows under one ``reading_id``; the de-duplication
aggregates map-side first, so even a reading repeated a huge number of times
collapses before the shuffle. Reading times come in three historic layouts,
tried in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.functions import parse
from metroflux.functions.buckets import FREQ_CODES, as_midnight
from metroflux.operators import fences as fence_ops
from metroflux.operators.resample import densify, resample_apply, resample_median
from metroflux.session import stage_path
from metroflux.sources import sinks
from metroflux.sources.feeds import link_readings
from metroflux.sources.tables import read_table


def readings(spark: SparkSession, root: str) -> DataFrame:
    """One typed reading per reading id."""
    return link_readings(read_table(spark, root, "link_speeds"))


def timed_readings(spark: SparkSession, root: str) -> DataFrame:
    return readings(spark, root).filter(F.col("reading_at").isNotNull())


def ingest_link_speeds(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed readings; stored partitioned by the year of the file month."""
    df = readings(spark, root).withColumn("year", F.year("file_month"))
    return sinks.store(df, out or stage_path(spark, "link_readings"), ["year"]).drop("year")


def parse_speed_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Layout that reads each reading's time, and the time it gives."""
    raw = read_table(spark, root, "link_speeds").dropDuplicates(["reading_id"])
    return raw.select(
        "reading_id",
        parse.speed_time_layout("data_as_of").alias("layout"),
        parse.parse_timestamp_any("data_as_of").alias("reading_at"),
    )


def speed_series(spark: SparkSession, root: str, freq: str = "week") -> DataFrame:
    """Sparse mean speed and travel time and reading count per (link, bucket)."""
    s = resample_apply(
        timed_readings(spark, root).withColumn("n", F.lit(1)),
        "reading_at",
        freq,
        ["link_id"],
        {"speed": F.avg, "travel_time": F.avg, "n": F.count},
    )
    return s.select("link_id", "bucket", "speed", "travel_time", F.col("n").cast("long"))


def resample_link_speeds(spark: SparkSession, root: str, freq: str = "week", out: str | None = None) -> DataFrame:
    """Per (link, bucket) means; labels as midnight timestamps; stored under year and frequency."""
    s = speed_series(spark, root, freq)
    label = F.col("bucket") if freq == "hour" else as_midnight(F.col("bucket"))
    table = s.select(
        "link_id",
        label.alias("bucket"),
        "speed",
        "travel_time",
        "n",
        F.year(label).alias("year"),
        F.lit(FREQ_CODES[freq]).alias("freq"),
    )
    stored = sinks.store(table, out or stage_path(spark, "speed_series"), ["year", "freq"])
    return stored.select("link_id", "bucket", "speed", "travel_time", "n")


def hourly_link_speed(spark: SparkSession, root: str) -> DataFrame:
    """Every hour from each link's first to last reading; empty hours NULL."""
    s = speed_series(spark, root, "hour").select("link_id", "bucket", "speed")
    return densify(s, ["link_id"], "hour").select("link_id", F.col("bucket").alias("hour"), "speed")


def monthly_median_speed(spark: SparkSession, root: str) -> DataFrame:
    """Dense monthly median of non-NULL speeds per link."""
    return resample_median(timed_readings(spark, root), "reading_at", "month", ["link_id"], ["speed"]).select(
        "link_id", "bucket", "speed"
    )


def approx_speed_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and median of speed per link and month (fixed memory)."""
    r = timed_readings(spark, root).filter(F.col("speed").isNotNull()).withColumn("n", F.lit(1))
    quartiles = lambda c: F.percentile_approx(c, [0.25, 0.5, 0.75], fence_ops.APPROX_ACCURACY)
    return resample_apply(r, "reading_at", "month", ["link_id"], {"speed": quartiles, "n": F.count}).select(
        "link_id",
        "bucket",
        F.col("n").cast("long"),
        F.col("speed")[0].alias("q1"),
        F.col("speed")[1].alias("median"),
        F.col("speed")[2].alias("q3"),
    )


def weekly_link_speed(spark: SparkSession, root: str) -> DataFrame:
    """Sparse weekly mean speed per link (NULL when no reading in the week has a speed)."""
    return speed_series(spark, root, "week").select("link_id", "bucket", "speed")


def strict_fence_covariate(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Weekly link speeds strictly inside their link's fences; NULLs and boundaries dropped."""
    return fence_ops.filter_tukey_strict(weekly_link_speed(spark, root), "speed", ["link_id"], k=k).select(
        "link_id", "bucket", "speed"
    )


# ---------------------------------------------------------------- reference SQL

_READINGS = r"""
readings AS (
  SELECT reading_id, link_id, speed, travel_time, status, source_file,
         CASE WHEN regexp_full_match(data_as_of, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}')
              THEN try_strptime(data_as_of, '%m/%d/%Y %H:%M:%S') END AS t24,
         CASE WHEN regexp_full_match(data_as_of, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AaPp][Mm]')
              THEN try_strptime(data_as_of, '%m/%d/%Y %I:%M:%S %p') END AS t12,
         CASE WHEN regexp_full_match(data_as_of, '\d{4} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [AaPp][Mm]')
              THEN try_strptime(data_as_of, '%Y %b %d %I:%M:%S %p') END AS tn
  FROM (SELECT DISTINCT * FROM link_speeds)
),
timed AS (SELECT *, coalesce(t24, t12, tn) AS reading_at FROM readings)
"""

SPEED_LAYOUTS_SQL = "WITH " + _READINGS + """
SELECT reading_id,
       CASE WHEN t24 IS NOT NULL THEN 'us24' WHEN t12 IS NOT NULL THEN 'us12'
            WHEN tn IS NOT NULL THEN 'named' ELSE 'none' END AS layout,
       reading_at
FROM timed
"""

INGESTED_SPEEDS_SQL = "WITH " + _READINGS + r"""
SELECT reading_id, link_id, reading_at, speed, travel_time, status,
       make_date(regexp_extract(source_file, '(\d{2})(\d{4})\.', 2)::INT,
                 regexp_extract(source_file, '(\d{2})(\d{4})\.', 1)::INT, 1) AS file_month
FROM timed
"""

WEEKLY_LINK_SPEED_SQL = "WITH " + _READINGS + """
SELECT link_id, (reading_at::DATE + (7 - isodow(reading_at))::INT)::TIMESTAMP AS bucket,
       avg(speed) AS speed, avg(travel_time) AS travel_time, count(*) AS n
FROM timed WHERE reading_at IS NOT NULL GROUP BY ALL
"""

HOURLY_LINK_SPEED_SQL = "WITH " + _READINGS + """,
hourly AS (SELECT link_id, date_trunc('hour', reading_at) AS hour, avg(speed) AS speed
           FROM timed WHERE reading_at IS NOT NULL GROUP BY ALL),
spine AS (SELECT link_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
          FROM hourly GROUP BY link_id)
SELECT s.link_id, s.hour, h.speed FROM spine s LEFT JOIN hourly h USING (link_id, hour)
"""

MONTHLY_MEDIAN_SPEED_SQL = "WITH " + _READINGS + """,
monthly AS (SELECT link_id, last_day(reading_at::DATE) AS bucket, median(speed) AS speed
            FROM timed WHERE reading_at IS NOT NULL GROUP BY ALL),
spine AS (SELECT link_id, unnest(generate_series(date_trunc('month', min(bucket)), date_trunc('month', max(bucket)),
                                                 INTERVAL 1 MONTH)) AS m FROM monthly GROUP BY link_id)
SELECT s.link_id, last_day(s.m::DATE) AS bucket, monthly.speed
FROM spine s LEFT JOIN monthly ON monthly.link_id = s.link_id AND monthly.bucket = last_day(s.m::DATE)
"""

STRICT_WEEKLY_SPEED_SQL = "WITH " + _READINGS + """,
weekly AS (SELECT link_id, reading_at::DATE + (7 - isodow(reading_at))::INT AS bucket, avg(speed) AS speed
           FROM timed WHERE reading_at IS NOT NULL GROUP BY ALL),
f AS (SELECT link_id, quantile_cont(speed, 0.25) AS q1, quantile_cont(speed, 0.75) AS q3 FROM weekly GROUP BY link_id)
SELECT w.link_id, w.bucket, w.speed FROM weekly w JOIN f USING (link_id)
WHERE w.speed > f.q1 - 1.5 * (f.q3 - f.q1) AND w.speed < f.q3 + 1.5 * (f.q3 - f.q1)
"""
