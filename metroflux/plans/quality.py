"""Feed validation before cleaning: rows, repeats, unreadable times, late rows.

One report row per (feed, source file). Repeats are counted by grouping on
the whole row: copies collapse in the map-side partial aggregation, so even
a file made mostly of one repeated row never lands in a single task. Rows
whose time cannot be read are stored in a quarantine table for inspection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.functions import parse
from metroflux.session import stage_path
from metroflux.sources import sinks
from metroflux.sources.tables import read_table


def _file_report(feed: str, df: DataFrame, compare: list[str], bad: Column, late: Column) -> tuple[DataFrame, DataFrame]:
    flagged = df.withColumn("__bad", bad).withColumn("__late", F.coalesce(late, F.lit(False)))
    copies = flagged.groupBy(*compare).agg(
        F.count("*").alias("cnt"),
        F.sum(F.col("__bad").cast("long")).alias("bad"),
        F.sum(F.col("__late").cast("long")).alias("late"),
    )
    report = copies.groupBy("source_file").agg(
        F.sum("cnt").alias("rows"),
        (F.sum("cnt") - F.count("*")).alias("repeats"),
        F.sum("bad").alias("bad_time"),
        F.sum("late").alias("late"),
    ).select(F.lit(feed).alias("feed"), "source_file", "rows", "repeats", "bad_time", "late")
    quarantine = flagged.filter("__bad").select(
        F.lit(feed).alias("feed"), "source_file", F.to_json(F.struct(*df.columns)).alias("row")
    )
    return report, quarantine


def feed_quality_report(spark: SparkSession, root: str, quarantine: str | None = None, out: str | None = None) -> DataFrame:
    """Per feed and source file: rows, repeated rows, unreadable times and late rows, stored under ``out``."""
    trips = read_table(spark, root, "cab_trips")
    pickup = parse.parse_iso_timestamp("pickup_datetime")
    trip_report = _file_report(
        "trips", trips, trips.columns, pickup.isNull(), pickup < parse.file_month_iso("source_file")
    )

    turnstile = read_table(spark, root, "turnstile_readings")
    reading = parse.combine_date_time("date_text", "time_text")
    turnstile_report = _file_report(
        "turnstile",
        turnstile,
        [c for c in turnstile.columns if c != "line_number"],
        reading.isNull(),
        reading < F.date_sub(parse.file_date("source_file"), 7),
    )

    speeds = read_table(spark, root, "link_speeds")
    at = parse.parse_timestamp_any("data_as_of")
    speed_report = _file_report(
        "speeds", speeds, speeds.columns, at.isNull(), at < parse.file_month_compact("source_file")
    )

    fares = read_table(spark, root, "fare_reports")
    fare_report = _file_report("fares", fares, fares.columns, F.lit(False), F.lit(False))

    parts = [trip_report, turnstile_report, speed_report, fare_report]
    path = quarantine or stage_path(spark, "unreadable_rows")
    side = parts[0][1]
    for _, q in parts[1:]:
        side = side.unionByName(q)
    sinks.write_parquet(side, path, ["feed"])
    report = parts[0][0]
    for r, _ in parts[1:]:
        report = report.unionByName(r)
    return sinks.store(report, out or stage_path(spark, "feed_quality"))


FEED_QUALITY_SQL = r"""
WITH trips AS (
  SELECT source_file, count(*) AS rows,
         count(*) FILTER (WHERE p IS NULL) AS bad_time,
         count(*) FILTER (WHERE p < strptime(regexp_extract(source_file, '(\d{4}-\d{2})\.csv$', 1) || '-01', '%Y-%m-%d')) AS late
  FROM (SELECT *, CASE WHEN regexp_full_match(pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                       THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS p FROM cab_trips)
  GROUP BY source_file
),
trip_distinct AS (SELECT source_file, count(*) AS d FROM (SELECT DISTINCT * FROM cab_trips) GROUP BY source_file),
ts AS (
  SELECT *, CASE WHEN regexp_full_match(date_text || ' ' || time_text, '\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M:%S') END AS r,
            make_date(2000 + substr(regexp_extract(source_file, '(\d{6})\.', 1), 1, 2)::INT,
                      substr(regexp_extract(source_file, '(\d{6})\.', 1), 3, 2)::INT,
                      substr(regexp_extract(source_file, '(\d{6})\.', 1), 5, 2)::INT) AS fd
  FROM turnstile_readings
),
turn AS (
  SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE r IS NULL) AS bad_time,
         count(*) FILTER (WHERE r < fd - 7) AS late
  FROM ts GROUP BY source_file
),
turn_distinct AS (
  SELECT source_file, count(*) AS d FROM (
    SELECT DISTINCT ca, unit, scp, station, line_names, division, date_text, time_text, description,
           entries, exits, source_file FROM turnstile_readings) GROUP BY source_file
),
sp AS (
  SELECT *, coalesce(
      CASE WHEN regexp_full_match(data_as_of, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}')
           THEN try_strptime(data_as_of, '%m/%d/%Y %H:%M:%S') END,
      CASE WHEN regexp_full_match(data_as_of, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AaPp][Mm]')
           THEN try_strptime(data_as_of, '%m/%d/%Y %I:%M:%S %p') END,
      CASE WHEN regexp_full_match(data_as_of, '\d{4} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [AaPp][Mm]')
           THEN try_strptime(data_as_of, '%Y %b %d %I:%M:%S %p') END) AS t,
    make_date(regexp_extract(source_file, '(\d{2})(\d{4})\.', 2)::INT,
              regexp_extract(source_file, '(\d{2})(\d{4})\.', 1)::INT, 1) AS fm
  FROM link_speeds
),
speeds AS (
  SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE t IS NULL) AS bad_time,
         count(*) FILTER (WHERE t < fm) AS late FROM sp GROUP BY source_file
),
speed_distinct AS (SELECT source_file, count(*) AS d FROM (SELECT DISTINCT * FROM link_speeds) GROUP BY source_file),
fares AS (SELECT source_file, count(*) AS rows FROM fare_reports GROUP BY source_file),
fare_distinct AS (SELECT source_file, count(*) AS d FROM (SELECT DISTINCT * FROM fare_reports) GROUP BY source_file)
SELECT 'trips' AS feed, source_file, rows, rows - d AS repeats, bad_time, late FROM trips JOIN trip_distinct USING (source_file)
UNION ALL
SELECT 'turnstile', source_file, rows, rows - d, bad_time, late FROM turn JOIN turn_distinct USING (source_file)
UNION ALL
SELECT 'speeds', source_file, rows, rows - d, bad_time, late FROM speeds JOIN speed_distinct USING (source_file)
UNION ALL
SELECT 'fares', source_file, rows, rows - d, 0, 0 FROM fares JOIN fare_distinct USING (source_file)
"""
