"""Weekly fare reports: dated rows, parsed counts, long form and totals.

A fare file carries no dates of its own: its rows are dated from the file
name (a Saturday) minus 14 days at load, and shifted 8 days forward to the
Sunday label used when comparing with weekly ridership.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.functions import parse
from metroflux.operators.relational import melt_measures
from metroflux.session import stage_path
from metroflux.sources import sinks
from metroflux.sources.feeds import FARE_COLUMNS, fare_reports, not_header
from metroflux.sources.tables import read_table

LOAD_SHIFT_DAYS = -14
LABEL_SHIFT_DAYS = 8


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fare_reports")


def fares(spark: SparkSession, root: str) -> DataFrame:
    return fare_reports(_raw(spark, root))


def ingest_fare_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Dated, trimmed and parsed fare rows; stored partitioned by year."""
    df = fares(spark, root).withColumn("year", F.year("date"))
    return sinks.store(df, out or stage_path(spark, "fares"), ["year"]).drop("year")


def parse_fare_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per fare column: cells, parsed, empty and unreadable cells, and the parsed total."""
    long = melt_measures(
        _raw(spark, root).select(*[F.col(c).cast("string") for c in FARE_COLUMNS]), [], FARE_COLUMNS, "fare_type", "text"
    )
    t = parse.trim_text("text")
    value = parse.to_whole_number(t)
    empty = F.coalesce(t == "", F.lit(False))
    return long.groupBy("fare_type").agg(
        F.count("*").alias("cells"),
        F.count(value).alias("parsed"),
        F.sum(empty.cast("long")).alias("empty"),
        F.sum((value.isNull() & ~empty & F.col("text").isNotNull()).cast("long")).alias("bad_text"),
        F.sum(F.col("text").isNull().cast("long")).alias("missing"),
        F.coalesce(F.sum(value), F.lit(0)).cast("long").alias("total"),
    ).select("fare_type", "cells", "parsed", (F.col("empty") + F.col("missing")).alias("empty"), F.col("bad_text").alias("bad"), "total")


def shift_fare_dates(spark: SparkSession, root: str) -> DataFrame:
    """File date, load date (14 days back) and Sunday label (8 days on) per fare file."""
    per_file = _raw(spark, root).groupBy("source_file").agg(F.count("*").alias("rows"))
    fd = parse.file_date("source_file")
    return per_file.select(
        "source_file",
        fd.alias("file_date"),
        F.date_add(fd, LOAD_SHIFT_DAYS).alias("load_date"),
        F.date_add(fd, LOAD_SHIFT_DAYS + LABEL_SHIFT_DAYS).alias("label_date"),
        "rows",
    )


def long_fares(spark: SparkSession, root: str) -> DataFrame:
    """``date, remote, station, fare_type, total_users``: one row per input row and fare column."""
    return melt_measures(fares(spark, root), ["date", "remote", "station"], FARE_COLUMNS, "fare_type", "total_users")


def fare_totals(spark: SparkSession, root: str) -> DataFrame:
    """Riders per station, report date and fare type over the station's remote units."""
    return long_fares(spark, root).groupBy("station", "date", "fare_type").agg(
        F.coalesce(F.sum("total_users"), F.lit(0)).cast("long").alias("total_users")
    )


def melt_fare_counts(spark: SparkSession, root: str) -> DataFrame:
    """The wide fare report as (fare type, count) rows."""
    raw = _raw(spark, root).select(
        "remote", parse.trim_text("station").alias("station"), "source_file",
        *[parse.to_whole_number(c).alias(c) for c in FARE_COLUMNS],
    )
    return melt_measures(raw, ["remote", "station", "source_file"], FARE_COLUMNS, "fare_type", "total_users")


def normalise_station_keys(spark: SparkSession, root: str) -> DataFrame:
    """One comparable key per distinct station spelling of each feed."""
    turnstile = not_header(read_table(spark, root, "turnstile_readings")).select(
        F.lit("turnstile").alias("source"), F.col("station").alias("raw")
    )
    fare = _raw(spark, root).select(F.lit("fare").alias("source"), F.col("station").alias("raw"))
    remote = read_table(spark, root, "remote_units").select(F.lit("remote").alias("source"), F.col("station").alias("raw"))
    names = turnstile.unionByName(fare).unionByName(remote).distinct()
    return names.withColumn("key", parse.normalise_key("raw"))


def map_fare_complexes(spark: SparkSession, root: str) -> DataFrame:
    """Each turnstile device with its crosswalk station and fare station."""
    devices = not_header(read_table(spark, root, "turnstile_readings")).select("ca", "unit", "scp").distinct()
    crosswalk = read_table(spark, root, "remote_units").select(
        F.col("remote").alias("unit"), F.col("station").alias("crosswalk_station")
    )
    fare_names = _raw(spark, root).groupBy(F.col("remote").alias("unit")).agg(
        F.min(parse.trim_text("station")).alias("fare_station")
    )
    return devices.join(crosswalk, "unit", "left").join(fare_names, "unit", "left").select(
        "ca", "unit", "scp", "crosswalk_station", "fare_station"
    )


# ---------------------------------------------------------------- reference SQL

_FILE_DATE = r"""make_date(2000 + substr(regexp_extract(source_file, '(\d{6})\.', 1), 1, 2)::INT,
                 substr(regexp_extract(source_file, '(\d{6})\.', 1), 3, 2)::INT,
                 substr(regexp_extract(source_file, '(\d{6})\.', 1), 5, 2)::INT)"""
_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_WHOLE = r"CASE WHEN regexp_full_match(" + _TRIM + r", '[+-]?\d+') THEN " + _TRIM + "::BIGINT END"

INGESTED_FARES_SQL = (
    "SELECT " + _FILE_DATE + " - 14 AS date, remote, " + _TRIM.format(c="station") + " AS station, "
    + ", ".join(_WHOLE.format(c=c) + f" AS {c}" for c in FARE_COLUMNS)
    + " FROM fare_reports"
)

_LONG = (
    "SELECT remote, " + _TRIM.format(c="station") + " AS station, source_file, " + _FILE_DATE + " - 14 AS date, "
    + "t.fare_type, t.txt FROM fare_reports, LATERAL (VALUES "
    + ", ".join(f"('{c}', {c})" for c in FARE_COLUMNS)
    + ") AS t(fare_type, txt)"
)

MELTED_FARES_SQL = (
    "SELECT remote, station, source_file, fare_type, " + _WHOLE.format(c="txt") + " AS total_users FROM (" + _LONG + ")"
)

FARE_TOTALS_SQL = (
    "SELECT station, date, fare_type, coalesce(sum(" + _WHOLE.format(c="txt") + "), 0)::BIGINT AS total_users FROM ("
    + _LONG + ") GROUP BY ALL"
)

FARE_COUNT_CHECKS_SQL = (
    "SELECT fare_type, count(*) AS cells, count(" + _WHOLE.format(c="txt") + ") AS parsed, "
    "count(*) FILTER (WHERE txt IS NULL OR " + _TRIM.format(c="txt") + " = '') AS empty, "
    "count(*) FILTER (WHERE txt IS NOT NULL AND " + _TRIM.format(c="txt") + " <> '' AND "
    + _WHOLE.format(c="txt") + " IS NULL) AS bad, "
    "coalesce(sum(" + _WHOLE.format(c="txt") + "), 0)::BIGINT AS total FROM (" + _LONG + ") GROUP BY fare_type"
)

FARE_FILE_DATES_SQL = (
    "SELECT source_file, " + _FILE_DATE + " AS file_date, " + _FILE_DATE + " - 14 AS load_date, "
    + _FILE_DATE + " - 6 AS label_date, count(*) AS rows FROM fare_reports GROUP BY source_file"
)

STATION_KEYS_SQL = r"""
SELECT source, raw, replace(upper(regexp_replace(raw, '^\s+|\s+$', '', 'g')), '/', ' ') AS key FROM (
  SELECT DISTINCT 'turnstile' AS source, station AS raw FROM turnstile_readings WHERE date_text IS DISTINCT FROM 'DATE'
  UNION SELECT DISTINCT 'fare', station FROM fare_reports
  UNION SELECT DISTINCT 'remote', station FROM remote_units)
"""

FARE_COMPLEXES_SQL = r"""
WITH d AS (SELECT DISTINCT ca, unit, scp FROM turnstile_readings WHERE date_text IS DISTINCT FROM 'DATE'),
f AS (SELECT remote, min(regexp_replace(station, '^\s+|\s+$', '', 'g')) AS fare_station FROM fare_reports GROUP BY remote)
SELECT d.ca, d.unit, d.scp, r.station AS crosswalk_station, f.fare_station
FROM d LEFT JOIN remote_units r ON r.remote = d.unit LEFT JOIN f ON f.remote = d.unit
"""
