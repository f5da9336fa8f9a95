"""Typed readers of the landed feeds.

Each reader takes the landed table (text kept as delivered) and returns the
typed columns the rest of the library works with. Only the needed columns are
selected, so Parquet scans read nothing else. No row is dropped for a bad
value except where a feed's own rule says so (header lines left inside merged
turnstile files, repeated speed readings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflux.functions import parse

# The 23 fare-type count columns of the weekly fare reports, in feed order.
FARE_COLUMNS = [
    "ff", "sen_dis", "d7_afas_unl", "d30_afas_rmf_unl", "joint_rr_tkt", "d7_unl", "d30_unl",
    "d14_rfm_unl", "d1_unl", "d14_unl", "d7_xbus_pass", "tcmc", "rf_2_trip", "rr_unl_no_trade",
    "tcmc_annual_mc", "mr_ezpay_exp", "mr_ezpay_unl", "path_2_t", "airtrain_ff", "airtrain_30_d",
    "airtrain_10_t", "airtrain_mthly", "students",
]
# The five fare types compared with ridership: full fare, senior/disabled, 7-day, 30-day, student.
ANALYSED_FARES = ["ff", "sen_dis", "d7_unl", "d30_unl", "students"]

DEVICE = ["ca", "unit", "scp"]
# Merged turnstile files repeat their header line; its DATE field marks it.
HEADER_DATE = "DATE"


def not_header(df: DataFrame) -> DataFrame:
    """Drop header lines left inside merged turnstile files."""
    return df.filter(F.col("date_text").isNull() | (F.col("date_text") != HEADER_DATE))


def turnstile_readings(raw: DataFrame) -> DataFrame:
    """Typed cumulative counter readings, one per non-header input row."""
    return not_header(raw).select(
        *DEVICE,
        parse.trim_text("station").alias("station"),
        parse.combine_date_time("date_text", "time_text").alias("reading_at"),
        "description",
        F.col("entries").cast("long").alias("entries"),
        F.col("exits").cast("long").alias("exits"),
        "source_file",
        parse.file_date("source_file").alias("file_date"),
        F.col("line_number").cast("long").alias("line_number"),
    )


def trip_records(raw: DataFrame) -> DataFrame:
    """Typed trip records of both fleets and both schema eras."""
    return raw.select(
        parse.fleet_of("source_file").alias("fleet"),
        parse.file_month_iso("source_file").alias("file_month"),
        parse.parse_iso_timestamp("pickup_datetime").alias("pickup_at"),
        parse.parse_iso_timestamp("dropoff_datetime").alias("dropoff_at"),
        F.col("passenger_count").cast("long").alias("passengers"),
        F.col("trip_distance").cast("double").alias("distance"),
        F.col("pickup_longitude").alias("pu_longitude"),
        F.col("pickup_latitude").alias("pu_latitude"),
        F.col("dropoff_longitude").alias("do_longitude"),
        F.col("dropoff_latitude").alias("do_latitude"),
        F.col("pu_location_id").cast("long").alias("pu_location_id"),
        F.col("do_location_id").cast("long").alias("do_location_id"),
    )


def fare_reports(raw: DataFrame) -> DataFrame:
    """Fare rows dated by file name minus 14 days, station trimmed, counts parsed."""
    return raw.select(
        F.date_sub(parse.file_date("source_file"), 14).alias("date"),
        "remote",
        parse.trim_text("station").alias("station"),
        *[parse.to_whole_number(c).alias(c) for c in FARE_COLUMNS],
    )


def link_readings(raw: DataFrame) -> DataFrame:
    """One typed reading per reading id (repeats are whole-row copies)."""
    return raw.dropDuplicates(["reading_id"]).select(
        "reading_id",
        "link_id",
        parse.parse_timestamp_any("data_as_of").alias("reading_at"),
        F.col("speed").cast("double").alias("speed"),
        F.col("travel_time").cast("double").alias("travel_time"),
        F.col("status").cast("long").alias("status"),
        parse.file_month_compact("source_file").alias("file_month"),
    )


def fuel_prices(raw: DataFrame) -> DataFrame:
    """One price per report date: mean of repeats; unreadable dates or prices dropped."""
    typed = raw.select(
        parse.parse_date("report_date", ("us", "named")).alias("date"),
        parse.to_number("price_text").alias("price"),
    ).dropna(subset=["date", "price"])
    return typed.groupBy("date").agg(F.avg("price").alias("price"))


def daily_weather(raw: DataFrame) -> DataFrame:
    """Rain, snow and the midpoint of the daily high and low."""
    return raw.select(
        F.col("obs_date").alias("date"),
        "prcp",
        "snow",
        parse.midpoint("tmax", "tmin").alias("temp"),
    )
