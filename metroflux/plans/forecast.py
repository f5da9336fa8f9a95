"""Forecasts of weekly station ridership, tried on the last known weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.plans import ridership
from metroflux.session import stage_path
from metroflux.sources import sinks

MEASURES = ridership.MEASURES

#: A forecast is the median of so many weeks, which a few miscounted ones don't move.
LEVEL_WEEKS = 16


def forecast_weeks(history: DataFrame, origin: dt.date, horizon: int) -> DataFrame:
    """``station, bucket, delent_forecast, delex_forecast`` for the ``horizon`` weeks after ``origin``, from weeks up to it only.

    ``history`` is weekly ridership (``station, bucket, delent, delex``) without empty weeks, which count
    as 0 from the station's first week on. A station stays at the median of its last weeks.
    """
    known = history.where(F.col("bucket") <= F.lit(origin))
    start = origin - dt.timedelta(7 * (LEVEL_WEEKS - 1))
    weeks = (F.datediff(F.lit(origin), F.greatest(F.min("bucket"), F.lit(start))) / 7 + 1).cast("int")
    recent = [F.collect_list(F.when(F.col("bucket") >= F.lit(start), F.col(m))).alias(m) for m in MEASURES]
    lately = known.groupBy("station").agg(weeks.alias("weeks"), *recent)

    def level(values: Column) -> Column:
        """The median; dense weekly values are a handful."""
        in_order = F.array_sort(F.concat(values, F.array_repeat(F.lit(0).cast("long"), F.col("weeks") - F.size(values))))
        middle = lambda n: F.get(in_order, F.floor(n).cast("int"))
        return F.greatest((middle((F.col("weeks") - 1) / 2) + middle(F.col("weeks") / 2)) / 2, F.lit(0.0))

    ahead = F.sequence(F.lit(origin + dt.timedelta(7)), F.lit(origin + dt.timedelta(7 * horizon)), F.expr("interval 7 days"))
    return lately.select("station", F.explode(ahead).alias("bucket"), *[level(F.col(m)).alias(f"{m}_forecast") for m in MEASURES])


def held_out_error(forecasts: DataFrame) -> DataFrame:
    """``weeks, error, riders``: summed absolute error of the forecasts whose true totals are known, and these totals."""
    known = forecasts.where("delent is not null")
    error = sum((F.abs(F.col(m) - F.col(f"{m}_forecast")) for m in MEASURES), F.lit(0.0))
    return known.agg(F.countDistinct("bucket").alias("weeks"), F.sum(error).alias("error"), F.sum(F.col("delent") + F.col("delex")).alias("riders"))


def forecasts_of(history: DataFrame, end: dt.date, horizon: int) -> DataFrame:
    """Forecasts of the ``horizon`` weeks up to ``end``, with what they turned out to be, and of as many weeks after it."""
    held_out_from = end - dt.timedelta(7 * horizon)
    tried = forecast_weeks(history, held_out_from, horizon)
    tried = tried.join(history.select("station", "bucket", *MEASURES), ["station", "bucket"], "left").fillna(0, MEASURES)
    ahead = forecast_weeks(history, end, horizon).join(tried.select("station").distinct(), "station", "left_semi")
    both = tried.unionByName(ahead, allowMissingColumns=True)
    return both.select("station", "bucket", *MEASURES, *[f"{m}_forecast" for m in MEASURES])


def forecast_station_ridership(
    spark: SparkSession, root: str, end: str | dt.date = "2017-12-31", horizon: int = 8, out: str | None = None
) -> DataFrame:
    """Weekly entries and exits of every station for the coming weeks, and for the last known ones, held out. Stored with their error."""
    end = end if isinstance(end, dt.date) else dt.date.fromisoformat(end)
    base = out or stage_path(spark, "ridership_forecast")
    history = sinks.store(ridership.weekly_series(spark, root), f"{base}/history")
    forecasts = sinks.store(forecasts_of(history, end, horizon), f"{base}/forecasts")
    sinks.write_parquet(held_out_error(forecasts), f"{base}/error")
    return forecasts
