"""What moves ridership: the weather, the weekday, and all covariates together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroflux.functions.buckets import weekday
from metroflux.operators.fences import filter_tukey_strict
from metroflux.operators.regression import fit_linear, fit_trend
from metroflux.operators.relational import filter_date_range, weight_by_distance
from metroflux.operators.resample import densify, resample_mean, resample_sum
from metroflux.plans import compare, dropoffs, fares, geography, reference, ridership, speeds
from metroflux.plans.compare import MEASURES, RANGE
from metroflux.session import stage_path
from metroflux.sources import sinks
from metroflux.sources.tables import read_table

DRIVERS = ["green_passengers", "yellow_passengers", "nearby_speed", "price", "temp"]


def ridership_driver_model(spark: SparkSession, root: str) -> DataFrame:
    """What drop-offs, road speed, fuel price and temperature each add to a station's weekly entries and exits."""
    panel = compare.station_weekly_panel(spark, root).select("station_id", *DRIVERS, *MEASURES)
    long = panel.unpivot(["station_id", *DRIVERS], MEASURES, "measure", "riders")
    return fit_linear(long, DRIVERS, "riders", ["station_id", "measure"])


# ---------------------------------------------------------------- weather


def weather_kinds(spark: SparkSession, root: str) -> DataFrame:
    """``bucket, weather``: snow, rain or dry for each date whose rain and snow are known."""
    days = read_table(spark, root, "weather_daily").groupBy(F.col("obs_date").alias("bucket"))
    means = days.agg(F.avg("prcp").alias("prcp"), F.avg("snow").alias("snow")).dropna()
    return means.select("bucket", F.when(F.col("snow") > 0, "snow").when(F.col("prcp") > 0, "rain").otherwise("dry").alias("weather"))


def weather_ridership_effect(spark: SparkSession, root: str) -> DataFrame:
    """Daily entries and exits in each weather as a share of the station's usual ones on the same weekdays."""
    daily = ridership.series_of(ridership.cleaned(spark, root), "day")
    same_days = Window.partitionBy("station", weekday("bucket"))
    daily = daily.select("*", *[F.avg(m).over(same_days).alias(f"usual_{m}") for m in MEASURES])
    share = lambda m: F.try_divide(F.sum(m), F.sum(f"usual_{m}"))
    return daily.join(weather_kinds(spark, root), "bucket").groupBy("station", "weather").agg(
        F.count("*").alias("days"), share("delent").alias("entries_index"), share("delex").alias("exits_index")
    )


def fare_weather_response(spark: SparkSession, root: str, freq: str = "week") -> DataFrame:
    """How each fare type's riders change with temperature, rain and snow, per station: a line for each, over weeks or months.

    ``change`` is the share of the usual riders that one more degree or inch brings.
    """
    weather = ["temp", "prcp", "snow"]
    dated = filter_date_range(compare.fare_mix(spark, root), "bucket", *RANGE).withColumnRenamed("bucket", "date")
    riders = resample_sum(dated, "date", freq, ["station", "fare_type"], ["total_users"])
    means = resample_mean(reference.load_daily_weather(spark, root), "date", freq, [], weather)
    by = ["station", "fare_type", "weather"]
    points = riders.join(means, "bucket", "left").unpivot(["station", "fare_type", "total_users"], weather, "weather", "value")
    lines = fit_trend(points, "value", "total_users", by)
    usual = points.where("value is not null").groupBy(*by).agg(F.avg("total_users").alias("usual"))
    return lines.join(usual, by, "left").select(*by, "n", "slope", "intercept", F.try_divide("slope", "usual").alias("change"), "r2")


# ---------------------------------------------------------------- weekdays


def weekday_ridership(spark: SparkSession, root: str) -> DataFrame:
    """``station_id, weekday, bucket, delent, delex``: weekly series of each weekday alone, empty weeks 0."""
    clean = ridership.cleaned(spark, root).withColumn("weekday", weekday("reading_at"))
    weekly = resample_sum(clean, "reading_at", "week", ["station", "weekday"], MEASURES)
    dense = filter_date_range(densify(weekly, ["station", "weekday"], "week", {m: 0 for m in MEASURES}), "bucket", *RANGE)
    named = dense.join(compare.station_names(spark, root), "station")
    return named.groupBy("station_id", "weekday", "bucket").agg(*[F.sum(m).cast("long").alias(m) for m in MEASURES])


def weekday_dropoffs(spark: SparkSession, root: str) -> DataFrame:
    """``station_id, weekday, covariate, bucket, x``: weighted passengers dropped off nearby, per fleet."""
    trips = dropoffs.located_trips(spark, root).where("pulocationid is not null").withColumn("weekday", weekday("dodatetime"))
    per_zone = resample_sum(trips, "dodatetime", "week", ["fleet", "dolocationid", "weekday"], ["passengers"])
    bridge = geography.zone_bridge(spark, root).select("station_id", F.col("locationid").alias("dolocationid"), "weight")
    near = per_zone.join(bridge, "dolocationid").groupBy("station_id", "weekday", "fleet", "bucket").agg(
        F.sum("passengers").alias("passengers"), F.min_by("weight", "dolocationid").alias("weight")
    )
    covariate = F.concat(F.substring("fleet", 1, 1), F.lit("cabs")).alias("covariate")
    return near.select("station_id", "weekday", covariate, "bucket", weight_by_distance(F.col("passengers"), F.col("weight")).alias("x"))


def weekday_speeds(spark: SparkSession, root: str) -> DataFrame:
    """``station_id, weekday, covariate, bucket, x``: weighted mean speed on nearby links."""
    timed = speeds.timed_readings(spark, root).withColumn("weekday", weekday("reading_at"))
    per_link = resample_mean(timed, "reading_at", "week", ["link_id", "weekday"], ["speed"])
    bridge = geography.link_bridge(spark, root).select("station_id", F.col("linkid").alias("link_id"), "weight")
    near = per_link.join(bridge, "link_id").groupBy("station_id", "weekday", "bucket").agg(
        F.avg("speed").alias("speed"), F.min_by("weight", "link_id").alias("weight")
    )
    return near.select("station_id", "weekday", F.lit("traffic").alias("covariate"), "bucket", weight_by_distance(F.col("speed"), F.col("weight")).alias("x"))


def weekday_comparisons(spark: SparkSession, root: str) -> DataFrame:
    """``station_id, weekday, covariate, bucket, x, delent, delex``: the trip and traffic comparisons of each weekday.

    All weekdays are compared in one pass; keep one of them for, say, Wednesdays only.
    Weeks without a trip or reading have no covariate and no part in the fences.
    The weekly covariates are stored, as the fences and the comparison both read them.
    """
    near = filter_date_range(weekday_dropoffs(spark, root).union(weekday_speeds(spark, root)), "bucket", *RANGE)
    near = sinks.store(near, stage_path(spark, "weekday_covariates"))
    fenced = filter_tukey_strict(near, "x", ["station_id", "weekday", "covariate"])
    return fenced.join(weekday_ridership(spark, root), ["station_id", "weekday", "bucket"], "left")


def weekday_covariate_fits(spark: SparkSession, root: str) -> DataFrame:
    """Trend of ridership on nearby drop-offs and road speed, for each weekday on its own."""
    keys = ["station_id", "weekday", "covariate"]
    long = weekday_comparisons(spark, root).unpivot([*keys, "x"], MEASURES, "measure", "y")
    return fit_trend(long, "x", "y", [*keys, "measure"]).drop("slope_se")


# ---------------------------------------------------------------- reference SQL

WEATHER_EFFECT_SQL = "WITH " + ridership.READINGS_CTE + """,
daily AS (SELECT station, reading_at::DATE AS day, sum(delent) AS e, sum(delex) AS x FROM clean GROUP BY ALL),
usual AS (SELECT station, isodow(day) AS dow, avg(e) AS ue, avg(x) AS ux FROM daily GROUP BY ALL),
kinds AS (
  SELECT obs_date AS day, CASE WHEN avg(snow) > 0 THEN 'snow' WHEN avg(prcp) > 0 THEN 'rain' ELSE 'dry' END AS weather
  FROM weather_daily GROUP BY 1 HAVING avg(snow) IS NOT NULL AND avg(prcp) IS NOT NULL
)
SELECT d.station, weather, count(*) AS days, sum(e) / nullif(sum(ue), 0) AS entries_index, sum(x) / nullif(sum(ux), 0) AS exits_index
FROM daily d JOIN usual u ON d.station = u.station AND isodow(d.day) = u.dow JOIN kinds USING (day)
GROUP BY ALL
"""

FARE_WEATHER_SQL = """
WITH totals AS (""" + fares.FARE_TOTALS_SQL + """),
riders AS (
  SELECT station, date + 8 AS bucket, fare_type, total_users AS riders FROM totals
  WHERE fare_type IN ('ff', 'sen_dis', 'd7_unl', 'd30_unl', 'students') AND date + 8 BETWEEN DATE '2016-01-01' AND DATE '2017-12-31'
),
means AS (
  SELECT obs_date + (7 - isodow(obs_date))::INT AS bucket, avg((tmax + tmin) / 2) AS temp, avg(prcp) AS prcp, avg(snow) AS snow
  FROM weather_daily GROUP BY ALL
),
points AS (
  SELECT station, fare_type, w.weather, riders, w.value FROM riders LEFT JOIN means USING (bucket),
       LATERAL (VALUES ('temp', temp), ('prcp', prcp), ('snow', snow)) AS w(weather, value)
),
lines AS (
  SELECT station, fare_type, weather, count(value) AS n, regr_sxx(riders, value) > 0 AND count(value) >= 3 AS ok,
         regr_slope(riders, value) AS slope, regr_intercept(riders, value) AS intercept,
         avg(riders) FILTER (WHERE value IS NOT NULL) AS usual, regr_r2(riders, value) AS r2
  FROM points GROUP BY ALL
)
SELECT station, fare_type, weather, n, CASE WHEN ok THEN slope END AS slope, CASE WHEN ok THEN intercept END AS intercept,
       CASE WHEN ok THEN slope / nullif(usual, 0) END AS change, CASE WHEN ok THEN r2 END AS r2
FROM lines
"""
