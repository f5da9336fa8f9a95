"""Where the rows of the study go: how many of each feed are used, and at which step the others are lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroflux.functions import parse
from metroflux.operators.fences import tukey_flags
from metroflux.plans import dropoffs, geography, ridership, speeds, stations
from metroflux.sources.feeds import not_header
from metroflux.sources.tables import read_table

#: What can become of a feed's rows, in the order of the steps.
OUTCOMES = {
    "trips": ["no_time", "no_zone", "no_station", "used"],
    "turnstile": ["header", "no_time", "no_delta", "fenced", "no_station", "used"],
    "speeds": ["repeat", "no_time", "no_speed", "no_station", "used"],
    "fares": ["no_station", "used"],
}


def _counted(rows: DataFrame, feed: str, *steps: tuple[str, str]) -> DataFrame:
    """Count rows under the first step whose condition holds, else as used."""
    outcome = F.coalesce(*[F.when(F.expr(condition), name) for name, condition in steps], F.lit("used"))
    return rows.groupBy(F.lit(feed).alias("feed"), outcome.alias("outcome")).agg(F.count("*").alias("rows"))


def _known(names: DataFrame, key: str) -> DataFrame:
    return names.select(key).distinct().withColumn("known", F.lit(True))


def trip_losses(spark: SparkSession, root: str) -> DataFrame:
    near = _known(geography.zone_bridge(spark, root).withColumnRenamed("locationid", "dolocationid"), "dolocationid")
    steps = ("no_time", "dodatetime is null"), ("no_zone", "pulocationid is null or dolocationid is null"), ("no_station", "known is null")
    return _counted(dropoffs.located_trips(spark, root).join(near, "dolocationid", "left"), "trips", *steps)


def turnstile_losses(spark: SparkSession, root: str) -> DataFrame:
    """Headers and readings without a time are counted in the feed, the rest among the deltas; readings that gave none are what is missing."""
    raw = read_table(spark, root, "turnstile_readings").withColumn("at", parse.combine_date_time("date_text", "time_text"))
    landed = _counted(raw, "turnstile", ("header", "date_text = 'DATE'"), ("no_time", "at is null"))
    matched = _known(stations.station_dimension(spark, root).where("tsstation is not null").withColumnRenamed("tsstation", "station"), "station")
    flagged = tukey_flags(ridership.stored_deltas(spark, root), ridership.MEASURES, ["year"]).join(matched, "station", "left")
    differenced = _counted(flagged, "turnstile", ("fenced", "fenced"), ("no_station", "known is null"))
    without = landed.where("outcome = 'used'").select("feed", F.lit("no_delta").alias("outcome"), "rows")
    without = without.union(differenced.select("feed", F.lit("no_delta"), -F.col("rows"))).groupBy("feed", "outcome").agg(F.sum("rows").alias("rows"))
    return landed.where("outcome <> 'used'").union(without).union(differenced)


def speed_losses(spark: SparkSession, root: str) -> DataFrame:
    near = _known(geography.link_bridge(spark, root).withColumnRenamed("linkid", "link_id"), "link_id")
    steps = ("no_time", "reading_at is null"), ("no_speed", "speed is null"), ("no_station", "known is null")
    once = _counted(speeds.readings(spark, root).join(near, "link_id", "left"), "speeds", *steps)
    ids = read_table(spark, root, "link_speeds").groupBy("reading_id").count()
    repeats = ids.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("rows"))
    return once.union(repeats.select(F.lit("speeds"), F.lit("repeat"), "rows"))


def fare_losses(spark: SparkSession, root: str) -> DataFrame:
    feed = not_header(read_table(spark, root, "turnstile_readings")).select(parse.trim_text("station").alias("station"))
    riders = read_table(spark, root, "fare_reports").select(parse.trim_text("station").alias("station"))
    return _counted(riders.join(_known(feed, "station"), "station", "left"), "fares", ("no_station", "known is null"))


def study_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the four feeds, counted once under what became of it, with its share of the feed."""
    counted = trip_losses(spark, root).union(turnstile_losses(spark, root)).union(speed_losses(spark, root)).union(fare_losses(spark, root))
    every = spark.createDataFrame([(f, o) for f, outcomes in OUTCOMES.items() for o in outcomes], "feed string, outcome string")
    rows = every.join(counted, ["feed", "outcome"], "left").select("feed", "outcome", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    return rows.withColumn("share", F.try_divide("rows", F.sum("rows").over(Window.partitionBy("feed"))))
