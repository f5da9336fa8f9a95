"""Ridership compared with its covariates, for every station at once.

Each comparison aligns a station's weekly ridership (entries ``delent`` and
exits ``delex``) with one covariate on the bucket label, fences the covariate,
and returns the aligned rows; ``station_covariate_fits`` fits a trend line
through them. Covariates:

* drop-off passengers in nearby taxi zones, per fleet, divided by
  ``1.5 * ring radius`` of the nearest contributing zone;
* mean speed on nearby road links, divided the same way;
* riders of the five analysed fare types at the station complex;
* the city-wide fuel price;
* the city-wide daily midpoint temperature.

Station is a grouping column throughout: one plan covers all stations, the
neighbourhood joins run on the small per-zone and per-link weekly series (never
on raw trips or readings), and the city-wide series are attached with an
equi-join on the bucket label.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.functions.buckets import label_spine
from metroflux.functions.parse import parse_iso_timestamp
from metroflux.operators.fences import filter_tukey_strict
from metroflux.operators.regression import fit_trend, trend_bands
from metroflux.operators.relational import filter_date_range, weight_by_distance
from metroflux.operators.resample import densify, resample_mean, resample_sum
from metroflux.plans import dropoffs, fares, geography, reference, ridership, speeds, stations
from metroflux.plans.geography import sweep_radii
from metroflux.sources.feeds import ANALYSED_FARES
from metroflux.session import checkpoint_root
from metroflux.sources.tables import read_table

# Analysis window, applied to bucket labels (both ends inclusive).
RANGE = ("2016-01-01", "2017-12-31")
MEASURES = ["delent", "delex"]


# ---------------------------------------------------------------- ridership sides


def feed_ridership(
    spark: SparkSession, root: str, freq: str = "week", period=RANGE, clean: DataFrame | None = None
) -> DataFrame:
    """``station, bucket, delent, delex``: dense per feed station (empty buckets 0), labels in range.

    ``clean`` is precomputed clean ridership.
    """
    series = ridership.series_of(clean if clean is not None else ridership.cleaned(spark, root), freq)
    dense = densify(series, ["station"], freq, {"delent": 0, "delex": 0})
    return filter_date_range(dense, "bucket", *period)


def station_names(spark: SparkSession, root: str) -> DataFrame:
    """``station_id, station``: each located station with each feed name matched to it."""
    return stations.station_dimension(spark, root).filter(F.col("tsstation").isNotNull()).select(
        "station_id", F.col("tsstation").alias("station")
    ).distinct()


def station_ridership(
    spark: SparkSession, root: str, freq: str = "week", period=RANGE, feed: DataFrame | None = None
) -> DataFrame:
    """``station_id, bucket, delent, delex``: the series of each station's matched feed names.

    A station matched to several feed names gets their sum, so each
    (station, bucket) appears once. ``feed`` is a precomputed ``feed_ridership``.
    """
    feed = feed if feed is not None else feed_ridership(spark, root, freq, period)
    joined = feed.join(station_names(spark, root), "station")
    return joined.groupBy("station_id", "bucket").agg(
        *[F.sum(c).cast("long").alias(c) for c in MEASURES]
    )


# ---------------------------------------------------------------- comparisons


def trips_nearby(
    spark: SparkSession, root: str, freq: str = "week", period=RANGE, rides: DataFrame | None = None
) -> DataFrame:
    """``station_id, fleet, bucket, delent, delex, covariate`` before fencing.

    ``rides`` is a precomputed ``station_ridership``.
    """
    roll = filter_date_range(dropoffs.nearby_rollup(spark, root, freq), "bucket", *period)
    cov = roll.select(
        "station_id", "fleet", "bucket", weight_by_distance(F.col("passengers"), F.col("weight")).alias("covariate")
    )
    fleets = cov.select("station_id", "fleet").distinct()
    rides = (rides if rides is not None else station_ridership(spark, root, freq, period)).join(fleets, "station_id")
    aligned = rides.join(cov, ["station_id", "fleet", "bucket"], "full")
    return aligned.select("station_id", "fleet", "bucket", *MEASURES, "covariate")


def compare_trips_nearby(
    spark: SparkSession, root: str, freq: str = "week", period=RANGE, rides: DataFrame | None = None
) -> DataFrame:
    """Weekly ridership with distance-weighted nearby drop-offs, covariate strictly fenced per station and fleet."""
    return filter_tukey_strict(trips_nearby(spark, root, freq, period, rides), "covariate", ["station_id", "fleet"])


def nearby_speed(spark: SparkSession, root: str, freq: str = "week") -> DataFrame:
    """``station_id, bucket, speed, weight``: mean of neighbour links' bucket means, dense per station."""
    per_link = speeds.speed_series(spark, root, freq).select("link_id", "bucket", "speed")
    bridge = geography.link_bridge(spark, root).select("station_id", F.col("linkid").alias("link_id"), "weight")
    near = per_link.join(bridge, "link_id")
    sparse = near.groupBy("station_id", "bucket").agg(
        F.avg("speed").alias("speed"), F.min_by("weight", "link_id").alias("weight")
    )
    return densify(sparse, ["station_id"], freq)


def compare_traffic_nearby(
    spark: SparkSession, root: str, freq: str = "week", period=RANGE, rides: DataFrame | None = None
) -> DataFrame:
    """Weekly ridership with distance-weighted nearby road speed, covariate strictly fenced per station."""
    near = filter_date_range(nearby_speed(spark, root, freq), "bucket", *period)
    cov = near.select("station_id", "bucket", weight_by_distance(F.col("speed"), F.col("weight")).alias("covariate"))
    rides = rides if rides is not None else station_ridership(spark, root, freq, period)
    aligned = rides.join(cov, ["station_id", "bucket"], "full")
    return filter_tukey_strict(aligned.select("station_id", "bucket", *MEASURES, "covariate"), "covariate", ["station_id"])


def fare_mix(spark: SparkSession, root: str) -> DataFrame:
    """``station, bucket, fare_type, total_users``: analysed fare types per complex and Sunday label."""
    long = fares.long_fares(spark, root).filter(F.col("fare_type").isin(ANALYSED_FARES))
    labelled = long.withColumn("bucket", F.date_add("date", fares.LABEL_SHIFT_DAYS))
    return labelled.groupBy("station", "bucket", "fare_type").agg(
        F.coalesce(F.sum("total_users"), F.lit(0)).cast("long").alias("total_users")
    )


def compare_fare_mix(spark: SparkSession, root: str, period=RANGE, freq: str | None = None) -> DataFrame:
    """Weekly ridership with riders of five fare types, fenced strictly over the types pooled per station.

    Fare weeks meet ridership on equal dates. ``freq`` sums both by that frequency first, for example ``month``.
    """
    rides, riders = feed_ridership(spark, root, freq or "week", period), fare_mix(spark, root)
    if freq:
        riders = resample_sum(riders.withColumnRenamed("bucket", "date"), "date", freq, ["station", "fare_type"], ["total_users"])
    aligned = rides.join(riders, ["station", "bucket"], "full")
    out = aligned.select("station", "bucket", "fare_type", *MEASURES, "total_users")
    return filter_tukey_strict(out, "total_users", ["station"])


def fenced_price(spark: SparkSession, root: str, freq: str = "week", period=RANGE, agg: str = "mean") -> DataFrame:
    """``bucket, price``: report prices fenced, re-bucketed by mean, made dense, fenced again.

    With ``agg="sum"`` a bucket's prices are added up, and an empty bucket costs 0.
    """
    daily = filter_date_range(reference.load_fuel_prices(spark, root), "date", *period)
    daily = filter_tukey_strict(daily, "price")
    resample = {"mean": resample_mean, "sum": resample_sum}[agg]
    per_bucket = resample(daily, "date", freq, [], ["price"]).select("bucket", "price")
    dense = densify(per_bucket, [], freq, {"price": 0.0} if agg == "sum" else None)
    return filter_tukey_strict(dense, "price")


def compare_fuel_price(
    spark: SparkSession, root: str, freq: str = "week", period=RANGE, rides: DataFrame | None = None, agg: str = "mean"
) -> DataFrame:
    """Each feed station's ridership fully aligned with the twice-fenced city-wide fuel price (``agg`` as in ``fenced_price``)."""
    rides = rides if rides is not None else feed_ridership(spark, root, freq, period)
    prices = reference.cross_stations(rides.select("station").distinct(), fenced_price(spark, root, freq, period, agg), "price")
    aligned = rides.join(prices, ["station", "bucket"], "full")
    return aligned.select("station", "bucket", *MEASURES, "price")


def compare_weather(
    spark: SparkSession, root: str, period=RANGE, rides: DataFrame | None = None, freq: str | None = None
) -> DataFrame:
    """Weekly ridership with the daily midpoint temperature on equal label dates, temperature fenced per station.

    ``freq`` takes sums of ridership and means of temperature by that frequency instead.
    """
    rides = rides if rides is not None else feed_ridership(spark, root, freq or "week", period)
    daily = filter_date_range(reference.load_daily_weather(spark, root), "date", *period)
    weather = resample_mean(daily, "date", freq, [], ["temp"]) if freq else daily.withColumnRenamed("date", "bucket")
    weather = weather.select("bucket", "temp")
    temps = reference.cross_stations(rides.select("station").distinct(), weather, "temp")
    aligned = rides.join(temps, ["station", "bucket"], "full").select("station", "bucket", *MEASURES, "temp")
    return filter_tukey_strict(aligned, "temp", ["station"])


# ---------------------------------------------------------------- fits and panels


def aligned_covariates(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """``station, covariate, fleet, bucket, x, delent, delex`` from all four fitted comparisons.

    The weekly ridership series all four share is computed once and cut from
    its lineage (stations times weeks, small next to the readings).
    """
    checkpoint_root(spark)
    feed = feed_ridership(spark, root, clean=clean).checkpoint()
    rides = station_ridership(spark, root, feed=feed).checkpoint()
    trip = compare_trips_nearby(spark, root, rides=rides).select(
        F.col("station_id").cast("string").alias("station"), F.lit("trips").alias("covariate"), "fleet", "bucket",
        F.col("covariate").alias("x"), *MEASURES,
    )
    traffic = compare_traffic_nearby(spark, root, rides=rides).select(
        F.col("station_id").cast("string").alias("station"), F.lit("traffic").alias("covariate"), F.lit("").alias("fleet"),
        "bucket", F.col("covariate").alias("x"), *MEASURES,
    )
    price = compare_fuel_price(spark, root, rides=feed).select(
        "station", F.lit("fuel_price").alias("covariate"), F.lit("").alias("fleet"), "bucket", F.col("price").alias("x"), *MEASURES
    )
    weather = compare_weather(spark, root, rides=feed).select(
        "station", F.lit("temperature").alias("covariate"), F.lit("").alias("fleet"), "bucket", F.col("temp").alias("x"), *MEASURES
    )
    return trip.unionByName(traffic).unionByName(price).unionByName(weather)


FIT_GROUP = ["station", "covariate", "fleet", "measure"]


def fitted_points(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """``station, covariate, fleet, measure, x, y``: a row for each week, covariate and measure of ridership."""
    return aligned_covariates(spark, root, clean).unpivot(["station", "covariate", "fleet", "x"], MEASURES, "measure", "y")


def station_covariate_fits(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Least-squares line of each covariate against exits and entries, per station (and fleet for trips)."""
    return fit_trend(fitted_points(spark, root, clean), "x", "y", FIT_GROUP)


def trend_uncertainty_bands(spark: SparkSession, root: str, seed: int = 17) -> DataFrame:
    """The lines of ``station_covariate_fits`` over 20 weeks or more, each with the band that holds 95 % of its refits."""
    return trend_bands(fitted_points(spark, root), "x", "y", FIT_GROUP, seed=seed)


def citywide_weekly_series(spark: SparkSession, root: str, period=("2016-01-03", "2017-12-31")) -> DataFrame:
    """One row per Sunday-labelled week: ridership and drop-off totals, mean speed, price and temperature."""
    first, last = (dt.date.fromisoformat(d) for d in period)
    spine = spark.range(1).select(F.explode(label_spine(F.lit(first), F.lit(last), "week")).alias("bucket"))

    rides = resample_sum(ridership.cleaned(spark, root), "reading_at", "week", [], MEASURES)
    trips = read_table(spark, root, "cab_trips").select(
        parse_iso_timestamp("dropoff_datetime").alias("at"), F.col("passenger_count").alias("passengers")
    )
    passengers = resample_sum(trips, "at", "week", [], ["passengers"])
    speed = resample_mean(speeds.timed_readings(spark, root), "reading_at", "week", [], ["speed"])
    price = resample_mean(reference.load_fuel_prices(spark, root), "date", "week", [], ["price"])
    temp = resample_mean(reference.load_daily_weather(spark, root), "date", "week", [], ["temp"])

    out = spine
    for part in (rides, passengers, speed, price, temp):
        out = out.join(part, "bucket", "left")
    return out.select(
        "bucket",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (*MEASURES, "passengers")],
        "speed",
        "price",
        "temp",
    )


def station_weekly_panel(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per station and week: ridership and every nearby and city-wide covariate.

    Columns: ``station_id, bucket, delent, delex, green_passengers,
    yellow_passengers, trip_weight, nearby_speed, speed_weight, fare_riders,
    price, temp``. Neighbourhood measures are unweighted; the weights are the
    ring radii of the nearest contributing zone and link.
    """
    rides = station_ridership(spark, root)
    roll = filter_date_range(dropoffs.nearby_rollup(spark, root), "bucket", *RANGE)
    trips = roll.groupBy("station_id", "bucket").agg(
        F.sum(F.when(F.col("fleet") == "green", F.col("passengers"))).cast("long").alias("green_passengers"),
        F.sum(F.when(F.col("fleet") == "yellow", F.col("passengers"))).cast("long").alias("yellow_passengers"),
        F.min("weight").alias("trip_weight"),
    )
    speed = filter_date_range(nearby_speed(spark, root), "bucket", *RANGE).select(
        "station_id", "bucket", F.col("speed").alias("nearby_speed"), F.col("weight").alias("speed_weight")
    )
    names = station_names(spark, root)
    fare = fare_mix(spark, root).groupBy("station", "bucket").agg(F.sum("total_users").alias("fare_riders"))
    fare = fare.join(names, "station").groupBy("station_id", "bucket").agg(
        F.sum("fare_riders").cast("long").alias("fare_riders")
    )
    keys = ["station_id", "bucket"]
    panel = rides.join(trips, keys, "full").join(speed, keys, "full").join(fare, keys, "full")
    panel = filter_date_range(panel, "bucket", *RANGE)
    price = resample_mean(reference.load_fuel_prices(spark, root), "date", "week", [], ["price"])
    temp = resample_mean(reference.load_daily_weather(spark, root), "date", "week", [], ["temp"])
    panel = panel.join(price, "bucket", "left").join(temp, "bucket", "left")
    return panel.select(
        "station_id", "bucket", *MEASURES, "green_passengers", "yellow_passengers", "trip_weight",
        "nearby_speed", "speed_weight", "fare_riders", "price", "temp",
    )


def radius_sensitivity_fits(
    spark: SparkSession, root: str, sweep: tuple[float, float, float] = geography.SWEEP
) -> DataFrame:
    """Trend of ridership on nearby drop-off passengers with each sweep radius as the neighbourhood cut-off.

    For cut-off ``r`` a station's neighbours are the zones its ring reached at
    a radius of ``r`` or less. Per (station, fleet, radius) the weekly
    passengers of those zones are strictly fenced and fitted against entries
    and exits. Columns: ``station_id, fleet, radius, measure, n, slope,
    intercept, r2, slope_se``.
    """
    radii = sweep_radii(*sweep)
    bridge = geography.zone_bridge(spark, root, sweep).select(
        "station_id", F.col("locationid").alias("dolocationid"), "weight"
    )
    cut = bridge.withColumn("radius", F.explode(F.array(*[F.lit(float(r)) for r in radii]))).filter(
        F.col("weight") <= F.col("radius")
    )
    zones = filter_date_range(dropoffs.zone_dropoffs(spark, root), "bucket", *RANGE)
    near = zones.join(cut, "dolocationid").groupBy("station_id", "fleet", "radius", "bucket").agg(
        F.sum("passengers").cast("long").alias("passengers")
    )
    rides = station_ridership(spark, root)
    aligned = near.join(rides, ["station_id", "bucket"])
    fenced = filter_tukey_strict(aligned, "passengers", ["station_id", "fleet", "radius"])
    long = fenced.unpivot(["station_id", "fleet", "radius", "passengers"], MEASURES, "measure", "y")
    return fit_trend(long, "passengers", "y", ["station_id", "fleet", "radius", "measure"])



# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables that state what the jobs return.

_RIDES = """,
spans AS (SELECT station, min(bucket) AS lo, max(bucket) AS hi FROM weekly GROUP BY station),
spine AS (SELECT station, unnest(generate_series(lo, hi, INTERVAL 7 DAY))::DATE AS bucket FROM spans),
rides AS (
  SELECT s.station, s.bucket, coalesce(w.delent, 0)::BIGINT AS delent, coalesce(w.delex, 0)::BIGINT AS delex
  FROM spine s LEFT JOIN weekly w USING (station, bucket)
  WHERE s.bucket BETWEEN DATE '2016-01-01' AND DATE '2017-12-31'
),
stations AS (SELECT DISTINCT station FROM rides)
"""

_STRICT = "{v} > q1 - 1.5 * (q3 - q1) AND {v} < q3 + 1.5 * (q3 - q1)"

WEATHER_COMPARISON_SQL = "WITH " + ridership.READINGS_CTE + _RIDES + """,
w AS (SELECT obs_date AS bucket, (tmax + tmin) / 2 AS temp FROM weather_daily
      WHERE obs_date BETWEEN DATE '2016-01-01' AND DATE '2017-12-31'),
crossed AS (SELECT stations.station, w.bucket, w.temp FROM stations, w),
aligned AS (
  SELECT coalesce(r.station, c.station) AS station, coalesce(r.bucket, c.bucket) AS bucket, r.delent, r.delex, c.temp
  FROM rides r FULL JOIN crossed c ON r.station = c.station AND r.bucket = c.bucket
),
f AS (SELECT station, quantile_cont(temp, 0.25) AS q1, quantile_cont(temp, 0.75) AS q3 FROM aligned GROUP BY station)
SELECT a.station, a.bucket, a.delent, a.delex, a.temp FROM aligned a JOIN f USING (station)
WHERE """ + _STRICT.format(v="a.temp")

FUEL_PRICE_COMPARISON_SQL = "WITH " + ridership.READINGS_CTE + _RIDES + "," + reference._PRICES + """,
p0 AS (SELECT date, price FROM prices WHERE date BETWEEN DATE '2016-01-01' AND DATE '2017-12-31'),
f0 AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM p0),
p1 AS (SELECT date, price FROM p0, f0 WHERE """ + _STRICT.format(v="price") + """),
wk AS (SELECT date + (7 - isodow(date))::INT AS bucket, avg(price) AS price FROM p1 GROUP BY 1),
wspine AS (SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 7 DAY))::DATE AS bucket FROM wk),
dense_p AS (SELECT s.bucket, wk.price FROM wspine s LEFT JOIN wk USING (bucket)),
f1 AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM dense_p),
p2 AS (SELECT bucket, price FROM dense_p, f1 WHERE """ + _STRICT.format(v="price") + """),
crossed AS (SELECT stations.station, p2.bucket, p2.price FROM stations, p2)
SELECT coalesce(r.station, c.station) AS station, coalesce(r.bucket, c.bucket) AS bucket, r.delent, r.delex, c.price
FROM rides r FULL JOIN crossed c ON r.station = c.station AND r.bucket = c.bucket
"""

FARE_MIX_COMPARISON_SQL = "WITH " + ridership.READINGS_CTE + _RIDES + """,
fm AS (
  SELECT station, date + 8 AS bucket, fare_type, coalesce(sum(""" + fares._WHOLE.format(c="txt") + """), 0)::BIGINT AS total_users
  FROM (""" + fares._LONG + """)
  WHERE fare_type IN ('ff', 'sen_dis', 'd7_unl', 'd30_unl', 'students') GROUP BY ALL
),
aligned AS (
  SELECT coalesce(r.station, fm.station) AS station, coalesce(r.bucket, fm.bucket) AS bucket, fm.fare_type,
         r.delent, r.delex, fm.total_users
  FROM rides r FULL JOIN fm ON r.station = fm.station AND r.bucket = fm.bucket
),
f AS (SELECT station, quantile_cont(total_users, 0.25) AS q1, quantile_cont(total_users, 0.75) AS q3
      FROM aligned GROUP BY station)
SELECT a.station, a.bucket, a.fare_type, a.delent, a.delex, a.total_users FROM aligned a JOIN f USING (station)
WHERE """ + _STRICT.format(v="a.total_users")

CITYWIDE_WEEKLY_SQL = "WITH " + ridership.READINGS_CTE + "," + reference._PRICES + r""",
weeks AS (SELECT unnest(generate_series(DATE '2016-01-03', DATE '2017-12-31', INTERVAL 7 DAY))::DATE AS bucket),
r AS (SELECT reading_at::DATE + (7 - isodow(reading_at))::INT AS bucket, sum(delent) AS delent, sum(delex) AS delex
      FROM clean GROUP BY 1),
t AS (SELECT d::DATE + (7 - isodow(d))::INT AS bucket, sum(passenger_count) AS passengers
      FROM (SELECT CASE WHEN regexp_full_match(dropoff_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                        THEN try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') END AS d, passenger_count
            FROM cab_trips) WHERE d IS NOT NULL GROUP BY 1),
lk AS (SELECT speed, coalesce(
         CASE WHEN regexp_full_match(data_as_of, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}')
              THEN try_strptime(data_as_of, '%m/%d/%Y %H:%M:%S') END,
         CASE WHEN regexp_full_match(data_as_of, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AaPp][Mm]')
              THEN try_strptime(data_as_of, '%m/%d/%Y %I:%M:%S %p') END,
         CASE WHEN regexp_full_match(data_as_of, '\d{4} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [AaPp][Mm]')
              THEN try_strptime(data_as_of, '%Y %b %d %I:%M:%S %p') END) AS ts
       FROM (SELECT DISTINCT * FROM link_speeds)),
s AS (SELECT ts::DATE + (7 - isodow(ts))::INT AS bucket, avg(speed) AS speed FROM lk WHERE ts IS NOT NULL GROUP BY 1),
p AS (SELECT date + (7 - isodow(date))::INT AS bucket, avg(price) AS price FROM prices GROUP BY 1),
wt AS (SELECT obs_date + (7 - isodow(obs_date))::INT AS bucket, avg((tmax + tmin) / 2) AS temp FROM weather_daily GROUP BY 1)
SELECT weeks.bucket, coalesce(r.delent, 0)::BIGINT AS delent, coalesce(r.delex, 0)::BIGINT AS delex,
       coalesce(t.passengers, 0)::BIGINT AS passengers, s.speed, p.price, wt.temp
FROM weeks LEFT JOIN r USING (bucket) LEFT JOIN t USING (bucket) LEFT JOIN s USING (bucket)
     LEFT JOIN p USING (bucket) LEFT JOIN wt USING (bucket)
"""
