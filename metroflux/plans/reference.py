"""City-wide reference series: fuel prices and daily weather.

Both are small, fixed-size feeds (one row per report week or day). When a
per-station table needs them, the city-wide series is folded into one row
(an array bounded by the number of calendar buckets in its span) and
broadcast to every station row, instead of a Cartesian join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.functions import parse
from metroflux.operators.fences import attach_single_row
from metroflux.operators.relational import align_series as full_align
from metroflux.operators.resample import densify, resample_mean
from metroflux.plans import ridership
from metroflux.sources.feeds import daily_weather, fuel_prices
from metroflux.sources.tables import read_table


def load_fuel_prices(spark: SparkSession, root: str) -> DataFrame:
    """One mean price per readable report date."""
    return fuel_prices(read_table(spark, root, "fuel_prices"))


def load_daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """Date, rain, snow and the midpoint temperature."""
    return daily_weather(read_table(spark, root, "weather_daily"))


def monthly_weather_means(spark: SparkSession, root: str, weekday: int | None = None) -> DataFrame:
    """Mean rain, snow and temperature of each month, over all days or one weekday (Monday is 0)."""
    measures = ["prcp", "snow", "temp"]
    means = resample_mean(load_daily_weather(spark, root), "date", "month", [], measures, weekday)
    return densify(means, [], "month").select("bucket", *measures)


def price_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Month-by-year grid of mean prices: one row per month abbreviation, one column per year."""
    prices = load_fuel_prices(spark, root).select(
        F.date_format("date", "MMM").alias("month"), F.year("date").cast("string").alias("year"), "price"
    )
    return prices.groupBy("month").pivot("year").agg(F.avg("price"))


def melt_price_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The month-by-year grid melted back into a monthly series dated the first of the month."""
    grid = price_matrix(spark, root)
    years = [c for c in grid.columns if c != "month"]
    long = grid.unpivot(["month"], years, "year", "price").filter(F.col("price").isNotNull())
    return long.select(parse.parse_month_year("month", "year").alias("date"), "price")


def cross_stations(stations: DataFrame, series: DataFrame, name: str, days: int = 1) -> DataFrame:
    """Every station with every bucket of a city-wide series whose buckets are ``days`` apart, or a multiple of that.

    Each station gets its own calendar from the series' first to its last bucket, which
    is then joined with the series on the bucket.
    """
    span = series.agg(F.min("bucket").alias("__first"), F.max("bucket").alias("__last"))
    calendar = F.sequence("__first", "__last", F.expr(f"interval {days} days"))
    dated = attach_single_row(stations, span).select("station", F.explode(calendar).alias("bucket"))
    return dated.join(series.select("bucket", name), "bucket").select("station", "bucket", name)


def weekly_price(spark: SparkSession, root: str) -> DataFrame:
    """Fuel price re-bucketed to Sunday-labelled weeks by mean."""
    return resample_mean(load_fuel_prices(spark, root), "date", "week", [], ["price"]).select("bucket", "price")


def align_series(spark: SparkSession, root: str) -> DataFrame:
    """Each station's sparse weekly ridership fully aligned with the weekly fuel price."""
    series = ridership.weekly_series(spark, root)
    stations = series.select("station").distinct()
    prices = cross_stations(stations, weekly_price(spark, root), "price", 7)
    return full_align(series, prices, ["station", "bucket"]).select("station", "bucket", "delent", "delex", "price")


# ---------------------------------------------------------------- reference SQL

_PRICES = r"""
prices AS (
  SELECT d AS date, avg(p) AS price FROM (
    SELECT coalesce(
             CASE WHEN regexp_full_match(trim(report_date), '\d{1,2}/\d{1,2}/\d{4}')
                  THEN try_strptime(trim(report_date), '%m/%d/%Y')::DATE END,
             CASE WHEN regexp_full_match(trim(report_date), '[A-Za-z]{3} \d{1,2}, \d{4}')
                  THEN try_strptime(trim(report_date), '%b %d, %Y')::DATE END) AS d,
           CASE WHEN regexp_full_match(regexp_replace(price_text, '^\s+|\s+$', '', 'g'),
                                       '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN regexp_replace(price_text, '^\s+|\s+$', '', 'g')::DOUBLE END AS p
    FROM fuel_prices)
  WHERE d IS NOT NULL AND p IS NOT NULL GROUP BY d
)
"""

FUEL_PRICES_SQL = "WITH " + _PRICES + "SELECT date, price FROM prices"

DAILY_WEATHER_SQL = "SELECT obs_date AS date, prcp, snow, (tmax + tmin) / 2 AS temp FROM weather_daily"

MONTHLY_PRICES_SQL = "WITH " + _PRICES + """
SELECT date_trunc('month', date)::DATE AS date, avg(price) AS price FROM prices GROUP BY 1
"""

ALIGNED_PRICE_SQL_TAIL = """,
wp AS (SELECT date + (7 - isodow(date))::INT AS bucket, avg(price) AS price FROM prices GROUP BY 1),
st AS (SELECT DISTINCT station FROM weekly),
crossed AS (SELECT st.station, wp.bucket, wp.price FROM st, wp)
SELECT coalesce(w.station, c.station) AS station, coalesce(w.bucket, c.bucket) AS bucket, w.delent, w.delex, c.price
FROM weekly w FULL JOIN crossed c ON w.station = c.station AND w.bucket = c.bucket
"""

ALIGNED_PRICE_SQL = "WITH " + ridership.READINGS_CTE + "," + _PRICES + ALIGNED_PRICE_SQL_TAIL
