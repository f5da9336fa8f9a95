"""Station names: matching the turnstile feed's spellings to the station table.

The turnstile feed spells stations its own way (``TIMES SQ-42 ST``), the
station table another (``Times Sq - 42 St``). Each distinct feed name gets the
stop name that scores best over three similarity measures, kept when the
score exceeds 88; the station table then carries that feed name as its
``tsstation`` so ridership series can be tied to station locations.

Both name lists are dimension-sized (distinct names of one city's stations),
and the best-match search forms only pairs that share a bigram, which is exact
for the threshold (see ``operators.fuzzy``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.functions import parse
from metroflux.functions.similarity import normalise_name, profile, score_pairs
from metroflux.operators.fuzzy import best_matches, name_profiles
from metroflux.plans.geography import located_stations
from metroflux.session import stage_path
from metroflux.sources import sinks
from metroflux.sources.feeds import not_header
from metroflux.sources.tables import read_table

MATCH_THRESHOLD = 89
# Most stop names that are shipped whole to every task when all pairs are scored; more are dealt out.
ALL_PAIRS_CANDIDATE_LIMIT = 100_000


def feed_names(spark: SparkSession, root: str) -> DataFrame:
    """``feed_name``: distinct trimmed station names of non-header turnstile rows."""
    raw = read_table(spark, root, "turnstile_readings").select("date_text", "station")
    return not_header(raw).select(parse.trim_text("station").alias("feed_name")).filter(
        F.col("feed_name").isNotNull()
    ).distinct()


def stop_names(spark: SparkSession, root: str) -> DataFrame:
    """``stop_name``: distinct stop names of the station table."""
    return read_table(spark, root, "subway_stations").select("stop_name").filter(
        F.col("stop_name").isNotNull()
    ).distinct()


def name_similarity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Ratio, partial and token-sort scores of every (feed name, stop name) pair.

    The result is by definition every pair. Stop names are a small dimension, so
    they are broadcast when their count allows, and each feed name is scored
    against them where it lies.
    """
    stops = name_profiles(stop_names(spark, root), "stop_name")
    small = stops.count() <= ALL_PAIRS_CANDIDATE_LIMIT
    feeds = name_profiles(feed_names(spark, root), "feed_name")
    stops = stops.withColumnRenamed("prof", "sprof")
    pairs = feeds.withColumnRenamed("prof", "fprof").crossJoin(F.broadcast(stops) if small else stops)
    return score_pairs(pairs, "fprof", "sprof").select("feed_name", "stop_name", "ratio", "partial", "token_sort")


def matched_names(spark: SparkSession, root: str, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """``feed_name, stop_name, score``: best stop name per feed name, kept above ``threshold - 1``."""
    best = best_matches(feed_names(spark, root), "feed_name", stop_names(spark, root), "stop_name", threshold)
    return best.select("feed_name", "stop_name", F.col("score").cast("int"))


def fuzzy_station_names(spark: SparkSession, root: str) -> DataFrame:
    return matched_names(spark, root)


def attach_station_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct station row with each feed name matched to its stop name (NULL if none)."""
    stations = read_table(spark, root, "subway_stations").distinct()
    aliases = matched_names(spark, root).select("stop_name", F.col("feed_name").alias("tsstation"))
    return stations.join(aliases, "stop_name", "left").select("station_id", "stop_name", "tsstation")


def station_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Located stations with their feed name: one row per station and matched feed name."""
    aliases = matched_names(spark, root).select("stop_name", F.col("feed_name").alias("tsstation"))
    return located_stations(spark, root).join(aliases, "stop_name", "left").select(
        "station_id", "stop_id", "stop_name", "borough", "tsstation", "longitude", "latitude"
    )


def build_station_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The station table with points and feed names, stored."""
    return sinks.store(station_dimension(spark, root), out or stage_path(spark, "stations"))


def score_names(df: DataFrame, a: str, b: str) -> DataFrame:
    """Add ``ratio``, ``partial`` and ``token_sort`` of the raw names in columns ``a`` and ``b``."""
    profiled = df.withColumn("__pa", profile(normalise_name(F.col(a)))).withColumn("__pb", profile(normalise_name(F.col(b))))
    return score_pairs(profiled, "__pa", "__pb").drop("__pa", "__pb")
