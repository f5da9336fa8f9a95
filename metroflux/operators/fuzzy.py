"""Fuzzy matching of two name lists without comparing every pair.

``best_matches`` keeps, for each left name, the right name with the highest
similarity score, when that score reaches a threshold. Scoring every pair is
quadratic, so pairs are found through the bigrams that a good score needs. Let
``p`` be the least ratio that rounds to the threshold, and ``n`` the length of the
shorter name:

* a window ratio of ``p`` needs a common subsequence of ``L >= p n``. At most
  ``2 (n - L)`` of its steps are not adjacent on both sides, so the bigrams at
  ``L - 1 - 2 (n - L) >= (3 p - 2) n - 1`` places of the shorter name occur in the other;
* a whole-string ratio of ``p`` against a name of ``m >= n`` characters needs
  ``L >= p (n + m) / 2``, which leaves as many places at least.

Lengths are whole numbers. So ``L`` is ``ceil(p n)`` or more, and as ``n + m`` is at most
``2 L / p``, at least ``3 L - 1 - floor(2 L / p)`` places match. This grows with ``L``.

If so many places of the shorter name match, then one of them is among its rarest,
as only the others could all fail. So only the rarest bigrams of each name look
for partners of the same length or more, and common bigrams bring nobody
together. Pairs that then share too few places are dropped before the costly scores.
Both steps are exact; the same holds for the names with their words sorted. Names
of one character look for it directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroflux.functions.similarity import normalise_name, placed_bigrams, profile, score_pairs

# Lowest threshold for which a match is sure to share a bigram, whatever the names' length.
MIN_EXACT_THRESHOLD = 89


def name_profiles(names: DataFrame, name: str) -> DataFrame:
    """``name, prof``: one row per distinct name with its scoring profile."""
    return names.select(name).distinct().select(name, profile(normalise_name(F.col(name))).alias("prof"))


def needed_places(length: Column, threshold: int) -> Column:
    """Places of a name of ``length`` whose bigrams any longer name must hold to score ``threshold``."""
    least = (threshold - 0.5) / 100
    common = F.ceil(least * length - 1e-9)
    return F.greatest(3 * common - 1 - F.floor(2 / least * common + 1e-9), F.lit(1))


def _index(profiles: DataFrame, name: str) -> DataFrame:
    """``name, form, length, grams``: the bigrams of a name as it is (form c) and with sorted words (form t), one for each place."""
    forms = F.array(*[F.struct(F.lit(f).alias("form"), F.col("prof")[c].alias("chars")) for f, c in (("c", "chars"), ("t", "tchars"))])
    each = profiles.select(name, F.explode(forms).alias("__form")).select(name, "__form.form", F.size("__form.chars").alias("length"), "__form.chars")
    return each.select(name, "form", "length", "chars", placed_bigrams(F.col("chars")).alias("grams"))


def _seekers(index: DataFrame, name: str, rarity: DataFrame, threshold: int) -> DataFrame:
    """``name, form, length, gram``: the rarest bigrams of each name, one of which every match of its length or more must hold."""
    placed = index.select(name, "form", "length", F.explode("grams").alias("gram")).join(rarity, ["form", "gram"])
    rank = F.row_number().over(Window.partitionBy(name, "form").orderBy("names", "gram"))
    rare = placed.withColumn("rank", rank).filter(F.col("rank") <= F.col("length") - needed_places(F.col("length"), threshold))
    single = index.filter("length = 1").select(name, "form", "length", F.col("chars")[0].alias("gram"))
    return rare.select(name, "form", "length", "gram").distinct().union(single)


def candidate_pairs(left: DataFrame, lname: str, right: DataFrame, rname: str, threshold: int = MIN_EXACT_THRESHOLD) -> DataFrame:
    """``lname, lprof, rname, rprof`` for each pair of profiles that may score ``threshold``."""
    li, ri = _index(left, lname), _index(right, rname)
    grams = lambda index, name: index.select(name, "form", "length", F.explode(F.array_distinct("grams")).alias("gram"))
    rarity = grams(li, lname).drop(lname).union(grams(ri, rname).drop(rname)).groupBy("form", "gram").agg(F.count("*").alias("names"))
    # A name is found by its bigrams, and by its characters, which only names of one character look for.
    found_by = lambda index, name: index.select(name, "form", F.col("length").alias("other"), F.explode(F.array_distinct(F.concat("grams", "chars"))).alias("gram"))
    from_left = _seekers(li, lname, rarity, threshold).join(found_by(ri, rname), ["form", "gram"]).filter("length <= other")
    from_right = _seekers(ri, rname, rarity, threshold).join(found_by(li, lname), ["form", "gram"]).filter("length <= other")
    pairs = from_left.select(lname, rname).union(from_right.select(lname, rname)).distinct()
    both = pairs.join(left.withColumnRenamed("prof", "lprof"), lname).join(right.withColumnRenamed("prof", "rprof"), rname)
    enough = _share_enough("chars", threshold) | _share_enough("tchars", threshold)
    return both.filter(enough).select(lname, "lprof", rname, "rprof")


def _share_enough(chars: str, threshold: int) -> Column:
    """Whether the shorter of two names has enough places whose bigrams the other holds."""
    a, b = F.col("lprof")[chars], F.col("rprof")[chars]
    short, long = F.when(F.size(a) <= F.size(b), a).otherwise(b), F.when(F.size(a) <= F.size(b), b).otherwise(a)
    held = F.array_join(long, "")
    shared = F.size(F.filter(placed_bigrams(short), lambda g: F.contains(held, g)))
    return (F.size(short) == 1) | (shared >= needed_places(F.size(short), threshold))


def best_matches(
    left: DataFrame, lname: str, right: DataFrame, rname: str, threshold: int = MIN_EXACT_THRESHOLD
) -> DataFrame:
    """``lname, rname, score, ratio``: the best right name per left name, kept from ``threshold`` on.

    The best name has the highest of the three scores; ties go to the higher
    ratio, then to the smaller right name.
    """
    if threshold < MIN_EXACT_THRESHOLD:
        raise ValueError(f"the search by bigrams is exact only for thresholds of {MIN_EXACT_THRESHOLD} or more")
    lp, rp = name_profiles(left, lname), name_profiles(right, rname)
    # Pairs are few bytes but much work: a fixed number of partitions keeps them from being put into one task.
    pairs = candidate_pairs(lp, lname, rp, rname, threshold).repartition(4 * left.sparkSession.sparkContext.defaultParallelism, lname, rname)
    scored = score_pairs(pairs, "lprof", "rprof").select(
        lname,
        rname,
        F.greatest("ratio", "partial", "token_sort").alias("score"),
        "ratio",
    )
    order = F.struct(-F.col("score"), -F.col("ratio"), F.col(rname))
    best = scored.groupBy(lname).agg(F.min_by(F.struct(rname, "score", "ratio"), order).alias("b"))
    # Filtered last: a filter of the scores would move before the repartitioning, and the scoring with it.
    return best.where(F.col("b.score") >= threshold).select(lname, F.col("b")[rname].alias(rname), F.col("b.score").alias("score"), F.col("b.ratio").alias("ratio"))
