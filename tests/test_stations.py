"""Name similarity scores and best-match selection against plain Python definitions."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metroflux.operators.fuzzy import best_matches, candidate_pairs, name_profiles
from metroflux.plans import stations


def _norm(s: str) -> str:
    return re.sub(r"[^\w]", " ", s.lower()).strip()


def _lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, start=1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def _ratio(a: str, b: str) -> int:
    return 0 if not a and not b else round(200 * _lcs(a, b) / (len(a) + len(b)))


def _partial(a: str, b: str) -> int:
    s, t = (a, b) if len(a) <= len(b) else (b, a)
    if not s:
        return 0
    return max(_ratio(s, t[j : j + len(s)]) for j in range(len(t) - len(s) + 1))


def _token_sort(a: str, b: str) -> int:
    return _ratio(" ".join(sorted(a.split())), " ".join(sorted(b.split())))


def python_scores(a: str, b: str) -> tuple[int, int, int]:
    na, nb = _norm(a), _norm(b)
    return _ratio(na, nb), _partial(na, nb), _token_sort(na, nb)


EXAMPLES = [
    ("TIMES SQ-42 ST", "Times Sq - 42 St", (93, 86, 100)),
    ("14 ST-UNION SQ", "Union Sq - 14 St", (53, 57, 100)),
    ("ASTORIA", "Astoria Blvd", (74, 100, 74)),
    ("BOWERY", "Wall St", (15, 17, 15)),
]


def _spark_scores(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    rows = stations.score_names(df, "a", "b").collect()
    return {(r.a, r.b): (r.ratio, r.partial, r.token_sort) for r in rows}


def test_worked_examples(spark):
    got = _spark_scores(spark, [(a, b) for a, b, _ in EXAMPLES])
    for a, b, want in EXAMPLES:
        assert got[(a, b)] == want
        assert python_scores(a, b) == want


# Made-up station-like names for the test: letters (some non-ASCII), digits, punctuation and long runs.
NAME = st.text(alphabet="abcAB 12-/éÉ_.x", min_size=0, max_size=20) | st.text(alphabet="ab x", min_size=60, max_size=75)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(NAME, NAME), min_size=1, max_size=25))
def test_scores_equal_python_definition(spark, pairs):
    got = _spark_scores(spark, pairs)
    for a, b in pairs:
        assert got[(a, b)] == python_scores(a, b), (a, b)


def _brute_best(feeds, stops, threshold=89):
    out = {}
    for f in set(feeds):
        best = None
        for s in sorted(set(stops)):
            r, p, t = python_scores(f, s)
            key = (max(r, p, t), r)
            if best is None or key > best[0]:
                best = (key, s)
        if best and best[0][0] >= threshold:
            out[f] = (best[1], best[0][0])
    return out


# Made-up feed and stop spellings, including one-character and empty names.
FEEDS = ["TIMES SQ-42 ST", "14 ST-UNION SQ", "ASTORIA", "BOWERY", "A", "", "B-2", "CANAL ST", "CANAL"]
STOPS = ["Times Sq - 42 St", "Union Sq - 14 St", "Astoria Blvd", "Wall St", "a", "Canal St", "Canal St (A)", "b 2"]


def test_best_matches_equal_exhaustive_search(spark):
    feeds = spark.createDataFrame([(f,) for f in FEEDS], "feed_name string")
    stops = spark.createDataFrame([(s,) for s in STOPS], "stop_name string")
    got = {r.feed_name: (r.stop_name, r.score) for r in best_matches(feeds, "feed_name", stops, "stop_name").collect()}
    assert got == _brute_best(FEEDS, STOPS)


def test_feed_matches_equal_exhaustive_search(spark, root):
    feeds = [r.feed_name for r in stations.feed_names(spark, root).collect()]
    stops = [r.stop_name for r in stations.stop_names(spark, root).collect()]
    got = {r.feed_name: (r.stop_name, r.score) for r in stations.fuzzy_station_names(spark, root).collect()}
    assert got == _brute_best(feeds, stops)


def test_all_pair_scores_cover_every_pair(spark, sf_root):
    scores = stations.name_similarity_scores(spark, sf_root)
    n_feed = stations.feed_names(spark, sf_root).count()
    n_stop = stations.stop_names(spark, sf_root).count()
    assert scores.count() == n_feed * n_stop
    sample = scores.orderBy("feed_name", "stop_name").limit(50).collect()
    for r in sample:
        assert (r.ratio, r.partial, r.token_sort) == python_scores(r.feed_name, r.stop_name)


def test_station_dimension_keeps_unmatched_stations(spark, root):
    dim = stations.station_dimension(spark, root)
    located = stations.located_stations(spark, root).select("station_id").distinct()
    assert located.join(dim, "station_id", "left_anti").count() == 0
    matched = {r.feed_name: r.stop_name for r in stations.fuzzy_station_names(spark, root).collect()}
    for r in dim.filter(F.col("tsstation").isNotNull()).collect():
        assert matched[r.tsstation] == r.stop_name


@pytest.mark.parametrize("threshold", [50, 88])
def test_low_thresholds_are_refused(spark, threshold):
    df = spark.createDataFrame([("a",)], "n string")
    with pytest.raises(ValueError):
        best_matches(df, "n", df.withColumnRenamed("n", "m"), "m", threshold)


def test_common_bigrams_do_not_pair_names(spark):
    """Made-up names that all end in the same words: few pairs are scored, and the best ones are those of an exhaustive search."""
    r = random.Random(2)
    word = lambda: "".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(r.randrange(6, 12)))
    stops = sorted({f"{word().title()} {word()} St Station" for _ in range(100)} | {"A", "St", "7 Av Station"})
    spell = lambda s: (s.replace("Station", "STA"), s.upper(), s[1:], " ".join(s.split()[::-1]), s.replace("t", "", 1), s[: len(s) // 2])[r.randrange(6)]
    feeds = sorted({spell(s) for s in stops} | {"b", "St", "Av 7"})
    left, right = spark.createDataFrame([(f,) for f in feeds], "f string"), spark.createDataFrame([(s,) for s in stops], "s string")
    pairs = candidate_pairs(name_profiles(left, "f"), "f", name_profiles(right, "s"), "s").select("f", "s").collect()
    assert len(pairs) < len(feeds) * len(stops) / 20

    order = lambda a, b, s: (-max(s), -s[0], b)
    every = {a: min(order(a, b, python_scores(a, b)) for b in stops) for a in feeds}
    want = {a: (b, -score, -ratio) for a, (score, ratio, b) in every.items() if -score >= 89}
    assert {m.f: (m.s, m.score, m.ratio) for m in best_matches(left, "f", right, "s").collect()} == want and len(want) > 60
