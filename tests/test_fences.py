"""Quartiles by rank selection against NumPy, on skewed and odd values."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from metroflux.operators import fences

SCHEMA = "g string, x double, y long"


def expected(rows, p):
    out = {}
    for measure, at in (("x", 1), ("y", 2)):
        for g in {r[0] for r in rows}:
            if values := sorted(r[at] for r in rows if r[0] == g and r[at] is not None):
                out[g, measure] = (len(values), np.quantile(values, p).tolist())
    return out


def test_rank_selection_matches_numpy(spark):
    r = random.Random(1)
    skewed = [("hot", r.choice([0.0, 1.0, r.lognormvariate(0, 9), -r.lognormvariate(0, 9)]), int(r.expovariate(1e-6)) - 5000) for _ in range(4000)]
    close = [("close", 1e9 + n / 7, n % 3) for n in range(500)]
    odd = [(None, -0.0, None), (None, 5e-324, 7), (None, -1e308, 8), ("one", 2.5, None), ("two", -1.0, 4), ("two", 1.0, 4), ("none", None, None)]
    rows = [*skewed, *close, *odd]
    p = (0.0, 0.25, 0.5, 0.9, 1.0)
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    for short in (False, True):
        got = {(q.g, q.measure): (q.n, list(q.q)) for q in fences.quartiles(df, ["x", "y"], ["g"], probabilities=p, short=short).collect()}
        want = expected(rows, p)
        assert got.keys() == want.keys()
        for k, (n, q) in want.items():
            assert got[k][0] == n and got[k][1] == pytest.approx(q, rel=1e-12)


def test_infinite_values_are_outermost(spark):
    df = spark.createDataFrame([("a", v, 1) for v in (1.0, math.inf, -math.inf, 2.0, math.nan)], SCHEMA)
    q = fences.quartiles(df, ["x"], [], probabilities=(0, 0.25, 0.5, 0.75, 1)).first().q
    assert q[:4] == [-math.inf, 1.0, 2.0, math.inf] and math.isnan(q[4])


def test_no_task_holds_all_values_of_a_group(spark):
    """A year of 200,000 different values: what is put in order is a small part of them."""
    df = spark.range(200_000).select(F.lit(2016).alias("year"), (F.col("id") * 1.5).alias("x"))
    q = fences.quartiles(df, ["x"], ["year"])
    assert q.first().q == [74999.625, 224998.875]
    assert "percentile" not in q._jdf.queryExecution().executedPlan().toString()
    ranges = df.select(fences._value_range(F.col("x")).alias("r")).groupBy("r").count()
    assert ranges.agg(F.max("count")).first()[0] < 300


def test_counts_of_parts_add_up(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("year"), (F.col("id") * 37 % 101).alias("x"))
    parts = fences.value_counts(df.filter("id < 300"), ["x"], ["year"]).union(fences.value_counts(df.filter("id >= 300"), ["x"], ["year"]))
    by_parts = fences.filter_tukey(df, ["x"], ["year"], k=0.2, counts=parts)
    assert sorted(by_parts.collect()) == sorted(fences.filter_tukey(df, ["x"], ["year"], k=0.2).collect())
