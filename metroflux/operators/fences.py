"""Quartiles and the three outlier fences.

* ``filter_tukey``: drop a row if any measure lies strictly outside
  ``[q1 - k*iqr, q3 + k*iqr]``; values on a fence and NULLs stay.
* ``filter_tukey_strict``: keep a value only strictly inside the fences;
  NULLs and boundary values go, so an IQR of 0 keeps nothing.
* ``filter_iqr_cap``: per column in turn, drop values below 0 or above
  ``k*iqr`` (measured from zero), with quartiles recomputed on the rows left.

Exact quartiles interpolate linearly between order statistics (position
``p*(n-1)``). Rows are first counted per (group, measure, value), and the ranks
that are asked for are then looked up in ranges of values: totals per range tell
which range holds a rank, and only the values of that range are put in order. No
task holds all values of a group, however large or skewed it is. Value counts add
up, so stored ones can be kept current and give quartiles without the rows
(``value_counts``, ``quantiles_of_counts``). Groups that are short by nature, such
as a station's weeks, take one plain aggregate (``short=True``), and
``exact=False`` gives approximate quartiles in fixed memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

APPROX_ACCURACY = 10000

#: Ranges of values for each factor of e; each spans 0.1 % of its values' size.
RANGES_PER_E = 1024

#: More than the logarithm of any double's size is below 0, so that ranges count up from the smallest size.
LOWEST_LOG = 746


def _long_form(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    return df.select(
        *by,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in cols])
        ).alias("m"),
    ).select(*by, "m.measure", "m.value")


def value_counts(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``by..., measure, value, cnt``: how often each non-NULL value occurs. Counts of parts of a table add up."""
    long = _long_form(df, cols, list(by)).filter(F.col("value").isNotNull())
    return long.groupBy(*by, "measure", "value").agg(F.count("*").alias("cnt"))


def _value_range(value: Column) -> Column:
    """Number of the range that holds a value; it never falls as the value rises. NaN is last."""
    size = F.floor((F.ln(F.abs(value)) + LOWEST_LOG) * RANGES_PER_E)
    ordered = F.when(value > 0, size).when(value < 0, -size).otherwise(F.lit(0))
    return F.when(F.isnan(value), F.lit((1 << 63) - 1)).otherwise(ordered)


def quantiles_of_counts(counts: DataFrame, by: Sequence[str], probabilities: Sequence[float]) -> DataFrame:
    """``by..., measure, n, q`` from value counts (``by..., measure, value, cnt``), by looking up ranks.

    The counts are summed per range of values; running totals over the ranges, of
    which there is a bounded number, name the ranges that hold the ranks in question.
    Only the values of these ranges are sorted.
    """
    group = [*by, "measure"]
    ranged = counts.withColumn("__range", _value_range(F.col("value")))
    in_order = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, 0)
    totals = (
        ranged.groupBy(*group, "__range")
        .agg(F.sum("cnt").alias("__size"))
        .withColumn("__before", F.sum("__size").over(in_order) - F.col("__size"))
        .withColumn("n", F.sum("__size").over(Window.partitionBy(*group)))
    )
    # A quantile lies between the two values at the whole numbers around its rank, counted from 0.
    ranks = [F.lit(float(p)) * (F.col("n") - 1) for p in probabilities]
    holds = [(F.col("__before") <= F.ceil(r)) & (F.col("__before") + F.col("__size") > F.floor(r)) for r in ranks]
    # Keys are compared as a struct, in which missing ones are equal too.
    key = F.struct(*group, "__range").alias("__key")
    wanted = totals.filter(reduce(or_, holds)).select(key, "__before", "n")
    if set(by) <= {"year"}:  # there are few years, so few ranges are wanted
        wanted = F.broadcast(wanted)
    found = ranged.select(*group, "value", "cnt", key).join(wanted, "__key")
    sorted_values = Window.partitionBy("__key").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = found.withColumn("__end", F.col("__before") + F.sum("cnt").over(sorted_values))
    at = lambda rank: F.max(F.when((rank >= F.col("__end") - F.col("cnt")) & (rank < F.col("__end")), F.col("value")))
    ends = placed.groupBy(*group).agg(
        F.max("n").alias("n"), *[at(near(r)).alias(f"__{end}{i}") for i, r in enumerate(ranks) for end, near in (("lo", F.floor), ("hi", F.ceil))]
    )
    share = [r - F.floor(r) for r in ranks]
    between = lambda lo, hi, part: F.when(lo == hi, lo).otherwise((1 - part) * lo + part * hi)
    return ends.select(*group, "n", F.array(*[between(F.col(f"__lo{i}"), F.col(f"__hi{i}"), x) for i, x in enumerate(share)]).alias("q"))


def quartiles(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    exact: bool = True,
    probabilities: Sequence[float] = (0.25, 0.75),
    accuracy: int = APPROX_ACCURACY,
    short: bool = False,
) -> DataFrame:
    """Quantiles of each column per group, one row per (group, measure).

    Returns ``by..., measure, n, q`` where ``q`` is the array of quantiles at
    ``probabilities`` and ``n`` the exact number of non-NULL values. Exact ones have
    no row for a group whose measure is all NULL; approximate ones give ``n = 0``.
    ``short`` says that every group fits a task.
    """
    by = list(by)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    if not exact:
        return _long_form(df, cols, by).groupBy(*by, "measure").agg(
            F.count("value").alias("n"), F.percentile_approx("value", probs, accuracy).alias("q")
        )
    counts = value_counts(df, cols, by)
    if not short:
        return quantiles_of_counts(counts, by, probabilities)
    return counts.groupBy(*by, "measure").agg(F.sum("cnt").alias("n"), F.percentile(F.col("value"), probs, F.col("cnt")).alias("q"))


def iqr_table(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), exact: bool = True, short: bool = False
) -> DataFrame:
    """``by..., measure, n, q1, q3, iqr`` per group and column."""
    return _iqr_columns(quartiles(df, cols, by, exact, short=short), by)


def _iqr_columns(q: DataFrame, by: Sequence[str]) -> DataFrame:
    return q.select(
        *by,
        "measure",
        F.col("n").cast("long").alias("n"),
        F.col("q")[0].cast("double").alias("q1"),
        F.col("q")[1].cast("double").alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))


def _wide_fences(iqrs: DataFrame, cols: Sequence[str], by: Sequence[str], k: float) -> DataFrame:
    """One row per group with ``lo_<col>`` and ``hi_<col>`` fences."""
    aggs = []
    for c in cols:
        mine = F.col("measure") == c
        aggs.append(F.max(F.when(mine, F.col("q1") - k * F.col("iqr"))).alias(f"lo_{c}"))
        aggs.append(F.max(F.when(mine, F.col("q3") + k * F.col("iqr"))).alias(f"hi_{c}"))
    return iqrs.groupBy(*by).agg(*aggs)


def tukey_flags(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    k: float = 1.5,
    exact: bool = True,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``fenced``: true when any column lies strictly outside its inclusive fences.

    ``counts`` are stored value counts of all rows that the fences are for; without them, ``df`` holds these rows.
    """
    iqrs = iqr_table(df, cols, by, exact) if counts is None else _iqr_columns(quantiles_of_counts(counts, by, (0.25, 0.75)), by)
    joined = _attach_group(df, _wide_fences(iqrs, cols, by, k), by)
    any_outside = F.lit(False)
    for c in cols:
        outside = (F.col(c) < F.col(f"lo_{c}")) | (F.col(c) > F.col(f"hi_{c}"))
        any_outside = any_outside | F.coalesce(outside, F.lit(False))
    return joined.withColumn("fenced", any_outside).drop(*[f"{s}_{c}" for c in cols for s in ("lo", "hi")])


def _attach_group(df: DataFrame, fences: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join the per-group fence row to every row of its group.

    Years have four digits, so a table of yearly fences is always small enough to
    broadcast, and the rows stay where they are. Other groups (links) are left to
    adaptive execution. Without groups there is a single row.
    """
    if list(by) == ["year"]:
        return df.join(F.broadcast(fences), "year", "left")
    if by:
        return df.join(fences, list(by), "left")
    return attach_single_row(df, fences)


def attach_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row table (a global aggregate) to every row.

    The row is packed into one struct and read as a scalar subquery, which
    runs once and is evaluated as a value on every row: no join and no
    shuffle, whatever the size of ``df``. An empty table gives NULLs.
    """
    packed = one_row.select(F.struct(*[F.col(c) for c in one_row.columns]).alias("__row")).scalar()
    return df.withColumn("__row", packed).select(
        *[F.col(c) for c in df.columns], *[F.col("__row")[c].alias(c) for c in one_row.columns]
    )


def filter_tukey(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    k: float = 1.5,
    exact: bool = True,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Drop rows with any column strictly outside ``[q1 - k*iqr, q3 + k*iqr]`` of their group; ``counts`` as in ``tukey_flags``."""
    return tukey_flags(df, cols, by, k, exact, counts).filter(~F.col("fenced")).drop("fenced")


def filter_tukey_strict(
    df: DataFrame, col: str, by: Sequence[str] = (), k: float = 1.5, exact: bool = True
) -> DataFrame:
    """Keep rows whose value lies strictly inside the fences; NULLs and boundaries go.

    Groups are short series, such as the weeks of a station or link.
    """
    fences = _wide_fences(iqr_table(df, [col], by, exact, short=True), [col], by, k)
    joined = _attach_group(df, fences, by)
    keep = (F.col(col) > F.col(f"lo_{col}")) & (F.col(col) < F.col(f"hi_{col}"))
    return joined.filter(F.coalesce(keep, F.lit(False))).drop(f"lo_{col}", f"hi_{col}")


def filter_iqr_cap(df: DataFrame, cols: Sequence[str], k: float = 3.0, exact: bool = True) -> DataFrame:
    """Per column in turn: drop values below 0 or above ``k * iqr``; NULLs stay.

    Each column's quartiles use only the rows left after the previous columns.
    """
    out = df
    for c in cols:
        t = iqr_table(out, [c], (), exact).select((F.lit(k) * F.col("iqr")).alias("__cap"))
        joined = attach_single_row(out, t)
        discard = (F.col(c) < 0) | (F.col(c) > F.col("__cap"))
        out = joined.filter(~F.coalesce(discard, F.lit(False))).drop("__cap")
    return out
