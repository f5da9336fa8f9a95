"""Calendar resampling of long time series.

Series are long tables ``(key..., ts, measure...)``. Grouping by a key and a
bucket emits only observed buckets (sparse). The dense forms add every bucket
from each key's first to last label: each bucket makes the empty ones up to the
next. What a key adds is bounded by the time span, never by the row count.

Rows with a NULL key or timestamp are dropped first: they belong to no bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroflux.functions.buckets import label_spine, time_bucket, weekday
from metroflux.operators.fences import quartiles


def _prepare(df: DataFrame, ts: str, freq: str, keys: Sequence[str], weekday_filter: int | None) -> DataFrame:
    out = df.filter(F.col(ts).isNotNull())
    for k in keys:
        out = out.filter(F.col(k).isNotNull())
    if weekday_filter is not None:
        out = out.filter(weekday(ts) == int(weekday_filter))
    return out.withColumn("bucket", time_bucket(ts, freq))


def resample_apply(
    df: DataFrame,
    ts: str,
    freq: str,
    keys: Sequence[str],
    aggs: dict[str, Callable[[Column], Column]],
    weekday_filter: int | None = None,
) -> DataFrame:
    """Any aggregate per (key, bucket): ``aggs`` maps an output column to ``fn(col)``.

    The output column name is also the input column the function reads.
    """
    prepared = _prepare(df, ts, freq, keys, weekday_filter)
    return prepared.groupBy(*keys, "bucket").agg(*[fn(F.col(c)).alias(c) for c, fn in aggs.items()])


def resample_sum(
    df: DataFrame, ts: str, freq: str, keys: Sequence[str], cols: Sequence[str], weekday_filter: int | None = None
) -> DataFrame:
    """Sparse sums per (key, bucket); a sum of only NULLs is 0."""
    return resample_apply(
        df, ts, freq, keys, {c: (lambda col: F.coalesce(F.sum(col), F.lit(0))) for c in cols}, weekday_filter
    )


def resample_mean(
    df: DataFrame, ts: str, freq: str, keys: Sequence[str], cols: Sequence[str], weekday_filter: int | None = None
) -> DataFrame:
    """Sparse means of non-NULL values per (key, bucket)."""
    return resample_apply(df, ts, freq, keys, {c: F.avg for c in cols}, weekday_filter)


def densify(
    sparse: DataFrame,
    keys: Sequence[str],
    freq: str,
    fill: dict[str, object] | None = None,
    bucket: str = "bucket",
) -> DataFrame:
    """Every bucket from each key's first to last label; missing measures filled from ``fill``.

    Measures without a fill value stay NULL in empty buckets. Each bucket also makes the
    empty ones up to its key's next bucket, so the series is computed once.
    """
    keys, fill = list(keys), fill or {}
    measures = [c for c in sparse.columns if c not in keys and c != bucket]
    following = F.lead(bucket).over(Window.partitionBy(*keys).orderBy(bucket))
    labels = label_spine(F.col(bucket), F.coalesce("__next", F.col(bucket)), freq)
    until_next = F.filter(labels, lambda x: F.col("__next").isNull() | (x < F.col("__next")))
    dense = sparse.withColumn("__next", following).select(*keys, F.col(bucket).alias("__own"), *measures, F.explode(until_next).alias(bucket))
    own = lambda c: F.when(F.col(bucket) == F.col("__own"), F.col(c))
    return dense.select(*keys, bucket, *[(F.coalesce(own(c), F.lit(fill[c])) if c in fill else own(c)).alias(c) for c in measures])


def resample_median(
    df: DataFrame, ts: str, freq: str, keys: Sequence[str], cols: Sequence[str], dense: bool = True
) -> DataFrame:
    """Median of non-NULL values (mean of the two middle values for an even count).

    The median is taken over a histogram of (group, value) counts, partially
    aggregated on every executor, so a group holding most of the rows costs
    one entry per distinct value rather than one per row. Buckets whose rows
    are all NULL keep a NULL median.
    """
    keys = list(keys)
    prepared = _prepare(df, ts, freq, keys, None)
    present = prepared.select(*keys, "bucket").distinct()
    med = quartiles(prepared, cols, [*keys, "bucket"], probabilities=(0.5,), short=True)
    wide = med.groupBy(*keys, "bucket").agg(
        *[F.max(F.when(F.col("measure") == c, F.col("q")[0])).alias(c) for c in cols]
    )
    sparse = present.join(wide, [*keys, "bucket"], "left")
    return densify(sparse, keys, freq) if dense else sparse


def resample_count(
    df: DataFrame, ts: str, freq: str, keys: Sequence[str], out: str = "n", dense: bool = True
) -> DataFrame:
    """Row count per (key, bucket); empty buckets 0 when dense."""
    prepared = _prepare(df, ts, freq, keys, None)
    sparse = prepared.groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias(out))
    return densify(sparse, keys, freq, {out: 0}) if dense else sparse
