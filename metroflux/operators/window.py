"""Ordered differences of cumulative counters.

``counter_delta`` subtracts each reading from the previous reading of the same
device. A plain ``lag`` over ``Window.partitionBy(device)`` puts every reading
of a device into one task, which fails when one device holds a large share of
all rows. Instead the rows are cut into (device, segment) groups (a day by
default): ``lag`` runs inside each segment, and the first reading of a segment
takes the last reading of the device's previous non-empty segment from a small
per-segment table. The result is identical to the device-wide lag, while the
largest window group is one device-day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroflux.functions.buckets import time_bucket


def segmented_lag(
    df: DataFrame,
    values: Sequence[str],
    partition_by: Sequence[str],
    order_by: Sequence[str],
    segment: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + value`` holding each value of the previous row in order.

    ``order_by`` must be a total order within a partition. ``segment`` must be
    monotone in that order (for example the day of the first order column).
    Rows with no previous row get NULLs and ``has_prev`` false.
    """
    seg = "__segment"
    keyed = df.withColumn(seg, segment)
    order_key = F.struct(*[F.col(c) for c in order_by])
    payload = F.struct(*[F.col(v).alias(v) for v in values], F.lit(True).alias("__present"))

    in_segment = Window.partitionBy(*partition_by, seg).orderBy(*order_by)
    with_lag = keyed.withColumn("__lag", F.lag(payload).over(in_segment))

    last_per_segment = keyed.groupBy(*partition_by, seg).agg(F.max_by(payload, order_key).alias("__last"))
    across = Window.partitionBy(*partition_by).orderBy(seg)
    previous_segment = last_per_segment.select(
        *partition_by, seg, F.lag("__last").over(across).alias("__seg_prev")
    )

    joined = with_lag.join(previous_segment, [*partition_by, seg], "left")
    prev = F.coalesce(F.col("__lag"), F.col("__seg_prev"))
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[prev.getField(v).alias(prefix + v) for v in values],
        prev.getField("__present").isNotNull().alias("has_prev"),
    )


def counter_delta(
    df: DataFrame,
    cols: dict[str, str],
    partition_by: Sequence[str],
    order_by: Sequence[str],
    segment_freq: str = "day",
    previous: dict[str, str] | None = None,
) -> DataFrame:
    """Reading minus the previous reading of the same partition, in order.

    ``cols`` maps a counter column to its delta column. Rows without a previous
    reading or with a NULL delta are dropped; the counters themselves stay.
    Negative deltas (resets, counting down) and jumps are kept. ``previous`` maps
    columns to the names under which the previous reading's value is kept.
    """
    previous = previous or {}
    counters = list({**cols, **previous})
    lagged = segmented_lag(df, counters, partition_by, order_by, time_bucket(order_by[0], segment_freq))
    out = lagged.filter(F.col("has_prev"))
    for counter, delta in cols.items():
        out = out.withColumn(delta, F.col(counter) - F.col("prev_" + counter))
    for column, name in previous.items():
        out = out.withColumn(name, F.col("prev_" + column))
    out = out.drop("has_prev", *["prev_" + c for c in counters])
    return out.dropna(subset=list(cols.values()))
