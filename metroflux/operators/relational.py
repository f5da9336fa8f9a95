"""Small relational building blocks: date ranges, reshaping, joins.

Each is a thin, named composition of DataFrame calls so pipelines read as the
analysis they perform. None collects data to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def filter_date_range(df: DataFrame, col: str, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Both ends inclusive; the whole end day counts for timestamps.

    Written as a half-open range on literals so Parquet filters can push down.
    """
    lo = _as_date(start)
    hi = _as_date(end) + dt.timedelta(days=1)
    c = F.col(col)
    if dict(df.dtypes)[col] == "date":
        return df.filter((c >= F.lit(lo)) & (c < F.lit(hi)))
    return df.filter((c >= F.lit(dt.datetime.combine(lo, dt.time()))) & (c < F.lit(dt.datetime.combine(hi, dt.time()))))


def weight_by_distance(value: Column, weight: Column) -> Column:
    """``value / (1.5 * weight)``, the weight being a ring radius in miles; NULL weight gives NULL."""
    return F.try_divide(value, F.lit(1.5) * weight)


def melt_measures(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str, value: str) -> DataFrame:
    """Wide measure columns to ``(name, value)`` rows, one per input row and column."""
    return df.unpivot(list(ids), list(cols), name, value)


def value_range(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Minimum and maximum of each column per group."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.groupBy(*by).agg(*aggs)


def align_series(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Full outer join on the exact key (station and bucket label)."""
    return left.join(right, list(on), "full")


def attach_proximity(series: DataFrame, bridge: DataFrame, key: str) -> DataFrame:
    """Give each feature series row every station whose bridge names the feature."""
    return series.join(bridge, key, "inner")
