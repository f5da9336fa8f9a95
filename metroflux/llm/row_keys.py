"""A key for each row of a table whose ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflux.session import stage_path
from metroflux.sources.sinks import store


def with_row_key(rows: DataFrame, key: str) -> DataFrame:
    """Add the long column ``key``, different in every row. The rows are stored, so every later pass reads the same keys."""
    return store(rows.withColumn(key, F.monotonically_increasing_id()), stage_path(rows.sparkSession, "keyed-rows"))
