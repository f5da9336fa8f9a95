"""Readers of raw feed files as they are published (CSV text), before landing.

* ``scan_csv_positional``: columns picked by position, every field read as
  text, leading blanks skipped; header lines, also those repeated inside merged
  files, are dropped by content, not by line number (Spark rows have none).
* ``scan_csv_named``: columns picked by their trimmed, case-insensitive header
  name, in UTF-8 or another encoding.
* ``scan_periods``: only the files of the wanted periods (years, months or
  weekly dates in their names), with the period as a column.
* ``apply_converters`` / ``apply_partitions``: hooks for per-column
  converters and for foreign per-partition code (Arrow batches).

All readers take explicit schemas; nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _text_schema(width: int) -> StructType:
    return StructType([StructField(f"_c{i}", StringType()) for i in range(width)])


def scan_csv_positional(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: dict[int, str],
    width: int,
    header: dict[int, str] | None = None,
) -> DataFrame:
    """Text columns picked by position (0-based) from headerless CSV files of ``width`` fields.

    ``header`` holds some positions with the text that the files' header line has
    there, in any case (``{0: "C/A"}``). Lines with all of these are dropped wherever
    they stand, as merged files repeat their header.
    """
    raw = (
        spark.read.schema(_text_schema(width))
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", True)
        .option("mode", "PERMISSIVE")
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )
    if header:
        same = [F.coalesce(F.upper(F.trim(f"_c{pos}")) == text.upper(), F.lit(False)) for pos, text in header.items()]
        raw = raw.filter(~reduce(and_, same))
    return raw.select(*[F.col(f"_c{pos}").alias(name) for pos, name in sorted(columns.items())])


def scan_csv_named(
    spark: SparkSession, paths: str | Sequence[str], names: Sequence[str], encoding: str = "UTF-8"
) -> DataFrame:
    """Text columns picked by header name, matched after trimming and lower-casing.

    All files must have the same header: reading one with other columns, or another order, fails.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", True)
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )
    by_key = {c.strip().lower(): c for c in raw.columns}
    missing = [n for n in names if n.strip().lower() not in by_key]
    if missing:
        raise ValueError(f"columns {missing} are not in the file header {raw.columns}")
    return raw.select(*[F.col(f"`{by_key[n.strip().lower()]}`").alias(n) for n in names])


def period_paths(root: str, pattern: str, periods: Iterable[str]) -> list[str]:
    """File paths of the wanted periods: ``pattern`` holds ``{period}``, e.g. ``turnstile_{period}.txt``."""
    return [f"{root.rstrip('/')}/{pattern.format(period=p)}" for p in periods]


def scan_periods(
    spark: SparkSession,
    root: str,
    pattern: str,
    periods: Iterable[str],
    reader: Callable[[SparkSession, list[str]], DataFrame],
    period_regex: str,
) -> DataFrame:
    """Read only the files of ``periods`` (missing ones are skipped) and add their ``period``.

    ``reader`` reads a list of paths (and must not shuffle); ``period_regex``
    extracts the period from the file path (first group).
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    present = []
    for path in period_paths(root, pattern, periods):
        p = jvm.org.apache.hadoop.fs.Path(path)
        if p.getFileSystem(conf).exists(p):
            present.append(path)
    if not present:
        raise FileNotFoundError(f"no file of the wanted periods under {root}")
    df = reader(spark, present)
    return df.withColumn("period", F.regexp_extract(F.input_file_name(), period_regex, 1))


def apply_converters(df: DataFrame, converters: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Replace each named column by its converter's result (a Column expression)."""
    return df.withColumns({c: fn(F.col(c)) for c, fn in converters.items()})


def apply_partitions(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str
) -> DataFrame:
    """Run foreign pandas code on each partition in Arrow batches, with a declared output schema.

    Use only where no Column expression exists; the rows stay where they are.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)
