"""Stored stages: Parquet and CSV folders partitioned by key columns.

Writers return nothing; ``read_back`` reads a stored stage with an explicit
schema so partition values keep their declared types (a station named ``42``
stays a string) and the column order matches the table that was written.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a folder."""
    fs, p = _hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return fs.exists(p)


def write_parquet(
    df: DataFrame, path: str, by: Sequence[str] = (), codec: str = "snappy", mode: str = "overwrite"
) -> None:
    """Store a stage as Parquet, one folder level per partition column.

    Codecs: snappy, gzip, lz4, zstd. Partitioned overwrites replace only the
    partitions present in ``df`` when the session uses dynamic overwrite.
    """
    writer = df.write.mode(mode).option("compression", codec)
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; others are left as they are.

    Rows of a partition are brought together first, in parts of bounded size, so that it gets few files.
    """
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, by: str, values: Iterable) -> None:
    """Replace the partitions ``values`` of column ``by``, also those that ``df`` has no rows for.

    Each gets an empty row, because Spark leaves a partition alone that nothing is written to. ``read_partitions`` drops these rows.
    """
    empty = df.sparkSession.createDataFrame([(v,) for v in values], StructType([df.schema[by]]))
    overwrite_partitions(df.unionByName(empty, allowMissingColumns=True), path, [by])


def read_partitions(
    spark: SparkSession, path: str, schema: StructType | str, by: str, values: Iterable | None = None, never_null: str | None = None
) -> DataFrame:
    """Read a partitioned table, or only the folders of ``values`` of column ``by``.

    ``never_null`` names a column that every real row of a table kept by ``replace_partitions`` has.
    """
    rows = read_back(spark, path, schema)
    rows = rows.filter(F.col(never_null).isNotNull()) if never_null else rows
    return rows if values is None else rows.filter(F.col(by).isin(sorted(values)))


def write_in_order(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Store rows in a total order: within each file, and from file to file by name."""
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)


def ensure_table(spark: SparkSession, path: str, schema: str, by: Sequence[str]) -> None:
    """Make a partitioned table that can be read before it has rows; one that is there stays as it is."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*by).parquet(path)


def write_csv(df: DataFrame, path: str, by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Store a stage as CSV with a header line, one folder level per partition column."""
    writer = df.write.mode(mode).option("header", True)
    if by:
        writer = writer.partitionBy(*by)
    writer.csv(path)


def read_back(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """Read a stored stage with the schema it was written with (a struct or DDL), columns in schema order."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    reader = spark.read.schema(schema)
    if fmt == "csv":
        df = reader.option("header", True).csv(path)
    else:
        df = reader.parquet(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def store(df: DataFrame, path: str, by: Sequence[str] = (), fmt: str = "parquet") -> DataFrame:
    """Write ``df`` and return the stored rows read back, in ``df``'s schema."""
    spark = df.sparkSession
    if fmt == "csv":
        write_csv(df, path, by)
    else:
        write_parquet(df, path, by)
    return read_back(spark, path, df.schema, fmt)


def regroup_by_key(df: DataFrame, path: str, key: str, order: Sequence[str]) -> None:
    """Store one folder per key value with rows in ``order`` inside it.

    Series are small after resampling, so hashing by the key gives each key's
    rows to one writer task, which sorts them once; the writer keeps that
    order because it already satisfies the partition-column ordering.
    """
    (
        df.repartition(key)
        .sortWithinPartitions(key, *order)
        .write.mode("overwrite")
        .partitionBy(key)
        .parquet(path)
    )
