"""Reading text columns inside Arrow batches, and writing results back."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"

#: A word for Java's regular expressions: a run of anything but BLANKS.
WORD = r"[^\x20\x09-\x0D]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null reads as empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def words(text: bytes) -> list[bytes]:
    """Words between BLANKS, with A-Z in lower case and other letters as they are."""
    return text.lower().split()


def map_texts(
    docs: DataFrame, id_col: str, text_col: str, schema: str, rows: Callable[[list, list[bytes]], Iterable[tuple]], size: int = 500
) -> DataFrame:
    """Apply ``rows(ids, texts)`` to slices of all documents; it returns tuples that fit ``schema``.

    Only the id and text columns are read, so other columns may have any name. A
    slice holds some hundred documents, which bounds what a task holds in memory.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                if out := list(rows(part.column(0).to_pylist(), text_bytes(part.column(1)))):
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), arrow.types)], schema=arrow)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
