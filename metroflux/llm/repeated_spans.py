"""Removing every long byte string that occurs more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroflux.llm.bloom import bloom_filter, probe
from metroflux.llm.groups import in_blocks, whole_groups
from metroflux.llm.text import map_texts
from metroflux.session import checkpoint_root

#: Bytes in an anchor: a power of two, and less than the length of a repeated string.
ANCHOR = 64

#: Segments of one anchor that are merged at once; more are dealt into parts, and every two parts are merged.
SEGMENTS = 4_000


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deal all strings of ``length`` bytes by their anchors: (key, first start, last start) of each run.

    A string's anchor is the 64 bytes in it with the smallest hash, so it depends on the
    string alone: equal strings have equal anchors wherever they are.
    """
    n = len(text) - length + 1
    if n < 1:
        return (np.empty(0, np.int64),) * 3
    h = np.ndarray((len(text) - 7,), np.uint64, text, 0, (1,)) * np.uint64(0x9E3779B97F4A7C15)
    size = 8
    while size < ANCHOR:
        h = (h[:-size] ^ (h[:-size] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + h[size:]
        size *= 2
    h ^= h >> np.uint64(32)
    h *= np.uint64(0x94D049BB133111EB)
    least = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64)  # of equal hashes the first counts
    window, size = length - ANCHOR + 1, 1
    while 2 * size <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < window:
        least = np.minimum(least[: n], least[window - size :])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    return h[at[first]].view(np.int64), first, np.append(first[1:], n) - 1


def merged_repeats(segments: list[bytes], groups: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(segment, offset) of every string of ``length`` bytes that also starts elsewhere in its group.

    The segments' Burrows-Wheeler orders are merged by refining their interleave. At
    first suffixes are told apart by group only. Each round steps two bytes back: suffixes
    are dealt stably by the two bytes in front of them, which orders them by two more
    bytes without comparing any. Suffixes that share a block have a common prefix of all
    bytes seen so far. One that is alone in its block has no repeat, nor have those that
    continue in it, and drops out.
    """
    sizes = np.array([len(s) + 2 for s in segments])
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"".join(s + b"\0\0" for s in segments) + b"\0", np.uint8).astype(np.uint16)
    pairs = text[:-1] << 8 | text[1:]
    order = np.arange(len(pairs), dtype=np.int32)
    block = np.repeat(groups, sizes).astype(np.int32)
    for _ in range(length // 2):
        inside = order >= 2
        order, block = order[inside] - 2, block[inside]
        symbol = pairs[order]
        dealt = np.argsort(symbol, kind="stable")
        order, block, symbol = order[dealt], block[dealt], symbol[dealt]
        new = np.concatenate([[True], (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1]), [True]])
        shared = ~(new[:-1] & new[1:])
        block = np.cumsum(new[:-1], dtype=np.int32)[shared]
        order = order[shared]
        if not len(order):
            break
    order = np.sort(order)
    segment = np.searchsorted(ends, order, side="right")
    offset = order - (ends - sizes)[segment]
    whole = offset + length <= sizes[segment] - 2
    return segment[whole], offset[whole]


def repeated_starts(docs: DataFrame, length: int, row_col: str, text_col: str) -> DataFrame:
    """Return ``row, first, last``: ranges of starts of strings that also start elsewhere."""

    def deal(rows, texts):
        for row, text in zip(rows, texts):
            keys, first, last = anchors(text, length)
            if len(keys):
                yield row, keys, first, last

    found = map_texts(docs, row_col, text_col, "row long, key array<long>, first array<int>, last array<int>", deal)
    found = found.select("row", F.explode(F.arrays_zip("key", "first", "last")).alias("x")).select("row", "x.key", "x.first", "x.last")
    order = Window.partitionBy("key").orderBy("row")
    alone = F.lag("row").over(order).isNull() & F.lead("row").over(order).isNull()
    again = found.withColumn("alone", alone).where("not alone").groupBy("row").agg(F.collect_set(F.struct("first", "last", "key")).alias("runs"))
    again = again.checkpoint()

    texts = probe(docs.select(F.col(row_col).alias("row"), F.col(text_col).cast("binary").alias("text")), "row", bloom_filter(again, "row"))
    cut = texts.where("_possible").join(again, "row").select("row", "text", F.explode("runs").alias("x")).select(
        "row", "x.key", "x.first", "x.last", F.expr(f"substring(text, x.first + 1, x.last - x.first + {length})").alias("segment")
    )
    node = F.xxhash64("key", "segment").alias("node")
    places = cut.select("row", "first", "last", node)
    segments = cut.groupBy("key", "segment").agg(F.count("*").alias("copies")).select("key", node, "segment", "copies").checkpoint()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            keys, nodes, parts = table["block"].to_numpy(), table["node"].to_numpy(), table["segment"].to_pylist()
            cuts = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))
            start = 0
            while start < len(keys):  # some groups at a time, so that the work stays in the processor's cache
                stop = int(cuts[max(np.searchsorted(cuts, start + 500, side="right") - 1, np.searchsorted(cuts, start, side="right"))])
                group = np.searchsorted(cuts, np.arange(start, stop), side="right")
                segment, offset = merged_repeats(parts[start:stop], group, length)
                if len(segment):
                    new = np.append(True, (segment[1:] != segment[:-1]) | (offset[1:] != offset[:-1] + 1))
                    end = np.append(new[1:], True)
                    columns = [nodes[start + segment[new]], offset[new], offset[end]]
                    yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["node", "a", "b"])
                start = stop

    # Segments with copies repeat as a whole. The others are merged with all segments of their anchor.
    blocks = in_blocks(segments.select("key", "node", "segment"), "key", "node", SEGMENTS)
    merged = blocks.select("block", "node", "segment").repartition("block").sortWithinPartitions("block").mapInArrow(merge, "node long, a long, b long")
    whole = segments.where("copies > 1").select("node", F.lit(0).cast("long").alias("a"), (F.length("segment") - length).cast("long").alias("b"))
    return places.join(merged.union(whole), "node").select("row", (F.col("first") + F.col("a")).alias("first"), (F.col("first") + F.col("b")).alias("last"))


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id, n_bytes, spans, kept`` for every document.

    Each byte inside a string of ``length`` UTF-8 bytes (even, over 64) that also starts
    at another place, in the same or another document, is removed; all copies go.
    ``spans`` are the removed runs (start, end exclusive), ``kept`` the other bytes.

    Null texts are empty. Repeated rows are copies of one another. Documents without an
    id are treated like all others. An empty table gives an empty result.
    """
    if length % 2 or length <= ANCHOR:
        raise ValueError("length must be even and over 64")
    checkpoint_root(docs.sparkSession)
    keyed = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Repeated rows share a row number, which is why starts are counted before they are joined.
    keyed = keyed.withColumn("row", F.xxhash64("id", "text"))
    starts = repeated_starts(keyed, length, "row", "text").groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("starts")).checkpoint()
    probed = probe(keyed, "row", bloom_filter(starts, "row"))
    changed = probed.where("_possible").join(starts, "row", "left").select("id", F.col("text").cast("binary").alias("text"), "starts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                marks = np.zeros(len(text) + 1, np.int64)
                for r in ranges or ():
                    marks[r["first"]] += 1
                    marks[r["last"] + length] -= 1
                gone = np.cumsum(marks[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            size = pc.binary_length(batch.column(1)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, pa.array(spans, kind), pa.array(kept, pa.binary())], names=["id", "n_bytes", "spans", "kept"])

    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    spans = "array<struct<start:int,end:int>>"
    same = probed.where("not _possible").select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.from_json(F.lit("[]"), spans).alias("spans"), F.col("text").cast("binary").alias("kept"))
    return changed.mapInArrow(cut, f"id long, n_bytes long, spans {spans}, kept binary").union(same)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses when all strings of 200 bytes that occur twice are removed."""
    kept = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
