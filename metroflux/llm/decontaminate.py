"""Benchmark passages inside training documents, found by winnowed fingerprints."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.llm.row_keys import with_row_key
from metroflux.llm.text import map_texts

#: Letters a-z, digits and everything outside ASCII belong to words; A-Z count as a-z; the rest separates.
_WORDS = bytes(c if c >= 0x80 or chr(c) in "0123456789abcdefghijklmnopqrstuvwxyz" else c + 32 if 65 <= c <= 90 else 32 for c in range(256))

#: Benchmark text that is held in memory at a time, in bytes. A larger benchmark takes more passes over the documents.
BLOCK_BYTES = 32 << 20


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


def gram_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` word ids."""
    last = max(0, len(ids) - length + 1)
    h = np.zeros(last, np.uint64)
    for i in range(length):
        h = (h ^ ids[i : i + last]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash of every ``window`` consecutive ones (the first, if equal)."""
    if len(hashes) < window:
        return np.empty(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(hashes, window).argmin(axis=1)
    return np.unique(least + np.arange(len(least)))


class BenchmarkIndex:
    """Fingerprints of some benchmark items, for looking up whole documents.

    Items of ``span`` words or more are found by winnowing: any ``span`` equal words
    hold one selected ``gram``-word hash on both sides. Shorter items are one
    fingerprint each, looked up at every position.
    """

    def __init__(self, items: list[tuple[str, bytes]], span: int, gram: int):
        self.span, self.gram = span, gram
        self.vocabulary: dict[bytes, int] = {}
        self.names: list[str] = []
        self.words: list[np.ndarray] = []
        found: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for name, text in items:
            tokens = plain_words(text)
            if not tokens:
                continue
            ids = np.array([self.vocabulary.setdefault(t, len(self.vocabulary) + 1) for t in tokens], np.uint64)
            item, short = len(self.words), len(ids) < span
            self.names.append(name)
            self.words.append(ids)
            hashes = gram_hashes(ids, len(ids) if short else gram)
            for at in [0] if short else winnow(hashes, span - gram + 1).tolist():
                found[len(ids) if short else 0][int(hashes[at])].append((item, at))
        self.short = {k: v for k, v in found.items() if k}
        self.long = dict(found.get(0, {}))
        self.keys = {k: np.array(sorted(v), np.uint64) for k, v in [*self.short.items(), (0, self.long)]}
        self.short = {k: dict(v) for k, v in self.short.items()}

    def hits(self, tokens: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Positions of the document's words inside any shared passage, and the items those come from."""
        get = self.vocabulary.get
        doc = np.fromiter((get(t, 0) for t in tokens), np.uint64, len(tokens))
        hit, names = np.zeros(len(doc), bool), set()
        looked = {(d, item) for d, item in self._candidates(doc)}
        for shift, item in looked:
            ids = self.words[item]
            start, stop = max(0, shift), min(len(doc), shift + len(ids))
            same = np.concatenate([[False], doc[start:stop] == ids[start - shift : stop - shift], [False]])
            edges = np.flatnonzero(same[1:] != same[:-1])
            for a, b in zip(edges[::2], edges[1::2]):
                if b - a >= min(self.span, len(ids)):
                    hit[start + a : start + b] = True
                    names.add(self.names[item])
        return np.flatnonzero(hit), names

    def _candidates(self, doc: np.ndarray):
        """Shifts at which an item may lie on the document."""
        for length, table in [(0, self.long), *self.short.items()]:
            hashes = gram_hashes(doc, length or self.gram)
            at = np.arange(len(hashes)) if length else winnow(hashes, self.span - self.gram + 1)
            for p in at[np.isin(hashes[at], self.keys[length])].tolist() if table else ():
                yield from ((p - q, item) for item, q in table[int(hashes[p])])


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    span: int = 10,
    gram: int = 5,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return ``id, n_words, hits, items`` for every row of ``docs``.

    ``hits`` are the positions of its words that lie inside ``span`` or more
    consecutive words of a benchmark item (inside the whole item, if that is shorter);
    ``items`` are the ids of those items, as sorted text. Only the benchmark is
    broadcast, in blocks of about ``block_bytes``; the documents stay where they are.

    Null texts have no words. Items without words never match; items without an id
    are reported as an empty id. Rows without an id or with equal ids each have their
    own result. An empty benchmark hits nothing.
    """
    sc = docs.sparkSession.sparkContext
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1

    def one_pass(docs: DataFrame, id_col: str, text_col: str, block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        index = sc.broadcast(BenchmarkIndex(sorted((r.item, (r.text or "").encode()) for r in rows), span, gram))

        def look(ids, texts):
            for doc, text in zip(ids, texts):
                tokens = plain_words(text)
                hits, names = index.value.hits(tokens)
                yield doc, len(tokens), hits.tolist(), sorted(names)

        return map_texts(docs, id_col, text_col, "id long, n_words long, hits array<int>, items array<string>", look)

    if blocks == 1:
        return one_pass(docs, id_col, text_col, 0)
    rows = with_row_key(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "row")
    found = one_pass(rows, "row", "text", 0)
    for block in range(1, blocks):
        found = found.union(one_pass(rows, "row", "text", block))
    merged = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    found = found.groupBy(F.col("id").alias("row")).agg(F.max("n_words").alias("n_words"), merged("hits"), merged("items"))
    return rows.select("row", F.col("id").cast("long").alias("id")).join(found, "row").drop("row")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document are benchmark text, and from which items."""
    found = benchmark_hits(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
