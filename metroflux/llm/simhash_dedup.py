"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.llm.components import connected_components
from metroflux.llm.groups import each_block, forest, in_blocks, shared_keys
from metroflux.llm.text import map_texts, words
from metroflux.session import checkpoint_root

#: Two fingerprints within 3 bits differ in 3 of their 8 bytes at most, so 5 bytes are equal at equal positions.
#: Of any 5 positions, 3 lie in the same half: one of these eight triples is equal in both.
TRIPLES = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64 bits, each set where it is set in over half of the shingles' hashes; 0 without words."""
    tokens = words(text)
    if not tokens:
        return 0
    last = max(1, len(tokens) - shingle_words + 1)
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[: last - 1] + 1]).tolist()
    stops = ends[min(shingle_words, len(tokens)) - 1 :].tolist()
    hashes = map(xxhash.xxh64_intdigest, [joined[i:j] for i, j in zip(starts, stops)], repeat(42))
    counts = np.zeros(64, np.int64)
    found = np.fromiter(hashes, np.uint64, last)
    for at in range(0, last, 255):  # sums of up to 255 rows fit a byte
        bits = np.unpackbits(found[at : at + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(2 * counts > last, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fingerprint`` of every document; the 64 bits are stored in a signed long."""

    def rows(ids, texts):
        signed = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
        return zip(ids, signed.tolist())

    return map_texts(docs, id_col, text_col, "id long, fingerprint long", rows)


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``id, fingerprint, component`` for every document.

    Documents are linked when their fingerprints differ in ``max_bits`` (3 at most)
    bits or fewer; component is the smallest id that can be reached over links.
    Equal fingerprints are one node, so thousands of copies cost one comparison.
    An inverted index by byte positions finds the candidates: pairs are kept when
    enough bytes are equal at equal positions, and then their bits are counted.

    Null and empty texts, and texts of white space, have fingerprint 0 and are linked
    with one another. A row without an id gets no component. Repeated rows and ids
    give repeated results. An empty table gives an empty result.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the byte index finds all pairs only up to 3 differing bits")
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    nodes = prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("node"))
    byte = [F.shiftrightunsigned("fingerprint", 8 * i).bitwiseAND(F.lit(255)) for i in range(8)]
    keys = F.array(*[F.xxhash64(F.lit(n), *[byte[i] for i in t]) for n, t in enumerate(TRIPLES)])
    postings = nodes.select("fingerprint", "node", F.explode(keys).alias("key"))

    def compare(block):
        fps = block["fingerprint"].view(np.uint64)

        def linked(i, rest):
            differs = fps[rest] ^ fps[i]
            shared = (differs.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            hit = shared >= 8 - max_bits
            hit[hit] = np.bitwise_count(differs[hit]) <= max_bits
            return hit

        return [(int(block["node"][i]), int(block["node"][j])) for i, j in forest(len(fps), linked)]

    edges = each_block(in_blocks(shared_keys(postings, "key", "node"), "key", "node"), "a long, b long", compare)
    linked = connected_components(edges, "a", "b")
    of_print = nodes.join(linked, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    grouped = prints.join(of_print, "fingerprint", "left")
    return grouped.select("id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("component")).alias("component"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    groups = simhash_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
