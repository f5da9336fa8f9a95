"""Removing lines that repeat, exactly or nearly, anywhere in a corpus."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.llm.bloom import bloom_filter, probe
from metroflux.llm.components import connected_components
from metroflux.llm.groups import each_block, forest, in_blocks, shared_keys
from metroflux.llm.text import map_texts, words
from metroflux.session import checkpoint_root, stage_path
from metroflux.sources.sinks import store

#: Bytes in a shingle: each is one 64-bit number.
SHINGLE = 8

#: Of lines with a Jaccard similarity of 0.8, one pair in 200 shares none of ten bands of four hashes.
BANDS, ROWS = 10, 4

_FACTORS = np.random.default_rng(7).integers(1, 2**31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)


def normal_lines(text: bytes) -> list[tuple[int, bytes]]:
    """Number and text of each line that isn't blank: A-Z in lower case, one blank between words."""
    found = ((n, words(line)) for n, line in enumerate(text.split(b"\n")))
    return [(n, b" ".join(w)) for n, w in found if w]


def shingles(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All 8-byte windows of the joined lines, and where each line's own windows start and end."""
    padded = [x.ljust(SHINGLE, b"\0") for x in lines]
    joined = b"".join(padded) + bytes(SHINGLE)
    windows = np.ndarray((len(joined) - SHINGLE + 1,), np.uint64, joined, 0, (1,)).copy()
    ends = np.cumsum([len(x) for x in padded])
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    return windows, starts, ends - SHINGLE + 1


def band_keys(lines: list[bytes]) -> np.ndarray:
    """The keys of every line's bands: equal where four minimum hashes are."""
    windows, starts, stops = shingles(lines)
    windows ^= windows >> np.uint64(31)
    windows *= np.uint64(0xBF58476D1CE4E5B9)
    hashes = (windows >> np.uint64(32)).astype(np.uint32)
    permuted = np.empty_like(hashes)
    bounds = np.stack([starts, stops], axis=1).ravel()
    keys = np.empty((len(lines), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(lines), band, np.uint64)
        for factor in _FACTORS[band * ROWS : (band + 1) * ROWS]:
            np.multiply(hashes, factor, out=permuted)
            key = (key ^ np.minimum.reduceat(permuted, bounds)[::2]) * np.uint64(0x94D049BB133111EB)
            key ^= key >> np.uint64(32)
        keys[:, band] = key
    return keys.view(np.int64)


def different(values: np.ndarray) -> np.ndarray:
    """The values in order, each once. For some hundred values this takes a fraction of np.unique's time."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def line_id(line: bytes) -> int:
    return xxhash.xxh64_intdigest(line) - (1 << 63)


def repeated_lines(docs: DataFrame, similarity: float = 0.8, text_col: str = "text", row_col: str = "row") -> DataFrame:
    """Return ``row, n``: the number of every line that repeats one which is kept.

    Lines are nodes, once for all their copies. Those that share a MinHash band are
    compared by the exact Jaccard similarity of their character shingles; similar ones
    are linked, and of each component of links one line stays. It is the first in the
    document with the smallest ``row``, so a copied document loses all lines but a
    document of the group keeps them.
    """

    def rows(ids, texts):
        held, size = [], 0
        for i, text in zip(ids, texts):
            if found := normal_lines(text):
                held.append((i, *zip(*found)))
                size += len(text)
            if size > 100_000:  # small enough for the processor's cache
                yield from banded(held)
                held, size = [], 0
        yield from banded(held)

    def banded(held):
        if held:
            keys = band_keys([x for _, _, found in held for x in found])
            ends = np.cumsum([len(found) for _, _, found in held])
            for (i, ns, found), of_text in zip(held, np.split(keys, ends[:-1])):
                yield i, ns, list(map(line_id, found)), of_text.ravel()

    # Stored by columns, as most readers need the lines without their bands.
    seen = map_texts(docs, row_col, text_col, "row long, ns array<int>, nodes array<long>, keys array<long>", rows)
    seen = store(seen, stage_path(docs.sparkSession, "lines"))
    lines = seen.select("row", F.explode(F.arrays_zip("ns", "nodes")).alias("x")).select("row", F.col("x.ns").alias("n"), F.col("x.nodes").alias("node"))
    postings = seen.select("nodes", F.posexplode("keys").alias("at", "key"))
    postings = postings.select("key", F.get("nodes", F.floor(F.col("at") / BANDS).cast("int")).alias("node"))
    members = in_blocks(shared_keys(postings, "key", "node").checkpoint(), "key", "node").select("block", "node").checkpoint()

    # The texts of these lines, each read from one of its documents.
    places = lines.join(members.select("node").distinct(), "node").groupBy("node").agg(F.min(F.struct("row", "n")).alias("at"))
    places = places.groupBy("at.row").agg(F.collect_set("at.n").alias("ns"))
    source = probe(docs.select(F.col(row_col).alias("row"), F.col(text_col).alias("text")), "row", bloom_filter(places, "row"))
    source = source.where("_possible").drop("_possible").dropDuplicates(["row"]).join(places, "row")
    wanted = F.filter(F.split("text", "\n"), lambda x, n: F.array_contains("ns", n))
    texts = source.select(F.lit(0).alias("one"), F.array_join(wanted, "\n").alias("text"))
    texts = map_texts(
        texts, "one", "text", "node long, line string",
        lambda _, parts: ((line_id(x), x.decode()) for t in parts for _, x in normal_lines(t)),
    )

    def compare(block):
        windows, starts, stops = shingles([x.encode() for x in block["line"]])
        sets = [different(windows[a:b]) for a, b in zip(starts, stops)]
        sizes = np.array([len(s) for s in sets])

        def linked(i, rest):
            hit = np.minimum(sizes[rest], sizes[i]) >= similarity * np.maximum(sizes[rest], sizes[i])
            for k in np.flatnonzero(hit):
                j = rest[k]
                at = np.minimum(np.searchsorted(sets[i], sets[j]), sizes[i] - 1)
                both = np.count_nonzero(sets[i][at] == sets[j])
                hit[k] = both >= similarity * (sizes[i] + sizes[j] - both)
            return hit

        return [(int(block["node"][i]), int(block["node"][j])) for i, j in forest(len(sets), linked)]

    edges = each_block(members.join(texts, "node"), "a long, b long", compare)
    similar = connected_components(edges, "a", "b")
    # The smallest node of a component belongs to it as well, also if its line has no copy.
    similar = similar.union(similar.select(F.col("component").alias("node"), "component").distinct())
    first = lines.groupBy("node").agg(F.min(F.struct("row", "n")).alias("first"), F.count("*").alias("copies"))
    first = first.join(similar, "node", "left").where("copies > 1 or component is not null")
    first = first.withColumn("component", F.coalesce("component", "node"))
    kept = first.groupBy("component").agg(F.min("first").alias("kept"))
    kept = first.join(kept, "component").select("node", "kept")
    return lines.join(kept, "node").where(F.struct("row", "n") != F.col("kept")).select("row", "n").distinct()


def dedup_lines(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, str]:
    """Return the documents without repeated lines, and the name of an added column with the number of lines removed.

    Lines of any length are compared, in scripts without blanks too; a line with few
    shingles repeats only equal ones, as any other differs in too large a share. Blank
    lines stay, and so do all other columns. Lines within one document count like those
    of different ones. Null texts stay null, and a document may end up empty. Repeated
    rows are one document: they get equal results. An empty table stays empty.
    """
    checkpoint_root(docs.sparkSession)
    removed = next(name for n in range(len(docs.columns) + 1) if (name := "_removed" + "_" * n) not in docs.columns)
    # Further columns travel in one, so that their names are free for use.
    others = [c for c in docs.columns if c not in (id_col, text_col)]
    keyed = docs.select(
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.struct(F.lit(0), *others).alias("others"),
    )
    drops = repeated_lines(keyed, similarity).groupBy("row").agg(F.collect_list("n").alias("ns")).checkpoint()
    probed = probe(keyed, "row", bloom_filter(drops, "row"))
    changed = probed.where("_possible").join(drops, "row", "left")
    rest = F.filter(F.split("text", "\n"), lambda x, n: ~F.array_contains("ns", n))
    text = F.when(F.col("ns").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    changed = changed.select("id", text.alias("text"), "others", F.greatest(F.size("ns"), F.lit(0)).cast("long").alias("removed"))
    found = changed.union(probed.where("not _possible").select("id", "text", "others", F.lit(0).cast("long")))
    place = {id_col: F.col("id"), text_col: F.col("text")}
    return found.select(*[place.get(c, F.col("others")[c]).alias(c) for c in docs.columns], F.col("removed").alias(removed)), removed


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that repeat another one, and how many those were."""
    docs, removed = dedup_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return docs.withColumnRenamed(removed, "n_removed")
