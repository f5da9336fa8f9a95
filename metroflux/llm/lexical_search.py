"""Ranked search for the words of many queries, over an index that groups documents by their length normaliser."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroflux.llm.text import LOWER, UPPER, text_bytes
from metroflux.session import stage_path
from metroflux.sources.sinks import store

#: A term is a run of letters, digits and characters beyond ASCII. Other bytes become blanks, and A-Z lower case.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(bytes.maketrans(UPPER.encode(), LOWER.encode()))

#: Distinct terms, and terms with repeats, of the queries that are searched together. This bounds what each task is sent.
BLOCK_TERMS = 500_000

#: Documents that a task holds at once, and (query, document) scores that it adds up at once.
CHUNK_DOCS, CHUNK_SCORES = 100_000, 4_000_000

#: Stands for a missing document id, and sorts behind all others.
NO_ID = np.iinfo(np.int64).max


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def query_blocks(queries: DataFrame, id_col: str, text_col: str, block_terms: int) -> Iterator[list[tuple[int | None, Counter]]]:
    """Ids and term counts of the queries, a bounded block at a time."""
    block, size = [], 0
    for query, text in queries.select(F.col(id_col).cast("long"), F.col(text_col)).toLocalIterator():
        wanted = Counter(terms((text or "").encode()))
        if block and size + len(wanted) > block_terms:
            yield block
            block, size = [], 0
        block.append((query, wanted))
        size += len(wanted)
    if block:
        yield block


def build_index(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``doc, n_terms, terms, tf`` of every document: its length, the terms of the vocabulary that it holds, and how often."""
    kinds = pa.schema([("doc", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.list_(pa.int32())), ("tf", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = vocabulary.get
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            lengths, hits, found = [], [], []
            for text in text_bytes(batch.column(1)):
                words = terms(text)
                known = [t for t in map(find, words) if t is not None]
                lengths.append(len(words))
                hits.append(len(known))
                found += known
            places = np.repeat(np.arange(len(hits)), hits)
            held, tf = np.unique(places * len(vocabulary) + np.array(found, np.int64), return_counts=True)
            ends = np.searchsorted(held, np.arange(len(hits) + 1) * len(vocabulary)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (held % max(len(vocabulary), 1), tf)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], schema=kinds)

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return store(texts.mapInArrow(run, "doc long, n_terms long, terms array<int>, tf array<int>"), stage_path(docs.sparkSession, "term-index"))


class Best:
    """The highest scores of each query so far, equal ones by document."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.ones(queries, np.int64)
        self.query = self.score = self.doc = np.zeros(0, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        query, score, doc = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        kept = order[rank < self.k]
        self.query, self.score, self.doc = query[kept], score[kept], doc[kept]
        full = order[rank == self.k - 1]
        self.least[query[full]] = score[full]


class Searcher:
    """Scores chunks of the index for a block of queries."""

    def __init__(self, wanted: list[Counter], vocabulary: dict[bytes, int], weights: np.ndarray, k: int):
        self.query = np.repeat(np.arange(len(wanted)), [len(w) for w in wanted])
        self.term = np.array([vocabulary[t] for w in wanted for t in w], np.int64)
        self.times = np.array([c for w in wanted for c in w.values()], np.int64)
        by_term = np.argsort(self.term, kind="stable")
        self.query, self.term, self.times = self.query[by_term], self.term[by_term], self.times[by_term]
        self.weights, self.best = weights, Best(len(wanted), k)

    def search(self, doc: np.ndarray, m: np.ndarray, sizes: np.ndarray, term: np.ndarray, tf: np.ndarray) -> None:
        """Add documents: ``sizes`` postings (term, tf) each. Strata of equal ``m`` are visited from the highest bound down."""
        place = np.repeat(np.arange(len(doc)), sizes)
        order = np.lexsort((tf, m[place]))
        place, term, tf = place[order], term[order], tf[order]
        # Postings with equal tf in a stratum are one run, whose impact is computed once.
        at = np.flatnonzero(np.append(True, (m[place][1:] != m[place][:-1]) | (tf[1:] != tf[:-1]))[: len(tf)])
        impact = 1_000_000_000 * tf[at] // (1000 * tf[at] + 8 * m[place[at]])
        value = self.weights[term] * np.repeat(impact, np.diff(np.append(at, len(tf))))
        cuts = np.flatnonzero(np.append(True, m[place][1:] != m[place][:-1])[: len(tf)])
        strata = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(tf)])]
        bounds = [self._bounds(term[s], value[s]) for s in strata]
        for n in sorted(range(len(strata)), key=lambda n: -bounds[n].sum()):
            alive = bounds[n] >= self.best.least
            if alive.any():
                self._visit(doc, place[strata[n]], term[strata[n]], value[strata[n]], alive)

    def _bounds(self, term: np.ndarray, value: np.ndarray) -> np.ndarray:
        """No document of the stratum scores higher: each term's value at its highest tf, which comes last."""
        most = np.zeros(len(self.weights))
        most[term] = value
        return np.bincount(self.query, most[self.term] * self.times, len(self.best.least))

    def _visit(self, doc: np.ndarray, place: np.ndarray, term: np.ndarray, value: np.ndarray, alive: np.ndarray) -> None:
        asked = alive[self.query]
        queries = np.flatnonzero(alive)
        query, times = np.searchsorted(queries, self.query[asked]), self.times[asked]
        ends = np.searchsorted(self.term[asked], np.arange(len(self.weights) + 1))
        held, place = np.unique(place, return_inverse=True)
        order = np.argsort(place, kind="stable")
        place, term, value = place[order], term[order], value[order]
        fan = ends[term + 1] - ends[term]
        work = np.cumsum(np.bincount(place, fan, len(held)) + len(queries))
        part = (work // CHUNK_SCORES).astype(np.int64)
        for p in np.unique(part):
            first, last = np.searchsorted(part, [p, p + 1])
            a, b = np.searchsorted(place, [first, last])
            each = fan[a:b]
            asks = np.repeat(ends[term[a:b]] - np.cumsum(each) + each, each) + np.arange(each.sum())
            cell = query[asks] * (last - first) + np.repeat(place[a:b] - first, each)
            # Doubles hold these sums exactly: they stay far below 2 ** 53.
            scores = np.bincount(cell, np.repeat(value[a:b], each) * times[asks], len(queries) * (last - first)).reshape(len(queries), -1)
            least = self.best.least[queries]
            if (more := last - first - self.best.k) > 0:
                least = np.maximum(least, np.partition(scores, more, axis=1)[:, more])
            q, d = np.nonzero(scores >= least[:, None])
            self.best.add(queries[q], scores[q, d].astype(np.int64), doc[held[first + d]])


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_terms: int = BLOCK_TERMS,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
) -> DataFrame:
    """Return ``query, rank, doc, score``: the ``k`` documents that match each query best, of all documents.

    A document scores for each of its terms that the query holds, repeats in the query included: the term's weight,
    which falls with the number of documents that hold it, times an impact that grows with its number of
    occurrences (tf) and falls with the document's length. Lengths are rounded to a small whole number m, 25 plus
    75 for a document of mean length. Documents of equal m are a stratum: its impacts depend on tf only, and
    its highest tf of each term bounds all scores in it. Tasks visit strata by falling bounds and pass over those that
    can't change a query's ranking. All arithmetic is on whole numbers, so results are the same on every run.

    Queries are searched in blocks of ``block_terms`` terms; each block reads all documents once, to index the
    terms that it asks for. A stratum may be spread over many tasks.

    Fewer than ``k`` documents are returned where fewer score above 0. Equal scores go by id, missing ids last.
    Null texts hold no terms. Each row of a repeated query has a ranking of its own, and repeated documents are
    ranked one by one. An empty table on either side gives an empty result.
    """
    results = [_rank_block(docs, block, k, id_col, text_col) for block in query_blocks(queries, query_id, query_text, block_terms)]
    if not results:
        return docs.sparkSession.createDataFrame([], "query long, rank int, doc long, score long")
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out


def _rank_block(docs: DataFrame, block: list[tuple[int | None, Counter]], k: int, id_col: str, text_col: str) -> DataFrame:
    ids, wanted = [q for q, _ in block], [w for _, w in block]
    vocabulary = {t: n for n, t in enumerate(dict.fromkeys(t for w in wanted for t in w))}
    index = build_index(docs, vocabulary, id_col, text_col)
    n_docs, length = index.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    m = F.lit(25) + F.expr(f"75 * n_terms * {n_docs} div {max(length, 1)}")
    strata = index.where(F.size("terms") > 0).select(F.coalesce("doc", F.lit(int(NO_ID))).alias("doc"), m.alias("m"), "terms", "tf")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher, held = Searcher(wanted, vocabulary, weights, k), []

        def search() -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            values = lambda name: table[name].combine_chunks().flatten().to_numpy().astype(np.int64)
            sizes = np.diff(table["terms"].combine_chunks().offsets.to_numpy())
            searcher.search(table["doc"].to_numpy(), table["m"].to_numpy(), sizes, values("terms"), values("tf"))
            held.clear()

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= CHUNK_DOCS:
                search()
        if held:
            search()
        best = searcher.best
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (best.query, best.doc, best.score)], ["place", "doc", "score"])

    # A range by m and id keeps a stratum together, and cuts one that is too large for a task.
    found = strata.repartitionByRange("m", F.xxhash64("doc")).mapInArrow(run, "place long, doc long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("place").orderBy(F.desc("score"), "doc"))).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame(list(enumerate(ids)), "place long, query long")
    return ranked.join(names, "place").select("query", "rank", F.nullif("doc", F.lit(int(NO_ID))).alias("doc"), "score")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    ranks = rank_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return ranks.withColumnsRenamed({"query": "item_id", "doc": "doc_id"})
