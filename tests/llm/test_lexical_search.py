import math
import re
from collections import Counter

import pytest

from metroflux.llm import lexical_search
from metroflux.llm.lexical_search import rank_documents
from tests.conftest import data_root
from tests.llm.rows import ODD_TEXTS, documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranks(docs, queries, k=10):
    """Score every document for every query, one after the other."""
    held = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs]
    n_docs, length = sum(n > 0 for *_, n in held), sum(n for *_, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for t, d in df.items()}
    out = []
    for query, text in queries:
        scores = []
        for doc, counts, n in held:
            if n:
                m = 25 + 75 * n * n_docs // length
                score = sum(weight[t] * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text) if t in counts)
                scores += [(-score, doc is None, doc)] * (score > 0)
        out += [(query, rank, doc, -s) for rank, (s, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def ranks(docs, queries, **options):
    return sorted(map(tuple, rank_documents(docs, queries, **options).collect()), key=str)


def asked(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "item_id long, text string, doc string, score int")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranks_match_plain_python(spark, folder):
    docs, queries = (spark.read.parquet(f"{data_root(folder)}/{t}.parquet") for t in ("documents", "benchmark"))
    want = plain_ranks([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in queries.collect()])
    assert ranks(docs, queries) == want


def test_odd_texts_ties_and_copies(spark, monkeypatch):
    """Small chunks, so that strata are cut, and blocks of a few queries."""
    monkeypatch.setattr(lexical_search, "CHUNK_DOCS", 20)
    texts = [*ODD_TEXTS, *(prose(s % 9, 30 + s % 4, 60) for s in range(150)), "Ä b-c_d[e]" * 3, "ä B"]
    queries = [*ODD_TEXTS, prose(3, 30, 60), prose(4, 9, 60) * 2, "ä Ä b", "unknown words", "C d E"]
    docs = documents(spark, texts)
    want = plain_ranks([(r.doc_id, r.text) for r in docs.collect()], enumerate(queries))
    assert ranks(docs, asked(spark, queries)) == want
    assert ranks(docs, asked(spark, queries), block_terms=12) == want
    assert ranks(docs, asked(spark, queries), k=1) == [w for w in want if w[1] == 1]


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (2, "c"), (None, None)], "doc_id long, text string")
    queries = spark.createDataFrame([(7, "a"), (7, "a"), (None, "c")], "item_id long, text string")
    assert [r[:3] for r in ranks(docs, queries)] == [(7, 1, 4), (7, 1, 4), (7, 2, None), (7, 2, None), (None, 1, 2)]
    assert ranks(docs.limit(0), queries) == [] and ranks(docs, queries.limit(0)) == []
