from collections import Counter

import pytest

from metroflux.llm import repeated_spans
from metroflux.llm.repeated_spans import remove_repeats
from tests.conftest import data_root
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain_repeats(texts, length):
    """Removed runs and kept bytes, by counting every string of the length."""
    texts = [(t or "").encode() for t in texts]
    counts = Counter(hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        until, gone = 0, bytearray(len(t))
        for i in range(len(t)):
            if i <= len(t) - length and counts[hash(t[i : i + length])] > 1:
                until = i + length
            gone[i] = i < until
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(t), runs, bytes(b for b, g in zip(t, gone) if not g)


@pytest.mark.parametrize("segments", [4000, 3])
def test_matches_every_string_counted(spark, monkeypatch, segments):
    monkeypatch.setattr(repeated_spans, "SEGMENTS", segments)
    shared = prose(1, 80, 3000)
    texts = [*ODD_TEXTS, *(prose(s, 40, 3000) + shared[s : 400 - s] + prose(s + 50, 40, 3000) for s in range(40))]
    texts += [shared[:n] for n in (199, 200, 201)] + [prose(7, 300, 3000)] * 3 + [prose(7, 300, 3000).replace("a", "é", 3)]
    texts += ["ab" * 200, "é" * 150, prose(8, 60, 3000) * 2]
    rows = documents(spark, texts)
    got = sorted((r.id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in remove_repeats(rows).collect())
    want = [(min(i, len(texts) - 1), *x) for i, x in enumerate(plain_repeats([*texts, texts[-1]], 200))]
    assert got == want


def test_matches_on_documents(spark):
    docs = spark.read.parquet(f"{data_root('sf0.01')}/documents.parquet").orderBy("doc_id")
    got = sorted((r.id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in remove_repeats(docs).collect())
    rows = docs.collect()
    assert got == [(r.doc_id, *x) for r, x in zip(rows, plain_repeats([r.text for r in rows], 200))]


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
