import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from metroflux.llm import ngram_scores
from metroflux.llm.ngram_scores import LEVELS, learn, score_texts, scored_documents
from tests.conftest import data_root
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain_tokens(text):
    return [*(text or "").encode().lower().split(), None]


def plain_base(texts, training):
    counts = Counter(t for text in training for t in plain_tokens(text))
    n, v = sum(counts.values()), len(counts)
    return n, [
        (len(ts), sum(t in counts for t in ts), pytest.approx(sum(log10((counts[t] + 1) / (n + v + 1)) for t in ts), rel=1e-9))
        for ts in map(plain_tokens, texts)
    ]


@pytest.mark.parametrize("head", [1 << 20, 40])
def test_single_token_scores_match_plain_counts(spark, monkeypatch, head):
    monkeypatch.setattr(ngram_scores, "HEAD_TOKENS", head)
    texts = [*ODD_TEXTS, *(prose(s, 80) for s in range(20)), "never seen words " * 3]
    docs = documents(spark, texts).dropDuplicates(["doc_id"])
    model, tokens = learn(docs.where("doc_id < 30"))
    total, base = plain_base(texts, texts[:30])
    rows = sorted(score_texts(docs, model, tokens).collect())
    assert model.total == total
    assert [(r.n_tokens, r.n_known, r.base_score) for r in rows] == base


def test_next_words_are_a_distribution(spark):
    """After any word, the probabilities of all known words and of an unknown one add up to 1 or hardly more."""
    texts = [prose(s % 30, 120, 60) for s in range(60)]
    model, tokens = learn(documents(spark, texts))
    known = sorted({t.decode() for x in texts for t in plain_tokens(x) if t})
    first = known[3]
    asked = documents(spark, [first, *(f"{first} {w}" for w in known)]).dropDuplicates(["doc_id"])
    alone, *both = [r.score for r in sorted(score_texts(asked, model, tokens).collect())]
    ends = {w: r.score for w, r in zip(known, sorted(score_texts(documents(spark, known).dropDuplicates(["doc_id"]), model, tokens).collect()))}
    assert max(both) < 0 and alone < 0 and set(ends) == set(known)
    assert sum(10**s for s in both) + 10**alone < 1


@pytest.mark.parametrize("head, events", [(40, 1 << 20), (1 << 20, 30), (40, 30), (1, 1)])
def test_pairs_outside_the_filter_count_as_those_in_it(spark, monkeypatch, head, events):
    """Scores are the same when workers hold only few tokens, or few pairs."""
    docs = documents(spark, [*ODD_TEXTS, *(prose(s % 30, 120, 60) for s in range(60)), "never seen words " * 3]).dropDuplicates(["doc_id"])

    def scores():
        return {r.id: pytest.approx(r.score, rel=1e-9) for r in score_texts(docs, *learn(docs.where("doc_id % 7 != 2"))).collect()}

    whole = scores()
    monkeypatch.setattr(ngram_scores, "HEAD_TOKENS", head)
    monkeypatch.setattr(ngram_scores, "BITS_AN_EVENT", ngram_scores.FILTER_WORDS * 64 // events)
    model, others = learn(docs.where("doc_id % 7 != 2"))
    assert len(model.tokens) <= head and others.where("known = 0").count() > 100
    assert {r.id: r.score for r in score_texts(docs, model, others).collect()} == whole


def test_filter_returns_the_level_of_each_count():
    pairs = np.arange(5000) * 7919
    bits = np.zeros(ngram_scores.FILTER_WORDS, np.uint64)
    counts = np.array([LEVELS[i % 9] + i % 2 * (i % 9 > 3) for i in range(5000)])
    for n, level in enumerate(LEVELS[:9]):
        np.bitwise_or.at(bits, *ngram_scores.events(pairs[counts >= level], n))
    assert (ngram_scores.stored_counts(pairs, bits) == [max(x for x in LEVELS if x <= c) for c in counts]).all()
    assert not ngram_scores.stored_counts(pairs + 1, bits).any()


def test_held_out_texts_score_above_single_tokens(spark):
    root = data_root("sf0.1")
    rows = scored_documents(spark, root).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in rows)
    total, base = plain_base([texts[r.doc_id] for r in rows], [texts[r.doc_id] for r in rows if not r.held_out])
    assert {r.train_tokens for r in rows} == {total}
    assert [(r.n_tokens, r.n_known, r.base_score) for r in rows] == base
    unseen = [r for r in rows if r.held_out]
    gain = sum(r.score - r.base_score for r in unseen) / sum(r.n_tokens for r in unseen)
    print("gain a token", gain)
    assert gain > 0


def test_empty_table(spark):
    docs = documents(spark, [])
    assert score_texts(docs, *learn(docs)).count() == 0


def test_every_repeated_pair_is_stored(spark):
    """Whatever its words' frequency, the filter knows each pair that occurs twice or more, and hardly any other."""
    texts = [r.text for r in spark.read.parquet(f"{data_root('sf0.1')}/documents.parquet").select("text").collect()]
    model, _ = learn(spark.read.parquet(f"{data_root('sf0.1')}/documents.parquet"))
    parts = [np.append(ngram_scores.END, ngram_scores.token_ids((t or "").encode())) for t in texts]
    ids = np.concatenate(parts)
    inside = np.delete(np.arange(len(ids)), np.cumsum([0, *map(len, parts[:-1])]))  # all places but where a text begins
    _, kinds = np.unique(ids, return_inverse=True)
    _, first, n = np.unique((kinds[inside - 1] << 32) + kinds[inside], return_index=True, return_counts=True)
    at = ngram_scores.look_up(model.tokens, ids)
    pairs = np.where((at[inside - 1] >= 0) & (at[inside] >= 0), (at[inside - 1] << ngram_scores.PLACE_BITS) + at[inside], -1)[first]
    repeated = n >= 2
    assert repeated.sum() > 400_000 and (pairs[repeated] >= 0).all()
    held = ngram_scores.stored_counts(pairs[pairs >= 0], model.bits)
    assert (held[repeated[pairs >= 0]] >= 2).all() and (held[~repeated[pairs >= 0]] > 0).mean() < 0.02
