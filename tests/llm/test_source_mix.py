from collections import defaultdict

import pytest

from metroflux.llm.source_mix import mix_sources, word_count
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain_targets(sizes, weights, share, most):
    """Deal the budget by weight again and again, until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        dealt = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if dealt[s] > most * sizes[s]}
        out |= {s: most * sizes[s] for s in full} if full else dealt
        left -= sum(out[s] for s in full)
        open_ = open_ - full if full else set()
    return out


@pytest.mark.parametrize("sources", [("web", "books", None), ("b",), tuple("zyxwvutsrq"), ("big",) * 9 + ("Small", "ä", "")])
def test_sources_meet_their_targets(spark, sources):
    docs = documents(spark, [*ODD_TEXTS, *(prose(s, 20 + 37 * s % 400) for s in range(200))], sources)
    rows = mix_sources(docs.repartition(7), word_count(), [3, 1, 2]).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        size[source[r.id]] += r["size"]
        taken[source[r.id]] += r.taken
        target[source[r.id]] = r.target
        assert 0 <= r.taken <= 2 * r["size"]
    assert all(r.source_size == size[source[r.id]] for r in rows)
    assert target == pytest.approx(plain_targets(size, [3, 1, 2], 1.5, 2))
    assert all(abs(taken[s] - target[s]) <= 1 for s in size)
    again = mix_sources(docs.repartition(3), word_count(), [3, 1, 2]).collect()
    assert [r.taken for r in again] == [r.taken for r in rows]


def test_nothing_to_mix(spark):
    assert mix_sources(documents(spark, []), word_count(), [1]).count() == 0
    assert {r.taken for r in mix_sources(documents(spark, [None, ""]), word_count(), [1]).collect()} == {0}
