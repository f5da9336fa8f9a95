import random

import numpy as np
import pytest

from metroflux.llm.toxicity import best_segments, learn, score_toxicity, toxic_documents
from tests.conftest import data_root
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain_segments(scores, offset=0):
    """Take the best segment, then the best ones left and right of it."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    spans = [(sums[b] - sums[a], a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if not spans or max(spans)[0] <= 0:
        return []
    score, _, a, b = max(spans)
    return [*plain_segments(scores[:a], offset), (float(score), a + offset, b + offset), *plain_segments(scores[b:], b + offset)]


def test_segments_match_the_recursive_search():
    r = random.Random(1)
    for n in range(200):
        scores = [r.choice([-3, -2, -1, 1, 2, 5]) + r.random() / 8 for _ in range(n % 25)]
        found = best_segments(np.array(scores))
        assert [x[1:] for x in found] == [x[1:] for x in plain_segments(np.array(scores))]


def test_made_up_insults_are_found(spark):
    """Made-up rude words, put into half of the training texts."""
    rude = lambda s: prose(s, 60, 3000) + " zorkhead grumblefool " * 3 + prose(s + 1, 60, 3000)
    texts = [*ODD_TEXTS, *(rude(s) if s % 2 else prose(s, 130, 3000) for s in range(200))]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i >= 10 and i % 2)) for i in range(160)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    rows = {r.id: r for r in score_toxicity(docs, learn(docs, labels)).collect()}
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows.values())
    assert all((rows[i].score > 0.7) == bool(i % 2) for i in range(160, 210))
    assert any(p.start <= 60 and p.start + p.words >= 64 for p in rows[161].passages)
    assert learn(docs, labels.where("toxic = 0")) is None
    assert {r.score for r in score_toxicity(docs, None).collect()} == {0.0}


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_held_out_accuracy(spark, scale):
    labels = spark.read.parquet(f"{data_root(scale)}/labels.parquet")
    rows = toxic_documents(spark, data_root(scale)).where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    right = sum(r.predicted and r.toxic for r in rows)
    assert right / sum(r.predicted for r in rows) > 0.9
    assert right / sum(r.toxic for r in rows) > 0.6
