"""Keys that several nodes share are found across batches of any size."""

import random
from collections import defaultdict

import pytest

from metroflux.llm.groups import shared_keys


@pytest.mark.parametrize("batch", [1, 3, 10_000])
def test_shared_keys_equal_a_plain_search(spark, batch):
    rng = random.Random(5)
    rows = [(rng.randrange(60), rng.randrange(9)) for _ in range(150)] + [(7, 1)] * 20 + [(99, n) for n in range(40)] + [(98, 3)] * 12
    nodes = defaultdict(set)
    for key, node in rows:
        nodes[key].add(node)
    want = sorted((k, n) for k, found in nodes.items() if len(found) > 1 for n in found)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        postings = spark.createDataFrame(rows, "key long, node long")
        assert sorted(tuple(r) for r in shared_keys(postings, "key", "node").collect()) == want
        assert shared_keys(postings.limit(0), "key", "node").count() == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
