import numpy as np
import pytest
import xxhash

from metroflux.llm import groups
from metroflux.llm.simhash_dedup import fingerprint, simhash_groups
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain_fingerprint(text, n=3):
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = [b" ".join(tokens[i : i + n]) for i in range(max(1, len(tokens) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable over links of up to 3 bits, comparing every pair."""
    ids, left, out = sorted(prints), set(prints), {}
    for first in ids:
        stack = [first] if first in left else []
        left -= {first}
        while stack:
            i = stack.pop()
            out[i] = first
            near = {j for j in left if (prints[i] ^ prints[j]).bit_count() <= 3}
            left -= near
            stack += near
    return out


def near_copies(seed, copies):
    base = prose(seed, 300).split(" ")
    return [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(copies)]


@pytest.mark.parametrize("block_rows", [20_000, 7])
def test_matches_every_pair_compared(spark, monkeypatch, block_rows):
    monkeypatch.setattr(groups.in_blocks, "__defaults__", (block_rows,))
    texts = [*ODD_TEXTS, *near_copies(1, 60), *near_copies(2, 20), *(prose(s, 40) for s in range(30)), prose(3, 40).upper()]
    got = {r.id: (r.fingerprint, r.component) for r in simhash_groups(documents(spark, texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: f % 2**64 for i, (f, _) in got.items()} == prints
    assert {i: c for i, (_, c) in got.items()} == plain_components(prints)
    assert len(set(plain_components(prints).values())) < len(texts) - 60


def test_empty_table_and_missing_id(spark):
    assert simhash_groups(documents(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (4, "a b c")], "doc_id long, text string")
    assert sorted((r.id or -1, r.component) for r in simhash_groups(rows).collect()) == [(-1, None), (4, 4)]


def test_long_text_counts_every_shingle():
    text = prose(5, 3000)
    assert fingerprint(text.encode(), 3) == plain_fingerprint(text)
    assert np.uint64(fingerprint(b"", 3)) == 0
