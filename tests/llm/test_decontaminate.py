import re

import pytest

from metroflux.llm.decontaminate import benchmark_hits
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_hits(text, items):
    tokens, hit, names = lower(text), set(), set()
    for name, item in items:
        words = lower(item)
        size = min(10, len(words))
        windows = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
        for i in range(len(tokens) - size + 1):
            if tuple(tokens[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                names.add("" if name is None else str(name))
    return len(tokens), sorted(hit), sorted(names)


@pytest.mark.parametrize("block_bytes", [1 << 25, 900])
def test_matches_every_window_compared(spark, block_bytes):
    items = [(n, prose(100 + n, 35)) for n in range(12)]
    items += [(20, None), (21, "..."), (22, "Zu Haus"), (None, "été là"), (23, "a a a a a a a a a a a a"), (12, items[0][1])]
    inside = lambda n, a, b: " ".join(items[n][1].split()[a:b])
    texts = [
        *ODD_TEXTS,
        prose(1, 50) + " " + inside(0, 3, 13) + " " + prose(2, 50),
        prose(1, 50) + " " + inside(1, 3, 12) + " " + prose(2, 50),
        inside(2, 0, 35).upper().replace(" ", " ,-, "),
        inside(3, 0, 20) + " " + inside(3, 5, 35),
        "zu haus zu haus, zu HAUS",
        "a " * 25,
        "x été là été",
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = documents(spark, texts).dropDuplicates(["doc_id"])
    got = {r.id: (r.n_words, list(r.hits), list(r["items"])) for r in benchmark_hits(rows, benchmark, block_bytes=block_bytes).collect()}
    assert got == {i: plain_hits(t, items) for i, t in enumerate(texts)}
    assert got[len(ODD_TEXTS)][1] and not got[len(ODD_TEXTS) + 1][1]


@pytest.mark.parametrize("block_bytes", [1 << 25, 100])
def test_rows_without_an_id_or_with_equal_ids_stay_apart(spark, block_bytes):
    items = [(n, prose(100 + n, 35)) for n in range(6)]
    texts = [items[0][1], prose(1, 20), items[1][1], prose(2, 30), prose(2, 30)]
    rows = spark.createDataFrame(list(zip([None, None, 7, 7, 7], texts)), "doc_id long, text string")
    found = benchmark_hits(rows, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes).collect()
    assert sorted((r.id or 0, r.n_words, list(r["items"])) for r in found) == [(0, 20, []), (0, 35, ["0"]), (7, 30, []), (7, 30, []), (7, 35, ["1"])]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.hits for r in benchmark_hits(documents(spark, ["a b"]), none).collect()] == [[], []]
    assert benchmark_hits(documents(spark, []), none).count() == 0
