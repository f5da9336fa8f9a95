"""Small document tables that tests build, with odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, n_words string"

#: Made up for the tests: nothing, white space only, odd separators, non-ASCII text, long runs without a blank.
ODD_TEXTS = [None, "", " \t\n\x0b\f\r ", "a", "A b", "ÉA été là x \x0bEnd", "x" * 3000, "1" * 3000, "\n\n\n", "no\nno\nno\nyes"]


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Made-up sentences from an invented vocabulary."""
    r = random.Random(seed)
    out = []
    for n in range(words):
        k = r.randrange(vocabulary)
        out.append("".join("aeiou"[k // 5**i % 5] + "bdgklmnprst"[(k + i) % 11] for i in range(2 + k % 3)) + (".\n" if n % 12 == 11 else ""))
    return " ".join(out).replace("\n ", "\n")


def documents(spark, texts, sources=("web", "books", None)):
    """One row for each text, with clashing extra columns and the last row repeated."""
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), 0.5, "7") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]] if rows else [], SCHEMA)
