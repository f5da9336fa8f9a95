"""Personal data in texts: spans of fixed patterns, and further secrets found by labelers that vote."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.llm.text import map_texts

KINDS = ("email", "ip", "card", "phone", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A number inside a run of digits never matches where the run's start does not, so only starts are tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Words that announce a secret: the gazetteer.
ANNOUNCED = frozenset("token secret password passwd pwd apikey api_key key bearer credential auth".split())

#: Candidates for secrets: long runs of the characters that keys and hashes are written in.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9_/+=-])[A-Za-z0-9_/+=-]{12,}")
_BEFORE = re.compile(r"([A-Za-z_]*)[\s\"']*([:=]?)[\s\"']*$")

#: Values of the three labelers: against, no opinion, for.
VOTES = 3


class Model(NamedTuple):
    """What the classifier weighs for each feature, and its constant."""

    weights: np.ndarray
    constant: float


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with letters before it and a domain behind it. Looking from the @ keeps long words cheap."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind number, start and end of every email, ip, card and phone number."""
    found = [(0, a, b) for a, b in emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := re.sub(r"[\x20-]", "", m[0])) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((3, *m.span()))
    return found


def candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, tuple[int, ...]]]:
    """Start, end, votes and features of every possible secret outside of the spans ``taken``.

    The votes of the regex, gazetteer and context labelers are digits of one number.
    """
    for m in _CANDIDATE.finditer(text):
        value, (start, end) = m[0], m.span()
        digits = sum(c.isdigit() for c in value)
        if not digits or any(a < end and start < b for _, a, b in taken):
            continue
        letters = sum(c.isalpha() for c in value)
        word, sign = _BEFORE.search(text, max(0, start - 40), start).groups()
        hexes = re.fullmatch(r"[0-9a-fA-F]{32,}|[A-Za-z0-9_/+=-]{40,}", value) is not None
        regex = 2 if hexes and letters else 0 if len(value) < 20 or not letters else 1
        gazetteer = 2 if word.lower() in ANNOUNCED else 1 if not word else 0
        context = 2 if sign else 0
        switches = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
        mixed = 8 * switches // len(value)
        features = (min(len(value) // 8, 7), 8 + 8 * digits // (len(value) + 1), 16 + mixed, 24 + gazetteer, 28 + context)
        yield start, end, (regex * VOTES + gazetteer) * VOTES + context, features


FEATURES = 32


def reliabilities(counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a candidate is a secret, for each of the 27 vote patterns, by expectation-maximisation.

    The labelers are taken as independent for secrets and for other text. How often
    each gives which vote in either case is estimated in turn with the probabilities.
    """
    votes = np.stack(np.unravel_index(np.arange(VOTES**3), (VOTES,) * 3))
    belief = np.clip((votes.sum(axis=0) - 1) / 4, 0.05, 0.95)
    for _ in range(rounds):
        total = np.stack([counts * (1 - belief), counts * belief])
        share = (total.sum(axis=1) + 1) / (total.sum() + 2)
        odds = np.log(share[:, None]) * np.ones(VOTES**3)
        for labeler in votes:
            given = np.stack([np.bincount(labeler, t, VOTES) + 0.5 for t in total])
            odds += np.log(given / given.sum(axis=1, keepdims=True))[:, labeler]
        belief = 1 / (1 + np.exp(np.clip(odds[0] - odds[1], -50, 50)))
    return belief


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Train the span classifier on all candidates of all documents, weighted by what the labelers are worth.

    Only counts of (vote pattern, features) leave the documents; there are a few thousand
    such combinations at most, however large the corpus is.
    """

    def rows(_, texts):
        for text in texts:
            text = text.decode()
            for _, _, votes, features in candidates(text, pattern_spans(text)):
                yield votes, list(features)

    table = map_texts(docs, id_col, text_col, "votes int, features array<int>", rows).groupBy("votes", "features").count().toArrow()
    votes, n = table["votes"].to_numpy(), table["count"].to_numpy()
    belief = reliabilities(np.bincount(votes, n, VOTES**3))[votes] if len(n) else np.empty(0)
    seen = np.full((2, FEATURES), 1.0)
    for features, count, p in zip(table["features"].to_pylist(), n, belief):
        seen[0, features] += count * (1 - p)
        seen[1, features] += count * p
    size = np.array([(n * (1 - belief)).sum(), (n * belief).sum()]) + 2
    return Model(np.log(seen[1] / size[1]) - np.log(seen[0] / size[0]), float(np.log(size[1] / size[0])))


def find_personal_data(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id, spans`` for every document: kind, start and end (exclusive) in code points, by kind and start.

    Pattern spans always stay; the classifier adds secrets that overlap none of them.
    Null texts have no spans, and repeated rows get equal results.
    """

    def rows(ids, texts):
        for i, text in zip(ids, texts):
            text = text.decode()
            spans = pattern_spans(text)
            spans += [(4, a, b) for a, b, _, f in candidates(text, spans) if model.weights[list(f)].sum() + model.constant > 2]
            yield i, [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]

    return map_texts(docs, id_col, text_col, "id long, spans array<struct<kind:string,start:int,end:int>>", rows)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of personal data in every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = find_personal_data(docs, learn(docs))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    patterns = F.filter("spans", lambda s: s["kind"] != "secret")
    return found.select(F.col("id").alias("doc_id"), *map(count, KINDS[:4]), F.sha2(text(patterns), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
