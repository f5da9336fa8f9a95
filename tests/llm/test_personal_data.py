"""All personal data in these tests is made up."""

import hashlib
import random
import re

from metroflux.llm.personal_data import find_personal_data, learn, pattern_spans, personal_data
from tests.conftest import data_root
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain_luhn(digits):
    return sum(int(x) for n, d in enumerate(reversed(digits)) for x in str(int(d) * (1 + n % 2))) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and plain_luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(k, *m.span()) for k, (rule, good) in enumerate(rules) for m in re.finditer(rule, text) if good(m)]


def test_patterns_match_plain_expressions():
    r = random.Random(3)
    pieces = ["a@b.c", "@", ".", "-", "+1", "1", "22", "255", "256", "0001", " ", "(", ")", "x", "é", "4111 1111 1111 1111", "4111-1111-1111-1112", "x.y", "+49 (30) 1234-567", "\n", "1.2.3.4"]
    for _ in range(20_000):
        text = "".join(r.choices(pieces, k=r.randrange(12)))
        assert pattern_spans(text) == plain_spans(text), text


def test_secrets_are_added_and_patterns_stay(spark):
    r = random.Random(4)
    key = lambda: "".join(r.choices("0123456789abcdef", k=40))
    secret = [f'{prose(s, 20)} token = "{key()}" and {prose(s + 1, 20)}' for s in range(30)]
    other = [f"{prose(s, 30)} see section-12-of-the-annex and file_2024_report_v2 or a@b.example 10.0.0.1" for s in range(60)]
    texts = [*ODD_TEXTS, *secret, *other]
    docs = documents(spark, texts)
    rows = {r.id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(docs, learn(docs)).collect()}
    assert all(len(rows[i]) == 1 and rows[i][0][0] == "secret" and len(texts[i][rows[i][0][1] : rows[i][0][2]]) == 40 for i in range(10, 40))
    assert all([s[0] for s in rows[i]] == ["email", "ip"] for i in range(40, 100))
    assert not any(rows[i] for i in range(7))
    assert find_personal_data(documents(spark, []), learn(documents(spark, []))).count() == 0


def test_digest_of_documents(spark):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root('sf0.01')}/documents.parquet").collect()}
    kinds, added = ["email", "ip", "card", "phone"], 0
    for r in personal_data(spark, data_root("sf0.01")).collect():
        base = ",".join(f"{kinds[k]}:{a}:{b}" for k, a, b in plain_spans(texts[r.doc_id]))
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert r.spans.startswith(base)
        added += r.spans.count("secret")
    assert added >= sum(len(re.findall('token = "[0-9a-f]{40}"', t)) for t in texts.values()) > 0
