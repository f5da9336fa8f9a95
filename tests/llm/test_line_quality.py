import re

from metroflux.llm.line_quality import judge_documents
from tests.conftest import data_root
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    tokens = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    places = {}
    for i in range(len(tokens) - 4):
        places.setdefault(tuple(tokens[i : i + 5]), []).append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
    return len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def counts(rows):
    return {r.id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}


def test_counts_match_plain_python(spark):
    texts = [*ODD_TEXTS, "a b c d e " * 3, "a a a a a a", "a b c d e a b c d e f", "# *$%&|<> x\n# *$%&|<> x", prose(1, 900, 12), "é 🙂 ß\n" * 4]
    rows = judge_documents(documents(spark, texts)).collect()
    assert counts(rows) == {i: plain_counts(t) for i, t in enumerate(texts)}
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in rows)
    assert not any(r.kept and r.base_failed for r in rows)
    assert judge_documents(documents(spark, [])).count() == 0


def test_counts_match_on_documents(spark):
    docs = spark.read.parquet(f"{data_root('sf0.01')}/documents.parquet")
    assert counts(judge_documents(docs).collect()) == {r.doc_id: plain_counts(r.text) for r in docs.collect()}


def test_page_furniture_depletes_documents(spark):
    """Made-up pages of one host: all share a long notice, and some hold little else. Copies of a page are no evidence."""
    notice = prose(1, 60).replace("\n", " ")
    whole = [notice + "\n" + prose(s, 200, 3000) for s in range(10, 40)]
    empty = [notice.upper() + "\nonly " + " ".join(map(str, range(s, s + 8))) for s in range(12)]
    copied = [prose(9, 100, 3000)] * 30
    rows = {r.id: r.kept for r in judge_documents(documents(spark, [*whole, *empty, *copied], ("web",))).collect()}
    assert [rows[i] for i in range(72)] == [True] * 30 + [False] * 12 + [True] * 30


def test_furniture_of_a_large_host(spark):
    """Made-up pages: twelve hold little but a shared notice, among 700 others of their host."""
    notice = prose(1, 60).replace("\n", " ")
    empty = [notice + "\nonly " + " ".join(map(str, range(s, s + 8))) for s in range(12)]
    others = [prose(s, 20, 3000).replace("\n", " ") for s in range(10, 710)]
    rows = {r.id: r.kept for r in judge_documents(documents(spark, [*empty, *others], ("web",))).collect()}
    assert not any(rows[i] for i in range(12)) and all(rows[i] for i in range(12, 712))


def test_text_without_furniture(spark):
    """Made-up pages: the footer that all share goes, in any case and with blanks around it; their own lines stay as they are."""
    own = [prose(s, 40, 3000).strip() for s in range(15)]
    pages = [f"{text}\n\n  Shared FOOTER of the site \n{text[:50]}" for text in own]
    rows = {r.id: r for r in judge_documents(documents(spark, [*pages, *ODD_TEXTS], ("web",))).collect()}
    assert [rows[i].cleaned for i in range(15)] == [f"{text}\n\n{text[:50]}" for text in own]
    assert [rows[15 + i].cleaned for i in range(len(ODD_TEXTS))] == [t or "" for t in ODD_TEXTS]
    other = judge_documents(documents(spark, [p.replace("Shared FOOTER", "shared footer") for p in pages[:9]], ("web",)))
    assert all("footer" in r.cleaned for r in other.collect())


def test_verdicts_by_lines_match_plain_python(spark):
    docs = spark.read.parquet(f"{data_root('sf0.1')}/documents.parquet")
    rows = docs.collect()
    lines = lambda text: [x for x in (text or "").split("\n") if WORD.search(x)]
    norm = lambda x: x.strip(" ").lower()
    holders = {}
    for source, text in {(r.source, r.text or "") for r in rows}:
        for line in set(map(norm, lines(text))):
            holders[source, line] = holders.get((source, line), 0) + 1
    furniture = lambda r, x: holders[r.source, norm(x)] > 10
    found = {r.id: r for r in judge_documents(docs).collect()}
    for r in rows:
        chars = sum(map(len, lines(r.text)))
        left = sum(len(x) for x in lines(r.text) if not furniture(r, x))
        assert found[r.doc_id].kept == (not found[r.doc_id].base_failed and left >= 0.3 * chars)
        assert found[r.doc_id].cleaned == "\n".join(x for x in (r.text or "").split("\n") if not (WORD.search(x) and furniture(r, x)))
