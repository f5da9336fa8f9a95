from metroflux.llm.line_dedup import dedup_lines, normal_lines
from tests.llm.rows import ODD_TEXTS, documents, prose


def shingle_set(line):
    line = line.ljust(8, b"\0")
    return {line[i : i + 8] for i in range(len(line) - 7)}


def plain_groups(lines):
    """Groups of linked lines, comparing every pair."""
    sets, left, groups = {x: shingle_set(x) for x in lines}, set(lines), []
    while left:
        stack, group = [left.pop()], set()
        while stack:
            x = stack.pop()
            group.add(x)
            near = {y for y in left if 10 * len(sets[x] & sets[y]) >= 8 * len(sets[x] | sets[y])}
            left -= near
            stack += near
        groups.append(group)
    return groups


def test_one_line_of_each_group_stays(spark):
    line = lambda s, n=30: prose(s, n, 3000).replace("\n", " ")
    edited = [line(1).replace(" ", " x ", 1 + k % 3) for k in range(40)]
    texts = [*ODD_TEXTS, *("\n".join([line(100 + s), x, "short one", line(2).upper()]) for s, x in enumerate(edited))]
    texts += ["\n".join([line(900), line(901), line(900)])] * 3 + [line(3, 8), line(3, 8) + "  ", line(4, 40) + "\n\n" + line(5, 40)]
    docs = documents(spark, texts)
    found, removed = dedup_lines(docs)
    assert found.columns == [*docs.columns, removed]
    rows = {r.doc_id: r for r in found.collect()}
    assert found.count() == docs.count()

    before = [x for t in texts for _, x in normal_lines((t or "").encode())]
    after = [x for r in rows.values() for _, x in normal_lines((r.text or "").encode())]
    assert len(after) == len(plain_groups(set(before)))
    assert all(len(group & set(after)) == 1 for group in plain_groups(set(before)))
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        assert len(lines) - rows[i][removed] == (len((rows[i].text or "").split("\n")) if rows[i].text or not rows[i][removed] else 0)
        assert [x for x in lines if not x.split()] == [x for x in (rows[i].text or "").split("\n") if not x.split()] or not rows[i].text


def test_short_lines_and_lines_without_blanks_are_compared(spark):
    """Made-up texts: a short line in three documents, and a long Japanese one with an edited copy."""
    long = "東京の地下鉄は毎日とても多くの人を運んでいますので駅はいつも混んでいます"
    texts = [f"Read more\n{prose(1, 11, 3000)}", f"read  MORE\n{long}", f"{long}。\nRead less\nread more"]
    found, _ = dedup_lines(documents(spark, texts).dropDuplicates(["doc_id"]))
    kept = [x for r in found.collect() for _, x in normal_lines(r.text.encode())]
    assert len(kept) == 4 and kept.count(b"read more") == kept.count(b"read less") == 1


def test_empty_table(spark):
    assert dedup_lines(documents(spark, []))[0].count() == 0
