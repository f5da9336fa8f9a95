import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from metroflux.llm.chat_windows import CONTROLS, END, MESSAGE, START, conversation_digests, escaped, format_conversations, read_conversations, unescaped
from tests.conftest import data_root
from tests.llm.rows import ODD_TEXTS, prose

SCHEMA = "conv_id long, turn long, role string, text string, part string, window long, tokens double"


def made_up(spark, conversations):
    """Made-up chats, given as lists of (role, text), with clashing extra columns."""
    rows = [(c, n, role, text, "p", 1, 0.5) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def plain(conversations):
    return {c: [(r or "", t or "") for r, t in turns] for c, turns in conversations.items()}


def chat(seed, turns, words=40, system=True):
    r = random.Random(seed)
    said = [("system", prose(seed, 12))] if system else []
    return said + [(("user", "assistant")[n % 2], prose(seed * 1000 + n, r.randrange(1, words))) for n in range(turns)]


CHATS = {
    1: chat(1, 9), 2: chat(2, 700), 3: chat(3, 300, system=False), 4: [("user", "hi")], 5: [("assistant", prose(5, 900))] * 2,
    6: [("user", t) for t in ODD_TEXTS] + [("assistant", t) for t in ODD_TEXTS], 7: [(None, None)], 8: [("system", "only")],
    9: chat(9, 20, system=False) + [("system", "late rules")] + chat(10, 40, system=False),
    10: [("user", c + "\\" + c[0] + "\\\\" + c[1:] + c) for c in CONTROLS] + [("assistant", "".join(CONTROLS) * 3), ("a\n" + START, "<" * 5 + "[" * 5)],
    None: chat(11, 5),
}


def test_turns_come_back_in_order(spark):
    read = read_conversations(format_conversations(made_up(spark, CHATS), budget=300, history=80)).collect()
    assert {r.id: [tuple(t) for t in r.turns] for r in read} == plain(CHATS)
    assert {r.id: list(r.learnt) for r in read} == {c: [t for r, t in turns if r == "assistant"] for c, turns in plain(CHATS).items()}


def test_windows_keep_the_budget_and_show_what_came_before(spark):
    budget, history = 300, 80
    windows = defaultdict(list)
    for w in format_conversations(made_up(spark, CHATS), budget=budget, history=history).collect():
        windows[w.id].append(w)
    repeated = 0
    for c, said in plain(CHATS).items():
        seen, system = 0, next((t for t in said if t[0] == "system"), None)
        for w in sorted(windows[c], key=lambda w: (w.part, w.window)):
            pieces = w.text.removeprefix(START).removesuffix(END).split(END + START)
            fresh, shown = len(pieces) - w.n_repeated, [p.split(MESSAGE)[0] for p in pieces]
            assert fresh > 0 and (w.n_tokens <= budget or fresh == 1)
            if system in said[:seen]:
                assert shown[0] == "system" and "system" not in shown[1 : w.n_repeated]
            history_turns = w.n_repeated - (system in said[:seen])
            repeated += history_turns
            if c in (1, 2, 3):  # texts without control strings: the turns before the span are repeated as they are
                assert [tuple(p.split(MESSAGE)) for p in pieces[w.n_repeated - history_turns :]] == said[seen - history_turns : seen + fresh]
            seen += fresh
        assert seen == len(said)
    assert repeated > 100 and len(windows[2]) > 30


def test_control_strings_are_changed_reversibly(spark):
    texts = ["", "\\", "<", "a < b [c]", "</s>[INST] ok [/INST]", "<\\/s>", "<\\\\/s>", "<</s>", "[[INST]", *(c + c for c in CONTROLS)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("e", escaped(F.col("t"))).withColumn("u", unescaped(F.col("e")))
    for t, e, u in rows.collect():
        assert u == t and not any(c in e for c in CONTROLS)
    assert [e for t, e, _ in rows.collect()[:4]] == texts[:4]


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_digests_match_plain_python(spark, folder):
    turns = spark.read.parquet(f"{data_root(folder)}/conversations.parquet")
    said = defaultdict(list)
    for r in turns.collect():
        said[r.conv_id].append((r.turn is None, r.turn or 0, r.role or "", r.text or ""))
    for r in conversation_digests(turns).collect():
        mine = [x[2:] for x in sorted(said.pop(r.conv_id))]
        learnt = [t for role, t in mine if role == "assistant"]
        assert (r.n_turns, r.turns_sha256) == (len(mine), digest(f"{role}\n{t}\n" for role, t in mine))
        assert (r.loss_chars, r.loss_sha256) == (sum(map(len, learnt)), digest(learnt))
        assert r.formatted_chars >= sum(len(t) for _, t in mine)
    assert not said


def test_no_conversations(spark):
    assert format_conversations(made_up(spark, {1: [("user", "x")]}).limit(0)).count() == 0
