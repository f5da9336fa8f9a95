"""Formatting conversations as training texts in windows of bounded length, with a mask of what to learn."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A turn reads START role MESSAGE text END.
START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"

#: Strings that steer chat models. Texts and roles that hold one are changed reversibly, so that they can't pose as a marker.
CONTROLS = (START, MESSAGE, END, "<s>", "</s>", "[INST]", "[/INST]")

#: Number of a part that turns without a number go to, behind all others.
LAST_PART = 1 << 60


def _inside(controls: tuple[str, ...], between: str) -> str:
    """Pattern of the first character of a control string, with ``between`` behind it and the rest of the string ahead."""
    return "|".join(rf"(?<={re.escape(c[0])}){between}(?=\\*{re.escape(c[1:])})" for c in controls)


def escaped(text: Column, controls: tuple[str, ...] = CONTROLS) -> Column:
    """Put a backslash behind the first character of every control string, also where backslashes are there already."""
    return F.regexp_replace(text, _inside(controls, ""), r"\\")


def unescaped(text: Column, controls: tuple[str, ...] = CONTROLS) -> Column:
    """Undo ``escaped``."""
    return F.regexp_replace(text, _inside(controls, r"\\"), "")


def token_estimate(text: Column) -> Column:
    """About the number of tokens of a common subword vocabulary: pieces of words, groups of digits, other characters."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,5}|\p{N}{1,3}|[^\s\p{L}\p{N}]"))


def format_conversations(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 512,
    history_turns: int = 16,
    part_turns: int = 256,
    tokens: Callable[[Column], Column] = token_estimate,
    id_col: str = "conv_id",
) -> DataFrame:
    """Return the training windows of all conversations: ``id, part, window, text, n_repeated, n_tokens, loss``.

    ``turns`` has one row a turn: ``turn`` (its number), ``role``, ``text`` and the conversation's id. Running
    sums of tokens cut a conversation into spans of whole turns. Each window holds the conversation's first
    system turn, then up to ``history`` tokens and ``history_turns`` turns from before the span, then the span;
    the first ``n_repeated`` turns are those already seen in an earlier window. A window stays within ``budget``
    tokens, except that a turn is never cut: a longer one has a window of its own. ``loss`` lists the places
    (start and end, in characters of ``text``) of the assistant texts that the window shows first, so each is
    learnt once.

    A conversation is worked on in parts of ``part_turns`` turn numbers, so that a long one is spread over many
    tasks. Turns with equal numbers go by role and text, those without a number come last, and repeated rows
    are turns of their own. Null texts and roles are empty. Rows without an id are one conversation. An empty
    table gives an empty result.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), escaped(role), F.lit(MESSAGE))
    said = turns.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(LAST_PART)).alias("part"),
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        F.length(head).alias("opens"),
        F.concat(head, escaped(text), F.lit(END)).alias("piece"),
    )
    own = said.withColumn("kind", F.lit(2))
    before = said.where((F.pmod("turn", F.lit(part_turns)) >= part_turns - history_turns) & (F.col("role") != "system"))
    before = before.withColumn("part", F.col("part") + 1).withColumn("kind", F.lit(1))
    rows = own.unionByName(before).unionByName(_system_turns(said))
    rows = rows.withColumn("tokens", tokens(F.col("piece")).cast("long") + 1)

    group = ["id", "part"]
    order = ["kind", F.col("turn").isNull(), "turn", "role", "piece"]
    running = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy(*group)
    is_system = F.col("role") == "system"
    cell = F.greatest(F.lit(budget) - F.coalesce(F.sum(F.when(F.col("lead"), F.col("tokens"))).over(everything), F.lit(0)), F.lit(budget // 2)) / 2
    placed = (
        rows.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
        .withColumn("lead", is_system & (F.sum(is_system.cast("int")).over(running) == 1))
        .withColumn("cell", cell.cast("long"))
        .withColumn("start", F.sum("tokens").over(running) - F.col("tokens"))
        .withColumn("all", F.sum("tokens").over(everything))
    )
    # A span holds the turns that start in the same cell, half as long as a window has room; a turn longer than a cell
    # is a span of its own. So a span fits, and only the windows of the next few cells can repeat a turn.
    cell_of = lambda at: F.floor(at / F.col("cell"))
    first = 2 * cell_of(F.col("start")) + (F.col("tokens") > F.col("cell")).cast("long")
    reach = F.when(F.col("lead"), F.col("all")).when(is_system, F.col("start")).otherwise(F.col("start") + history)
    shown = placed.withColumn("first", first).withColumn("window", F.explode(F.sequence("first", F.greatest("first", 2 * cell_of(reach) + 1))))

    span = Window.partitionBy(*group, "window")
    fresh = (F.col("kind") == 2) & (F.col("window") == F.col("first"))
    room = 2 * F.col("cell") - F.sum(F.when(F.col("fresh"), F.col("tokens"))).over(span)
    near = (F.col("span_start") - F.col("start") <= F.least(F.lit(history), "room")) & (F.col("span_place") - F.col("place") <= history_turns)
    kept = (
        shown.withColumn("fresh", fresh)
        .withColumn("room", room)
        .withColumn("span_start", F.min(F.when(F.col("fresh"), F.col("start"))).over(span))
        .withColumn("span_place", F.min(F.when(F.col("fresh"), F.col("place"))).over(span))
        .where(F.col("fresh") | ((F.col("place") < F.col("span_place")) & (F.col("lead") | (~is_system & near))))
    )
    in_text = span.orderBy("fresh", F.col("fresh") | ~F.col("lead"), "place").rowsBetween(Window.unboundedPreceding, 0)
    placed = kept.withColumn("ends", F.sum(F.length("piece")).over(in_text))
    body = F.struct(
        (F.col("ends") - F.length("piece") + F.col("opens")).alias("start"), (F.col("ends") - len(END)).alias("end")
    )
    learnt = F.col("fresh") & (F.col("role") == "assistant")
    return placed.groupBy(*group, "window").agg(
        F.concat_ws("", F.transform(F.array_sort(F.collect_list(F.struct("ends", "piece"))), lambda x: x["piece"])).alias("text"),
        F.count_if(~F.col("fresh")).alias("n_repeated"),
        F.sum("tokens").alias("n_tokens"),
        F.array_sort(F.collect_list(F.when(learnt, body))).alias("loss"),
    )


def _system_turns(said: DataFrame) -> DataFrame:
    """The first system turn of each conversation, once for every later part of it."""
    first = said.where("role = 'system'").groupBy("id").agg(
        F.min_by(F.struct("part", "turn", "role", "opens", "piece"), F.struct(F.col("turn").isNull(), "turn", "piece")).alias("first")
    )
    parts = said.select(F.col("id").alias("of"), F.col("part").alias("later")).distinct()
    carried = parts.join(first, F.col("of").eqNullSafe(F.col("id")) & (F.col("later") > F.col("first.part")))
    return carried.select("id", F.col("later").alias("part"), "first.turn", "first.role", "first.opens", "first.piece", F.lit(0).alias("kind"))


def read_conversations(windows: DataFrame) -> DataFrame:
    """Read the windows back: ``id, turns, learnt, n_chars``, with each conversation's turns (role and text) and the texts under the mask."""
    part = lambda piece, n: unescaped(F.get(F.split(piece, re.escape(MESSAGE), 2), F.lit(n)))
    inner = F.substring("text", F.lit(len(START) + 1), F.length("text") - len(START + END))
    fresh = F.slice(F.split(inner, re.escape(END + START)), F.col("n_repeated").cast("int") + 1, F.length("text"))
    turns = F.transform(fresh, lambda p: F.struct(part(p, 0).alias("role"), part(p, 1).alias("text")))
    under = F.transform("loss", lambda x: unescaped(F.substring(F.col("text"), x["start"] + 1, x["end"] - x["start"])))
    read = windows.select("id", F.struct("part", "window", turns.alias("turns"), under.alias("learnt")).alias("w"), F.length("text").alias("chars"))
    whole = read.groupBy("id").agg(F.array_sort(F.collect_list("w")).alias("w"), F.sum("chars").alias("n_chars"))
    return whole.select("id", F.flatten("w.turns").alias("turns"), F.flatten("w.learnt").alias("learnt"), "n_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read the windows back, and return counts and digests of what was read for each."""
    read = read_conversations(format_conversations(turns))
    spoken = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    learnt = F.concat_ws("", "learnt")
    return read.select(
        F.col("id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        F.col("n_chars").alias("formatted_chars"),
    )
