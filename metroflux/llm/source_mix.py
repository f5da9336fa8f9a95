"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroflux.llm.text import WORD

#: Parts that each source's shuffled queue is summed in; their totals are added up first, so no source needs one task.
QUEUE_PARTS = 4096


def source_targets(sources: DataFrame, weights: list[float], budget_share: float, max_repeats: float) -> DataFrame:
    """Return ``source, source_size, target`` from ``source, source_size``.

    Sources in code point order (null last) get ``weights`` in turn. The budget,
    ``budget_share`` of all sizes, is dealt by weight; a source takes at most
    ``max_repeats`` times its size, and what it cannot take goes to the others by weight.
    """
    everyone = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(everyone) - 1, F.lit(len(weights))).cast("int") + 1)
    # Sources fill up in the order of limit / weight. Where the level at which all others share the rest is first
    # below a source's own, that level holds for it and for all after it.
    filling = Window.orderBy("fills_at", "limit", F.col("source").isNull(), "source")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (
        sources.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(budget_share)))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(everything)["level"])
    )
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return level.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    size: F.Column,
    weights: list[float],
    budget_share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    source_col: str = "source",
    row_col: str | None = None,
) -> DataFrame:
    """Return ``id, size, source_size, target, taken, virtual_finish`` for every document, in the order of the mix.

    Each source queues its documents in a shuffled order that depends on ids and
    ``seed`` only, so reruns agree; a source whose target exceeds its size queues them
    again. A document's virtual finish time is its source's running size up to its
    end, divided by the source's target. With the targets as weights the budget is
    used up at time 1, where the mix ends: a document in progress is taken up to there.
    ``taken`` counts repeats; ``virtual_finish`` is that of the first turn.

    Null sources are one source, the last. Documents without an id or with equal ids
    queue one after the other. Documents of size 0 take nothing. ``row_col``, a column
    that tells such documents apart, is returned too and settles their order.
    """
    row = [row_col] if row_col else []
    queued = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("queue"),
        size.cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("turn"),
        *row,
    ).withColumn("part", F.pmod("turn", F.lit(QUEUE_PARTS)).cast("int"))
    parts = queued.groupBy("queue", "source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    targets = source_targets(sizes, weights, budget_share, max_repeats)
    targets = targets.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("queue"), "source_size", "target")
    starts = parts.select("queue", "part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("start")).join(targets, "queue")
    turns = Window.partitionBy("queue", "part").orderBy("turn", "id", "size", *row).rowsBetween(Window.unboundedPreceding, 0)
    ends = queued.join(starts, ["queue", "part"]).withColumn("end", F.col("start") + F.sum("size").over(turns))
    until = F.round("target").cast("long")
    served = lambda end: F.greatest(F.lit(0), F.least(F.col("size"), until - end + F.col("size")))
    repeats = range(int(-(-max_repeats // 1)))
    return ends.select(
        "id",
        *row,
        "size",
        "source_size",
        "target",
        sum((served(F.col("end") + F.col("source_size") * n) for n in repeats), F.lit(0)).cast("long").alias("taken"),
        F.coalesce(F.try_divide("end", "target"), F.lit(0.0)).alias("virtual_finish"),
    ).orderBy("virtual_finish", "id")


def word_count(text_col: str = "text") -> F.Column:
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document a mix of all sources takes, with source weights 3, 1, 2 in turn."""
    mix = mix_sources(spark.read.parquet(f"{root}/documents.parquet"), word_count(), [3, 1, 2])
    return mix.withColumnRenamed("id", "doc_id")
