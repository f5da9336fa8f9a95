"""A training corpus from raw documents: filtered, deduplicated, decontaminated and mixed.

Each stage takes ``(spark, docs, root)``, with the documents that the stage before it
kept, and returns a DataFrame. ``run`` stores each stage's result before the next one
reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.llm import decontaminate, line_dedup, simhash_dedup, source_mix, toxicity
from metroflux.llm.bloom import without
from metroflux.llm.row_keys import with_row_key
from metroflux.session import stage_path

#: Column that tells all rows apart, as ids may be missing or repeated. The first stage adds it and the last drops it.
ROW = "_document_row"


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with ROW, also where the first stage was left out."""
    return docs if ROW in docs.columns else with_row_key(docs, ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds toxic. Without labels of both kinds, all stay."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~toxicity.held_out())
    return toxicity.drop_toxic(docs.withColumn(ROW, F.monotonically_increasing_id()), toxicity.learn(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of all equal and similar lines. Documents stay, if need be with an empty text."""
    found, removed = line_dedup.dedup_lines(docs)
    size = F.when(F.col(removed) > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", size).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id (none comes last); empty texts are one group."""
    docs = keyed(docs)
    groups = simhash_dedup.simhash_groups(docs, id_col=ROW).select(F.col("id").alias(ROW), "component")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW)
    kept = groups.join(docs.select(ROW, "doc_id"), ROW).groupBy("component").agg(F.min(order).alias("first")).select(f"first.{ROW}")
    return without(docs, groups.join(kept, ROW, "left_anti"), ROW)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    docs = keyed(docs)
    hits = decontaminate.benchmark_hits(docs, spark.read.parquet(f"{root}/benchmark.parquet"), id_col=ROW)
    return without(docs, hits.where(F.size("hits") > 0).select(F.col("id").alias(ROW)), ROW)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the mix takes, in its order, with the number of words taken (repeats counted).

    It adds ``taken`` and ``virtual_finish``, in place of columns that already have these names.
    """
    docs = keyed(docs).drop("taken", "virtual_finish")
    mix = source_mix.mix_sources(docs, source_mix.word_count(), [3, 1, 2], row_col=ROW).where("taken > 0")
    return docs.join(mix.select(ROW, "taken", "virtual_finish"), ROW).orderBy("virtual_finish", "doc_id").drop(ROW)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = stage_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
