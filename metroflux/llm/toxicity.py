"""Toxic passages as maximum-scoring segments of token log-odds."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.llm.text import map_texts, text_bytes, words

#: Words count by their first bytes, so that inflected forms of a stem share their evidence.
STEM_BYTES = 6

#: Stems are counted in this many hashed buckets, which bounds what is sent to the driver and to the workers.
BUCKETS = 1 << 18

#: Labelled documents that the model learns from at most: those with the smallest hashes of their ids.
MAX_LABELLED = 20_000

#: Parts of the labelled documents. Each is scored with the log-odds of the others when the calibration is fitted.
FOLDS = 4


class Model(NamedTuple):
    """Token log-odds, one table for each fold left out and last the one of all, and the calibration."""

    odds: np.ndarray
    weights: np.ndarray


def buckets(text: bytes) -> np.ndarray:
    stems = [w[:STEM_BYTES] for w in words(text)]
    return np.fromiter(map(zlib.crc32, stems), np.int64, len(stems)) % BUCKETS


def token_log_odds(counts: np.ndarray, prior: float, toxic_share: float = 0.05) -> np.ndarray:
    """Log-odds of each bucket in a toxic passage against clean text, from counts (2, BUCKETS) in clean and toxic documents.

    The Dirichlet priors give each token ``prior`` occurrences, dealt to the classes by
    their sizes. That alone is no evidence, so rare tokens stay near 0. A toxic passage
    is clean text but for ``toxic_share`` of its words: ordinary words count slightly
    against it, as segments need to end.
    """
    share = counts.sum(axis=1, keepdims=True) / counts.sum()
    clean, toxic = (counts + prior * share) / share
    return np.log(1 - toxic_share + toxic_share * toxic / clean)


def best_segments(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal scoring segments as (score, start, end), in one pass over the tokens.

    Runs of positive scores are candidates; each joins earlier ones while that raises
    the total over what any part of it has.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive = np.concatenate([[False], scores > 0, [False]])
    edges = np.flatnonzero(positive[1:] != positive[:-1])
    kept: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, start, end, nearest candidate with a smaller sum before
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        left, right = sums[start], sums[end]
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][0] >= left:
                j = kept[j][4]
            if j < 0 or kept[j][1] >= right:
                kept.append((left, right, start, end, j))
                break
            left, start = kept[j][0], kept[j][2]
            del kept[j:]
    return [(right - left, start, end) for left, right, start, end, _ in kept]


def evidence(tokens: np.ndarray, odds: np.ndarray) -> tuple[list[float], list[tuple[float, int, int]]]:
    """What the calibration weighs, and the segments.

    Scores of chance segments follow an extreme-value law: among n tokens, n * exp(-S)
    segments with log-odds of S or more are expected. So the best score counts against
    log n. The segments that chance gives less often than two in three starts add their
    sum, their density and their number.
    """
    if not len(tokens):
        return [0.0] * 5, []
    segments = best_segments(odds[tokens])
    scores = np.array([s for s, _, _ in segments] or [0.0])
    clear = scores[scores > 0.5]
    size = np.log(len(tokens) + 1.0)
    values = [scores.max() - size, np.log1p(clear.sum()), 100 * clear.sum() / len(tokens), size, np.log1p(len(clear))]
    return list(map(float, values)), segments


def calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression with a weak ridge, by Newton's method; the constant comes last."""
    x = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([0.1] * features.shape[1] + [1e-3])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - ridge @ weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
    return weights


def learn(docs: DataFrame, labels: DataFrame, prior: float = 5.0, max_labelled: int = MAX_LABELLED, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model | None:
    """Fit the model on labelled documents; None when the labels do not hold both classes."""
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("_label"))
    known = known.orderBy(F.xxhash64("_id"), "_id").limit(max_labelled)
    fold = F.pmod(F.xxhash64(F.lit(3), "_id"), F.lit(FOLDS)).cast("int")
    rows = docs.join(F.broadcast(known), F.col(id_col) == F.col("_id")).select((F.col("_label") * FOLDS + fold).alias("part"), F.col(text_col).alias("text"))

    def count(parts, texts):
        sums: dict[int, np.ndarray] = {}
        for part, text in zip(parts, texts):
            sums[part] = sums.get(part, 0) + np.bincount(buckets(text), minlength=BUCKETS)
        for part, n in sums.items():
            at = np.flatnonzero(n)
            yield part, at.tolist(), n[at].tolist()

    counts = np.zeros((2, FOLDS, BUCKETS))
    found = map_texts(rows, "part", "text", "part int, buckets array<int>, counts array<long>", count)
    found = found.select("part", F.explode(F.arrays_zip("buckets", "counts")).alias("x")).groupBy("part", "x.buckets").agg(F.sum("x.counts").alias("n"))
    table = found.toArrow()
    part = table["part"].to_numpy()
    counts[part // FOLDS, part % FOLDS, table["buckets"].to_numpy()] = table["n"].to_numpy()
    if not counts.sum(axis=(1, 2)).all():
        return None
    everything = counts.sum(axis=1)
    odds = np.array([token_log_odds(everything - counts[:, k], prior) for k in range(FOLDS)] + [token_log_odds(everything, prior)], np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(odds)

    def weigh(parts, texts):
        for part, text in zip(parts, texts):
            yield part // FOLDS, evidence(buckets(text), shared.value[part % FOLDS])[0]

    seen = map_texts(rows, "part", "text", "label int, evidence array<double>", weigh).toArrow()
    return Model(odds[-1], calibrate(np.array(seen["evidence"].to_pylist()), seen["label"].to_numpy()))


def score(text: bytes, model: Model | None) -> tuple[float, list[dict]]:
    if model is None:
        return 0.0, []
    tokens = buckets(text)
    found, segments = evidence(tokens, model.odds)
    chance = np.log(len(tokens) + 1.0)
    passages = [{"start": a, "words": b - a, "score": float(s)} for s, a, b in segments if s > chance]
    return float(1 / (1 + np.exp(-np.clip(np.dot([*found, 1.0], model.weights), -30, 30)))), passages


def score_toxicity(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id, score, passages`` for every document.

    ``score`` estimates the probability that the text is toxic. ``passages`` are the
    segments that chance would not give: first word, number of words, and score.
    Null texts score like empty ones, repeated rows get equal results, and without a
    model every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = "id long, score double, passages array<struct<start:int,words:int,score:double>>"
    return map_texts(docs, id_col, text_col, schema, lambda ids, texts: ((i, *score(t, shared.value)) for i, t in zip(ids, texts)))


def drop_toxic(docs: DataFrame, model: Model | None, limit: float = 0.7, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that score less than ``limit``."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([score(t, shared.value)[0] < limit for t in text_bytes(batch.column(place))], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of all documents whose labels are for measuring only."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, by a model that never sees the held-out third's labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out())
    scored = score_toxicity(docs, learn(docs, labels))
    return scored.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")
