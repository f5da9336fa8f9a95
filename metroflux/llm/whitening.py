"""Whitening embeddings: uncorrelated components of unit variance, fitted on the distinct vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.session import checkpoint_root

#: Entries of this size or more count as not finite: they fit no long once they are put on the grid.
TOO_LARGE = float(1 << 40)


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learns. Its size depends on the number of dimensions only."""

    n: int
    #: Sum of the distinct vectors, exact, in each dimension.
    sums: list[int]
    #: Variance along each component, falling, and the components as columns of unit length.
    variances: np.ndarray
    components: np.ndarray
    #: Largest entry of the covariance of the whitened vectors minus the identity, measured over all distinct vectors.
    identity_error: float

    def whitened(self, vectors: np.ndarray, k: int) -> np.ndarray:
        return _centred(vectors, self.n, self.sums) @ (self.components[:, :k] / np.sqrt(self.variances[:k]))


def on_grid(vector: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """``floor(steps * c) + offset`` of each entry, so that vectors equal up to small noise are the same; null where an entry is unusable."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    usable = F.forall(entries, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < TOO_LARGE), F.lit(False)))
    return F.when(usable, F.transform(F.when(usable, entries), lambda c: F.floor(c * steps) + offset))


def _centred(vectors: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Vectors minus the mean. Whole numbers near the mean go first, so that no digits are lost on large offsets."""
    near = [s // n for s in sums]
    return (vectors - np.array(near, np.int64)).astype(float) - np.array([(s - n * m) / n for s, m in zip(sums, near)])


def _matrices(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column(batch.schema.get_field_index("x")).flatten().to_numpy().reshape(-1, dims)


def _second_moments(vectors: DataFrame, dims: int, size: int, project) -> np.ndarray:
    """Sum of ``project(x)' project(x)`` over all vectors: a matrix for each task, added up by Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for x in _matrices(batches, dims):
            y = project(x)
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())], ["at", "value"])

    out = np.zeros(size * size)
    for at, value in vectors.mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value")).collect():
        out[at] = value
    return out.reshape(size, size)


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """A factor G with G G' = a and as many columns as a's rank; up to the order of its rows, G is lower triangular."""
    rest, d = a.copy(), len(a)
    factor = np.zeros((d, d))
    least = d * np.finfo(float).eps * max(a.diagonal().max(initial=0), 0)
    for k in range(d):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            return factor[:, :k]
        factor[:, k] = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(factor[:, k], factor[:, k])
        rest[pivot], rest[:, pivot] = 0, 0
    return factor


def one_sided_jacobi(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of ``factor factor'``.

    Columns are turned against each other in pairs until all are orthogonal. Their squared lengths are then the
    eigenvalues and their directions the eigenvectors. The pairs of one step share no column and turn together.
    """
    g = np.hstack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    places = np.arange(g.shape[1])
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(places) - 1):
            i, j = places[: len(places) // 2], places[: len(places) // 2 - 1 : -1]
            a, b = g[:, i], g[:, j]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            turn = np.abs(ab) > 1e-16 * np.sqrt(aa * bb)
            worst = max(worst, (np.abs(ab[turn]) / np.sqrt(aa * bb)[turn]).max(initial=0))
            zeta = np.divide(bb - aa, 2 * ab, out=np.zeros_like(ab), where=turn)
            t = np.where(turn, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
            c = 1 / np.hypot(1, t)
            g[:, i], g[:, j] = c * a - c * t * b, c * t * a + c * b
            places[1:] = np.roll(places[1:], 1)
        if worst < 1e-15 * len(places):
            break
    lengths = np.sqrt((g * g).sum(0))
    order = np.argsort(-lengths, kind="stable")[: factor.shape[1]]
    return lengths[order] ** 2, g[:, order] / lengths[order]


def fit(vectors: DataFrame, vector_col: str, k: int) -> Whitening | None:
    """Learn ``k`` whitened components (fewer if the vectors span less) of a column of whole-number vectors of equal length.

    Every distinct vector counts once, so copies don't pull the components towards themselves. Tasks send Spark
    one matrix each, of the size of the covariance, to be added up; only the sum reaches the driver. None without
    vectors.
    """
    checkpoint_root(vectors.sparkSession)
    distinct = vectors.where(F.col(vector_col).isNotNull()).select(F.col(vector_col).alias("x")).distinct().checkpoint()
    added = distinct.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("sum"), F.count("*").alias("n"))
    if not (rows := sorted(added.collect())):
        return None
    n, sums, dims = rows[0].n, [r["sum"] for r in rows], len(rows)
    centred = lambda x: _centred(x, n, sums)
    values, components = one_sided_jacobi(pivoted_cholesky(_second_moments(distinct, dims, dims, centred) / n))
    learnt = Whitening(n, sums, values, components, 0.0)
    k = min(k, len(values))
    spread = _second_moments(distinct, dims, k, lambda x: learnt.whitened(x, k)) / n if k else np.eye(0)
    return Whitening(n, sums, values, components, float(np.abs(spread - np.eye(k)).max(initial=0)))


def deviations(vectors: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum over dimensions of ``(n * x - sum) ** 2``, exact; null where it fits no long."""
    near = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], np.int64)
    small = vectors - near
    if (int(np.abs(small).max(initial=0)) + 1) ** 2 * n * n * len(sums) < 1 << 62:
        return ((n * small - rest) ** 2).sum(axis=1).tolist()
    exact = ((n * small.astype(object) - rest.astype(object)) ** 2).sum(axis=1)
    return [v if v < 1 << 63 else None for v in exact]


def whiten(rows: DataFrame, k: int = 16, steps: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Return ``id, component, n, deviation, whitened, explained, identity_error``, a row for each vector and component.

    Vectors are put on a grid (see ``on_grid``) and the components fitted on the distinct ones. ``component`` counts
    from 1 by falling variance, up to ``k``; those without any variance are left out. ``explained`` is the component's
    share of all variance, ``deviation`` the vector's squared distance from the mean times ``n`` squared.

    Vectors that are null or hold null, not finite or very large entries are dropped, and so are those of another
    length than the most common one, and empty ones. Repeated rows give repeated results. A table without usable
    vectors, or with a single distinct one, has no component and gives an empty result.
    """
    schema = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usable = rows.select(F.col(id_col).cast("long").alias("id"), on_grid(F.col(vector_col), steps).alias("x")).where(F.size("x") > 0)
    length = usable.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    usable = usable.where(F.size("x") == (length.length if length else 0))
    model = fit(usable, "x", k)
    if model is None or not len(model.variances):
        return rows.sparkSession.createDataFrame([], schema)
    k, dims = min(k, len(model.variances)), len(model.sums)
    explained = model.variances[:k] / model.variances.sum()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in _matrices([batch], dims):
                one = lambda values: pa.array(np.tile(values, len(x)))
                each = lambda column: column.take(pa.array(np.repeat(np.arange(len(x)), k)))
                yield pa.RecordBatch.from_arrays(
                    [
                        each(batch.column(0)), one(np.arange(1, k + 1, dtype=np.int32)), one(np.full(k, model.n)),
                        each(pa.array(deviations(x, model.n, model.sums), pa.int64())),
                        pa.array(model.whitened(x, k).ravel()), one(explained), one(np.full(k, model.identity_error)),
                    ],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return usable.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet")).withColumnRenamed("id", "vec_id")
