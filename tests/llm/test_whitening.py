import math

import numpy as np
import pytest

from metroflux.llm.whitening import deviations, one_sided_jacobi, pivoted_cholesky, whiten
from tests.conftest import data_root

SCHEMA = "vec_id long, embedding array<float>, label int, x string, n long, component double"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x", 3, 0.5) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def usable(v):
    return v and all(c is not None and math.isfinite(c) for c in v)


def check(rows, vectors, dims):
    """Compare with NumPy's eigenvectors of the covariance of the distinct vectors."""
    x = {i: tuple(math.floor(64 * c) + 1_000_000 for c in v) for i, v in vectors.items() if usable(v) and len(v) == dims}
    fit = np.array(sorted(set(x.values())), float)
    n, sums = len(fit), [sum(col) for col in zip(*set(x.values()))]
    centred = fit - fit.mean(0)
    e, u = np.linalg.eigh(centred.T @ centred / n)
    e, u = e[::-1], u[:, ::-1]
    got = {}
    for r in rows:
        got.setdefault(r.component, []).append(r)
    assert set(got) == set(range(1, min(16, int((e > 1e-9 * e[0]).sum())) + 1))
    for c, of in got.items():
        assert sorted(r.id for r in of) == sorted(x)
        mine = np.array([r.whitened for r in of])
        want = np.array([(np.array(x[r.id]) - fit.mean(0)) @ u[:, c - 1] / math.sqrt(e[c - 1]) for r in of])
        assert min(np.abs(mine - want).max(), np.abs(mine + want).max()) < 1e-6
        for r in of:
            assert r.n == n and r.deviation == sum((n * a - s) ** 2 for a, s in zip(x[r.id], sums))
            assert r.explained == pytest.approx(e[c - 1] / e.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_components_match_numpy(spark):
    r = np.random.default_rng(3)
    plain = (r.normal(size=(300, 20)) * np.linspace(3, 0.4, 20)).round(3).tolist()
    odd = [None, [], [None] * 20, [1.0] * 19, [*plain[0][:19], math.nan], [*plain[0][:19], math.inf], [0.0] * 20]
    vectors = dict(enumerate([*plain, *odd, *plain[:1] * 50]))
    check(whiten(table(spark, vectors.values())).collect(), vectors, 20)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_of_embeddings(spark, folder):
    rows = spark.read.parquet(f"{data_root(folder)}/embeddings.parquet").dropDuplicates(["vec_id"]).cache()
    vectors = {r.vec_id: r.embedding for r in rows.collect()}
    check(whiten(rows).collect(), vectors, max(len(v) for v in vectors.values() if v))


def test_few_dimensions_and_few_vectors(spark):
    flat = {i: [float(i), 2.0 * i, 5.0] for i in range(9)}
    check(whiten(table(spark, flat.values())).collect(), flat, 3)
    assert whiten(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whiten(table(spark, [None, []])).count() == 0
    assert whiten(table(spark, [[1.0]]).limit(0)).count() == 0


def test_factor_and_rotation():
    r = np.random.default_rng(5)
    for rank in (1, 2, 7, 12):
        g = r.normal(size=(12, rank)) * 10.0 ** -np.arange(rank)
        factor = pivoted_cholesky(g @ g.T)
        assert np.allclose(factor @ factor.T, g @ g.T, rtol=0, atol=1e-13 * (g @ g.T).max())
        values, vectors = one_sided_jacobi(factor)
        assert np.allclose((vectors * values) @ vectors.T, g @ g.T) and np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-7)


def test_large_deviations_are_exact_or_null():
    assert deviations(np.array([[10**6, 5]]), 10**7, [3, 4]) == [None]
    assert deviations(np.array([[2, 5], [4, 5]]), 2, [6, 10]) == [4, 4]
    big = 3_000_000_000
    assert deviations(np.array([[1, 0]]), big, [0, 0]) == [big**2 if big**2 < 1 << 63 else None]
