"""Bootstrap bands of trend lines on data whose spread is known."""

import numpy as np
import pytest

from metroflux.operators.regression import refitted_heights, trend_bands


def points(spark, rows):
    return spark.createDataFrame(rows, "g string, x double, y double")


def noisy(g, n, seed, spread=2.0):
    r = np.random.default_rng(seed)
    return [(g, float(x), float(3 * x + 5 + e)) for x, e in zip(r.uniform(0, 10, n), r.normal(0, spread, n))]


def test_band_has_the_width_that_theory_gives(spark):
    rows = noisy("a", 400, 1)
    band = sorted(trend_bands(points(spark, rows), "x", "y", ["g"]).collect(), key=lambda r: r.step)
    x, y = np.array(rows)[:, 1].astype(float), np.array(rows)[:, 2].astype(float)
    slope, intercept = np.polyfit(x, y, 1)
    error = np.sqrt(np.sum((y - slope * x - intercept) ** 2) / (len(x) - 2))
    assert [r.step for r in band] == list(range(100)) and (band[0].x, band[-1].x) == (x.min(), x.max())
    for r in band:
        assert r.fit == pytest.approx(slope * r.x + intercept)
        assert r.lower < r.fit < r.upper
        half = 1.96 * error * np.sqrt(1 / len(x) + (r.x - x.mean()) ** 2 / np.sum((x - x.mean()) ** 2))
        assert r.upper - r.lower == pytest.approx(2 * half, rel=0.2)


def test_refits_equal_fits_of_repeated_points():
    r = np.random.default_rng(4)
    x, y, at = r.normal(size=25), r.normal(size=25), np.array([-1.0, 0.0, 2.0])
    heights = refitted_heights(x, y, at, 50, np.random.default_rng(9))
    times = np.random.default_rng(9).multinomial(25, np.full(25, 1 / 25), size=50)
    for height, t in zip(heights, times):
        assert np.polyval(np.polyfit(np.repeat(x, t), np.repeat(y, t), 1), at) == pytest.approx(height)


def test_rows_in_any_order_and_scale(spark):
    rows = noisy("a", 60, 2) + noisy("b", 30, 3)
    band = lambda rows, **o: {(r.g, r.step): (r.fit, r.lower, r.upper) for r in trend_bands(points(spark, rows).repartition(3), "x", "y", ["g"], **o).collect()}
    one = band(rows)
    assert band(rows[::-1]) == one and band(rows, seed=1) != one
    tenfold = band([(g, x, 10 * y) for g, x, y in rows])
    assert all(tenfold[k] == pytest.approx([10 * v for v in one[k]]) for k in one)


def test_groups_without_a_line(spark):
    """Too few points, no spread, missing values; and one point apart from all others, which many draws miss."""
    apart = [("apart", 1.0, float(n)) for n in range(24)] + [("apart", 2.0, 3.0)]
    rows = noisy("few", 19, 5) + [("flat", 1.0, float(n)) for n in range(30)] + [("null", None, 1.0)] * 30 + apart
    band = trend_bands(points(spark, rows), "x", "y", ["g"]).collect()
    assert {r.g for r in band} == {"apart"} and all(np.isfinite([r.lower, r.upper]).all() for r in band)
