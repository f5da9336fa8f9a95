"""Least-squares fits per group: trend lines, and models of several covariates.

``fit_trend`` fits ``y = slope * x + intercept`` by ordinary least squares over
rows where both values are present. All sums are partial aggregates, so a
group of any size is fitted in one pass without collecting its rows.

``fit_linear`` fits several covariates at once, and ``trend_bands`` gives trend lines an
uncertainty band. Their groups are series of calendar buckets, so a group is as long
as the calendar and fits in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fewest points for which the slope's standard error is defined.
MIN_POINTS = 3


def fit_trend(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """``by..., n, slope, intercept, r2, slope_se`` per group.

    ``n`` counts rows with both values; ``r2`` is the squared correlation and
    ``slope_se`` is ``sqrt((SSR / (n - 2)) / Sxx)``. Groups with fewer than
    three points or no spread in ``x`` get NULL fits.
    """
    yc, xc = F.col(y).cast("double"), F.col(x).cast("double")
    stats = df.groupBy(*by).agg(
        F.regr_count(yc, xc).alias("n"),
        F.regr_slope(yc, xc).alias("slope"),
        F.regr_intercept(yc, xc).alias("intercept"),
        F.regr_r2(yc, xc).alias("r2"),
        F.regr_sxx(yc, xc).alias("sxx"),
        F.regr_syy(yc, xc).alias("syy"),
        F.regr_sxy(yc, xc).alias("sxy"),
    )
    ok = (F.col("n") >= MIN_POINTS) & (F.col("sxx") > 0)
    ssr = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    se = F.sqrt(ssr / (F.col("n") - 2) / F.col("sxx"))
    return stats.select(
        *by,
        F.col("n").cast("long").alias("n"),
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok, F.col("r2")).alias("r2"),
        F.when(ok, se).alias("slope_se"),
    )


# Covariates count as dependent when a direction of their standardised values is shorter than this.
DEPENDENT = 1e-10


def least_squares(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, float] | None:
    """Estimates and standard errors (intercept first) and r2; None where the fit is not determined."""
    n, terms = len(y), x.shape[1] + 1
    if n <= terms or (np.ptp(x, axis=0) == 0).any():
        return None
    means, centred = x.mean(axis=0), x - x.mean(axis=0)
    scale = np.linalg.norm(centred, axis=0)
    u, lengths, v = np.linalg.svd(centred / scale, full_matrices=False)
    if lengths[-1] < DEPENDENT:
        return None
    inverse = v.T / lengths / scale[:, None]
    from_mean = y - y.mean()
    slopes = inverse @ (u.T @ from_mean)
    unexplained, total = np.sum((from_mean - centred @ slopes) ** 2), np.sum(from_mean**2)
    variance = np.append(1 / n + np.sum((means @ inverse) ** 2), np.sum(inverse**2, axis=1)) * unexplained / (n - terms)
    return np.append(y.mean() - means @ slopes, slopes), np.sqrt(variance), 1 - unexplained / total if total else np.nan


def fit_linear(df: DataFrame, xs: Sequence[str], y: str, by: Sequence[str]) -> DataFrame:
    """``by..., term, n, coefficient, std_error, r2``: a row for the intercept and each covariate of every group.

    Only rows with all values count. Groups with too few rows for a residual variance, or
    with a covariate that is constant or depends on the others, get NULL estimates.
    """
    by, xs = list(by), list(xs)
    values = df.select(*by, *[F.col(c).cast("double").alias(c) for c in (*xs, y)]).dropna(subset=[*xs, y])
    keys = ", ".join(f"{c} {t}" for c, t in values.select(*by).dtypes)

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = least_squares(rows[xs].to_numpy(), rows[y].to_numpy())
        estimates, errors, r2 = found or (None, None, None)
        terms = pd.DataFrame({"term": ["intercept", *xs], "n": len(rows), "coefficient": estimates, "std_error": errors, "r2": r2})
        return terms.assign(**dict(zip(by, key)))[[*by, *terms.columns]]

    return values.groupBy(*by).applyInPandas(fit, f"{keys}, term string, n long, coefficient double, std_error double, r2 double")


def refitted_heights(x: np.ndarray, y: np.ndarray, at: np.ndarray, draws: int, rng: np.random.Generator) -> np.ndarray:
    """Heights at ``at`` of lines refitted to as many points drawn with replacement, one row for each draw.

    A draw is a set of weights, so all draws are fitted together from weighted sums. Draws without spread in ``x`` are left out.
    """
    n = len(x)
    times = rng.multinomial(n, np.full(n, 1 / n), size=draws)
    drawn = times > 0
    times = times[np.where(drawn, x, -np.inf).max(axis=1) > np.where(drawn, x, np.inf).min(axis=1)]
    from_x, from_y = x - x.mean(), y - y.mean()
    times = times.astype(float)
    mean_x, mean_y = times @ from_x / n, times @ from_y / n
    slope = (times @ (from_x * from_y) / n - mean_x * mean_y) / (times @ from_x**2 / n - mean_x**2)
    return y.mean() + mean_y[:, None] + slope[:, None] * (at - x.mean() - mean_x[:, None])


def trend_bands(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str],
    level: float = 0.95,
    points: int = 100,
    draws: int = 1000,
    min_points: int = 20,
    seed: int = 17,
) -> DataFrame:
    """``by..., step, x, fit, lower, upper``: each group's trend line with its bootstrap band, at ``points`` places.

    The places are evenly spaced from the smallest to the largest ``x``. The band holds the middle ``level`` of the
    heights of ``draws`` refits. Groups with fewer than ``min_points`` complete rows, or without spread in ``x``, have
    no rows. Draws depend on ``seed`` and the group only, so the order of rows doesn't matter.
    """
    by = list(by)
    values = df.select(*by, F.col(x).cast("double").alias("__x"), F.col(y).cast("double").alias("__y")).dropna(subset=["__x", "__y"])
    keys = ", ".join(f"{c} {t}" for c, t in values.select(*by).dtypes)
    columns = [*by, "step", "x", "fit", "lower", "upper"]

    def band(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["__x", "__y"])
        xs, ys = rows["__x"].to_numpy(), rows["__y"].to_numpy()
        if len(xs) < min_points or xs[0] == xs[-1]:
            return pd.DataFrame(columns=columns, dtype=object)
        at = np.linspace(xs[0], xs[-1], points)
        rng = np.random.default_rng([seed, zlib.crc32(repr(key).encode())])
        tail = (1 - level) / 2
        lower, upper = np.quantile(refitted_heights(xs, ys, at, draws, rng), [tail, 1 - tail], axis=0)
        slope = np.sum((xs - xs.mean()) * (ys - ys.mean())) / np.sum((xs - xs.mean()) ** 2)
        line = {"step": np.arange(points), "x": at, "fit": ys.mean() + slope * (at - xs.mean()), "lower": lower, "upper": upper}
        return pd.DataFrame(line).assign(**dict(zip(by, key)))[columns]

    # Groups are few bytes but much work: a fixed number of partitions keeps them from being put into one task.
    spread = values.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, *by)
    return spread.groupBy(*by).applyInPandas(band, f"{keys}, step int, x double, fit double, lower double, upper double")
