"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame

from tests.conftest import duck


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def rows_of(df: DataFrame, digits: int = 6):
    out = []
    for r in df.collect():
        d = r.asDict(recursive=True)
        out.append(tuple(_norm(d[c], digits) for c in df.columns))
    return sorted(out, key=_key)


def sql_rows(root: str, sql: str, digits: int = 6):
    con = duck(root)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = [tuple(_norm(v, digits) for v in r) for r in res.fetchall()]
    return names, sorted(rows, key=_key)


def assert_matches(df: DataFrame, root: str, sql: str, digits: int = 6):
    got = rows_of(df, digits)
    names, want = sql_rows(root, sql, digits)
    assert list(df.columns) == names, (df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert _close(a, b, digits), (a, b)


def _close(a, b, digits: int) -> bool:
    """Equal, except that doubles may differ in the last kept digit (summation order)."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1.5 * 10 ** (-digits) * max(1.0, abs(a))
    return a == b
