"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import pandas as pd


def _norm(x):
    if x is None:
        return None
    if isinstance(x, float):
        if math.isnan(x):
            return None
        return round(x, 9)
    if hasattr(x, "item"):
        return _norm(x.item())
    if isinstance(x, pd.Timestamp):
        return x.to_pydatetime().replace(tzinfo=None)
    if isinstance(x, (list, tuple)):
        return tuple(_norm(y) for y in x)
    if isinstance(x, dict):
        return tuple(_norm(v) for v in x.values())
    if hasattr(x, "asDict"):
        return tuple(_norm(v) for v in x)
    return x


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, con, sql: str, rel_tol: float = 1e-9):
    """The Spark frame and the DuckDB statement return the same multiset of rows."""
    cols, expected = rows_of_duck(con, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = rows_of_spark(spark_df)
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        for gv, ev in zip(g, e):
            if isinstance(gv, float) or isinstance(ev, float):
                assert gv is not None and ev is not None and math.isclose(gv, ev, rel_tol=rel_tol, abs_tol=1e-12), (g, e)
            else:
                assert gv == ev, (g, e)
