"""Random small matrices: every plan against NumPy's dense product, and algebraic identities."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera import STRATEGIES, matmul, transpose

entries = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(-9, 9)), max_size=25)


def dense(rows, n=6):
    m = np.zeros((n, n), dtype=np.int64)
    for i, j, v in rows:
        m[i, j] += v
    return m


def support(a_rows, b_rows):
    cols = {}
    for i, x, _ in a_rows:
        cols.setdefault(x, set()).add(i)
    out = set()
    for x, k, _ in b_rows:
        for i in cols.get(x, ()):
            out.add((i, k))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=entries, b=entries, strategy=st.sampled_from(STRATEGIES), grid=st.integers(1, 4))
def test_plans_match_dense_product(spark, a, b, strategy, grid):
    fa = spark.createDataFrame(a, "i long, j long, v long")
    fb = spark.createDataFrame(b, "i long, j long, v long")
    got = {(r["i"], r["j"]): r["v"] for r in
           matmul(fa, fb, strategy, blocks=grid, stages=grid, grid=(grid, grid + 1)).collect()}
    expected = dense(a) @ dense(b)
    assert set(got) == support(a, b)
    for (i, k), v in got.items():
        assert v == expected[i, k]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=entries, b=entries)
def test_identity_and_transpose_laws(spark, a, b):
    fa = spark.createDataFrame(a, "i long, j long, v long")
    fb = spark.createDataFrame(b, "i long, j long, v long")
    eye = spark.createDataFrame([(k, k, 1) for k in range(6)], "i long, j long, v long")
    summed = {}
    for i, j, v in a:
        summed[(i, j)] = summed.get((i, j), 0) + v
    assert {(r["i"], r["j"]): r["v"] for r in matmul(fa, eye, "tiled").collect()} == summed
    ab_t = {(r["i"], r["j"], r["v"]) for r in transpose(matmul(fa, fb, "outer")).collect()}
    bt_at = {(r["i"], r["j"], r["v"]) for r in matmul(transpose(fb), transpose(fa), "row_block").collect()}
    assert ab_t == bt_at
