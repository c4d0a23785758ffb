"""Matrix operators on small hand-made matrices: every plan, every edge case."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tessera import (
    assign_tiles,
    column_support,
    drop_zeros,
    from_rows,
    matmul,
    multiply_add,
    needed_rows,
    partial_products,
    random_pair,
    random_square,
    sum_duplicates,
    to_rows,
    transpose,
)

SCHEMA = "i long, j long, v long"
PLANS = [
    ("outer", {}),
    ("row_block", {"blocks": 3}),
    ("row_block_pruned", {"blocks": 3}),
    ("staged", {"stages": 3}),
    ("staged", {"stages": 3, "shape": 4}),
    ("tiled", {"grid": (4, 4)}),
    ("tiled", {"grid": (2, 3), "shape": 4}),
]

CASES = {
    "golden 4x4 with an empty row": (
        [(0, 0, 1), (0, 2, 2), (1, 1, 3), (3, 0, 4), (3, 3, 5)],
        [(0, 1, 6), (0, 3, 1), (1, 0, 7), (2, 1, 8), (3, 2, 9), (3, 3, 2)],
        [(0, 1, 22), (0, 3, 1), (1, 0, 21), (3, 1, 24), (3, 2, 45), (3, 3, 14)],
    ),
    "empty operand": ([], [(0, 0, 1)], []),
    "no shared inner index": ([(0, 0, 1)], [(1, 0, 1)], []),
    "duplicates add": ([(0, 0, 2), (0, 0, 3)], [(0, 0, 10)], [(0, 0, 50)]),
    "cancellation stays explicit": ([(0, 0, 1), (0, 1, 1)], [(0, 0, 5), (1, 0, -5)], [(0, 0, 0)]),
    "index beyond a declared shape": ([(9, 0, 2)], [(0, 7, 3)], [(9, 7, 6)]),
    "rectangular": ([(0, 0, 1), (0, 2, 2), (1, 1, 3)], [(0, 0, 4), (1, 0, 5), (2, 0, 6)], [(0, 0, 16), (1, 0, 15)]),
    "size 5 on a 4x4 grid": ([(4, 4, 2), (0, 4, 1)], [(4, 4, 3), (4, 0, 7)],
                             [(0, 0, 7), (0, 4, 3), (4, 0, 14), (4, 4, 6)]),
    "exact above 2^53": ([(0, 0, 9007199254740993)], [(0, 0, 1)], [(0, 0, 9007199254740993)]),
    "negative indices and values": ([(-1, 2, -3), (0, 2, 4)], [(2, -5, 2)], [(-1, -5, -6), (0, -5, 8)]),
}


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def cells(df):
    return sorted(tuple(r) for r in df.select("i", "j", "v").collect())


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("strategy,options", PLANS, ids=[f"{s}-{o}" for s, o in PLANS])
def test_every_plan_returns_the_product(spark, name, strategy, options):
    a, b, expected = CASES[name]
    got = matmul(frame(spark, a), frame(spark, b), strategy, **options)
    assert cells(got) == sorted(expected)


@pytest.mark.parametrize("strategy,options", PLANS, ids=[f"{s}-{o}" for s, o in PLANS])
def test_overflow_fails(spark, strategy, options):
    a, b = frame(spark, [(0, 0, 4611686018427387904)]), frame(spark, [(0, 0, 2)])
    with pytest.raises(PySparkException, match="ARITHMETIC_OVERFLOW"):
        matmul(a, b, strategy, **options).collect()


def test_sum_overflow_fails(spark):
    a = frame(spark, [(0, 0, 1), (0, 1, 1)])
    b = frame(spark, [(0, 0, 2**62), (1, 0, 2**62)])
    with pytest.raises(PySparkException, match="ARITHMETIC_OVERFLOW"):
        matmul(a, b, "outer").collect()


def test_grouped_product_keeps_groups_apart(spark):
    a = spark.createDataFrame([(1, 0, 0, 2), (2, 0, 0, 3)], "g long, i long, j long, v long")
    b = spark.createDataFrame([(1, 0, 1, 5), (2, 0, 1, 7)], "g long, i long, j long, v long")
    for strategy in ("outer", "row_block", "row_block_pruned", "staged", "tiled"):
        got = sorted(tuple(r) for r in matmul(a, b, strategy, keys=["g"]).collect())
        assert got == [(1, 0, 1, 10), (2, 0, 1, 21)], strategy


def test_squaring_is_a_safe_self_join(spark):
    a = frame(spark, [(0, 1, 2), (1, 0, 3)])
    assert cells(matmul(a, a, "outer")) == [(0, 0, 6), (1, 1, 6)]


def test_multiply_add_keeps_base_cells(spark):
    c = frame(spark, [(0, 0, 1), (5, 5, 7)])
    got = multiply_add(c, frame(spark, [(0, 0, 2)]), frame(spark, [(0, 0, 3)]))
    assert cells(got) == [(0, 0, 7), (5, 5, 7)]


def test_partial_products_lists_every_pair(spark):
    a = frame(spark, [(0, 0, 2), (0, 0, 2)])
    b = frame(spark, [(0, 1, 0)])
    got = sorted(tuple(r) for r in partial_products(a, b).collect())
    assert got == [(0, 0, 1, 0), (0, 0, 1, 0)]


def test_reshaping_round_trips(spark):
    m = frame(spark, [(0, 2, 1), (0, 1, 4), (0, 2, -1), (3, 0, 5)])
    assert cells(sum_duplicates(m)) == [(0, 1, 4), (0, 2, 0), (3, 0, 5)]
    rows = {r["i"]: [tuple(e) for e in r["entries"]] for r in to_rows(m).collect()}
    assert rows == {0: [(1, 4), (2, 0)], 3: [(0, 5)]}
    assert cells(from_rows(to_rows(m))) == cells(sum_duplicates(m))
    assert cells(from_rows(to_rows(m, as_map=True))) == cells(sum_duplicates(m))
    assert cells(transpose(transpose(m))) == cells(m)
    assert cells(drop_zeros(frame(spark, [(0, 0, 0), (1, 1, 2)]))) == [(1, 1, 2)]


def test_column_support_and_needed_rows(spark):
    a = frame(spark, [(0, 1, 1), (3, 1, 1), (1, 4, 0), (-1, 2, 1)])
    support = sorted(tuple(r) for r in column_support(a, 3).collect())
    assert support == [(0, 1), (1, 4), (2, 2)]
    b = frame(spark, [(1, 0, 1), (1, 0, 1), (2, 5, 1), (7, 7, 7)])
    assert cells(needed_rows(a, b)) == [(1, 0, 1), (1, 0, 1), (2, 5, 1)]


def test_tiles_clamp_indices_beyond_the_shape(spark):
    a, b = frame(spark, [(9, 0, 1), (1, 3, 1)]), frame(spark, [(0, 2, 1)])
    got = sorted(tuple(r) for r in assign_tiles(a, b, (2, 2), 4).select("side", "tile_row", "tile_col", "i").collect())
    assert got == [("A", 0, 1, 1), ("A", 1, 0, 9), ("B", 0, 1, 0)]


def test_seeded_square_matrix(spark):
    m = random_square(spark, 200, 0.05, 42, "L")
    row = m.agg(F.count("*").alias("n"), F.sum("v").alias("s")).first()
    assert (row["n"], row["s"]) == (2014, 10966)
    assert m.agg(F.min("v"), F.max("v")).first() == (1, 10)


def test_generated_cells_do_not_depend_on_partitioning(spark):
    from tessera.operators.generate import square_cells

    spec = spark.range(1).select(F.lit(60).alias("n"), F.lit(0.2).alias("d"), F.lit(7).alias("s"))
    runs = [
        cells(square_cells(spec, [], F.col("n"), F.col("d"), F.col("s"), F.lit("L")).select("i", "j", "v"))
        for _ in range(2)
    ]
    from tessera.operators.generate import draw_cells

    other = draw_cells(spec, [], F.col("n"), F.col("n"), F.col("d"), F.col("s"), F.lit("L"), 10, 1, False,
                       partitions=3)
    assert runs[0] == runs[1] == cells(other)


def test_random_pair_is_conformable(spark):
    left, right = random_pair(spark, 30, 20, 10, 0.3, 5)
    assert left.agg(F.max("i"), F.max("j")).first()[0] < 30
    assert right.agg(F.max("i"), F.max("j")).first()[1] < 10
    assert left.where("v < 1 OR v > 99").count() == 0
    assert cells(matmul(left, right, "tiled", grid=(3, 2))) == cells(matmul(left, right, "outer"))
