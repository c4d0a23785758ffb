"""Sparse matrix products ``C = A x B`` by five interchangeable plans.

``C[i, k]`` is the sum of ``a.v * b.v`` over entries ``a`` of A and ``b`` of B
with ``a.j = b.i``.  Every entry counts, so repeated entries add; a cell exists
iff it has at least one term, and a cell whose terms cancel stays as an
explicit 0.  Arithmetic is exact in 64 bits and fails on overflow.  All plans
return the same rows; they differ in what they replicate and shuffle:

``outer``
    Join A and B on the inner index, then sum per output cell.  No
    replication.
``row_block``
    Deal rows of A to ``blocks`` row blocks and copy every entry of B to every
    block; join on (block, inner index).
``row_block_pruned``
    Like ``row_block``, but a block only receives the rows of B whose index is
    a column that block of A occupies (a semi-join reduction).
``staged``
    Cut the inner index into ``stages`` bands and multiply band by band,
    storing each band's partial sums to bound the working set.
``tiled``
    Copy A along grid rows and B along grid columns of a 2-D tile grid and
    finish each tile with a local join on (tile, inner index).  A hot inner
    index is spread over all tiles of its grid.

A key column may be held by one operand only.  The other one then serves all groups of that
column without being copied: many matrices B can be multiplied by one A.

Every join first counts the terms of each inner index and splits those with many of them over
several tasks (see ``balance``), so a hot index costs copies of its few entries, not a slow task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import band, block_of, exact_mul
from tessera.operators._common import Param, group_keys, held, param, summed, ungroup, with_own_shape, with_shape
from tessera.operators.balance import join_by_terms, join_for_cells, spread_terms
from tessera.session import BROADCAST_MAX_BYTES, is_small, scratch_dir

STRATEGIES = ("tiled", "outer", "row_block", "row_block_pruned", "staged")


def _left(a: DataFrame, keys: list[str], *extra) -> DataFrame:
    return a.select(*held(keys, a), *extra, F.col("i").alias("_i"), F.col("j").alias("_x"), F.col("v").alias("_av"))


def _right(b: DataFrame, keys: list[str], *extra) -> DataFrame:
    return b.select(*held(keys, b), *extra, F.col("i").alias("_x"), F.col("j").alias("_k"), F.col("v").alias("_bv"))


def _cells(terms: DataFrame, keys: list[str], layout: Sequence[str] = ()) -> DataFrame:
    """Sum joined pairs per output cell.

    ``layout`` columns (tile or block) are functions of the cell, so keeping
    them in the grouping does not change the result.
    """
    t = terms.select(*keys, *layout, F.col("_i").alias("i"), F.col("_k").alias("j"),
                     exact_mul(F.col("_av"), F.col("_bv")).alias("v"))
    return summed(t, [*keys, *layout]).select(*keys, "i", "j", "v")


def join_on_inner(left: DataFrame, right: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Join rows keyed by the inner index ``_x`` within each group, hot indices spread over many tasks."""
    return join_by_terms(left, right, [*held(keys, left, right), "_x"])


def partial_products(a: DataFrame, b: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every term before summing: ``(i, j = inner index, k, v = a.v * b.v)``, one row per pair."""
    keys = list(keys)
    t = join_on_inner(_left(a, keys), _right(b, keys), keys)
    return t.select(*keys, F.col("_i").alias("i"), F.col("_x").alias("j"), F.col("_k").alias("k"),
                    exact_mul(F.col("_av"), F.col("_bv")).alias("v"))


def matmul_outer(a: DataFrame, b: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pair column ``j`` of A with row ``j`` of B and sum per output cell.

    Partial aggregation combines each task's terms per output cell before the
    shuffle on the cell.
    """
    keys = list(keys)
    terms, place = join_for_cells(_left(a, keys), _right(b, keys), [*held(keys, a, b), "_x"])
    return _cells(terms, keys, place)


def multiply_with_small(a: DataFrame, b: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Product with a B that every task holds whole, as row vectors; A stays where it is.

    Each entry of A meets its row of B in a hash table, so only the cells of C are shuffled.
    """
    keys = list(keys)
    rows = _right(b, keys).groupBy(*held(keys, b), "_x").agg(F.collect_list(F.struct("_k", "_bv")).alias("_row"))
    terms = _left(a, keys).join(F.broadcast(rows), [*held(keys, a, b), "_x"])
    return _cells(terms.select(*keys, "_i", "_av", F.inline("_row")), keys)


def matmul_row_block(
    a: DataFrame, b: DataFrame, blocks: Param = 16, keys: Sequence[str] = (), broadcast: bool = False
) -> DataFrame:
    """Row blocks of A and C; every block sees all of B.

    Row ``i`` of A belongs to block ``i mod blocks``; each entry of B is copied
    to every block, so B is shipped ``blocks`` times.  With ``broadcast``, a B of at most ``BROADCAST_MAX_BYTES`` is instead
    sent whole to every task, and the blocks are the partitions that A already has.
    """
    if broadcast and is_small(b.select(*held(keys, b), "i", "j", "v"), BROADCAST_MAX_BYTES // 24):
        return multiply_with_small(a, b, keys)
    keys, nb = list(keys), F.greatest(param(blocks), F.lit(1))
    left = _left(a, keys, block_of(F.col("i"), nb).alias("_blk"))
    right = _right(b, keys, F.explode(F.sequence(F.lit(0), nb - 1)).alias("_blk"))
    terms, place = join_for_cells(left, right, [*held(keys, a, b), "_blk", "_x"], (left, _right(b, keys)))
    return _cells(terms, keys, ["_blk", *place])


def matmul_row_block_pruned(a: DataFrame, b: DataFrame, blocks: Param = 16, keys: Sequence[str] = ()) -> DataFrame:
    """Row blocks of A and C; a block receives only the rows of B its columns need.

    The column support of each block (distinct ``(block, j)`` of A) is joined to
    B on the inner index, which sends row ``x`` of B to block ``p`` only if
    block ``p`` of A has an entry in column ``x``.
    """
    keys, nb = list(keys), F.greatest(param(blocks), F.lit(1))
    left = _left(a, keys, block_of(F.col("i"), nb).alias("_blk"))
    both = held(keys, a, b)
    support = left.select(*both, "_blk", "_x").distinct()
    right = _right(b, keys).join(support, [*both, "_x"])
    terms, place = join_for_cells(left, right, [*held(keys, a, b), "_blk", "_x"], (left, _right(b, keys)))
    return _cells(terms, keys, ["_blk", *place])


def matmul_tiled(
    a: DataFrame,
    b: DataFrame,
    grid: tuple[Param, Param] = (4, 4),
    shape: Param | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """2-D tiles: copy A along grid rows and B along grid columns, finish each tile locally.

    An entry ``(i, x)`` of A goes to every tile ``(band(i), c)`` and an entry
    ``(x, k)`` of B to every tile ``(r, band(k))``, so each term meets once, on
    the tile of its output cell.  The join key ``(tile, x)`` spreads a hot inner
    index over the whole grid.  Indices beyond ``shape`` land on edge tiles.

    If one A serves several groups, each has a grid and shape of its own, which B holds.  An entry of A then only goes
    to tiles where a row of B awaits it, so A is never copied whole to every group.

    With ``spark.sql.requireAllClusterKeysForCoPartition`` set to false, both operands are shuffled by tile alone.  A tile
    is then joined and summed in its task, without a third shuffle; the grid must be fine enough for that.
    """
    g, (a, b) = group_keys(keys, a, b)
    both, own = held(g, a, b), held(g, b)
    qr, qc = F.greatest(param(grid[0]), F.lit(1)), F.greatest(param(grid[1]), F.lit(1))
    row, column = band(F.col("i"), qr, F.col("_n")).alias("_tr"), band(F.col("j"), qc, F.col("_n")).alias("_tc")
    if own == both:
        a, b = with_shape(a, b, shape, both)
        left = _left(a, g, row, F.explode(F.sequence(F.lit(0), qc - 1)).alias("_tc"))
        counted = _left(a, g, row)
    else:
        b = with_own_shape(a, b, shape, both, own)
        awaited = b.select(*own, F.col("i").alias("_x"), column, qr.alias("_qr"), "_n").distinct()
        left = counted = _left(a, g).join(awaited, [*both, "_x"]).withColumn(
            "_tr", band(F.col("_i"), F.col("_qr"), F.col("_n"))).drop("_qr", "_n")
    right = _right(b, g, F.explode(F.sequence(F.lit(0), qr - 1)).alias("_tr"), column)
    tile, place = [*held(g, left, right), "_tr", "_tc"], []
    if a.sparkSession.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "false":
        terms = left.repartition(*tile).join(right.repartition(*tile), [*tile, "_x"])
    else:
        terms, place = join_for_cells(left, right, [*tile, "_x"], (counted, _right(b, g, column)))
    return ungroup(_cells(terms, g, ["_tr", "_tc", *place]), g)


def band_terms(left: DataFrame, right: DataFrame, band: int, on: Sequence[str]) -> DataFrame:
    """Joined entries of one band of two tables that are bucketed by ``on``, so neither is shuffled."""
    return left.where(F.col("_band") == band).join(right.where(F.col("_band") == band).drop("_band"), list(on))


def store_bands(side: DataFrame, on: Sequence[str], buckets: int) -> str:
    """Write ``side`` with a folder per ``_band``, bucketed by ``on``; returns the name of its table."""
    path = scratch_dir(side.sparkSession, "bands")
    name = "bands_" + path[-12:]
    side.repartition(buckets, *on).write.partitionBy("_band").bucketBy(buckets, *on).option("path", path).saveAsTable(name)
    return name


def matmul_staged(
    a: DataFrame,
    b: DataFrame,
    stages: Param = 4,
    shape: Param | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Accumulate C over bands of the inner index, one band per round.

    Both operands are stored once, bucketed by the inner index within each band.  Round
    ``t`` joins the buckets of band ``t`` without a shuffle and writes that band's partial sums, per cell, as partition
    ``band=t`` of a staging table under the checkpoint folder.  The running
    sum is that table: a round's working set is one band, nothing written
    earlier is rewritten, and a lost executor only repeats the current round.
    The result adds the partial sums per cell in one aggregation.
    """
    g, (a, b) = group_keys(keys, a, b)
    both = held(g, a, b)
    a, b = with_shape(a, b, shape, both)
    spark, ns = a.sparkSession, F.greatest(param(stages), F.lit(1))
    left = _left(a, g, band(F.col("j"), ns, F.col("_n")).alias("_band"))
    right = _right(b, g, band(F.col("i"), ns, F.col("_n")).alias("_band"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    left, right, on, _ = spread_terms(left, right, [*both, "_x"], buckets)
    names = [store_bands(side, on, buckets) for side in (left, right)]
    left, right = map(spark.table, names)
    staging = scratch_dir(spark, "staged-bands")
    for (t,) in sorted(left.select("_band").distinct().collect()) or [(0,)]:
        _cells(band_terms(left, right, t, on), g).write.parquet(f"{staging}/band={t}")
    for name in names:
        spark.sql(f"DROP TABLE {name}")  # its files stay under the checkpoint folder
    return ungroup(summed(spark.read.parquet(staging).drop("band"), g), g)


def matmul(
    a: DataFrame,
    b: DataFrame,
    strategy: str | Callable[..., DataFrame] = "outer",
    keys: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Multiply with a named plan (see the module docstring) or any callable ``(a, b, keys=..., **options)``.

    Options not used by the chosen plan are ignored: ``blocks`` for the row-block
    plans, ``broadcast`` for ``row_block``, ``stages`` and ``shape`` for ``staged``, ``grid`` and ``shape`` for ``tiled``.
    """
    if callable(strategy):
        return strategy(a, b, keys=keys, **options)
    name = strategy.strip().lower()
    if name == "outer":
        return matmul_outer(a, b, keys)
    if name == "row_block":
        return matmul_row_block(a, b, options.get("blocks", 16), keys, options.get("broadcast", False))
    if name == "row_block_pruned":
        return matmul_row_block_pruned(a, b, options.get("blocks", 16), keys)
    if name == "staged":
        return matmul_staged(a, b, options.get("stages", 4), options.get("shape"), keys)
    if name == "tiled":
        return matmul_tiled(a, b, options.get("grid", (4, 4)), options.get("shape"), keys)
    raise ValueError(f"unknown strategy {strategy!r}; expected one of {', '.join(STRATEGIES)}")


def multiply_add(
    c: DataFrame,
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str] = (),
    strategy: str | Callable[..., DataFrame] = "outer",
    **options,
) -> DataFrame:
    """``C + A x B``: cells of C that receive no term keep their value; zero sums stay.

    Keys that C lacks only tell which A belongs to which B, and are left out of the result.
    """
    product = matmul(a, b, strategy, keys, **options)
    keys = held(keys, c)
    base = c.select(*keys, "i", "j", F.col("v").cast("long").alias("v"))
    return summed(base.unionByName(product.select(*base.columns)), keys)
