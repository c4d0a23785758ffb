"""Projections, filters and reshaping of coordinate matrices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import band, block_of
from tessera.operators._common import Param, group_keys, param, summed, ungroup, with_shape


def usable(df: DataFrame) -> DataFrame:
    """Rows that can be matrix entries: ``i``, ``j`` and ``v`` all present."""
    return df.where(F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("v").isNotNull())


def sum_duplicates(df: DataFrame, keys: Sequence[str] = (), i: str = "i", j: str = "j", v: str = "v") -> DataFrame:
    """One entry per coordinate, adding repeated entries; zero sums stay.

    Also turns any fact table into a matrix by naming its index and value
    columns.  The aggregate is partial on the map side, so a hot coordinate
    never reaches one task as raw rows.
    """
    m = df.select(*keys, F.col(i).alias("i"), F.col(j).alias("j"), F.col(v).cast("long").alias("v"))
    return summed(usable(m), list(keys))


def drop_zeros(df: DataFrame) -> DataFrame:
    """Entries with a value other than zero, as stored (not summed)."""
    return df.where(F.col("v") != 0)


def transpose(df: DataFrame) -> DataFrame:
    """Swap row and column index of every entry."""
    others = [c for c in df.columns if c not in ("i", "j")]
    return df.select(*[c for c in others if c != "v"], F.col("j").alias("i"), F.col("i").alias("j"), "v")


def to_rows(df: DataFrame, keys: Sequence[str] = (), as_map: bool = False) -> DataFrame:
    """Each row as one sparse vector of ``(j, v)`` sorted by ``j``, duplicates added first.

    ``as_map=True`` gives a ``map<j, v>`` instead of a sorted list.
    """
    cells = summed(df, list(keys))
    pairs = F.array_sort(F.collect_list(F.struct("j", "v")))
    out = cells.groupBy(*keys, "i").agg(pairs.alias("entries"))
    if as_map:
        out = out.withColumn("entries", F.map_from_entries("entries"))
    return out


def from_rows(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Flatten sparse row vectors (lists of ``(j, v)`` or maps) to one entry per element."""
    kind = rows.schema["entries"].dataType.typeName()
    if kind == "map":
        return rows.select(*keys, "i", F.explode("entries").alias("j", "v"))
    return rows.select(*keys, "i", F.inline("entries"))


def column_support(a: DataFrame, blocks: Param = 16, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct occupied columns ``j`` per row block ``i mod blocks``."""
    return a.select(*keys, block_of(F.col("i"), param(blocks)).alias("block"), "j").distinct()


def needed_rows(a: DataFrame, b: DataFrame, keys: Sequence[str] = (), blocks: Param | None = None) -> DataFrame:
    """Entries of ``b`` whose row index is a column ``a`` uses; a semi-join, so nothing repeats.

    With ``blocks``, each entry is listed once per row block of ``a`` that uses
    its row, with that ``block``: what the pruned row-block plan sends.
    """
    keys = list(keys)
    if blocks is None:
        used = a.select(*keys, F.col("j").alias("i")).distinct()
        return b.join(used, [*keys, "i"], "left_semi")
    support = column_support(a, blocks, keys).withColumnRenamed("j", "i")
    return b.join(support, [*keys, "i"])


def assign_tiles(
    a: DataFrame,
    b: DataFrame,
    grid: tuple[Param, Param] = (4, 4),
    shape: Param | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Label each entry of both operands (``side`` A or B) with its tile on the grid.

    An entry sits on tile ``(band(i, grid_rows), band(j, grid_cols))``.
    Without a shape the dimension is one plus the largest index in the group.
    """
    g, (a, b) = group_keys(keys, a, b)
    a, b = with_shape(a, b, shape, g)
    qr, qc = param(grid[0]), param(grid[1])
    out = [
        m.select(
            *g,
            F.lit(side).alias("side"),
            band(F.col("i"), qr, F.col("_n")).alias("tile_row"),
            band(F.col("j"), qc, F.col("_n")).alias("tile_col"),
            "i",
            "j",
            "v",
        )
        for side, m in (("A", a), ("B", b))
    ]
    return ungroup(out[0].unionByName(out[1]), g)
