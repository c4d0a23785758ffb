"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import exact_sum
from tessera.session import broadcast_if_small

Param = int | str | Column

GROUP = "_group"


def param(p: Param) -> Column:
    """An operator parameter as a column: ints become literals, strings column names."""
    if isinstance(p, Column):
        return p
    if isinstance(p, str):
        return F.col(p)
    return F.lit(int(p))


def group_keys(keys: Sequence[str], *frames: DataFrame) -> tuple[list[str], list[DataFrame]]:
    """Keys to group on; without keys every frame gets one constant group column.

    A constant key keeps per-group side tables (shapes, bands) as equi-joins.
    """
    keys = list(keys)
    if keys:
        return keys, list(frames)
    return [GROUP], [f.withColumn(GROUP, F.lit(0)) for f in frames]


def held(keys: Sequence[str], *frames: DataFrame) -> list[str]:
    """Those of ``keys`` that every one of ``frames`` has."""
    return [key for key in keys if all(key in frame.columns for frame in frames)]


def ungroup(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.drop(GROUP) if list(keys) == [GROUP] else df


def summed(df: DataFrame, keys: Sequence[str], cols: Sequence[str] = ("i", "j")) -> DataFrame:
    """One row per group and coordinate, values added with overflow checks."""
    return df.groupBy(*keys, *cols).agg(exact_sum(F.col("v")).alias("v"))


def with_shape(a: DataFrame, b: DataFrame, shape: Param | None, keys: list[str]):
    """Attach ``_n``, the dimension that bands are cut from, to both operands.

    A given int is used as is.  Otherwise ``_n`` is the declared shape where
    the column holds one, else one plus the largest index of either operand
    in that group.  The per-group table has one row per group and is joined
    back by key.
    """
    if shape is not None and not isinstance(shape, (Column, str)):
        n = F.lit(max(int(shape), 1))
        return a.withColumn("_n", n), b.withColumn("_n", n)
    declared = param(shape) if shape is not None else F.lit(None).cast("long")
    sides = [
        m.select(*keys, declared.cast("long").alias("_s"), F.greatest("i", "j").alias("_m"))
        for m in (a, b)
    ]
    dims = (
        sides[0]
        .unionByName(sides[1])
        .groupBy(*keys)
        .agg(F.coalesce(F.max("_s"), F.max("_m") + 1).alias("_n"))
    )
    dims = broadcast_if_small(dims)
    return a.join(dims, keys), b.join(dims, keys)


def with_own_shape(a: DataFrame, b: DataFrame, shape: Param | None, keys: list[str], own: list[str]) -> DataFrame:
    """``b`` with ``_n`` as in ``with_shape``, for each group of its ``own`` keys; ``a`` is shared by all groups with its ``keys``."""
    if shape is not None and not isinstance(shape, (Column, str)):
        return b.withColumn("_n", F.lit(max(int(shape), 1)))
    declared = param(shape) if shape is not None else F.lit(None)
    largest = F.max(F.greatest("i", "j"))
    dims = b.groupBy(*own).agg(F.max(declared.cast("long")).alias("_s"), largest.alias("_m")).join(
        broadcast_if_small(a.groupBy(*keys).agg(largest.alias("_l"))), keys)
    dims = dims.select(*own, F.coalesce("_s", F.greatest("_m", "_l") + 1).alias("_n"))
    return b.join(broadcast_if_small(dims), own)
