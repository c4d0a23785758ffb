"""Placement of indices on a tile grid or in row blocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def floor_div(x: Column, n: Column) -> Column:
    """Exact integer ``floor(x / n)`` for ``x >= 0`` and ``n > 0``."""
    return F.call_function("div", x, n)


def band(x, q, n) -> Column:
    """Band of index ``x`` when ``[0, n)`` is cut into ``q`` equal bands: ``floor(x * q / n)``.

    The result is clamped to ``[0, q - 1]``, so indices outside a declared
    shape still land on an edge band and are never lost.
    """
    x, q, n = _col(x), F.greatest(_col(q), F.lit(1)), F.greatest(_col(n), F.lit(1))
    # x * q fits 64 bits for small x; beyond that it is taken as a decimal of 31 digits.
    short = floor_div(x.cast("long") * q.cast("long"), n.cast("long"))
    long = floor_div(x.cast("decimal(20,0)") * q.cast("decimal(10,0)"), n.cast("decimal(20,0)"))
    inside = F.least(F.when(x < 1 << 31, short).otherwise(long), q.cast("long") - 1)
    return F.when(x <= 0, F.lit(0)).when(x >= n, q - 1).otherwise(inside).cast("int")


def block_of(i, blocks) -> Column:
    """Row block of row ``i``: the non-negative remainder of ``i`` by ``blocks``."""
    return F.pmod(_col(i), _col(blocks)).cast("int")
