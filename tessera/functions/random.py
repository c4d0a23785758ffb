"""Seeded random cells that do not depend on partitioning.

A cell ``(i, j)`` of the matrix with seed ``s`` and tag ``t`` is decided by the
lower-case hex MD5 of the text ``s:t:i:j``: hex digits 1-8, read as an unsigned
integer ``p``, make the cell present when ``p < density * 2^32``, and digits
9-16 give the raw value ``q``.  Recomputing a lost partition draws the same cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def cell_draw(seed: Column, tag: Column, i: Column, j: Column) -> Column:
    """Struct ``(p, q)`` of the two unsigned 32-bit draws for a cell."""
    h = F.md5(F.concat_ws(":", seed.cast("string"), tag, i.cast("string"), j.cast("string")))
    p = F.conv(F.substring(h, 1, 8), 16, 10).cast("long")
    q = F.conv(F.substring(h, 9, 8), 16, 10).cast("long")
    return F.struct(p.alias("p"), q.alias("q"))
