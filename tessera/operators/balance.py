"""Joins on the inner index whose work, not just whose input, is spread evenly over the tasks.

An inner index with ``p`` entries in A and ``q`` in B makes ``p * q`` terms.  Thousands of entries are a few kilobytes,
which Spark leaves in one task, yet make millions of terms.  Terms are therefore counted per index first, from the
index columns alone.  An index with many terms is dealt out in a grid: each side is cut into chunks, and every
chunk of A meets every chunk of B in a place of its own.

Where terms are summed per output cell, moving them costs more than joining them once they outnumber the operands.  Rows of A
and columns of B are then dealt out instead, so that all terms of a cell arise in one task and only operands move.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

# Terms below which a product is left to Spark as it is: they take a second or less.
FEW_TERMS = 1_000_000
# Pieces of heavy indices that a task holds on average; hashing deals out this many evenly enough.
PIECES_PER_TASK = 32
# Terms that one place makes at most; more places would need more copies of the operands.
TERMS_PER_PLACE = 4_000_000
# The place of an output cell: that of its row and that of its column.
PLACE = ["_row_place", "_column_place"]


def chunks(p: int, q: int, limit: float) -> tuple[int, int]:
    """Chunks to cut ``p`` and ``q`` entries into, so that a pair of chunks makes about ``limit`` terms with few copies."""
    side = sqrt(limit)
    if p < q:
        return tuple(reversed(chunks(q, p, limit)))
    right = max(ceil(q / side), 1) if q > side else 1
    return ceil(p * q / (limit * right)), right


def rows_per_index(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """``on..., _p, _q``: rows of ``left`` and of ``right`` for each value of ``on`` that both have."""
    held = [[name for name in on if name in side.columns] for side in (left, right)]
    p, q = (side.groupBy(*names).agg(F.count("*").alias(n)) for side, names, n in zip((left, right), held, ("_p", "_q")))
    return p.join(q, [name for name in held[0] if name in held[1]]).select(*on, "_p", "_q")


def spread_terms(
    left: DataFrame, right: DataFrame, on: Sequence[str], tasks: int, sources: tuple[DataFrame, DataFrame] | None = None
) -> tuple[DataFrame, DataFrame, list[str], bool]:
    """``left`` and ``right`` for a join on the returned columns over ``tasks`` tasks, and whether the terms are many.

    Rows of heavy indices get a chunk number and are copied to each chunk of the other side.  The list of heavy indices is
    broadcast: each has more than a fixed share of all terms, so there are at most ``PIECES_PER_TASK`` per task.
    ``sources`` are the two sides before they were copied to blocks or tiles, without the columns that number the copies; they are
    cheaper to count.
    """
    on = list(on)
    counts = rows_per_index(*(sources or (left, right)), on)
    terms = F.col("_p").cast("double") * F.col("_q")
    total, largest = counts.agg(F.sum(terms), F.max(terms)).first()
    if (total or 0) < FEW_TERMS:
        return left, right, on, False
    limit = total / (tasks * PIECES_PER_TASK)
    if largest > limit:
        heavy = [(*row[:-2], *chunks(row["_p"], row["_q"], limit)) for row in counts.where(terms > limit).collect()]
        kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in left.select(*on).schema)
        heavy = F.broadcast(left.sparkSession.createDataFrame(heavy, f"{kinds}, _lefts int, _rights int"))
        left, right = (
            _dealt(side, heavy, on, own, other) for side, own, other in ((left, "_left", "_right"), (right, "_right", "_left")))
        on += ["_left", "_right"]
    return left, right, on, True


def join_by_terms(
    left: DataFrame, right: DataFrame, on: Sequence[str], sources: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Inner join on ``on`` in which no task makes much more than its share of the rows.

    A fixed number of partitions keeps Spark from merging those that hold few bytes but many terms.
    """
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right, on, many = spread_terms(left, right, on, tasks, sources)
    if many:
        left, right = left.repartition(tasks, *on), right.repartition(tasks, *on)
    return left.join(right, on)


def _dealt(side: DataFrame, heavy: DataFrame, on: list[str], own: str, other: str) -> DataFrame:
    """Rows of ``side`` with their own chunk, by their hash, once for every chunk of the other side."""
    one = F.lit(1)
    return side.join(heavy, on, "left").select(
        *side.columns,
        F.pmod(F.xxhash64(*side.columns), F.coalesce(F.col(f"{own}s"), one)).cast("int").alias(own),
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col(f"{other}s"), one) - 1)).alias(other))


def join_for_cells(
    left: DataFrame, right: DataFrame, on: Sequence[str], sources: tuple[DataFrame, DataFrame] | None = None
) -> tuple[DataFrame, list[str]]:
    """Inner join on ``on`` (``_x`` within groups) of rows that are then summed per output cell, and further columns to group by.

    The cell is named by ``_i`` of ``left`` and by the columns of ``right`` besides ``on`` and ``_bv``.  If copies of the operands
    are fewer than the terms, each group gets a grid of places, by the hash of row and column, and grouping by cell and
    place needs no further shuffle.
    """
    group = [name for name in on if name != "_x"]
    terms = F.col("_p").cast("double") * F.col("_q")
    sizes = materialize(rows_per_index(*(sources or (left, right)), on).groupBy(*group).agg(
        F.sum(terms).alias("terms"), F.sum("_p").alias("lefts"), F.sum("_q").alias("rights")), "product-sizes")
    total = sizes.agg(F.sum("terms")).first()[0] or 0
    if total < FEW_TERMS:
        return left.join(right, list(on)), []
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limit = min(max(total / tasks, FEW_TERMS), TERMS_PER_PLACE)
    places = F.ceil(F.col("terms") / limit)
    rows = F.least(places, F.greatest(F.round(F.sqrt(places * F.col("lefts") / F.col("rights"))), F.lit(1))).cast("int")
    grids = sizes.withColumn("_rows", rows).withColumn("_columns", F.ceil(places / F.col("_rows")).cast("int"))
    moved, once = grids.agg(F.sum(F.expr("lefts * _columns + rights * _rows")), F.sum(F.expr("lefts + rights"))).first()
    if 2 * moved > once + total:
        return join_by_terms(left, right, on, sources), []
    # At most one grid for every ``limit`` terms.
    grids = grids.where("_rows * _columns > 1").select(*group, "_rows", "_columns")
    if not group:
        grids = grids.first() or (1, 1)
    left = _placed(left, grids, group, ["_i"], "_rows", "_columns", PLACE)
    cell = [name for name in right.columns if name not in (*on, "_bv")]
    right = _placed(right, grids, group, cell, "_columns", "_rows", PLACE[::-1])
    # Rows of B are gathered per index next to the entries of A: unlike a join, this keeps the places where they are.
    met = right.select(*on, *PLACE, F.struct(*cell, "_bv").alias("_entry"))
    both = left.unionByName(met, allowMissingColumns=True).dropna(subset=list(on))
    both = both.repartition(max(tasks, ceil(total / limit)), *group, *PLACE)
    row = F.collect_list("_entry").over(Window.partitionBy(*group, *PLACE, "_x"))
    return both.withColumn("_row", row).where("_entry IS NULL").select(*left.columns, F.inline("_row")), PLACE


def _placed(side: DataFrame, grids, group: list[str], cell: list[str], own: str, other: str, names: list[str]) -> DataFrame:
    """Rows of ``side`` with their own place, by the hash of ``cell``, once for every place of the other side."""
    if group:
        side = side.join(F.broadcast(grids), group, "left")
    else:
        side = side.withColumns({"_rows": F.lit(grids[0]), "_columns": F.lit(grids[1])})
    one = F.lit(1)
    return side.select(
        *(name for name in side.columns if name not in ("_rows", "_columns")),
        F.pmod(F.xxhash64(*cell), F.coalesce(own, one)).cast("int").alias(names[0]),
        F.explode(F.sequence(F.lit(0), F.coalesce(other, one) - 1)).alias(names[1]))
