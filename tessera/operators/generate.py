"""Seeded random sparse matrices whose cells do not depend on partitioning."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import cell_draw
from tessera.functions.random import TWO_POW_32
from tessera.functions.tiles import floor_div

# Cells drawn from one random stream of a very sparse matrix.
STRETCH_CELLS = 1 << 16
# Rows handled together before the per-cell expansion; keeps exploded arrays small.
ROWS_PER_CHUNK = 64


def draw_cells(
    specs: DataFrame,
    keys: Sequence[str],
    n_rows: Column,
    n_cols: Column,
    density: Column,
    seed: Column,
    tag: Column,
    modulus: int,
    offset: int,
    drop_zeros: bool,
    partitions: int | None = None,
) -> DataFrame:
    """Cells of one random matrix per row of ``specs``.

    Cell ``(i, j)`` is drawn when the first MD5 draw ``p`` of ``seed:tag:i:j``
    is below ``density * 2^32``; its value is ``q mod modulus + offset``.  Rows
    are cut into chunks that are spread over ``partitions`` tasks before each
    chunk is expanded to its cells, so no task visits a whole matrix.
    """
    keys = list(keys)
    spark = specs.sparkSession
    partitions = partitions or max(spark.sparkContext.defaultParallelism, 1) * 4
    base = specs.select(
        *keys,
        n_rows.cast("long").alias("_rows"),
        n_cols.cast("long").alias("_cols"),
        density.cast("double").alias("_density"),
        seed.cast("long").alias("_seed"),
        tag.alias("_tag"),
    ).where((F.col("_rows") > 0) & (F.col("_cols") > 0))
    chunks = base.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), floor_div(F.col("_rows").cast("long") - 1, F.lit(ROWS_PER_CHUNK).cast("long"))))
    ).repartition(partitions, *keys, "_tag", "_chunk")
    rows = chunks.withColumn(
        "i",
        F.explode(
            F.sequence(
                F.col("_chunk") * ROWS_PER_CHUNK,
                F.least(F.col("_chunk") * ROWS_PER_CHUNK + ROWS_PER_CHUNK, F.col("_rows")) - 1,
            )
        ),
    )
    cells = rows.withColumn("j", F.explode(F.sequence(F.lit(0), F.col("_cols") - 1)))
    d = cell_draw(F.col("_seed"), F.col("_tag"), F.col("i"), F.col("j"))
    drawn = cells.withColumn("_d", d).where(F.col("_d.p") < F.col("_density") * F.lit(TWO_POW_32))
    out = drawn.select(*keys, "_tag", "i", "j", (F.col("_d.q") % modulus + offset).alias("v"))
    return out.where(F.col("v") != 0) if drop_zeros else out


def square_cells(specs: DataFrame, keys: Sequence[str], n: Column, density: Column, seed: Column,
                 tag: Column) -> DataFrame:
    """``n x n`` matrices with values 1 to 10."""
    return draw_cells(specs, keys, n, n, density, seed, tag, modulus=10, offset=1, drop_zeros=False)


def rect_cells(specs: DataFrame, keys: Sequence[str], n_rows: Column, n_cols: Column, density: Column,
               seed: Column, tag: Column) -> DataFrame:
    """Matrices with values 1 to 99: values are drawn from 0 to 99 and zeros dropped."""
    return draw_cells(specs, keys, n_rows, n_cols, density, seed, tag, modulus=100, offset=0, drop_zeros=True)


def scattered_cells(specs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., i, j, v``: cells of random matrices so sparse that only drawn cells may cost anything.

    ``specs``: ``keys, rows, cols, chance, seed, side, low, high``.  All cells of a matrix are numbered row by row, and each is
    drawn with ``chance``.  The number of empty cells before the next drawn one then follows the geometric distribution, so
    the generator jumps from one drawn cell to the next.  The numbers are cut into stretches with about ``STRETCH_CELLS`` drawn cells, each
    with a random stream of its own that depends on nothing but ``seed``, ``side`` and its place: any task may draw it.
    """
    keys = list(keys)
    cells = F.col("rows").cast("double") * F.col("cols")
    if not specs.where(cells >= 2.0**62).isEmpty():
        raise ValueError("a matrix has too many cells to number them in 64 bits")
    last = F.floor((cells * F.col("chance")) / STRETCH_CELLS)
    stretches = specs.where("rows > 0 AND cols > 0 AND chance > 0").withColumn("stretch", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    stretches = stretches.repartition(specs.sparkSession.sparkContext.defaultParallelism * 4, *keys, "stretch")

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for spec in batch.itertuples(index=False):
                length = math.ceil(STRETCH_CELLS / spec.chance)
                start, end = spec.stretch * length, min((spec.stretch + 1) * length, spec.rows * spec.cols)
                random = np.random.default_rng([spec.seed % (1 << 64), ord(spec.side), spec.stretch])
                found, at = [], start - 1
                while at < end:
                    found.append(at + random.geometric(spec.chance, STRETCH_CELLS // 4).cumsum())
                    at = int(found[-1][-1])
                number = np.concatenate(found)
                value = random.integers(spec.low, spec.high + 1, len(number))
                kept = (number < end) & (value != 0)
                out = pd.DataFrame({"i": number[kept] // spec.cols, "j": number[kept] % spec.cols, "v": value[kept]})
                yield out.assign(**{key: getattr(spec, key) for key in keys})[[*keys, "i", "j", "v"]]

    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in specs.select(*keys).schema)
    return stretches.mapInPandas(draw, f"{kinds}, i bigint, j bigint, v bigint")


def _spec(spark: SparkSession, **values) -> DataFrame:
    return spark.range(1).select(*[F.lit(v).alias(k) for k, v in values.items()])


def random_square(spark: SparkSession, n: int, density: float, seed: int, tag: str = "L") -> DataFrame:
    """An ``n x n`` matrix; each cell is present with probability ``density``, values 1 to 10."""
    spec = _spec(spark, n=n, density=density, seed=seed, tag=tag)
    cells = square_cells(spec, [], F.col("n"), F.col("density"), F.col("seed"), F.col("tag"))
    return cells.select("i", "j", "v")


def random_pair(
    spark: SparkSession, rows: int, inner: int, cols: int, fill: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """A conformable pair: L of ``rows x inner`` and R of ``inner x cols``, values 1 to 99."""
    spec = _spec(spark, seed=seed, fill=fill)
    sides = spec.select(
        "seed", "fill", F.explode(F.array(
            F.struct(F.lit("L").alias("tag"), F.lit(rows).alias("r"), F.lit(inner).alias("c")),
            F.struct(F.lit("R").alias("tag"), F.lit(inner).alias("r"), F.lit(cols).alias("c")),
        )).alias("s")
    ).select("seed", "fill", "s.*")
    cells = rect_cells(sides, [], F.col("r"), F.col("c"), F.col("fill"), F.col("seed"), F.col("tag"))
    left = cells.where(F.col("_tag") == "L").select("i", "j", "v")
    right = cells.where(F.col("_tag") == "R").select("i", "j", "v")
    return left, right
