"""Near-duplicate embeddings by an exact range join in metric space.

On unit vectors a cosine of at least ``c`` is a distance of at most ``r = sqrt(2 - 2c)``.
Pivots cut the space into cells, and each vector lives in the cell of its nearest pivot.  By
the triangle inequality a vector can only be near a vector of another cell if it is
within ``r`` of the plane between the two pivots, so it is copied to just those cells.  Each cell then
finds all links of its own vectors without looking elsewhere.

In vectors of many dimensions most planes are near, and more pivots mean more copies.  There are therefore only as many
pivots as keep the copies few; a large cell is compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components, smallest_reached
from tessera.session import broadcast_if_small, materialize
from tessera.sources.tables import read_table

# Vectors that a cell should hold on average, and the most pivots for it.
CELL_ROWS = 500
MAX_PIVOTS = 512
# Cells that a vector may be copied to on average, measured on so many vectors.
MAX_COPIES = 1.5
MEASURED = 1000
# Vectors on the two sides of a block of comparisons, and on each side of a piece that is compared at once.
HOME_ROWS = 40_000
OTHER_ROWS = 40_000
PIECE_ROWS = 2048


def unit(vectors: pd.Series) -> np.ndarray:
    """The vectors of one length as rows of length 1, in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares within range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cells_within(points: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each point, and which cells it is within ``radius`` of."""
    squares = 2 - 2 * points @ pivots.T
    home = squares.argmin(axis=1)
    beyond = squares - squares[np.arange(len(points)), home, None]
    apart = 2 * np.linalg.norm(pivots[:, None] - pivots[None], axis=2)
    return home, beyond <= apart[home] * (radius + 1e-6)


def choose_pivots(classes: DataFrame, radius: float, cell_rows: int) -> dict[int, np.ndarray]:
    """Pivots for each length of vector: as many as cells of ``cell_rows`` need and ``MAX_COPIES`` allows."""
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    wanted = min(MAX_PIVOTS, largest // cell_rows + 1)
    sample = classes.orderBy(F.xxhash64("rep"), "rep").limit(wanted + MEASURED).select("embedding").toPandas()
    pivots = {}
    for size, vectors in sample.embedding.groupby(sample.embedding.map(len)):
        points = unit(vectors)
        rows = np.unique(points[:wanted].round(6), axis=0)
        near = np.triu(np.linalg.norm(rows[:, None] - rows[None], axis=2) < 1e-3, 1).any(axis=0)
        rows = np.random.default_rng(0).permutation(rows[~near])
        while len(rows) > 1 and cells_within(points, rows, radius)[1].sum() > MAX_COPIES * len(points):
            rows = rows[: len(rows) // 2]
        pivots[int(size)] = rows
    return pivots


def assign_cells(classes: DataFrame, radius: float, cell_rows: int) -> DataFrame:
    """``rep, label, copies, embedding, size, cell, home``: a row for the home cell and each cell within reach."""
    pivots = choose_pivots(classes, radius, cell_rows)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch.embedding.map(len)):
                home, within = cells_within(unit(part.embedding), pivots.get(size, np.eye(1, size)), radius)
                row, cell = np.nonzero(within)
                yield part.iloc[row].assign(size=size, cell=cell, home=cell == home[row])

    schema = "rep bigint, label int, copies bigint, embedding array<float>, size int, cell int, home boolean"
    return classes.select("rep", "label", "copies", "embedding").mapInPandas(assign, schema)


def deal_blocks(cells: DataFrame, home_rows: int, other_rows: int) -> DataFrame:
    """Rows of ``cells`` for each block (``row, column``) they take part in, as ``own`` vectors, as ``other`` ones or both.

    The vectors at home in a cell are cut into rows of blocks and all its vectors into columns.
    """
    place = ["label", "size", "cell"]
    counts = cells.groupBy(*place).agg(
        F.ceil(F.count_if("home") / home_rows).cast("int").alias("rows"),
        F.ceil(F.count("*") / other_rows).cast("int").alias("columns"))
    one = F.lit(1)
    rows, columns = (F.greatest(F.coalesce(name, one), one) for name in ("rows", "columns"))
    dealt = cells.join(broadcast_if_small(counts), place, "left").withColumns({
        "rows": rows, "columns": columns,
        "r": F.pmod(F.xxhash64("rep"), rows).cast("int"), "c": F.pmod(F.xxhash64("rep", F.lit(1)), columns).cast("int")})
    blocks = F.expr("""concat(
        transform(filter(sequence(0, columns - 1), x -> home), x -> struct(r AS row, x AS column, true AS own, x = c AS other)),
        transform(filter(sequence(0, rows - 1), x -> NOT home OR x <> r), x -> struct(x AS row, c AS column, false AS own, true AS other)))""")
    return dealt.select(*place, "rep", "copies", "embedding", F.inline(blocks))


def join_block(block: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of the ``own`` vectors of a block: linked copies ``n``, and a link ``a, b`` to the smallest vector reached.

    Cosines are first taken in single precision; a piece with any too close to the threshold is taken again in double.
    """
    own, others = block[block.own], block[block.other]
    links = [np.empty((2, 0), np.int64)]
    n = np.zeros(len(own), np.int64)
    if len(own) and len(others):
        a, b, copies = own.rep.to_numpy(), others.rep.to_numpy(), others.copies.to_numpy()
        x, y = unit(own.embedding), unit(others.embedding)
        short_x, short_y = x.astype(np.float32), y.astype(np.float32)
        error = (x.shape[1] + 8) * 2.0**-23
        for i in range(0, len(x), PIECE_ROWS):
            for j in range(0, len(y), PIECE_ROWS):
                rows, columns = slice(i, i + PIECE_ROWS), slice(j, j + PIECE_ROWS)
                cosines = short_x[rows] @ short_y[columns].T
                linked = cosines >= threshold - error
                if not linked.any():
                    continue
                if (cosines[linked] <= threshold + error).any():
                    linked = x[rows] @ y[columns].T >= threshold
                linked &= a[rows, None] != b[None, columns]
                n[rows] += linked @ copies[columns]
                links.append(np.stack(smallest_reached(linked, a[rows], b[columns])))
        counted = np.stack([a[n > 0]] * 2)
    else:
        counted = links[0]
    ends = np.concatenate([counted, np.unique(np.concatenate(links, axis=1), axis=1)], axis=1)
    return pd.DataFrame({"a": ends[0], "b": ends[1], "n": np.r_[n[n > 0], np.zeros(ends.shape[1] - (n > 0).sum(), np.int64)]})


def link_vectors(
    vectors: DataFrame, threshold: float = 0.98, cell_rows: int = CELL_ROWS, home_rows: int = HOME_ROWS, other_rows: int = OTHER_ROWS
) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Two vectors are linked when their labels are equal, their lengths too, and their cosine is at least
    ``threshold``, which must be positive.  ``component_id`` is the smallest ``vec_id`` reached by links.  Vectors that are null, empty or
    zero, or hold null, infinite or undefined components, and those without a label
    have no links.  Equal vectors are joined once and count with all their copies.  Each row finds its vector's links by two
    hashes of 64 bits, so the vectors themselves are not joined again.
    """
    wrong = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & ~wrong & F.exists("embedding", lambda x: x != 0), F.lit(False))
    keys = [F.xxhash64("label", "embedding").alias("key"), F.xxhash64(F.lit(1), "label", "embedding").alias("key2")]
    classes = vectors.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    classes = materialize(classes.select("*", *keys), "vector-classes")
    blocks = deal_blocks(assign_cells(classes, (2 - 2 * threshold) ** 0.5, cell_rows), home_rows, other_rows)
    links = blocks.groupBy("label", "size", "cell", "row", "column").applyInPandas(
        lambda block: join_block(block, threshold), "a bigint, b bigint, n bigint"
    )
    links = materialize(links, "vector-links")
    counts = links.groupBy("a").agg(F.sum("n").alias("near"))
    found = connected_components(links.select("a", "b")).join(counts, F.col("node") == F.col("a"), "left")
    reached = classes.select("key", "key2", "rep", "copies").join(found, F.col("rep") == F.col("node"), "left").select(
        "key", "key2", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"),
    )
    rows = vectors.select("vec_id", *(F.when(usable, key).alias(name) for key, name in zip(keys, ("key", "key2"))))
    return rows.join(materialize(reached, "vector-reach"), ["key", "key2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates of every stored embedding; ``kept`` marks one vector of each group."""
    links = link_vectors(read_table(spark, root, "embeddings"))
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))
