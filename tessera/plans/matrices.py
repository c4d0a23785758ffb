"""Per-matrix queries over the stored entries, one plan for every matrix at once.

Aggregates are two-level: entries are first summed per cell (partial
aggregation on the map side), then per row, column or matrix, so a matrix or a
column that holds a large share of all entries never sends raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import exact_sum
from tessera.operators.graph import strong_parts
from tessera.operators.multiply import matmul_outer
from tessera.operators.reshape import from_rows, sum_duplicates, to_rows, transpose
from tessera.session import broadcast_if_small, materialize
from tessera.sources.tables import entry_rows, read_table

KEY = ["matrix_id"]
POWER = 3
RADIUS_STEPS_PER_ROUND = 8
# Largest distance of the bounds of a radius, relative to it.
RADIUS_TOLERANCE = 1e-3


def entry_cells(spark: SparkSession, root: str) -> DataFrame:
    """One row per matrix and cell with the summed value; zero sums stay."""
    return sum_duplicates(entry_rows(spark, root), KEY)


def stored_transpose(spark: SparkSession, root: str) -> DataFrame:
    """Every usable entry with row and column swapped, as stored (not summed)."""
    return transpose(entry_rows(spark, root)).select("matrix_id", "i", "j", "v")


def stored_nonzero(spark: SparkSession, root: str) -> DataFrame:
    """Every usable entry whose value is not zero, as stored (not summed)."""
    return entry_rows(spark, root).where(F.col("v") != 0)


def stored_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each matrix row as a sparse vector of ``(j, v)`` sorted by column."""
    return to_rows(entry_rows(spark, root), KEY)


def flattened_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row vectors flattened back to one entry per cell (equals the summed cells)."""
    return from_rows(stored_rows(spark, root), KEY).select("matrix_id", "i", "j", "v")


def row_sums(spark: SparkSession, root: str) -> DataFrame:
    """Each row's sum (the matrix times a vector of ones) and its number of cells."""
    return entry_cells(spark, root).groupBy("matrix_id", "i").agg(
        exact_sum(F.col("v")).alias("v"), F.count(F.lit(1)).alias("cells"))


def col_sums(spark: SparkSession, root: str) -> DataFrame:
    """Each column's sum (a row of ones times the matrix) and its number of cells."""
    return entry_cells(spark, root).groupBy("matrix_id", "j").agg(
        exact_sum(F.col("v")).alias("v"), F.count(F.lit(1)).alias("cells"))


def gram_matrices(spark: SparkSession, root: str) -> DataFrame:
    """``Aᵀ A`` for every matrix: how strongly each pair of columns shares rows."""
    a = entry_rows(spark, root)
    return matmul_outer(transpose(a), a, KEY)


def _square_entries(spark: SparkSession, root: str) -> DataFrame:
    square = read_table(spark, root, "matrices").where(F.col("kind") == "square").select("matrix_id")
    return entry_rows(spark, root).join(broadcast_if_small(square), "matrix_id", "left_semi")


def matrix_powers(spark: SparkSession, root: str, k: int = POWER) -> DataFrame:
    """``A^k`` of every generated square matrix by repeated products ``P(t+1) = P(t) x A``."""
    a = _square_entries(spark, root)
    p = sum_duplicates(a, KEY)
    for _ in range(k - 1):
        p = matmul_outer(materialize(p, "power"), a, KEY)
    return p


def matrix_trace(spark: SparkSession, root: str) -> DataFrame:
    """Trace and number of diagonal cells of every matrix declared square."""
    square = read_table(spark, root, "matrices").where(
        F.col("n_rows").isNotNull() & (F.col("n_rows") == F.col("n_cols"))).select("matrix_id")
    diag = entry_rows(spark, root).where(F.col("i") == F.col("j")).groupBy("matrix_id").agg(
        exact_sum(F.col("v")).alias("trace"), F.countDistinct("i").alias("diagonal_cells"))
    out = square.join(diag, "matrix_id", "left")
    return out.select("matrix_id", F.coalesce("trace", F.lit(0)).cast("long").alias("trace"),
                      F.coalesce("diagonal_cells", F.lit(0)).cast("long").alias("diagonal_cells"))


def duplicate_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates stored more than once, with their row count, distinct values and sum."""
    g = entry_rows(spark, root).groupBy("matrix_id", "i", "j").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("v").alias("distinct_values"),
        exact_sum(F.col("v")).alias("v"))
    return g.where(F.col("rows") >= 2)


def row_cell_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct cells of every non-empty row."""
    cells = entry_rows(spark, root).select("matrix_id", "i", "j").distinct()
    return cells.groupBy("matrix_id", "i").agg(F.count(F.lit(1)).alias("cells"))


def row_nnz_histogram(spark: SparkSession, root: str) -> DataFrame:
    """For each matrix, how many rows hold each number of cells."""
    return row_cell_counts(spark, root).groupBy("matrix_id", "cells").agg(F.count(F.lit(1)).alias("rows"))


def approx_row_nnz_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of cells per row of every matrix.

    ``percentile_approx`` merges per-task sketches, so no matrix's rows meet in
    one task; accuracy 10000 keeps the rank error below 0.01% of the rows.
    """
    q = F.percentile_approx("cells", [0.5, 0.9, 0.99], 10000)
    out = row_cell_counts(spark, root).groupBy("matrix_id").agg(q.alias("q"))
    return out.select("matrix_id", *[F.col("q")[k].cast("long").alias(n) for k, n in enumerate(("p50", "p90", "p99"))])


def matrix_stats(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every catalogued matrix: rows, nulls, cells, duplicates, zeros,
    negatives, index range and rows beyond the declared shape."""
    catalog = read_table(spark, root, "matrices").select("matrix_id", "n_rows", "n_cols")
    entries = read_table(spark, root, "entries").select("matrix_id", "i", "j", "v")
    usable = F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("v").isNotNull()
    shaped = entries.join(broadcast_if_small(catalog), "matrix_id", "left")
    beyond = usable & ((F.col("i") >= F.col("n_rows")) | (F.col("j") >= F.col("n_cols")))
    raw = shaped.groupBy("matrix_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~usable, 1)).alias("null_rows"),
        F.min(F.when(usable, F.col("i"))).alias("min_i"), F.max(F.when(usable, F.col("i"))).alias("max_i"),
        F.min(F.when(usable, F.col("j"))).alias("min_j"), F.max(F.when(usable, F.col("j"))).alias("max_j"),
        F.count(F.when(F.coalesce(beyond, F.lit(False)), 1)).alias("out_of_shape"),
    )
    cells = sum_duplicates(entries, KEY).groupBy("matrix_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(F.col("v") == 0, 1)).alias("zero_cells"),
        F.count(F.when(F.col("v") < 0, 1)).alias("negative_cells"),
    )
    out = catalog.select("matrix_id").join(raw, "matrix_id", "left").join(cells, "matrix_id", "left")
    zero = F.lit(0).cast("long")
    rows, nulls, n_cells = (F.coalesce(F.col(c), zero) for c in ("rows", "null_rows", "cells"))
    return out.select(
        "matrix_id", rows.alias("rows"), nulls.alias("null_rows"), n_cells.alias("cells"),
        (rows - nulls - n_cells).alias("duplicate_rows"),
        F.coalesce("zero_cells", zero).alias("zero_cells"),
        F.coalesce("negative_cells", zero).alias("negative_cells"),
        "min_i", "max_i", "min_j", "max_j",
        F.coalesce("out_of_shape", zero).alias("out_of_shape"),
    )


def generator_density_check(spark: SparkSession, root: str) -> DataFrame:
    """Realized fill of every generated matrix next to the density it was generated at."""
    gen = read_table(spark, root, "matrices").where(
        F.col("kind").isin("square", "rect") & F.col("density").isNotNull()
        & (F.col("n_rows") > 0) & (F.col("n_cols") > 0)
    ).select("matrix_id", "density", "n_rows", "n_cols")
    inside = entry_rows(spark, root).join(broadcast_if_small(gen), "matrix_id").where(
        (F.col("i") >= 0) & (F.col("j") >= 0) & (F.col("i") < F.col("n_rows")) & (F.col("j") < F.col("n_cols")))
    nnz = inside.select("matrix_id", "i", "j").distinct().groupBy("matrix_id").agg(F.count(F.lit(1)).alias("nnz"))
    out = gen.join(nnz, "matrix_id", "left").withColumn("nnz", F.coalesce("nnz", F.lit(0)).cast("long"))
    return out.select("matrix_id", "density", "nnz",
                      (F.col("nnz") / (F.col("n_rows") * F.col("n_cols"))).cast("double").alias("realized"))


def validate_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every entries row with the first reason it cannot be a matrix entry (null if it can).

    Reasons, in order: ``null_field``, ``unknown_matrix``, ``negative_index``,
    ``out_of_shape`` (beyond a declared ``n_rows`` or ``n_cols``).
    """
    catalog = read_table(spark, root, "matrices").select(
        "matrix_id", "n_rows", "n_cols", F.lit(True).alias("_known"))
    e = read_table(spark, root, "entries").join(broadcast_if_small(catalog), "matrix_id", "left")
    reason = (
        F.when(F.col("i").isNull() | F.col("j").isNull() | F.col("v").isNull(), F.lit("null_field"))
        .when(F.col("_known").isNull(), F.lit("unknown_matrix"))
        .when((F.col("i") < 0) | (F.col("j") < 0), F.lit("negative_index"))
        .when(F.coalesce(F.col("i") >= F.col("n_rows"), F.lit(False))
              | F.coalesce(F.col("j") >= F.col("n_cols"), F.lit(False)), F.lit("out_of_shape"))
    )
    return e.withColumn("reason", reason).drop("n_rows", "n_cols", "_known")


def quarantine_entries(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write failing entries to ``<out_dir>/quarantine`` and passing ones to ``<out_dir>/entries``.

    Both are Parquet tables written in one pass over a materialized check;
    returns the quarantined rows as read back.  ``out_dir`` defaults to a new
    folder under the checkpoint root.
    """
    from tessera.session import scratch_dir

    out_dir = out_dir or scratch_dir(spark, "validated-entries")
    checked = materialize(validate_entries(spark, root), "entry-checks")
    checked.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{out_dir}/entries")
    checked.where(F.col("reason").isNotNull()).write.parquet(f"{out_dir}/quarantine")
    q = spark.read.parquet(f"{out_dir}/quarantine")
    return q.select("matrix_id", "i", "j", "v", "reason")


def spectral_radius(spark: SparkSession, root: str) -> DataFrame:
    """Largest eigenvalue magnitude of every generated square matrix, by power iteration.

    Values are positive, so each strongly connected part has a radius of its own, and that of the matrix is the largest of them.
    Entries between parts don't matter and are dropped.  Within a part, for any positive vector ``x``, the radius
    lies between the smallest and the largest ratio ``(A x)[i] / x[i]``.  Steps ``x <- (A + I) x`` bring
    these bounds together, periodic parts included, and go on until they are close for every matrix.  The driver reads one number a round.
    """
    catalog = read_table(spark, root, "matrices").where(
        (F.col("kind") == "square") & F.col("n_rows").isNotNull()).select("matrix_id", F.col("n_rows").alias("n"))
    inside = entry_rows(spark, root).join(broadcast_if_small(catalog), "matrix_id").where(
        (F.col("i") >= 0) & (F.col("j") >= 0) & (F.col("i") < F.col("n")) & (F.col("j") < F.col("n")))
    cells = materialize(sum_duplicates(inside.drop("n"), KEY).where("v <> 0"), "radius-cells")
    nodes = materialize(cells.select("matrix_id", F.explode(F.array("i", "j")).alias("node")).distinct(), "radius-nodes")
    parts = materialize(strong_parts(nodes, cells, KEY), "radius-parts")
    sides = [parts.select("matrix_id", F.col("node").alias(end), F.col("part").alias(f"_{end}")) for end in ("i", "j")]
    links = cells.join(sides[0], ["matrix_id", "i"]).join(sides[1], ["matrix_id", "j"]).where("_i = _j")
    links = materialize(links.select("matrix_id", "i", "j", F.col("v").cast("double").alias("v")), "radius-links")
    vector = parts.select("matrix_id", F.col("node").alias("j"), "part", F.lit(1.0).alias("x"))
    while True:
        for left in reversed(range(RADIUS_STEPS_PER_ROUND)):
            passed = links.join(vector.select("matrix_id", "j", "x"), ["matrix_id", "j"]).select(
                "matrix_id", F.col("i").alias("j"), (F.col("v") * F.col("x")).alias("y"))
            both = vector.select("matrix_id", "j", "part", "x").unionByName(passed, allowMissingColumns=True)
            vector = both.groupBy("matrix_id", "j").agg(
                F.min("part").alias("part"), F.sum("x").alias("x"), F.coalesce(F.sum("y"), F.lit(0.0)).alias("y"))
            if left:
                vector = vector.withColumn("x", F.col("x") + F.col("y"))
        vector = materialize(vector, "radius-vector")
        bounds = vector.groupBy("matrix_id", "part").agg(
            F.min(F.col("y") / F.col("x")).alias("low"), F.max(F.col("y") / F.col("x")).alias("high"), F.max("x").alias("scale"))
        bounds = materialize(bounds, "radius-bounds")
        radius = bounds.groupBy("matrix_id").agg(F.max("low").alias("low"), F.max("high").alias("high"))
        if radius.where(F.col("high") - F.col("low") > RADIUS_TOLERANCE * F.col("high")).isEmpty():
            break
        vector = vector.join(bounds.select("matrix_id", "part", "scale"), ["matrix_id", "part"]).select(
            "matrix_id", "j", "part", ((F.col("x") + F.col("y")) / F.col("scale")).alias("x"))
    return catalog.select("matrix_id").join(radius, "matrix_id", "left").select(
        "matrix_id", F.coalesce((F.col("low") + F.col("high")) / 2, F.lit(0.0)).alias("radius"))


# DuckDB statements of the queries above, over the tables registered as views.
_USABLE_SQL = "e AS (SELECT matrix_id, i, j, v FROM entries WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL)"
_CELLS_SQL = _USABLE_SQL + ", c AS (SELECT matrix_id, i, j, CAST(SUM(v) AS BIGINT) AS v FROM e GROUP BY 1, 2, 3)"

ENTRY_CELLS_SQL = f"WITH {_CELLS_SQL} SELECT * FROM c"
STORED_TRANSPOSE_SQL = f"WITH {_USABLE_SQL} SELECT matrix_id, j AS i, i AS j, v FROM e"
STORED_NONZERO_SQL = f"WITH {_USABLE_SQL} SELECT * FROM e WHERE v <> 0"
STORED_ROWS_SQL = f"""WITH {_CELLS_SQL}
SELECT matrix_id, i, list({{'j': j, 'v': v}} ORDER BY j) AS entries FROM c GROUP BY 1, 2"""
ROW_SUMS_SQL = f"WITH {_CELLS_SQL} SELECT matrix_id, i, CAST(SUM(v) AS BIGINT) AS v, count(*) AS cells FROM c GROUP BY 1, 2"
COL_SUMS_SQL = f"WITH {_CELLS_SQL} SELECT matrix_id, j, CAST(SUM(v) AS BIGINT) AS v, count(*) AS cells FROM c GROUP BY 1, 2"
GRAM_MATRICES_SQL = f"""WITH {_USABLE_SQL}
SELECT x.matrix_id, x.j AS i, y.j AS j, CAST(SUM(x.v * y.v) AS BIGINT) AS v
FROM e x JOIN e y ON x.matrix_id = y.matrix_id AND x.i = y.i GROUP BY 1, 2, 3"""
MATRIX_POWERS_SQL = f"""WITH {_CELLS_SQL},
s AS (SELECT c.* FROM c WHERE matrix_id IN (SELECT matrix_id FROM matrices WHERE kind = 'square')),
p2 AS (SELECT x.matrix_id, x.i, y.j, SUM(x.v * y.v) AS v FROM s x JOIN s y
       ON x.matrix_id = y.matrix_id AND x.j = y.i GROUP BY 1, 2, 3)
SELECT x.matrix_id, x.i, y.j, CAST(SUM(x.v * y.v) AS BIGINT) AS v FROM p2 x JOIN s y
ON x.matrix_id = y.matrix_id AND x.j = y.i GROUP BY 1, 2, 3"""
MATRIX_TRACE_SQL = f"""WITH {_USABLE_SQL}
SELECT m.matrix_id, CAST(coalesce(SUM(e.v), 0) AS BIGINT) AS trace, count(DISTINCT e.i) AS diagonal_cells
FROM matrices m LEFT JOIN e ON e.matrix_id = m.matrix_id AND e.i = e.j
WHERE m.n_rows IS NOT NULL AND m.n_rows = m.n_cols GROUP BY 1"""
DUPLICATE_COORDINATES_SQL = f"""WITH {_USABLE_SQL}
SELECT matrix_id, i, j, count(*) AS rows, count(DISTINCT v) AS distinct_values, CAST(SUM(v) AS BIGINT) AS v
FROM e GROUP BY 1, 2, 3 HAVING count(*) >= 2"""
_ROW_CELLS_SQL = f"{_USABLE_SQL}, r AS (SELECT matrix_id, i, count(DISTINCT j) AS cells FROM e GROUP BY 1, 2)"
ROW_NNZ_HISTOGRAM_SQL = f"WITH {_ROW_CELLS_SQL} SELECT matrix_id, cells, count(*) AS rows FROM r GROUP BY 1, 2"
MATRIX_STATS_SQL = """
WITH x AS (SELECT e.*, m.n_rows, m.n_cols, (e.i IS NOT NULL AND e.j IS NOT NULL AND e.v IS NOT NULL) AS ok
           FROM entries e LEFT JOIN matrices m ON m.matrix_id = e.matrix_id),
raw AS (SELECT matrix_id, count(*) AS rows, count(*) FILTER (WHERE NOT ok) AS null_rows,
               min(i) FILTER (WHERE ok) AS min_i, max(i) FILTER (WHERE ok) AS max_i,
               min(j) FILTER (WHERE ok) AS min_j, max(j) FILTER (WHERE ok) AS max_j,
               count(*) FILTER (WHERE ok AND (coalesce(i >= n_rows, false) OR coalesce(j >= n_cols, false))) AS out_of_shape
        FROM x GROUP BY 1),
c AS (SELECT matrix_id, i, j, SUM(v) AS v FROM x WHERE ok GROUP BY 1, 2, 3),
cs AS (SELECT matrix_id, count(*) AS cells, count(*) FILTER (WHERE v = 0) AS zero_cells,
              count(*) FILTER (WHERE v < 0) AS negative_cells FROM c GROUP BY 1)
SELECT m.matrix_id, coalesce(raw.rows, 0) AS rows, coalesce(raw.null_rows, 0) AS null_rows,
       coalesce(cs.cells, 0) AS cells,
       coalesce(raw.rows, 0) - coalesce(raw.null_rows, 0) - coalesce(cs.cells, 0) AS duplicate_rows,
       coalesce(cs.zero_cells, 0) AS zero_cells, coalesce(cs.negative_cells, 0) AS negative_cells,
       raw.min_i, raw.max_i, raw.min_j, raw.max_j, coalesce(raw.out_of_shape, 0) AS out_of_shape
FROM matrices m LEFT JOIN raw ON raw.matrix_id = m.matrix_id LEFT JOIN cs ON cs.matrix_id = m.matrix_id
"""
GENERATOR_DENSITY_CHECK_SQL = f"""WITH {_USABLE_SQL},
g AS (SELECT * FROM matrices WHERE kind IN ('square', 'rect') AND density IS NOT NULL
      AND n_rows > 0 AND n_cols > 0)
SELECT g.matrix_id, g.density,
       (SELECT count(DISTINCT (i, j)) FROM e WHERE e.matrix_id = g.matrix_id AND i >= 0 AND j >= 0
        AND i < g.n_rows AND j < g.n_cols) AS nnz,
       CAST((SELECT count(DISTINCT (i, j)) FROM e WHERE e.matrix_id = g.matrix_id AND i >= 0 AND j >= 0
        AND i < g.n_rows AND j < g.n_cols) AS DOUBLE) / (g.n_rows * g.n_cols) AS realized
FROM g"""
QUARANTINE_ENTRIES_SQL = """
SELECT * FROM (
  SELECT e.matrix_id, e.i, e.j, e.v,
         CASE WHEN e.i IS NULL OR e.j IS NULL OR e.v IS NULL THEN 'null_field'
              WHEN m.matrix_id IS NULL THEN 'unknown_matrix'
              WHEN e.i < 0 OR e.j < 0 THEN 'negative_index'
              WHEN coalesce(e.i >= m.n_rows, false) OR coalesce(e.j >= m.n_cols, false) THEN 'out_of_shape'
         END AS reason
  FROM entries e LEFT JOIN matrices m ON m.matrix_id = e.matrix_id)
WHERE reason IS NOT NULL
"""
