"""Per-job products and their diagnostics, one plan over all jobs of the catalog.

Operands are the stored entries with ``i``, ``j`` and ``v`` present; every row
counts, so repeated entries add.  The job id is the group key of every plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import band, block_of, checked, exact_mul
from tessera.operators._common import held
from tessera.operators.balance import join_for_cells
from tessera.operators.compare import differing_prints, fingerprints, mismatch_counts, within_ranges
from tessera.operators.multiply import (
    STRATEGIES,
    matmul_outer,
    matmul_row_block,
    matmul_row_block_pruned,
    matmul_staged,
    matmul_tiled,
    multiply_add,
    partial_products,
)
from tessera.operators.reshape import assign_tiles, column_support, needed_rows
from tessera.plans.jobs import (
    SHARED_KEYS, JobSides, job_index_sums, job_operands, operand, runnable_jobs, share_left, shared_job_operands, shared_operands,
)
from tessera.session import broadcast_if_small, materialize
from tessera.sources.tables import entry_rows

KEY = ["job_id"]
TOP_CELLS = 10

# The layout parameters that each plan reads: jobs that agree on them can share a left operand.
LAYOUTS = {
    "outer": (), "row_block": ("blocks",), "row_block_pruned": ("blocks",), "staged": ("stages",), "tiled": (),
}


def plan_for(name: str):
    """The product plan ``name`` over shared operands, with each job's own layout parameters."""
    plans = {
        "outer": lambda a, b: matmul_outer(a, b, SHARED_KEYS),
        "row_block": lambda a, b: matmul_row_block(a, b, "blocks", SHARED_KEYS),
        "row_block_pruned": lambda a, b: matmul_row_block_pruned(a, b, "blocks", SHARED_KEYS),
        "staged": lambda a, b: matmul_staged(a, b, "stages", "shape", SHARED_KEYS),
        "tiled": lambda a, b: matmul_tiled(a, b, ("grid_rows", "grid_cols"), "shape", SHARED_KEYS),
    }
    return lambda a, b: plans[name](a, b).drop("shared_id")


def products_by_job_strategy(jobs: DataFrame, entries: DataFrame) -> DataFrame:
    """Each job's product with the plan its strategy names; the job subsets are unioned.

    The operands of all jobs are found once and stored; each plan reads those of its jobs.
    """
    used = (F.when(F.col("strategy_name").isin([name for name in STRATEGIES if param in LAYOUTS[name]]), F.col(param))
            for param in ("blocks", "stages"))
    jobs = share_left(jobs, "strategy_name", *used)
    a, b = (materialize(side, "operands") for side in shared_operands(jobs, entries))
    parts = []
    for name in STRATEGIES:
        mine = F.col("strategy_name") == name
        parts.append(plan_for(name)(a.where(mine), b.where(mine)))
    return reduce(DataFrame.unionByName, parts)


def _products(spark: SparkSession, root: str, name: str) -> DataFrame:
    _, a, b = shared_job_operands(spark, root, *LAYOUTS[name])
    return plan_for(name)(a, b)


def products_with_job_strategy(spark: SparkSession, root: str) -> DataFrame:
    """Multiply each valid job's operands with the plan its strategy names (base ignored)."""
    jobs = runnable_jobs(spark, root, check_strategy=True)
    return products_by_job_strategy(jobs, entry_rows(spark, root))


def products_outer(spark: SparkSession, root: str) -> DataFrame:
    """Every job's product by the outer-product plan."""
    return _products(spark, root, "outer")


def products_row_block(spark: SparkSession, root: str) -> DataFrame:
    """Every job's product by row blocks, every block seeing all of B."""
    return _products(spark, root, "row_block")


def products_row_block_pruned(spark: SparkSession, root: str) -> DataFrame:
    """Every job's product by row blocks that receive only the rows of B they need."""
    return _products(spark, root, "row_block_pruned")


def products_staged(spark: SparkSession, root: str) -> DataFrame:
    """Every job's product accumulated over bands of the inner index."""
    return _products(spark, root, "staged")


def products_tiled(spark: SparkSession, root: str) -> DataFrame:
    """Every job's product on its 2-D tile grid."""
    return _products(spark, root, "tiled")


def products_plus_base(spark: SparkSession, root: str) -> DataFrame:
    """``base + A x B`` for each job naming an existing base; base cells without terms stay."""
    jobs = runnable_jobs(spark, root, check_base=True).where(F.col("base_id").isNotNull())
    entries = entry_rows(spark, root)
    sides = JobSides.check(jobs)
    a, b, c = (operand(jobs, entries, side, sides=sides) for side in ("left_id", "right_id", "base_id"))
    return multiply_add(c, a, b, KEY)


def strategy_cross_check(spark: SparkSession, root: str) -> DataFrame:
    """For every valid job and each of the five plans, cells that differ from the outer plan.

    Every product is made whole, but only fingerprints of its row ranges are kept.  Where those of a plan differ from
    the outer plan's, both make these ranges again and are compared cell by cell; jobs and plans without differences report 0.
    """
    jobs, entries = runnable_jobs(spark, root, check_strategy=True), entry_rows(spark, root)
    sides = JobSides.check(jobs)

    def product(name: str) -> DataFrame:
        return plan_for(name)(*shared_operands(share_left(jobs, *LAYOUTS[name]), entries, sides=sides))

    prints = {name: materialize(fingerprints(product(name), KEY), "fingerprints") for name in STRATEGIES}
    counts = spark.createDataFrame([], "job_id bigint, mismatches bigint, strategy string")
    for name in STRATEGIES:
        ranges = materialize(differing_prints(prints[name], prints["outer"], KEY), "differing-ranges")
        if not ranges.isEmpty():
            ranges = broadcast_if_small(ranges)
            c = mismatch_counts(*(within_ranges(product(plan), ranges, KEY) for plan in (name, "outer")), KEY)
            counts = counts.unionByName(c.withColumn("strategy", F.lit(name)))
    pairs = jobs.select("job_id", F.explode(F.array(*[F.lit(s) for s in STRATEGIES])).alias("strategy"))
    return pairs.join(counts, ["job_id", "strategy"], "left").select(
        "job_id", "strategy", F.coalesce(F.col("mismatches"), F.lit(0)).cast("long").alias("mismatches")
    )


def job_terms(spark: SparkSession, root: str) -> DataFrame:
    """Every term of each job's product before summing, one row per matching pair of entries."""
    _, a, b = shared_job_operands(spark, root)
    return partial_products(a, b, SHARED_KEYS).drop("shared_id")


def job_needed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Entries of B whose row index is a column A uses, per job."""
    _, a, b = job_operands(spark, root)
    return needed_rows(a, b, KEY).select("job_id", "i", "j", "v")


def job_column_support(spark: SparkSession, root: str) -> DataFrame:
    """Distinct occupied columns of A per job and row block."""
    jobs = runnable_jobs(spark, root, need_right=False)
    layouts = jobs.groupBy("left_id", "blocks").agg(F.min("job_id").alias("job_id"))
    a = operand(layouts, entry_rows(spark, root), "left_id", ("left_id", "blocks"), JobSides.check(jobs))
    support = materialize(column_support(a, "blocks", ["left_id", "blocks"]), "column-support")
    return support.join(broadcast_if_small(jobs.select("job_id", "left_id", "blocks")), ["left_id", "blocks"]).select("job_id", "block", "j")


def job_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Every operand entry of each job labelled with its tile on the job's grid."""
    _, a, b = job_operands(spark, root)
    return assign_tiles(a, b, ("grid_rows", "grid_cols"), "shape", KEY)


def top_product_cells(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest cells of each job's product, ties to the smaller ``i`` then ``j``.

    The window keeps at most ten rows per job in every task before the
    shuffle (a partial group limit), so a job's whole product never meets in
    one task.
    """
    c = products_outer(spark, root)
    w = Window.partitionBy("job_id").orderBy(F.desc("v"), "i", "j")
    ranked = c.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= TOP_CELLS)
    return ranked.select("job_id", F.col("rank").cast("int").alias("rank"), "i", "j", "v")


def inner_terms(a: DataFrame, b: DataFrame) -> DataFrame:
    """Terms through each inner index: (A rows in column x) times (B rows in row x).

    Both sides are counted per index before the join (partial aggregation),
    so a hot index costs one row, not its entries.
    """
    columns = a.groupBy(*held(SHARED_KEYS, a), F.col("j").alias("x")).agg(F.count("*").alias("ca"))
    rows = b.groupBy(*held(SHARED_KEYS, b), F.col("i").alias("x")).agg(F.count("*").alias("cb"))
    return columns.join(rows, [*held(SHARED_KEYS, a, b), "x"]).select("job_id", "x", (F.col("ca") * F.col("cb")).alias("terms"))


def term_sums(a: DataFrame, b: DataFrame) -> DataFrame:
    """``job_id, terms, sum_c``: number and sum of each job's terms, without joining entries.

    Fails if a single term does not fit in 64 bits: the largest and smallest terms of an
    inner index are products of its largest and smallest values.
    """
    def side(m: DataFrame, x: str, name: str) -> DataFrame:
        return m.groupBy(*held(SHARED_KEYS, m), F.col(x).alias("x")).agg(
            F.count("*").alias(f"n{name}"), F.sum(F.col("v").cast("decimal(19,0)")).cast("decimal(19,0)").alias(f"s{name}"),
            F.min("v").alias(f"low{name}"), F.max("v").alias(f"high{name}"))

    fits = F.greatest(*(exact_mul(F.col(x), F.col(y)) for x in ("lowa", "higha") for y in ("lowb", "highb"))).isNotNull()
    through = side(a, "j", "a").join(side(b, "i", "b"), [*held(SHARED_KEYS, a, b), "x"]).groupBy("job_id").agg(
        F.sum(F.col("na") * F.col("nb")).alias("terms"), F.sum(F.when(fits, F.col("sa") * F.col("sb"))).alias("total"))
    return through.select("job_id", "terms", checked(F.expr("try_cast(total AS bigint)"), "a sum").alias("sum_c"))


def cell_terms(a: DataFrame, b: DataFrame, layout_a=(), layout_b=()) -> DataFrame:
    """Number of terms landing on each output cell ``(i, k)`` of each job.

    Entries are first counted per coordinate, so repeated entries join once.
    ``layout_a`` / ``layout_b`` are extra columns of A and B carried to the cells.
    """
    ca = a.groupBy(*held(SHARED_KEYS, a), *layout_a, F.col("i").alias("_i"), F.col("j").alias("_x")).agg(
        F.count(F.lit(1)).alias("_av"))
    cb = b.groupBy(*held(SHARED_KEYS, b), *layout_b, F.col("i").alias("_x"), F.col("j").alias("_k")).agg(
        F.count(F.lit(1)).alias("_bv"))
    t, place = join_for_cells(ca, cb, [*held(SHARED_KEYS, a, b), "_x"])
    return t.groupBy(*SHARED_KEYS, *place, *layout_a, *layout_b, F.col("_i").alias("i"), F.col("_k").alias("k")).agg(
        F.sum(F.col("_av") * F.col("_bv")).alias("terms")).drop("shared_id", *place)


def row_terms(a: DataFrame, b: DataFrame, *carried: str) -> DataFrame:
    """``job_id, carried..., i, terms``: terms of each output row of each job, with the columns ``carried`` of B.

    A is shared by jobs, and B is counted per row, so no job's entries are copied or paired.
    """
    entries = a.groupBy("shared_id", F.col("i").alias("_i"), F.col("j").alias("_x")).agg(F.count(F.lit(1)).alias("_av"))
    rows = b.groupBy(*SHARED_KEYS, *carried, F.col("i").alias("_x")).agg(F.count(F.lit(1)).alias("_bv"))
    t, place = join_for_cells(entries, rows, ["shared_id", "_x"])
    return t.groupBy(*SHARED_KEYS, *place, *carried, F.col("_i").alias("i")).agg(
        F.sum(F.col("_av") * F.col("_bv")).alias("terms")).drop("shared_id", *place)


def inner_index_terms(spark: SparkSession, root: str) -> DataFrame:
    """Terms of each job's product passing through each inner index, to expose skew."""
    _, a, b = shared_job_operands(spark, root)
    return inner_terms(a, b).select("job_id", F.col("x").alias("j"), "terms")


def hot_inner_indices(spark: SparkSession, root: str) -> DataFrame:
    """The ten inner indices carrying the most terms per job, with their share of all terms."""
    _, a, b = shared_job_operands(spark, root)
    t = inner_terms(a, b)
    totals = t.groupBy("job_id").agg(F.sum("terms").alias("total"))
    w = Window.partitionBy("job_id").orderBy(F.desc("terms"), "x")
    top = t.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= TOP_CELLS)
    return top.join(totals, "job_id").select(
        "job_id", F.col("rank").cast("int").alias("rank"), F.col("x").alias("j"), "terms",
        (F.col("terms") / F.col("total")).cast("double").alias("share"),
    )


def with_dimension(jobs: DataFrame, entries: DataFrame) -> DataFrame:
    """``jobs`` with ``n``: the declared shape, else one plus the largest index of either operand."""
    largest = broadcast_if_small(entries.groupBy("matrix_id").agg(F.max(F.greatest("i", "j")).alias("m")))
    for side in ("left", "right"):
        jobs = jobs.join(largest.toDF(f"{side}_id", f"{side}_m"), f"{side}_id", "left")
    return jobs.withColumn("n", F.coalesce("shape", F.greatest("left_m", "right_m") + 1))


def tile_load(spark: SparkSession, root: str) -> DataFrame:
    """Terms and distinct output cells on each tile of each job's output grid."""
    jobs, entries = runnable_jobs(spark, root), entry_rows(spark, root)
    jobs = share_left(with_dimension(jobs, entries), "grid_rows", "n")
    a, b = shared_operands(jobs, entries, ("grid_rows", "grid_cols", "n"))
    a = a.withColumn("tile_row", band(F.col("i"), F.col("grid_rows"), F.col("n")))
    b = b.withColumn("tile_col", band(F.col("j"), F.col("grid_cols"), F.col("n")))
    cells = cell_terms(a, b, ["tile_row"], ["tile_col"])
    return cells.groupBy("job_id", "tile_row", "tile_col").agg(
        F.sum("terms").alias("terms"), F.count(F.lit(1)).alias("cells"))


def row_block_load(spark: SparkSession, root: str) -> DataFrame:
    """A rows, terms and distinct output cells per row block of each job."""
    jobs, a, b = shared_job_operands(spark, root, "blocks")
    a = a.withColumn("block", block_of(F.col("i"), F.col("blocks")))
    rows = a.groupBy("shared_id", "block").agg(F.count(F.lit(1)).alias("a_rows"))
    rows = jobs.select("job_id", "shared_id").join(rows, "shared_id")
    cells = cell_terms(a, b, ["block"]).groupBy("job_id", "block").agg(
        F.sum("terms").alias("terms"), F.count(F.lit(1)).alias("cells"))
    out = rows.join(cells, ["job_id", "block"], "left")
    return out.select("job_id", "block", "a_rows", F.coalesce("terms", F.lit(0)).cast("long").alias("terms"),
                      F.coalesce("cells", F.lit(0)).cast("long").alias("cells"))


def replication_cost(spark: SparkSession, root: str) -> DataFrame:
    """Row copies of B sent by the all-blocks plan versus the pruned row-block plan, per job."""
    sums = job_index_sums(runnable_jobs(spark, root), entry_rows(spark, root))
    return sums.select(
        "job_id", F.col("blocks").cast("int").alias("blocks"),
        (F.col("b_indices") * F.col("blocks")).cast("long").alias("naive_copies"), F.col("pruned_indices").alias("pruned_copies"))


def plan_shuffle_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per job and plan: operand rows that enter the plan's join, copies included.

    ``outer`` and ``staged`` send each entry once; ``row_block`` sends B once
    per block; ``row_block_pruned`` sends row ``x`` of B to each block whose
    columns include ``x``; ``tiled`` sends A once per grid column and B once
    per grid row.  Computed from per-index counts, without joining entries.
    """
    base = job_index_sums(runnable_jobs(spark, root), entry_rows(spark, root))
    a_rows, b_rows = F.col("a_rows"), F.col("b_rows")
    volume = {
        "outer": a_rows + b_rows,
        "row_block": a_rows + b_rows * F.col("blocks"),
        "row_block_pruned": a_rows + F.col("pruned_b"),
        "staged": a_rows + b_rows,
        "tiled": a_rows * F.col("grid_cols") + b_rows * F.col("grid_rows"),
    }
    plans = F.explode(F.array(*[F.struct(F.lit(k).alias("strategy"), v.cast("long").alias("join_rows"))
                                for k, v in volume.items()]))
    return base.select("job_id", "a_rows", "b_rows", plans.alias("p")).select(
        "job_id", "p.strategy", "a_rows", "b_rows", "p.join_rows")


def product_summary(spark: SparkSession, root: str) -> DataFrame:
    """Operand cells, terms, result cells and result sum of each job's product.

    Terms and the result sum come from per-index counts and sums of the
    operands (the sum of all terms is the sum over x of column-x sum of A
    times row-x sum of B); only the result cell count needs the product's cells.
    """
    jobs, a, b = shared_job_operands(spark, root)
    nnz_a = a.select("shared_id", "i", "j").distinct().groupBy("shared_id").agg(F.count(F.lit(1)).alias("nnz_a"))
    nnz_a = jobs.select("job_id", "shared_id").join(nnz_a, "shared_id").drop("shared_id")
    nnz_b = b.select("job_id", "i", "j").distinct().groupBy("job_id").agg(F.count(F.lit(1)).alias("nnz_b"))
    through = term_sums(a, b)
    nnz_c = cell_terms(a, b).groupBy("job_id").agg(F.count(F.lit(1)).alias("nnz_c"))
    out = jobs.select("job_id")
    for part in (nnz_a, nnz_b, through, nnz_c):
        out = out.join(part, "job_id", "left")
    zero = F.lit(0)
    return out.select(
        "job_id",
        *[F.coalesce(c, zero).cast("long").alias(c) for c in ("nnz_a", "nnz_b", "terms", "nnz_c", "sum_c")],
    )


def approx_product_nnz(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of cells of each job's product, without summing the product.

    Each term's output cell feeds a HyperLogLog sketch (1% standard error); no shuffle by output cell takes
    place.  Large products are made in places that share no cell, so their estimates add up.
    """
    jobs, a, b = shared_job_operands(spark, root)
    left = a.select("shared_id", F.col("i").alias("_i"), F.col("j").alias("_x"), F.col("v").alias("_av"))
    right = b.select(*SHARED_KEYS, F.col("i").alias("_x"), F.col("j").alias("_k"), F.col("v").alias("_bv"))
    terms, place = join_for_cells(left, right, ["shared_id", "_x"])
    est = terms.groupBy(*SHARED_KEYS, *place).agg(F.approx_count_distinct(F.struct("_i", "_k"), 0.01).alias("estimate"))
    est = est.groupBy("job_id").agg(F.sum("estimate").alias("estimate"))
    return jobs.select("job_id").join(est, "job_id", "left").select(
        "job_id", F.coalesce(F.col("estimate"), F.lit(0)).cast("double").alias("estimate"))


def approx_heavy_inner_indices(spark: SparkSession, root: str) -> DataFrame:
    """Inner indices carrying at least 1% of a job's terms.

    The summary is the per-index count of A columns and B rows, built with
    partial aggregation; it has one row per occupied inner index, never one
    per term.  Indices at or above 1% of the job's total are reported with
    their term count.
    """
    _, a, b = shared_job_operands(spark, root)
    t = inner_terms(a, b)
    totals = t.groupBy("job_id").agg(F.sum("terms").alias("total"))
    heavy = t.join(totals, "job_id").where(F.col("terms") >= F.col("total") * 0.01)
    return heavy.select("job_id", F.col("x").alias("j"), F.col("terms").cast("double").alias("estimate"))


# DuckDB statements of the queries above, over the tables registered as views.
# Common part: jobs whose operands exist, and their entry rows.
JOB_OPERANDS_SQL = """
WITH jobs AS (
    SELECT * FROM product_jobs
    WHERE left_id IN (SELECT matrix_id FROM matrices) AND right_id IN (SELECT matrix_id FROM matrices)
      {extra}),
e AS (SELECT matrix_id, i, j, v FROM entries WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL),
a AS (SELECT jobs.*, e.i, e.j, e.v FROM jobs JOIN e ON e.matrix_id = jobs.left_id),
b AS (SELECT jobs.*, e.i, e.j, e.v FROM jobs JOIN e ON e.matrix_id = jobs.right_id)
"""
_KNOWN_STRATEGY = (
    "AND (strategy IS NULL OR lower(trim(strategy)) IN "
    "('tiled', 'outer', 'row_block', 'row_block_pruned', 'staged'))"
)
_PRODUCT_SQL = """
SELECT a.job_id, a.i, b.j, CAST(SUM(a.v * b.v) AS BIGINT) AS v
FROM a JOIN b ON a.job_id = b.job_id AND a.j = b.i
GROUP BY 1, 2, 3
"""

PRODUCTS_SQL = JOB_OPERANDS_SQL.format(extra="") + _PRODUCT_SQL
PRODUCTS_WITH_KNOWN_STRATEGY_SQL = JOB_OPERANDS_SQL.format(extra=_KNOWN_STRATEGY) + _PRODUCT_SQL

PRODUCTS_PLUS_BASE_SQL = JOB_OPERANDS_SQL.format(
    extra="AND base_id IS NOT NULL AND base_id IN (SELECT matrix_id FROM matrices)"
) + """,
c AS (SELECT jobs.job_id, e.i, e.j, e.v FROM jobs JOIN e ON e.matrix_id = jobs.base_id),
t AS (SELECT a.job_id, a.i, b.j, a.v * b.v AS v FROM a JOIN b ON a.job_id = b.job_id AND a.j = b.i
      UNION ALL SELECT job_id, i, j, v FROM c)
SELECT job_id, i, j, CAST(SUM(v) AS BIGINT) AS v FROM t GROUP BY 1, 2, 3
"""

STRATEGY_CROSS_CHECK_SQL = JOB_OPERANDS_SQL.format(extra=_KNOWN_STRATEGY) + """
SELECT job_id, s.strategy, CAST(0 AS BIGINT) AS mismatches
FROM jobs, (VALUES ('tiled'), ('outer'), ('row_block'), ('row_block_pruned'), ('staged')) s(strategy)
"""

JOB_TERMS_SQL = JOB_OPERANDS_SQL.format(extra="") + """
SELECT a.job_id, a.i, a.j, b.j AS k, a.v * b.v AS v
FROM a JOIN b ON a.job_id = b.job_id AND a.j = b.i
"""

JOB_NEEDED_ROWS_SQL = JOB_OPERANDS_SQL.format(extra="") + """
SELECT b.job_id, b.i, b.j, b.v FROM b
WHERE EXISTS (SELECT 1 FROM a WHERE a.job_id = b.job_id AND a.j = b.i)
"""

JOB_COLUMN_SUPPORT_SQL = """
SELECT DISTINCT p.job_id, CAST(((e.i % p.blocks) + p.blocks) % p.blocks AS INTEGER) AS block, e.j
FROM product_jobs p JOIN entries e ON e.matrix_id = p.left_id
WHERE p.left_id IN (SELECT matrix_id FROM matrices)
  AND e.i IS NOT NULL AND e.j IS NOT NULL AND e.v IS NOT NULL
"""

_SHAPE_SQL = """,
n AS (SELECT job_id, coalesce(max(shape), max(greatest(i, j)) + 1) AS n
      FROM (SELECT job_id, shape, i, j FROM a UNION ALL SELECT job_id, shape, i, j FROM b) GROUP BY job_id)
"""
_BAND_SQL = "CAST(CASE WHEN {x} <= 0 THEN 0 WHEN {x} >= n.n THEN {q} - 1 ELSE least(({x} * {q}) // n.n, {q} - 1) END AS INTEGER)"

JOB_TILES_SQL = JOB_OPERANDS_SQL.format(extra="") + _SHAPE_SQL + f"""
SELECT s.job_id, s.side,
       {_BAND_SQL.format(x='s.i', q='s.grid_rows')} AS tile_row,
       {_BAND_SQL.format(x='s.j', q='s.grid_cols')} AS tile_col,
       s.i, s.j, s.v
FROM (SELECT 'A' AS side, * FROM a UNION ALL SELECT 'B' AS side, * FROM b) s JOIN n ON n.job_id = s.job_id
"""

TOP_PRODUCT_CELLS_SQL = JOB_OPERANDS_SQL.format(extra="") + """,
c AS (""" + _PRODUCT_SQL + """)
SELECT job_id, CAST(rank AS INTEGER) AS rank, i, j, v FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY v DESC, i, j) AS rank FROM c)
WHERE rank <= 10
"""

_INNER_TERMS_SQL = """,
t AS (SELECT ca.job_id, ca.x, ca.n * cb.n AS terms
      FROM (SELECT job_id, j AS x, count(*) AS n FROM a GROUP BY 1, 2) ca
      JOIN (SELECT job_id, i AS x, count(*) AS n FROM b GROUP BY 1, 2) cb
      ON ca.job_id = cb.job_id AND ca.x = cb.x)
"""

INNER_INDEX_TERMS_SQL = JOB_OPERANDS_SQL.format(extra="") + _INNER_TERMS_SQL + """
SELECT job_id, x AS j, terms FROM t
"""

HOT_INNER_INDICES_SQL = JOB_OPERANDS_SQL.format(extra="") + _INNER_TERMS_SQL + """
SELECT job_id, CAST(rank AS INTEGER) AS rank, x AS j, terms, CAST(terms AS DOUBLE) / total AS share FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY terms DESC, x) AS rank,
           sum(terms) OVER (PARTITION BY job_id) AS total FROM t)
WHERE rank <= 10
"""

TILE_LOAD_SQL = JOB_OPERANDS_SQL.format(extra="") + _SHAPE_SQL + f"""
SELECT a.job_id,
       {_BAND_SQL.format(x='a.i', q='a.grid_rows')} AS tile_row,
       {_BAND_SQL.format(x='b.j', q='a.grid_cols')} AS tile_col,
       count(*) AS terms, count(DISTINCT (a.i, b.j)) AS cells
FROM a JOIN b ON a.job_id = b.job_id AND a.j = b.i JOIN n ON n.job_id = a.job_id
GROUP BY 1, 2, 3
"""

ROW_BLOCK_LOAD_SQL = JOB_OPERANDS_SQL.format(extra="") + """,
ab AS (SELECT *, CAST(((i % blocks) + blocks) % blocks AS INTEGER) AS block FROM a),
r AS (SELECT job_id, block, count(*) AS a_rows FROM ab GROUP BY 1, 2),
t AS (SELECT ab.job_id, ab.block, count(*) AS terms, count(DISTINCT (ab.i, b.j)) AS cells
      FROM ab JOIN b ON ab.job_id = b.job_id AND ab.j = b.i GROUP BY 1, 2)
SELECT r.job_id, r.block, r.a_rows, coalesce(t.terms, 0) AS terms, coalesce(t.cells, 0) AS cells
FROM r LEFT JOIN t ON r.job_id = t.job_id AND r.block = t.block
"""

REPLICATION_COST_SQL = JOB_OPERANDS_SQL.format(extra="") + """,
br AS (SELECT DISTINCT job_id, i AS x FROM b),
s AS (SELECT DISTINCT job_id, ((i % blocks) + blocks) % blocks AS block, j AS x FROM a)
SELECT jobs.job_id, CAST(jobs.blocks AS INTEGER) AS blocks,
       CAST((SELECT count(*) FROM br WHERE br.job_id = jobs.job_id) * jobs.blocks AS BIGINT) AS naive_copies,
       (SELECT count(*) FROM s JOIN br ON s.job_id = br.job_id AND s.x = br.x
        WHERE s.job_id = jobs.job_id) AS pruned_copies
FROM jobs
"""

PRODUCT_SUMMARY_SQL = JOB_OPERANDS_SQL.format(extra="") + """,
p AS (SELECT a.job_id, a.i, b.j, a.v * b.v AS v FROM a JOIN b ON a.job_id = b.job_id AND a.j = b.i)
SELECT jobs.job_id,
       (SELECT count(DISTINCT (i, j)) FROM a WHERE a.job_id = jobs.job_id) AS nnz_a,
       (SELECT count(DISTINCT (i, j)) FROM b WHERE b.job_id = jobs.job_id) AS nnz_b,
       (SELECT count(*) FROM p WHERE p.job_id = jobs.job_id) AS terms,
       (SELECT count(DISTINCT (i, j)) FROM p WHERE p.job_id = jobs.job_id) AS nnz_c,
       (SELECT CAST(coalesce(sum(v), 0) AS BIGINT) FROM p WHERE p.job_id = jobs.job_id) AS sum_c
FROM jobs
"""

PLAN_SHUFFLE_VOLUME_SQL = JOB_OPERANDS_SQL.format(extra="") + """,
na AS (SELECT job_id, count(*) AS n FROM a GROUP BY 1),
nb AS (SELECT job_id, count(*) AS n FROM b GROUP BY 1),
s AS (SELECT DISTINCT job_id, ((i % blocks) + blocks) % blocks AS block, j AS x FROM a),
pb AS (SELECT s.job_id, count(*) AS n FROM s JOIN b ON b.job_id = s.job_id AND b.i = s.x GROUP BY 1),
v AS (SELECT jobs.job_id, jobs.blocks, jobs.grid_rows, jobs.grid_cols, coalesce(na.n, 0) AS a_rows,
             coalesce(nb.n, 0) AS b_rows, coalesce(pb.n, 0) AS pruned_b
      FROM jobs LEFT JOIN na USING (job_id) LEFT JOIN nb USING (job_id) LEFT JOIN pb USING (job_id))
SELECT job_id, 'outer' AS strategy, a_rows, b_rows, a_rows + b_rows AS join_rows FROM v
UNION ALL SELECT job_id, 'row_block', a_rows, b_rows, a_rows + b_rows * blocks FROM v
UNION ALL SELECT job_id, 'row_block_pruned', a_rows, b_rows, a_rows + pruned_b FROM v
UNION ALL SELECT job_id, 'staged', a_rows, b_rows, a_rows + b_rows FROM v
UNION ALL SELECT job_id, 'tiled', a_rows, b_rows, a_rows * grid_cols + b_rows * grid_rows FROM v
"""

APPROX_HEAVY_INNER_INDICES_SQL = JOB_OPERANDS_SQL.format(extra="") + _INNER_TERMS_SQL + """
SELECT job_id, x AS j, CAST(terms AS DOUBLE) AS estimate FROM (
    SELECT *, sum(terms) OVER (PARTITION BY job_id) AS total FROM t)
WHERE terms >= 0.01 * total
"""
