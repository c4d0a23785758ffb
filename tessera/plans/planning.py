"""Choosing how to multiply: the plan, grid and number of blocks that suit each product job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import block_of
from tessera.functions.tiles import floor_div
from tessera.operators.running import running_total
from tessera.plans.jobs import job_index_sums, runnable_jobs, shared_job_operands
from tessera.plans.products import JOB_OPERANDS_SQL, row_terms
from tessera.session import broadcast_if_small, materialize
from tessera.sources.tables import entry_rows

# Tasks that a plan is chosen for, and the grids that have as many tiles.
TASKS = 16
GRIDS = ((1, 16), (2, 8), (4, 4), (8, 2), (16, 1))


def row_block_skew(spark: SparkSession, root: str) -> DataFrame:
    """``job_id, block, i, row_terms, share``: the output row with the most terms in each row block.

    Ties go to the smaller row.  ``share`` is the row's part of all terms of the job: more
    blocks than one over the largest share do not shorten the slowest one.
    """
    _, a, b = shared_job_operands(spark, root)
    rows = row_terms(a, b, "blocks")
    blocks = rows.groupBy("job_id", block_of(F.col("i"), F.col("blocks")).alias("block")).agg(
        F.min(F.struct((-F.col("terms")).alias("less"), "i")).alias("top"), F.sum("terms").alias("terms"))
    totals = blocks.groupBy("job_id").agg(F.sum("terms").alias("total"))
    most = -F.col("top.less")
    return blocks.join(totals, "job_id").select(
        "job_id", "block", "top.i", most.alias("row_terms"), (most / F.col("total")).alias("share"))


def balanced_bands(spark: SparkSession, root: str) -> DataFrame:
    """``job_id, axis, band, first_index, last_index, terms``: output rows and columns cut into bands of nearly equal work.

    An index goes to the band in which the terms before it end, out of as many equal shares of all terms as the job's grid
    has rows or columns.  A band thus exceeds its share by less than the terms of its last index.
    """
    _, a, b = shared_job_operands(spark, root)
    through = a.groupBy("shared_id", F.col("j").alias("i")).agg(F.count("*").alias("n"))
    columns = b.groupBy("shared_id", "job_id", "grid_cols", "i", "j").agg(F.count("*").alias("m")).join(through, ["shared_id", "i"])
    columns = columns.groupBy("job_id", "grid_cols", "j").agg(F.sum(F.col("m") * F.col("n")).alias("terms"))
    names = "job_id", "bands", "index", "terms"
    work = [side.toDF(*names).withColumn("axis", F.lit(axis)) for axis, side in (("row", row_terms(a, b, "grid_rows")), ("column", columns))]
    work = materialize(work[0].unionByName(work[1]), "index-terms")
    key = ["job_id", "axis"]
    totals = broadcast_if_small(work.groupBy(*key).agg(F.sum("terms").alias("total")))
    placed = running_total(work, key, ["index"], "terms", "before").join(totals, key)
    share = floor_div(F.col("before").cast("decimal(20,0)") * F.greatest("bands", F.lit(1)), F.col("total").cast("decimal(20,0)"))
    bands = placed.groupBy(*key, share.alias("share")).agg(
        F.min("index").alias("first_index"), F.max("index").alias("last_index"), F.sum("terms").alias("terms"))
    nth = F.row_number().over(Window.partitionBy(*key).orderBy("share")) - 1
    return bands.select(*key, nth.alias("band"), "first_index", "last_index", "terms")


def product_plan_choice(spark: SparkSession, root: str) -> DataFrame:
    """``job_id, plan, grid_rows, grid_cols, moved_rows, top_share, reason``: the plan that moves the fewest rows.

    The outer plan moves both operands and every term, the row-block plans copy rows of B, and the
    tiled plan copies A to its grid's columns and B to its rows.  The outer plan is
    ruled out when one inner index carries more terms than an even task would.
    """
    sizes = job_index_sums(runnable_jobs(spark, root), entry_rows(spark, root), F.lit(TASKS))
    n_a, n_b, terms = F.col("a_rows"), F.col("b_rows"), F.col("terms")
    even = F.col("top") * TASKS <= terms
    moved = [
        ("outer", None, None, F.when(even, n_a + n_b + terms)),
        ("row_block", None, None, n_a + TASKS * n_b),
        ("row_block_pruned", None, None, n_a + n_b + F.col("support") + F.col("pruned_b")),
        *(("tiled", rows, columns, n_a * columns + n_b * rows) for rows, columns in GRIDS),
    ]
    options = F.array(*(
        F.struct(
            rows.alias("moved_rows"), F.lit(nth).alias("nth"), F.lit(plan).alias("plan"),
            F.lit(grid_rows).cast("int").alias("grid_rows"), F.lit(grid_cols).cast("int").alias("grid_cols"))
        for nth, (plan, grid_rows, grid_cols, rows) in enumerate(moved)
    ))
    best = F.array_min(F.filter(options, lambda option: option["moved_rows"].isNotNull()))
    share = F.when(terms > 0, F.col("top") / terms).otherwise(0.0)
    reason = F.concat(
        F.lit("moves the fewest rows for "), terms, F.lit(" terms"),
        F.when(even, "").otherwise("; outer ruled out by a hot inner index"))
    return sizes.select("job_id", best.alias("best"), share.alias("top_share"), reason.alias("reason")).select(
        "job_id", "best.plan", "best.grid_rows", "best.grid_cols", "best.moved_rows", "top_share", "reason")


# DuckDB statements of the queries above.
ROW_BLOCK_SKEW_SQL = JOB_OPERANDS_SQL.format(extra="") + """,
r AS (SELECT a.job_id, CAST(((a.i % a.blocks) + a.blocks) % a.blocks AS INTEGER) AS block, a.i, count(*) AS n
      FROM a JOIN b ON b.job_id = a.job_id AND b.i = a.j GROUP BY 1, 2, 3),
w AS (SELECT *, row_number() OVER (PARTITION BY job_id, block ORDER BY n DESC, i) AS nth,
             sum(n) OVER (PARTITION BY job_id) AS total FROM r)
SELECT job_id, block, i, n AS row_terms, CAST(n AS DOUBLE) / total AS share FROM w WHERE nth = 1
"""
PRODUCT_PLAN_CHOICE_SQL = JOB_OPERANDS_SQL.format(extra="") + """,
x AS (SELECT a.job_id, a.j, count(*) AS n FROM a JOIN b ON b.job_id = a.job_id AND b.i = a.j GROUP BY 1, 2),
s AS (SELECT DISTINCT job_id, ((i % 16) + 16) % 16 AS block, j FROM a),
z AS (SELECT jobs.job_id,
             (SELECT count(*) FROM a WHERE a.job_id = jobs.job_id) AS a,
             (SELECT count(*) FROM b WHERE b.job_id = jobs.job_id) AS b,
             (SELECT coalesce(sum(n), 0) FROM x WHERE x.job_id = jobs.job_id) AS terms,
             (SELECT coalesce(max(n), 0) FROM x WHERE x.job_id = jobs.job_id) AS top,
             (SELECT count(*) FROM s WHERE s.job_id = jobs.job_id) AS s,
             (SELECT count(*) FROM s JOIN b ON b.job_id = s.job_id AND b.i = s.j WHERE s.job_id = jobs.job_id) AS p
      FROM jobs),
o AS (SELECT job_id, 0 AS nth, 'outer' AS plan, NULL AS r, NULL AS c, a + b + terms AS moved FROM z WHERE top * 16 <= terms
      UNION ALL SELECT job_id, 1, 'row_block', NULL, NULL, a + 16 * b FROM z
      UNION ALL SELECT job_id, 2, 'row_block_pruned', NULL, NULL, a + b + s + p FROM z
      UNION ALL SELECT job_id, 3 + g, 'tiled', (1 << g), (16 >> g), a * (16 >> g) + b * (1 << g) FROM z, range(5) t(g)),
w AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY moved, nth) AS place FROM o)
SELECT w.job_id, plan, CAST(r AS INTEGER) AS grid_rows, CAST(c AS INTEGER) AS grid_cols, CAST(moved AS BIGINT) AS moved_rows,
       CASE WHEN terms > 0 THEN CAST(top AS DOUBLE) / terms ELSE 0 END AS top_share
FROM w JOIN z ON z.job_id = w.job_id WHERE place = 1
"""
