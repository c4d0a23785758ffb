"""Product jobs: which can run, and the operand entries each one multiplies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import block_of
from tessera.operators._common import param
from tessera.operators.multiply import STRATEGIES
from tessera.session import broadcast_if_small, is_small, materialize
from tessera.sources.tables import entry_rows, read_table

# Largest number of operand matrix ids pushed into the entries scan as a filter.
MAX_PUSHED_IDS = 10_000

# Per-job layout parameters carried next to each operand entry.
JOB_PARAMS = ("strategy_name", "grid_rows", "grid_cols", "blocks", "stages", "shape")

# Group keys of products whose left operands are shared: ``shared_id`` is the first job of those that use a matrix alike.
SHARED_KEYS = ["shared_id", "job_id"]


def strategy_name(strategy: Column) -> Column:
    """The strategy trimmed of white space and lower-cased; null means ``tiled``."""
    trimmed = F.lower(F.regexp_replace(strategy, r"^\s+|\s+$", ""))
    return F.coalesce(trimmed, F.lit("tiled"))


def _exists(jobs: DataFrame, ids: DataFrame, column: str, flag: str) -> DataFrame:
    known = ids.select(F.col("matrix_id").alias(column), F.lit(True).alias(flag))
    return jobs.join(known, column, "left").fillna(False, [flag])


def job_checks(spark: SparkSession, root: str) -> DataFrame:
    """Every job with its normalized strategy and the first reason it cannot run (null if it can).

    Reasons, in order: ``unknown_strategy``, ``missing_left``, ``missing_right``,
    ``missing_base``.  Declared shapes never make a job fail.  The flags
    ``_strategy_ok``, ``_left_ok``, ``_right_ok`` and ``_base_ok`` keep each
    check, since a job may fail more than one.
    """
    jobs = read_table(spark, root, "product_jobs").withColumn("strategy_name", strategy_name(F.col("strategy")))
    ids = read_table(spark, root, "matrices").select("matrix_id").distinct()
    for column, flag in (("left_id", "_left_ok"), ("right_id", "_right_ok"), ("base_id", "_base_ok")):
        jobs = _exists(jobs, ids, column, flag)
    jobs = jobs.withColumn("_strategy_ok", F.col("strategy_name").isin(*STRATEGIES)).withColumn(
        "_base_ok", F.col("base_id").isNull() | F.col("_base_ok"))
    reason = (
        F.when(~F.col("_strategy_ok"), F.lit("unknown_strategy"))
        .when(~F.col("_left_ok"), F.lit("missing_left"))
        .when(~F.col("_right_ok"), F.lit("missing_right"))
        .when(~F.col("_base_ok"), F.lit("missing_base"))
    )
    return jobs.withColumn("reason", reason)


def runnable_jobs(
    spark: SparkSession,
    root: str,
    check_strategy: bool = False,
    check_base: bool = False,
    need_right: bool = True,
) -> DataFrame:
    """Jobs whose operands exist, optionally also with a known strategy and an existing base."""
    jobs = job_checks(spark, root)
    ok = F.col("_left_ok")
    if need_right:
        ok = ok & F.col("_right_ok")
    if check_strategy:
        ok = ok & F.col("_strategy_ok")
    if check_base:
        ok = ok & F.col("_base_ok")
    return jobs.where(ok)


def _operand_ids(jobs: DataFrame) -> Column:
    return F.explode(F.array_compact(F.array("left_id", "right_id", "base_id")))


@dataclass
class JobSides:
    """What the operand joins need to know about a job table, found once: whether it is
    small enough to broadcast, and the operand matrix ids when there are few of them."""

    small: bool
    ids: list[int] | None

    @classmethod
    def check(cls, jobs: DataFrame) -> JobSides:
        ids = jobs.select(_operand_ids(jobs).alias("m")).distinct().limit(MAX_PUSHED_IDS + 1).collect()
        return cls(is_small(jobs), [r[0] for r in ids] if len(ids) <= MAX_PUSHED_IDS else None)


def operand(jobs: DataFrame, entries: DataFrame, side: str, params=JOB_PARAMS,
            sides: JobSides | None = None) -> DataFrame:
    """Entries of matrix ``jobs[side]`` for every job: ``job_id, params..., i, j, v``.

    The job side is a catalog and is broadcast after a row-count check, so the
    large entries table is never shuffled on ``matrix_id`` (one matrix may hold
    a large share of all entries).  A matrix used by several jobs is sent to
    each of them.  ``sides`` carries checks already made on a table that
    contains ``jobs``.
    """
    sides = sides or JobSides.check(jobs)
    picked = jobs.where(F.col(side).isNotNull()).select("job_id", F.col(side).alias("matrix_id"), *params)
    if sides.ids is not None:
        # The operand ids reach the Parquet scan, which skips row groups of other matrices.
        entries = entries.where(F.col("matrix_id").isin(sides.ids))
    return entries.join(F.broadcast(picked) if sides.small else picked, "matrix_id").drop("matrix_id")


def share_left(jobs: DataFrame, *layout: str | Column) -> DataFrame:
    """``jobs`` with ``shared_id``: the first job with the same left operand and the same values of ``layout``."""
    return jobs.withColumn("shared_id", F.min("job_id").over(Window.partitionBy("left_id", *layout)))


def shared_operands(jobs: DataFrame, entries: DataFrame, params=JOB_PARAMS,
                    sides: JobSides | None = None) -> tuple[DataFrame, DataFrame]:
    """``A`` keyed by ``shared_id`` and ``B`` keyed by ``shared_id, job_id``, for jobs from ``share_left``.

    A large matrix that many jobs multiply from the left is thus read and moved once, not once a job.
    """
    sides = sides or JobSides.check(jobs)
    a = operand(jobs.where("job_id = shared_id"), entries, "left_id", ("shared_id", *params), sides).drop("job_id")
    return a, operand(jobs, entries, "right_id", ("shared_id", *params), sides)


def shared_job_operands(spark: SparkSession, root: str, *layout: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(jobs, A, B)`` for the runnable jobs; jobs with the same left operand and ``layout`` share ``A``."""
    jobs = share_left(runnable_jobs(spark, root), *layout)
    return jobs, *shared_operands(jobs, entry_rows(spark, root))


def index_counts(jobs: DataFrame, entries: DataFrame, blocks: str | Column) -> tuple[DataFrame, DataFrame]:
    """``(columns, rows)``: entries per column of each left operand and per row of each right one, counted once a matrix.

    ``columns`` has ``left_id, blocks, x, ca, s``, where ``s`` is in how many of the row blocks column ``x`` is occupied; ``rows`` has
    ``right_id, x, cb``.  However many jobs use a matrix, its entries are read and moved once for each number of ``blocks``.
    """
    layouts = jobs.select("left_id", param(blocks).alias("blocks")).distinct()
    rights = jobs.select("right_id").distinct()
    cells = entries.groupBy(F.col("matrix_id").alias("left_id"), "i", F.col("j").alias("x")).agg(F.count("*").alias("n"))
    columns = cells.join(broadcast_if_small(layouts), "left_id").groupBy(
        "left_id", "blocks", "x", block_of(F.col("i"), F.col("blocks")).alias("block")).agg(F.sum("n").alias("n"))
    columns = columns.groupBy("left_id", "blocks", "x").agg(F.sum("n").alias("ca"), F.count("*").alias("s"))
    rows = entries.join(broadcast_if_small(rights), F.col("matrix_id") == F.col("right_id")).groupBy(
        "right_id", F.col("i").alias("x")).agg(F.count("*").alias("cb"))
    return materialize(columns, "column-counts"), materialize(rows, "row-counts")


def job_index_sums(jobs: DataFrame, entries: DataFrame, blocks: str | Column = "blocks") -> DataFrame:
    """``jobs`` with figures of their operands and of the inner indices that both have, all 0 where there is none.

    ``a_rows`` and ``b_rows`` are entries, ``b_indices`` the occupied rows of B and ``support`` the pairs of a row block and a
    column in A.  ``terms`` and ``top`` are the terms of the product and of its heaviest inner index.  ``pruned_indices`` and ``pruned_b``
    are the rows of B, and their entries, that row blocks need, counted for each block.
    """
    columns, rows = index_counts(jobs, entries, blocks)
    jobs = jobs.withColumn("_blocks", param(blocks))
    a = columns.groupBy("left_id", F.col("blocks").alias("_blocks")).agg(F.sum("ca").alias("a_rows"), F.sum("s").alias("support"))
    b = rows.groupBy("right_id").agg(F.sum("cb").alias("b_rows"), F.count("*").alias("b_indices"))
    pairs = broadcast_if_small(jobs.select("left_id", "_blocks", "right_id").distinct())
    terms = F.col("ca") * F.col("cb")
    met = rows.join(pairs, "right_id").join(columns.withColumnRenamed("blocks", "_blocks"), ["left_id", "_blocks", "x"]).groupBy(
        "left_id", "_blocks", "right_id").agg(
        F.sum(terms).alias("terms"), F.max(terms).alias("top"), F.sum("s").alias("pruned_indices"),
        F.sum(F.col("s") * F.col("cb")).alias("pruned_b"))
    out = jobs.join(a, ["left_id", "_blocks"], "left").join(b, "right_id", "left").join(met, ["left_id", "_blocks", "right_id"], "left")
    return out.drop("_blocks").fillna(0, [*a.columns[2:], *b.columns[1:], *met.columns[3:]])


def job_operands(
    spark: SparkSession,
    root: str,
    check_strategy: bool = False,
    check_base: bool = False,
    with_base: bool = False,
    params=JOB_PARAMS,
):
    """``(jobs, A, B[, base])`` for the runnable jobs, operands keyed by ``job_id``."""
    jobs = runnable_jobs(spark, root, check_strategy, check_base)
    entries = entry_rows(spark, root)
    sides = JobSides.check(jobs)
    a = operand(jobs, entries, "left_id", params, sides)
    b = operand(jobs, entries, "right_id", params, sides)
    if with_base:
        return jobs, a, b, operand(jobs, entries, "base_id", params, sides)
    return jobs, a, b
