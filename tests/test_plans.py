"""Physical plans: no Python evaluation, no cartesian products, pushed-down scans, bounded layouts."""

from __future__ import annotations

import pytest

from tessera.plans import matrices, products


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    products.products_outer,
    products.products_row_block,
    products.products_row_block_pruned,
    products.products_tiled,
    products.top_product_cells,
    matrices.gram_matrices,
    matrices.col_sums,
])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, root, query):
    plan = plan_text(query(spark, root))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_top_cells_limit_before_the_shuffle(spark, root):
    plan = plan_text(products.top_product_cells(spark, root))
    assert "WindowGroupLimit" in plan


def test_column_sums_aggregate_partially(spark, root):
    plan = plan_text(matrices.col_sums(spark, root))
    assert plan.count("HashAggregate") >= 4


def _exchanges(df) -> int:
    return plan_text(df).count("Exchange hashpartitioning")


@pytest.fixture(scope="module")
def hot(spark):
    """Operands of a few kilobytes with 36 million terms, nearly all of them through one inner index."""
    rest = spark.range(870).selectExpr("id AS i", "id AS j", "1L AS v")
    a = spark.range(6000).selectExpr("id AS i", "7L AS j", "1L AS v").union(rest)
    b = spark.range(6000).selectExpr("7L AS i", "id AS j", "1L AS v").union(rest)
    return a, b


def test_terms_of_a_hot_index_are_spread_evenly(spark, hot):
    from pyspark.sql import functions as F

    from tessera.operators.multiply import partial_products

    loads = [row["count"] for row in partial_products(*hot).groupBy(F.spark_partition_id()).count().collect()]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(loads) == 6001 * 6001 + 869
    assert len(loads) == tasks and max(loads) < 2 * sum(loads) / tasks


@pytest.mark.parametrize("strategy", ["row_block", "row_block_pruned", "tiled", "staged"])
def test_every_plan_counts_all_terms_of_a_hot_index(hot, strategy):
    from pyspark.sql import functions as F

    from tessera.operators.multiply import matmul

    a, b = (side.where(F.greatest("i", "j") < 1100) for side in hot)
    total = matmul(a, b, strategy, blocks=2, grid=(2, 2), stages=2).agg(F.sum("v"), F.count("*")).first()
    assert tuple(total) == (1101 * 1101 + 869, 1100 * 1100)


def test_tiles_take_two_shuffles_when_a_tile_may_stay_whole(spark, hot):
    from tessera.operators.multiply import matmul

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.requireAllClusterKeysForCoPartition": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        assert _exchanges(matmul(*hot, "tiled", grid=(4, 4), shape=6000)) == 2
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_small_right_operand_leaves_the_left_one_in_place(spark):
    from tessera.operators.multiply import matmul

    a = spark.range(3000).selectExpr("id % 90 AS i", "id % 70 AS j", "id AS v")
    b = spark.range(500).selectExpr("id % 70 AS i", "id % 11 AS j", "id - 99 AS v")
    product = matmul(a, b, "row_block", broadcast=True)
    assert "SortMergeJoin" not in plan_text(product) and _exchanges(product) == 2  # rows of B, cells of C
    assert sorted(product.collect()) == sorted(matmul(a, b, "outer").collect())


def test_bands_are_joined_without_a_shuffle(spark):
    from pyspark.sql import functions as F

    from tessera.operators.multiply import band_terms, store_bands

    side = spark.range(1000).select((F.col("id") % 50).alias("_x"), F.col("id").alias("v"), (F.col("id") % 50 / 25).cast("int").alias("_band"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left, right = (spark.table(store_bands(side.withColumnRenamed("v", name), ["_x"], 4)) for name in ("a", "b"))
        terms = band_terms(left, right, 1, ["_x"])
        assert "Exchange" not in plan_text(terms) and "SortMergeJoin" in plan_text(terms)
        assert terms.count() == 25 * 20 * 20
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_left_operand_is_moved_once_for_all_its_jobs(spark):
    from tessera.plans.jobs import share_left, shared_operands

    jobs = spark.createDataFrame(
        [(n, 7, 100 + n, None, name, 2, 2 + n % 2, 4, 2, None) for n, name in enumerate(products.STRATEGIES * 4)],
        "job_id long, left_id long, right_id long, base_id long, strategy_name string, grid_rows int, grid_cols int,"
        " blocks int, stages int, shape long")
    entries = spark.createDataFrame(
        [(7, i, i % 5, i) for i in range(30)] + [(100 + n, x, n, x + n) for n in range(20) for x in range(0, 5, 2)],
        "matrix_id long, i long, j long, v long")
    a, b = shared_operands(share_left(jobs, "blocks"), entries)
    assert (a.count(), b.count()) == (30, 60)
    expected = {(n, i, n, i * (i % 5 + n)) for n in range(20) for i in range(30) if i % 5 % 2 == 0}
    assert {tuple(r) for r in products.products_by_job_strategy(jobs, entries).select("job_id", "i", "j", "v").collect()} == expected
    for name in products.STRATEGIES:
        a, b = shared_operands(share_left(jobs, *products.LAYOUTS[name]), entries)
        assert a.count() <= 60
        assert {tuple(r) for r in products.plan_for(name)(a, b).select("job_id", "i", "j", "v").collect()} == expected


def store_of_one_left_matrix(spark, path, jobs):
    """A store in which ``jobs`` jobs multiply one matrix of 1,000 entries in 50 columns by another."""
    rows = [(1, k, k % 50, 1) for k in range(1000)] + [(2, k, 0, 1) for k in range(0, 60, 2)] * 2
    spark.createDataFrame(rows, "matrix_id bigint, i bigint, j bigint, v bigint").write.parquet(f"{path}/entries.parquet")
    spark.createDataFrame([(1,), (2,)], "matrix_id bigint").write.parquet(f"{path}/matrices.parquet")
    spark.createDataFrame(
        [(k, 1, 2, None, "outer", 4, 4, 3, 1, None) for k in range(jobs)],
        "job_id bigint, left_id bigint, right_id bigint, base_id bigint, strategy string, grid_rows int, grid_cols int, blocks int, "
        "stages int, shape bigint").write.parquet(f"{path}/product_jobs.parquet")
    return str(path)


def test_column_support_is_found_once_for_all_jobs_of_a_matrix(spark, tmp_path, monkeypatch):
    root, written, write = store_of_one_left_matrix(spark, tmp_path, 40), [], products.materialize
    monkeypatch.setattr(products, "materialize", lambda *args: written.append(write(*args)) or written[-1])
    found = products.job_column_support(spark, root).collect()
    assert {tuple(row) for row in found} == {(job, k % 3, k % 50) for job in range(40) for k in range(1000)}
    assert [table.count() for table in written] == [150] and len(found) == 40 * 150


def test_inner_indices_are_counted_once_for_all_jobs_of_a_matrix(spark, tmp_path, monkeypatch):
    from tessera.plans import jobs

    root, written, write = store_of_one_left_matrix(spark, tmp_path, 40), [], jobs.materialize
    monkeypatch.setattr(jobs, "materialize", lambda *args: written.append(write(*args)) or written[-1])
    found = products.replication_cost(spark, root).collect()
    assert sorted(map(tuple, found)) == [(job, 3, 90, 75) for job in range(40)]
    assert [table.count() for table in written] == [50, 30]


def test_shuffle_volume_of_jobs_that_share_a_matrix(spark, tmp_path):
    found = products.plan_shuffle_volume(spark, store_of_one_left_matrix(spark, tmp_path, 2)).collect()
    rows = {"outer": 1060, "row_block": 1180, "row_block_pruned": 1150, "staged": 1060, "tiled": 4240}
    assert {tuple(row) for row in found} == {(job, plan, 1000, 60, moved) for job in range(2) for plan, moved in rows.items()}


def test_plan_choice_of_jobs_that_share_a_matrix(spark, tmp_path):
    from tessera.plans.planning import product_plan_choice

    found = product_plan_choice(spark, store_of_one_left_matrix(spark, tmp_path, 2)).drop("reason").collect()
    assert sorted(map(tuple, found)) == [(job, "row_block_pruned", None, None, 1860, 0.04) for job in range(2)]


def test_terms_of_large_products_are_summed_where_they_arise(hot):
    from pyspark.sql import functions as F

    from tessera.operators.multiply import matmul_outer, matmul_row_block_pruned

    a, b = (side.where(F.greatest("i", "j") < 1100) for side in hot)
    a = a.withColumn("shared", F.lit(1))
    b = b.withColumns({"shared": F.lit(1), "job": F.explode(F.array(F.lit(1), F.lit(2)))})
    for product in (matmul_outer(a, b, ["shared", "job"]), matmul_row_block_pruned(a, b, 2, ["shared", "job"])):
        assert "_row_place" in plan_text(product)
        sums = product.groupBy("job").agg(F.sum("v"), F.count("*")).collect()
        assert sorted(map(tuple, sums)) == [(job, 1101 * 1101 + 869, 1100 * 1100) for job in (1, 2)]
    assert _exchanges(matmul_outer(a, b, ["shared", "job"])) == 1  # the operands, not the terms


def left_rows(monkeypatch, module) -> list[int]:
    """Numbers of left rows that ``module`` joins from now on."""
    counts, join = [], module.join_for_cells
    monkeypatch.setattr(module, "join_for_cells", lambda left, *args: counts.append(left.count()) or join(left, *args))
    return counts


def test_tiles_only_receive_entries_of_a_shared_matrix_that_they_need(spark, tmp_path, monkeypatch):
    from tessera.operators import multiply

    root, counts = store_of_one_left_matrix(spark, tmp_path, 10), left_rows(monkeypatch, multiply)
    found = products.products_tiled(spark, root)
    # Columns 0, 2, ... 48 of the left matrix meet a row of the right one, whose only column lies in one tile column.
    assert counts == [10 * 500] and found.count() == 10 * 500


def test_planning_moves_a_shared_matrix_once(spark, tmp_path, monkeypatch):
    from tessera.plans import planning

    root, counts = store_of_one_left_matrix(spark, tmp_path, 40), left_rows(monkeypatch, products)
    assert {tuple(row) for row in planning.row_block_skew(spark, root).collect()} == {
        (job, block, row, 2, 2 / 1000) for job in range(40) for block, row in enumerate((0, 4, 2))}
    assert {tuple(row)[:3] for row in planning.balanced_bands(spark, root).collect()} == {
        (job, axis, band) for job in range(40) for axis, bands in (("row", 4), ("column", 1)) for band in range(bands)}
    assert counts == [1000, 1000]


def test_estimated_cells_of_a_product_made_in_several_places(spark, tmp_path):
    root = store_of_one_left_matrix(spark, tmp_path / "jobs", 2)
    large = spark.range(1500).selectExpr("1L AS matrix_id", "id AS i", "7L AS j", "1L AS v").union(
        spark.range(1500).selectExpr("2L AS matrix_id", "7L AS i", "id AS j", "1L AS v"))
    large.write.mode("overwrite").parquet(f"{root}/entries.parquet")
    for row in products.approx_product_nnz(spark, root).collect():
        assert abs(row.estimate / 1500**2 - 1) < 0.05


def test_cross_check_compares_cells_only_where_plans_differ(spark, root, monkeypatch):
    from pyspark.sql import functions as F

    compared, plan_for, mismatch_counts = [], products.plan_for, products.mismatch_counts

    def wrong_tiles(name):
        plan = plan_for(name)
        return (lambda a, b: plan(a, b).withColumn("v", F.col("v") + (F.col("i") % 2))) if name == "tiled" else plan

    def counted(a, b, keys):
        compared.append(keys)
        return mismatch_counts(a, b, keys)

    monkeypatch.setattr(products, "mismatch_counts", counted)
    assert products.strategy_cross_check(spark, root).where("mismatches <> 0").isEmpty() and not compared
    odd = {r.job_id: r.n for r in products.products_outer(spark, root).where("i % 2 = 1").groupBy("job_id").agg(
        F.count("*").alias("n")).collect()}
    monkeypatch.setattr(products, "plan_for", wrong_tiles)
    found = products.strategy_cross_check(spark, root).where("mismatches <> 0").collect()
    assert odd and {(r.job_id, r.strategy): r.mismatches for r in found} == {(job, "tiled"): n for job, n in odd.items()}
    assert len(compared) == 1
