"""Approximate queries against exact answers computed from the same tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from tessera.plans import matrices, products


def test_product_nnz_estimate_within_five_percent(spark, root):
    est = {r["job_id"]: r["estimate"] for r in products.approx_product_nnz(spark, root).collect()}
    exact = {r["job_id"]: r["nnz_c"] for r in products.product_summary(spark, root).collect()}
    assert set(est) == set(exact)
    for job, n in exact.items():
        if n == 0:
            assert est[job] == 0
        else:
            assert abs(est[job] - n) <= 0.05 * n


def test_row_quantiles_rank_within_one_percent(spark, root):
    counts = matrices.row_cell_counts(spark, root).groupBy("matrix_id").agg(
        F.sort_array(F.collect_list("cells")).alias("c"))
    exact = {r["matrix_id"]: r["c"] for r in counts.collect()}
    for r in matrices.approx_row_nnz_quantiles(spark, root).collect():
        values = exact[r["matrix_id"]]
        n = len(values)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [k + 1 for k, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_spectral_radius_matches_dense_eigenvalues(spark, root):

    from tessera.sources.tables import read_table

    radius = {r["matrix_id"]: r["radius"] for r in matrices.spectral_radius(spark, root).collect()}
    sizes = {r["matrix_id"]: r["n_rows"] for r in
             read_table(spark, root, "matrices").where("kind = 'square'").collect()}
    assert set(radius) == set(sizes)
    cells = matrices.entry_cells(spark, root).where(F.col("matrix_id").isin(list(sizes))).collect()
    dense = {m: np.zeros((n, n)) for m, n in sizes.items()}
    for r in cells:
        n = sizes[r["matrix_id"]]
        if 0 <= r["i"] < n and 0 <= r["j"] < n:
            dense[r["matrix_id"]][r["i"], r["j"]] += r["v"]
    for m, a in dense.items():
        exact = float(max(abs(np.linalg.eigvals(a)))) if a.size else 0.0
        assert abs(radius[m] - exact) <= 1e-3 * max(exact, 1e-9) or (exact < 1e-6 and radius[m] < 1e-3)


def test_spectral_radius_of_parts_that_feed_each_other(spark, tmp_path):
    spark.createDataFrame([(1, "square", 2), (2, "square", 3), (3, "square", 2)], "matrix_id bigint, kind string, n_rows bigint").write.parquet(
        f"{tmp_path}/matrices.parquet")
    rows = [(1, 0, 0, 10), (1, 0, 1, 1), (1, 1, 1, 10), (2, 0, 1, 8), (2, 1, 2, 1), (2, 2, 0, 1), (3, 0, 1, 5)]
    spark.createDataFrame(rows, "matrix_id bigint, i bigint, j bigint, v bigint").write.parquet(f"{tmp_path}/entries.parquet")
    radius = {row.matrix_id: row.radius for row in matrices.spectral_radius(spark, str(tmp_path)).collect()}
    assert radius == {1: pytest.approx(10, rel=1e-3), 2: pytest.approx(2, rel=1e-3), 3: 0.0}


def test_spectral_radius_of_one_larger_part_among_many(spark, tmp_path):
    spark.createDataFrame([(1, "square", 3001), (2, "square", 5)], "matrix_id bigint, kind string, n_rows bigint").write.parquet(f"{tmp_path}/matrices.parquet")
    diagonal = spark.range(3001).selectExpr("1L AS matrix_id", "id AS i", "id AS j", "if(id = 1500, 101L, 100L) AS v")
    diagonal.write.parquet(f"{tmp_path}/entries.parquet")
    radius = {row.matrix_id: row.radius for row in matrices.spectral_radius(spark, str(tmp_path)).collect()}
    assert radius == {1: pytest.approx(101, rel=1e-3), 2: 0.0}
