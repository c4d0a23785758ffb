"""Jobs on small stores whose rows the shared tables do not contain: huge indices, late deltas, odd folder names."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from tessera import STRATEGIES, matmul
from tessera.plans.products import product_summary
from tessera.plans.text import ingest_text_matrices, multiply_text_runs
from tessera.streaming.status import stream_delta_windows

MOMENT = dt.datetime(2026, 6, 1)
ENTRY = "matrix_id bigint, i bigint, j bigint, v bigint"
DELTA = "delta_id bigint, matrix_id bigint, i bigint, j bigint, dv bigint, event_time timestamp_ntz, arrived_at timestamp_ntz"
LINE = "path string, file string, line_no bigint, line string"


def store(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


@pytest.mark.parametrize("strategy", sorted(STRATEGIES))
def test_huge_indices(spark, strategy):
    top = 1 << 62
    a = spark.createDataFrame([(top, top + 5, 2), (3, top, 7), (top - 1, 1, 1)], "i bigint, j bigint, v bigint")
    b = spark.createDataFrame([(top + 5, top, 3), (top, 0, 5), (1, top + 9, 4)], "i bigint, j bigint, v bigint")
    cells = {tuple(row) for row in matmul(a, b, strategy).select("i", "j", "v").collect()}
    assert cells == {(top, top, 6), (3, 0, 35), (top - 1, top + 9, 4)}


def test_run_names_come_back_as_written(spark, tmp_path):
    root = str(tmp_path)
    lines = [(f"{run}/{side}", "part-00000", 1, f"(x,0,0,{v})") for run in ("007", "a b/c+d%2=é", "") for side, v in (("left", 2), ("right", 3))]
    store(spark, root, "text_lines", lines, LINE)
    assert {tuple(row) for row in multiply_text_runs(spark, root).collect()} == {("007", 0, 0, 6), ("a b/c+d%2=é", 0, 0, 6), ("", 0, 0, 6)}
    store(spark, root, "text_lines", [("007", "part-00000", 1, "(1,2,3)")], LINE)
    assert [row.path for row in ingest_text_matrices(spark, root).collect()] == ["007"]
    assert multiply_text_runs(spark, root).count() == 0
    store(spark, root, "text_lines", [("", "part-00000", 1, "(1,2,3)")], LINE)
    assert [row.path for row in ingest_text_matrices(spark, root).collect()] == [""]
    store(spark, root, "text_lines", [("007", "part-00000", 1, "broken")], LINE)
    assert ingest_text_matrices(spark, root).count() == 0


def test_windows_that_open_after_newer_arrivals_are_emitted(spark, tmp_path):
    hours = lambda n: dt.timedelta(hours=n)
    new = (1, 1, 0, 0, 5, MOMENT + hours(50), MOMENT + hours(50))
    old = (2, 1, 0, 0, 7, MOMENT, MOMENT + hours(1))
    folder = tmp_path / "entry_deltas.parquet"
    for row in (new, old):
        spark.createDataFrame([row], DELTA).coalesce(1).write.mode("append").parquet(str(folder))
        time.sleep(1.1)  # the stream takes files by their age
    out = str(tmp_path / "out")
    stream_delta_windows(spark, str(tmp_path), out, max_files=1)
    final = spark.read.option("recursiveFileLookup", True).parquet(f"{out}/final")
    assert [(row.window_start, row.dv_sum) for row in final.collect()] == [(MOMENT, 7)]


JOB = ("job_id bigint, left_id bigint, right_id bigint, base_id bigint, strategy string, grid_rows int, grid_cols int, "
       "blocks int, stages int, shape bigint, out_path string, mode string")


def product_store(spark, root, jobs):
    """A store with matrices 1 (value 3), 2 (value 2^62) and 3 (terms that cancel) and ``jobs`` of ``id, left, right, path``."""
    top = 1 << 62
    store(spark, root, "matrices", [(1,), (2,), (3,), (4,)], "matrix_id bigint")
    store(spark, root, "entries", [(1, 0, 0, 3), (2, 0, 0, top), (3, 0, 0, top), (3, 1, 0, -top), (4, 0, 0, top), (4, 0, 1, -top)], ENTRY)
    rows = [(job, left, right, None, "outer", 1, 1, 1, 1, None, path, "error") for job, left, right, path in jobs]
    store(spark, root, "product_jobs", rows, JOB)


def spark_jobs(spark, run) -> int:
    """Number of Spark jobs that ``run`` starts."""
    def last() -> int:
        spark.range(1).count()
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None))

    before = last()
    run()
    return last() - before


def test_summary_fails_on_terms_that_do_not_fit(spark, tmp_path):
    root = str(tmp_path)
    product_store(spark, root, [(1, 3, 4, "x")])
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        product_summary(spark, root).collect()
