"""Streams of run records and deltas summarized by key and by event-time window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import ntz_literal
from tessera.session import materialize, scratch_dir
from tessera.plans.deltas import KEPT, arrival_log, changed_by
from tessera.sources.state import ChangeLog
from tessera.streaming.state import for_each_batch, run_until_caught_up, stream_table

WINDOW = "1 hour"
WINDOW_KEY = ["matrix_id", "window_start"]


def stream_job_status(spark: SparkSession, root: str, out_dir: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Each job's current run (highest attempt, then later start, then larger run id) as records stream in.

    A streaming aggregation keeps the maximum ``(attempt, started_at, run_id)``
    struct per job in the state store; copies of a run collapse by construction.
    Every batch's updated rows are appended to the ``status`` table.
    """
    out_dir = out_dir or scratch_dir(spark, "stream-status")
    latest = F.max(F.struct("attempt", "started_at", "run_id", "status", "ended_at")).alias("run")
    status = ChangeLog(spark, f"{out_dir}/status", lambda rows: rows.groupBy("job_id").agg(latest).select("job_id", "run.*"))
    runs = stream_table(spark, root, "job_runs", max_files)
    updates = runs.groupBy("job_id").agg(latest).select("job_id", "run.*")
    writer = updates.writeStream.outputMode("update").foreachBatch(for_each_batch(status.append))
    run_until_caught_up(writer, f"{out_dir}/_checkpoint")
    current = status.read()
    if current is None:
        return spark.createDataFrame([], "job_id long, attempt int, status string, started_at timestamp_ntz, "
                                         "ended_at timestamp_ntz")
    return current.select("job_id", "attempt", "status", "started_at", "ended_at")


def _on_time() -> Column:
    return F.col("arrived_at") <= F.col("window_end") + F.expr("INTERVAL 2 HOURS")


def _sum_windows(rows: DataFrame) -> DataFrame:
    """Windows with their counts and sums; those whose deltas were all replaced are left out."""
    g = rows.groupBy(*WINDOW_KEY, "window_end").agg(F.sum("deltas").alias("deltas"), F.sum("dv_sum").alias("dv_sum"))
    return g.where(F.col("deltas") > 0)


def stream_delta_windows(spark: SparkSession, root: str, out_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Count and sum deltas per matrix and hour of event time, setting late deltas aside.

    A delta (its earliest copy) is late when it arrived more than two hours
    after its window closed; late deltas are appended to the ``late`` side
    log.  The ``windows`` table sums each window's figures from the signed change that every
    batch brings.  A window is appended once to the ``final`` log when the latest arrival
    passes its close plus the allowed lateness, so it can no longer change; this includes windows whose first
    delta only lands after that.
    """
    out_dir = out_dir or scratch_dir(spark, "stream-windows")
    kept = arrival_log(spark, f"{out_dir}/kept")
    windows = ChangeLog(spark, f"{out_dir}/windows", _sum_windows)
    horizon = ChangeLog(spark, f"{out_dir}/horizon", lambda rows: rows.agg(F.max("h").alias("h")))
    late, final = ChangeLog(spark, f"{out_dir}/late"), ChangeLog(spark, f"{out_dir}/final")

    def fold(batch: DataFrame, nth: int) -> None:
        w = F.window("event_time", WINDOW)
        signed = materialize(changed_by(kept, batch, nth), "delta-changes")
        framed = signed.select("matrix_id", "dv", "s", "arrived_at", w.start.alias("window_start"), w.end.alias("window_end"))
        late.append(framed.where(~_on_time() & (F.col("s") > 0)).drop("s"), nth)
        windows.append(framed.where(_on_time()).groupBy(*WINDOW_KEY, "window_end").agg(
            F.sum("s").cast("long").alias("deltas"), F.sum(F.col("dv") * F.col("s")).alias("dv_sum")), nth)
        horizon.append(batch.agg(F.max("arrived_at").alias("h")), nth)
        now, emitted = horizon.read(before=nth + 1).first()["h"], final.read(before=nth)
        if now is not None:
            close = F.col("window_end") + F.expr("INTERVAL 2 HOURS")
            done = windows.read(before=nth + 1).where(close < ntz_literal(now))
            final.append(done if emitted is None else done.join(emitted, WINDOW_KEY, "left_anti"), nth)
        kept.append(batch.select(*KEPT), nth)

    deltas = stream_table(spark, root, "entry_deltas", max_files)
    run_until_caught_up(deltas.writeStream.foreachBatch(for_each_batch(fold)), f"{out_dir}/_checkpoint")
    current = windows.read()
    if current is None:
        return spark.createDataFrame([], "matrix_id long, window_start timestamp_ntz, deltas long, dv_sum long")
    return current.select("matrix_id", "window_start", F.col("deltas").cast("long"), F.col("dv_sum").cast("long"))


# DuckDB statements of the final results of the streams above.
STREAM_JOB_STATUS_SQL = """
SELECT job_id, arg_max(attempt, (attempt, started_at, run_id)) AS attempt,
       arg_max(status, (attempt, started_at, run_id)) AS status,
       arg_max(started_at, (attempt, started_at, run_id)) AS started_at,
       arg_max(ended_at, (attempt, started_at, run_id)) AS ended_at
FROM job_runs GROUP BY job_id
"""
STREAM_DELTA_WINDOWS_SQL = """
WITH k AS (SELECT delta_id, arg_min((matrix_id, dv, event_time, arrived_at), (arrived_at, matrix_id, i, j, dv)) AS d
           FROM entry_deltas GROUP BY delta_id),
w AS (SELECT d[1] AS matrix_id, d[2] AS dv, date_trunc('hour', d[3]) AS window_start, d[4] AS arrived_at FROM k)
SELECT matrix_id, window_start, count(*) AS deltas, CAST(SUM(dv) AS BIGINT) AS dv_sum FROM w
WHERE arrived_at <= window_start + INTERVAL 3 HOUR
GROUP BY 1, 2
"""
