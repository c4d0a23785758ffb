"""Streams: a restart with the same folders neither loses nor repeats input."""

from __future__ import annotations

import tempfile

from tessera.plans import text
from tessera.streaming import status
from tessera.streaming import text_ingest
from tests.compare import rows_of_spark


def test_text_ingest_restart_is_exactly_once(spark, root):
    out = tempfile.mkdtemp(prefix="tessera-stream-")
    first = sorted(rows_of_spark(text_ingest.stream_text_ingest(spark, root, out)))
    again = sorted(rows_of_spark(text_ingest.stream_text_ingest(spark, root, out)))
    assert first == again
    assert len(first) == text.ingest_text_matrices(spark, root).count()


def test_job_status_restart(spark, root):
    out = tempfile.mkdtemp(prefix="tessera-status-")
    first = sorted(rows_of_spark(status.stream_job_status(spark, root, out)))
    assert first == sorted(rows_of_spark(status.stream_job_status(spark, root, out)))


def _split_store(spark, root, pieces=3):
    """A copy of the store whose delta table is a folder of ``pieces`` files in arrival order."""
    import os

    from tessera.sources.tables import read_table

    out = tempfile.mkdtemp(prefix="tessera-store-")
    for name in ("matrices", "entries", "product_jobs"):
        read_table(spark, root, name).write.parquet(f"{out}/{name}.parquet")
    d = read_table(spark, root, "entry_deltas").toPandas().sort_values(["arrived_at", "delta_id"])
    os.makedirs(f"{out}/entry_deltas.parquet")
    size = (len(d) + pieces - 1) // pieces
    chunks = [d.iloc[k * size:(k + 1) * size] for k in range(pieces)]
    return out, chunks


def _land(chunks, out, k):
    chunks[k].to_parquet(f"{out}/entry_deltas.parquet/part-{k:05d}.parquet", index=False, coerce_timestamps="us")


def _duck_store(out):
    import duckdb

    con = duckdb.connect()
    for name in ("matrices", "entries", "product_jobs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{out}/{name}.parquet/*.parquet')")
    con.execute(f"CREATE VIEW entry_deltas AS SELECT * FROM read_parquet('{out}/entry_deltas.parquet/*.parquet')")
    return con
