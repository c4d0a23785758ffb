"""Session-level helpers: the shared checkpoint folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows, and of bytes, a side may have to be shipped to every task.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 256 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that reliable checkpoints and staged tables go to.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting (a test or a laptop) gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    Used between rounds of iterative plans: the plan no longer grows with the
    rounds, a lost executor only repeats the current round, and the data is
    computed once (an eager ``checkpoint()`` would compute it twice).
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes; reads no further than the row bound."""
    fixed = 8 * len(df.columns)
    varying = [F.octet_length(F.col(f"`{name}`").cast("string")) for name, kind in df.dtypes
               if kind in ("string", "binary") or "<" in kind]
    size = sum((F.coalesce(length, F.lit(0)) for length in varying), F.lit(fixed))
    rows, size = df.limit(max_rows + 1).agg(F.count("*"), F.sum(size)).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows`` rows and ``BROADCAST_MAX_BYTES`` bytes.

    Beyond the bound the frame is returned unchanged, so the join shuffles
    both sides and adaptive execution splits skewed partitions.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df
