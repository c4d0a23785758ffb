"""The matrix store: Parquet tables under one root folder.

``matrices`` is the catalog, ``entries`` the stored entries, ``entry_deltas``
additive updates, ``product_jobs`` requested products, ``job_runs`` their
attempts, ``gen_requests`` generator requests and ``text_lines`` the raw lines
of tuple-text directories.  ``large_entries`` holds large generated matrices and
``product_chains`` requested products of three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def entry_rows(spark: SparkSession, root: str, table: str = "entries") -> DataFrame:
    """Stored entries that can take part in a product: ``matrix_id, i, j, v`` all present."""
    e = read_table(spark, root, table)
    return e.where(F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("v").isNotNull()).select(
        "matrix_id", "i", "j", "v"
    )


def all_entry_rows(spark: SparkSession, root: str) -> DataFrame:
    """Usable entries of all matrices, those of the large generated ones included."""
    return entry_rows(spark, root).unionByName(entry_rows(spark, root, "large_entries"))
