"""Running totals over groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize


def running_total(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the rows of the same group before this one in ``order``.

    All rows are sorted over all tasks.  A total is that of the group in earlier ranges of the sort, plus
    what comes before the row in its own range.  ``order`` must tell rows of a group apart; null keys are a group.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(rows.repartitionByRange(n, *keys, *order).withColumn("_range", F.spark_partition_id()), "sorted")
    upto = lambda *columns: Window.partitionBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(*keys, "_range").agg(F.sum(value).alias("_held"))
    ahead = sizes.select(
        *(F.col(key).alias(f"_{key}") for key in keys), F.col("_range").alias("_of"),
        F.coalesce(F.sum("_held").over(upto(*keys).orderBy("_range")), F.lit(0)).alias("_ahead"))
    within = F.coalesce(F.sum(value).over(upto(*keys, "_range").orderBy(*order)), F.lit(0))
    same = F.col("_range") == F.col("_of")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"_{key}"))
    return ranged.withColumn("_within", within).join(ahead, same).select(
        *rows.columns, (F.col("_ahead") + F.col("_within")).alias(name))
