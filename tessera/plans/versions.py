"""Consecutive stored versions of a matrix name, compared cell by cell.

Each version of a name is paired with the next higher version of the same
name (a window over the catalog).  A version's cells are its usable entries
summed per coordinate; an explicit 0 differs from a missing cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.compare import differing_parts, matrix_diff
from tessera.session import broadcast_if_small
from tessera.sources.tables import entry_rows, read_table

PAIR = ["name", "from_version", "to_version"]


def version_pairs(spark: SparkSession, root: str) -> DataFrame:
    """``name, from_version, to_version, from_id, to_id`` for each version and its successor."""
    m = read_table(spark, root, "matrices").select("name", "version", "matrix_id")
    w = Window.partitionBy("name").orderBy("version", "matrix_id")
    nxt = m.withColumn("to_version", F.lead("version").over(w)).withColumn("to_id", F.lead("matrix_id").over(w))
    return nxt.where(F.col("to_version").isNotNull()).select(
        "name", F.col("version").alias("from_version"), "to_version",
        F.col("matrix_id").alias("from_id"), "to_id")


def paired_versions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(pairs, older, newer)``: entries of the older and newer version of each pair, keyed by the pair."""
    pairs = version_pairs(spark, root)
    small = broadcast_if_small(pairs)
    e = entry_rows(spark, root)
    older = e.join(small.select(*PAIR, F.col("from_id").alias("matrix_id")), "matrix_id").drop("matrix_id")
    newer = e.join(small.select(*PAIR, F.col("to_id").alias("matrix_id")), "matrix_id").drop("matrix_id")
    return pairs, older, newer


def version_diff(spark: SparkSession, root: str) -> DataFrame:
    """Cells that differ between consecutive versions: ``left_v`` older, ``right_v`` newer."""
    _, older, newer = paired_versions(spark, root)
    return matrix_diff(older, newer, PAIR).select(*PAIR, "i", "j", "left_v", "right_v")


def version_equality(spark: SparkSession, root: str) -> DataFrame:
    """Per version pair: differing cells, differing cells ignoring zero sums, and equality.

    Versions share most of their entries, so only row ranges with different fingerprints are compared cell by cell.
    """
    pairs, older, newer = paired_versions(spark, root)
    found = matrix_diff(*differing_parts(older, newer, PAIR), PAIR)
    value = lambda side: F.coalesce(side, F.lit(0))
    counts = found.groupBy(*PAIR).agg(
        F.count("*").alias("mismatches"), F.count_if(value("left_v") != value("right_v")).alias("zeros_equal_mismatches"))
    out = pairs.select(*PAIR).join(counts, PAIR, "left").fillna(0, ["mismatches", "zeros_equal_mismatches"])
    return out.withColumn("equal", F.col("mismatches") == 0)


def snapshot_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per version pair: cells added, removed, changed and unchanged."""
    pairs, older, newer = paired_versions(spark, root)
    left = older.groupBy(*PAIR, "i", "j").agg(F.sum("v").alias("l"))
    right = newer.groupBy(*PAIR, "i", "j").agg(F.sum("v").alias("r"))
    both = left.join(right, [*PAIR, "i", "j"], "full")
    counts = both.groupBy(*PAIR).agg(
        F.count(F.when(F.col("l").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("r").isNull(), 1)).alias("removed"),
        F.count(F.when(F.col("l") != F.col("r"), 1)).alias("changed"),
        F.count(F.when(F.col("l") == F.col("r"), 1)).alias("unchanged"),
    )
    out = pairs.select(*PAIR).join(counts, PAIR, "left")
    return out.select(*PAIR, *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                               for c in ("added", "removed", "changed", "unchanged")])


# DuckDB statements of the queries above.
_SIDES_SQL = """
WITH m AS (SELECT name, version, matrix_id,
                  lead(version) OVER (PARTITION BY name ORDER BY version, matrix_id) AS to_version,
                  lead(matrix_id) OVER (PARTITION BY name ORDER BY version, matrix_id) AS to_id FROM matrices),
p AS (SELECT name, version AS from_version, to_version, matrix_id AS from_id, to_id FROM m WHERE to_version IS NOT NULL),
e AS (SELECT matrix_id, i, j, CAST(SUM(v) AS BIGINT) AS v FROM entries
      WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2, 3),
l AS (SELECT p.name, p.from_version, p.to_version, e.i, e.j, e.v FROM p JOIN e ON e.matrix_id = p.from_id),
r AS (SELECT p.name, p.from_version, p.to_version, e.i, e.j, e.v FROM p JOIN e ON e.matrix_id = p.to_id),
d AS (SELECT coalesce(l.name, r.name) AS name, coalesce(l.from_version, r.from_version) AS from_version,
             coalesce(l.to_version, r.to_version) AS to_version, coalesce(l.i, r.i) AS i, coalesce(l.j, r.j) AS j,
             l.v AS left_v, r.v AS right_v
      FROM l FULL JOIN r ON r.name = l.name AND r.from_version = l.from_version AND r.i = l.i AND r.j = l.j)
"""
VERSION_DIFF_SQL = _SIDES_SQL + """
SELECT name, from_version, to_version, i, j, left_v, right_v FROM d WHERE left_v IS DISTINCT FROM right_v
"""
VERSION_EQUALITY_SQL = _SIDES_SQL + """,
c AS (SELECT name, from_version, count(*) FILTER (WHERE left_v IS DISTINCT FROM right_v) AS mismatches,
             count(*) FILTER (WHERE nullif(left_v, 0) IS DISTINCT FROM nullif(right_v, 0)) AS zeros_equal_mismatches
      FROM d GROUP BY 1, 2)
SELECT p.name, p.from_version, p.to_version, coalesce(c.mismatches, 0) AS mismatches,
       coalesce(c.zeros_equal_mismatches, 0) AS zeros_equal_mismatches, coalesce(c.mismatches, 0) = 0 AS equal
FROM p LEFT JOIN c ON c.name = p.name AND c.from_version = p.from_version
"""
SNAPSHOT_CHANGE_COUNTS_SQL = _SIDES_SQL + """,
c AS (SELECT name, from_version, count(*) FILTER (WHERE left_v IS NULL) AS added,
             count(*) FILTER (WHERE right_v IS NULL) AS removed,
             count(*) FILTER (WHERE left_v <> right_v) AS changed,
             count(*) FILTER (WHERE left_v = right_v) AS unchanged FROM d GROUP BY 1, 2)
SELECT p.name, p.from_version, p.to_version, coalesce(c.added, 0) AS added, coalesce(c.removed, 0) AS removed,
       coalesce(c.changed, 0) AS changed, coalesce(c.unchanged, 0) AS unchanged
FROM p LEFT JOIN c ON c.name = p.name AND c.from_version = p.from_version
"""
