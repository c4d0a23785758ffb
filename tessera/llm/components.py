"""Connected components of a graph of links, as rounds of Spark joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); ``component`` is its smallest connected node.

    Alternating stars: all larger neighbours of a node move to its smallest neighbour,
    then all smaller ones do, until every component is a star around its smallest node.  The
    number of rounds grows with the logarithm of the longest path.  Links from a node to
    itself keep it in the result.
    """
    own = links.where("a = b").select(F.col("a").alias("node")).distinct()
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = materialize(ends.distinct(), "links")
    before = _fingerprint(stars)
    while before[0]:
        both = stars.select("a", "b").union(stars.select("b", "a")).toDF("a", "b")
        least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least")
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = materialize(large.distinct(), "links")
        least = materialize(large.groupBy("a").agg(F.min("b").alias("least")), "least")
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        stars = materialize(small.union(least.select("a", "least")).distinct(), "links")
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("node")).union(own).distinct().join(members.select("node"), "node", "left_anti")
    return members.union(roots.select("node", F.col("node").alias("component")))


def smallest_reached(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all that a matrix of links connects: each node with the smallest one it reaches.

    ``a`` and ``b`` name the nodes of the rows and columns; nodes without links are left out.
    """
    rows, columns = linked.any(axis=1), linked.any(axis=0)
    a, b, linked = a[rows], b[columns], linked[rows][:, columns]
    reach_a, reach_b, before = a, b, None
    none = np.iinfo(np.int64).max
    while len(a) and (before is None or (before != reach_b).any()):
        before = reach_b
        reach_a = np.minimum(reach_a, np.where(linked, reach_b[None], none).min(axis=1))
        reach_b = np.minimum(reach_b, np.where(linked, reach_a[:, None], none).min(axis=0))
    return np.r_[a, b], np.r_[reach_a, reach_b]
