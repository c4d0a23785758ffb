"""Mixing the sources of a corpus to target weights, measured in words.

Each document has a fixed hash.  A source takes every document as often as its
target holds the whole source, and for the rest those documents whose hash lies
below the source's threshold.  The thresholds come from histograms of words by hash
bucket: the bucket in which the budget runs out is split into finer buckets, again and
again, so that no sort is needed and only a sliver of the rows is read twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.words import word_count
from tessera.session import broadcast_if_small, materialize
from tessera.sources.tables import read_table

HASH_BITS = 60
BUCKET_BITS = 12
WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code point order, null last, get ``weights`` in turn and share the
    total size by them.  No target exceeds ``most`` times its source; what that
    leaves goes to the other sources by weight.  One row per source is sorted
    in one task here.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    weighted = totals.select("source", "source_size", weight.alias("weight"))
    # Sources reach their limit in the order of limit per weight. Those before the
    # first one that can hold its share are full; the rest share by weight.
    everything = Window.partitionBy()
    limit = (most * F.col("source_size")).cast("double")
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    share = left / F.sum("weight").over(rest)
    level = weighted.select("*", limit.alias("limit"), share.alias("share"))
    open_share = F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.col("share"))
    level = level.withColumn("level", F.max(open_share).over(everything))
    filled = F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit"))
    return level.select("source", "source_size", filled.alias("target"))


def _bucket(depth: int) -> Column:
    """The first ``depth`` bits of the document's hash."""
    return F.shiftright("hash", HASH_BITS - depth)


def budget_thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """``source, threshold``: hashes below the threshold hold about ``budget`` words of the source.

    ``rows``: ``source, size, hash``; ``budgets``: ``source, budget``.  The words below
    the threshold miss the budget by at most half of the document at it.
    """
    found = budgets.select("source", F.col("budget").cast("double"), F.lit(0).cast("bigint").alias("prefix"))
    for depth in range(BUCKET_BITS, HASH_BITS + 1, BUCKET_BITS):
        edge = found.select(F.col("source").alias("of"), "prefix", "budget")
        inside = F.col("source").eqNullSafe(F.col("of")) & (_bucket(depth - BUCKET_BITS) == F.col("prefix"))
        sums = (
            rows.join(broadcast_if_small(edge), inside)
            .groupBy("source", "budget", _bucket(depth).alias("bucket")).agg(F.sum("size").alias("size"))
        )
        upto = Window.partitionBy("source").orderBy("bucket")
        sums = sums.withColumn("below", F.sum("size").over(upto) - F.col("size"))
        last = depth == HASH_BITS
        # In the last round a bucket is one document: it is taken when more than half of it fits.
        holds = F.col("below") + (F.col("size") / 2 if last else F.lit(0)) <= F.col("budget")
        edges = sums.where(holds).groupBy("source").agg(
            F.max("bucket").alias("prefix"), F.max_by(F.col("budget") - F.col("below"), "bucket").alias("budget")
        )
        first = found.select(F.col("source").alias("of"), F.col("prefix").alias("parent"))
        nothing = F.shiftleft("parent", BUCKET_BITS) - (1 if last else 0)  # even the first document is too much
        found = materialize(
            first.join(edges, F.col("of").eqNullSafe(F.col("source")), "left").select(
                F.col("of").alias("source"),
                F.coalesce("prefix", nothing).alias("prefix"),
                F.coalesce("budget", F.lit(0.0)).alias("budget"),
            ),
            "mix-thresholds",
        )
    return found.select("source", (F.col("prefix") + 1).alias("threshold"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3, seed: int = 0) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``docs``.

    ``copies`` says how often the mix takes the document, at most ``most`` times.
    A null text has no words.  Rows with the same ``doc_id`` share their hash, so the mix takes them together;
    reruns give the same mix.
    """
    position = F.xxhash64(F.lit(seed), "doc_id").bitwiseAND((1 << HASH_BITS) - 1)
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), position.alias("hash"))
    rows = materialize(rows, "mix-sizes")
    targets = materialize(source_targets(rows, weights, most), "mix-targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", F.least(whole, F.lit(most)))
    budgets = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    thresholds = budget_thresholds(rows, budgets).withColumnRenamed("source", "of")
    plan = targets.join(thresholds, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "whole", "threshold"
    )
    extra = ((F.col("hash") < F.col("threshold")) & (F.col("whole") < most)).cast("bigint")
    return rows.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + extra).alias("copies")
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every stored document, with its source's size and target."""
    mix = mix_sources(read_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
