"""What each filter removes in every order that the filters can run in.

A document that fails several filters is removed by whichever of them runs first, so the
numbers of one order say little about a filter.  Documents are first counted by the set of filters that they
fail, a mask of one bit per filter.  A recursive query then builds all orders letter by letter: each
level extends every prefix by one unused filter, and finds from the counts, not the documents, what that step removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import stripped
from tessera.session import materialize
from tessera.sources.tables import read_table


def _total(count: str, condition: str) -> str:
    """SQL for the sum of ``count`` over the masks that meet ``condition``."""
    return f"aggregate(c.masks, 0L, (sum, m) -> sum + if({condition}, m.{count}, 0L))"


_REMOVED = "m.mask & w.applied = 0 AND m.mask & f.bit > 0"

# One row per part, order of filters and step; {cells} has the masks of each part, :filters the letters and bits.
FILTER_ORDERS_SQL = f"""
WITH RECURSIVE walk AS (
  SELECT part, '' AS filter_order, 0 AS applied, CAST(array() AS array<struct<
    step: int, letter: string, kept: bigint, removed: bigint, redundant: bigint, unique_fails: bigint,
    good_lost: bigint, toxic_lost: bigint>>) AS steps
  FROM {{cells}}
  UNION ALL
  SELECT w.part, w.filter_order || f.letter, w.applied | f.bit, array_append(w.steps, named_struct(
    'step', length(w.filter_order) + 1,
    'letter', f.letter,
    'kept', {_total("n", "m.mask & (w.applied | f.bit) = 0")},
    'removed', {_total("n", _REMOVED)},
    'redundant', {_total("n", "m.mask & w.applied > 0 AND m.mask & f.bit > 0")},
    'unique_fails', {_total("n", "m.mask = f.bit")},
    'good_lost', {_total("good", _REMOVED)},
    'toxic_lost', {_total("toxic", _REMOVED)}))
  FROM walk w JOIN {{cells}} c ON c.part = w.part LATERAL VIEW inline(:filters) f AS letter, bit
  WHERE w.applied & f.bit = 0
),
-- LIMIT ALL lifts the limit on rows of a recursion, which many parts would reach.
orders AS (SELECT * FROM walk LIMIT ALL),
steps AS (SELECT part, filter_order, inline(steps) FROM orders WHERE length(filter_order) = size(:filters))
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, letter) AS shapley
FROM steps
"""


def audit_orders(docs: DataFrame, filters: str) -> DataFrame:
    """The steps of all orders of ``filters``, for each part of ``docs``.

    ``docs`` has ``part`` (string, null counts as empty), a boolean column for each letter of ``filters``, true
    where the document fails it (null counts as false), and ``good`` and ``toxic`` (null counts as false).  A part has one row per order and
    step: documents ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but removed
    earlier), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` among the
    removed, and ``shapley``, what the step's filter removes summed over all orders.  Without documents there are no rows.
    """
    bits = {letter: 1 << at for at, letter in enumerate(filters)}
    mask = sum((F.when(F.col(letter), bit).otherwise(0) for letter, bit in bits.items()), F.lit(0))
    counts = docs.groupBy(F.coalesce("part", F.lit("")).alias("part"), mask.alias("mask")).agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    cells = materialize(counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks")), "filter-masks")
    letters = F.array(*(F.struct(F.lit(letter), F.lit(bit)) for letter, bit in bits.items()))
    return docs.sparkSession.sql(FILTER_ORDERS_SQL, {"filters": letters}, cells=cells)


def text_failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language) and the five text filters for every row of ``docs``; null texts are empty.

    ``A``: under 200 words; ``B``: under half of the words are distinct; ``C``: over 3% of the characters are A-Z;
    ``D``: any of ``#$%&*|``; ``E``: the text of a smaller ``doc_id``.  Equal texts are found by their digest.  The smallest ``doc_id``
    of each digest is joined back on both, so that the copies of one text are spread over all tasks.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.when(stripped(text) == "", F.array().cast("array<string>")).otherwise(F.split(stripped(text), "[ \t-\r]+"))
    rows = docs.select("doc_id", F.col("lang").alias("part"), text.alias("text"), words.alias("words")).select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
        (F.size("words") < 200).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 3 * F.char_length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"))
    rows = materialize(rows, "filter-flags")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeated = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["digest", "doc_id"], "left").withColumn("E", repeated).drop("digest", "first")


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the five text filters over all stored documents, by language, against their labels."""
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failures = text_failures(read_table(spark, root, "documents"))
    return audit_orders(failures.join(labels, "doc_id", "left"), "ABCDE")
