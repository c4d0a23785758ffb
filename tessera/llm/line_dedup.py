"""Removing lines that many documents share, such as menus, notices and boilerplate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import ascii_lower, stripped
from tessera.session import materialize
from tessera.sources.tables import read_table


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, version, pos, h1, h2``: the hashed key of every line of at least ``min_chars`` characters.

    The key is the stripped line in lower case (A-Z only).  Two 64-bit hashes keep
    different keys apart at any size.  ``version`` tells rows apart that share a ``doc_id``.
    """
    text = F.coalesce("text", F.lit(""))
    lines = docs.select("doc_id", F.xxhash64(text).alias("version"), F.posexplode(F.split(text, "\n", -1)))
    lines = lines.select("doc_id", "version", "pos", ascii_lower(stripped(F.col("col"))).alias("key"))
    return lines.where(F.char_length("key") >= min_chars).select(
        "doc_id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    )


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_text, row`` for every row of ``docs``; ``row`` holds the columns of ``carry``.

    Lines whose key occurs in at least ``min_docs`` documents are dropped,
    except in the document with the largest ``doc_id`` that holds the key; the other
    lines stay in their order.  A null or empty text is one empty line.  Rows with
    the same ``doc_id`` count as one document.  Rows without a ``doc_id`` count as one
    document too, and keep all their lines.
    """
    keys = materialize(line_keys(docs, min_chars), "line-keys")
    shared = (
        keys.select("h1", "h2", "doc_id").distinct()
        .groupBy("h1", "h2").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("home"))
        .where(F.col("n_docs") >= min_docs).select("h1", "h2", "home")
    )
    dropped = (
        keys.join(materialize(shared, "shared-lines"), ["h1", "h2"])
        .where(F.col("doc_id") != F.col("home"))
        .groupBy("doc_id", "version").agg(F.collect_set("pos").alias("dropped"))
    )
    text = F.coalesce("text", F.lit(""))
    carried = F.struct(*carry) if carry else F.lit(None)
    whole = docs.select("doc_id", "text", F.xxhash64(text).alias("version"), carried.alias("row"))
    lines = F.split(text, "\n", -1)
    n_dropped = F.coalesce(F.size("dropped"), F.lit(0))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.array_join(F.transform(places, lambda at: F.get("lines", at)), "\n")
    return (
        whole.join(dropped, ["doc_id", "version"], "left")
        .select("doc_id", text.alias("text"), lines.alias("lines"), "dropped", n_dropped.alias("n_dropped"), "row")
        .select(
            "doc_id",
            F.size("lines").cast("bigint").alias("n_lines"),
            F.col("n_dropped").cast("bigint"),
            F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("kept_text"),
            "row",
        )
    )


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines and dropped lines of every stored document, with a digest of the text that stays."""
    kept = drop_repeated_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


DOCUMENT_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(generate_series(1, len(l))) AS pos, unnest(l) AS line
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents)
), keyed AS (
  SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), shared AS (
  SELECT key, max(doc_id) AS home FROM keyed WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT k.doc_id, count(*) AS n_lines,
       count(*) FILTER (s.home <> k.doc_id) AS n_dropped,
       sha256(coalesce(string_agg(k.line, chr(10) ORDER BY k.pos)
                       FILTER (s.home IS NULL OR s.home = k.doc_id), '')) AS kept_sha256
FROM keyed k LEFT JOIN shared s USING (key)
GROUP BY k.doc_id
"""
