"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, root)`` and works on all documents that the stage before
it kept.  ``run`` writes the result of every stage as Parquet before the next one reads
it, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import encode_documents, tokenizer_path
from tessera.llm.line_dedup import drop_repeated_lines
from tessera.llm.mixing import mix_sources
from tessera.llm.near_dups import group_near_duplicates
from tessera.llm.quality import keep_good
from tessera.session import materialize
from tessera.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents without the lines that many of them share."""
    kept = drop_repeated_lines(docs, carry=tuple(docs.columns))
    values = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("bigint")}
    return kept.select(*(values.get(name, F.col("row")[name]).alias(name) for name in docs.columns))


def dedup_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates.

    A row that repeats the ``doc_id`` and text of another goes.  Rows without a ``doc_id`` are compared like all
    others; they go by a number made of their text, above usual ids, so that a row with an id is kept instead.
    """
    unnamed = F.xxhash64("text").bitwiseAND((1 << 62) - 1) + F.lit(1 << 62)
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", unnamed).alias("id"), F.md5("text").alias("digest"))
    groups = group_near_duplicates(rows.select(F.col("id").alias("doc_id"), "row.text"))
    kept = rows.join(groups.where("doc_id = group_id").select(F.col("doc_id").alias("id")), "id", "left_semi")
    return kept.dropDuplicates(["id", "digest"]).select("row.*")


def mix_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    taken = mix_sources(docs).where("copies > 0").select("doc_id", "source", "copies").distinct().toDF("id", "of", "copies")
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & F.col("row.source").eqNullSafe(F.col("of"))
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")).alias("copy")
    return rows.join(taken, same).select("row", copies).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    encoded = encode_documents(docs, tokenizer_path())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", dedup_lines),
    ("near-duplicate documents", dedup_documents),
    ("source mix", mix_documents),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
