"""The stages from raw documents to tokens on small tables."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm.bpe import tokenizer_path
from tessera.llm.sharding import write_shards

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _id string, id string, row string, copies string, digest string"
PROSE = "every small river finds its way to the open sea where ships wait for the morning tide and {} sailors sing of {} "


def table(spark, texts):
    rows = [(n, text, "en", "web", len(text or ""), *[f"mine {n}"] * 5) for n, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables(spark, name, stage):
    assert stage(spark, table(spark, []), "").collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_clean_documents_with_all_their_columns(spark, name, stage):
    words = [f"{a}{b}" for a in "lmnp" for b in ("ond", "ira", "uth")]
    texts = [(n, " ".join(f"{word}{n * 7 + k}" for k, word in enumerate(words * 6))) for n in range(6)]
    docs = table(spark, texts)
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(found.collect()) == sorted(docs.collect())


def test_one_of_near_copies_stays(spark):
    text = 3 * PROSE.format("old", "home")
    texts = [(1, text), (2, text), (None, text), (4, "something else")]
    found = corpus_pipeline.dedup_documents(spark, table(spark, texts), "").collect()
    assert sorted(row._id for row in found) == ["mine 1", "mine 4"]


def test_tokens_of_the_last_stage(spark):
    rows = corpus_pipeline.encode_tokens(spark, table(spark, [(1, "a b"), (2, None)]), "").collect()
    library = Tokenizer.from_file(tokenizer_path())
    for row in rows:
        text = {1: "a b", 2: ""}[row.doc_id]
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.decoded == text and row.n_tokens == len(row.ids) // 4


def test_written_shards_hold_every_row_once(spark, tmp_path):
    docs = table(spark, [(None, "abc" * 50), (1, "x" * 90), (1, "x" * 90), (2, None)])
    write_shards(docs, str(tmp_path / "shards"), 100)
    back = spark.read.option("basePath", str(tmp_path / "shards")).parquet(str(tmp_path / "shards"))
    assert back.columns == [*docs.columns, "shard"]
    assert sorted(map(repr, back.select(*docs.columns).collect())) == sorted(map(repr, docs.collect()))
