"""Language detection: held-out accuracy on stored documents, and odd texts."""

from __future__ import annotations

import numpy as np

from tessera.llm.language import ByteNetwork, detect_language, document_languages, to_windows, train_network

SCHEMA = "doc_id bigint, text string, lang string, score string"


def test_held_out_accuracy(spark, root):
    found = document_languages(spark, root)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    rows = found.join(docs, "doc_id").where("held_out AND lang IS NOT NULL").select("lang", "lang_pred").collect()
    assert len(rows) > 100
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.97 * len(rows)


def test_odd_texts(spark):
    # Two made-up languages with letters of their own.
    known = [(n, "abba baba " * (n % 7 + 1), "xa") for n in range(40)] + [(n, "éço océ " * (n % 7 + 1), "xb") for n in range(40, 80)]
    network = train_network(spark.createDataFrame([(*row, "") for row in known] + [(90, None, "xa", ""), (91, "abab", None, "")], SCHEMA))
    assert network.classes == ["xa", "xb"]
    texts = [(1, None), (2, ""), (3, "12 !?"), (4, "abba"), (4, "abba"), (None, "éço océ"), (6, "abba baba " * 200_000)]
    rows = detect_language(spark.createDataFrame([(*row, None, "") for row in texts], SCHEMA), network).collect()
    assert [(row.doc_id, row.lang_pred) for row in rows] == [
        (1, "und"), (2, "und"), (3, "und"), (4, "xa"), (4, "xa"), (None, "xb"), (6, "xa")]
    assert all(0 <= row.score <= 1 for row in rows)


def test_no_labelled_text(spark):
    docs = spark.createDataFrame([(1, "abba", None, "")], SCHEMA)
    network = train_network(docs)
    assert [row.lang_pred for row in detect_language(docs, network).collect()] == ["und"]
    assert detect_language(docs.limit(0), network).collect() == []


def test_gradients_match_differences():
    network = ByteNetwork(["a", "b", "c"])
    windows, labels = to_windows([b"some bytes", b"other ones", b"ABC"], 12), np.array([0, 2, 1])

    def loss():
        return -network.predict(windows)[np.arange(3), labels].mean()

    for values, grad in zip(network.parameters, network.gradients(windows, labels)):
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        kept = values[at]
        values[at] = kept + 1e-2
        above = loss()
        values[at] = kept - 1e-2
        assert np.isclose((above - loss()) / 2e-2, grad[at], rtol=0.05)
        values[at] = kept
