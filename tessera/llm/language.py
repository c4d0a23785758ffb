"""Language of texts by a small convolutional network over bytes.

Filters of several widths slide over a window of bytes; each keeps its strongest response anywhere in the window, and a
softmax layer turns these into probabilities.  A filter on single bytes is a table of one weight per place and byte value, so
the network runs and trains in plain numpy.  It learns from a bounded sample of labelled texts.  A text of any length is
cut into windows, and all of them vote by the bytes that they hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import broadcast_if_small
from tessera.sources.tables import read_table

WINDOW = 256
# Number of filters by width.
FILTERS = {2: 8, 3: 8, 4: 8}
# Texts of each language to learn from, and pieces of one window taken from each of them.
SAMPLE_TEXTS, PIECES = 500, 4
EPOCHS, BATCH, RATE = 12, 128, 0.01
UNKNOWN = "und"


def to_windows(texts: list[bytes], size: int = WINDOW) -> np.ndarray:
    """The bytes of all texts, A-Z in lower case, as rows of one window; a text starts a new row and is filled up with zeros."""
    padded = b"".join(text.ljust(max(-(-len(text) // size), 1) * size, b"\0") for text in texts)
    return np.frombuffer(padded.lower(), np.uint8).reshape(-1, size)


class ByteNetwork:
    """A filter table ``(place, byte, filter)``, max pooling and a softmax layer over ``classes``.

    Filters of all widths share the table: a narrow filter has no weight at the places beyond its width.
    """

    def __init__(self, classes: list[str], seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        self.classes = classes
        widths = np.repeat(list(FILTERS), list(FILTERS.values()))
        self.within = (np.arange(max(FILTERS))[:, None, None] < widths).astype(np.float32)
        self.table = random.normal(0, 0.1, (max(FILTERS), 256, len(widths))).astype(np.float32) * self.within
        self.weights = random.normal(0, 0.1, (len(widths) + 1, len(classes))).astype(np.float32)

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Every filter at every place of every window."""
        places, seen = windows.shape[1] - len(self.table) + 1, windows.astype(np.intp)
        out = np.take(self.table[0], seen, axis=0, mode="clip")[:, :places]
        for at in range(1, len(self.table)):
            out += np.take(self.table[at], seen, axis=0, mode="clip")[:, at : at + places]
        return out

    def log_probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.weights[:-1] + self.weights[-1]
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def predict(self, windows: np.ndarray, rows: int = 32) -> np.ndarray:
        """Log probability of each class for each window, ``rows`` windows at a time."""
        pooled = [self.responses(windows[at : at + rows]).max(axis=1) for at in range(0, len(windows), rows)]
        return self.log_probabilities(np.concatenate(pooled))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross entropy by ``parameters``; of a filter's places only the strongest has one."""
        found = self.responses(windows)
        best = found.argmax(axis=1)
        pooled = np.take_along_axis(found, best[:, None], 1)[:, 0]
        error = np.exp(self.log_probabilities(pooled))
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        slope, grad = error @ self.weights[:-1].T, np.zeros_like(self.table)
        for at in range(len(grad)):
            np.add.at(grad[at], (np.take_along_axis(windows, best + at, 1), np.arange(best.shape[1])[None]), slope)
        return [grad * self.within, np.vstack([pooled.T @ error, error.sum(axis=0)])]

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.table, self.weights]

    def fit(self, windows: np.ndarray, labels: np.ndarray, seed: int = 0) -> None:
        """Train by Adam; half of the windows of a batch are cut short, so that short texts are learned too."""
        random = np.random.default_rng(seed)
        means, squares = ([np.zeros_like(p) for p in self.parameters] for _ in range(2))
        step, steps = 0, EPOCHS * -(-len(windows) // BATCH)
        for _ in range(EPOCHS):
            order = random.permutation(len(windows))
            for at in range(0, len(order), BATCH):
                rows = order[at : at + BATCH]
                ends = np.where(random.random(len(rows)) < 0.5, random.integers(8, WINDOW, len(rows)), WINDOW)
                batch = np.where(np.arange(WINDOW) < ends[:, None], windows[rows], np.uint8(0))
                step += 1
                rate = RATE * (1 - step / (steps + 1))
                for p, g, m, s in zip(self.parameters, self.gradients(batch, labels[rows]), means, squares):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)


def sample_pieces(docs: DataFrame, texts: int = SAMPLE_TEXTS) -> DataFrame:
    """``lang, piece``: pieces spread over whole texts, of at most ``texts`` documents of each language.

    Documents are drawn by the hash of their ``doc_id``, more than enough of them in a first pass, so that only a bounded number is ranked.
    """
    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = rows.groupBy(F.col("lang").alias("of")).agg((F.lit(2.0 * texts) / F.count("*")).alias("share"))
    drawn = F.xxhash64("doc_id")
    rows = rows.join(broadcast_if_small(counts), F.col("lang") == F.col("of"))
    rows = rows.where(F.pmod(drawn, F.lit(1 << 30)) < F.greatest("share", F.lit(50.0) / F.lit(1 << 30)) * (1 << 30))
    start = F.greatest(F.char_length("text") - WINDOW, F.lit(0))
    pieces = F.array_distinct(F.array(*(
        F.substring("text", (start * k / (PIECES - 1)).cast("int") + 1, F.lit(WINDOW)) for k in range(PIECES))))
    rows = rows.select("lang", drawn.alias("drawn"), pieces.alias("pieces"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("drawn", "pieces"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= texts).select("lang", F.explode("pieces").alias("piece"))


def train_network(docs: DataFrame) -> ByteNetwork:
    """A network that knows the languages of ``docs`` (``doc_id, text, lang``); the same rows always give the same one."""
    pieces = sorted(sample_pieces(docs).collect())
    network = ByteNetwork(sorted({row.lang for row in pieces}))
    if pieces:
        windows = to_windows([row.piece.encode()[:WINDOW] for row in pieces])
        network.fit(windows, np.array([network.classes.index(row.lang) for row in pieces]))
    return network


def detect_language(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id, text``).

    ``score`` is the probability of the language.  Texts that are null or hold no letter are ``und`` with score 0, and so
    are all texts if the network knows no language.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [scalar.as_py() for scalar in batch.column(1)]
            known = [at for at, text in enumerate(texts) if text is not None and network.classes]
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if known:
                windows = to_windows([texts[at] for at in known])
                starts = np.cumsum([0] + [max(-(-len(texts[at]) // WINDOW), 1) for at in known[:-1]])
                held = (windows != 0).sum(axis=1, keepdims=True)
                votes = np.add.reduceat(network.predict(windows) * held, starts) / np.maximum(np.add.reduceat(held, starts), 1)
                shares = np.exp(votes - votes.max(axis=1, keepdims=True))
                for at, share in zip(known, shares / shares.sum(axis=1, keepdims=True)):
                    names[at], scores[at] = network.classes[share.argmax()], float(share.max())
            yield pa.record_batch([batch.column(0), pa.array(names), pa.array(scores)], schema=schema)

    text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).cast("binary")
    return docs.select("doc_id", text.alias("text")).mapInArrow(detect, "doc_id bigint, lang_pred string, score double")


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by its id, is kept out of training to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every stored document, learned from those that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    network = train_network(docs.where(~is_held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()))
    return detect_language(docs, network).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
