"""Near-duplicate documents by weighted MinHash of word shingles, sketched with darts.

A document is a weighted set: its runs of five words, each weighing as often as it
occurs.  Every element owns a region as wide as its weight, into which darts with hashed
ranks fall at an even rate.  Only the darts of lowest rank over the whole document are
thrown, about ``k log k`` however long it is.  Each dart belongs to one of ``k``
coordinates, which keeps its earliest dart.  Two documents agree in a coordinate with
the probability of their weighted Jaccard similarity.  Documents that agree in a whole band are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components, smallest_reached
from tessera.session import broadcast_if_small, materialize
from tessera.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At a similarity of 0.8 a pair shares no band once in 20,000 times.
BANDS = 25
BAND_ROWS = 5
# Documents on each side of one block of comparisons, and the elements compared at a time.
BLOCK_NODES = 300
ELEMENTS_AT_ONCE = 1 << 13
# Characters sketched together.
CHARS_AT_ONCE = 2_000_000

ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers: a multiply and shift hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * ODD
    return x ^ (x >> np.uint64(32))


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Elements of all texts as hashes, with the text each belongs to, in order.

    Words are compared without the case of A-Z.  A text of fewer than five words is one
    shingle, one without words has none.  The second and later
    occurrences of a shingle are elements of their own, so each element weighs 1.
    """
    words = [text.encode("utf-8", "surrogatepass").lower().split() for text in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    widths = np.where(lengths > 0, np.maximum(lengths, SHINGLE_WORDS), 0)
    text_of = np.repeat(np.arange(len(texts)), widths)
    place = np.arange(len(text_of)) - np.repeat(np.cumsum(widths) - widths, widths)
    hashes = np.zeros(len(text_of), np.uint64)
    if lengths.any():
        flat = np.empty(lengths.sum(), object)
        flat[:] = list(chain.from_iterable(words))
        hashes[place < lengths[text_of]] = pd.util.hash_array(flat, categorize=False)
    starts = np.nonzero(place <= widths[text_of] - SHINGLE_WORDS)[0]
    runs = np.zeros(len(starts), np.uint64)
    for k in range(SHINGLE_WORDS):
        runs = mix(runs + ODD) ^ hashes[starts + k]
    text_of = text_of[starts]
    own = mix(mix(runs) + text_of.astype(np.uint64) * ODD)
    order = np.argsort(own, kind="stable")
    first = np.r_[True, own[order][1:] != own[order][:-1]][: len(order)]
    at = np.arange(len(order))
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return text_of, mix(runs + occurrence * ODD)


def sketches(text_of: np.ndarray, elements: np.ndarray, n_texts: int, k: int) -> np.ndarray:
    """``n_texts`` x ``k`` ranks of the earliest darts; texts without elements keep infinite ranks."""
    earliest = np.full(n_texts * k, np.inf)
    weight = np.bincount(text_of, minlength=n_texts)
    upto = k * (np.log(k) + 4) / np.maximum(weight, 1)
    pending = weight > 0
    while pending.any():
        thrown = pending[text_of]
        text, element = text_of[thrown], elements[thrown]
        rank, last = np.zeros(len(text)), upto[text]
        while len(text):
            element = mix(element + ODD)
            rank = rank - np.log(((element >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            near = rank <= last
            text, element, rank, last = text[near], element[near], rank[near], last[near]
            coordinate = (mix(element) % np.uint64(k)).astype(np.int64)
            np.minimum.at(earliest, text * k + coordinate, rank)
        pending &= ~np.isfinite(earliest.reshape(n_texts, k)).all(axis=1)
        upto = upto * 2  # a coordinate without a dart: throw more
    return earliest.reshape(n_texts, k)


def band_keys(ranks: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each text and band of ranks."""
    parts = ranks.view(np.uint64).reshape(len(ranks), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        keys = mix(keys * ODD + parts[:, :, k])
    return keys.view(np.int64)


def slices(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """``texts`` in pieces of about ``CHARS_AT_ONCE`` characters, with the place of each piece."""
    start, chars = 0, 0
    for at, text in enumerate(texts):
        chars += len(text)
        if chars > CHARS_AT_ONCE:
            yield start, texts[start : at + 1]
            start, chars = at + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def sketch_documents(docs: DataFrame, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """``doc_id, text_key, bands``: a digest of the text (null for null) and its band keys (none without words)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column(1).to_pylist()
            for start, texts in slices([text or "" for text in given]):
                text_of, elements = shingles(texts)
                keys = band_keys(sketches(text_of, elements, len(texts), bands * band_rows), bands)
                filled = np.bincount(text_of, minlength=len(texts)) > 0
                ends = np.r_[0, np.cumsum(filled * bands)].astype(np.int32)
                digests = [
                    None if text is None else hashlib.md5(text.encode("utf-8", "surrogatepass")).digest()
                    for text in given[start : start + len(texts)]
                ]
                yield pa.record_batch(
                    [batch.column(0).slice(start, len(texts)), pa.array(digests, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[filled].ravel()))],
                    names=["doc_id", "text_key", "bands"],
                )

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id bigint, text_key binary, bands array<bigint>")


def element_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, elements``: 32 bits of the hash of each element, to compare documents exactly."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices([text or "" for text in batch.column(1).to_pylist()]):
                text_of, elements = shingles(texts)
                ends = np.searchsorted(text_of, np.arange(len(texts) + 1)).astype(np.int32)
                low = (elements >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.record_batch(
                    [batch.column(0).slice(start, len(texts)), pa.ListArray.from_arrays(pa.array(ends), pa.array(low))],
                    names=["doc_id", "elements"],
                )

    return docs.select("doc_id", "text").mapInArrow(collect, "doc_id bigint, elements array<int>")


def similar_pairs(pairs: DataFrame, elements: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``pairs`` (``a, b``) whose weighted Jaccard similarity is at least ``similarity``."""
    left = elements.select(F.col("doc_id").alias("a"), F.col("elements").alias("x"))
    right = elements.select(F.col("doc_id").alias("b"), F.col("elements").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    union = F.size("x") + F.size("y") - both
    return pairs.join(left, "a").join(right, "b").where(both >= similarity * union).select("a", "b")


def open_groups(members: DataFrame) -> DataFrame:
    """The rows of ``members`` (``key, node, component``) whose key holds more than one component."""
    ends = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return members.join(materialize(ends.where("low <> high").select("key"), "open-keys"), "key")


def join_block(block: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links ``a, b`` between different components of the two sides of a block, to the smallest node reached."""
    own, others = block[block.side], block[~block.side]
    sizes = block.elements.map(len).to_numpy()
    values, ids, counts = np.unique(np.concatenate(block.elements.to_numpy()), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1  # only what occurs twice can be in common
    row = np.repeat(np.cumsum(np.where(block.side, 1, 0)) - 1, sizes)
    column = np.repeat(np.cumsum(np.where(block.side, 0, 1)) - 1, sizes)
    left, twice = np.repeat(block.side.to_numpy(), sizes), counts[ids] > 1
    both = np.zeros((len(own), len(others)), np.float32)
    for start in range(0, int(shared[-1]) + 1, ELEMENTS_AT_ONCE):
        now = twice & (shared[ids] >= start) & (shared[ids] < start + ELEMENTS_AT_ONCE)
        x = np.zeros((len(own), ELEMENTS_AT_ONCE), np.float32)
        y = np.zeros((len(others), ELEMENTS_AT_ONCE), np.float32)
        x[row[now & left], shared[ids[now & left]] - start] = 1
        y[column[now & ~left], shared[ids[now & ~left]] - start] = 1
        both += x @ y.T
    union = own.elements.map(len).to_numpy()[:, None] + others.elements.map(len).to_numpy()[None] - both
    linked = (both >= similarity * union) & (own.component.to_numpy()[:, None] != others.component.to_numpy()[None])
    return pd.DataFrame(dict(zip("ab", smallest_reached(linked, own.node.to_numpy(), others.node.to_numpy()))))


def compare_groups(members: DataFrame, elements: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` between ``members`` (``key, node, component``) of one key and different components.

    Large groups are cut into blocks on both sides, so no task holds a whole one.
    """
    blocks = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_NODES).cast("int").alias("blocks"))
    members = members.join(materialize(blocks, "band-blocks"), "key")
    members = members.join(elements, F.col("doc_id") == F.col("node")).withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    columns = ["key", "node", "component", "elements"]
    # Each pair of blocks is compared once: the row block never comes after the column block.
    rows = members.select(*columns, F.lit(True).alias("side"), F.col("own").alias("row"), F.explode(F.sequence("own", F.col("blocks") - one)).alias("column"))
    others = members.select(*columns, F.lit(False).alias("side"), F.explode(F.sequence(zero, "own")).alias("row"), F.col("own").alias("column"))
    return rows.unionByName(others).groupBy("key", "row", "column").applyInPandas(
        lambda block: join_block(block, similarity), "a bigint, b bigint"
    )


def components_of(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with the ``component`` that ``links`` put them in; a node without links is its own."""
    found = connected_components(links).withColumnRenamed("component", "root")
    return nodes.join(found, "node", "left").withColumn("component", F.coalesce("root", "node")).drop("root")


def group_near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, band_rows: int = BAND_ROWS
) -> DataFrame:
    """``doc_id, group_id`` for every row of ``docs``; ``group_id`` is the smallest ``doc_id`` of its group.

    Two documents are linked when their runs of five words have a weighted Jaccard
    similarity of at least ``similarity``, and groups are what links connect.  Equal
    texts are one node from the start.  Null texts stand alone.  A row
    without a ``doc_id`` has the group of its text, or null when no row with a ``doc_id`` has that text.

    The members of a band are first compared with the one that shares most bands with others, which joins large
    groups of copies with one comparison each.  Members that are still apart are then compared with each other.
    """
    sketched = materialize(sketch_documents(docs, bands, band_rows), "sketches")
    texts = sketched.where("text_key IS NOT NULL").groupBy("text_key").agg(F.min("doc_id").alias("node"))
    texts = materialize(texts, "distinct-texts")
    nodes = sketched.join(texts.select("node"), F.col("doc_id") == F.col("node"), "left_semi")
    keys = nodes.select(F.col("doc_id").alias("node"), F.explode("bands").alias("key")).distinct()
    keys = materialize(keys, "band-keys")
    shared = materialize(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-bands")
    members = materialize(keys.join(shared, "key"), "band-members")
    mates = materialize(members.groupBy("node").agg(F.sum("n").alias("mates")), "band-mates")
    members = materialize(members.join(mates, "node").select("key", "node", "mates"), "band-members")
    elements = docs.join(broadcast_if_small(mates.select("node")), F.col("doc_id") == F.col("node"), "left_semi")
    elements = materialize(element_sets(elements), "elements")

    hubs = members.groupBy("key").agg(F.max(F.struct("mates", "node")).alias("hub")).select("key", "hub.node")
    hubs = materialize(hubs.withColumnRenamed("node", "hub"), "band-hubs")
    pairs = members.join(hubs, "key").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    links = materialize(similar_pairs(pairs, elements, similarity), "links")

    joined = materialize(components_of(mates.select("node"), links), "groups")
    apart = materialize(open_groups(members.select("key", "node").join(joined, "node")), "band-members")
    more = materialize(compare_groups(apart, elements, similarity), "links")
    groups = materialize(connected_components(links.union(more)), "groups")
    named = texts.join(groups, "node", "left").select("text_key", F.coalesce("component", "node").alias("group"))
    return sketched.join(materialize(named, "text-groups"), "text_key", "left").select(
        "doc_id", F.when(F.col("text_key").isNotNull(), F.col("group")).otherwise(F.col("doc_id")).alias("group_id")
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every stored document; ``kept`` marks one document of each."""
    groups = group_near_duplicates(read_table(spark, root, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("group_id"))
