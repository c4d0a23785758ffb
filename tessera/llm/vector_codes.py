"""Short codes for vectors: each part of a vector becomes the index of the nearest entry of a small codebook.

Codebooks are fitted by Lloyd's method in whole numbers, so every run gives the same codes.  Few entries still
move in late rounds.  Each part therefore keeps its exact distance to its entry: while that entry stays where it is,
only the entries that moved can be nearer, and only they are compared.  Parts whose
own entry moved are compared with all entries.  Ties go to the lower index in both cases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import broadcast_if_small, materialize
from tessera.sources.tables import read_table

# Components are fractions of this unit.
UNIT = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
# Largest magnitude of a component in units; distances of parts then stay far within 64 bits.
LARGEST = 1 << 27

# A coded vector, or (with a null ``codes``) the counts and component sums of a task's parts by part and entry.
STATE = "vec_id bigint, label int, vector array<int>, codes array<int>, distances array<bigint>, sums array<bigint>"
STATE_TYPES = pa.schema([
    ("vec_id", pa.int64()), ("label", pa.int32()), ("vector", pa.list_(pa.int32())), ("codes", pa.list_(pa.int32())),
    ("distances", pa.list_(pa.int64())), ("sums", pa.list_(pa.int64()))])


def _nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest of ``entries`` for each row of ``parts``, ties to the lower index."""
    squares = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    index = squares.argmin(axis=1)
    return index, squares[np.arange(len(parts)), index]


def reassign(parts: np.ndarray, codes: np.ndarray, distances: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> None:
    """Bring ``codes`` and ``distances`` of ``parts`` up to date after the entries in the mask ``moved`` changed."""
    if not moved.any():
        return
    stale = moved[codes]
    codes[stale], distances[stale] = _nearest(parts[stale], entries)
    fixed = np.flatnonzero(~stale)
    rival, reach = _nearest(parts[fixed], entries[moved])
    rival = np.flatnonzero(moved)[rival]
    better = (reach < distances[fixed]) | (reach == distances[fixed]) & (rival < codes[fixed])
    codes[fixed[better]], distances[fixed[better]] = rival[better], reach[better]


def _rows(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(length, -1)


def assign_parts(vectors: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """Rows of ``STATE``: every vector with its codes after a change of ``books`` (part, entry, component), and the sums."""
    n_parts, n_entries, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            parts = _rows(batch.column("vector"), n).reshape(n, n_parts, width)
            codes, distances = _rows(batch.column("codes"), n), _rows(batch.column("distances"), n)
            for p in range(n_parts):
                reassign(parts[:, p], codes[:, p], distances[:, p], books[p], moved[p])
                np.add.at(sums[p, :, 0], codes[:, p], 1)
                np.add.at(sums[p, :, 1:], codes[:, p], parts[:, p])
            new = {"codes": codes.tolist(), "distances": distances.tolist(), "sums": [None] * n}
            columns = [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in STATE_TYPES]
            yield pa.record_batch(columns, schema=STATE_TYPES)
        yield pa.RecordBatch.from_pylist([{"sums": sums.ravel().tolist()}], STATE_TYPES)

    return vectors.where("codes IS NOT NULL").mapInArrow(assign, STATE)


def updated_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the floored mean of its parts; entries without parts stay."""
    sums = state.where("codes IS NULL").select(F.posexplode("sums").alias("at", "sum"))
    total = dict(sums.groupBy("at").agg(F.sum(F.col("sum").cast("decimal(38,0)"))).collect())
    width = books.shape[2] + 1
    out = books.copy()
    for at, (part, entry) in enumerate(np.ndindex(*books.shape[:2])):
        count = int(total[at * width])
        if count:
            out[part, entry] = [int(total[at * width + k]) // count for k in range(1, width)]
    return out


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, codes, distances`` of ``vectors`` (``vec_id, embedding, label``), and the codebooks.

    Codebooks start as the vectors with the smallest ``vec_id`` (fewer where the table has fewer) and are fitted on all rows.  Vectors that are
    null, or hold null, infinite or undefined components, are dropped.  Rows are never merged: repeated rows count each time.
    All vectors must have one length, a multiple of ``parts``, and components within ``LARGEST / UNIT``; others fail the job.
    """
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) <= LARGEST / UNIT, F.floor(x.cast("double") * UNIT)).otherwise(
        F.raise_error(F.lit("a component is too large to encode"))).cast("int"))
    zeros = [F.array_repeat(F.lit(0).cast(kind), parts).alias(name) for name, kind in (("codes", "int"), ("distances", "bigint"))]
    state = materialize(vectors.where(usable).select(
        "vec_id", F.col("label").cast("int").alias("label"), whole.alias("vector"), *zeros), "vectors")
    lengths = [row[0] for row in state.select(F.size("vector")).distinct().limit(2).collect()]
    if not lengths:
        return state.drop("vector"), np.zeros((parts, 0, 0), np.int64)
    if len(lengths) > 1 or lengths[0] % parts:
        raise ValueError(f"vectors must have one length, a multiple of {parts}; found {lengths}")
    first = state.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    books = np.array([row[0] for row in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    moved = np.ones(books.shape[:2], bool)
    for left in range(rounds, -1, -1):
        state = materialize(assign_parts(state, books, moved), "vector-codes")
        if left:
            new = updated_books(state, books)
            moved, books = (new != books).any(axis=2), new
            if not moved.any():
                break
    return state.where("codes IS NOT NULL").select("vec_id", "label", "codes", "distances"), books


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code of every stored embedding as hex digits, its squared error, and the error of all vectors of its label."""
    coded, books = encode_vectors(read_table(spark, root, "embeddings"))
    code = F.concat_ws("", F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")))
    error = F.aggregate("distances", F.lit(0).cast("bigint"), lambda total, d: total + d)
    rows = coded.select("vec_id", "label", code.alias("code"), error.alias("error"))
    labels = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return rows.join(broadcast_if_small(labels), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
