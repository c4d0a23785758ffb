"""Vector codes against a plain Lloyd iteration that compares every part with every entry."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm.vector_codes import encode_vectors, reassign

SCHEMA = "vec_id bigint, embedding array<float>, label int, codes string"


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of ``vectors``, which are sorted by id."""
    whole = np.floor(4096 * np.asarray(vectors, float)).astype(int).reshape(len(vectors), parts, -1)
    codes, errors, books = [], 0, []
    for part in whole.swapaxes(0, 1):
        book = part[:entries].copy()
        for left in range(rounds, -1, -1):
            squares = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            code = squares.argmin(axis=1)
            for entry in range(len(book)) if left else ():
                if (code == entry).any():
                    book[entry] = part[code == entry].sum(axis=0) // (code == entry).sum()
        codes.append(code)
        books.append(book)
        errors = errors + squares.min(axis=1)
    return np.array(codes).T.tolist(), errors.tolist(), np.array(books)


@pytest.mark.parametrize("rounds", [0, 1, 6])
def test_codes_match_full_comparison(spark, rounds):
    random = np.random.default_rng(5)
    vectors = random.integers(-3, 4, (300, 8)) / 4096 * random.integers(1, 3, (300, 1))  # many ties and repeated vectors
    rows = [(n, [float(x) for x in v], n % 3, "clash") for n, v in enumerate(vectors)]
    odd = [(900, None, 1, ""), (901, [0.0] * 7 + [None], 1, ""), (902, [float("nan")] * 8, 1, ""), (-1, [float("inf")] * 8, 1, "")]
    coded, books = encode_vectors(spark.createDataFrame(odd + rows[::-1], SCHEMA), parts=4, entries=5, rounds=rounds)
    codes, errors, plain = plain_codes(np.float32(vectors), 4, 5, rounds)
    got = sorted(coded.collect())
    assert [row.vec_id for row in got] == list(range(300))
    assert [row.codes for row in got] == codes
    assert [sum(row.distances) for row in got] == errors
    assert (books == plain).all()


def test_only_moved_entries_are_compared_for_parts_whose_entry_stayed():
    entries = np.array([[0], [10], [20], [30]])
    parts = np.array([[0], [9], [15], [29]])
    codes, distances = np.array([0, 1, 1, 3]), np.array([0, 1, 25, 1])
    moved = np.array([False, False, True, True])
    entries[2], entries[3] = 8, 25
    reassign(parts, codes, distances, entries, moved)
    # 9 is as near to 8 as to 10 and keeps the lower index; 29 lost its entry and finds the nearest of all.
    assert codes.tolist() == [0, 1, 1, 3] and distances.tolist() == [0, 1, 25, 16]


def test_few_or_no_vectors(spark):
    coded, books = encode_vectors(spark.createDataFrame([(1, None, 1, "")], SCHEMA))
    assert coded.collect() == [] and books.size == 0
    twice = [(None, [0.5] * 8, None, ""), (None, [0.5] * 8, None, "")]
    coded, books = encode_vectors(spark.createDataFrame(twice, SCHEMA))
    assert [row.codes for row in coded.collect()] == [[0] * 8] * 2 and books.shape == (8, 2, 1)


def test_lengths_must_agree(spark):
    with pytest.raises(ValueError, match="one length"):
        encode_vectors(spark.createDataFrame([(1, [0.0] * 8, 1, ""), (2, [0.0] * 16, 1, "")], SCHEMA))
