"""The transition table for tokens against the tokenizers library."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from tessera.llm import bpe

LETTERS = "etaoin shrdlu=-\n0123é日\U0001f600AB'"


@pytest.fixture(scope="module")
def definition():
    with open(bpe.tokenizer_path(), encoding="utf-8") as f:
        return f.read()


def ids_by_library(definition, texts):
    library = Tokenizer.from_str(definition)
    library.no_padding()
    library.no_truncation()
    return [encoded.ids for encoded in library.encode_batch(texts, add_special_tokens=False)]


def test_random_texts(definition):
    chosen = random.Random(5)
    texts = ["".join(chosen.choices(LETTERS, k=chosen.randint(1, 60))) for _ in range(3000)]
    automaton = bpe.Automaton(definition)
    assert [list(memoryview(automaton.encode(t)).cast("I")) for t in texts] == ids_by_library(definition, texts)


def test_small_memories_change_nothing(definition, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_RUNS", 2)
    monkeypatch.setattr(bpe, "REMEMBERED_ARCS", 3)
    automaton = bpe.Automaton(definition)
    texts = ["unquestionably thermodynamics", "=" * 500, "unquestionable unquestionably", "thermodynamics"]
    assert [list(memoryview(automaton.encode(t)).cast("I")) for t in texts] == ids_by_library(definition, texts)
    assert len(automaton.runs) <= 2 and len(automaton.arcs) <= 3


def test_states_are_bounded_by_the_vocabulary(definition):
    automaton = bpe.Automaton(definition)
    chosen = random.Random(7)
    for _ in range(3000):
        automaton.encode_word(chosen.randbytes(30))
    assert set(automaton.states) <= automaton.ids.keys() | automaton.unfinished


def test_long_words_reuse_states(definition):
    automaton = bpe.Automaton(definition)
    word = b"ab" * 100_000
    ids = automaton.encode_word(word)
    assert b"".join(automaton.labels[i] for i in ids) == word
    assert len(automaton.states) < 200
