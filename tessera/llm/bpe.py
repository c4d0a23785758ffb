"""Byte-level BPE encoding and decoding with an automaton compiled from the merges.

The merges first give an automaton over tokens.  Its states are "the last token
written was x", its arcs are tokens, and an arc is open exactly when BPE can
write the two tokens side by side.  It grows one gadget per merge.  When ``u`` and ``v`` merge into ``z``:

* the arc ``v`` is closed in state ``u``, because BPE would merge the pair;
* state ``z`` starts as a copy of state ``v`` as it is before the merge, because
  the text ahead of both is the same;
* the arc ``z`` is open wherever the arc ``u`` is, after closing ``v``.

The copies are kept as references (whose copy, and as of which merge), so 50,000
gadgets take a few megabytes instead of a table of 50,000 x 50,000 arcs.  Exactly
one path through the automaton spells a word, and that path is its encoding.

Encoding reads bytes.  A transition table over bytes leads to the state that names all
tokens ending at this byte.  Exactly one of them has an open arc from the state that the path had
where the token starts, so each byte has one last token and nothing is ever taken back.  The table
has at most one state for each start of a token; its entries are filled in when text first needs them.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

# White space as Unicode defines it; the pattern for words splits at these characters.
SPACE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# A run of text without white space, with the one space before it, or white space of its own.
RUNS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# The published split pattern of this family of vocabularies.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

START = -1  # the state before the first token
BYTES = [bytes([b]) for b in range(256)]
# The last used runs of text, and arcs, that a Python worker remembers; up to twice as many are held.
REMEMBERED_RUNS = 40_000
REMEMBERED_ARCS = 100_000
# Characters of the longest run worth remembering.
LONGEST_REMEMBERED = 200
# Rows handed back to Spark at a time.
ROWS_PER_BATCH = 500


def byte_of_char() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary file.

    Printable Latin-1 characters stand for themselves, all other bytes for
    the characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = (b for b in range(256) if b not in own)
    return {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(rest)}


class Automaton:
    """The compiled merges: encodes words by following open arcs, decodes by writing arc labels."""

    def __init__(self, definition: str) -> None:
        """``definition``: the text of a ``tokenizer.json`` file with a byte-level BPE model."""
        whole = json.loads(definition)
        model, chars = whole["model"], byte_of_char()
        as_bytes = {token: bytes(map(chars.__getitem__, token)) for token in model["vocab"]}
        self.labels = {i: as_bytes[token] for token, i in model["vocab"].items()}
        self.ids = {label: i for i, label in self.labels.items()}
        self.unfinished = {label[:n] for label in self.ids for n in range(1, len(label))} - self.ids.keys()
        self.special = {t["content"]: t["id"] for t in whole.get("added_tokens") or ()}
        self.labels |= {i: content.encode() for content, i in self.special.items()}
        names = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.special_split = re.compile(f"({'|'.join(names)})") if names else None
        self.closed: dict[tuple[int, int], int] = {}  # (state, arc) -> the merge that closed it
        self.born: dict[int, int] = {}  # token -> the merge that made it
        self.parts: dict[int, tuple[int, int]] = {}
        for n, merge in enumerate(model["merges"]):
            u, v = (as_bytes[x] for x in (merge.split(" ") if isinstance(merge, str) else merge))
            self._add_gadget(n, self.ids[u], self.ids[v], self.ids[u + v])
        self.runs = Recent(self.encode_run, REMEMBERED_RUNS)
        self.arcs = Recent(lambda arc: self.is_open(*arc), REMEMBERED_ARCS)
        self.states: dict[bytes, State] = {}
        self.start = State(self, b"")

    def _add_gadget(self, n: int, u: int, v: int, z: int) -> None:
        if z in self.parts:
            raise ValueError(f"two merges make the same token {self.labels[z]!r}")
        self.closed[u, v] = n
        self.born[z] = n
        self.parts[z] = (u, v)

    def is_open(self, state: int, arc: int) -> bool:
        """Whether token ``arc`` may follow token ``state``."""
        before = len(self.closed)  # only merges before this one count
        while True:
            if self.closed.get((state, arc), before) < before:
                return False
            state_born, arc_born = self.born.get(state, -1), self.born.get(arc, -1)
            if state_born == arc_born == -1:
                return True
            if arc_born > state_born:
                arc, before = self.parts[arc][0], min(before, arc_born + 1)
            else:
                state, before = self.parts[state][1], min(before, state_born)

    def state(self, read: bytes) -> State:
        """The state after ``read``: that of its longest end with which a token starts."""
        while read not in self.ids and read not in self.unfinished:
            read = read[1:]
        if (found := self.states.get(read)) is None:
            found = self.states[read] = State(self, read)
        return found

    def encode_word(self, word: bytes) -> list[int]:
        """The one path of open arcs that spells ``word``."""
        state, lasts, arcs = self.start, [START], self.arcs
        for byte in word:
            state = state[byte]
            for length, token in state.ending:
                if arcs[lasts[-length], token]:
                    lasts.append(token)
                    break
        path, end = [], len(word)
        while end:  # each last token tells where the one before it ended
            path.append(lasts[end])
            end -= len(self.labels[path[-1]])
        return path[::-1]

    def encode_run(self, run: str) -> bytes:
        """Ids of a run of text as little-endian unsigned 32-bit integers."""
        return array("I", chain.from_iterable(self.encode_word(word.encode()) for word in WORDS.findall(run))).tobytes()

    def encode_runs(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        runs, encode = self.runs, self.encode_run
        return b"".join([runs[run] if len(run) <= LONGEST_REMEMBERED else encode(run) for run in RUNS.findall(text)])

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; names of special tokens in it become those tokens."""
        if self.special_split is None or not self.special_split.search(text):
            return self.encode_runs(text)
        return b"".join(
            self.special[part].to_bytes(4, "little") if part in self.special else self.encode_runs(part)
            for part in self.special_split.split(text)
        )

    def decode(self, ids: bytes) -> str:
        """The labels of the arcs one after the other; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class State(dict[int, "State"]):
    """A row of the transition table: the next state for each byte read so far.

    ``ending``: length and id of every token that ends here, longest first.
    """

    __slots__ = ("automaton", "ending", "read")

    def __init__(self, automaton: Automaton, read: bytes) -> None:
        self.automaton, self.read = automaton, read
        ends = ((len(read) - at, automaton.ids.get(read[at:])) for at in range(len(read)))
        self.ending = tuple((length, token) for length, token in ends if token is not None)

    def __missing__(self, byte: int) -> State:
        self[byte] = found = self.automaton.state(self.read + BYTES[byte])
        return found


class Recent(dict[Any, Any]):
    """Values of ``compute`` by its argument; the last ``size`` arguments used are never computed again."""

    def __init__(self, compute: Callable[[Any], Any], size: int) -> None:
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key: Any) -> Any:
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        self[key] = value = self.compute(key) if value is None else value
        return value


_compiled: dict[str, Automaton] = {}


def compiled(definition: str) -> Automaton:
    """The automaton of ``definition``, compiled once in each Python process."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = Automaton(definition)
    return _compiled[key]


def _read(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (binary: little-endian unsigned 32-bit integers) and ``decoded`` of every text.

    A null text counts as empty and has no ids; repeated rows are encoded each
    on its own; other columns of ``docs`` are not read.  The definition of the tokenizer is read
    where the job is submitted and sent to the executors (a file of a few megabytes).
    """
    definition = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compiled(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(at, ROWS_PER_BATCH)
                ids = [automaton.encode(text or "") for text in part.column(1).to_pylist()]
                yield pa.record_batch(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(map(automaton.decode, ids), pa.string())],
                    names=["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids binary, decoded string")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``ids``; null ids give an empty text."""
    definition = encoded.sparkSession.sparkContext.broadcast(_read(tokenizer_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compiled(definition.value)
        for batch in batches:
            texts = [automaton.decode(ids or b"") for ids in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, text string")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    encoded = encode_documents(read_table(spark, root, "documents"), tokenizer_path())
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
