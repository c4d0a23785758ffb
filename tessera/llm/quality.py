"""Quality rules for documents, applied as a cascade that stops at the first rejection.

Rules differ in cost and in how many documents they reject.  Both are estimated on a
sample, and the rules then run in the order of rejections per second, so that most bad
documents never reach the expensive rules.  The order changes the run time only: a
document stays when no rule rejects it.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

# Documents whose rules are timed to find the order.
SAMPLE_ROWS = 1000
SYMBOLS = b"#*$%&|<>"
# Lines of one kind from which their share tells anything: a good paragraph may well be a single line.
MIN_LINES = 5


class Text:
    """A text with the counts that rules ask for, each taken once and only when asked for."""

    def __init__(self, text: str | None) -> None:
        self.text = text or ""
        self.raw = self.text.encode("utf-8", "surrogatepass")

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Characters in words."""
        return len(self.text) - len(self.raw) + len(self.raw.translate(None, b" \t\n\x0b\x0c\r"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside runs of three words that occur more than once."""
        w = self.words
        runs = list(zip(w, w[1:], w[2:]))
        if len(set(runs)) == len(runs):
            return 0
        counts = Counter(runs)
        total, covered = 0, 0  # words before ``covered`` are counted
        for at, run in enumerate(runs):
            if counts[run] > 1:
                total += at + 3 - max(at, covered)
                covered = at + 3
        return total


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

Rule = Callable[[Text], bool]


def mostly(found: int, lines: int, tenths: int) -> bool:
    """Whether at least ``MIN_LINES`` lines were found and they are more than ``tenths`` of all."""
    return found >= MIN_LINES and 10 * found > tenths * lines


# What every document must meet.
BASE_RULES: dict[str, Rule] = {
    "few_words": lambda t: t.n_words < 50,
    "repeated_words": lambda t: 100 * t.n_repeat_words > 50 * t.n_words,
}

# Signs of junk that are rare in prose.
RULES: dict[str, Rule] = BASE_RULES | {
    "word_length": lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words,
    "symbols": lambda t: 10 * t.n_symbols > t.n_words,
    "duplicate_lines": lambda t: 2 * t.n_dup_lines > len(t.lines),
    "bullets": lambda t: mostly(sum(line.lstrip().startswith((b"- ", b"* ", "•".encode())) for line in t.lines), len(t.lines), 9),
    "ellipses": lambda t: mostly(sum(line.rstrip().endswith((b"...", "…".encode())) for line in t.lines), len(t.lines), 3),
    "no_letters": lambda t: 10 * sum(not any(map(str.isalpha, word)) for word in t.text.split()) > 3 * t.n_words,
}


def rule_order(docs: DataFrame, rules: dict[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of ``rules`` by rejections per second on a sample of ``docs``, best first.

    Rules that reject nothing in the sample come last, cheapest first.  The counts
    of a text are taken anew for each rule, so a rule is charged for all it needs.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = dict.fromkeys(rules, 0.0), dict.fromkeys(rules, 0)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for name, rejects in rules.items():
                    began = time.perf_counter()
                    rejected[name] += rejects(Text(text))
                    seconds[name] += time.perf_counter() - began
        yield pa.record_batch([list(rules), list(seconds.values()), list(rejected.values())], names=["rule", "s", "n"])

    sample = docs.select("text").sample(0.1, seed=1).limit(sample_rows)
    found = sample.mapInArrow(measure, "rule string, s double, n bigint").groupBy("rule").agg(F.sum("s"), F.sum("n"))
    measured = {rule: (s, n) for rule, s, n in found.collect()}
    cost = {rule: measured.get(rule, (0.0, 0)) for rule in rules}
    return sorted(rules, key=lambda rule: (-cost[rule][1] / max(cost[rule][0], 1e-9), cost[rule][0]))


def apply_rules(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """``doc_id``, the counts of ``COUNTS``, ``base_failed`` and ``kept`` for every row of ``docs``.

    The counts are taken of every document; each rule only sees the documents that
    earlier rules left.  A null text has no words, so it is rejected.
    """
    order = [rules[name] for name in rule_order(docs, rules)]
    base = list(BASE_RULES.values())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for scalar in batch.column(1):
                text = Text(scalar.as_py())
                counts = [getattr(text, name) for name in COUNTS]
                rows.append((*counts, any(rule(text) for rule in base), not any(rule(text) for rule in order)))
            columns = list(zip(*rows)) or [()] * (len(COUNTS) + 2)
            kinds = [pa.int64()] * len(COUNTS) + [pa.bool_()] * 2
            yield pa.record_batch(
                [batch.column(0), *map(pa.array, columns, kinds)], names=["doc_id", *COUNTS, "base_failed", "kept"]
            )

    schema = f"doc_id bigint, {', '.join(f'{name} bigint' for name in COUNTS)}, base_failed boolean, kept boolean"
    return docs.select("doc_id", "text").mapInArrow(judge, schema)


def keep_good(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """The rows of ``docs``, with all their columns, that no rule rejects."""
    order = [rules[name] for name in rule_order(docs, rules)]
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (Text(scalar.as_py()) for scalar in batch.column(place))
            yield batch.filter(pa.array([not any(rule(text) for rule in order) for text in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every stored document."""
    return apply_rules(read_table(spark, root, "documents"))
