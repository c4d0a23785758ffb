"""Personal data in texts: fixed forms, and identifiers found by the contexts they share.

Emails, addresses of machines, card and phone numbers in their usual forms are the
seeds.  The word before or after a seed is a lexical pattern for its kind.
Patterns and the identifiers they surround form a graph, on which trust spreads in rounds:
a pattern is as good as the share of trusted identifiers among those it surrounds that may be of its kind,
and an identifier is as good as its best pattern.  Identifiers in other forms are reported where a trusted pattern
surrounds them, or where they are written exactly like a seed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import materialize
from tessera.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
# Known identifiers a pattern must surround, and the trust from which an identifier is reported.
MIN_KNOWN = 5
MIN_TRUST = 0.9

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number always starts at the first digit of its run, so runs are not tried from the middle.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]")
# A phone number by its groups, also where further digits follow it.
GROUPED = re.compile(r"\+[0-9]{1,3} ?(?:\([0-9]{1,4}\) ?)?[0-9]{2,}(?:[.-][0-9]{2,})+")
# Numbers written in groups: after an area code in parentheses, with one separator throughout, or in two parts.
NUMBER = re.compile(
    r"(?<![\w+/.-])(?:(?:[0-9]{1,3}[ -])?\([0-9]{2,5}\) ?[0-9]{2,8}(?:[ .-][0-9]{2,5})*"
    r"|[0-9]{1,5}([ ./-])[0-9]{2,5}(?:\1[0-9]{2,5})+|[0-9]{2,5}[ /-][0-9]{5,8})(?!\w)"
)
# What may be an identifier in another form: a word with an @, several digits or the colons of an address.
HINT = re.compile(r"@|[0-9]{4}|::|(?::[0-9A-Fa-f]{1,4}){3}")
ADDRESS = "0123456789abcdefABCDEF:./"
SPACE = re.compile(r"\s")
EDGES = ".,;:!?\"'()[]{}<>|=*#$%&"

Span = tuple[int, int]


def emails(text: str) -> Iterator[Span]:
    """Leftmost emails: each @ with the characters before it that may stand in a name."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def small_parts(ip: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in ip.split("."))


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, end`` of all identifiers in their usual forms, by kind and place."""
    spans = [(0, *span) for span in emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text) if small_parts(m[0])]
    for m in CARD.finditer(text):
        if len(m[0]) >= 13 and 13 <= len(digits := NOT_DIGITS.sub("", m[0])) <= 19 and passes_luhn(digits):
            spans.append((2, *m.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return spans


def untouched(spans: Iterable[Span], taken: list[Span]) -> Iterator[Span]:
    """Those of ``spans``, which must be in order and apart, that overlap nothing in ``taken``."""
    taken = sorted(taken)
    nth, reach = 0, 0
    for start, end in spans:
        while nth < len(taken) and taken[nth][0] < end:
            reach = max(reach, taken[nth][1])
            nth += 1
        if reach <= start:
            yield start, end


def hinted_words(text: str) -> Iterator[Span]:
    """Words that may be identifiers, without the punctuation around them."""
    at = 0
    while hint := HINT.search(text, at):
        start = hint.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        space = SPACE.search(text, hint.end())
        at = space.start() if space else len(text)
        word = text[start:at]
        start += len(word) - len(word.lstrip(EDGES))
        end = start + len(word.strip(EDGES))
        if start < end:
            yield start, end


def possible_kinds(identifier: str) -> list[int]:
    """The kinds that something written like ``identifier`` may be, whatever its exact form."""
    if "@" in identifier:
        return [0]
    if (identifier.count(".") == 3 or identifier.count(":") >= 2) and not identifier.strip(ADDRESS):
        return [1]
    digits = len(NOT_DIGITS.sub("", identifier))
    if digits <= sum(map(str.isalpha, identifier)):
        return []
    return [2] * (12 <= digits <= 19) + [3] * (7 <= digits <= 15)


def other_identifiers(text: str, known: list[tuple[int, int, int]]) -> list[Span]:
    """Numbers in groups, and words that may be identifiers, where they do not touch a known one."""
    taken = [(start, end) for _, start, end in known]
    found = list(untouched((m.span() for m in GROUPED.finditer(text)), taken)) if "+" in text else []
    found += untouched((m.span() for m in NUMBER.finditer(text)), taken + found)
    found += untouched(hinted_words(text), taken + found)
    return [(start, end) for start, end in found if possible_kinds(text[start:end])]


def context_patterns(text: str, start: int, end: int) -> list[str]:
    """The word before and the word after, each with its side."""
    word = lambda found: re.sub(r"[0-9]+", "9", "".join(found).strip(EDGES).lower())
    before = word(text[max(0, start - 40) : start].split()[-1:])
    after = word(text[end : end + 40].split()[:1])
    return [f"{before} _"] * (before != "") + [f"_ {after}"] * (after != "")


def scan_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, version, known, others`` for every row: spans of usual forms, and possible identifiers.

    ``known``: ``kind, kinds, start, end, written, value, patterns``; ``others`` alike without a kind.  ``kinds`` are
    those that the identifier may be; ``value`` is the same for a number however its digits are grouped.
    """
    fields = [
        ("kind", pa.int32()), ("kinds", pa.list_(pa.int32())), ("start", pa.int32()), ("end", pa.int32()),
        ("written", pa.string()), ("value", pa.string()), ("patterns", pa.list_(pa.string())),
    ]
    kind = pa.list_(pa.struct(fields))

    def row(text: str, kind: int | None, start: int, end: int) -> dict:
        written = text[start:end].lower()
        kinds = sorted({*possible_kinds(text[start:end]), *([] if kind is None else [kind])})
        # The dots of addresses count: without them, 10.0.0.1 would be the number 10001.
        value = written if {0, 1} & set(kinds) else re.sub(r"[\s().-]", "", written)
        patterns = context_patterns(text, start, end)
        return {
            "kind": kind, "kinds": kinds, "start": start, "end": end, "written": written, "value": value, "patterns": patterns,
        }

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, others = [], []
            for scalar in batch.column(2):
                text = scalar.as_py() or ""
                spans = known_spans(text)
                known.append([row(text, *span) for span in spans])
                others.append([row(text, None, *span) for span in other_identifiers(text, spans)])
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(known, kind), pa.array(others, kind)],
                names=["doc_id", "version", "known", "others"],
            )

    found = "array<struct<kind:int,kinds:array<int>,start:int,end:int,written:string,value:string,patterns:array<string>>>"
    version = F.xxhash64(F.coalesce("text", F.lit(""))).alias("version")
    return docs.select("doc_id", version, "text").mapInArrow(
        scan, f"doc_id bigint, version bigint, known {found}, others {found}"
    )


def trusted_patterns(scanned: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``pattern, kind, score`` of the patterns that surround hardly anything but trusted identifiers of a kind."""
    found = scanned.select(F.explode(F.concat("known", "others")).alias("f"))
    seeds = found.where("f.kind IS NOT NULL").select("f.value", "f.kind").distinct()
    edges = found.select("f.value", "f.patterns", F.explode("f.kinds").alias("kind"))
    edges = edges.select("value", "kind", F.explode("patterns").alias("pattern")).distinct()
    edges = materialize(edges, "pattern-edges")
    sizes = edges.groupBy("pattern", "kind").agg(F.count("*").alias("n"))
    sizes = materialize(sizes, "pattern-sizes")
    seeds = materialize(seeds.select("value", "kind", F.lit(1.0).alias("trust")), "trust")
    trust = seeds
    for left in reversed(range(rounds)):
        sums = edges.join(trust, ["value", "kind"]).groupBy("pattern", "kind").agg(
            F.sum("trust").alias("trusted"), F.count_if(F.col("trust") >= MIN_TRUST).alias("known")
        )
        scores = sums.where(F.col("known") >= MIN_KNOWN).join(sizes, ["pattern", "kind"])
        scores = materialize(scores.select("pattern", "kind", (F.col("trusted") / F.col("n")).alias("score")), "patterns")
        if left:
            reached = edges.join(scores, ["pattern", "kind"]).groupBy("value", "kind").agg(F.max("score").alias("trust"))
            reached = reached.join(seeds.select("value"), "value", "left_anti")
            trust = materialize(seeds.unionByName(reached), "trust")
    return scores.where(F.col("score") >= MIN_TRUST)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, known, spans`` for every row of ``docs``: arrays of ``kind, start, end`` (code points, end exclusive).

    ``known`` holds the usual forms, ``spans`` those and what their contexts revealed, both by kind, then
    place; ``kind`` is a place in ``KINDS``.  A null text is empty.
    """
    scanned = materialize(scan_documents(docs), "identifiers")
    others = scanned.select("doc_id", "version", F.explode("others").alias("f"))
    place = ["doc_id", "version", "start", "end"]
    around = others.select("doc_id", "version", "f.start", "f.end", "f.patterns", F.explode("f.kinds").alias("kind"))
    around = around.select(*place, "kind", F.explode("patterns").alias("pattern")).join(trusted_patterns(scanned), ["pattern", "kind"])
    seeds = scanned.select(F.explode("known").alias("f")).select("f.written", "f.kind").distinct()
    alike = others.select("doc_id", "version", "f.start", "f.end", "f.written").join(seeds, "written")
    found = around.select(*place, "kind", "score").unionByName(alike.select(*place, "kind", F.lit(1.0).alias("score")))
    found = found.groupBy(*place).agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
    more = found.groupBy(F.col("doc_id").alias("of"), F.col("version").alias("in")).agg(
        F.collect_set(F.struct("kind", "start", "end")).alias("more")
    )
    known = F.transform("known", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("in"))
    rows = scanned.select("doc_id", "version", known.alias("known")).join(more, same, "left")
    spans = F.when(F.col("more").isNull(), F.col("known")).otherwise(F.array_sort(F.concat("known", "more")))
    return rows.select("doc_id", "known", spans.alias("spans"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every stored document: counts of the usual forms, a digest of them, and all spans."""
    found = find_personal_data(read_table(spark, root, "documents"))
    names = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint")
    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(written("known"), 256).alias("base_sha256"), written("spans").alias("spans"))
