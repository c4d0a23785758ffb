"""Licences named in documents, found by ordered signature rules.

Texts are reduced to lower-case words with single spaces.  A rule is a pattern over such
text with a label and a priority, and it only runs on documents that hold its keyword.  Where
rules overlap, a match inside a match of equal or higher priority is dropped, so
"GNU General Public License, version 3" is version 3 and not the licence in general as well.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.words import ascii_lower
from tessera.session import materialize
from tessera.sources.tables import read_table

# Phrases that always count, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, keyword, pattern of the name, and versions of each licence.
FAMILIES = [
    ("gpl", "gpl", "(?:gnu )?gpl", ("1.0", "2.0", "3.0")),
    ("gpl", "general public", "gnu general public licen[cs]e", ("1.0", "2.0", "3.0")),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ("2.0", "2.1", "3.0")),
    ("lgpl", "lesser general", "gnu (?:lesser|library) general public licen[cs]e", ("2.0", "2.1", "3.0")),
    ("agpl", "agpl", "(?:gnu )?agpl", ("3.0",)),
    ("agpl", "affero", "gnu affero general public licen[cs]e", ("3.0",)),
    ("gfdl", "free documentation", "gnu free documentation licen[cs]e", ("1.1", "1.2", "1.3")),
    ("apache", "apache", "apache(?: software)? licen[cs]e", ("1.0", "1.1", "2.0")),
    ("mit", "mit licen", "mit licen[cs]e", ()),
    ("bsd", "bsd", "bsd(?: style)? licen[cs]e", ()),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: licen[cs]e)?", ()),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: licen[cs]e)?", ()),
    ("isc", "isc licen", "isc licen[cs]e", ()),
    ("mpl", "mozilla public", "mozilla public licen[cs]e", ("1.0", "1.1", "2.0")),
    ("epl", "eclipse public", "eclipse public licen[cs]e", ("1.0", "2.0")),
    ("cddl", "cddl", "cddl", ("1.0", "1.1")),
    ("eupl", "eupl", "eupl", ("1.0", "1.1", "1.2")),
    ("artistic", "artistic licen", "artistic licen[cs]e", ("1.0", "2.0")),
    ("bsl", "boost software", "boost software licen[cs]e", ("1.0",)),
    ("zlib", "zlib", "zlib licen[cs]e", ()),
    ("unlicense", "unlicense", "the unlicense", ()),
    ("wtfpl", "wtfpl", "wtfpl", ("2.0",)),
    ("ofl", "open font", "(?:sil )?open font licen[cs]e", ("1.0", "1.1")),
    ("odbl", "open database", "open database licen[cs]e", ("1.0",)),
    ("cc0", "cc0", "cc0", ("1.0",)),
    ("cc-by", "cc by", "cc by", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-sa", "cc by sa", "cc by sa", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc", "cc by nc", "cc by nc", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nd", "cc by nd", "cc by nd", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc-sa", "cc by nc sa", "cc by nc sa", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc-nd", "cc by nc nd", "cc by nc nd", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by", "creative commons", "creative commons attribution", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("public-domain", "public domain", "(?:in|into|to) the public domain", ()),
]

# Sentences of standard licence texts, which often do not name the licence: label, keyword and pattern.
BODIES = [
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsl-1.0", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided"),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided"),
    ("bsd-3-clause", "endorse or promote", "neither the names? of (?:[^ ]+ ){1,40}?may be used to endorse or promote products"),
    ("zlib", "express or implied warranty", "provided as is without any express or implied warranty in no event will the authors? be held liable"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    *(
        (f"{label}-{major}.{minor}", "free software foundation", f"gnu {kind}general public licen[cs]e as published by the free software foundation (?:either )?version {number}(?! [0-9])")
        for label, kind, versions in (("gpl", "", "1.0 2.0 3.0"), ("lgpl", "(?:lesser |library )", "2.0 2.1 3.0"), ("agpl", "affero ", "3.0"))
        for major, minor in (version.split(".") for version in versions.split())
        for number in [f"{major} {minor}" if minor != "0" else f"{major}(?: 0)?"]
    ),
]

# Priority (1 is highest), how sure a match is, and what surrounds the licence's name.
CONTEXTS = [
    (1, 1.0, "spdx license identifier {}"),
    (2, 0.9, "(?:licen[cs]ed|released|distributed|published|available|provided|covered) (?:under|by) (?:the )?(?:terms of (?:the )?)?{}"),
    (3, 0.7, "{}"),
]
BASE_SCORE = 0.5
# What may stand before a short identifier such as "mit", which alone can mean something else.
UNDER = "(?:licen[cs]ed|released|distributed|published|available|provided|covered) under (?:the )?(?:terms of (?:the )?)?"


def identifier_rules() -> list[tuple[str, str, str, int, float]]:
    """Rules for short identifiers, which are the labels as words: in SPDX tags and after "licensed under"."""
    versions = {label: of for label, _, _, of in FAMILIES if label != "public-domain"}
    short = {label: label.replace("-", " ") for label in versions}
    names = [(f" {short[label]} ", label, short[label]) for label in versions]
    names += [
        (f" {short[label]} ", f"{label}-{version}", f"{short[label]} {version.replace('.', ' ')}")
        for label, of in versions.items() for version in of
    ]
    # A tag may combine licences: "GPL-2.0-or-later OR MIT".  Text behind a place must have a bounded length.
    any_name = "|".join(sorted(short.values(), key=len, reverse=True))
    ahead = "spdx license identifier " + f"(?:(?:{any_name})(?: [0-9] [0-9])?(?: only| or later)? (?:or|and) )?" * 4
    rules = []
    for keyword, label, name in names:
        rules.append((keyword, f"(?<= ){name}(?= )(?<={ahead}{name})", label, 1, 1.0))
        if name != "artistic":
            number = name.removesuffix(" 0") + "(?: 0)?(?! [0-9])" if name.endswith(" 0") else name
            number = re.sub(r" (?=[0-9])", "(?: version| v)? ", number, count=1) if "." in label else number
            rules.append((keyword, f"(?<= ){UNDER}{number}(?= )", label, 2, 0.9))
    return rules


def signature_rules() -> list[tuple[str, str, str, int, float]]:
    """``keyword, pattern, label, priority, score`` of every rule: each name, with and without each version, in each context."""
    rules = identifier_rules() + [(keyword, f"(?<= ){text}(?= )", label, 2, 0.9) for label, keyword, text in BODIES]
    for label, keyword, name, versions in FAMILIES:
        named = [(label, name)]
        for version in versions:
            major, minor = version.split(".")
            number = f"{major} {minor}" if minor != "0" else f"{major}(?: 0)?"
            named.append((f"{label}-{version}", f"{name}(?: licen[cs]e)?(?: version| v)? ?{number}(?! [0-9])"))
        for priority, score, context in CONTEXTS:
            rules += [(keyword, f"(?<= ){context.format(of)}(?= )", to, priority, score) for to, of in named]
    return rules


def plain_words(text: Column) -> Column:
    """``text`` as lower-case words with one space before and after each; one space when there are none."""
    words = F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    words = F.btrim(words)
    return F.when(words == "", " ").otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def _spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("bigint")


def signature_labels(words: DataFrame) -> DataFrame:
    """``doc_id, version, found, sure``: labels of the rules that match, and the highest score among them."""
    rules = words.sparkSession.createDataFrame(
        signature_rules(), "keyword string, pattern string, label string, priority int, score double"
    )
    keywords = sorted({rule[0] for rule in signature_rules()})
    held = F.filter(F.array(*map(F.lit, keywords)), lambda keyword: F.contains("words", keyword))
    gated = words.withColumn("keyword", F.explode(held))
    # Matches and the text between them alternate, so their lengths give the places.
    lengths = F.transform(F.regexp_extract_all("words", F.col("pattern"), F.lit(0)), lambda found: F.char_length(found))
    gaps = F.transform(F.split("words", F.col("pattern"), -1), lambda gap: F.char_length(gap))
    found = gated.join(F.broadcast(rules), "keyword").where(F.rlike("words", F.col("pattern"))).select(
        "doc_id", "version", "pattern", "label", "priority", "score",
        F.posexplode(F.arrays_zip(lengths.alias("length"), F.slice(gaps, 1, F.size(lengths)).alias("gap"))).alias("n", "at"),
    ).distinct()  # a row stored twice has the same places
    upto = Window.partitionBy("doc_id", "version", "pattern").orderBy("n")
    end = F.sum(F.col("at.gap") + F.col("at.length")).over(upto)
    placed = found.select("*", end.alias("end")).withColumn("start", F.col("end") - F.col("at.length"))
    earlier = (
        Window.partitionBy("doc_id", "version").orderBy("start", F.desc("end"), "priority", "label")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    around = F.lit(None).cast("bigint")
    for level in sorted({rule[3] for rule in signature_rules()}):
        reach = F.max(F.when(F.col("priority") <= level, F.col("end"))).over(earlier)
        around = F.when(F.col("priority") == level, reach).otherwise(around)
    kept = placed.withColumn("around", around).where(F.col("around").isNull() | (F.col("around") < F.col("end")))
    return kept.groupBy("doc_id", "version").agg(F.collect_set("label").alias("found"), F.max("score").alias("sure"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` for every row of ``docs``.

    ``n_base`` counts the places of ``BASE_PHRASES``; ``first_word`` and ``last_word`` are
    the first and last of them, in words from 0, or null.  The label columns are arrays.  ``score`` is that of
    the surest match and 0 without any.  A null text is empty.
    """
    version = F.xxhash64(F.coalesce("text", F.lit("")))
    words = docs.select("doc_id", version.alias("version"), plain_words(F.col("text")).alias("words"))
    # Cut ahead of each phrase; the full stop keeps a phrase at the very start from being the first piece.
    pieces = F.split(F.concat(F.lit("."), F.col("words")), f"(?= (?:{'|'.join(BASE_PHRASES)}) )", -1)
    labels = F.filter(F.array(*(
        F.when(F.contains("words", F.lit(f" {phrase} ")), label) for phrase, label in BASE_PHRASES.items()
    )), lambda label: label.isNotNull())
    counted = words.select(
        "doc_id", "version", F.greatest(_spaces(F.col("words")) - 1, F.lit(0)).alias("n_words"),
        pieces.alias("pieces"), F.array_sort(labels).alias("base_labels"),
    ).select(
        "doc_id", "version", "n_words", (F.size("pieces") - 1).cast("bigint").alias("n_base"), "base_labels",
        _spaces(F.get("pieces", F.lit(0))).alias("before"),
        (F.col("n_words") - _spaces(F.element_at("pieces", -1)) + 1).alias("last"),
    )
    named = F.array_union("base_labels", F.coalesce("found", F.array().cast("array<string>")))
    base_score = F.when(F.col("n_base") > 0, BASE_SCORE).otherwise(0.0)
    some = F.col("n_base") > 0
    signed = materialize(signature_labels(words), "license-labels").withColumnsRenamed({"doc_id": "of", "version": "in"})
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("in"))
    return counted.join(signed, same, "left").select(
        "doc_id", "n_words", "n_base",
        F.when(some, F.col("before")).alias("first_word"), F.when(some, F.col("last")).alias("last_word"),
        "base_labels", F.array_sort(named).alias("labels"),
        F.greatest(base_score, F.coalesce("sure", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in every stored document."""
    found = scan_licenses(read_table(spark, root, "documents"))
    return found.withColumns({name: F.array_join(name, ",") for name in ("base_labels", "labels")})
