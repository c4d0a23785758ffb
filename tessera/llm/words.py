"""Words as the text operators count them: runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space, as Python's bytes.split() and bytes.strip() take it.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def stripped(text: Column) -> Column:
    """``text`` without ASCII white space at both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for null."""
    inner = stripped(F.coalesce(text, F.lit("")))
    return F.when(inner == "", 0).otherwise(F.size(F.split(inner, "[ \t-\r]+"))).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    slow = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(slow)
