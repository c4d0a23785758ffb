"""Exact 64-bit integer arithmetic that fails on overflow whatever the ANSI setting.

``try_multiply`` and ``try_sum`` return null on overflow.  Their
inputs are never null here, so a null result can only mean overflow, and the
expression then raises instead of silently wrapping around.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def checked(value: Column, what: str) -> Column:
    """``value``, or an ``ARITHMETIC_OVERFLOW`` failure when it is null."""
    message = f"ARITHMETIC_OVERFLOW: {what} does not fit in a signed 64-bit integer"
    return F.coalesce(value, F.raise_error(F.lit(message)))


def exact_mul(x: Column, y: Column) -> Column:
    return checked(F.try_multiply(x, y), "a product term")


def exact_sum(x: Column) -> Column:
    """Aggregate sum that raises on overflow; partial aggregation still applies."""
    return checked(F.try_sum(x), "a sum")
