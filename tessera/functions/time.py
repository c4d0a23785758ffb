"""Timestamp helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp without time zone as a literal, exact whatever the session or process time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
