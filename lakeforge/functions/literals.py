"""Literal helpers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: _dt.datetime) -> Column:
    """A wall-clock timestamp literal that does not pass through the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(value: _dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")
