"""Code-to-label and banding expressions built from plain Python mappings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_codes(c, mapping: Mapping, default: str | None) -> Column:
    """``CASE c WHEN k THEN v ... ELSE default END`` from a dict."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for key, label in mapping.items():
        expr = F.when(c == F.lit(key), F.lit(label)) if expr is None else expr.when(c == F.lit(key), F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def band_values(bands: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """First matching condition gives the label (``CASE WHEN p THEN s ... END``)."""
    expr = None
    for cond, label in bands:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def flag(cond: Column) -> Column:
    """A condition as a 0/1 integer (NULL stays NULL)."""
    return cond.cast("int")
