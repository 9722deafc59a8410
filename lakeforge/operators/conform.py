"""Declared-schema enforcement on write: types, lengths, NOT NULL and defaults."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnSpec:
    """One declared column. ``default`` applies only when the input lacks the column."""

    name: str
    dtype: str
    nullable: bool = True
    max_length: int | None = None
    default: Column | None = None
    comment: str | None = None


def conform(df: DataFrame, spec: Sequence[ColumnSpec]) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows under the declared columns.

    Present columns are cast to their declared type; absent ones take their
    default (an explicit NULL is kept, never defaulted). A NULL in a NOT NULL
    column or text longer than its declared length (in characters) rejects
    the row; rejected rows carry a ``reject_reason``. Column comments are kept
    as field metadata.
    """
    present = {c.lower() for c in df.columns}
    cols, problems = [], []
    for c in spec:
        if c.name.lower() in present:
            value = F.col(c.name).cast(c.dtype)
        elif c.default is not None:
            value = c.default.cast(c.dtype)
        else:
            value = F.lit(None).cast(c.dtype)
        meta = {"comment": c.comment} if c.comment else {}
        cols.append(value.alias(c.name, metadata=meta))
        if not c.nullable:
            problems.append(F.when(F.col(c.name).isNull(), F.lit(f"{c.name} is NULL")))
        if c.max_length is not None:
            problems.append(
                F.when(F.char_length(F.col(c.name)) > c.max_length, F.lit(f"{c.name} longer than {c.max_length}"))
            )
    typed = df.select(*cols)
    reason = F.concat_ws("; ", *problems) if problems else F.lit("")
    checked = typed.withColumn("reject_reason", reason)
    accepted = checked.filter(F.col("reject_reason") == "").drop("reject_reason")
    rejected = checked.filter(F.col("reject_reason") != "")
    return accepted, rejected
