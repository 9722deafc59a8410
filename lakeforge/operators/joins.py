"""Join helpers: size-checked broadcast and dimension lookups with a fallback key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup side, in rows, that is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    The check reads ``max_rows + 1`` rows at most. Beyond the bound the side is
    returned unmarked and Spark plans a shuffle join (with adaptive skew
    handling) instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def checked_dimension(dim: DataFrame, key: str, name: str, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Verify in one pass that ``dim`` is unique on ``key`` and small enough to broadcast.

    A repeated key would multiply fact rows, so it fails the job. The returned
    frame is marked for broadcast when it has at most ``max_rows`` rows.
    """
    stats = dim.groupBy(key).count().agg(F.sum("count").alias("rows"), F.max("count").alias("most")).collect()[0]
    if (stats["most"] or 0) > 1:
        raise ValueError(f"{name}.{key} repeats a value; fix the dimension before joining facts to it")
    return F.broadcast(dim) if (stats["rows"] or 0) <= max_rows else dim


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: Column,
    dim_key: str,
    value: str,
    alias: str,
    default=-1,
    max_rows: int | None = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left-join one value of a dimension onto facts by a (possibly computed) key.

    A fact whose key is NULL or absent from ``dim`` gets ``default``. The
    dimension must be unique on ``dim_key``; callers test that first. Pass
    ``max_rows=None`` for a dimension already checked by :func:`checked_dimension`.
    """
    side = dim.select(F.col(dim_key).alias(f"{alias}__key"), F.col(value).alias(alias))
    if max_rows is not None:
        side = broadcast_if_small(side, max_rows)
    joined = facts.join(side, fact_key == F.col(f"{alias}__key"), "left").drop(f"{alias}__key")
    if default is not None:
        joined = joined.withColumn(alias, F.coalesce(F.col(alias), F.lit(default)))
    return joined
