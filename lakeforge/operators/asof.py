"""Point-in-time (as-of) join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def asof_join(
    spine: DataFrame,
    features: DataFrame,
    keys: Sequence[str],
    spine_ts: str,
    feature_ts: str,
    feature_cols: Sequence[str],
) -> DataFrame:
    """For each spine row, the latest feature row of the same entity at or before its time.

    Unmatched spine rows keep NULL features. The whole feature row is carried
    forward as one struct, so a real NULL in the latest row is never filled
    from an older one, and no later row is ever used. The plan is one union,
    one shuffle on the entity keys and one sorted window: no range join and
    no pairing of rows.
    """
    spine_type = StructType([f for f in spine.schema.fields])
    feat_type = StructType([features.schema[c] for c in feature_cols])
    key_present = None
    for k in keys:
        cond = F.col(k).isNotNull()
        key_present = cond if key_present is None else key_present & cond

    s = spine.select(
        *[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
        F.col(spine_ts).cast(features.schema[feature_ts].dataType).alias("__ts"),
        F.lit(1).alias("__side"),
        F.struct(*[F.col(c) for c in spine.columns]).alias("__spine"),
        F.lit(None).cast(feat_type).alias("__feat"),
    )
    f = features.filter(key_present & F.col(feature_ts).isNotNull()).select(
        *[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
        F.col(feature_ts).alias("__ts"),
        F.lit(0).alias("__side"),
        F.lit(None).cast(spine_type).alias("__spine"),
        F.struct(*[F.col(c) for c in feature_cols]).alias("__feat"),
    )
    w = (
        Window.partitionBy(*[f"__k{i}" for i in range(len(keys))])
        .orderBy(F.col("__ts").asc_nulls_first(), F.col("__side"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = (
        s.unionByName(f)
        .withColumn("__match", F.last("__feat", ignorenulls=True).over(w))
        .filter(F.col("__side") == 1)
    )
    return matched.select(
        *[F.col(f"__spine.{c}").alias(c) for c in spine.columns],
        *[F.col(f"__match.{c}").alias(c) for c in feature_cols],
    )
