"""Table changes as pure functions that return a table's next contents.

Spark's Parquet tables support no MERGE, UPDATE or DELETE, so each operator
returns the new state; :mod:`lakeforge.storage` commits it as a new version.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.functions.predicates import is_true
from lakeforge.session import shared_root


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    if null_safe:
        conds = [left[k].eqNullSafe(right[k]) for k in keys]
    else:
        conds = [left[k] == right[k] for k in keys]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Source rows whose key is absent from the target (``WHEN NOT MATCHED THEN INSERT``).

    With plain equality a NULL key part never matches, so such rows are
    inserted on every run; duplicates inside the source are all kept.
    Returns only the rows to append.
    """
    tkeys = target.select(*keys)
    return source.join(tkeys, _key_match(source, tkeys, keys, null_safe), "left_anti")


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], highest: bool = True) -> DataFrame:
    """One row per key: the one ranked highest (or lowest) by ``order``, ties broken by all other columns.

    Runs as a partial aggregation, so a key holding a large share of the rows
    is combined map-side instead of landing in a single task. NULL key parts
    group together.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    agg = F.max(packed) if highest else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in list(order) + rest]).select(*df.columns)


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | None = None,
    source_is_unique: bool = False,
) -> DataFrame:
    """Overwrite matching target rows with source rows, insert the rest, keep target-only rows.

    A source NULL overwrites the target value. When the source repeats a key,
    ``order`` picks the winner (highest wins); without it repeated keys are
    an error, as a MERGE would raise. Pass ``source_is_unique`` when the
    source is unique by construction, to skip that check's extra pass.
    """
    if order:
        source = pick_per_key(source, keys, order)
    elif not source_is_unique:
        repeated = source.groupBy(*keys).count().filter("count > 1").limit(1).count()
        if repeated:
            raise ValueError(f"source repeats a key of {list(keys)}; pass order= to choose a row")
    source = source.select(*target.columns)
    kept = target.join(source.select(*keys), _key_match(target, source.select(*keys), keys, False), "left_anti")
    return kept.unionByName(source)


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE t SET c = v WHERE p``: rows where ``p`` is false or NULL stay as they are."""
    hit = is_true(condition)
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """``DELETE FROM t WHERE p``: rows where ``p`` is NULL are kept."""
    return df.filter(~is_true(condition))


def assign_sequence(
    df: DataFrame,
    order: Sequence[Column],
    start: int,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order`` without a single-task window.

    Rows are range-partitioned on ``order``; each partition's row count gives
    its offset (one small row per partition reaches the driver), and rows are
    numbered inside their own partition. ``order`` must be unique for the
    numbering to be stable.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample, so the partitioning is materialized
    # once (a reliable checkpoint) and both the counts and the numbering read it.
    ranged = df.repartitionByRange(n, *order).withColumn("__pid", F.spark_partition_id()).checkpoint(eager=True)
    counts = sorted((r["__pid"], r["count"]) for r in ranged.groupBy("__pid").count().collect())
    offsets, running = [], start
    for pid, cnt in counts:
        offsets.append((pid, running))
        running += cnt
    if not offsets:
        return df.withColumn(name, F.lit(None).cast("long"))
    off_df = spark.createDataFrame(offsets, "__pid int, __offset long")
    w = Window.partitionBy("__pid").orderBy(*order)
    numbered = ranged.join(F.broadcast(off_df), "__pid").withColumn(
        name, (F.col("__offset") + F.row_number().over(w)).cast("long")
    )
    return numbered.drop("__pid", "__offset")


def sort_nulls_high(df: DataFrame, *cols: str, descending: bool = False) -> DataFrame:
    """``ORDER BY c [DESC]`` where NULL counts as the highest value (last ascending, first descending)."""
    order = [F.col(c).desc_nulls_first() if descending else F.col(c).asc_nulls_last() for c in cols]
    return df.orderBy(*order)
