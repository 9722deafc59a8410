"""Change feeds: derive them from two snapshots, and apply them to a table.

A change record carries ``action`` ('INSERT' or 'DELETE'), ``is_update`` and
the row's values. An update is a DELETE before-image and an INSERT
after-image, both flagged ``is_update``. Records apply in sequence order by
this table:

============  ==========  ===========  ==================================
key present   action      is_update    effect
============  ==========  ===========  ==================================
yes           INSERT      true         overwrite every non-key column
yes           DELETE      false        delete the row
no            INSERT      either       insert the row
yes           DELETE      true         none (before-image)
yes           INSERT      false        none
no            DELETE      either       none
============  ==========  ===========  ==================================
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.functions.literals import ntz_literal


def distinct_changes(changes: DataFrame, seq: str = "change_seq") -> DataFrame:
    """Drop replayed copies: rows equal in ``seq`` are the same record."""
    return changes.dropDuplicates([seq])


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    value_cols: Sequence[str],
    seq: str = "change_seq",
) -> DataFrame:
    """The target after every change record, applied in ``seq`` order.

    Replayed records (same ``seq``) count once. The sequential rule reduces
    per key to: the last plain DELETE wipes the key; after it, the first
    INSERT inserts and every later update INSERT overwrites; with no DELETE a
    present key only takes update INSERTs. All steps are keyed aggregations
    and joins, so no key's history is gathered in one place. The aggregates
    are maxima and minima, which a repeated copy of a record cannot change,
    so replays need no separate de-duplication pass (and shuffle).
    """
    ch = changes
    is_delete = (F.col("action") == "DELETE") & ~F.col("is_update")
    is_insert = F.col("action") == "INSERT"
    packed = F.struct(F.col(seq).alias("__seq"), *[F.col(c) for c in value_cols])

    per_key = ch.groupBy(key).agg(
        F.max(F.when(is_delete, F.col(seq))).alias("__last_delete"),
        F.max(F.when(is_insert & F.col("is_update"), packed)).alias("__last_update"),
    )
    inserts = ch.filter(is_insert).select(key, F.col(seq), packed.alias("__row"))
    first_insert = (
        inserts.join(per_key.select(key, "__last_delete"), key)
        .filter(F.col("__last_delete").isNull() | (F.col(seq) > F.col("__last_delete")))
        .groupBy(key)
        .agg(F.min("__row").alias("__first_insert"))
    )
    summary = per_key.join(first_insert, key, "left")

    base = target.select(
        key,
        F.lit(True).alias("__in_target"),
        F.struct(F.lit(None).cast(ch.schema[seq].dataType).alias("__seq"), *[F.col(c) for c in value_cols]).alias(
            "__base"
        ),
    )
    joined = base.join(summary, key, "full_outer")
    update_after_delete = F.when(
        F.col("__last_delete").isNull() | (F.col("__last_update.__seq") > F.col("__last_delete")),
        F.col("__last_update"),
    )
    base_alive = F.coalesce(F.col("__in_target"), F.lit(False)) & F.col("__last_delete").isNull()
    final = F.when(base_alive, F.coalesce(update_after_delete, F.col("__base"))).otherwise(
        F.coalesce(update_after_delete, F.col("__first_insert"))
    )
    out = joined.select(key, final.alias("__final")).filter(F.col("__final").isNotNull())
    return out.select(key, *[F.col(f"__final.{c}").alias(c) for c in value_cols])


def change_feed(old: DataFrame, new: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Net changes from ``old`` to ``new``, compared by ``key``.

    Only in old: DELETE; only in new: INSERT; in both with any value
    different (NULL equals NULL): a DELETE and an INSERT, both ``is_update``.
    Keys must be unique and non-NULL in each snapshot.
    """
    o = old.select(key, F.struct(*[F.col(c) for c in value_cols]).alias("__old"))
    n = new.select(key, F.struct(*[F.col(c) for c in value_cols]).alias("__new"))
    j = o.join(n, key, "full_outer")

    def rec(action: str, is_update: bool, row: str):
        return F.struct(F.lit(action).alias("action"), F.lit(is_update).alias("is_update"), F.col(row).alias("row"))

    records = (
        F.when(F.col("__old").isNull(), F.array(rec("INSERT", False, "__new")))
        .when(F.col("__new").isNull(), F.array(rec("DELETE", False, "__old")))
        .when(~F.col("__old").eqNullSafe(F.col("__new")), F.array(rec("DELETE", True, "__old"), rec("INSERT", True, "__new")))
    )
    exploded = j.select(key, F.explode(records).alias("__rec"))
    return exploded.select(
        F.col("__rec.action").alias("action"),
        F.col("__rec.is_update").alias("is_update"),
        key,
        *[F.col(f"__rec.row.{c}").alias(c) for c in value_cols],
    )


def changes_up_to(changes: DataFrame, as_of, time_col: str = "changed_at") -> DataFrame:
    """Change records whose time is at or before ``as_of`` (inclusive); a datetime is taken as wall-clock time."""
    if isinstance(as_of, _dt.datetime):
        as_of = ntz_literal(as_of)
    return changes.filter(F.col(time_col) <= as_of)


def version_history(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    value_cols: Sequence[str],
    seq: str = "change_seq",
    at: str = "changed_at",
) -> DataFrame:
    """Every version of every row with its period of validity: ``key, version, values, valid_from, valid_to``.

    The rows of ``target`` start a version without a beginning; so does each
    record that inserts or overwrites a row. A version ends with the next record
    that overwrites or deletes the row. Whether a row is there before a record
    follows from the record before it, so one sorted pass per key is enough.
    """
    kind = F.when(F.col("action") == "INSERT", F.when(F.col("is_update"), "update").otherwise("insert")).when(
        (F.col("action") == "DELETE") & ~F.col("is_update"), "delete"
    )
    records = distinct_changes(changes, seq).select(key, F.col(seq).alias("__seq"), kind.alias("__kind"), F.col(at).alias("valid_from"), *value_cols)
    first = target.select(
        key, F.lit(None).cast("bigint").alias("__seq"), F.lit("start").alias("__kind"), F.lit(None).cast("timestamp_ntz").alias("valid_from"), *value_cols
    )
    order = Window.partitionBy(key).orderBy(F.col("__seq").asc_nulls_first())
    there = F.coalesce(F.lag("__kind").over(order) != "delete", F.lit(False))
    events = first.unionByName(records.filter("__kind is not null")).withColumn("__there", there)
    events = events.filter(
        F.col("__kind").isin("start", "update") | ((F.col("__kind") == "insert") & ~F.col("__there")) | ((F.col("__kind") == "delete") & F.col("__there"))
    )
    starts = (F.col("__kind") != "delete").cast("int")
    versions = events.withColumn("valid_to", F.lead("valid_from").over(order)).withColumn("version", F.sum(starts).over(order).cast("int"))
    return versions.filter("__kind <> 'delete'").select(key, "version", *value_cols, "valid_from", "valid_to")
