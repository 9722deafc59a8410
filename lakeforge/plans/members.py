"""Member table jobs: change apply, change feed, history rebuild, snapshot restore, updates and loads."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.literals import ntz_literal
from lakeforge.operators.changes import apply_changes, change_feed, changes_up_to, distinct_changes, version_history
from lakeforge.operators.conform import ColumnSpec, conform
from lakeforge.operators.merge import assign_sequence, delete_where, update_where
from lakeforge.session import prepare
from lakeforge.sources.tables import read_table
from lakeforge.storage import Workspace, run_clock

MEMBER_KEY = "customer_id"
MEMBER_VALUES = ["first_name", "last_name", "email", "city", "signup_date", "is_active", "updated_at"]
MEMBER_COLUMNS = [MEMBER_KEY, *MEMBER_VALUES]
DEFAULT_AS_OF = _dt.datetime(2025, 6, 20, 12, 0, 0)


def member_spec(loaded_at: _dt.datetime) -> list[ColumnSpec]:
    """The declared customer table."""
    return [
        ColumnSpec("customer_id", "bigint", nullable=False),
        ColumnSpec("first_name", "string", nullable=False, max_length=100),
        ColumnSpec("last_name", "string", nullable=False, max_length=100),
        ColumnSpec("email", "string", max_length=255),
        ColumnSpec("city", "string", max_length=100),
        ColumnSpec("signup_date", "date"),
        ColumnSpec("is_active", "boolean", default=F.lit(True)),
        ColumnSpec("updated_at", "timestamp_ntz", default=ntz_literal(loaded_at)),
    ]


def members_after_changes(members: DataFrame, changes: DataFrame) -> DataFrame:
    return apply_changes(members.select(*MEMBER_COLUMNS), changes, MEMBER_KEY, MEMBER_VALUES)


def run_apply_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the whole change feed to the initial member table and write the silver member table."""
    prepare(spark)
    table = Workspace(spark, "apply_changes").table("silver_members")
    changes = read_table(spark, source_dir, "member_changes")
    table.commit(members_after_changes(read_table(spark, source_dir, "members"), changes))
    return table.read()


def run_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net changes between the initial member table and its state after the change feed."""
    prepare(spark)
    ws = Workspace(spark, "change_feed")
    old = read_table(spark, source_dir, "members").select(*MEMBER_COLUMNS)
    new_table = ws.table("members_now")
    new_table.commit(members_after_changes(old, read_table(spark, source_dir, "member_changes")))
    feed = ws.table("member_change_rows")
    feed.commit(change_feed(old, new_table.read(), MEMBER_KEY, MEMBER_VALUES))
    return feed.read()


def run_table_as_of(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The member table as it stood at ``as_of``, rebuilt from its initial state and change history."""
    prepare(spark)
    changes = changes_up_to(read_table(spark, source_dir, "member_changes"), ntz_literal(as_of))
    return members_after_changes(read_table(spark, source_dir, "members"), changes)


def run_snapshot_restore(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the member table, delete its NULL-city rows by mistake, then swap the copy back in.

    Uses catalog tables in a database created for this run: the copy is a
    distributed write, the swap is a catalog rename, and only tables this run
    created are dropped.
    """
    prepare(spark)
    ws = Workspace(spark, "snapshot_restore")
    db = f"lakeforge_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{ws.path('catalog')}'")
    read_table(spark, source_dir, "members").select(*MEMBER_COLUMNS).write.saveAsTable(f"{db}.members")
    # Protect the table with a full copy.
    spark.table(f"{db}.members").write.saveAsTable(f"{db}.members_snapshot")
    # The damaging change, committed the safe way: write the new contents, then swap names.
    delete_where(spark.table(f"{db}.members"), F.col("city").isNull()).write.saveAsTable(f"{db}.members_next")
    spark.sql(f"DROP TABLE {db}.members")
    spark.sql(f"ALTER TABLE {db}.members_next RENAME TO {db}.members")
    # Restore: drop the damaged table and put the snapshot back under the original name.
    spark.sql(f"DROP TABLE {db}.members")
    spark.sql(f"ALTER TABLE {db}.members_snapshot RENAME TO {db}.members")
    return spark.table(f"{db}.members")


def run_member_update_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set city = 'Lakemont' and stamp updated_at on rows whose city is exactly 'lakemont'."""
    prepare(spark)
    table = Workspace(spark, "member_update_where").table("members")
    table.commit(read_table(spark, source_dir, "members").select(*MEMBER_COLUMNS))
    now = run_clock()
    table.commit(
        update_where(
            table.read(), F.col("city") == F.lit("lakemont"), {"city": F.lit("Lakemont"), "updated_at": ntz_literal(now)}
        )
    )
    return table.read()


def run_member_target_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load members into the declared customer table; rows breaking a declaration go to rejects."""
    prepare(spark)
    ws = Workspace(spark, "member_target_load")
    accepted, rejected = conform(read_table(spark, source_dir, "members"), member_spec(run_clock()))
    rejected.write.parquet(ws.path("customer_rejects"))
    table = ws.table("customers")
    table.commit(accepted)
    return table.read()


def change_log(changes: DataFrame) -> DataFrame:
    """Distinct change records newest first, numbered from 1 without a single-task sort."""
    records = distinct_changes(changes).select("change_seq", "batch_id", "action", "is_update", "customer_id", "changed_at")
    numbered = assign_sequence(records, [F.col("change_seq").desc()], 0, "position")
    return numbered.select("position", "change_seq", "batch_id", "action", "is_update", "customer_id", "changed_at")


def run_member_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return change_log(read_table(spark, source_dir, "member_changes"))


def run_member_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every member with its period of validity, in a table of its own."""
    prepare(spark)
    history = version_history(
        read_table(spark, source_dir, "members"), read_table(spark, source_dir, "member_changes"), MEMBER_KEY, MEMBER_VALUES
    )
    table = Workspace(spark, "member_history").table("member_history")
    table.commit(history)
    return table.read()


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

MEMBER_CHANGE_LOG_SQL = """
SELECT CAST(row_number() OVER (ORDER BY change_seq DESC) AS BIGINT) AS position,
       change_seq, batch_id, action, is_update, customer_id, changed_at
FROM (SELECT DISTINCT change_seq, batch_id, action, is_update, customer_id, changed_at FROM member_changes)
"""

MEMBER_TARGET_LOAD_SQL = """
SELECT customer_id, first_name, last_name, email, city, signup_date, is_active, updated_at FROM members
WHERE customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
  AND length(first_name) <= 100 AND length(last_name) <= 100
  AND (email IS NULL OR length(email) <= 255) AND (city IS NULL OR length(city) <= 100)
"""

SNAPSHOT_RESTORE_SQL = """
SELECT customer_id, first_name, last_name, email, city, signup_date, is_active, updated_at FROM members
"""
