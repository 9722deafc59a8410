"""Change apply against a sequential replay, change-feed round trips and history rebuilds."""

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from lakeforge.operators.changes import apply_changes, change_feed
from lakeforge.plans import members as m

VALUES = m.MEMBER_VALUES


def replay(members: pd.DataFrame, changes: pd.DataFrame, as_of=None) -> dict:
    """Apply change records one by one, the way a row-at-a-time MERGE would."""
    ch = changes.drop_duplicates("change_seq").sort_values("change_seq")
    if as_of is not None:
        ch = ch[ch["changed_at"] <= as_of]
    state = {r["customer_id"]: r for _, r in members.iterrows()}
    for _, r in ch.iterrows():
        k = r["customer_id"]
        if r["action"] == "INSERT" and r["is_update"] and k in state:
            state[k] = r
        elif r["action"] == "DELETE" and not r["is_update"] and k in state:
            del state[k]
        elif r["action"] == "INSERT" and k not in state:
            state[k] = r
    return {k: tuple(_norm(r[c]) for c in VALUES) for k, r in state.items()}


def _norm(v):
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v.item() if hasattr(v, "item") else v


def as_dict(df):
    return {r["customer_id"]: tuple(_norm(r[c]) for c in VALUES) for r in df.collect()}


def _check(spark, folder, as_of=None):
    members = pd.read_parquet(os.path.join(folder, "members.parquet"))
    changes = pd.read_parquet(os.path.join(folder, "member_changes.parquet"))
    if as_of is None:
        got = m.run_apply_changes(spark, folder)
    else:
        got = m.run_table_as_of(spark, folder, as_of)
    assert as_dict(got) == replay(members, changes, as_of)


def test_apply_changes_matches_replay(spark, sf001):
    _check(spark, sf001)


def test_apply_changes_matches_replay_on_odd_rows(spark, odd):
    _check(spark, odd)


def test_table_as_of_matches_replay(spark, sf001):
    _check(spark, sf001, dt.datetime(2025, 6, 20, 12, 0, 0))


def test_table_as_of_before_first_change_is_the_start(spark, sf0001):
    got = m.run_table_as_of(spark, sf0001, dt.datetime(2000, 1, 1))
    start = spark.read.parquet(os.path.join(sf0001, "members.parquet")).select(*m.MEMBER_COLUMNS)
    assert got.exceptAll(start).count() == 0 and start.exceptAll(got).count() == 0


SCHEMA = (
    "change_seq long, action string, is_update boolean, customer_id long, first_name string, last_name string, "
    "email string, city string, signup_date date, is_active boolean, updated_at timestamp_ntz"
)
TARGET = "customer_id long, first_name string, last_name string, email string, city string, signup_date date, is_active boolean, updated_at timestamp_ntz"


def _row(i, email="a@x", city="C"):
    return (i, "F", "L", email, city, None, True, None)


def test_customer_scenario(spark):
    target = spark.createDataFrame([], TARGET)
    step1 = [(i, "INSERT", False, *_row(i)) for i in range(1, 11)]
    after1 = apply_changes(target, spark.createDataFrame(step1, SCHEMA), "customer_id", VALUES)
    assert sorted(r[0] for r in after1.select("customer_id").collect()) == list(range(1, 11))
    step3 = [
        (11, "DELETE", True, *_row(1)),
        (12, "INSERT", True, *_row(1, email=None, city="New")),
        (13, "DELETE", False, *_row(9)),
        (14, "INSERT", False, *_row(11)),
        (14, "INSERT", False, *_row(11)),
    ]
    after3 = apply_changes(after1, spark.createDataFrame(step3, SCHEMA), "customer_id", VALUES)
    rows = {r["customer_id"]: r for r in after3.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 8, 10, 11]
    assert rows[1]["email"] is None and rows[1]["city"] == "New"
    again = apply_changes(after3, spark.createDataFrame(step3, SCHEMA), "customer_id", VALUES)
    assert sorted(r[0] for r in again.select("customer_id").collect()) == sorted(rows)


def test_delete_then_reinsert(spark):
    target = spark.createDataFrame([_row(1)], TARGET)
    changes = [(1, "DELETE", False, *_row(1)), (2, "INSERT", False, *_row(1, city="Back")), (3, "INSERT", False, *_row(1, city="Ignored"))]
    out = apply_changes(target, spark.createDataFrame(changes, SCHEMA), "customer_id", VALUES).collect()
    assert [(r["customer_id"], r["city"]) for r in out] == [(1, "Back")]


def test_change_feed_round_trip(spark, sf001):
    old = spark.read.parquet(os.path.join(sf001, "members.parquet")).select(*m.MEMBER_COLUMNS)
    new = m.run_apply_changes(spark, sf001)
    feed = change_feed(old, new, "customer_id", VALUES)
    seq = F.when(F.col("action") == "DELETE", F.lit(0)).otherwise(F.lit(1))
    feed = feed.withColumn("change_seq", F.col("customer_id") * 2 + seq)
    rebuilt = apply_changes(old, feed, "customer_id", VALUES)
    assert as_dict(rebuilt) == as_dict(new)
    counts = {(r["action"], r["is_update"]): r["count"] for r in feed.groupBy("action", "is_update").count().collect()}
    assert counts.get(("DELETE", True)) == counts.get(("INSERT", True))


def test_update_where_leaves_null_rows(spark):
    from lakeforge.operators.merge import update_where

    df = spark.createDataFrame([(1, "lakemont"), (2, None), (3, "Lakemont")], "id int, city string")
    out = {r["id"]: r["city"] for r in update_where(df, F.col("city") == "lakemont", {"city": F.lit("Lakemont")}).collect()}
    assert out == {1: "Lakemont", 2: None, 3: "Lakemont"}


def test_member_target_load_rejects(spark):
    from lakeforge.operators.conform import conform
    from lakeforge.storage import run_clock

    # Made-up member rows: one too-long name, one NULL required name.
    rows = [(1, "A" * 101, "L", None, None, None, None, None), (2, None, "L", None, None, None, None, None), (3, "Ok", "L", None, None, None, None, None)]
    df = spark.createDataFrame(rows, TARGET)
    accepted, rejected = conform(df, m.member_spec(run_clock()))
    assert [r["customer_id"] for r in accepted.collect()] == [3]
    assert accepted.collect()[0]["is_active"] is None
    reasons = {r["customer_id"]: r["reject_reason"] for r in rejected.collect()}
    assert reasons == {1: "first_name longer than 100", 2: "first_name is NULL"}
    defaulted, _ = conform(df.drop("is_active"), m.member_spec(run_clock()))
    assert all(r["is_active"] is True for r in defaulted.collect())
