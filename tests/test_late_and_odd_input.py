"""Late files, split deliveries, stops midway and odd values. All input rows are made up for the tests."""

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F
from lakeforge.functions.text import terms
from lakeforge.plans import text
from lakeforge.sources.trips import BRONZE_TRIP_COLUMNS, load_trip_files
from lakeforge.storage import PartitionedTable, bucket_count
from lakeforge.streaming.members import CHANGE_SCHEMA, MEMBER_SCHEMA, apply_batch, member_table, run_change_stream, start_target

NOW = dt.datetime(2025, 7, 1)


def _age(folder, days):
    """Give every file below ``folder`` an old modification time."""
    for path, _, names in os.walk(folder):
        for name in names:
            stamp = dt.datetime.now().timestamp() - days * 86_400
            os.utime(os.path.join(path, name), (stamp, stamp))


def test_new_files_with_old_times_are_loaded(spark, tmp_path):
    columns = [F.lit(None).cast(t).alias(c) for c, t in BRONZE_TRIP_COLUMNS]
    landing, args = tmp_path / "landing", (str(tmp_path / "bronze"), str(tmp_path / "checkpoint"))
    spark.range(10).select(*columns).write.parquet(str(landing / "trips/2025-02"))
    assert load_trip_files(spark, str(landing), *args).count() == 10
    spark.range(7).select(*columns).write.parquet(str(landing / "trips/2025-01"))
    _age(landing / "trips/2025-01", 40)
    assert load_trip_files(spark, str(landing), *args).count() == 17


def _member(key, name):
    return (key, name, "X", None, None, None, True, None)


def _change(seq, action, update, key, name):
    return (seq, 1, action, update, *_member(key, name), NOW)


CHANGES = [
    _change(1, "INSERT", False, 3, "new"),
    _change(2, "DELETE", True, 1, "first"),
    _change(3, "INSERT", True, 1, "second"),
    _change(4, "DELETE", False, 2, "gone"),
    _change(5, "DELETE", True, 1, "second"),
    _change(6, "INSERT", True, 1, "third"),
]
EXPECTED = {1: "third", 3: "new"}


def _started(spark, path):
    target = member_table(spark, str(path), expected_rows=2)
    start_target(target, spark.createDataFrame([_member(1, "first"), _member(2, "gone")], MEMBER_SCHEMA))
    return target


def test_changes_apply_whatever_the_order_of_files(spark, tmp_path):
    target = _started(spark, tmp_path / "members")
    for k, seq in enumerate((5, 0, 3, 4, 1, 2, 5)):
        rows = spark.createDataFrame([CHANGES[seq]], CHANGE_SCHEMA)
        rows.coalesce(1).write.parquet(str(tmp_path / f"landing/{k}"))
    found = run_change_stream(spark, str(tmp_path / "landing"), target, str(tmp_path / "checkpoint"), files_per_batch=1)
    assert {r.customer_id: r.first_name for r in found.collect()} == EXPECTED


def test_a_batch_that_stopped_midway_is_finished_later(spark, tmp_path, monkeypatch):
    target, write = _started(spark, tmp_path / "members"), PartitionedTable.write
    before = sorted(target.read(MEMBER_SCHEMA).collect(), key=lambda r: r.customer_id)

    def stop(self, df, epoch, touched, meta=None):
        if self.path == target.path:
            raise RuntimeError("stopped")
        write(self, df, epoch, touched, meta)

    batch = spark.createDataFrame(CHANGES, CHANGE_SCHEMA)
    monkeypatch.setattr(PartitionedTable, "write", stop)
    with pytest.raises(RuntimeError):
        apply_batch(target, batch, 0)
    monkeypatch.undo()
    assert sorted(target.read(MEMBER_SCHEMA).collect(), key=lambda r: r.customer_id) == before
    assert apply_batch(target, batch, 0)
    assert {r.customer_id: r.first_name for r in target.read(MEMBER_SCHEMA).collect()} == EXPECTED
    assert not apply_batch(target, batch, 1)


def test_partitions_of_an_unfinished_batch_are_not_seen(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), F.pmod("id", F.lit(4)))
    table.write(spark.range(8), 1, ["0", "1", "2", "3"])
    table.write(spark.range(100, 104), 2, ["0", "1", "2", "3"])
    for name in os.listdir(tmp_path / "table/batches"):
        if int(name.strip(".").split(".")[0]) == 2:
            os.remove(tmp_path / "table/batches" / name)
    assert sorted(r.id for r in table.read("id long").collect()) == list(range(8))


def test_large_tables_get_more_buckets(spark, tmp_path):
    assert bucket_count(spark, str(tmp_path / "small"), 10) == 1
    assert bucket_count(spark, str(tmp_path / "large"), 50_000_000) == 1000
    assert bucket_count(spark, str(tmp_path / "large"), 10) == 1000  # kept with the table


BODIES = {
    "plain": ('{"a": 1}', True),
    "list": ("[1, 2]", True),
    "padded": (' {"a": 1}\n', True),
    "repeated key": ('{"a": 1, "a": 2}', True),
    "text after it": ('{"a": 1} x', False),
    "two values": ("1, 2", False),
    "closed early": ("1] , [2", False),
    "closed object": ('1}, {"b": 2', False),
    "cut off": ('{"a": ', False),
    "empty": ("", False),
}


def test_terms_lower_each_letter_alone(spark):
    assert spark.range(1).select(terms(F.lit("İstanbul ΟΔΟΣ"))).first()[0] == ["istanbul", "οδοσ"]


def test_conditions_that_no_topic_answers_are_refused():
    assert text.condition_topic("the rider reports a lost item") == ("lost_item", False)
    assert text.condition_topic("does not report a lost item") == ("lost_item", True)
    with pytest.raises(ValueError):
        text.condition_topic("the weather was cold")


def test_names_and_addresses_in_any_case_are_masked(spark):
    notes = spark.createDataFrame(
        [
            (1, "HI, MY NAME IS ÇELIK O'HARA AND I LIVE AT 12 ÉLAN STREET, OLD TOWN. CALL ME."),
            (2, "my name is ana lima, i live at 3 oak road, fenwater."),
            (3, "Hi, my name is Dörte Tanvik. I waited 20 minutes on the street."),
        ],
        "note_id long, note_text string",
    )
    found = {r.note_id: r.redacted_text for r in text.text_redact(notes).collect()}
    assert found == {
        1: "HI, MY NAME IS [NAME] AND I LIVE AT [ADDRESS]. CALL ME.",
        2: "my name is [NAME], i live at [ADDRESS].",
        3: "Hi, my name is [NAME]. I waited 20 minutes on the street.",
    }
    cities = {r.note_id: r.extracted for r in text.text_extract(notes).collect()}
    assert (cities[1].name, cities[1].city, cities[2].city, cities[3].city) == ("ÇELIK O'HARA", "OLD TOWN", "fenwater", None)
