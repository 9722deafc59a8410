"""Feedback text jobs and versioned table storage."""

from pyspark.sql import functions as F

from lakeforge.plans import text
from lakeforge.storage import PartitionedTable, VersionedTable, Workspace

# Made-up feedback notes with personal data, for the redaction and extraction jobs.
NOTES = [
    (1, "Hi, my name is Ada Lind. I live at 12 Cedar Street, Port Avel. Call me at (555) 010-1234.", None),
    (2, None, None),
    (3, "   ", "praise"),
    (4, "Reply to ada@example.test", None),
]
SCHEMA = "note_id long, note_text string, topic string"


def test_prompts_are_null_when_a_slot_is_null(spark):
    notes = spark.createDataFrame(NOTES, SCHEMA)
    out = {r["note_id"]: r["prompt"] for r in text.feedback_prompts(notes, "Q: {0} / {0}").collect()}
    assert out[2] is None and out[3] == "Q:     /    "


def test_redact_only_requested(spark):
    notes = spark.createDataFrame(NOTES, SCHEMA)
    out = {r["note_id"]: r["redacted_text"] for r in text.text_redact(notes).collect()}
    assert out[1] == "Hi, my name is [NAME]. I live at [ADDRESS]. Call me at (555) 010-1234."
    assert out[4] == "Reply to ada@example.test"
    everything = {r["note_id"]: r["redacted_text"] for r in text.text_redact(notes, ["phone", "email"]).collect()}
    assert everything[1].endswith("Call me at [PHONE].") and everything[4] == "Reply to [EMAIL]"


def test_extract(spark):
    notes = spark.createDataFrame(NOTES, SCHEMA)
    out = {r["note_id"]: r["extracted"] for r in text.text_extract(notes).collect()}
    assert (out[1]["name"], out[1]["city"]) == ("Ada Lind", "Port Avel")
    assert out[4]["name"] is None and out[2]["city"] is None


def test_classifier_beats_majority(spark, sf001):
    notes = spark.read.parquet(f"{sf001}/feedback_notes.parquet")
    model = text.fit_topic_model(notes)
    acc = text.topic_accuracy(model, notes).collect()[0]
    assert acc["accuracy"] >= 0.6 and acc["accuracy"] > acc["majority_share"]
    preds = text.classify_topics(model, notes.withColumn("note_text", F.concat(F.lit("  "), F.upper("note_text"))))
    base = {r["note_id"]: r["predicted_topic"] for r in text.classify_topics(model, notes).collect()}
    assert all(base[r["note_id"]] == r["predicted_topic"] for r in preds.collect())
    assert set(base.values()) <= set(text.TOPICS)


def test_batch_complete_records_errors(spark):
    rows = spark.createDataFrame([(1, "ok"), (2, "boom"), (3, None)], "note_id long, prompt string")

    def factory():
        def model(p):
            if p == "boom":
                raise RuntimeError("model failed")
            return p.upper()

        return model

    out = {r["note_id"]: (r["completion"], r["error"]) for r in text.batch_complete(rows, factory).collect()}
    assert out == {1: ("OK", None), 2: (None, "RuntimeError: model failed"), 3: (None, "empty prompt")}


def test_versioned_table_keeps_last_commit(spark):
    ws = Workspace(spark, "storage-test")
    table = VersionedTable(spark, ws.path("t"))
    table.commit(spark.range(3), meta={"epoch": 1})
    table.commit(table.read().filter("id > 0"), meta={"epoch": 2})
    assert sorted(r[0] for r in table.read().collect()) == [1, 2]
    assert table.meta() == {"epoch": 2} and table.versions() == [1, 2]
    spark.range(10).write.parquet(ws.path("t/v00000009/data"))
    assert table.current_version() == 2


def test_partitions_are_written_by_one_task_each(spark, tmp_path):
    """Sixteen tasks hold rows of every partition, which still get one small file each."""
    table = PartitionedTable(spark, str(tmp_path / "t"), F.col("id") % 5)
    table.write(spark.range(0, 4000, 1, 16), 0, [])
    assert table.read("id long").count() == 4000
    assert len(list(tmp_path.rglob("part-*.parquet"))) == 5


def test_sort_nulls_high(spark):
    from lakeforge.operators.merge import sort_nulls_high

    df = spark.createDataFrame([(2,), (None,), (1,)], "v int")
    assert [r[0] for r in sort_nulls_high(df, "v").collect()] == [1, 2, None]
    assert [r[0] for r in sort_nulls_high(df, "v", descending=True).collect()] == [None, 2, 1]
