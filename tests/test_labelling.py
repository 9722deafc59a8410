"""Labels from descriptions alone: agreement with people's topics, and what must not matter."""

from pyspark.sql import functions as F

from lakeforge.plans.labelling import FEEDBACK_LABELS, label_texts
from lakeforge.plans.text import TOPICS


def labelled(rows, labels=FEEDBACK_LABELS):
    return {r.note_id: r.label for r in label_texts(rows, labels).collect()}


def test_labels_agree_with_human_topics(spark, sf001):
    notes = spark.read.parquet(f"{sf001}/feedback_notes.parquet")
    found = labelled(notes)
    topics = {r.note_id: r.topic for r in notes.filter(F.col("topic").isin(TOPICS)).collect() if r.note_id in found}
    agreement = sum(found[k] == t for k, t in topics.items()) / len(topics)
    assert agreement >= 0.8
    with_text = notes.filter(F.regexp_replace("note_text", r"\s", "") != "")
    assert len(found) == with_text.count() and set(found.values()) <= set(FEEDBACK_LABELS)

    other = notes.withColumn("note_text", F.concat(F.lit(" \n"), F.upper("note_text"), F.lit("\t"))).withColumn("topic", F.lit(None).cast("string"))
    assert labelled(other.repartition(3), dict(reversed(FEEDBACK_LABELS.items()))) == found


def test_labels_learn_words_that_no_description_has(spark):
    """Made-up notes: 'sofa' only ever occurs beside words of the furniture label."""
    texts = ["the chair is broken", "chair and sofa arrived", "a sofa with a chair", "soup was cold", "cold soup and bread", "bread with soup"] * 5
    rows = spark.createDataFrame([*enumerate([*texts, "sofa", "bread", None, "  ", "zzz"])], "id long, words string")
    found = {r.id: r.label for r in label_texts(rows, {"food": "soup", "furniture": "chairs"}, "id", "words").collect()}
    assert found[30] == "furniture" and found[31] == "food" and found[34] in ("food", "furniture")
    assert len(found) == 33
    assert label_texts(rows.limit(0), {"a": "x", "b": "y"}, "id", "words").count() == 0
