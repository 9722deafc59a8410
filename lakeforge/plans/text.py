"""Text jobs over rider feedback: prompts, a pluggable completion model, sentiment, topics, filtering,
redaction and field extraction.

No hosted language model is assumed. Each job takes a table and returns a
table, using a deterministic method: lexicons and patterns run as built-in
expressions, the topic model is an MLlib pipeline fitted on the labelled
notes, and :func:`batch_complete` runs whatever model the caller supplies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.text import TERM_PATTERN, fill_template, strip_whitespace, terms
from lakeforge.operators.joins import broadcast_if_small
from lakeforge.session import prepare
from lakeforge.sources.tables import read_table
from lakeforge.storage import Workspace, write_text_file

TOPICS = ["billing", "lost_item", "driver_conduct", "app_issue", "praise"]
DEFAULT_TEMPLATE = (
    "Which topic fits this rider feedback: billing, lost_item, driver_conduct, app_issue or praise? Feedback: {0}"
)
DEFAULT_CONDITION = "the rider reports a lost item"

# Sentiment lexicon: words that signal a positive or a negative experience.
POSITIVE_WORDS = [
    "love", "great", "excellent", "smooth", "thank", "thanks", "spotless", "friendly", "quick", "clean",
    "helpful", "perfect", "amazing", "happy", "good", "polite", "comfortable", "fast", "nice", "wonderful",
]
NEGATIVE_WORDS = [
    "awful", "angry", "terrible", "worst", "disappointed", "rude", "never", "unsafe", "dirty", "late",
    "bad", "hate", "horrible", "slow", "broken", "froze", "hung", "overcharge", "overcharged", "lost",
]

# Words that describe each topic; used to match a stated condition to a topic.
TOPIC_DESCRIPTIONS = {
    "billing": "billing bill billed charge charged refund fare price payment card overcharge receipt money",
    "lost_item": "lost item items left forgot forgotten bag phone wallet umbrella belongings missing",
    "driver_conduct": "driver conduct rude unsafe driving behaviour behavior music speeding",
    "app_issue": "app application login log map screen froze crash bug payment screen hung",
    "praise": "praise great excellent thank thanks clean spotless friendly compliment happy",
}

# Names and places end at the first word without a capital. Where the whole sentence is in capitals, or
# has none, punctuation or one of these words ends them.
_NOT_A_NAME = r"(?!(?i:and|but|i|on|my|the|from|with|in|at|to|you|call)\b)"
_CAPITALISED = r"\p{Lu}[\p{L}'-]*(?: \p{Lu}[\p{L}'-]*)*"
_SHOUTED = rf"{_NOT_A_NAME}\p{{Lu}}[\p{{Lu}}'-]*(?: {_NOT_A_NAME}\p{{Lu}}[\p{{Lu}}'-]*){{0,3}}"
_SMALL = rf"{_NOT_A_NAME}\p{{Ll}}[\p{{L}}'-]*(?: {_NOT_A_NAME}\p{{Ll}}[\p{{L}}'-]*)?"
_NAME = rf"(?:(?<=\bMY NAME IS ){_SHOUTED}|(?<=\b[Mm]y name is )(?:{_CAPITALISED}|{_SMALL}))"
_STREET = r"(?i:street|st|avenue|ave|road|rd|lane|ln|boulevard|blvd|drive|dr|way|court|ct|place|pl)\b\.?"
_CITY = rf"(?:{_SHOUTED}(?![\p{{L}}])|{_CAPITALISED}|{_SMALL})"

# Personal-data patterns, one per redaction category.
REDACTION_PATTERNS = {
    "name": _NAME,
    "address": rf"(?:(?<=\b(?i:i live at) )\d{{1,6}} (?:[\p{{L}}'-]+ ){{1,5}}|\b\d{{1,6}} (?:\p{{Lu}}[\p{{L}}'-]+ )+){_STREET}(?:, {_CITY})?",
    "phone": r"\(\d{3}\) ?\d{3}-\d{4}|\b\d{3}[-. ]\d{3}[-. ]\d{4}\b",
    "email": r"[\p{L}\p{Nd}._%+-]+@[\p{L}\p{Nd}-]+(?:\.[\p{L}\p{Nd}-]+)+",
}
DEFAULT_REDACT = ["name", "address"]

# Field patterns for extraction: the first capture group is the value.
EXTRACTION_PATTERNS = {
    "name": rf"({_NAME})",
    "city": rf"\b(?i:i live at) \d{{1,6}} [^,.]+, ({_CITY})",
}


def _present(c: str = "note_text"):
    return F.col(c).isNotNull() & (F.length(strip_whitespace(F.col(c))) > 0)


def feedback_prompts(notes: DataFrame, template: str = DEFAULT_TEMPLATE, columns: Sequence[str] = ("note_text",)) -> DataFrame:
    """Fill the template's numbered slots from columns, as is; NULL when any slot value is NULL."""
    return notes.select("note_id", fill_template(template, list(columns)).alias("prompt"))


def batch_complete(
    rows: DataFrame,
    model_factory: Callable[[], Callable[[str], str]],
    prompt_col: str = "prompt",
    key_col: str = "note_id",
    kept: dict[str, str] | None = None,
) -> DataFrame:
    """Run a caller's text model over a prompt column: ``key, prompt, completion, error``.

    ``kept`` names further columns, with their types, that pass through unchanged.

    The model is built once per partition (``model_factory``) and called per
    row inside Arrow batches; a failing row records its error and the job
    goes on.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in batches:
            completions, errors = [], []
            for prompt in pdf[prompt_col]:
                if prompt is None or (isinstance(prompt, float) and pd.isna(prompt)):
                    completions.append(None)
                    errors.append("empty prompt")
                    continue
                try:
                    completions.append(str(model(prompt)))
                    errors.append(None)
                except Exception as exc:  # the row keeps the model's error message
                    completions.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pdf.assign(completion=completions, error=errors)

    kept = kept or {}
    schema = ", ".join(
        [f"{key_col} bigint", f"{prompt_col} string", *(f"{c} {t}" for c, t in kept.items()), "completion string", "error string"]
    )
    return rows.select(key_col, prompt_col, *kept).mapInPandas(run, schema)


def keyword_topic_model() -> Callable[[str], str]:
    """A small deterministic stand-in model: answers a topic question with the best-matching topic."""
    import regex

    vocab = {t: set(d.split()) for t, d in TOPIC_DESCRIPTIONS.items()}
    token = regex.compile(TERM_PATTERN)

    def answer(prompt: str) -> str:
        text = prompt.split("Feedback:", 1)[-1]
        words = set(token.findall(text.lower()))
        best = max(TOPICS, key=lambda t: (len(words & vocab[t]), -TOPICS.index(t)))
        return best if words & vocab[best] else "unknown"

    return answer


def lexicon_frame(spark: SparkSession) -> DataFrame:
    rows = [(w, 1) for w in POSITIVE_WORDS] + [(w, -1) for w in NEGATIVE_WORDS]
    return spark.createDataFrame(rows, "word string, polarity int")


def text_sentiment(notes: DataFrame) -> DataFrame:
    """Score in [-1, 1] (positive minus negative hits over all hits) and a label per note.

    Notes without text get NULL; notes without lexicon words score 0, 'neutral'.
    """
    spark = notes.sparkSession
    words = notes.filter(_present()).select("note_id", F.explode(terms("note_text")).alias("word"))
    hits = words.join(broadcast_if_small(lexicon_frame(spark)), "word")
    per_note = hits.groupBy("note_id").agg(
        F.sum(F.when(F.col("polarity") > 0, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("polarity") < 0, 1).otherwise(0)).alias("neg"),
    )
    scored = notes.select("note_id", _present().alias("__has_text")).join(per_note, "note_id", "left")
    total = F.coalesce(F.col("pos"), F.lit(0)) + F.coalesce(F.col("neg"), F.lit(0))
    score = F.when(~F.col("__has_text"), F.lit(None).cast("double")).when(total == 0, F.lit(0.0)).otherwise(
        (F.col("pos") - F.col("neg")) / total
    )
    label = (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score > 0, "positive")
        .when(score < 0, "negative")
        .otherwise("neutral")
    )
    return scored.select("note_id", score.alias("sentiment_score"), label.alias("sentiment_label"))


# Width of the hashed term counts: the model's size does not depend on the vocabulary.
TERM_BUCKETS = 1 << 16


def topic_pipeline() -> Pipeline:
    """Normalized text -> terms -> TF-IDF -> multinomial logistic regression, with label indexing."""
    tokenizer = RegexTokenizer(inputCol="__clean", outputCol="__tokens", pattern=r"[^\p{L}\p{Nd}]+", toLowercase=True)
    counts = HashingTF(inputCol="__tokens", outputCol="__tf", numFeatures=TERM_BUCKETS)
    idf = IDF(inputCol="__tf", outputCol="__features")
    lr = LogisticRegression(featuresCol="__features", labelCol="__label", family="multinomial", regParam=0.01, maxIter=100)
    return Pipeline(stages=[tokenizer, counts, idf, lr])


def _label_index():
    """A topic's position in :data:`TOPICS`, as the model's label."""
    return (F.array_position(F.lit(TOPICS), F.col("topic")) - 1).cast("double")


def _clean_notes(notes: DataFrame) -> DataFrame:
    return notes.filter(_present()).withColumn("__clean", F.lower(strip_whitespace(F.col("note_text"))))


def held_out(notes: DataFrame) -> DataFrame:
    """Labelled notes reserved for evaluation: note_id divisible by 5."""
    return notes.filter(F.col("topic").isNotNull() & (F.col("note_id") % 5 == 0))


def fit_topic_model(notes: DataFrame) -> PipelineModel:
    training = _clean_notes(notes).filter(F.col("topic").isin(*TOPICS) & (F.col("note_id") % 5 != 0))
    return topic_pipeline().fit(training.withColumn("__label", _label_index()))


def classify_topics(model: PipelineModel, notes: DataFrame) -> DataFrame:
    """``note_id, predicted_topic, topic_probability`` for every note with text."""
    labels = TOPICS
    scored = model.transform(_clean_notes(notes))
    out = scored.withColumn("predicted_topic", F.element_at(F.lit(labels), F.col("prediction").cast("int") + 1))
    return out.select(
        "note_id", "predicted_topic", vector_to_array("probability").alias("__p"), F.lit(labels).alias("__labels")
    )


def topic_accuracy(model: PipelineModel, notes: DataFrame) -> DataFrame:
    """Held-out accuracy and the share of the most common held-out label."""
    evaluation = held_out(notes).filter(_present())
    predicted = classify_topics(model, evaluation).join(evaluation.select("note_id", "topic"), "note_id")
    majority = evaluation.groupBy("topic").count().agg(F.max("count")).collect()[0][0] or 0
    return predicted.agg(
        F.avg((F.col("predicted_topic") == F.col("topic")).cast("double")).alias("accuracy"),
        F.count("*").alias("n_held_out"),
    ).select("accuracy", "n_held_out", F.try_divide(F.lit(majority).cast("double"), F.col("n_held_out")).alias("majority_share"))


NEGATIONS = {"not", "no", "never", "without", "doesn", "didn", "isn", "wasn", "don", "nothing"}


def condition_topic(condition: str) -> tuple[str, bool]:
    """The topic that a stated condition names, and whether the condition denies it.

    Raises an error for a condition that names none of the topics, or several
    equally: the topic model cannot judge it.
    """
    import regex

    words = set(regex.findall(TERM_PATTERN, condition.lower()))
    shared = {t: len(words & set(TOPIC_DESCRIPTIONS[t].split())) for t in TOPICS}
    best = [t for t in TOPICS if shared[t] == max(shared.values())]
    if len(best) != 1:
        raise ValueError(f"no single topic of {TOPICS} fits the condition {condition!r}")
    return best[0], bool(words & NEGATIONS)


def text_filter(model: PipelineModel, notes: DataFrame, condition: str = DEFAULT_CONDITION, threshold: float = 0.5) -> DataFrame:
    """Notes for which the condition holds with probability at least ``threshold``.

    The condition must name one of the topics or deny it ("does not report a lost item").
    """
    topic, denied = condition_topic(condition)
    scored = classify_topics(model, notes)
    idx = F.array_position(F.col("__labels"), F.lit(topic)).cast("int")
    prob = F.element_at(F.col("__p"), idx)
    if denied:
        prob = 1 - prob
    kept = scored.select("note_id", prob.alias("match_probability")).filter(F.col("match_probability") >= threshold)
    return kept.join(notes.select("note_id", "note_text"), "note_id").select(
        "note_id", "note_text", F.lit(condition).alias("condition"), "match_probability"
    )


def text_redact(notes: DataFrame, categories: Sequence[str] = DEFAULT_REDACT) -> DataFrame:
    """Mask only the requested categories with ``[CATEGORY]`` markers; everything else is unchanged."""
    text = F.col("note_text")
    for cat in categories:
        text = F.regexp_replace(text, REDACTION_PATTERNS[cat], f"[{cat.upper()}]")
    return notes.select("note_id", text.alias("redacted_text"), F.lit(list(categories)).alias("categories"))


def text_extract(notes: DataFrame, fields: Sequence[str] = ("name", "city")) -> DataFrame:
    """Named fields as a struct column; a field that is not found is NULL."""
    values = [
        F.nullif(F.regexp_extract(F.col("note_text"), EXTRACTION_PATTERNS[f], 1), F.lit("")).alias(f) for f in fields
    ]
    return notes.select("note_id", F.struct(*values).alias("extracted"))


# ---------------------------------------------------------------- jobs


def _notes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "feedback_notes")


def run_feedback_prompts(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return feedback_prompts(_notes(spark, source_dir))


def run_batch_complete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete the default topic prompt of every note with the built-in stand-in model."""
    prepare(spark)
    return batch_complete(feedback_prompts(_notes(spark, source_dir)), keyword_topic_model)


def run_text_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return text_sentiment(_notes(spark, source_dir))


def run_text_classify(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the topic model on labelled notes (held-out ones excluded), save it, report accuracy, classify all."""
    prepare(spark)
    ws = Workspace(spark, "text_classify")
    notes = _notes(spark, source_dir)
    model = fit_topic_model(notes)
    model.save(ws.path("models/topic_classifier/v1"))
    topic_accuracy(model, notes).write.parquet(ws.path("topic_classifier_accuracy"))
    write_text_file(spark, ws.path("models/topic_classifier/v1/labels.txt"), "\n".join(TOPICS))
    return classify_topics(model, notes).select("note_id", "predicted_topic")


def run_text_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    notes = _notes(spark, source_dir)
    return text_filter(fit_topic_model(notes), notes)


def run_text_redact(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return text_redact(_notes(spark, source_dir))


def run_text_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return text_extract(_notes(spark, source_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

FEEDBACK_PROMPTS_SQL = (
    "SELECT note_id, '"
    + DEFAULT_TEMPLATE.replace("{0}", "").replace("'", "''")
    + "' || note_text AS prompt FROM feedback_notes"
)
