"""Give texts the best-fitting label of any list, learnt from short descriptions instead of examples.

Each label starts with the words of its description. A naive Bayes model then
labels all texts softly and is fitted again on them, several times over
(expectation maximisation), so that a label also learns the words that its
texts use and its description does not.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.text import strip_whitespace, word_stems
from lakeforge.session import prepare
from lakeforge.sources.tables import read_table

FEEDBACK_LABELS = {
    "billing": "charges, refunds, receipts and bank cards",
    "lost_item": "belongings lost, left or forgotten in the car",
    "driver_conduct": "rude driver, unsafe driving or refused routes",
    "app_issue": "the app, its map, log in or payment screen fails",
    "praise": "great ride, friendly driver, clean car, thanks",
}

#: Width of the hashed word vectors: the model's size does not depend on the vocabulary.
WORD_BUCKETS = 1 << 16
#: Words in fewer texts than this carry no weight; most are names.
LEAST_TEXTS = 3
#: Times that the texts are labelled and the model is fitted again.
ROUNDS = 6
#: Weight of a description, and of the words common to all texts, as shares of the number of texts.
DESCRIPTION_SHARE, COMMON_SHARE = 0.02, 0.1


def fit_labels(texts: DataFrame, labels: Mapping[str, str], text_col: str) -> tuple:
    """The word weights and the label model for ``texts``; model labels count ``sorted(labels)`` from 0."""
    spark, names = texts.sparkSession, sorted(labels)
    counter = HashingTF(inputCol="__stems", outputCol="__counts", numFeatures=WORD_BUCKETS, binary=True)
    counted = counter.transform(texts.select(word_stems(text_col).alias("__stems")))
    weigher = IDF(inputCol="__counts", outputCol="__features", minDocFreq=LEAST_TEXTS).fit(counted)

    described = spark.createDataFrame([(float(k), f"{name.replace('_', ' ')} {labels[name]}") for k, name in enumerate(names)], "label double, described string")
    described = weigher.transform(counter.transform(described.withColumn("__stems", word_stems("described"))))
    features = weigher.transform(counted).select("__features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        count, common = features.select(F.count("*"), Summarizer.mean(F.col("__features"))).first()
        every = spark.createDataFrame([(float(k), common) for k in range(len(names))], ["label", "__features"])
        base = described.select("label", "__features", F.lit(max(1.0, DESCRIPTION_SHARE * count)).alias("weight"))
        base = base.unionByName(every.withColumn("weight", F.lit(COMMON_SHARE * count)))
        fitter = NaiveBayes(featuresCol="__features", labelCol="label", weightCol="weight", smoothing=1e-3)
        model = fitter.fit(base)
        for _ in range(ROUNDS):
            shares = model.setProbabilityCol("__shares").transform(features)
            soft = shares.select("__features", F.posexplode(vector_to_array("__shares")).alias("label", "weight"))
            model = fitter.fit(base.unionByName(soft.withColumn("label", F.col("label").cast("double"))))
    finally:
        features.unpersist()
    return counter, weigher, model


def label_texts(rows: DataFrame, labels: Mapping[str, str] = FEEDBACK_LABELS, key_col: str = "note_id", text_col: str = "note_text") -> DataFrame:
    """``key_col`` and ``label`` for every row whose text is neither NULL nor blank.

    ``labels`` maps each label to a short description. Neither their order nor the
    case of a text matters. A text without any known word gets the label that is
    most common among the others.
    """
    if len(labels) < 2:
        raise ValueError("at least two labels are needed")
    texts = rows.select(key_col, text_col).filter(F.length(strip_whitespace(F.col(text_col))) > 0)
    if texts.isEmpty():
        return texts.select(key_col, F.lit(None).cast("string").alias("label"))
    counter, weigher, model = fit_labels(texts, labels, text_col)
    found = model.transform(weigher.transform(counter.transform(texts.withColumn("__stems", word_stems(text_col)))))
    return found.select(key_col, F.element_at(F.lit(sorted(labels)), F.col("prediction").cast("int") + 1).alias("label"))


def run_text_classify_labels(spark: SparkSession, source_dir: str, labels: Mapping[str, str] = FEEDBACK_LABELS) -> DataFrame:
    """Label every feedback note from the labels' descriptions alone."""
    prepare(spark)
    return label_texts(read_table(spark, source_dir, "feedback_notes"), labels)
