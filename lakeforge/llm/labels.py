"""Labelled documents for fitting classifiers, with a fixed part held out."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.tables import id_remainder

#: One document in five is never learnt from.
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring; a NULL id is not held out."""
    return F.coalesce(id_remainder(doc_id, FOLDS) == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> pd.DataFrame:
    """At most ``rows`` whole labelled texts outside the held-out part, as ``text, label``.

    Which rows are taken depends on their ids only, so reruns agree. Rows
    without a text, an id or a label are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    known = known.filter(~held_out(F.col("doc_id")))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    texts = docs.select("doc_id", "text").dropna()
    found = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").toPandas()
    return found.sort_values(["doc_id", "label", "text"], ignore_index=True)[["text", "label"]]
