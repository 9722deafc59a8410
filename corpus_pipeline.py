"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes a session, the documents that its predecessor kept and the folder
of the other tables, and returns a table that is written before the next stage
reads it. All but the last return documents with the columns they came with.

Rows with a NULL id are judged like all others but never taken for near duplicates.
Rows that share an id count as separate documents, unless they are equal. Every stage
returns an empty table for an empty one; only the quality stage needs labelled documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import contamination, mixing, near_duplicates, quality, token_files
from lakeforge.llm.tables import read_documents
from lakeforge.storage import Workspace, write_parquet


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network accepts, learnt from the ``labels`` table."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_documents(spark, sf_dir, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.keep_one_per_class(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table.

    Each row is judged by its own text, also if its id is NULL or another row has it too.
    """
    row_key = F.xxhash64(docs["doc_id"], docs["text"])
    leaks = contamination.benchmark_leaks(docs.select(row_key.alias("doc_id"), "text"), read_documents(spark, sf_dir, "benchmark"))
    leaked = leaks.select("doc_id").distinct()
    return docs.join(leaked, row_key == leaked["doc_id"], "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture: sources weigh 5, 2 and 1 in turn, 150% of all words, no source more than twice."""
    return mixing.repeat_documents(docs, mixing.mix_sources(docs, weights=(5, 2, 1), budget_share=1.5, max_epochs=2))


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mixture, and what they hold, read back."""
    folder = Workspace(spark, "corpus-tokens").root
    manifest = token_files.write_tokens(docs, token_files.default_tokenizer(), folder, end_id=0)
    return token_files.read_tokens(manifest, with_tokens=False)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("source mixture", mixed_sources),
    ("token files", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    place = Workspace(spark, "corpus-pipeline")
    docs = read_documents(spark, sf_dir)
    for step, (_, stage) in enumerate(STAGES):
        docs = write_parquet(stage(spark, docs, sf_dir), place.path(f"stage-{step}"))
    return docs
