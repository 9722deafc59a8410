"""Reading the document table the same way in every job of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.session import ship_python_code, table_path

#: A word: a run of characters other than blank, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, source_dir: str, name: str = "documents") -> DataFrame:
    """A named document table; Python functions of the package reach the workers by value."""
    ship_python_code()
    return spark.read.parquet(table_path(source_dir, name))


def id_remainder(doc_id, divisor: int):
    """``crc32`` of the id's decimal text modulo ``divisor``: a fixed split of documents into folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor
