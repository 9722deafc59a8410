"""Reading named input tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.session import table_path


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def read_in_file_order(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table with ``__file`` and ``__row`` columns giving each row's position in its file."""
    return spark.read.parquet(table_path(source_dir, name)).select(
        "*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row")
    )
