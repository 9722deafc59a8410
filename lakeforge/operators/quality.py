"""Data tests and reconciliations. Each returns a small DataFrame of findings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` that occur more than once (one-row count)."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .filter("count > 1")
        .agg(F.count("*").alias("failures"))
    )


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL (one-row count)."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("failures"))


def foreign_key_failures(child: DataFrame, references: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """``column_name, test, failures``: NULLs and values without a parent, for all of a table's foreign keys.

    ``references`` lists each column with its parent table and the parent's key. The
    child is read once: its values are counted per column before anything is joined.
    """
    spark = child.sparkSession
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c, _, _ in references])
    counted = child.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    parents = None
    for column, parent, key in references:
        keys = parent.select(F.lit(column).alias("column_name"), F.col(key).cast("string").alias("value"), F.lit(True).alias("known"))
        parents = keys if parents is None else parents.unionByName(keys)
    # A row per column keeps those of an empty table in the report.
    columns = spark.createDataFrame([(c,) for c, _, _ in references], "column_name string")
    matched = columns.join(counted.join(parents.distinct(), ["column_name", "value"], "left"), "column_name", "left")
    failures = matched.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("not_null"),
        F.sum(F.when(F.col("value").isNotNull() & F.col("known").isNull(), F.col("rows"))).alias("relationships"),
    )
    tests = F.array(*[F.struct(F.lit(t).alias("test"), F.coalesce(t, F.lit(0)).alias("failures")) for t in ("not_null", "relationships")])
    return failures.select("column_name", F.inline(tests))


def data_test_report(tests: Sequence[tuple[str, str, str, DataFrame]]) -> DataFrame:
    """Stack one-row failure counts into ``model, column_name, test, failures, status``."""
    parts = [
        counts.select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            F.lit(test).alias("test"),
            F.col("failures").cast("long").alias("failures"),
        )
        for model, column, test, counts in tests
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return with_status(out)


def with_status(failures: DataFrame) -> DataFrame:
    """Whether each test passed: it has no failures."""
    return failures.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count of every column in one pass: ``column_name, null_count, row_count``.

    NaN and blank text are values, not NULLs.
    """
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(F.count("*").alias("__rows"), *aggs)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(df.columns)]
    )
    return wide.select(F.inline(pairs), F.col("__rows").alias("row_count")).select(
        "column_name", F.col("null_count").cast("long"), F.col("row_count").cast("long")
    )


def repeated_keys(df: DataFrame, keys: Sequence[str], require_all: bool = True) -> DataFrame:
    """Keys occurring in more than one row, with ``occurrences``; keys with a NULL part are skipped."""
    if require_all:
        for k in keys:
            df = df.filter(F.col(k).isNotNull())
    return df.groupBy(*keys).agg(F.count("*").alias("occurrences")).filter("occurrences > 1")
