"""The taxi zone lookup, delivered as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ZONE_CSV_SCHEMA = "LocationID int, Borough string, Zone string, service_zone string"


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read zone CSV: one header line, comma separated, optional double quotes with doubled inner quotes.

    Columns are taken by position. Text is kept exactly (no trimming); an
    empty unquoted field is NULL. A line with the wrong number of fields or a
    non-integer id fails the load instead of being dropped.
    """
    return (
        spark.read.schema(ZONE_CSV_SCHEMA)
        .option("header", True)
        .option("enforceSchema", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
