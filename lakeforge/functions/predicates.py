"""Shared row predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trip_rule(pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime") -> Column:
    """The six-term trip rule: both times present, dropoff after pickup, distance, fare and total >= 0.

    For filters, which drop NULL results anyway: bare comparisons reach the Parquet scan.
    """
    return (
        F.col(pickup).isNotNull()
        & F.col(dropoff).isNotNull()
        & (F.col(dropoff) > F.col(pickup))
        & (F.col("trip_distance") >= 0)
        & (F.col("fare_amount") >= 0)
        & (F.col("total_amount") >= 0)
    )


def valid_trip(pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime") -> Column:
    """The trip rule as a value that is never NULL, for counting and negation: NULL in a term rejects the row."""
    return F.coalesce(trip_rule(pickup, dropoff), F.lit(False))


def is_true(cond: Column) -> Column:
    """True only where ``cond`` is true; NULL counts as false."""
    return F.coalesce(cond, F.lit(False))
