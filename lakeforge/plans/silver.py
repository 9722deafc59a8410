"""Bronze to silver: validated trips, upserted zones and daily weather."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.literals import ntz_literal
from lakeforge.functions.numeric import fahrenheit_to_celsius
from lakeforge.functions.predicates import trip_rule, valid_trip
from lakeforge.operators.merge import merge_insert_only, merge_upsert, pick_per_key
from lakeforge.sources.trips import BRONZE_TRIP_COLUMNS

# Bronze name -> silver name for the renamed trip columns; the rest keep their names.
SILVER_TRIP_RENAMES = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
    "Airport_fee": "airport_fee",
    "adm_filename": "adm_source_filename",
}
TRIP_KEY = ["pickup_datetime", "dropoff_datetime", "vendor_id", "pu_location_id", "do_location_id"]
SILVER_TRIP_COLUMNS = [SILVER_TRIP_RENAMES.get(c, c) for c, _ in BRONZE_TRIP_COLUMNS] + ["adm_source_filename"]

# Folder partition of the silver trip table.
PICKUP_MONTH = "pickup_month"

SILVER_ZONE_COLUMNS = ["location_id", "borough", "zone", "service_zone"]
SILVER_WEATHER_SCHEMA = (
    "date_measure date, temp_avg_c double, temp_min_c double, temp_max_c double, "
    "adm_source_filename string, adm_loaded_at timestamp_ntz"
)


def valid_silver_rows(bronze: DataFrame) -> DataFrame:
    """Valid bronze trips under their silver names (no load stamp)."""
    kept = bronze.filter(trip_rule())
    return kept.select(*[F.col(c).alias(SILVER_TRIP_RENAMES.get(c, c)) for c in bronze.columns])


def rejected_rows(bronze: DataFrame) -> DataFrame:
    return bronze.filter(~valid_trip())


def silver_trip_inserts(silver: DataFrame, bronze: DataFrame, loaded_at: _dt.datetime, null_safe: bool = False) -> DataFrame:
    """Rows a silver run appends: valid trips whose five-part key is not in silver yet.

    Keys compare with plain equality by default, so a trip with a NULL key
    part is inserted again on every run, and repeats inside the batch are
    all kept.
    """
    candidates = valid_silver_rows(bronze).withColumn("adm_loaded_at", ntz_literal(loaded_at))
    if not null_safe:
        # A stored trip can only match a candidate picked up in the batch's time range, so only that
        # slice of silver is read: whole months are skipped by folder, the rest by Parquet statistics.
        bounds = candidates.agg(F.min("pickup_datetime").alias("lo"), F.max("pickup_datetime").alias("hi")).collect()[0]
        if bounds["lo"] is None:
            return candidates.limit(0)
        pickup = F.col("pickup_datetime")
        in_range = (pickup >= ntz_literal(bounds["lo"])) & (pickup <= ntz_literal(bounds["hi"]))
        if PICKUP_MONTH in silver.columns:
            months = F.col(PICKUP_MONTH).between(bounds["lo"].strftime("%Y-%m"), bounds["hi"].strftime("%Y-%m"))
            in_range = months & in_range
        silver = silver.filter(in_range)
    return merge_insert_only(silver, candidates, TRIP_KEY, null_safe=null_safe)


def append_silver_trips(rows: DataFrame, path: str) -> None:
    """Append trips to the silver table, stored in one folder per pickup month."""
    rows.withColumn(PICKUP_MONTH, pickup_month()).write.mode("append").partitionBy(PICKUP_MONTH).parquet(path)


def pickup_month():
    return F.date_format("pickup_datetime", "yyyy-MM")


def deduplicate_trips(bronze: DataFrame) -> DataFrame:
    """One valid trip per key (NULL key parts equal); the representative is the least row by value.

    The choice depends only on the rows of the key, so every run, and every
    order of arrival, picks the same one.
    """
    rows = valid_silver_rows(bronze)
    order = [c for c in rows.columns if c not in TRIP_KEY]
    return pick_per_key(rows, TRIP_KEY, order, highest=False).select(*SILVER_TRIP_COLUMNS)


def bronze_zones(zone_rows: DataFrame) -> DataFrame:
    """Zone lookup rows under silver names, keeping the file-order columns ``__file``, ``__row``."""
    return zone_rows.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
        "__file",
        "__row",
    )


def upsert_zones(silver: DataFrame, delivery: DataFrame) -> DataFrame:
    """Silver zones after upserting a delivery: the later row of a repeated id wins, NULLs included."""
    return merge_upsert(silver, delivery, ["location_id"], order=["__file", "__row"]).select(*SILVER_ZONE_COLUMNS)


def daily_weather(readings: DataFrame, loaded_at: _dt.datetime) -> DataFrame:
    """One Celsius row per date; of several files with a date, the one whose name sorts last wins."""
    dated = readings.filter(F.col("reading_date").isNotNull()).select(
        F.col("reading_date").alias("date_measure"),
        fahrenheit_to_celsius("temp_avg_f").alias("temp_avg_c"),
        fahrenheit_to_celsius("temp_min_f").alias("temp_min_c"),
        fahrenheit_to_celsius("temp_max_f").alias("temp_max_c"),
        F.col("adm_filename").alias("adm_source_filename"),
        "period_index",
    )
    latest = pick_per_key(dated, ["date_measure"], ["adm_source_filename", "period_index"])
    return latest.drop("period_index").withColumn("adm_loaded_at", ntz_literal(loaded_at))


def upsert_weather(silver: DataFrame, daily: DataFrame) -> DataFrame:
    """Silver weather after an upsert by date; updated dates carry the new load stamp.

    ``daily`` comes from :func:`daily_weather`, one row per date by construction.
    """
    return merge_upsert(silver, daily, ["date_measure"], source_is_unique=True)
