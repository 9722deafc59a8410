"""Gold star schema: calendar and clock dimensions, code dimensions, locations and the trip fact."""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.codes import band_values, decode_codes
from lakeforge.functions.dates import date_key, iso_weekday, minute_boundaries, time_key, time_of_day_text
from lakeforge.functions.literals import date_literal
from lakeforge.operators.joins import checked_dimension, lookup
from lakeforge.operators.merge import assign_sequence

UNKNOWN_KEY = -1
UNKNOWN_TEXT = "Unknown"

# Vendor names by vendor code; any other code is 'Unknown'.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    6: "Myle Technologies",
    7: "Helix Technologies",
}
# Rate code descriptions; any other code is 'Other'.
RATE_CODE_DESCRIPTIONS = {
    1: "Standard Rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau/Westchester",
    5: "Negotiated Fare",
    6: "Group Ride",
    99: "Unknown",
}
# Payment type descriptions; any other code is 'Other'.
PAYMENT_DESCRIPTIONS = {
    0: "Voided Trip",
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
}

# (dimension, natural id column in silver trips, sk column, id column, text column, labels, fallback label)
CODE_DIMENSIONS = [
    ("dim_vendor", "vendor_id", "vendor_sk", "vendor_id", "vendor_name", VENDOR_NAMES, "Unknown"),
    ("dim_rate_code", "rate_code_id", "rate_code_sk", "rate_code_id", "rate_code_desc", RATE_CODE_DESCRIPTIONS, "Other"),
    ("dim_payment_type", "payment_type", "payment_type_sk", "payment_type_id", "payment_desc", PAYMENT_DESCRIPTIONS, "Other"),
]

MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
    "total_amount",
]
FACT_KEY_COLUMNS = [
    "pickup_date_sk",
    "dropoff_date_sk",
    "pickup_time_sk",
    "dropoff_time_sk",
    "pickup_location_sk",
    "dropoff_location_sk",
    "vendor_sk",
    "rate_code_sk",
    "payment_type_sk",
]
FACT_COLUMNS = FACT_KEY_COLUMNS + ["passenger_count", "trip_distance"] + MONEY_COLUMNS + [
    "store_and_fwd_flag",
    "trip_duration_minutes",
]

CALENDAR_START = _dt.date(2025, 1, 1)
CALENDAR_DAYS = 365


def dim_date(spark: SparkSession, start: _dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day from ``start`` for ``days`` days, plus the unknown row (-1, 1900-01-01)."""
    d = F.col("full_date")
    spine = spark.range(days).select(F.date_add(date_literal(start), F.col("id").cast("int")).alias("full_date"))
    dates = spine.select(
        date_key(d).alias("date_sk"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.monthname(d).alias("month_name"),
        F.weekofyear(d).alias("week"),
        F.dayofmonth(d).alias("day_of_month"),
        iso_weekday(d).alias("day_of_week"),
        F.dayname(d).alias("day_name"),
        iso_weekday(d).isin(6, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )
    unknown = spark.createDataFrame(
        [(UNKNOWN_KEY, _dt.date(1900, 1, 1), 0, 0, 0, UNKNOWN_TEXT, 0, 0, 0, UNKNOWN_TEXT, False, False)],
        "date_sk int, full_date date, year int, quarter int, month int, month_name string, week int, "
        "day_of_month int, day_of_week int, day_name string, is_weekend boolean, is_holiday boolean",
    )
    return unknown.unionByName(dates.select(*[F.col(f.name).cast(f.dataType) for f in unknown.schema.fields]))


def dim_time(spark: SparkSession) -> DataFrame:
    """One row per minute of the day (key hour*100 + minute), plus the unknown row."""
    h, m = F.col("hour"), F.col("minute")
    minutes = spark.range(24 * 60).select(
        (F.col("id") / 60).cast("int").alias("hour"), (F.col("id") % 60).cast("int").alias("minute")
    )
    period = band_values(
        [(h.between(6, 11), "Morning"), (h.between(12, 16), "Afternoon"), (h.between(17, 20), "Evening")], "Night"
    )
    spine = minutes.select(
        (h * 100 + m).cast("int").alias("time_sk"),
        time_of_day_text(h, m).alias("full_time"),
        h,
        m,
        period.alias("time_period"),
        (h.between(7, 9) | h.between(16, 19)).alias("is_rush_hour"),
    )
    unknown = spark.createDataFrame(
        [(UNKNOWN_KEY, "00:00:00", 0, 0, UNKNOWN_TEXT, False)],
        "time_sk int, full_time string, hour int, minute int, time_period string, is_rush_hour boolean",
    )
    return unknown.unionByName(spine)


def dim_location(silver_zones: DataFrame) -> DataFrame:
    """Every silver zone keyed by its id (natural key), plus the unknown row."""
    spark = silver_zones.sparkSession
    zones = silver_zones.select(
        F.col("location_id").cast("int").alias("location_sk"),
        F.col("location_id").cast("int").alias("location_id"),
        "borough",
        "zone",
        "service_zone",
    )
    unknown = spark.createDataFrame(
        [(UNKNOWN_KEY, UNKNOWN_KEY, UNKNOWN_TEXT, UNKNOWN_TEXT, UNKNOWN_TEXT)],
        "location_sk int, location_id int, borough string, zone string, service_zone string",
    )
    return unknown.unionByName(zones)


def observed_codes(silver_trips: DataFrame) -> DataFrame:
    """Distinct non-NULL codes of every code dimension, found in a single scan: ``dimension, code``."""
    pairs = F.array(
        *[F.struct(F.lit(name).alias("dimension"), F.col(src).cast("int").alias("code")) for name, src, *_ in CODE_DIMENSIONS]
    )
    return silver_trips.select(F.inline(pairs)).filter(F.col("code").isNotNull()).distinct()


def code_dimension(
    codes: DataFrame,
    name: str,
    sk_col: str,
    id_col: str,
    text_col: str,
    labels: Mapping[int, str],
    fallback: str,
) -> DataFrame:
    """Observed codes of one dimension with their labels (natural key), plus the unknown row."""
    spark = codes.sparkSession
    mine = codes.filter(F.col("dimension") == name).select(F.col("code").alias(id_col))
    observed = mine.select(F.col(id_col).alias(sk_col), id_col, decode_codes(id_col, labels, fallback).alias(text_col))
    unknown = spark.createDataFrame(
        [(UNKNOWN_KEY, UNKNOWN_KEY, UNKNOWN_TEXT)], f"{sk_col} int, {id_col} int, {text_col} string"
    )
    return unknown.unionByName(observed)


def code_dimensions(silver_trips: DataFrame, codes: DataFrame | None = None) -> dict[str, DataFrame]:
    """The vendor, rate-code and payment-type dimensions; pass ``codes`` from :func:`observed_codes` to reuse one scan."""
    codes = observed_codes(silver_trips) if codes is None else codes
    return {name: code_dimension(codes, name, sk, idc, txt, labels, fb) for name, _, sk, idc, txt, labels, fb in CODE_DIMENSIONS}


def fact_trip(silver_trips: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """One fact row per silver trip: nine dimension keys (-1 on a miss), measures and duration.

    Each dimension is checked once for unique keys and a bounded size before
    it is broadcast, so the trips are never shuffled.
    """
    keyed = [("dim_date", "date_sk"), ("dim_time", "time_sk"), ("dim_location", "location_id")]
    keyed += [(name, idc) for name, _, _, idc, _, _, _ in CODE_DIMENSIONS]
    # The six checks are small independent jobs; run them concurrently.
    with ThreadPoolExecutor(max_workers=len(keyed)) as pool:
        checked = dict(pool.map(lambda d: (d[0], checked_dimension(dims[d[0]], d[1], d[0])), keyed))
    date_dim, time_dim, loc = checked["dim_date"], checked["dim_time"], checked["dim_location"]
    f = silver_trips
    f = lookup(f, date_dim, date_key("pickup_datetime"), "date_sk", "date_sk", "pickup_date_sk", max_rows=None)
    f = lookup(f, date_dim, date_key("dropoff_datetime"), "date_sk", "date_sk", "dropoff_date_sk", max_rows=None)
    f = lookup(f, time_dim, time_key("pickup_datetime"), "time_sk", "time_sk", "pickup_time_sk", max_rows=None)
    f = lookup(f, time_dim, time_key("dropoff_datetime"), "time_sk", "time_sk", "dropoff_time_sk", max_rows=None)
    f = lookup(f, loc, F.col("pu_location_id").cast("int"), "location_id", "location_sk", "pickup_location_sk", max_rows=None)
    f = lookup(f, loc, F.col("do_location_id").cast("int"), "location_id", "location_sk", "dropoff_location_sk", max_rows=None)
    for name, src, sk, idc, _, _, _ in CODE_DIMENSIONS:
        f = lookup(f, checked[name], F.col(src).cast("int"), idc, sk, sk, max_rows=None)
    return f.select(
        *[F.col(c).cast("int").alias(c) for c in FACT_KEY_COLUMNS],
        F.col("passenger_count").cast("int").alias("passenger_count"),
        "trip_distance",
        *MONEY_COLUMNS,
        "store_and_fwd_flag",
        minute_boundaries("pickup_datetime", "dropoff_datetime").alias("trip_duration_minutes"),
    )


# Surrogate-key dimensions merged by the hourly refresh, in the order the shared sequence serves them:
# (name, natural id column, sk column).
SEQUENCED_DIMENSIONS = [
    ("dim_location", "location_id", "location_sk"),
    ("dim_vendor", "vendor_id", "vendor_sk"),
    ("dim_rate_code", "rate_code_id", "rate_code_sk"),
    ("dim_payment_type", "payment_type_id", "payment_type_sk"),
]


def merge_dimension(existing: DataFrame | None, incoming: DataFrame, id_col: str, sk_col: str, next_key: int) -> DataFrame:
    """Upsert by natural id keeping surrogate keys.

    Existing members keep their key and take the incoming attributes, new
    members are numbered from ``next_key + 1`` in id order, members missing
    from the delivery stay, and the unknown member is pinned to -1.
    """
    attrs = [c for c in incoming.columns if c not in (id_col, sk_col)]
    columns = [sk_col, id_col, *attrs]
    if existing is None:
        existing = incoming.select(F.col(sk_col).cast("int").alias(sk_col), id_col, *attrs).limit(0)
    members = incoming.filter(F.col(id_col) != UNKNOWN_KEY).select(id_col, *attrs)
    unknown = incoming.filter(F.col(id_col) == UNKNOWN_KEY).select(F.lit(UNKNOWN_KEY).alias(sk_col), id_col, *attrs)
    old = existing.filter(F.col(sk_col) != UNKNOWN_KEY)
    matched = members.join(old.select(id_col, sk_col), id_col).select(*columns)
    target_only = old.join(members.select(id_col), id_col, "left_anti").select(*columns)
    fresh = members.join(old.select(id_col), id_col, "left_anti")
    numbered = assign_sequence(fresh, [F.col(id_col)], next_key, sk_col).select(
        F.col(sk_col).cast("int").alias(sk_col), id_col, *attrs
    )
    return unknown.unionByName(matched).unionByName(target_only).unionByName(numbered)


def new_member_count(existing: DataFrame | None, incoming: DataFrame, id_col: str, sk_col: str) -> int:
    """How many incoming members have no key yet (the size of the key block a merge will use)."""
    members = incoming.filter(F.col(id_col) != UNKNOWN_KEY).select(id_col)
    if existing is not None:
        members = members.join(existing.filter(F.col(sk_col) != UNKNOWN_KEY).select(id_col), id_col, "left_anti")
    return members.count()


def max_key(dim: DataFrame, sk_col: str) -> int:
    """Largest surrogate key in a dimension (0 when it has only the unknown member)."""
    value = dim.agg(F.max(sk_col)).collect()[0][0]
    return max(int(value or 0), 0)
