"""Demand features per product, store and day, and their point-in-time assembly."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions.dates import weekday_from_monday
from lakeforge.functions.literals import date_literal
from lakeforge.operators.asof import asof_join
from lakeforge.session import prepare
from lakeforge.sources.tables import read_table
from lakeforge.storage import Workspace

SERIES_KEYS = ["product_id", "store_id"]
DATE_COL = "sale_date"
DEMAND_FEATURES = [
    "avg_units_7d",
    "avg_units_14d",
    "avg_units_28d",
    "std_units_7d",
    "std_units_28d",
    "units_lag_7d",
    "units_lag_14d",
    "max_units_7d",
    "max_units_28d",
]
CALENDAR_FEATURES = ["day_of_week", "month", "quarter", "day_of_year", "is_weekend", "is_promo", "is_q4", "is_summer"]
# The model's feature order.
MODEL_FEATURES = DEMAND_FEATURES + CALENDAR_FEATURES
# Rows of history a 28-row frame needs before the first recomputed day.
CONTEXT_ROWS = 27
DEFAULT_FORECAST_DATE = _dt.date(2026, 4, 8)


def daily_series(sales: DataFrame) -> DataFrame:
    """One row per product, store and day: the largest units (NULL only if all are) and the largest promo flag.

    ``max`` is associative, so reducing new rows together with an already
    reduced series gives the same result as reducing everything at once.
    """
    return sales.groupBy(*SERIES_KEYS, DATE_COL).agg(
        F.max("units_sold").alias("units_sold"), F.max("is_promo").cast("int").alias("is_promo")
    )


def demand_features(series: DataFrame, include_current: bool = True) -> DataFrame:
    """Rolling means, sample deviations and maxima over the last 7/14/28 rows, and lags of 7 and 14 rows.

    Frames count rows, not days. With ``include_current`` (the default) the
    day's own units enter its features. All frames share one partitioning and
    ordering, so Spark plans a single shuffle and sort.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy(DATE_COL)
    end = 0 if include_current else -1

    def frame(n: int):
        return w.rowsBetween(end - n + 1, end)

    u = F.col("units_sold")
    lag_shift = 0 if include_current else 1
    return series.select(
        *SERIES_KEYS,
        DATE_COL,
        F.avg(u).over(frame(7)).alias("avg_units_7d"),
        F.avg(u).over(frame(14)).alias("avg_units_14d"),
        F.avg(u).over(frame(28)).alias("avg_units_28d"),
        F.stddev_samp(u).over(frame(7)).alias("std_units_7d"),
        F.stddev_samp(u).over(frame(28)).alias("std_units_28d"),
        F.lag(u, 7 + lag_shift).over(w).alias("units_lag_7d"),
        F.lag(u, 14 + lag_shift).over(w).alias("units_lag_14d"),
        F.max(u).over(frame(7)).alias("max_units_7d"),
        F.max(u).over(frame(28)).alias("max_units_28d"),
    )


def calendar_features(series: DataFrame) -> DataFrame:
    """Weekday (Monday 0), month, quarter, day of year and 0/1 flags for weekend, promotion, Q4 and summer."""
    d = F.col(DATE_COL)
    dow = weekday_from_monday(d)
    month = F.month(d)
    return series.select(
        *SERIES_KEYS,
        DATE_COL,
        dow.alias("day_of_week"),
        month.alias("month"),
        F.quarter(d).alias("quarter"),
        F.dayofyear(d).alias("day_of_year"),
        dow.isin(5, 6).cast("int").alias("is_weekend"),
        F.col("is_promo").cast("int").alias("is_promo"),
        month.isin(10, 11, 12).cast("int").alias("is_q4"),
        month.isin(6, 7, 8).cast("int").alias("is_summer"),
    )


def point_in_time(spine: DataFrame, spine_ts: str, demand: DataFrame, calendar: DataFrame) -> DataFrame:
    """Attach, from each feature set separately, the latest row at or before the spine time."""
    with_demand = asof_join(spine, demand, SERIES_KEYS, spine_ts, DATE_COL, DEMAND_FEATURES)
    return asof_join(with_demand, calendar, SERIES_KEYS, spine_ts, DATE_COL, CALENDAR_FEATURES)


def training_set(series: DataFrame, demand: DataFrame, calendar: DataFrame) -> DataFrame:
    """Labelled rows (keys, date, units_sold) with the 17 features in model order."""
    spine = series.select(*SERIES_KEYS, DATE_COL, "units_sold")
    return point_in_time(spine, DATE_COL, demand, calendar).select(*SERIES_KEYS, DATE_COL, "units_sold", *MODEL_FEATURES)


def inference_features(
    series: DataFrame,
    demand: DataFrame,
    calendar: DataFrame,
    forecast_date: _dt.date,
    calendar_of_forecast_date: bool = False,
) -> DataFrame:
    """Every product-store pair at ``forecast_date`` with its latest features at or before that date.

    By default the calendar values are those of the pair's last sale day, as
    the point-in-time join gives them. With ``calendar_of_forecast_date`` they
    describe the forecast date itself, with the promotion flag carried from
    the last sale day.
    """
    spine = series.select(*SERIES_KEYS).distinct().withColumn("forecast_date", date_literal(forecast_date))
    rows = point_in_time(spine, "forecast_date", demand, calendar).select("forecast_date", *SERIES_KEYS, *MODEL_FEATURES)
    if not calendar_of_forecast_date:
        return rows
    own = calendar_features(rows.select(*SERIES_KEYS, F.col("forecast_date").alias(DATE_COL), "is_promo"))
    fresh = own.select(*SERIES_KEYS, *[F.col(c).alias(f"__{c}") for c in CALENDAR_FEATURES if c != "is_promo"])
    out = rows.join(fresh, SERIES_KEYS)
    return out.select(
        "forecast_date",
        *SERIES_KEYS,
        *DEMAND_FEATURES,
        *[F.col("is_promo") if c == "is_promo" else F.col(f"__{c}").alias(c) for c in CALENDAR_FEATURES],
    )


class FeatureTables:
    """The reduced series and both feature tables, written once into a workspace."""

    def __init__(self, spark: SparkSession, source_dir: str, ws: Workspace):
        series = ws.table("daily_series")
        series.commit(daily_series(read_table(spark, source_dir, "daily_units")))
        self.series = series.read()
        demand = ws.table("demand_features")
        demand.commit(demand_features(self.series))
        self.demand = demand.read()
        calendar = ws.table("calendar_features")
        calendar.commit(calendar_features(self.series))
        self.calendar = calendar.read()
        self.ws = ws

    def training_set(self, name: str = "training_set") -> DataFrame:
        """Assemble and save the training table under ``name``."""
        table = self.ws.table(name)
        if not table.exists():
            table.commit(training_set(self.series, self.demand, self.calendar))
        return table.read()


def run_demand_features(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return FeatureTables(spark, source_dir, Workspace(spark, "demand_features")).demand


def run_calendar_features(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return FeatureTables(spark, source_dir, Workspace(spark, "calendar_features")).calendar


def run_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return FeatureTables(spark, source_dir, Workspace(spark, "training_set")).training_set()


def run_inference_features(
    spark: SparkSession, source_dir: str, forecast_date: _dt.date = DEFAULT_FORECAST_DATE
) -> DataFrame:
    prepare(spark)
    t = FeatureTables(spark, source_dir, Workspace(spark, "inference_features"))
    return inference_features(t.series, t.demand, t.calendar, forecast_date)


def recompute_from(series: DataFrame, changed: DataFrame) -> DataFrame:
    """Demand features of the touched series from their earliest changed day onward.

    ``changed`` holds ``product_id, store_id, first_changed``. Each touched
    series contributes its rows from ``CONTEXT_ROWS`` rows before the first
    changed day, which is all the 28-row frames and 14-row lags need.
    """
    touched = series.join(changed, SERIES_KEYS)
    w = Window.partitionBy(*SERIES_KEYS).orderBy(DATE_COL)
    ranked = touched.withColumn("__rn", F.row_number().over(w))
    first_rn = F.min(F.when(F.col(DATE_COL) >= F.col("first_changed"), F.col("__rn"))).over(
        Window.partitionBy(*SERIES_KEYS)
    )
    context = ranked.withColumn("__first_rn", first_rn).filter(F.col("__rn") >= F.col("__first_rn") - CONTEXT_ROWS)
    feats = demand_features(context.select(*SERIES_KEYS, DATE_COL, "units_sold"))
    return feats.join(changed, SERIES_KEYS).filter(F.col(DATE_COL) >= F.col("first_changed")).drop("first_changed")


def replace_feature_rows(features: DataFrame, fresh: DataFrame, changed: DataFrame) -> DataFrame:
    """Features with the rows of touched series from their first changed day replaced by ``fresh``."""
    stale = features.join(changed, SERIES_KEYS).filter(F.col(DATE_COL) >= F.col("first_changed")).select(*SERIES_KEYS, DATE_COL)
    kept = features.join(stale, [*SERIES_KEYS, DATE_COL], "left_anti")
    return kept.unionByName(fresh.select(*features.columns))


def first_changed_days(new_rows: DataFrame) -> DataFrame:
    return new_rows.groupBy(*SERIES_KEYS).agg(F.min(DATE_COL).alias("first_changed"))




# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

CALENDAR_FEATURES_SQL = """
WITH s AS (SELECT product_id, store_id, sale_date, max(is_promo) AS is_promo FROM daily_units GROUP BY 1, 2, 3)
SELECT product_id, store_id, sale_date,
       CAST(isodow(sale_date) - 1 AS INTEGER) AS day_of_week,
       CAST(month(sale_date) AS INTEGER) AS month,
       CAST(quarter(sale_date) AS INTEGER) AS quarter,
       CAST(dayofyear(sale_date) AS INTEGER) AS day_of_year,
       CAST(CASE WHEN isodow(sale_date) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(is_promo AS INTEGER) AS is_promo,
       CAST(CASE WHEN month(sale_date) IN (10, 11, 12) THEN 1 ELSE 0 END AS INTEGER) AS is_q4,
       CAST(CASE WHEN month(sale_date) IN (6, 7, 8) THEN 1 ELSE 0 END AS INTEGER) AS is_summer
FROM s
"""
