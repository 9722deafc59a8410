"""How well demand forecasts hold: each one beside the sales that later arrived for its date."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.literals import date_literal
from lakeforge.plans.features import (
    DATE_COL,
    MODEL_FEATURES,
    SERIES_KEYS,
    calendar_features,
    daily_series,
    demand_features,
    point_in_time,
    training_set,
)
from lakeforge.plans.forecast import fit_trees, forecast, model_frame
from lakeforge.session import prepare
from lakeforge.sources.tables import read_table
from lakeforge.storage import Workspace, write_parquet

FIRST_DATE, LAST_DATE = _dt.date(2026, 3, 11), _dt.date(2026, 4, 7)


def past_training_rows(sales: DataFrame, first_date: _dt.date, place: Workspace) -> DataFrame:
    """The training table as it would have been on the eve of ``first_date``.

    It is built from earlier sales alone and written in a fixed order, so that
    later sales cannot change the fitted model, not even by its rounding.
    """
    series = write_parquet(daily_series(sales.filter(F.col(DATE_COL) < date_literal(first_date))), place.path("past_series"))
    rows = training_set(series, demand_features(series), calendar_features(series))
    parts = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(parts, *SERIES_KEYS).sortWithinPartitions(*SERIES_KEYS, DATE_COL)
    return write_parquet(rows, place.path("past_training"))


def forecast_features(series: DataFrame, first_date: _dt.date, last_date: _dt.date) -> DataFrame:
    """For each date and each pair sold before it, the pair's latest features from before that date."""
    started = series.groupBy(*SERIES_KEYS).agg(F.min(DATE_COL).alias("started"))
    begin = F.greatest(date_literal(first_date), F.date_add("started", 1))
    dates = F.when(begin <= date_literal(last_date), F.sequence(begin, date_literal(last_date)))
    spine = started.select(*SERIES_KEYS, F.explode(dates).alias("forecast_date"))
    spine = spine.withColumn("known_until", F.date_sub("forecast_date", 1))
    rows = point_in_time(spine, "known_until", demand_features(series), calendar_features(series))
    return rows.select("forecast_date", *SERIES_KEYS, *MODEL_FEATURES)


def forecast_accuracy(sales: DataFrame, first_date: _dt.date = FIRST_DATE, last_date: _dt.date = LAST_DATE) -> DataFrame:
    """Forecasts of every date from ``first_date`` to ``last_date`` and their errors.

    The demand model learns from sales before ``first_date`` only, and each date is
    forecast from earlier sales only. Returns a row per date and product-store pair sold
    before it: ``forecast_date, product_id, store_id, prediction``; ``units_sold``, NULL
    if none arrived; and ``abs_error``. Fails if there are no sales before ``first_date``.
    """
    place = Workspace(sales.sparkSession, "forecast-accuracy")
    training = past_training_rows(sales, first_date, place)
    if training.filter("units_sold is not null").isEmpty():
        raise ValueError(f"no sales before {first_date} to learn from")
    model = fit_trees(model_frame(training))
    series = write_parquet(daily_series(sales.filter(F.col(DATE_COL) <= date_literal(last_date))), place.path("series"))
    made = forecast(model, forecast_features(series, first_date, last_date))
    arrived = series.select(*SERIES_KEYS, F.col(DATE_COL).alias("forecast_date"), "units_sold")
    compared = made.join(arrived, ["forecast_date", *SERIES_KEYS], "left")
    return compared.withColumn("abs_error", F.abs(F.col("units_sold") - F.col("prediction")))


def run_forecast_accuracy(
    spark: SparkSession, source_dir: str, first_date: _dt.date = FIRST_DATE, last_date: _dt.date = LAST_DATE
) -> DataFrame:
    """Four weeks of daily demand forecasts beside the units that were sold."""
    prepare(spark)
    return forecast_accuracy(read_table(spark, source_dir, "daily_units"), first_date, last_date)
