"""Seasonal demand baseline: expected units per product, store and day from multiplicative factors.

Expected units = base (per product and store) x calendar month x weekend x promotion. The
factors are estimated from the sales themselves as ratios of means, and the grid
is dense: every day from a series' first to its last sale, so missing days get an
expectation too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.dates import weekday_from_monday
from lakeforge.operators.joins import broadcast_if_small
from lakeforge.plans.features import SERIES_KEYS, daily_series
from lakeforge.session import prepare
from lakeforge.sources.tables import read_table



def _calendar(df: DataFrame, date_col: str = "sale_date") -> DataFrame:
    d = F.col(date_col)
    return df.withColumn("month", F.month(d)).withColumn("is_weekend", weekday_from_monday(d).isin(5, 6).cast("int"))


def estimate_factors(series: DataFrame) -> tuple[DataFrame, DataFrame, dict]:
    """(base per series, a factor per calendar month, the weekend and promotion factors) from the daily series.

    Base: mean units on weekdays without promotion, or on any day without one
    when a series has none of those. Each factor is the mean ratio of units to
    the expectation without it, over the days it applies to. A series with
    promotion days only gets their mean divided by the promotion factor; one
    that never sold gets 0.
    """
    rows = _calendar(series.filter(F.col("units_sold").isNotNull()))
    usual = F.col("is_promo") == 0
    means = rows.groupBy(*SERIES_KEYS).agg(
        F.coalesce(F.avg(F.when(usual & (F.col("is_weekend") == 0), F.col("units_sold"))), F.avg(F.when(usual, F.col("units_sold")))).alias("base"),
        F.avg("units_sold").alias("promoted"),
    )
    ratio = rows.join(means.filter("base > 0"), SERIES_KEYS).withColumn("r", F.col("units_sold") / F.col("base"))
    month = ratio.filter((F.col("is_weekend") == 0) & usual).groupBy("month").agg(F.avg("r").alias("month_factor"))
    with_month = ratio.join(F.broadcast(month), "month", "left").withColumn("r2", F.try_divide("r", F.coalesce("month_factor", F.lit(1.0))))
    weekend = with_month.filter((F.col("is_weekend") == 1) & usual).agg(F.avg("r2")).collect()[0][0]
    weekend = 1.0 if weekend is None else float(weekend)
    weekend_adj = F.when(F.col("is_weekend") == 1, F.lit(weekend)).otherwise(F.lit(1.0))
    promo = with_month.filter(F.col("is_promo") == 1).agg(F.avg(F.try_divide(F.col("r2"), weekend_adj))).collect()[0][0]
    promo = 1.0 if promo is None else float(promo)
    known = F.coalesce("base", F.try_divide(F.col("promoted"), F.lit(promo)), F.lit(0.0))
    base = means.select(*SERIES_KEYS, F.greatest(known, F.lit(0.0)).alias("base_units"))
    return base, month, {"weekend_factor": weekend, "promo_factor": promo}


def promotion_days(series: DataFrame) -> DataFrame:
    """Days flagged as promotion in any series: the best guess for series without a row on that day."""
    return series.groupBy("sale_date").agg(F.max("is_promo").alias("is_promo")).filter(F.col("is_promo") == 1)


def seasonal_baseline(series: DataFrame) -> DataFrame:
    """Expected units on every day of every series' span: ``sale_date, product_id, store_id, month,
    is_weekend, is_promo, expected_units``.

    A series' own promotion flag counts where it has a row.
    """
    base, month, scalar = estimate_factors(series)
    spans = series.groupBy(*SERIES_KEYS).agg(F.min("sale_date").alias("d0"), F.max("sale_date").alias("d1"))
    grid = spans.select(*SERIES_KEYS, F.explode(F.sequence("d0", "d1")).alias("sale_date"))
    promos = broadcast_if_small(promotion_days(series).select("sale_date", F.col("is_promo").alias("__elsewhere")))
    own = series.groupBy(*SERIES_KEYS, "sale_date").agg(F.max("is_promo").alias("__own"))
    g = _calendar(grid).join(own, [*SERIES_KEYS, "sale_date"], "left").join(promos, "sale_date", "left")
    g = g.withColumn("is_promo", F.coalesce("__own", "__elsewhere", F.lit(0)))
    g = g.join(base, SERIES_KEYS, "left").join(F.broadcast(month), "month", "left")
    expected = (
        F.coalesce("base_units", F.lit(0.0))
        * F.coalesce(F.col("month_factor"), F.lit(1.0))
        * F.when(F.col("is_weekend") == 1, F.lit(scalar["weekend_factor"])).otherwise(F.lit(1.0))
        * F.when(F.col("is_promo") == 1, F.lit(scalar["promo_factor"])).otherwise(F.lit(1.0))
    )
    return g.select(
        "sale_date", *SERIES_KEYS, "month", "is_weekend", F.col("is_promo").cast("int"), expected.alias("expected_units")
    )


def run_seasonal_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return seasonal_baseline(daily_series(read_table(spark, source_dir, "daily_units")))
