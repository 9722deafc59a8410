"""Boosted trees: the folds of a cross-validation share their passes, and each equals a model fitted to the other folds."""

import pytest
from pyspark.sql import functions as F

from lakeforge.plans import forecast
from lakeforge.plans.boosting import fit_tweedie_trees, fold_errors


def numbered_rows(spark, count=3000):
    """Rows with two features, one of them missing at times, and a fold."""
    n = F.xxhash64("id")
    rows = spark.range(count).withColumn("a", F.pmod(n, F.lit(7)).cast("double"))
    rows = rows.withColumn("b", F.when(F.pmod(n, F.lit(5)) > 0, F.pmod(n, F.lit(11)).cast("double")))
    label = F.col("a") * F.coalesce("b", F.lit(3.0)) + F.pmod(n, F.lit(3)) - 1
    return rows.select("a", "b", label.alias("label"), F.pmod("id", F.lit(3)).cast("int").alias("fold"))


def test_fold_errors_are_those_of_models_fitted_to_the_other_folds(spark):
    rows = numbered_rows(spark)
    for k, count, error in fold_errors(rows, ["a", "b"], 3, trees=12, depth=3):
        model = fit_tweedie_trees(rows.filter(F.col("fold") != k), ["a", "b"], trees=12, depth=3)
        scored = model.transform(rows.filter(F.col("fold") == k))
        assert count == 1000
        assert error == pytest.approx(scored.agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0], rel=1e-4)


def test_more_folds_need_no_more_passes(spark, monkeypatch):
    monkeypatch.setitem(forecast.TREE_PARAMS, "trees", 2)
    rows = spark.range(400).select(
        F.lit("P").alias("product_id"), F.col("id").cast("string").alias("store_id"), F.lit("2026-01-01").cast("date").alias("sale_date"),
        (F.col("id") % 9).cast("double").alias("label"), *[(F.col("id") % 5).cast("double").alias(c) for c in forecast.MODEL_FEATURES],
    )
    tracker, jobs = spark.sparkContext.statusTracker(), []
    for folds in (2, 8):
        before = max(tracker.getJobIdsForGroup(None), default=0)
        forecast.cross_validate(rows, folds=folds)
        jobs.append(max(tracker.getJobIdsForGroup(None)) - before)
    assert jobs[1] <= jobs[0] + 2
