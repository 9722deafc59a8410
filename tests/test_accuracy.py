"""Forecasts compared with later sales, Tweedie trees, and what outlives an application."""

import datetime
import os
import subprocess
import sys

from pyspark.sql import functions as F

from lakeforge.plans import forecast
from lakeforge.plans.accuracy import forecast_accuracy
from lakeforge.plans.boosting import tweedie_deviance
from lakeforge.plans.features import FeatureTables
from lakeforge.storage import Workspace

FIRST, LAST = datetime.date(2026, 3, 30), datetime.date(2026, 4, 7)


def test_later_sales_never_change_a_forecast(spark, sf001, monkeypatch):
    monkeypatch.setitem(forecast.TREE_PARAMS, "trees", 30)
    sales = spark.read.parquet(f"{sf001}/daily_units.parquet")
    found = {(r.forecast_date, r.product_id, r.store_id): r for r in forecast_accuracy(sales, FIRST, LAST).collect()}

    day = datetime.date(2026, 4, 2)
    later = F.col("sale_date") >= F.lit(day)
    changed = sales.filter(~later | (F.dayofmonth("sale_date") % 2 == 0)).withColumn("units_sold", F.when(later, F.col("units_sold") * 50).otherwise(F.col("units_sold")))
    other = {(r.forecast_date, r.product_id, r.store_id): r for r in forecast_accuracy(changed.repartition(5), FIRST, LAST).collect()}
    assert {k: r.prediction for k, r in found.items() if k[0] <= day} == {k: r.prediction for k, r in other.items() if k[0] <= day}
    assert any(found[k].prediction != other[k].prediction for k in found if k[0] > day)

    rows = sales.filter("units_sold is not null").groupBy("sale_date", "product_id", "store_id").agg(F.max("units_sold").alias("units")).collect()
    units = {(r.sale_date, r.product_id, r.store_id): r.units for r in rows}
    started = {}
    for date, *pair in units:
        started[tuple(pair)] = min(date, started.get(tuple(pair), date))
    dates = [FIRST + datetime.timedelta(k) for k in range((LAST - FIRST).days + 1)]
    assert set(found) == {(d, *pair) for d in dates for pair, begin in started.items() if begin < d}
    assert all(r.units_sold == units.get(k) and r.prediction is not None for k, r in found.items())
    past = [u for (date, *_), u in units.items() if date < FIRST]
    scored = [(r.abs_error, abs(r.units_sold - sum(past) / len(past))) for r in found.values() if r.units_sold is not None]
    assert sum(a for a, _ in scored) < 0.6 * sum(b for _, b in scored)


def test_tweedie_trees_beat_squared_error(spark, sf001, monkeypatch):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    monkeypatch.setitem(forecast.TREE_PARAMS, "trees", 50)
    tables = FeatureTables(spark, sf001, Workspace(spark, "tweedie-test"))
    frame = forecast.fold_of(forecast.model_frame(tables.training_set()).filter("label is not null"))
    known, held = frame.filter("fold <> 3"), frame.filter("fold = 3 and label >= 0")
    filled = [f"{c}_filled" for c in forecast.MODEL_FEATURES]
    squared = Pipeline(stages=[
        Imputer(inputCols=forecast.MODEL_FEATURES, outputCols=filled),
        VectorAssembler(inputCols=filled, outputCol="features"),
        GBTRegressor(maxIter=50, maxDepth=4, stepSize=0.1, seed=42),
    ]).fit(known)
    deviance = F.avg(tweedie_deviance(F.col("label"), F.greatest("prediction", F.lit(0.01)), 1.5))
    tweedie, plain = (m.transform(held).agg(deviance, F.min("prediction")).first() for m in (forecast.fit_trees(known), squared))
    assert tweedie[0] < plain[0] and tweedie[1] > 0


# Run in applications of their own, with few trees and folds to save time.
JOB = """
import sys
from lakeforge.plans import forecast
from lakeforge.session import local_session
from pyspark.sql import SparkSession

forecast.TREE_PARAMS["trees"] = 2
forecast.cross_validate.__defaults__ = ("gbt_regressor", 2, 8)
forecast.compare_models.__defaults__ = (2, 8)
SparkSession.builder.config("spark.checkpoint.dir", sys.argv[1])
spark = local_session(cores=4, shuffle_partitions=2)
forecast.run_compare_models(spark, sys.argv[2])
forecasts = forecast.run_batch_forecast(spark, sys.argv[2])
history = forecast.run_model_metrics_history(spark, sys.argv[2]).orderBy("run_time", "model_name")
print("FOUND", forecast.ModelRegistry(spark).versions(forecast.MODEL_NAME), forecasts.count(), [tuple(map(str, r)) for r in history.collect()])
"""


def test_new_sales_keep_the_model_and_all_metrics(spark, sf0001, tmp_path):
    sales = spark.read.parquet(f"{sf0001}/daily_units.parquet")
    table = str(tmp_path / "daily_units.parquet")

    def application():
        command = [sys.executable, "-c", JOB, str(tmp_path / "shared"), str(tmp_path)]
        env = {**os.environ, "PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}
        done = subprocess.run(command, capture_output=True, text=True, env=env, timeout=600)
        assert done.returncode == 0, done.stderr[-3000:]
        return next(line for line in done.stdout.splitlines() if line.startswith("FOUND"))

    def parts(line):
        versions, rest = line.removeprefix("FOUND ").split("] ", 1)
        count, history = rest.split(" ", 1)
        return versions + "]", int(count), eval(history)

    sales.filter("sale_date < '2026-04-01'").write.parquet(table)
    first = parts(application())
    new = sales.filter("sale_date >= '2026-04-01'")
    new.unionByName(new.limit(1).withColumn("store_id", F.lit("ST-NEW"))).write.mode("append").parquet(table)
    second = parts(application())
    assert first[0] == second[0] == "[1]"
    assert second[1] == first[1] + 1
    assert len(first[2]) == 2 and len(second[2]) == 4 and second[2][:2] == first[2]
