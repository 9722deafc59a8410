"""Demand model: fits beat the mean, a reloaded model scores the same, folds are fixed by key."""

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lakeforge.plans import forecast
from lakeforge.plans.features import FeatureTables
from lakeforge.storage import Workspace


def test_model_beats_mean_and_reloads(spark, sf0001):
    ws = Workspace(spark, "forecast-test")
    tables = FeatureTables(spark, sf0001, ws)
    training = tables.training_set()
    scored, path = forecast.train_regressor(spark, training, ws.path("models"))
    labelled = scored.filter(F.col("units_sold").isNotNull())
    mean = labelled.agg(F.avg("units_sold")).collect()[0][0]
    row = labelled.agg(
        F.avg(F.abs(F.col("prediction") - F.col("units_sold"))).alias("mae"),
        F.avg(F.abs(F.lit(mean) - F.col("units_sold"))).alias("baseline"),
    ).collect()[0]
    assert row["mae"] < row["baseline"]
    assert scored.filter(F.col("prediction").isNull()).count() == 0
    reloaded = PipelineModel.load(f"{path}/model")
    frame = forecast.model_frame(training)
    a = {tuple(r[:3]): r["prediction"] for r in reloaded.transform(frame).select("product_id", "store_id", "sale_date", "prediction").collect()}
    b = {tuple(r[:3]): r["prediction"] for r in scored.select("product_id", "store_id", "sale_date", "prediction").collect()}
    assert a == b


def test_folds_depend_only_on_key(spark, sf0001):
    ws = Workspace(spark, "folds-test")
    frame = forecast.model_frame(FeatureTables(spark, sf0001, ws).training_set())
    one = {tuple(r[:3]): r["fold"] for r in forecast.fold_of(frame).select("product_id", "store_id", "sale_date", "fold").collect()}
    two = {tuple(r[:3]): r["fold"] for r in forecast.fold_of(frame.repartition(7).orderBy(F.rand(3))).select("product_id", "store_id", "sale_date", "fold").collect()}
    assert one == two and set(one.values()) == set(range(10))


def test_cross_validation_beats_training_means(spark, sf0001):
    ws = Workspace(spark, "cv-test")
    frame = forecast.model_frame(FeatureTables(spark, sf0001, ws).training_set())
    scores = {r["fold"]: (r["n_rows"], r["mae"]) for r in forecast.cross_validate(frame).collect()}
    labelled = forecast.fold_of(frame.filter(F.col("label").isNotNull()))
    assert sum(n for n, _ in scores.values()) == labelled.count()
    assert sorted(scores) == list(range(10)) and all(n > 0 and mae >= 0 for n, mae in scores.values())
    baseline = []
    for k in range(10):
        mean = labelled.filter(F.col("fold") != k).agg(F.avg("label")).collect()[0][0]
        baseline.append(labelled.filter(F.col("fold") == k).agg(F.avg(F.abs(F.col("label") - F.lit(mean)))).collect()[0][0])
    assert sum(m for _, m in scores.values()) / 10 < sum(baseline) / 10
