"""Demand model: fit, cross-validate, compare and score with Spark MLlib.

Training stays on the executors: the table is never collected to one
machine. The demand model is an ensemble of boosted trees with Tweedie loss;
the comparison model is a Tweedie generalized linear model with a log link.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.literals import ntz_literal
from lakeforge.plans.boosting import fit_tweedie_trees, fold_errors
from lakeforge.plans.features import DEFAULT_FORECAST_DATE, MODEL_FEATURES, SERIES_KEYS, FeatureTables, inference_features
from lakeforge.session import prepare, shared_root, table_path
from lakeforge.storage import Workspace, filesystem, list_children, path_exists, run_clock, write_text_file

MODEL_NAME = "demand_forecast"
FOLDS = 10
# Boosted trees with Tweedie loss.
TREE_PARAMS = {"trees": 100, "depth": 4, "rate": 0.1, "power": 1.5, "seed": 42}
# Tweedie GLM with log link (link power 0).
GLM_PARAMS = {"family": "tweedie", "variancePower": 1.5, "linkPower": 0.0, "maxIter": 25, "regParam": 0.0}

_IMPUTED = [f"{c}__imputed" for c in MODEL_FEATURES]


def model_frame(training: DataFrame) -> DataFrame:
    """Keys, a double ``label`` and the 17 features as doubles."""
    return training.select(
        *SERIES_KEYS,
        "sale_date",
        "units_sold",
        F.col("units_sold").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in MODEL_FEATURES],
    )


def fit_trees(frame: DataFrame) -> PipelineModel:
    """The demand model: mean imputation learned from the fitting rows, then boosted trees."""
    return fit_tweedie_trees(frame, MODEL_FEATURES, **TREE_PARAMS)


def fit_glm(frame: DataFrame) -> PipelineModel:
    """The linear model, fitted without negative labels, which a Tweedie distribution does not have."""
    imputer = Imputer(inputCols=MODEL_FEATURES, outputCols=_IMPUTED, strategy="mean")
    assembler = VectorAssembler(inputCols=_IMPUTED, outputCol="features", handleInvalid="keep")
    estimator = GeneralizedLinearRegression(featuresCol="features", labelCol="label", **GLM_PARAMS)
    return Pipeline(stages=[imputer, assembler, estimator]).fit(frame.filter(F.col("label") >= 0))


ESTIMATORS = {"gbt_regressor": (fit_trees, TREE_PARAMS), "tweedie_glm": (fit_glm, GLM_PARAMS)}


def fold_of(frame: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Assign each row a fold from a hash of its key, independent of row order and partitioning."""
    return frame.withColumn("fold", F.pmod(F.xxhash64(*SERIES_KEYS, "sale_date"), F.lit(folds)).cast("int"))


def save_model(spark: SparkSession, model: PipelineModel, root: str, name: str, version: int, params: dict) -> str:
    """Save a fitted pipeline under ``root/v<version>`` with its training parameters (written last)."""
    path = f"{root}/v{version}"
    model.save(f"{path}/model")
    write_text_file(spark, f"{path}/params.json", json.dumps({"name": name, "version": version, **params}))
    return path


def input_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """A fingerprint of the sales files' names, sizes and times, recorded with what was learnt from them."""
    fs, jpath = filesystem(spark, table_path(source_dir, "daily_units"))
    files = sorted(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}" for st in fs.listStatus(jpath))
    return hashlib.sha1("|".join(files).encode()).hexdigest()[:16]


class ModelRegistry:
    """Saved models by name and version under the shared folder; a version is usable once its params are written.

    Metrics and forecasts lie beside a model's versions. All of it outlives the
    application, and new input data adds to it.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or f"{shared_root(spark)}/lakeforge/models"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[int]:
        children = [c for c in list_children(self.spark, self.path(name)) if c.startswith("v") and c[1:].isdigit()]
        return sorted(int(c[1:]) for c in children if path_exists(self.spark, f"{self.path(name)}/{c}/params.json"))

    def latest(self, name: str) -> str | None:
        found = self.versions(name)
        return f"{self.path(name)}/v{found[-1]}" if found else None

    def next_version(self, name: str) -> int:
        """A number above all that were ever begun, also by runs that failed."""
        begun = [int(c[1:]) for c in list_children(self.spark, self.path(name)) if c.startswith("v") and c[1:].isdigit()]
        return max(begun, default=0) + 1


def train_regressor(spark: SparkSession, training: DataFrame, model_root: str, version: int = 1, params: dict | None = None):
    """Fit the demand model on all labelled rows, save it, and score every training row."""
    frame = model_frame(training)
    model = fit_trees(frame)
    path = save_model(spark, model, model_root, MODEL_NAME, version, {"features": MODEL_FEATURES, **TREE_PARAMS, **(params or {})})
    scored = model.transform(frame).select(*SERIES_KEYS, "sale_date", "units_sold", F.col("prediction").cast("double"))
    return scored, path


def cross_validate(frame: DataFrame, model_name: str = "gbt_regressor", folds: int = FOLDS, parallelism: int = 8) -> DataFrame:
    """Mean absolute error per fold: fit on the other folds (imputation included), score the fold.

    The demand model's fits share their passes over the rows; other models are fitted
    concurrently as independent Spark jobs.
    """
    spark = frame.sparkSession
    # Every fold reads the labelled rows; keep them on the executors for the whole run.
    labelled = fold_of(frame.filter(F.col("label").isNotNull()), folds).persist(StorageLevel.MEMORY_AND_DISK)
    fit, params = ESTIMATORS[model_name]

    def one(k: int):
        model = fit(labelled.filter(F.col("fold") != k))
        scored = model.transform(labelled.filter(F.col("fold") == k))
        row = scored.agg(F.count("*").alias("n"), F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae")).collect()[0]
        return (k, int(row["n"]), float(row["mae"]) if row["mae"] is not None else None)

    try:
        if fit is fit_trees:
            results = fold_errors(labelled, MODEL_FEATURES, folds, **params)
        else:
            with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                results = list(pool.map(one, range(folds)))
    finally:
        labelled.unpersist()
    return spark.createDataFrame(results, "fold int, n_rows bigint, mae double")


def compare_models(frame: DataFrame, run_at: _dt.datetime, folds: int = FOLDS, parallelism: int = 8) -> DataFrame:
    """Both estimators on identical folds: settings as JSON, mean and population deviation of fold errors.

    The linear model's settings tell how many rows have negative units, which it is fitted without.
    """
    parts, negative = [], frame.filter(F.col("label") < 0).count()
    for name, (_, params) in ESTIMATORS.items():
        params = {**params, "rows_with_negative_units": negative} if name == "tweedie_glm" else params
        scores = cross_validate(frame, name, folds, parallelism)
        summary = scores.agg(
            F.round(F.avg("mae"), 4).alias("mae_mean"), F.round(F.stddev_pop("mae"), 4).alias("mae_std")
        )
        parts.append(
            summary.select(
                F.lit(name).alias("model_name"),
                F.lit(json.dumps(params, sort_keys=True)).alias("params"),
                "mae_mean",
                "mae_std",
                ntz_literal(run_at).alias("run_at"),
            )
        )
    return parts[0].unionByName(parts[1])


def forecast(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Score inference rows: ``forecast_date, product_id, store_id, prediction``."""
    scored = model.transform(features.select("forecast_date", *SERIES_KEYS, *[F.col(c).cast("double") for c in MODEL_FEATURES]))
    return scored.select("forecast_date", *SERIES_KEYS, F.col("prediction").cast("double"))


def write_forecast(forecasts: DataFrame, table_path: str) -> None:
    """Replace the forecast rows of the dates present in ``forecasts``; other dates stay."""
    (
        forecasts.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("forecast_date")
        .parquet(table_path)
    )


# ---------------------------------------------------------------- jobs


def train_next_version(spark: SparkSession, source_dir: str, tables: FeatureTables) -> tuple[DataFrame, str]:
    """Fit on the training table and register the model as the next version; returns its scores and its folder."""
    registry = ModelRegistry(spark)
    source = {"input": input_fingerprint(spark, source_dir)}
    return train_regressor(spark, tables.training_set(), registry.path(MODEL_NAME), registry.next_version(MODEL_NAME), source)


def run_train_regressor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the demand model and register it as the next version."""
    prepare(spark)
    return train_next_version(spark, source_dir, FeatureTables(spark, source_dir, Workspace(spark, "train_regressor")))[0]


def run_cross_validate_mae(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    ws = Workspace(spark, "cross_validate_mae")
    return cross_validate(model_frame(FeatureTables(spark, source_dir, ws).training_set()))


def run_compare_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate both estimators and append their rows to the metrics table."""
    prepare(spark)
    ws = Workspace(spark, "compare_models")
    frame = model_frame(FeatureTables(spark, source_dir, ws).training_set())
    run_at = run_clock()
    rows = compare_models(frame, run_at).withColumn("input", F.lit(input_fingerprint(spark, source_dir)))
    metrics = f"{ModelRegistry(spark).path(MODEL_NAME)}/metrics"
    rows.write.mode("append").parquet(metrics)
    # This run's rows, read back from the metrics table that keeps every earlier run.
    mine = spark.read.parquet(metrics).filter(F.col("run_at") == ntz_literal(run_at))
    return mine.select("model_name", "params", "mae_mean", "mae_std")


def run_model_metrics_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every recorded comparison of the models with its run time; the first one runs if there is none."""
    prepare(spark)
    metrics = f"{ModelRegistry(spark).path(MODEL_NAME)}/metrics"
    if not path_exists(spark, f"{metrics}/_SUCCESS"):
        run_compare_models(spark, source_dir)
    return spark.read.parquet(metrics).select(F.col("run_at").alias("run_time"), "model_name", "params", "mae_mean", "mae_std")


def run_batch_forecast(spark: SparkSession, source_dir: str, forecast_date: _dt.date = DEFAULT_FORECAST_DATE) -> DataFrame:
    """Load the newest registered model (training one only if there is none), score every pair for the
    date and replace that date's forecasts. New sales are scored by the model that is there."""
    prepare(spark)
    tables = FeatureTables(spark, source_dir, Workspace(spark, "batch_forecast"))
    registry = ModelRegistry(spark)
    path = registry.latest(MODEL_NAME) or train_next_version(spark, source_dir, tables)[1]
    model = PipelineModel.load(f"{path}/model")
    feats = inference_features(tables.series, tables.demand, tables.calendar, forecast_date)
    # One forecast table, kept across runs; a rerun replaces only its own date.
    target = f"{registry.path(MODEL_NAME)}/forecasts"
    write_forecast(forecast(model, feats), target)
    out = spark.read.parquet(target).filter(F.col("forecast_date") == F.lit(forecast_date.isoformat()).cast("date"))
    return out.select("forecast_date", *SERIES_KEYS, "prediction")
