"""Gradient boosting with Tweedie loss, for one model or for all folds of a cross-validation at once.

Sales per day are counts with many small values and a long tail. Their spread
grows with their mean, which Tweedie loss with a power between 1 and 2 allows
for. The model predicts the logarithm of the mean, so a prediction is never
negative.

Rows are kept on the executors as blocks of small numbers: a bin for each feature
value, and a score from each model. A pass over the blocks sums the slope and the
curvature of the loss by node and bin for every model, and only these sums, whose
size does not depend on the rows, are brought together to choose the splits. The
models of a cross-validation therefore share their passes and a single copy of the rows.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.session import shared_root

#: Bins of a feature, as many as Spark's trees have by default.
BINS = 32
#: Several features are counted together while their bins have no more combinations than this.
COMBINATIONS = 2048
#: Rows of a partition, about, and trees after which the blocks are saved, so that what they came from can be forgotten.
PARTITION_ROWS, TREES_PER_CHECKPOINT = 1_000_000, 25
#: A bin number that no value has.
NO_BIN = 255


def tweedie_deviance(label: Column, prediction: Column, power: float) -> Column:
    """Twice the loss of a positive prediction for a label of 0 or more, 0 for a perfect one; ``power`` lies between 1 and 2."""
    one, two = 1 - power, 2 - power
    return 2 * (F.pow(label, F.lit(two)) / (one * two) - label * F.pow(prediction, F.lit(one)) / one + F.pow(prediction, F.lit(two)) / two)


@dataclass
class Tree:
    """A tree of full depth. The children of node n are 2n + 1 and 2n + 2.

    A row goes right if its bin of the node's feature lies between ``low`` and ``high``, both excluded.
    """

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    leaves: np.ndarray


def reached(tree: Tree, bins: np.ndarray, levels: int) -> np.ndarray:
    """The node of a level, counted from its left, that each row comes to."""
    node = np.zeros(bins.shape[1], np.uint8)
    for level in range(levels):
        right = np.zeros(bins.shape[1], bool)
        for k in range(1 << level):
            at = (1 << level) - 1 + k
            if tree.low[at] != NO_BIN:
                column = bins[tree.feature[at]]
                beyond = (node == k) & (column > tree.low[at])
                right |= beyond if tree.high[at] == NO_BIN else beyond & (column < tree.high[at])
        node = 2 * node + right
    return node


def with_trees(block: tuple, trees: list[Tree]) -> tuple:
    """The block with each model's scores after its new tree."""
    bins, joint, label, fold, scores = block
    added = [t.leaves[reached(t, bins, len(t.leaves).bit_length() - 1)] for t in trees]
    return bins, joint, label, fold, scores + np.array(added)


class BoostedTrees:
    """Models that grow side by side. Model k learns from the rows of all folds but k."""

    def __init__(self, features: Sequence[str], models: int, trees: int, depth: int, rate: float, power: float):
        self.features, self.models, self.trees, self.depth, self.rate, self.power = [*features], models, trees, depth, rate, power
        self.grown: list[list[Tree]] = [[] for _ in range(models)]

    def prepare(self, rows: DataFrame, means: Sequence[float] | None) -> None:
        """Learn the borders between bins (from feature values alone), and each model's first score and means of the features."""
        probabilities = [k / BINS for k in range(BINS)]
        borders = rows.approxQuantile(self.features, probabilities, 0.001)
        highest = rows.agg(*[F.max(F.nanvl(c, F.lit(None))) for c in self.features]).first()
        self.borders = [np.array(sorted({v for v in b if v < top})) for b, top in zip(borders, highest)]
        #: The bin after the last one holds missing values.
        self.missing = np.array([len(b) + 1 for b in self.borders])
        known = [F.nanvl(c, F.lit(None)) for c in self.features]
        sums = rows.groupBy("fold").agg(
            F.count("*"), F.sum(F.greatest("label", F.lit(0.0))), *[F.sum(c) for c in known], *[F.count(c) for c in known]
        )
        table = np.array([[float(v or 0) for v in r] for r in sums.collect()]).reshape(-1, 3 + 2 * len(known))
        self.rows = int(table[:, 1].sum())
        others = np.array([table[table[:, 0] != k, 1:].sum(0) for k in range(self.models)])
        self.start = np.log(np.maximum(others[:, 1] / np.maximum(others[:, 0], 1), 1e-6))
        if means is None:
            means = others[:, 2 : 2 + len(known)] / np.maximum(others[:, 2 + len(known) :], 1)
        self.mean_bins = np.array([[np.searchsorted(b, m) for b, m in zip(self.borders, row)] for row in np.reshape(means, (self.models, -1))])
        self.groups: list[list[int]] = []
        for f in np.argsort(self.missing, kind="stable").tolist():
            if not self.groups or np.prod(self.missing[[*self.groups[-1], f]] + 1) > COMBINATIONS:
                self.groups.append([])
            self.groups[-1].append(f)

    def blocks(self, rows: DataFrame) -> RDD:
        """Rows as blocks: bins, combined bins, label, fold, and a score from each model."""
        borders, missing, groups, start = self.borders, self.missing, self.groups, self.start.astype(np.float32)

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                label, fold, *values = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                bins = [np.where(np.isnan(v), m, np.searchsorted(b, v)) for v, b, m in zip(values, borders, missing)]
                joint = [np.ravel_multi_index([bins[f] for f in g], missing[g] + 1).astype(np.uint16) for g in groups]
                block = (np.array(bins, np.uint8), joint, label, fold, np.repeat(start[:, None], len(label), 1))
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)], pa.binary())], ["block"])

        tasks = rows.sparkSession.sparkContext.defaultParallelism
        parts = max(min(tasks, self.rows // 20_000), self.rows // PARTITION_ROWS, 1)
        columns = [F.col(c).cast("double") for c in self.features]
        dealt = rows.select(F.col("label").cast("double"), "fold", *columns).repartition(parts)
        return dealt.mapInArrow(pack, "block binary").rdd.map(lambda row: pickle.loads(row[0]))

    def sums(self, blocks: RDD, growing: list[Tree], level: int) -> np.ndarray:
        """Slope and curvature of the loss by model, node of the level, feature and bin."""
        power, groups, missing, nodes = self.power, self.groups, self.missing, 1 << level
        shapes = [tuple(missing[g] + 1) for g in groups]
        cells = [int(np.prod(s)) for s in shapes]

        def add(part: Iterator[tuple]) -> Iterator[np.ndarray]:
            counts = [np.zeros((len(growing), 2, nodes * c)) for c in cells]
            for bins, joint, label, fold, scores in part:
                label = np.maximum(label, 0).astype(np.float32)
                for k, tree in enumerate(growing):
                    below, above = label * np.exp((1 - power) * scores[k]), np.exp((2 - power) * scores[k])
                    learnt = fold != k
                    slope = ((below - above) * learnt).astype(np.float64)
                    curvature = (((power - 1) * below + (2 - power) * above) * learnt).astype(np.float64)
                    node = reached(tree, bins, level).astype(np.int64)
                    for count, column, size in zip(counts, joint, cells):
                        key = node * size + column
                        count[k, 0] += np.bincount(key, slope, nodes * size)
                        count[k, 1] += np.bincount(key, curvature, nodes * size)
            out = np.zeros((len(growing), nodes, len(missing), BINS + 2, 2))
            for count, group, shape in zip(counts, groups, shapes):
                count = count.reshape(len(growing), 2, nodes, *shape)
                for axis, f in enumerate(group):
                    single = count.sum(tuple(3 + a for a in range(len(group)) if a != axis))
                    out[:, :, f, : shape[axis]] = np.moveaxis(single, 1, 3)
            yield out

        return blocks.mapPartitions(add).treeReduce(np.add, 1 if blocks.getNumPartitions() <= 64 else 2)

    def split(self, trees: list[Tree], sums: np.ndarray, level: int) -> None:
        """Choose the splits of a level's nodes; after the last level, set the leaves too."""
        models, features = np.indices((self.models, len(self.features)))
        # Missing values count as the mean of the model's own rows.
        sums[models, :, features, self.mean_bins] += sums[models, :, features, self.missing[features]]
        sums[models, :, features, self.missing[features]] = 0
        left = sums.cumsum(3)
        total = left[:, :, :, -1:]
        right = total - left
        allowed = np.arange(BINS + 2) < (self.missing - 1)[:, None]
        allowed = allowed & (np.minimum(left[..., 1], right[..., 1]) > 1e-9 * total[..., 1])
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(allowed, left[..., 0] ** 2 / left[..., 1] + right[..., 0] ** 2 / right[..., 1] - total[..., 0] ** 2 / total[..., 1], 0)
        for k, tree in enumerate(trees):
            for node in range(1 << level):
                feature, low = np.unravel_index(gain[k, node].argmax(), gain.shape[2:])
                at = (1 << level) - 1 + node
                sides = left[k, node, feature, low], right[k, node, feature, low]
                if gain[k, node, feature, low] > 1e-9:
                    missing_right = self.mean_bins[k, feature] > low
                    tree.feature[at], tree.low[at], tree.high[at] = feature, low, NO_BIN if missing_right else self.missing[feature]
                else:
                    sides = total[k, node, 0, 0], np.zeros(2)
                if level == self.depth - 1:
                    tree.leaves[2 * node : 2 * node + 2] = [self.rate * s / c if c > 0 else 0 for s, c in sides]

    def fit(self, rows: DataFrame, means: Sequence[float] | None = None) -> RDD:
        """Grow all trees; returns the blocks with each model's final scores, which the caller releases.

        ``rows`` have a known ``label`` (a negative one counts as 0), a ``fold`` and the features.
        Missing features count as ``means``, by default those of the rows that a model learns from.
        """
        shared_root(rows.sparkSession)
        self.prepare(rows, means)
        blocks = self.blocks(rows).persist(StorageLevel.MEMORY_AND_DISK)
        inner = (1 << self.depth) - 1
        for grown in range(1, self.trees + 1):
            trees = [
                Tree(np.zeros(inner, np.int64), np.full(inner, NO_BIN), np.full(inner, NO_BIN), np.zeros(inner + 1, np.float32))
                for _ in range(self.models)
            ]
            for level in range(self.depth):
                self.split(trees, self.sums(blocks, trees, level), level)
            for model, tree in zip(self.grown, trees):
                model.append(tree)
            moved = blocks.map(lambda block, trees=trees: with_trees(block, trees)).persist(StorageLevel.MEMORY_AND_DISK)
            if grown % TREES_PER_CHECKPOINT == 0:
                moved.checkpoint()
            moved.count()
            blocks.unpersist()
            blocks = moved
        return blocks

    def as_spark_model(self, spark: SparkSession, model: int = 0) -> GBTRegressionModel:
        """A model's trees as one of Spark's, for features whose missing values are filled in."""
        jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
        ml, kind = jvm.org.apache.spark.ml.tree, jvm.org.apache.spark.ml.regression
        nothing = jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator(gateway.new_array(jvm.double, 3), 0)

        def node(tree: Tree, at: int):
            if at >= len(tree.low):
                return ml.LeafNode(float(tree.leaves[at - len(tree.low)]), 0.0, nothing)
            if tree.low[at] == NO_BIN:
                return node(tree, 2 * at + 1)
            border = ml.ContinuousSplit(int(tree.feature[at]), float(self.borders[tree.feature[at]][tree.low[at]]))
            return ml.InternalNode(0.0, 0.0, 0.0, node(tree, 2 * at + 1), node(tree, 2 * at + 2), border, nothing)

        trees = gateway.new_array(kind.DecisionTreeRegressionModel, len(self.grown[model]))
        weights = gateway.new_array(jvm.double, len(trees))
        for k, tree in enumerate(self.grown[model]):
            trees[k], weights[k] = kind.DecisionTreeRegressionModel(f"tree-{uuid.uuid4().hex[:12]}", node(tree, 0), len(self.features)), 1.0
        return GBTRegressionModel(kind.GBTRegressionModel(f"boosted-{uuid.uuid4().hex[:12]}", trees, weights, len(self.features)))


def fit_tweedie_trees(
    rows: DataFrame,
    features: Sequence[str],
    label: str = "label",
    trees: int = 100,
    depth: int = 4,
    rate: float = 0.1,
    power: float = 1.5,
    seed: int = 42,
) -> PipelineModel:
    """Fit ``trees`` trees on rows with a known label; a negative one, such as a day of returns, counts as 0.

    Missing features are replaced by their means. The result is a pipeline that adds
    ``prediction`` and can be saved and loaded like any other. Every row and feature
    takes part in every tree, so nothing is drawn at random and ``seed`` changes nothing.
    """
    filled = [f"{c}__filled" for c in features]
    imputer = Imputer(inputCols=[*features], outputCols=filled, strategy="mean").fit(rows)
    assembler = VectorAssembler(inputCols=filled, outputCol="features", handleInvalid="keep")
    known = rows.filter(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("label"), F.lit(-1).alias("fold"), *features)
    boosted = BoostedTrees(features, 1, trees, depth, rate, power)
    boosted.fit(known, imputer.surrogateDF.select(*features).first()).unpersist()
    summed = boosted.as_spark_model(rows.sparkSession).setFeaturesCol("features").setPredictionCol("log_mean")
    mean = SQLTransformer(statement=f"SELECT *, exp(log_mean + {float(boosted.start[0])!r}D) AS prediction FROM __THIS__")
    return PipelineModel([imputer, assembler, summed, mean])


def fold_errors(
    rows: DataFrame,
    features: Sequence[str],
    folds: int,
    trees: int = 100,
    depth: int = 4,
    rate: float = 0.1,
    power: float = 1.5,
    seed: int = 42,
) -> list[tuple[int, int, float | None]]:
    """Each fold with its number of rows and their mean absolute error under the model of :func:`fit_tweedie_trees`
    that is fitted to the other folds. All rows have a ``label`` and a ``fold``."""

    def errors(part: Iterator[tuple]) -> Iterator[np.ndarray]:
        found = np.zeros((folds, 2))
        for _, _, label, fold, scores in part:
            missed = np.abs(np.exp(scores[fold, np.arange(len(fold))].astype(np.float64)) - label)
            found += np.transpose([np.bincount(fold, minlength=folds), np.bincount(fold, missed, folds)])
        yield found

    blocks = BoostedTrees(features, folds, trees, depth, rate, power).fit(rows)
    found = blocks.mapPartitions(errors).reduce(np.add)
    blocks.unpersist()
    return [(k, int(count), float(missed / count) if count else None) for k, (count, missed) in enumerate(found)]
