"""Binary classifiers on MLlib: logistic regression, random forest, boosted trees and a
feed-forward network, with scoring that exposes the class-1 probability."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark import SparkContext, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.common import _py2java
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.align import fits_broadcast
from lapsewise.operators.binning import MAX_BINS, ROWS, bootstrap_counts, cells, fit_bins
from lapsewise.operators.network import evaluate, lbfgs_direction, merge_equal_rows, step
from lapsewise.operators.sampling import weight_column
from lapsewise.session import stage

FEATURES = "_lw_features"
WEIGHT = "_lw_weight"
BINNED = "_lw_binned"
_TREES_AT_ONCE = 8  # a tree's jobs are short, so several trees share the cluster


def assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES, handleInvalid="error").transform(df)


@dataclass
class Trained:
    name: str
    model: object
    features: tuple[str, ...]
    cut_inclusive: bool = False  # the network cuts at >= 0.5, the others at > 0.5


class BinnedForest(PipelineModel):
    """The steps that bin a row, and the forest that reads the bins."""

    @property
    def getNumTrees(self) -> int:
        return self.stages[-1].getNumTrees


def train_logistic(train: DataFrame, features: Sequence[str], label: str, max_iter: int = 1000) -> Trained:
    """L2-penalised logistic regression (strength C = 1) with balanced class weights.

    With weights summing to n, the penalty ``0.5 ||w||^2 / C`` of the summed loss is
    ``regParam = 1 / n`` of Spark's mean loss; features are already standardised.
    """
    data = assemble(train, features).withColumn(WEIGHT, weight_column(train, label, "balanced"))
    n = data.count()
    lr = LogisticRegression(
        featuresCol=FEATURES, labelCol=label, weightCol=WEIGHT, maxIter=max_iter,
        regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False, tol=1e-6,
    )
    return Trained("logistic", lr.fit(data), tuple(features))


def train_forest(
    train: DataFrame, features: Sequence[str], label: str, trees: int = 200, weighted: bool = True,
    max_depth: int = 30, seed: int = 42,
) -> Trained:
    """Gini random forest on bootstrap samples, two of six features tried per split.

    Trees grow until their leaves are pure or at ``max_depth``; 30 is the deepest that Spark allows. They grow on cells of equal bins:
    how often a cell's rows are in a tree's sample is drawn for the cell as a whole, which makes the same samples as drawing every row.
    """
    bins = fit_bins(train, features)
    vector = VectorAssembler(inputCols=bins.getOutputCols(), outputCol=BINNED)
    table = cells(train, bins, label)
    weight = weight_column(table, label, "balanced", ROWS) if weighted else F.lit(1.0)
    drawn = bootstrap_counts(vector.transform(table), [*bins.getOutputCols(), label], trees, seed)
    # Written once, with a column for each tree: a tree reads no other's, and any executor may grow it. A cached table would keep all on one.
    own = [F.col("_lw_drawn")[i].alias(f"_lw_drawn_{i}") for i in range(trees)]
    data = stage(drawn.select(BINNED, label, weight.alias("_lw_class_weight"), *own), "forest-cells")

    def grow(i: int):
        sample = data.withColumn(WEIGHT, F.col(f"_lw_drawn_{i}") * F.col("_lw_class_weight")).where(F.col(WEIGHT) > 0)
        return RandomForestClassifier(
            featuresCol=BINNED, labelCol=label, weightCol=WEIGHT, numTrees=1, impurity="gini", bootstrap=False,
            featureSubsetStrategy=str(max(1, int(len(features) ** 0.5))), maxDepth=max_depth, maxBins=MAX_BINS,
            maxMemoryInMB=1024, minInstancesPerNode=1, seed=seed + i,
        ).fit(sample.select(BINNED, label, WEIGHT))

    with ThreadPoolExecutor(_TREES_AT_ONCE) as pool:
        grown = list(pool.map(inheritable_thread_target(train.sparkSession)(grow), range(trees)))
    return Trained("forest", BinnedForest([bins, vector, join_forests(grown)]), tuple(features))


def join_forests(forests: Sequence[RandomForestClassificationModel]) -> RandomForestClassificationModel:
    """One forest with the trees of all; Spark has no Python call for this."""
    context = SparkContext.getOrCreate()
    classes = context._jvm.org.apache.spark.ml.classification
    trees = [tree for forest in forests for tree in forest._java_obj.trees()]
    array = context._gateway.new_array(classes.DecisionTreeClassificationModel, len(trees))
    for i, tree in enumerate(trees):
        array[i] = tree
    first = forests[0]
    joined = classes.RandomForestClassificationModel(first.uid, array, first.numFeatures, max(f.numClasses for f in forests))
    joined.set(joined.numTrees(), len(trees))
    return RandomForestClassificationModel(joined).setFeaturesCol(first.getFeaturesCol())


def train_boosted(
    train: DataFrame, features: Sequence[str], label: str, rounds: int = 200, depth: int = 6,
    rate: float = 0.3, seed: int = 42,
) -> Trained:
    """Log-loss gradient-boosted trees; positives weigh negatives / positives.

    The trees grow on cells of equal bins, each weighing as much as its rows. The model bins what it scores.
    """
    bins = fit_bins(train, features)
    vector = VectorAssembler(inputCols=bins.getOutputCols(), outputCol=BINNED)
    table = cells(train, bins, label)
    data = vector.transform(table).withColumn(WEIGHT, F.col(ROWS) * weight_column(table, label, "pos_ratio", ROWS))
    gbt = GBTClassifier(
        featuresCol=BINNED, labelCol=label, weightCol=WEIGHT, maxIter=rounds, maxDepth=depth,
        stepSize=rate, lossType="logistic", seed=seed, maxBins=MAX_BINS, maxMemoryInMB=1024,
    )
    return Trained("boosted", PipelineModel([bins, vector, gbt.fit(data)]), tuple(features))


def network_layers(n_features: int, hidden: Sequence[int]) -> list[int]:
    return [n_features, *hidden, 2]


def network_of(layers: Sequence[int], weights: np.ndarray) -> MultilayerPerceptronClassificationModel:
    """Spark's network with these weights, made without a job; Spark has no Python call for this."""
    context = SparkContext.getOrCreate()
    sizes = context._gateway.new_array(context._jvm.int, len(layers))
    for i, size in enumerate(layers):
        sizes[i] = size
    vector = _py2java(context, Vectors.dense(weights))
    network = context._jvm.org.apache.spark.ml.classification.MultilayerPerceptronClassificationModel(f"network_{uuid.uuid4().hex}", vector)
    network.set(network.layers(), sizes)
    return MultilayerPerceptronClassificationModel(network).setFeaturesCol(FEATURES)


def train_network(
    train: DataFrame, features: Sequence[str], label: str, hidden: Sequence[int] = (256, 128, 64, 32),
    epochs: int = 25, seed: int = 42, initial_weights=None, on_epoch=None,
) -> Trained:
    """Feed-forward network (sigmoid hidden layers, softmax output), unweighted, seeded.

    One epoch is one full-data L-BFGS iteration. ``on_epoch(model, loss, accuracy)`` may record progress and persist the
    model; each epoch then starts from the weights alone, so a run that is resumed goes on like one that never stopped.
    """
    layers = network_layers(len(features), hidden)
    rows = merge_equal_rows(train, features, label)
    blank = train.sparkSession.createDataFrame([(Vectors.dense([0.0] * len(features)), 0.0)], [FEATURES, label])

    if initial_weights is None:  # a fit without iterations gives seeded random ones
        mlp = MultilayerPerceptronClassifier(featuresCol=FEATURES, labelCol=label, layers=layers, maxIter=0, seed=seed)
        initial_weights = mlp.fit(blank).weights

    def at(weights):
        return evaluate(rows, features, label, layers, weights)

    here = at(initial_weights.toArray())
    pairs = []
    for _ in range(epochs):
        there = step(at, here, lbfgs_direction(here.gradient, pairs))
        moved, bent = there.weights - here.weights, there.gradient - here.gradient
        if on_epoch is not None:
            on_epoch(network_of(layers, there.weights), there.loss, there.accuracy)
        elif moved @ bent > 0:
            pairs = [*pairs[-9:], (moved, bent)]
        here = there
    return Trained("network", network_of(layers, here.weights), tuple(features), cut_inclusive=True)


def score(trained: Trained, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Class-1 probability and 0/1 prediction for every row of ``df``.

    Trees see a row only by its bins, so an ensemble is asked once for each cell of equal bins, when this is called, and rows look
    their cell up. ``df`` is then read twice; pass a staged table.
    """
    prob = vector_to_array(F.col("probability"))[1].alias("probability")
    if isinstance(trained.model, PipelineModel):
        rows, cell = binned(trained, df), bin_columns(trained)
        # A cell costs a walk down every tree but takes few bytes, so cells are spread over the cluster by number and not by size.
        apart = rows.select(*cell).distinct().repartition(2 * df.sparkSession.sparkContext.defaultParallelism)
        scores = stage(PipelineModel(trained.model.stages[1:]).transform(apart).select(*cell, prob), "cell-scores")
        out = rows.drop("probability").join(F.broadcast(scores) if fits_broadcast(scores, scores.count()) else scores, cell)
    else:
        out = trained.model.transform(assemble(df, trained.features)).withColumn("probability", prob)
    cut = F.col("probability") >= 0.5 if trained.cut_inclusive else F.col("probability") > 0.5
    return out.select(*keep, "probability", cut.cast("int").alias("predicted"))


def bin_columns(trained: Trained) -> list[str]:
    """Names of the columns that ``binned`` adds; the features themselves where the model has no bins."""
    return trained.model.stages[0].getOutputCols() if isinstance(trained.model, PipelineModel) else list(trained.features)


def binned(trained: Trained, df: DataFrame) -> DataFrame:
    """``df`` with the bins in which the model sees its features; rows with equal bins get equal scores."""
    return trained.model.stages[0].transform(df) if isinstance(trained.model, PipelineModel) else df


def importances(trained: Trained) -> list[tuple[str, float]]:
    """Impurity importances of a tree ensemble, normalised to sum to 1."""
    vec = trained.model.stages[-1].featureImportances.toArray()
    return list(zip(trained.features, [float(v) for v in vec]))
