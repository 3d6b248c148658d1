"""Split the processed table, train the four classifiers and report hold-out results."""

from __future__ import annotations

import importlib
import inspect
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewise.files import file_system, list_files, read_json, write_json
from lapsewise.operators import metrics as M
from lapsewise.operators import models as ML
from lapsewise.operators.ordering import default_buckets, with_position
from lapsewise.operators.sampling import class_weights as _class_weights, stratified_split
from lapsewise.operators.validation import TARGET
from lapsewise.plans.features import FEATURE_COLUMNS
from lapsewise.plans.modelling import prepare_for_modeling, processed_dataset
from lapsewise.session import output_path, publish, source_tag, stage
from lapsewise.sources.tables import read_table, table_path
from lapsewise.streaming.holders import latest_versions

TEST_SIZE = 0.2
SEED = 42
FOREST_TREES = 200
IMPORTANCE_TREES = 100
BOOSTING_ROUNDS = 200
NETWORK_HIDDEN = (256, 128, 64, 32)
NETWORK_EPOCHS = 25
MODEL_NAMES = ("logistic", "forest", "boosted", "network")


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed rows tagged 'train' or 'test' by an exact seeded stratified split (written once)."""
    processed = prepare_for_modeling(spark, data_dir)
    return stage(stratified_split(processed, TARGET, "row_no", TEST_SIZE, SEED), "split")


def stratified_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side ('train' or 'test') of every processed row, with its churn label."""
    return split_rows(spark, data_dir).select("row_no", TARGET, "side")


def split_processed_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and shares of each side of the stratified split."""
    tagged = split_rows(spark, data_dir)
    counts = tagged.groupBy("side", TARGET).agg(F.count(F.lit(1)).alias("n_rows"))
    sides = tagged.groupBy("side").agg(F.count(F.lit(1)).alias("_lw_side_rows"))
    return counts.join(sides, "side").select(
        "side", F.col(TARGET).cast("int"), F.col("n_rows").cast("long"),
        (F.col("n_rows") / F.col("_lw_side_rows")).alias("share"),
    )


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    tagged = split_rows(spark, data_dir)
    return tagged.where(F.col("side") == "train").drop("side"), tagged.where(F.col("side") == "test").drop("side")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced and positive-ratio weights of each churn class on the training side."""
    train, _ = _sides(spark, data_dir)
    return _class_weights(train, TARGET)


def _model_tag(spark: SparkSession, data_dir: str, *settings) -> str:
    """Digest of everything that shapes a model: all source files at every level, the split, the features, its settings."""
    files = [list_files(spark, table_path(data_dir, name)) for name in ("policyholders", "medical_profiles", "plan_sheet")]
    shaping = [files, TEST_SIZE, SEED, FEATURE_COLUMNS, settings]
    return source_tag(json.dumps(shaping, sort_keys=True))


def _settings(name: str) -> list:
    """What a model's training is called with, and the defaults of everything else."""
    train, given = {
        "logistic": (ML.train_logistic, []), "forest": (ML.train_forest, [FOREST_TREES]),
        "boosted": (ML.train_boosted, [BOOSTING_ROUNDS]), "network": (ML.train_network, [NETWORK_HIDDEN]),
    }[name]
    return [str(inspect.signature(train)), *given]


_MODEL_CLASSES = {
    "logistic": ("pyspark.ml.classification", "LogisticRegressionModel", False),
    "forest": ("pyspark.ml", "PipelineModel", False),
    "boosted": ("pyspark.ml", "PipelineModel", False),
}


def fitted(spark: SparkSession, data_dir: str, name: str, train: DataFrame) -> ML.Trained:
    """The model ``name`` fitted on the training side; reused while its inputs and settings are unchanged.

    Fitted models are saved under the output folder, so the jobs that share a model (hold-out
    scores, comparison, scoring every holder) fit it once.
    """
    if name == "network":
        return network_by_epochs(spark, data_dir, train)[0]
    module, cls, inclusive = _MODEL_CLASSES[name]
    path = output_path(spark, f"models/{_model_tag(spark, data_dir, _settings(name), cls)}/{name}")
    marker, fs = file_system(spark, path + "/metadata/_SUCCESS")
    if fs.exists(marker):
        model = getattr(importlib.import_module(module), cls).load(path)
        if name == "forest":
            model = ML.BinnedForest(model.stages)
        return ML.Trained(name, model, tuple(FEATURE_COLUMNS), inclusive)
    trained = fit(name, train)
    trained.model.write().overwrite().save(path)
    return trained


def fit(name: str, train: DataFrame) -> ML.Trained:
    feats = list(FEATURE_COLUMNS)
    if name == "logistic":
        return ML.train_logistic(train, feats, TARGET)
    if name == "forest":
        return ML.train_forest(train, feats, TARGET, trees=FOREST_TREES, weighted=True, seed=SEED)
    if name == "boosted":
        return ML.train_boosted(train, feats, TARGET, rounds=BOOSTING_ROUNDS, seed=SEED)
    raise ValueError(f"unknown model {name!r}")


def holdout(spark: SparkSession, data_dir: str, name: str, train: DataFrame, test: DataFrame) -> tuple[ML.Trained, DataFrame]:
    trained = fitted(spark, data_dir, name, train)
    scored = ML.score(trained, test, keep=["row_no", TARGET])
    return trained, stage(scored.select(F.lit(name).alias("model"), "*"), f"holdout-{name}")


def holdout_metrics(scored: DataFrame, n_train: int) -> tuple:
    m = M.threshold_metrics(scored, TARGET, "predicted").first()
    _, _, auc = M.roc_auc(scored, TARGET, "probability")
    return (n_train, int(m["n_rows"]), float(m["accuracy"]), float(m["precision"]), float(m["recall"]),
            float(m["f1"]), auc)


_METRICS_SCHEMA = "n_train bigint, n_test bigint, accuracy double, precision double, recall double, f1 double, roc_auc double"


def _train_and_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    train, test = _sides(spark, data_dir)
    n_train = train.count()
    trained, scored = holdout(spark, data_dir, name, train, test)
    _side_outputs(spark, name, trained, scored)
    return spark.createDataFrame([holdout_metrics(scored, n_train)], _METRICS_SCHEMA)


def _side_outputs(spark: SparkSession, name: str, trained: ML.Trained, scored: DataFrame) -> None:
    """Importances of the forest and test log loss of the network, written beside the models."""
    if name == "forest":
        rows = ML.importances(trained)
        spark.createDataFrame(rows, "feature string, importance double").write.mode("overwrite").parquet(
            output_path(spark, "forest_importances"))
    if name == "network":
        M.log_loss(scored, TARGET, "probability").write.mode("overwrite").parquet(
            output_path(spark, "network_test_log_loss"))


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics of balanced logistic regression."""
    return _train_and_report(spark, data_dir, "logistic")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics of a 200-tree balanced random forest."""
    return _train_and_report(spark, data_dir, "forest")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics of 200 rounds of log-loss boosting."""
    return _train_and_report(spark, data_dir, "boosted")


def train_neural_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics of the feed-forward network."""
    return _train_and_report(spark, data_dir, "network")


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability and prediction of every test row under each of the four models.

    The models are fitted at the same time: boosting is a long row of short jobs, which leave room for the others.
    """
    train, test = _sides(spark, data_dir)
    fit_and_score = inheritable_thread_target(spark)(lambda name: holdout(spark, data_dir, name, train, test)[1])
    with ThreadPoolExecutor(len(MODEL_NAMES)) as pool:
        frames = list(pool.map(fit_and_score, MODEL_NAMES))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("model", "row_no", "probability", "predicted", F.col(TARGET).cast("int"))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics of the four classifiers side by side."""
    scores = stage(holdout_scores(spark, data_dir), "holdout-scores")
    base = M.threshold_metrics(scores, TARGET, "predicted", group="model")
    losses = M.log_loss(scores, TARGET, "probability", group="model").select("model", "log_loss")
    aucs = M.roc_auc_by_group(scores, TARGET, "probability", ["model"])
    return base.join(aucs, "model").join(losses, "model").select(
        "model", F.col("n_rows").alias("n_test"), "accuracy", "precision", "recall", "f1", "roc_auc", "log_loss"
    )


def feature_importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six features ranked by impurity importance of an unweighted 100-tree forest on all rows."""
    processed = processed_dataset(spark, data_dir)
    trained = ML.train_forest(processed, list(FEATURE_COLUMNS), TARGET, trees=IMPORTANCE_TREES, weighted=False,
                              seed=SEED)
    scores = ML.importances(trained)
    top = max(v for _, v in scores) or 1.0
    ordered = sorted(scores, key=lambda kv: (-kv[1], kv[0]))
    mean = sum(v for _, v in scores) / len(scores)
    rows = [(f, v, i + 1, v / top, mean) for i, (f, v) in enumerate(ordered)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int, relative double, mean_importance double")


def network_by_epochs(spark: SparkSession, data_dir: str, train: DataFrame) -> tuple[ML.Trained, list[dict]]:
    """The network fitted epoch by epoch, and its training loss and accuracy after each.

    Every finished epoch's model is saved under the output folder, so a later call, also in another
    session, goes on after the last one, and all jobs share one network.
    """
    base = output_path(spark, f"network/{_model_tag(spark, data_dir, _settings("network"))}")
    history = read_json(spark, f"{base}/history.json") or []
    load = lambda epoch: ML.Trained("network", MultilayerPerceptronClassificationModel.load(f"{base}/epoch-{epoch}"), tuple(FEATURE_COLUMNS), True)

    def record(model, loss: float, accuracy: float) -> None:
        epoch = len(history) + 1
        model.write().overwrite().save(f"{base}/epoch-{epoch}")
        history.append({"epoch": epoch, "train_loss": float(loss), "train_accuracy": float(accuracy)})
        write_json(spark, f"{base}/history.json", history)  # last: an epoch counts once its model is saved

    if len(history) < NETWORK_EPOCHS:
        ML.train_network(train, list(FEATURE_COLUMNS), TARGET, hidden=NETWORK_HIDDEN, epochs=NETWORK_EPOCHS - len(history), seed=SEED,
                         initial_weights=load(len(history)).model.weights if history else None, on_epoch=record)
    return load(NETWORK_EPOCHS), history[:NETWORK_EPOCHS]


def neural_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training loss and accuracy after each of the 25 epochs of the network that ``train_neural_network`` tests."""
    _, history = network_by_epochs(spark, data_dir, _sides(spark, data_dir)[0])
    rows = [(h["epoch"], h["train_loss"], h["train_accuracy"]) for h in history]
    return spark.createDataFrame(rows, "epoch int, train_loss double, train_accuracy double")


def churn_scores_all_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holder scored by the boosted-tree model fitted on the training side (written as a table)."""
    rows = split_rows(spark, data_dir)
    trained = fitted(spark, data_dir, "boosted", rows.where(F.col("side") == "train").drop("side"))
    scored = ML.score(trained, rows, keep=["row_no", TARGET]).select(
        "row_no", "probability", "predicted", F.col(TARGET).cast("int").alias("churn")
    )
    return publish(scored, f"churn_scores/{source_tag(data_dir)}")


def model_comparison_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics of the four classifiers within each city tier of the test side.

    Shows where the synthetic label is easiest to learn. Tiers come from the feature
    table (the processed table holds only the encoded tier); AUC is exact per segment.
    """
    from lapsewise.plans.features import feature_table

    scores = stage(holdout_scores(spark, data_dir), "holdout-scores")
    tiers = feature_table(spark, data_dir).select("row_no", "city_tier")
    seg = stage(scores.join(tiers, "row_no"), "holdout-segments")
    groups = ["model", "city_tier"]
    base = M.threshold_metrics(seg, TARGET, "predicted", group=groups)
    return base.join(M.roc_auc_by_group(seg, TARGET, "probability", groups), groups).select(
        *groups, F.col("n_rows").alias("n_test"), "accuracy", "precision", "recall", "f1", "roc_auc")


def churn_scores_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean boosted-tree churn probability and predicted-churn share per sales region.

    Regions come from the register (null region is its own group); every holder
    counts once, scored as in ``churn_scores_all_holders``.
    """
    scores = churn_scores_all_holders(spark, data_dir)
    regions = read_table(spark, data_dir, "policyholders").select("row_no", "region")
    return scores.join(regions, "row_no").groupBy("region").agg(
        F.count(F.lit(1)).cast("long").alias("n_holders"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("predicted").cast("double")).alias("predicted_share"),
        F.avg(F.col("churn").cast("double")).alias("churn_rate"),
    )


def retention_campaign_targets(spark: SparkSession, data_dir: str, percent: int = 10) -> DataFrame:
    """Outreach list: in each sales region the current holders with the highest churn probability, best first.

    So many percent of a region's holders are listed, rounded up. Each region is ranked by exact positions over range
    buckets, so a region with a third of all holders is not sorted in one task.
    """
    current = latest_versions(read_table(spark, data_dir, "policyholders")).select("holder_ref", "row_no", "region")
    scored = churn_scores_all_holders(spark, data_dir).select("row_no", "probability")
    rows = scored.join(current, "row_no").withColumn("place", F.struct((-F.col("probability")).alias("p"), "row_no"))
    ranked, _ = with_position(rows, "place", out="position")
    ranked = stage(ranked.drop("place"), "ranked-holders")
    # Within a region, buckets of positions are counted first and numbered apart.
    n_buckets = default_buckets(ranked)
    bucket = F.floor(F.col("position") * n_buckets / max(1, ranked.count()))
    ranked = ranked.withColumn("bucket", bucket)
    by_bucket = ranked.groupBy("region", "bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("region").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = by_bucket.withColumns({"before": F.coalesce(before, F.lit(0)), "region_holders": F.sum("n").over(Window.partitionBy("region"))})
    offsets = offsets.select(F.col("region").alias("_region"), F.col("bucket").alias("_bucket"), "before", "region_holders")
    own = F.row_number().over(Window.partitionBy("region", "bucket").orderBy("position"))
    placed = ranked.withColumn("own", own).join(offsets, F.col("region").eqNullSafe(F.col("_region")) & (F.col("bucket") == F.col("_bucket")))
    listed = placed.withColumn("target_rank", F.col("before") + F.col("own")).where((F.col("target_rank") - 1) * 100 < F.col("region_holders") * percent)
    return publish(listed.select("region", "target_rank", "holder_ref", "row_no", "probability", "region_holders"), f"retention_targets/{source_tag(data_dir)}")
