"""A churn model learned from observed renewals: training, scoring of undecided policies, and drift of its inputs.

The model and the preparation of its input are saved together. Each training run writes a fresh folder and then points to it, so
scoring never sees half a model.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.files import read_json, write_json
from lapsewise.operators import metrics as M
from lapsewise.operators import models as ML
from lapsewise.operators.ordering import grouped_totals, with_position
from lapsewise.operators.preparation import Preparation, fit_preparation
from lapsewise.plans.renewals import DECIDED, features_at_end, renewal_feature_table, word
from lapsewise.session import output_path, publish, source_tag, stage

FEATURES = ("claim_frequency_ratio", "policy_duration", "no_claim_years", "family_floater_flag", "city_tier", "sum_insured")
LABEL = "churn"
TEST_FROM = date(2031, 7, 1)  # policies that ended from this day on test the model
ROUNDS = 200


def train_model(train: DataFrame, rounds: int = ROUNDS) -> tuple[Preparation, ML.Trained]:
    """Fit preparation and boosted trees on ``train`` alone."""
    train = stage(train.select("policy_id", *FEATURES, LABEL), "renewal-train")
    preparation = fit_preparation(train, FEATURES)
    return preparation, ML.train_boosted(stage(preparation.apply(train), "renewal-prepared"), FEATURES, LABEL, rounds=rounds)


def pointer(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, f"binned_renewal_model/{source_tag(data_dir)}/current.json")


def save_model(spark: SparkSession, data_dir: str, preparation: Preparation, trained: ML.Trained) -> None:
    """Save both together as the current model of ``data_dir``."""
    folder = output_path(spark, f"binned_renewal_model/{source_tag(data_dir)}/{uuid.uuid4().hex}")
    preparation.save(spark, f"{folder}/preparation")
    trained.model.save(f"{folder}/model")
    write_json(spark, pointer(spark, data_dir), folder)


def load_model(spark: SparkSession, data_dir: str) -> tuple[Preparation, ML.Trained] | None:
    """The current model of ``data_dir`` and its preparation, or None."""
    folder = read_json(spark, pointer(spark, data_dir))
    if folder is None:
        return None
    return Preparation.load(spark, f"{folder}/preparation"), ML.Trained("boosted", PipelineModel.load(f"{folder}/model"), FEATURES)


def train_renewal_churn(spark: SparkSession, data_dir: str, test_from: date = TEST_FROM, rounds: int = ROUNDS) -> DataFrame:
    """Learn from policies that ended before ``test_from`` which ones lapse, save the model, and test it on the later ones.

    One row of metrics; ``top_tenth_churn_rate`` is the share of lapses among the tenth of the test policies that the model holds most likely
    to lapse. Fails when either side is empty.
    """
    table = renewal_feature_table(spark, data_dir)
    train, test = table.where(F.col("policy_end") < test_from), table.where(F.col("policy_end") >= test_from)
    n_train, n_test = train.count(), test.count()
    if not n_train or not n_test:
        raise ValueError(f"{n_train} policies ended before {test_from} and {n_test} later; both sides need some")
    preparation, trained = train_model(train, rounds)
    save_model(spark, data_dir, preparation, trained)
    scored = stage(ML.score(trained, preparation.apply(test), keep=["policy_id", LABEL]), "renewal-test")
    placed, _ = with_position(scored.select(LABEL, F.struct((-F.col("probability")).alias("p"), "policy_id").alias("order")), "order")
    top = placed.where(F.col("position") * 10 < n_test).agg(F.avg(LABEL).alias("top_tenth_churn_rate"))
    rate = scored.agg(F.avg(LABEL).alias("churn_rate"))
    auc = M.roc_auc_by_group(scored.withColumn("side", F.lit("test")), LABEL, "probability", ["side"])
    return M.threshold_metrics(scored, LABEL, "predicted").join(auc).join(rate).join(top).select(
        F.lit(n_train).cast("bigint").alias("n_train"), F.col("n_rows").alias("n_test"), "accuracy", "precision", "recall", "f1",
        "roc_auc", "churn_rate", "top_tenth_churn_rate")


def saved_model(spark: SparkSession, data_dir: str) -> tuple[Preparation, ML.Trained]:
    """The saved model of ``data_dir``; only where there is none yet, one is trained first, on decided policies."""
    if load_model(spark, data_dir) is None:
        train_renewal_churn(spark, data_dir)
    return load_model(spark, data_dir)


def open_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every policy with an end date whose renewal is undecided, with the features that the model reads."""
    undecided = ~F.coalesce(word("renewal_status").isin(*DECIDED), F.lit(False))
    return features_at_end(spark, data_dir, undecided).select("policy_id", "holder_ref", "agent", "policy_end", *FEATURES)


def score_open_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of lapse of every policy with an end date whose renewal is undecided, by the saved model."""
    preparation, trained = saved_model(spark, data_dir)
    rows = stage(open_renewals(spark, data_dir), "open-renewals")
    scored = ML.score(trained, preparation.apply(rows), keep=["policy_id", "holder_ref", "agent", "policy_end"])
    return publish(scored, f"open_renewal_scores/{source_tag(data_dir)}")


def distribution_distances(counts: DataFrame) -> DataFrame:
    """Largest distance between the distribution of each sample and that of the baseline: ``feature, sample, distance``.

    ``counts`` has one row per ``feature``, ``sample`` and ``value`` with its count ``n``; the baseline's ``sample`` is an empty string. The
    distance can only be largest at a value of the sample or just below one, so the baseline is summed up once per feature for all samples.
    Samples of features without a baseline are left out.
    """
    is_base = F.col("sample") == ""
    values = stage(counts.groupBy("feature", "value").agg(
        F.coalesce(F.sum(F.when(is_base, F.col("n"))), F.lit(0)).alias("base"),
        F.collect_list(F.when(~is_base, F.struct("sample", "n"))).alias("samples")), "feature-values")
    base = grouped_totals(values, ["feature"], "value", ["base"])
    rows = stage(base.select("feature", "value", "base", "before_base", F.explode("samples").alias("s")).select("*", "s.*").drop("s"), "sample-values")
    sizes = counts.groupBy("feature", "sample").agg(F.sum("n").alias("size"))
    base_sizes = sizes.where(is_base).select("feature", F.col("size").alias("base_size"))
    joined = grouped_totals(rows, ["feature", "sample"], "value", ["n"]).join(sizes, ["feature", "sample"]).join(base_sizes, "feature")
    below = F.abs(F.col("before_n") / F.col("size") - F.col("before_base") / F.col("base_size"))
    at = F.abs((F.col("before_n") + F.col("n")) / F.col("size") - (F.col("before_base") + F.col("base")) / F.col("base_size"))
    return joined.groupBy("feature", "sample").agg(F.max(F.greatest(below, at)).alias("distance"))


def renewal_feature_drift(spark: SparkSession, data_dir: str, test_from: date = TEST_FROM) -> DataFrame:
    """How far the model's numeric inputs have moved from the training data, by month of the policies' end."""
    table = renewal_feature_table(spark, data_dir)
    month = F.when(F.col("policy_end") >= test_from, F.trunc("policy_end", "month").cast("string")).otherwise("")
    numeric = [name for name in FEATURES if name != "city_tier"]
    cells = table.select(month.alias("sample"), F.explode(F.array(*(
        F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value")) for name in numeric))).alias("cell")).select("sample", "cell.*")
    counts = stage(cells.groupBy("feature", "sample", "value").agg(F.count("*").alias("n")), "feature-counts")
    summary = counts.where("sample != ''").groupBy("feature", "sample").agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_missing"),
        (F.sum(F.col("value") * F.col("n")) / F.sum(F.when(F.col("value").isNotNull(), F.col("n")))).alias("mean_value"))
    distances = distribution_distances(counts.where("value IS NOT NULL"))
    return summary.join(distances, ["feature", "sample"], "left").select(
        F.to_date("sample").alias("month"), "feature", "n_rows", "n_missing", "mean_value", "distance")
