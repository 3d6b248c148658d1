"""Laws of the jobs whose exact output is left open: approximations, splits, models."""

import math

import pytest
from pyspark.sql import functions as F

from lapsewise.operators import metrics as M
from lapsewise.operators import models as ML
from lapsewise.plans import evaluation, training


def test_approximations_within_bounds(spark, sf001):
    scores = [r[0] for r in evaluation._noisy_scores(spark, sf001).collect()]
    n = len(scores)
    med = evaluation.approx_median_risk(spark, sf001).first()
    rank = sum(1 for s in scores if s <= med["median_approx"])
    assert med["n_rows"] == n and abs(rank - n / 2) <= 0.001 * n
    assert med["n_above"] == sum(1 for s in scores if s > med["median_approx"])
    deciles = evaluation.approx_risk_score_deciles(spark, sf001).orderBy("q").collect()
    assert [round(r["q"], 1) for r in deciles] == [round(0.1 * i, 1) for i in range(1, 10)]
    values = [r["value"] for r in deciles]
    assert values == sorted(values)
    for r in deciles:
        assert abs(sum(1 for s in scores if s <= r["value"]) - r["q"] * n) <= 0.01 * n
    exact = evaluation.roc_auc(spark, sf001).first()
    approx = evaluation.approx_roc_auc(spark, sf001).first()
    assert abs(exact["auc"] - approx["auc"]) <= 0.005
    assert (exact["n_pos"], exact["n_neg"]) == (approx["n_pos"], approx["n_neg"])


def test_distinct_counts_within_five_percent(spark, sf001):
    from lapsewise.functions.text import normalize_category
    from lapsewise.sources.tables import read_table

    got = evaluation.approx_distinct_cities(spark, sf001).first()
    h = read_table(spark, sf001, "policyholders")
    exact = h.agg(F.count_distinct(normalize_category("city")).alias("c"), F.count_distinct("holder_ref").alias("h")).first()
    assert abs(got["distinct_cities"] - exact["c"]) <= 0.05 * exact["c"]
    assert abs(got["distinct_holders"] - exact["h"]) <= 0.05 * exact["h"]


def test_split_laws(spark, sf001):
    rows = training.stratified_split_rows(spark, sf001).collect()
    n = len(rows)
    test = [r for r in rows if r["side"] == "test"]
    assert len({r["row_no"] for r in rows}) == n
    assert len(test) == math.ceil(0.2 * n)
    by_class = {c: sum(1 for r in rows if r["churn"] == c) for c in (0, 1)}
    for c in (0, 1):
        share = sum(1 for r in test if r["churn"] == c)
        assert abs(share - len(test) * by_class[c] / n) < 1
    again = {r["row_no"]: r["side"] for r in training.stratified_split_rows(spark, sf001).collect()}
    assert again == {r["row_no"]: r["side"] for r in rows}


@pytest.fixture(scope="module")
def learnable(spark):
    """A made-up table whose label follows its first feature, for model laws."""
    import random

    rng = random.Random(1)
    rows = []
    for i in range(600):
        a, b = rng.gauss(0, 1), rng.gauss(0, 1)
        rows.append((i, a, b, 1 if a + 0.3 * rng.gauss(0, 1) > 0 else 0))
    return spark.createDataFrame(rows, "row_no long, a double, b double, churn int")


@pytest.mark.parametrize("fit", [
    lambda df: ML.train_logistic(df, ["a", "b"], "churn"),
    lambda df: ML.train_forest(df, ["a", "b"], "churn", trees=10),
    lambda df: ML.train_boosted(df, ["a", "b"], "churn", rounds=10),
    lambda df: ML.train_network(df, ["a", "b"], "churn", hidden=(8,), epochs=30),
])
def test_models_learn_and_score_in_range(spark, learnable, fit):
    trained = fit(learnable)
    scored = ML.score(trained, learnable, keep=["churn"])
    probs = [r["probability"] for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert M.roc_auc(scored, "churn", "probability")[2] > 0.8


def test_forest_importances_sum_to_one(spark, learnable):
    imp = ML.importances(ML.train_forest(learnable, ["a", "b"], "churn", trees=10, weighted=False))
    assert sum(v for _, v in imp) == pytest.approx(1.0) and all(v >= 0 for _, v in imp)
    assert dict(imp)["a"] > dict(imp)["b"]


def test_training_history_resumes(spark, monkeypatch):
    import os

    from conftest import data_root

    d = os.path.join(data_root(), "sf0.001")
    monkeypatch.setattr(training, "NETWORK_HIDDEN", (4,))
    monkeypatch.setattr(training, "NETWORK_EPOCHS", 3)
    first = training.neural_training_history(spark, d).collect()
    assert [r["epoch"] for r in first] == [1, 2, 3]
    monkeypatch.setattr(training, "NETWORK_EPOCHS", 5)
    resumed = training.neural_training_history(spark, d).collect()
    assert [r["epoch"] for r in resumed] == [1, 2, 3, 4, 5]
    assert [tuple(r) for r in resumed[:3]] == [tuple(r) for r in first]
    assert all(0.0 <= r["train_accuracy"] <= 1.0 and r["train_loss"] >= 0 for r in resumed)
    # the history is that of the network that the other jobs use
    train = training.split_rows(spark, d).where("side = 'train'")
    scored = ML.score(training.fitted(spark, d, "network", train), train, keep=["churn"])
    loss = scored.agg(F.avg(M.cross_entropy("churn", "probability"))).first()[0]
    assert loss == pytest.approx(resumed[-1]["train_loss"], rel=1e-9)


def test_saved_models_depend_on_their_settings(spark, monkeypatch):
    import os

    from conftest import data_root

    d = os.path.join(data_root(), "sf0.001")
    train = training.split_rows(spark, d).where("side = 'train'")
    for trees in (2, 3, 2):
        monkeypatch.setattr(training, "FOREST_TREES", trees)
        assert training.fitted(spark, d, "forest", train).model.getNumTrees == trees


def test_earlier_results_stay_readable(spark):
    import os

    from conftest import data_root

    from lapsewise.plans import features

    root = data_root()
    first = [f(spark, os.path.join(root, "sf0.001")) for f in (features.build_feature_table, training.split_rows)]
    counts = [df.count() for df in first]
    for folder in ("sf0.001", "odd"):
        for f in (features.build_feature_table, training.split_rows):
            f(spark, os.path.join(root, folder))
    assert [df.count() for df in first] == counts
