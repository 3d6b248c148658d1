"""The jobs around the four classifiers, with small models: what they return, and that they agree with each other."""

import os
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from lapsewise.plans import modelling, profiling, training
from lapsewise.plans.features import FEATURE_COLUMNS, feature_table
from lapsewise.sources.tables import read_table

METRICS = ["n_train", "n_test", "accuracy", "precision", "recall", "f1", "roc_auc"]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(autouse=True)
def small_models(monkeypatch):
    for name, value in {"FOREST_TREES": 3, "IMPORTANCE_TREES": 3, "BOOSTING_ROUNDS": 3, "NETWORK_HIDDEN": (6,), "NETWORK_EPOCHS": 3}.items():
        monkeypatch.setattr(training, name, value)


def test_holdout_scores_and_comparisons(spark, folder):
    scores = training.holdout_scores(spark, folder).toPandas()
    sides = training.stratified_split_rows(spark, folder).toPandas()
    test = sides[sides.side == "test"].set_index("row_no").churn
    assert set(scores.model) == set(training.MODEL_NAMES)
    for _, own in scores.groupby("model"):
        assert sorted(own.row_no) == sorted(test.index)  # no training row is scored
        assert (own.churn.values == test[own.row_no].values).all()
    assert scores.probability.between(0, 1).all()

    compared = training.model_comparison(spark, folder).toPandas().set_index("model")
    tiers = feature_table(spark, folder).select("row_no", "city_tier").toPandas()
    segments = training.model_comparison_by_segment(spark, folder).toPandas()
    scores = scores.merge(tiers, on="row_no")

    def check(row, own):
        pos, neg = own[own.churn == 1].probability, own[own.churn == 0].probability
        wins = sum((p > neg).sum() + (p == neg).sum() / 2 for p in pos)
        assert row.n_test == len(own) and row.accuracy == pytest.approx((own.churn == own.predicted).mean())
        assert row.roc_auc == pytest.approx(wins / len(pos) / len(neg)) if len(pos) and len(neg) else row.roc_auc != row.roc_auc

    for name, own in scores.groupby("model"):
        check(compared.loc[name], own)
    assert len(segments) == len(scores[["model", "city_tier"]].drop_duplicates())
    for row in segments.itertuples():
        check(row, scores[(scores.model == row.model) & (scores.city_tier == row.city_tier)])


def test_models_are_fitted_at_the_same_time(spark, folder, monkeypatch):
    others = Barrier(len(training.MODEL_NAMES), timeout=60)

    def holdout(session, data_dir, name, train, test):
        others.wait()  # breaks unless all models are on their way
        return None, test.limit(1).selectExpr(f"'{name}' AS model", "row_no", "0.5D AS probability", "1 AS predicted", "churn")

    monkeypatch.setattr(training, "holdout", holdout)
    assert [r["model"] for r in training.holdout_scores(spark, folder).collect()] == list(training.MODEL_NAMES)


@pytest.mark.parametrize("name, job", [("logistic", training.train_logistic_regression), ("forest", training.train_random_forest),
                                       ("boosted", training.train_boosted_trees), ("network", training.train_neural_network)])
def test_training_reports(spark, folder, name, job):
    got = job(spark, folder)
    assert got.columns == METRICS
    row, = got.collect()
    compared = {r["model"]: r for r in training.model_comparison(spark, folder).collect()}[name]
    assert tuple(row)[1:] == pytest.approx(tuple(compared)[1:7])
    assert row["n_train"] + row["n_test"] == read_table(spark, folder, "policyholders").count()


def test_importance_report(spark, folder):
    rows = training.feature_importance_report(spark, folder).orderBy("rank").collect()
    assert {r["feature"] for r in rows} == set(FEATURE_COLUMNS) and [r["rank"] for r in rows] == list(range(1, 7))
    assert sum(r["importance"] for r in rows) == pytest.approx(1) and rows[0]["relative"] == 1
    assert [r["importance"] for r in rows] == sorted((r["importance"] for r in rows), reverse=True)


def test_scores_by_region(spark, folder):
    scores = training.churn_scores_all_holders(spark, folder).toPandas()
    regions = read_table(spark, folder, "policyholders").select("row_no", "region").toPandas()
    want = scores.merge(regions, on="row_no").groupby("region", dropna=False).agg(n=("row_no", "size"), p=("probability", "mean"), y=("churn", "mean"))
    got = training.churn_scores_by_region(spark, folder).toPandas().set_index("region")
    assert len(got) == len(want)
    for region, row in want.iterrows():
        own = got[got.index.isna()].iloc[0] if region != region or region is None else got.loc[region]
        assert (own.n_holders, own.mean_probability, own.churn_rate) == pytest.approx((row.n, row.p, row.y))


def test_split_shares(spark, folder):
    rows = training.split_processed_dataset(spark, folder).collect()
    sizes = {side: sum(r["n_rows"] for r in rows if r["side"] == side) for side in ("train", "test")}
    assert sizes["test"] == pytest.approx(0.2 * sum(sizes.values()), abs=1)
    for r in rows:
        assert r["share"] == pytest.approx(r["n_rows"] / sizes[r["side"]])


def test_processed_dataset_round_trip(spark, folder, tmp_dir):
    built = modelling.build_processed_dataset(spark, folder, f"{tmp_dir}/processed")
    assert built.count() == read_table(spark, folder, "policyholders").count()
    again = modelling.processed_features_reload(spark, folder)
    assert again.columns == [*FEATURE_COLUMNS, "churn"]
    assert again.exceptAll(built.select(again.columns)).count() == 0 and again.count() == built.count()
    report = spark.read.parquet(f"{tmp_dir}/processed_report").first()
    assert (report["n_rows"], report["n_null"], report["n_churn_0"] + report["n_churn_1"]) == (built.count(), 0, built.count())


def test_leaks_and_roles_follow_the_table(spark, folder):
    assert modelling.leakage_check(spark, folder).count() == 0
    table = feature_table(spark, folder)
    leaking = table.withColumns({"smoker": F.lit(1), "premium": F.lit(2), "Diabetes": F.lit(3)})
    assert [r[0] for r in modelling.leaking_columns(leaking).collect()] == ["premium", "smoker"]
    roles = [tuple(r) for r in modelling.resolve_target(spark, folder).orderBy("position").collect()]
    assert roles == [(name, role, i) for i, (name, role) in enumerate(
        [("row_no", "key"), *((c, "feature") for c in table.columns[1:-1]), ("churn", "target")])]
    with pytest.raises(ValueError):
        modelling.column_roles(table.drop("churnlabel"))


def test_cleaning_report(spark, odd):
    rows = profiling.cleaning_report(spark, odd).collect()
    cleaned = {"policyholders": profiling.clean_holders(spark, odd), "medical_profiles": profiling.clean_medical(spark, odd)}
    for name, table in cleaned.items():
        raw = read_table(spark, odd, name)
        nulls = lambda df: df.agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in df.columns)).first()
        before, after = nulls(raw), nulls(table)
        own = {r["column_name"]: r for r in rows if r["table_name"] == name}
        assert own.keys() == set(raw.columns) - {"row_no"}
        for column, r in own.items():
            assert (r["nulls_before"], r["nulls_after"]) == (before[column], after[column])
            assert (r["rows_before"], r["rows_after"]) == (raw.count(), table.count())
            assert r["strategy"] in ("mean", "mode", "none") and (r["fill_value"] is None) == (r["strategy"] == "none")
