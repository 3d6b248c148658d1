"""Cells of training rows: which values share one, and that trees grow on them instead of on rows."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lapsewise.operators import models as ML
from lapsewise.operators.binning import MAX_BINS, ROWS, bootstrap_counts, cells, fit_bins


@pytest.fixture(scope="module")
def table(spark):
    """A made-up table: a number that rarely repeats, one that is 0 in half of the rows, and a rare flag."""
    rows = spark.range(20_000).withColumns({
        "x": F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003, "rare": (F.col("id") % 5_000 == 0).cast("int")})
    return rows.select(F.col("x").alias("wide"), F.when(F.col("id") % 2 == 0, 0.0).otherwise(F.col("x")).alias("half"), "rare",
                       (F.col("x") > 0.6).cast("int").alias("churn"))


def test_bins(table):
    bins = fit_bins(table, ["wide", "half", "rare"])
    binned = bins.transform(table)
    sizes = [r["count"] for r in binned.groupBy("_lw_bin_wide").count().collect()]
    assert len(sizes) == MAX_BINS and max(sizes) < 2 * 20_000 / MAX_BINS
    assert binned.where("half = 0").select("_lw_bin_half").distinct().count() == 1
    assert binned.groupBy("_lw_bin_rare").agg(F.min("rare"), F.max("rare")).where("min(rare) != max(rare)").count() == 0
    counted = cells(table, bins, "churn")
    assert counted.agg(F.sum(ROWS)).first()[0] == 20_000 and counted.count() < 20_000


def test_boosted_trees_grow_on_cells(table, monkeypatch):
    seen, fit = [], ML.GBTClassifier.fit
    monkeypatch.setattr(ML.GBTClassifier, "fit", lambda self, data: seen.append(data.count()) or fit(self, data))
    trained = ML.train_boosted(table, ["wide"], "churn", rounds=5)
    assert seen[0] <= 2 * MAX_BINS
    wrong = ML.score(trained, table, keep=["churn"]).where("churn != predicted").count()
    assert wrong < 20_000 / MAX_BINS


def test_boosted_trees_score_every_cell_once(table, monkeypatch):
    trained = ML.train_boosted(table, ["wide"], "churn", rounds=3)
    want = trained.model.transform(ML.assemble(table, ["wide"])).select("wide", "prediction").distinct()
    seen, transform = [], PipelineModel.transform
    monkeypatch.setattr(PipelineModel, "transform", lambda self, df: seen.append(df.count()) or transform(self, df))
    scored = ML.score(trained, table, keep=["wide"])
    assert seen == [MAX_BINS] and scored.count() == 20_000
    assert scored.join(want, "wide").where("predicted != prediction").count() == 0


def test_forests_grow_on_cells(spark, table, monkeypatch, tmp_dir):
    seen, fit = [], ML.RandomForestClassifier.fit
    monkeypatch.setattr(ML.RandomForestClassifier, "fit", lambda self, data: seen.append(data.count()) or fit(self, data))
    trained = ML.train_forest(table, ["wide", "rare"], "churn", trees=3)
    assert seen and max(seen) <= 4 * MAX_BINS and trained.model.stages[-1].getNumTrees == 3
    trained.model.save(f"{tmp_dir}/forest")
    trained.model = PipelineModel.load(f"{tmp_dir}/forest")
    scored = ML.score(trained, table, keep=["churn"])
    assert scored.count() == 20_000 and scored.where("churn != predicted").count() < 20_000 / MAX_BINS


def test_any_executor_can_grow_a_tree(table, monkeypatch):
    """Trees start from files; a cached table would draw them all to the executor that holds it."""
    files, fit = [], ML.RandomForestClassifier.fit
    monkeypatch.setattr(ML.RandomForestClassifier, "fit", lambda self, data: files.append(data.inputFiles()) or fit(self, data))
    ML.train_forest(table, ["wide", "rare"], "churn", trees=2)
    assert len(files) == 2 and all(files)


def test_samples_are_drawn_by_row(spark):
    counted = spark.createDataFrame([(i, 1000.0) for i in range(50)], f"cell int, {ROWS} double")
    drawn = [n for r in bootstrap_counts(counted, ["cell"], 40, 1).collect() for n in r["_lw_drawn"]]
    mean = sum(drawn) / len(drawn)
    assert mean == pytest.approx(1000, rel=0.01)
    assert sum((n - mean) ** 2 for n in drawn) / len(drawn) == pytest.approx(1000, rel=0.15)  # not 1000 ** 2, as if cells were drawn whole
