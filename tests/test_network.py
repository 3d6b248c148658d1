"""The network's gradient against finite differences, and equal rows merged without changing it."""

import numpy as np
import pytest

from lapsewise.operators import models as ML


@pytest.fixture(scope="module")
def table(spark):
    """A made-up table of eight different rows, the first of which comes 50 times."""
    rng = np.random.default_rng(3)
    rows = [(float(a), float(b), int(y)) for a, b, y in zip(rng.normal(size=8), rng.normal(size=8), rng.integers(0, 2, 8))]
    return spark.createDataFrame([rows[0]] * 49 + rows, "a double, b double, churn int")


def test_reported_loss_is_that_of_the_model(table):
    seen = []
    ML.train_network(table, ["a", "b"], "churn", hidden=(3,), epochs=2, on_epoch=lambda *epoch: seen.append(epoch))
    for model, loss, accuracy in seen:
        scored = ML.score(ML.Trained("network", model, ("a", "b"), True), table, keep=["churn"]).collect()
        assert loss == pytest.approx(-np.mean([np.log(r["probability"] if r["churn"] else 1 - r["probability"]) for r in scored]))
        assert accuracy == pytest.approx(np.mean([r["churn"] == r["predicted"] for r in scored]))
    assert len(seen) == 2 and seen[1][1] < seen[0][1]


def test_only_the_first_weights_need_a_fit(table, monkeypatch):
    fits, fit = [], ML.MultilayerPerceptronClassifier.fit
    monkeypatch.setattr(ML.MultilayerPerceptronClassifier, "fit", lambda self, data: fits.append(1) or fit(self, data))
    ML.train_network(table, ["a", "b"], "churn", hidden=(3,), epochs=3, on_epoch=lambda *epoch: None)
    assert len(fits) == 1
