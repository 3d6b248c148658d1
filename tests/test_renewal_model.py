"""The renewal model: what it learns from, that it outlives its session, and drift against plain Python."""

import bisect
import os
import subprocess
import sys
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from lapsewise.operators.metrics import roc_auc_by_group
from lapsewise.operators.preparation import Preparation, fit_preparation
from lapsewise.plans import renewal_model
from lapsewise.plans.renewals import renewal_feature_table
from lapsewise.session import output_path
from lapsewise.sources.tables import read_table

ROUNDS = 5


def test_preparation_is_fitted_on_the_training_table(spark, tmp_dir):
    train = spark.createDataFrame([(1.0, "b", 5), (3.0, "a", 5), (None, "b", 5), (float("nan"), None, 5)], "x double, c string, k int")
    other = spark.createDataFrame([(2.0, "b", 7, 1), (None, None, None, 2), (4.0, "new", 5, 3)], "x double, c string, k int, id int")
    fitted = fit_preparation(train, ["x", "c", "k"])
    assert fitted.fills == {"x": 2.0, "c": "b", "k": 5.0}
    deviation = 0.5 ** 0.5
    want = [(0.0, 0.25 / (0.1875 ** 0.5), 0.0, 1), (0.0, 0.25 / (0.1875 ** 0.5), 0.0, 2), (2 / deviation, 0.25 / (0.1875 ** 0.5), 0.0, 3)]
    fitted.save(spark, f"{tmp_dir}/saved")
    for preparation in (fitted, Preparation.load(spark, f"{tmp_dir}/saved")):
        got = [tuple(r) for r in preparation.apply(other).orderBy("id").collect()]
        assert got == [pytest.approx(w) for w in want]


def test_model_ignores_test_rows(spark, odd):
    table = renewal_feature_table(spark, odd)
    train = table.where(F.col("policy_end") < renewal_model.TEST_FROM)
    changed = table.where(F.col("policy_end") >= renewal_model.TEST_FROM).withColumns({"churn": 1 - F.col("churn"), "sum_insured": F.lit(1e9)}).union(train)
    scores = []
    for source in (table, changed.select(table.columns)):
        preparation, trained = renewal_model.train_model(source.where(F.col("policy_end") < renewal_model.TEST_FROM), ROUNDS)
        rows = renewal_model.ML.score(trained, preparation.apply(table), keep=["policy_id"]).collect()
        scores.append({r["policy_id"]: r["probability"] for r in rows})
    assert scores[0] == pytest.approx(scores[1])


def test_training_report(spark, odd):
    got = renewal_model.train_renewal_churn(spark, odd, rounds=ROUNDS).collect()
    table = renewal_feature_table(spark, odd)
    preparation, trained = renewal_model.load_model(spark, odd)
    test = table.where(F.col("policy_end") >= renewal_model.TEST_FROM)
    rows = sorted((-r["probability"], r["policy_id"], r["churn"]) for r in renewal_model.ML.score(trained, preparation.apply(test), keep=["policy_id", "churn"]).collect())
    assert len(got) == 1 and (got[0]["n_train"], got[0]["n_test"]) == (table.count() - len(rows), len(rows))
    pos, neg = [-p for p, _, y in rows if y], [-p for p, _, y in rows if not y]
    auc = sum((p > n) + (p == n) / 2 for p in pos for n in neg) / len(pos) / len(neg)
    top = [y for _, _, y in rows[:-(-len(rows) // 10)]]
    hits = sum(p > 0.5 for p in pos)
    wrong = sum(p > 0.5 for p in neg)
    assert tuple(got[0])[2:] == pytest.approx((
        (hits + len(neg) - wrong) / len(rows), hits / (hits + wrong) if hits + wrong else 0, hits / len(pos),
        2 * hits / (hits + wrong + len(pos)), auc, len(pos) / len(rows), sum(top) / len(top)))
    with pytest.raises(ValueError):
        renewal_model.train_renewal_churn(spark, odd, test_from=date(2100, 1, 1))


def test_another_session_scores_without_training(spark, odd):
    if renewal_model.load_model(spark, odd) is None:
        renewal_model.train_renewal_churn(spark, odd, rounds=ROUNDS)
    code = f"""
from pyspark.sql import SparkSession
from lapsewise.plans import renewal_model
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.checkpoint.dir", {output_path(spark, "other-session")!r}).config("lapsewise.output.dir", {output_path(spark, "")!r}).getOrCreate())
renewal_model.ML.train_boosted = renewal_model.fit_preparation = None
print("scored", renewal_model.score_open_renewals(spark, {odd!r}).count())"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    ran = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, cwd=root, timeout=300,
                         env={k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK", "SPARK"))})
    policies = read_table(spark, odd, "policies").collect()
    want = {p["policy_id"]: (p["holder_ref"], p["agent"], p["policy_end"]) for p in policies
            if p["policy_end"] and (p["renewal_status"] or "").strip().lower() not in ("lapsed", "renewed")}
    assert f"scored {len(want)}" in ran.stdout, ran.stderr[-2000:]
    got = renewal_model.score_open_renewals(spark, odd).collect()
    assert len(got) == len(want) and {r["policy_id"]: tuple(r)[1:4] for r in got} == want
    assert all(0 <= r["probability"] <= 1 and r["predicted"] == (r["probability"] > 0.5) for r in got)


def largest_distance(one, two):
    one, two = sorted(one), sorted(two)
    return max(abs(bisect.bisect_right(one, x) / len(one) - bisect.bisect_right(two, x) / len(two)) for x in one + two) if one and two else None


def test_drift(spark, odd):
    base, months = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for r in renewal_feature_table(spark, odd).collect():
        for name in ("claim_frequency_ratio", "policy_duration", "no_claim_years", "family_floater_flag", "sum_insured"):
            (months[r["policy_end"].replace(day=1)] if r["policy_end"] >= renewal_model.TEST_FROM else base)[name].append(r[name])
    got = {(r["month"], r["feature"]): tuple(r)[2:] for r in renewal_model.renewal_feature_drift(spark, odd).collect()}
    present = lambda values: [v for v in values if v is not None]
    assert got.keys() == {(m, f) for m, own in months.items() for f in own}
    for (month, name), (n_rows, n_missing, mean, distance) in got.items():
        values = months[month][name]
        own = present(values)
        assert (n_rows, n_missing) == (len(values), len(values) - len(own))
        assert mean == (pytest.approx(sum(own) / len(own)) if own else None)
        assert distance == (pytest.approx(largest_distance(own, present(base[name]))) if own else None)


def test_auc_of_all_groups_at_once(spark):
    import random
    random.seed(5)
    rows = [(g, random.choice("ab"), random.randrange(2) if g else 1, random.randrange(20) / 20) for g in range(6) for _ in range(80)]
    got = {(r["g"], r["h"]): r["roc_auc"] for r in roc_auc_by_group(spark.createDataFrame(rows, "g int, h string, y int, p double"), "y", "p", ["g", "h"]).collect()}
    for (g, h), auc in got.items():
        pos, neg = ([p for a, b, y, p in rows if (a, b) == (g, h) and y == k] for k in (1, 0))
        assert auc == (pytest.approx(sum((p > n) + (p == n) / 2 for p in pos for n in neg) / len(pos) / len(neg)) if pos and neg else None)
    assert len(got) == 12
