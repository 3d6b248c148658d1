"""Edge cases of the column functions and operators, and brute-force checks of the
distributed ordering primitives."""

import math
import random

import pytest
from pyspark.sql import functions as F

from lapsewise.functions import normalize_name, to_binary, to_number
from lapsewise.functions.text import normalize_name_py
from lapsewise.operators import metrics as M
from lapsewise.operators.align import attach_group_count, cyclic_align
from lapsewise.operators.cleaning import clean_table, column_medians, column_modes, minmax_scale, standard_scale
from lapsewise.operators.ordering import exact_percentiles, order_statistics, running_totals, with_position
from lapsewise.operators.profile import numeric_summary
from lapsewise.operators.sampling import class_weights, largest_remainder, stratified_split


def col_values(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_normalize_names(spark):
    df = col_values(spark, [" Monthly  Premium (INR) ", "PremiumPrice", "\tCity Name "])
    got = df.select(normalize_name("x", True).alias("s"), normalize_name("x", False).alias("l")).collect()
    assert [r["s"] for r in got] == ["monthly_premium_inr", "premiumprice", "city_name"]
    assert got[0]["l"] == "monthly_premium_(inr)"
    assert normalize_name_py(" Monthly  Premium (INR) ") == "monthly_premium_inr"


def test_to_number(spark):
    df = col_values(spark, [" 1 ", "1e3", "1,000", "1d", "nan", "", None, "-1", "2.0", "1.234e+03", ".5"])
    assert [r[0] for r in df.select(to_number("x")).collect()] == [1, 1000, 0, 0, 0, 0, 0, -1, 2, 1234, 0.5]


def test_to_binary(spark):
    df = col_values(spark, [" YES ", "False", "2", "y", None, "\ttrue", "No"])
    assert [r[0] for r in df.select(to_binary("x")).collect()] == [1, 0, 2, 0, 0, 1, 0]


def test_group_count_tiers(spark):
    rows = [("a",)] * 2 + [("b",)] * 3 + [("c",)] * 10 + [("d",)] * 11 + [(None,)]
    df = spark.createDataFrame([(i, c) for i, (c,) in enumerate(rows)], "row_no long, city string")
    got = {r["city"]: r["n"] for r in attach_group_count(df, "city", "n", salt_col="row_no").collect()}
    assert got == {"a": 2, "b": 3, "c": 10, "d": 11, None: 1}


def test_group_count_salted_path(spark):
    # a hot key with a third of the rows, forced through the salted shuffle join
    spark.conf.set("lapsewise.broadcast.maxRows", "1")
    try:
        keys = ["hot"] * 300 + [f"k{i % 50}" for i in range(600)] + [None] * 7
        df = spark.createDataFrame(list(enumerate(keys)), "row_no long, k string")
        got = attach_group_count(df, "k", "n", salt_col="row_no").collect()
    finally:
        spark.conf.unset("lapsewise.broadcast.maxRows")
    assert len(got) == 907
    assert {r["n"] for r in got if r["k"] is None} == {7}
    assert {r["n"] for r in got if r["k"] == "hot"} == {300}
    assert {r["n"] for r in got if r["k"] not in ("hot", None)} == {12}


def test_cyclic_align(spark):
    base = spark.createDataFrame([(i, i) for i in range(5)], "row_no long, position long")
    side = spark.createDataFrame([(0, "x"), (1, "y")], "position long, v string")
    got = [r["v"] for r in cyclic_align(base, side, 2).orderBy("row_no").collect()]
    assert got == ["x", "y", "x", "y", "x"]
    with pytest.raises(ValueError):
        cyclic_align(base, side, 0)


def test_with_position_matches_sorting(spark):
    rng = random.Random(7)
    keys = rng.sample(range(10**9), 3000)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(7)
    out, n = with_position(df, "k", n_buckets=16)
    assert n == 3000
    got = {r["k"]: r["position"] for r in out.collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


def test_with_position_on_text(spark):
    words = [f"w{i:04d}" for i in range(500)]
    random.Random(3).shuffle(words)
    out, n = with_position(spark.createDataFrame([(w,) for w in words], "w string"), "w", n_buckets=5)
    assert n == 500 and {r["w"]: r["position"] for r in out.collect()} == {w: i for i, w in enumerate(sorted(words))}


def test_running_totals_brute_force(spark):
    rng = random.Random(11)
    rows = [(float(i) + rng.random(), rng.randint(0, 5)) for i in range(800)]
    df = spark.createDataFrame(rows, "s double, v long")
    out, totals = running_totals(df, "s", ["v"], n_buckets=9)
    got = {r["s"]: r["before_v"] for r in out.collect()}
    acc, want = 0, {}
    for s, v in sorted(rows):
        want[s] = acc
        acc += v
    assert got == want and totals["v"] == acc


def test_order_statistics_narrowing(spark):
    rng = random.Random(5)
    vals = [rng.gauss(0, 1) for _ in range(5000)] + [0.25] * 700  # many ties too
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    ranks = [0, 1, 2499, 2850, 4999, 5699]
    got = order_statistics(df, {"x": ranks}, cap=50)["x"]
    s = sorted(vals)
    assert got == [s[k] for k in ranks]


def test_order_statistics_between_heavy_neighbours(spark):
    half = spark.range(200_002).select((F.col("id") % 2).cast("double").alias("x"))
    assert exact_percentiles(half, ["x"], 0.5) == {"x": 0.5}
    values = [1.0] * 40 + [2.0] * 41 + [float(v) for v in range(3, 30)] + [30.0] * 60
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert order_statistics(df, {"x": range(-1, len(values) + 1)}, cap=5)["x"] == [None, *values, None]


def test_exact_percentiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (10.0,)], "x double")
    assert exact_percentiles(df, ["x"], 0.9)["x"] == pytest.approx(7.6)
    assert exact_percentiles(df, ["x"], 0.5)["x"] == 3.0
    s = numeric_summary(df, "x")
    assert (s["mean"], round(s["std"], 6), s["quantile"]) == (4.0, 3.162278, pytest.approx(7.6))
    empty = spark.createDataFrame([], "x double")
    assert numeric_summary(empty, "x") == {"n": 0, "mean": 0.0, "std": 0.0, "quantile": 0.0}


def test_medians_and_modes(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a"), (None, None)], "x double, t string")
    assert column_medians(df, ["x"]) == {"x": 2.5}
    assert column_modes(df, ["t"]) == {"t": "a"}
    nulls = spark.createDataFrame([(None, None)], "x double, t string")
    assert column_medians(nulls, ["x"]) == {"x": None}
    assert column_modes(nulls, ["t"]) == {"t": None}


def test_clean_table_mean_after_dedup(spark):
    df = spark.createDataFrame([(0, 1.0), (1, 1.0), (2, 4.0), (3, None)], "row_no long, x double")
    res = clean_table(df, "row_no", ["x"], [])
    assert sorted(r["x"] for r in res.table.collect()) == [1.0, 2.5, 4.0]
    assert (res.rows_before, res.rows_after, res.strategies["x"]) == (4, 3, "mean")


def test_scalers(spark):
    df = spark.createDataFrame([(10.0, 5.0), (20.0, 5.0), (0.0, 5.0)], "x double, c double")
    mm, _ = minmax_scale(df, ["x", "c"])
    assert [(r["x"], r["c"]) for r in mm.collect()] == [(0.5, 0.0), (1.0, 0.0), (0.0, 0.0)]
    df2 = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "x double, c double")
    ss, _ = standard_scale(df2, ["x", "c"])
    got = [(round(r["x"], 6), r["c"]) for r in ss.collect()]
    assert got == [(-1.224745, 0.0), (0.0, 0.0), (1.224745, 0.0)]


def test_stratified_split_quotas(spark):
    df = spark.createDataFrame([(i, 1 if i < 5 else 0) for i in range(15)], "row_no long, churn int")
    out = stratified_split(df, "churn", "row_no").collect()
    test = [r for r in out if r["side"] == "test"]
    assert len(out) == 15 and len(test) == 3
    assert sorted(r["churn"] for r in test) == [0, 0, 1]
    again = {r["row_no"]: r["side"] for r in stratified_split(df.repartition(4), "churn", "row_no").collect()}
    assert again == {r["row_no"]: r["side"] for r in out}
    assert largest_remainder({0: 1, 1: 1}, 1) == {0: 1, 1: 0}


def test_class_weights(spark):
    df = spark.createDataFrame([(1 if i < 5 else 0,) for i in range(15)], "churn int")
    got = {r["churn"]: (r["balanced"], r["pos_ratio"]) for r in class_weights(df, "churn").collect()}
    assert got == {0: (0.75, 1.0), 1: (1.5, 2.0)}


@pytest.fixture()
def scored(spark):
    rows = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.5), (0, 0.3), (0, 0.1)]
    return spark.createDataFrame(rows, "label int, score double")


def test_confusion_and_metrics(scored):
    ge = {(r["label"], r["predicted"]): r["n_rows"]
          for r in M.confusion_counts(scored.withColumn("p", (F.col("score") >= 0.5).cast("int")), "label", "p").collect()}
    assert ge == {(1, 1): 3, (0, 1): 1, (1, 0): 0, (0, 0): 2}
    gt = M.threshold_metrics(scored.withColumn("p", (F.col("score") > 0.5).cast("int")), "label", "p").first()
    assert gt["accuracy"] == pytest.approx(4 / 6) and gt["precision"] == pytest.approx(2 / 3)
    assert gt["recall"] == pytest.approx(2 / 3)


def test_auc_roc_logloss(scored):
    n_pos, n_neg, auc = M.roc_auc(scored, "label", "score")
    assert (n_pos, n_neg) == (3, 3) and auc == pytest.approx(0.833333, abs=1e-6)
    assert M.approx_roc_auc(scored, "label", "score")[2] == pytest.approx(auc, abs=0.005)
    assert M.log_loss(scored, "label", "score").first()["log_loss"] == pytest.approx(0.515521, abs=1e-6)
    pts = [(r["fpr"], r["tpr"]) for r in M.roc_curve(scored, "label", "score").orderBy("point").collect()]
    assert pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0)
    one_class = scored.where("label = 1")
    assert M.roc_auc(one_class, "label", "score")[2] is None


def test_roc_curve_brute_force(spark):
    rng = random.Random(2)
    rows = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(400)]
    df = spark.createDataFrame(rows, "label int, score double")
    got = [(r["threshold"], r["fpr"], r["tpr"]) for r in M.roc_curve(df, "label", "score").orderBy("point").collect()]
    P = sum(l for l, _ in rows)
    N = len(rows) - P
    ths = sorted({s for _, s in rows}, reverse=True)
    tps = [sum(1 for l, s in rows if l == 1 and s >= t) for t in ths]
    fps = [sum(1 for l, s in rows if l == 0 and s >= t) for t in ths]
    keep = [0] + [i for i in range(1, len(ths) - 1)
                  if tps[i + 1] - 2 * tps[i] + tps[i - 1] != 0 or fps[i + 1] - 2 * fps[i] + fps[i - 1] != 0] + [len(ths) - 1]
    want = [(None, 0.0, 0.0)] + [(ths[i], fps[i] / N, tps[i] / P) for i in keep]
    assert len(got) == len(want)
    for (a, b, c), (x, y, z) in zip(got, want):
        assert a == x and math.isclose(b, y) and math.isclose(c, z)


def test_infer_numeric_vote(spark):
    from lapsewise.operators.profile import infer_numeric

    four_of_five = col_values(spark, ["1", "2", "3", "4", "x"])
    out, shares = infer_numeric(four_of_five)
    assert shares["x"] == 0.8 and out.schema["x"].dataType.simpleString() == "string"
    five_of_six = col_values(spark, ["1", "2", "3", "4", "5", ""])
    out, _ = infer_numeric(five_of_six)
    assert out.schema["x"].dataType.simpleString() == "double"
    assert [r[0] for r in out.collect()] == [1.0, 2.0, 3.0, 4.0, 5.0, None]


def test_attach_summary(spark):
    from lapsewise.operators.align import attach_summary

    df = col_values(spark, ["a", "b"])
    got = attach_summary(df, {"mean": 4.0, "std": 1.5, "p90": 7.6}).collect()
    assert [tuple(r)[1:] for r in got] == [(4.0, 1.5, 7.6)] * 2


def test_zip_columns_and_clip_lower(spark):
    from lapsewise.functions import clip_lower
    from lapsewise.operators.align import zip_columns

    left = spark.createDataFrame([(0, 1.0), (1, -5.0), (2, None)], "row_id long, a double")
    right = spark.createDataFrame([(2, "z"), (0, "x"), (1, "y")], "row_id long, b string")
    got = zip_columns(left, right).select(clip_lower(F.col("a"), 0.0), "b").orderBy("b").collect()
    assert [tuple(r) for r in got] == [(1.0, "x"), (0.0, "y"), (None, "z")]
