"""Reports on renewals: agents' lapses against what their policies let expect, a forecast of lapses, and the reasons behind scores."""

from __future__ import annotations

from collections.abc import Sequence
from math import factorial

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.operators import models as ML
from lapsewise.plans.renewal_model import FEATURES, LABEL, TEST_FROM, open_renewals, saved_model
from lapsewise.plans.renewals import decided_policies, renewal_feature_table
from lapsewise.session import stage

SEGMENT = ("end_year", "city_tier", "family_floater_flag", "has_claims")


def agent_lapse_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lapses of each agent's policies beside those expected if every policy lapsed at the rate of its segment.

    A segment is a year of end, city tier, family cover or not, and claims or none; its rate is taken over all agents.
    """
    rows = decided_policies(spark, data_dir).withColumns({"end_year": F.year("policy_end"), "has_claims": F.col("n_claims") > 0})
    groups = stage(rows.groupBy("agent", *SEGMENT).agg(F.count("*").alias("n"), F.sum(LABEL).alias("lapsed")), "agent-segments")
    # At most twelve rows for each calendar year.
    rates = F.broadcast(groups.groupBy(*SEGMENT).agg((F.sum("lapsed") / F.sum("n")).alias("rate")))
    by_agent = groups.join(rates, list(SEGMENT)).groupBy("agent").agg(
        F.sum("n").alias("n_policies"), F.sum("lapsed").alias("n_lapsed"), F.sum(F.col("n") * F.col("rate")).alias("expected_lapses"),
        F.sqrt(F.sum(F.col("n") * F.col("rate") * (1 - F.col("rate")))).alias("chance_spread"))
    return by_agent.select("agent", "n_policies", "n_lapsed", "expected_lapses",
                           F.try_divide("n_lapsed", "expected_lapses").alias("lapse_ratio"), "chance_spread")


def fit_correction(scored: DataFrame, label: str) -> IsotonicRegressionModel:
    """The non-decreasing function from ``probability`` to the observed rate of ``label`` with the smallest squared error."""
    rates = scored.groupBy("probability").agg(F.avg(label).alias("rate"), F.count("*").cast("double").alias("n"))
    return IsotonicRegression(featuresCol="probability", labelCol="rate", weightCol="n", predictionCol="corrected").fit(rates)


def lapse_forecast_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected lapses among the undecided policies, and the insured sum that goes with them, by month of the policies' end.

    The model weighs lapses up, so its probabilities are first corrected on the policies that tested it.
    """
    preparation, trained = saved_model(spark, data_dir)
    test = renewal_feature_table(spark, data_dir).where(F.col("policy_end") >= TEST_FROM)
    correction = fit_correction(ML.score(trained, preparation.apply(test), keep=[LABEL]), LABEL)
    rows = stage(open_renewals(spark, data_dir), "open-renewals").withColumns({
        "month": F.trunc("policy_end", "month"), "insured": F.coalesce("sum_insured", F.lit(0.0))})
    scored = correction.transform(ML.score(trained, preparation.apply(rows), keep=["month", "insured"]))
    return scored.groupBy("month").agg(
        F.count("*").alias("n_policies"), F.sum("corrected").alias("expected_lapses"), F.sum("insured").alias("sum_insured"),
        F.sum(F.col("corrected") * F.col("insured")).alias("expected_sum_lost"))


def explain_scores(trained: ML.Trained, prepared: DataFrame, key: str) -> DataFrame:
    """How much each feature moves a row's probability away from that of a row whose features are all 0.

    These are Shapley values: the change when the feature switches from 0 to its value, averaged over all orders of switching. The model is asked
    once for every subset of switched features, so this suits models with few features; and once for all rows whose features lie in the same
    bins, because it gives them the same score. Returns ``key, feature, deviation, contribution, reason_rank, probability,
    base_probability``; the features of ``prepared`` must be standardised.
    """
    features: Sequence[str] = trained.features
    count = len(features)
    deviations = F.array(*features).alias("deviations")
    rows = stage(ML.binned(trained, prepared).select(key, deviations, F.array(*ML.bin_columns(trained)).alias("cell")).distinct(), "explained-rows")
    subsets = rows.groupBy("cell").agg(F.min("deviations").alias("own")).withColumn("subset", F.explode(F.sequence(F.lit(0), F.lit(2**count - 1))))
    switched = subsets.withColumns({
        name: F.when(F.col("subset").bitwiseAND(F.lit(1 << i)) != 0, F.col("own")[i]).otherwise(0.0) for i, name in enumerate(features)})
    scores = ML.score(trained, switched, keep=["cell", "subset"]).groupBy("cell").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("subset", "probability"))), lambda s: s.probability).alias("p"))

    def contribution(i: int) -> str:
        without = [s for s in range(2**count) if not s >> i & 1]
        orders = {s: factorial(s.bit_count()) * factorial(count - 1 - s.bit_count()) for s in without}
        return f"({' + '.join(f'{n} * (p[{s | 1 << i}] - p[{s}])' for s, n in orders.items())}) / {factorial(count)}"

    changes = stage(scores.select("cell", F.array(*(F.expr(contribution(i)) for i in range(count))).alias("changes"),
                                  F.col("p")[2**count - 1].alias("probability"), F.col("p")[0].alias("base_probability")), "cell-reasons")
    reasons = F.array(*(F.struct((-F.col("changes")[i]).alias("down"), F.lit(name).alias("feature"), F.col("deviations")[i].alias("deviation"))
                        for i, name in enumerate(features)))
    ranked = rows.join(changes, "cell").select(key, "probability", "base_probability", F.posexplode(F.array_sort(reasons)).alias("place", "reason"))
    return ranked.select(key, "reason.feature", "reason.deviation", (0 - F.col("reason.down")).alias("contribution"),
                         (F.col("place") + 1).alias("reason_rank"), "probability", "base_probability")


def renewal_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature adds to the predicted lapse of every undecided policy, the strongest reason first."""
    preparation, trained = saved_model(spark, data_dir)
    return explain_scores(trained, preparation.apply(open_renewals(spark, data_dir)), "policy_id")
