"""Evaluation jobs on a fixed score (1 / policy_duration against the churn label), and
approximate statistics for very large registers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.text import normalize_category
from lapsewise.operators import metrics as M
from lapsewise.plans.features import LABEL, feature_base, feature_table, with_risk_score
from lapsewise.plans.workbooks import approx_deciles
from lapsewise.session import stage
from lapsewise.sources.tables import read_table


def fixed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature-table row with label = churnlabel and score = 1 / policy_duration."""
    ft = feature_table(spark, data_dir)
    return stage(
        ft.select("row_no", F.col(LABEL).alias("label"), (F.lit(1.0) / F.col("policy_duration")).alias("score")),
        "fixed-scores",
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the fixed score at the '>= 0.5' and '> 0.5' cut rules."""
    s = fixed_scores(spark, data_dir)
    ge = M.confusion_counts(s.withColumn("p", (F.col("score") >= 0.5).cast("int")), "label", "p")
    gt = M.confusion_counts(s.withColumn("p", (F.col("score") > 0.5).cast("int")), "label", "p")
    return ge.select(F.lit("ge").alias("rule"), "*").unionByName(gt.select(F.lit("gt").alias("rule"), "*"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and positive-class precision, recall and F1 of the fixed score cut above 0.5."""
    s = fixed_scores(spark, data_dir).withColumn("p", (F.col("score") > 0.5).cast("int"))
    return M.threshold_metrics(s, "label", "p")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC corners of the fixed score."""
    return M.roc_curve(fixed_scores(spark, data_dir), "label", "score")


def _auc_frame(spark, n_pos, n_neg, auc) -> DataFrame:
    return spark.createDataFrame([(n_pos, n_neg, auc)], "n_pos bigint, n_neg bigint, auc double")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the fixed score, ties counted half."""
    return _auc_frame(spark, *M.roc_auc(fixed_scores(spark, data_dir), "label", "score"))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the fixed score from 1,000 quantile bins."""
    return _auc_frame(spark, *M.approx_roc_auc(fixed_scores(spark, data_dir), "label", "score"))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean binary cross-entropy of the fixed score read as a probability."""
    return M.log_loss(fixed_scores(spark, data_dir), "label", "score")


def _noisy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    base = feature_base(spark, data_dir)
    scored = with_risk_score(base.table)
    return scored.select((F.col("risk_score") + F.col("noise")).alias("noisy_score"))


def approx_median_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of the noisy risk score (rank error within 0.1%), and rows above it."""
    scores = _noisy_scores(spark, data_dir)
    row = scores.agg(
        F.percentile_approx("noisy_score", 0.5, 10000).alias("m"), F.count(F.lit(1)).alias("n")
    ).first()
    m = row["m"]
    above = scores.agg(F.count_if(F.col("noisy_score") > F.lit(m)).alias("a")).first()["a"]
    return spark.createDataFrame(
        [(int(row["n"]), float(m) if m is not None else None, int(above))],
        "n_rows bigint, median_approx double, n_above bigint",
    )


def approx_risk_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the noisy risk score."""
    return approx_deciles(_noisy_scores(spark, data_dir), "noisy_score", "n_rows")


def approx_distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct normalised cities and holder codes (HyperLogLog, 2% error)."""
    holders = read_table(spark, data_dir, "policyholders").select("city", "holder_ref")
    return holders.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.approx_count_distinct(normalize_category("city"), 0.02).cast("long").alias("distinct_cities"),
        F.approx_count_distinct("holder_ref", 0.02).cast("long").alias("distinct_holders"),
    )
