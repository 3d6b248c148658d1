"""Evaluation of binary scores: confusion counts, threshold metrics, ROC, AUC, log loss.

Exact ROC and AUC group rows by distinct score, then take running sums over the
score order with the bucketed prefix sums of ``ordering`` (no single-task window).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.ordering import _numeric_buckets, grouped_totals, running_totals, with_position
from lapsewise.session import stage

EPS = 1e-15


def confusion_counts(scored: DataFrame, label: str, predicted: str) -> DataFrame:
    """Rows per (label, predicted) for labels and predictions in {0, 1}; empty cells are 0."""
    spark = scored.sparkSession
    grid = spark.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "label int, predicted int")
    counts = scored.groupBy(F.col(label).cast("int").alias("label"), F.col(predicted).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return grid.join(counts, ["label", "predicted"], "left").select(
        "label", "predicted", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def threshold_metrics(scored: DataFrame, label: str, predicted: str, group: str | Sequence[str] | None = None) -> DataFrame:
    """Accuracy and positive-class precision, recall and F1, of all rows or within each group; 0 on a zero divisor."""
    y, p = F.col(label), F.col(predicted)
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    ]
    groups = [group] if isinstance(group, str) else group or []
    agg = scored.groupBy(*groups).agg(*aggs)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return agg.select(
        *groups,
        F.col("n_rows").cast("long"),
        _ratio(tp + tn, F.col("n_rows")).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"),
    )


def score_groups(scored: DataFrame, label: str, score: str) -> DataFrame:
    """One row per distinct score with its positive and negative row counts (staged)."""
    g = scored.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) != 1).cast("long").alias("neg"),
    )
    return stage(g, "score-groups")


def roc_auc(scored: DataFrame, label: str, score: str) -> tuple[int, int, float | None]:
    """Exact area under the ROC curve, ties counted half; None when a class is absent."""
    g = score_groups(scored, label, score)
    ranked, totals = running_totals(g, "score", ["neg", "pos"])
    n_pos, n_neg = int(totals["pos"]), int(totals["neg"])
    if n_pos == 0 or n_neg == 0:
        return n_pos, n_neg, None
    wins = ranked.agg(
        F.sum(F.col("pos").cast("double") * (F.col("before_neg").cast("double") + F.col("neg") * F.lit(0.5)))
    ).first()[0]
    return n_pos, n_neg, float(wins) / (float(n_pos) * float(n_neg))


def roc_auc_by_group(scored: DataFrame, label: str, score: str, groups: Sequence[str]) -> DataFrame:
    """Exact area under the ROC curve within each group, ties counted half: the group columns and ``roc_auc``, null when a class is absent.

    One pass serves all groups, however many there are. Group columns must not be null.
    """
    pairs = stage(scored.groupBy(*groups, F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")), "score-groups")
    wins = F.sum(F.col("pos").cast("double") * (F.col("before_neg") + F.col("neg") / 2))
    possible = F.sum("pos").cast("double") * F.sum("neg")
    return grouped_totals(pairs, groups, "score", ["neg"]).groupBy(*groups).agg(F.when(possible > 0, wins / possible).alias("roc_auc"))


def roc_curve(scored: DataFrame, label: str, score: str) -> DataFrame:
    """ROC corners from (0, 0): one candidate per distinct score, highest first, with
    intermediate collinear points dropped."""
    spark = scored.sparkSession
    g = score_groups(scored, label, score).withColumn("one", F.lit(1).cast("long"))
    ranked, totals = running_totals(g, "score", ["neg", "pos", "one"])
    n_pos, n_neg, m = int(totals["pos"]), int(totals["neg"]), int(totals["one"])
    cand = stage(
        ranked.select(
            "score",
            (F.lit(m - 1) - F.col("before_one")).cast("long").alias("i"),
            (F.lit(n_pos) - F.col("before_pos")).cast("long").alias("tps"),
            (F.lit(n_neg) - F.col("before_neg")).cast("long").alias("fps"),
        ),
        "roc-candidates",
    )
    prev = cand.select((F.col("i") + 1).alias("i"), F.col("tps").alias("tp_prev"), F.col("fps").alias("fp_prev"))
    nxt = cand.select((F.col("i") - 1).alias("i"), F.col("tps").alias("tp_next"), F.col("fps").alias("fp_next"))
    joined = cand.join(prev, "i", "left").join(nxt, "i", "left")
    d2_tp = F.col("tp_next") - F.lit(2) * F.col("tps") + F.col("tp_prev")
    d2_fp = F.col("fp_next") - F.lit(2) * F.col("fps") + F.col("fp_prev")
    keep = (F.col("i") == 0) | (F.col("i") == m - 1) | (d2_tp != 0) | (d2_fp != 0)
    kept = joined.where(keep).select("i", "score", "tps", "fps")
    numbered, _ = with_position(kept, "i", out="_lw_p")
    def rate(c: str, n: int) -> F.Column:
        return (F.col(c) / F.lit(n)) if n else F.lit(None).cast("double")

    points = numbered.select(
        (F.col("_lw_p") + 1).cast("int").alias("point"),
        F.col("score").alias("threshold"),
        rate("fps", n_neg).alias("fpr"),
        rate("tps", n_pos).alias("tpr"),
    )
    origin = spark.createDataFrame(
        [(0, None, 0.0 if n_neg else None, 0.0 if n_pos else None)],
        "point int, threshold double, fpr double, tpr double",
    )
    return origin.unionByName(points)


def approx_roc_auc(scored: DataFrame, label: str, score: str, bins: int = 1000) -> tuple[int, int, float | None]:
    """AUC from at most ``bins`` quantile bins of the score (one percentile pass, one count pass).

    Pairs falling in the same bin count half, so the error is at most half the share
    of positive-negative pairs sharing a bin.
    """
    keyed = scored.select(F.col(score).cast("double").alias("score"), F.col(label).alias("label"))
    b = _numeric_buckets(keyed, "score", bins)
    rows = b.groupBy("_lw_bucket").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg")
    ).collect()
    rows.sort(key=lambda r: r["_lw_bucket"])
    n_pos = sum(int(r["pos"]) for r in rows)
    n_neg = sum(int(r["neg"]) for r in rows)
    if n_pos == 0 or n_neg == 0:
        return n_pos, n_neg, None
    below, wins = 0, 0.0
    for r in rows:
        wins += r["pos"] * (below + 0.5 * r["neg"])
        below += r["neg"]
    return n_pos, n_neg, wins / (n_pos * n_neg)


def cross_entropy(label: str, prob: str) -> F.Column:
    """Per-row binary cross-entropy with the probability clipped to [1e-15, 1 - 1e-15]."""
    p = F.least(F.greatest(F.col(prob).cast("double"), F.lit(EPS)), F.lit(1.0 - EPS))
    y = F.col(label).cast("double")
    return -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))


def log_loss(scored: DataFrame, label: str, prob: str, group: str | None = None) -> DataFrame:
    """Mean binary cross-entropy with the probability clipped to [1e-15, 1 - 1e-15]."""
    term = cross_entropy(label, prob)
    aggs = [F.count(F.lit(1)).cast("long").alias("n_rows"), F.avg(term).alias("log_loss")]
    return scored.groupBy(group).agg(*aggs) if group else scored.agg(*aggs)
