"""Reproducible sampling: exact stratified splits and class weights."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.ordering import order_statistics

SPLIT_SALT = "stratified-split"


def largest_remainder(counts: dict[int, int], total: int) -> dict[int, int]:
    """Share ``total`` between classes in proportion to ``counts``; ties go to the smaller class."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    exact = {c: total * k / n for c, k in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def split_key(key: str, seed: int = 42) -> F.Column:
    """Seeded 64-bit hash of the row key, salted apart from the label noise."""
    return F.xxhash64(F.lit(SPLIT_SALT), F.lit(seed), F.col(key))


def stratified_split(
    df: DataFrame, label: str, key: str, test_size: float = 0.2, seed: int = 42, side_col: str = "side"
) -> DataFrame:
    """Tag each row 'train' or 'test'; the test side holds ``ceil(test_size * n)`` rows.

    Per class, the test rows are those with the smallest seeded hash of ``key``
    (ties by ``key``). The cut-off hash of each class is an exact order statistic,
    so no row-level window or sort is needed and the result does not depend on
    partitioning. Pass a staged table: it is scanned a few times.
    """
    counts = {int(r[label]): int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    quotas = largest_remainder(counts, math.ceil(test_size * n))
    h = split_key(key, seed)
    hashed = df.withColumn("_lw_h", h)
    per_class = hashed.select(
        key, label, "_lw_h", *[F.when(F.col(label) == c, F.col("_lw_h")).alias(f"_lw_h{c}") for c in counts]
    )
    wanted = {f"_lw_h{c}": [quotas[c] - 1] for c in counts if quotas[c] > 0}
    cut = order_statistics(per_class, wanted, counts={f"_lw_h{c}": counts[c] for c in counts}) if wanted else {}
    test = F.lit(False)
    for c in counts:
        if quotas[c] <= 0:
            continue
        v = cut[f"_lw_h{c}"][0]
        in_class = F.col(label) == c
        stats = per_class.agg(
            F.count_if(in_class & (F.col("_lw_h") < F.lit(v))).alias("below"),
            F.count_if(in_class & (F.col("_lw_h") == F.lit(v))).alias("ties"),
        ).first()
        need = quotas[c] - int(stats["below"])
        tie = in_class & (F.col("_lw_h") == F.lit(v))
        if need >= int(stats["ties"]):
            chosen = tie
        else:
            ties = per_class.where(tie).select(key)
            last = order_statistics(ties, {key: [need - 1]})[key][0]
            chosen = tie & (F.col(key) <= F.lit(last))
        test = test | (in_class & (F.col("_lw_h") < F.lit(v))) | chosen
    return hashed.withColumn(side_col, F.when(test, F.lit("test")).otherwise(F.lit("train"))).drop("_lw_h")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: rows, balanced weight ``n / (k n_c)`` and the positive-ratio weight."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows")).collect()
    by = {int(r[label]): int(r["n_rows"]) for r in counts}
    n, k = sum(by.values()), len(by)
    pos, neg = by.get(1, 0), by.get(0, 0)
    rows = []
    for c, nc in sorted(by.items()):
        ratio = (neg / pos if pos else 1.0) if c == 1 else 1.0
        rows.append((c, nc, n / (k * nc), float(ratio)))
    return df.sparkSession.createDataFrame(rows, f"{label} int, n_rows bigint, balanced double, pos_ratio double")


def weight_column(df: DataFrame, label: str, mode: str = "balanced", rows: str | None = None) -> F.Column:
    """Per-row training weight from the class counts of ``df`` ('balanced' or 'pos_ratio').

    Where a row of ``df`` stands for several, ``rows`` names the column with their number.
    """
    size = F.sum(rows) if rows else F.count(F.lit(1))
    counts = {int(r[label]): int(r["n"]) for r in df.groupBy(label).agg(size.alias("n")).collect()}
    n, k = sum(counts.values()), len(counts)
    if mode == "balanced":
        expr = None
        for c, nc in counts.items():
            w = F.lit(n / (k * nc))
            expr = F.when(F.col(label) == c, w) if expr is None else expr.when(F.col(label) == c, w)
        return expr.otherwise(F.lit(1.0)) if expr is not None else F.lit(1.0)
    pos, neg = counts.get(1, 0), counts.get(0, 0)
    ratio = neg / pos if pos else 1.0
    return F.when(F.col(label) == 1, F.lit(float(ratio))).otherwise(F.lit(1.0))
