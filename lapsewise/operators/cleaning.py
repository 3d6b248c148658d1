"""Imputation, encoding and scaling.

Each operator fits its statistics in one aggregation over all its columns, brings
the handful of scalars to the driver, and applies them as a projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from lapsewise.operators.ordering import exact_percentiles, with_position
from lapsewise.operators.profile import deduplicate, is_missing


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def other_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, NumericType) and f.name not in exclude]


def _value(df: DataFrame, c: str) -> F.Column:
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(col), col)
    return col


def column_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    if not cols:
        return {}
    row = df.agg(*[F.avg(_value(df, c)).alias(c) for c in cols]).first()
    return {c: (None if row[c] is None else float(row[c])) for c in cols}


def column_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for an even count)."""
    return exact_percentiles(df, list(cols), 0.5) if cols else {}


def column_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    """Most frequent non-null value per column, ties to the smallest.

    Distributed: each column is counted by value with a partial aggregation, and
    only the winning value per column reaches the driver.
    """
    if not cols:
        return {}
    parts = []
    for c in cols:
        counted = (
            df.where(F.col(c).isNotNull())
            .groupBy(F.col(c).alias("_lw_v"))
            .agg(F.count(F.lit(1)).alias("_lw_n"))
        )
        top = counted.agg(F.max("_lw_n").alias("_lw_top"))
        best = counted.join(F.broadcast(top), F.col("_lw_n") == F.col("_lw_top")).agg(
            F.min("_lw_v").alias("_lw_v")
        )
        parts.append(best.select(F.lit(c).alias("_lw_c"), F.col("_lw_v").cast("string").alias("_lw_s")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    found = {r["_lw_c"]: r for r in rows.collect()}
    out = {}
    for c in cols:
        r = found.get(c)
        out[c] = None if r is None or r["_lw_s"] is None else r["_lw_s"]
    return out


def fill_columns(df: DataFrame, fills: dict[str, object], cast_double: Sequence[str] = ()) -> DataFrame:
    """Replace missing values by the given fill values (None leaves a column alone)."""
    exprs = []
    for c in df.columns:
        col = _value(df, c) if c in fills else F.col(c)
        if c in cast_double:
            col = col.cast("double")
        v = fills.get(c)
        if v is not None:
            col = F.coalesce(col, F.lit(v).cast(df.schema[c].dataType if c not in cast_double else DoubleType()))
        exprs.append(col.alias(c))
    return df.select(*exprs)


@dataclass
class CleanResult:
    table: DataFrame
    rows_before: int
    rows_after: int
    strategies: dict[str, str] = field(default_factory=dict)
    fill_values: dict[str, object] = field(default_factory=dict)


def clean_table(
    df: DataFrame,
    id_col: str,
    mean_cols: Sequence[str],
    mode_cols: Sequence[str],
    cast_double: Sequence[str] = (),
    text_missing: str = "unknown",
    text_cols: Sequence[str] = (),
) -> CleanResult:
    """Drop exact repeats (keeping the smallest id), then fill gaps on the kept rows.

    ``mean_cols`` take the column mean, ``mode_cols`` the most frequent value;
    ``text_cols`` (a subset of ``mode_cols``) take ``text_missing`` when entirely null.
    Filling may make rows equal again; they are kept.
    """
    from lapsewise.session import stage

    kept = stage(deduplicate(df, id_col, count_col=None), "dedup")
    stats = kept.agg(
        F.count(F.lit(1)).alias("_lw_rows"),
        *[F.count_if(is_missing(kept, c)).alias(c) for c in [*mean_cols, *mode_cols]],
    ).first()
    rows_after = int(stats["_lw_rows"])
    rows_before = df.count()
    means = column_means(kept, mean_cols)
    modes = column_modes(kept, mode_cols)
    strategies, fills = {}, {}
    for c in mean_cols:
        strategies[c] = "mean" if stats[c] else "none"
        fills[c] = means[c] if stats[c] else None
    for c in mode_cols:
        strategies[c] = "mode" if stats[c] else "none"
        value = modes[c]
        if value is None and c in text_cols:
            value = text_missing
        fills[c] = value if stats[c] else None
    out = fill_columns(kept, fills, cast_double)
    return CleanResult(out, rows_before, rows_after, strategies, fills)


def label_codes(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values of ``col`` with 0-based codes in sorted order and row counts."""
    distinct = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    coded, _ = with_position(distinct, col, out="code")
    return coded.select(F.col(col).alias("value"), F.col("code").cast("int"), F.col("n_rows").cast("long"))


def apply_codes(df: DataFrame, col: str, codes: DataFrame, out_type: str = "double") -> DataFrame:
    """Replace ``col`` by its code (a broadcast lookup when the mapping is small)."""
    from lapsewise.operators.align import fits_broadcast

    mapping = codes.select(F.col("value").alias("_lw_value"), F.col("code").alias("_lw_code"))
    n = mapping.count()
    if fits_broadcast(df, n):
        mapping = F.broadcast(mapping)
    joined = df.join(mapping, df[col] == mapping["_lw_value"], "left")
    return joined.select(
        *[(F.col("_lw_code").cast(out_type).alias(c) if c == col else F.col(c)) for c in df.columns]
    )


def minmax_scale(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, dict[str, tuple]]:
    """``(x - min) / (max - min)`` per column; a constant column gives 0.0."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"mn_{c}"), F.max(c).alias(f"mx_{c}")]
    row = df.agg(*aggs).first()
    stats = {c: (row[f"mn_{c}"], row[f"mx_{c}"]) for c in cols}
    exprs = []
    for c in df.columns:
        if c not in cols:
            exprs.append(F.col(c))
            continue
        lo, hi = stats[c]
        if lo is None or lo == hi:
            exprs.append(F.lit(0.0).alias(c))
        else:
            exprs.append(((F.col(c) - F.lit(float(lo))) / F.lit(float(hi) - float(lo))).alias(c))
    return df.select(*exprs), stats


def standard_scale(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, dict[str, tuple]]:
    """``(x - mean) / population std`` per column, 0.0 for a constant column (min = max)."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"mu_{c}"), F.stddev_pop(x).alias(f"sd_{c}"),
                 F.min(x).alias(f"mn_{c}"), F.max(x).alias(f"mx_{c}")]
    row = df.agg(*aggs).first()
    stats = {c: (row[f"mu_{c}"], row[f"sd_{c}"], row[f"mn_{c}"], row[f"mx_{c}"]) for c in cols}
    exprs = []
    for c in df.columns:
        if c not in cols:
            exprs.append(F.col(c))
            continue
        mu, sd, lo, hi = stats[c]
        if lo is None or lo == hi or not sd:
            exprs.append(F.lit(0.0).alias(c))
        else:
            exprs.append(((F.col(c).cast("double") - F.lit(float(mu))) / F.lit(float(sd))).alias(c))
    return df.select(*exprs), stats
