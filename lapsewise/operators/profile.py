"""Profiling: shapes, missing values, class distributions, duplicates and summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from lapsewise.operators.ordering import exact_percentiles


def is_missing(df: DataFrame, c: str) -> F.Column:
    """Null, or NaN for floating-point columns ('' and the text 'nan' are values)."""
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """Rows, column count and column names of one table (one output row)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"),
        F.col("n_rows").cast("long"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
    )


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: ``n_rows`` and the missing count of each column, in one pass."""
    cols = list(cols if cols is not None else df.columns)
    return df.agg(
        F.count(F.lit(1)).alias("_lw_n_rows"),
        *[F.count_if(is_missing(df, c)).alias(c) for c in cols],
    )


def null_profile(df: DataFrame, name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column plus a '*' row with the table total."""
    cols = list(cols if cols is not None else df.columns)
    wide = null_counts(df, cols)
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = wide.selectExpr("_lw_n_rows", f"stack({len(cols)}, {stack}) as (column_name, n_null)")
    total = wide.select(
        F.col("_lw_n_rows"),
        F.lit("*").alias("column_name"),
        sum((F.col(c) for c in cols), F.lit(0)).alias("n_null"),
    )
    return long.unionByName(total).select(
        F.lit(name).alias("table_name"),
        "column_name",
        F.col("n_null").cast("long"),
        F.col("_lw_n_rows").cast("long").alias("n_rows"),
        (F.col("n_null") / F.col("_lw_n_rows")).alias("null_share"),
    )


def value_counts(df: DataFrame, col: str, out_col: str | None = None) -> DataFrame:
    """Class distribution, most frequent first (rank 1), nulls left out, ties to the smaller value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    # one row per class: the window runs over the (small) class table only
    w_all = Window.partitionBy(F.lit(0))
    w_rank = Window.partitionBy(F.lit(0)).orderBy(F.col("n_rows").desc(), F.col(col).asc())
    return counts.select(
        F.col(col).alias(out_col or col),
        F.col("n_rows").cast("long"),
        (F.col("n_rows") / F.sum("n_rows").over(w_all)).alias("share"),
        F.row_number().over(w_rank).cast("int").alias("rank"),
    )


def deduplicate(df: DataFrame, id_col: str, count_col: str | None = "n_copies") -> DataFrame:
    """Keep one row per group of rows equal in every column but ``id_col``.

    The kept row is the one with the smallest id; null equals null. The grouping
    aggregates partially before the shuffle, so a large group of copies costs no
    more than a small one.
    """
    keys = [c for c in df.columns if c != id_col]
    aggs = [F.min(id_col).alias(id_col)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(id_col, *keys, *([count_col] if count_col else []))


def numeric_summary(values: DataFrame, col: str, q: float = 0.9) -> dict[str, float | int]:
    """Count, mean, population deviation and exact interpolated ``q`` quantile; zeros when empty."""
    row = values.agg(
        F.count(F.col(col)).alias("n"),
        F.avg(col).alias("mean"),
        F.stddev_pop(col).alias("std"),
    ).first()
    n = int(row["n"])
    if n == 0:
        return {"n": 0, "mean": 0.0, "std": 0.0, "quantile": 0.0}
    qv = exact_percentiles(values, [col], q, counts={col: n})[col]
    return {"n": n, "mean": float(row["mean"]), "std": float(row["std"]), "quantile": float(qv)}


def infer_numeric(df: DataFrame, cols=None, threshold: float = 0.8) -> tuple[DataFrame, dict[str, float]]:
    """Turn a text column numeric when strictly more than ``threshold`` of all rows parse.

    One aggregation measures every column; parsed columns keep unreadable cells as null.
    """
    from lapsewise.functions.numeric import DECIMAL_PATTERN, to_number_or_null
    from lapsewise.functions.text import trim_ws

    cols = list(cols if cols is not None else [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"])
    if not cols:
        return df, {}
    row = df.agg(
        F.count(F.lit(1)).alias("_lw_n"),
        *[F.count_if(trim_ws(F.col(c)).rlike(DECIMAL_PATTERN)).alias(c) for c in cols],
    ).first()
    n = row["_lw_n"] or 0
    shares = {c: (row[c] / n if n else 0.0) for c in cols}
    numeric = {c for c in cols if shares[c] > threshold}
    out = df.select(*[(to_number_or_null(F.col(c)).alias(c) if c in numeric else F.col(c)) for c in df.columns])
    return out, shares
