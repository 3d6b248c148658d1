"""Global order on a distributed table: dense positions, running sums, exact order statistics.

Spark tables have no row order, and a window without ``partitionBy`` runs in a single
task. The operators here keep the work distributed:

* ``with_position`` ranges rows into buckets whose boundaries come from one
  ``percentile_approx`` pass, numbers rows inside each bucket with a partitioned
  window, and adds per-bucket offsets from a table with one row per bucket.
* ``running_totals`` uses the same buckets for prefix sums over an ordered key.
* ``order_statistics`` finds exact k-th smallest values by narrowing a value bracket
  with approximate percentiles and counts, so that only a bounded bracket of values
  is ever sorted in one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from lapsewise.session import SELECT_CAP, conf_int, stage

_BUCKET = "_lw_bucket"


def default_buckets(df: DataFrame) -> int:
    """Bucket count for ordered work: four per shuffle partition, so hashing bucket ids
    spreads them evenly and the stages after the window keep the session's parallelism."""
    return 4 * max(1, conf_int(df.sparkSession, "spark.sql.shuffle.partitions", 200))


def _is_numeric(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, NumericType)


def _numeric_buckets(df: DataFrame, col: str, n_buckets: int) -> DataFrame:
    """Assign ``_lw_bucket`` by range of a numeric column, boundaries from approximate quantiles."""
    if n_buckets <= 1:
        return df.withColumn(_BUCKET, F.lit(0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    accuracy = max(10_000, 20 * n_buckets)  # buckets stay even however many there are
    row = df.agg(F.percentile_approx(F.col(col).cast("double"), probs, accuracy).alias("s")).first()
    splits = sorted({float(v) for v in (row["s"] or []) if v is not None and not math.isnan(v)})
    if not splits:
        return df.withColumn(_BUCKET, F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf],
        inputCol="_lw_key",
        outputCol="_lw_bucket_d",
        handleInvalid="keep",
    )
    keyed = df.withColumn("_lw_key", F.col(col).cast("double"))
    return (
        bucketizer.transform(keyed)
        .withColumn(_BUCKET, F.col("_lw_bucket_d").cast("int"))
        .drop("_lw_key", "_lw_bucket_d")
    )


def _range_buckets(df: DataFrame, col: str, n_buckets: int) -> DataFrame:
    """Bucket any orderable column: range-partition, tag the partition, write once.

    Writing the tagged table fixes the bucket of every row, so later passes agree.
    """
    tagged = df.repartitionByRange(n_buckets, F.col(col)).withColumn(
        _BUCKET, F.spark_partition_id()
    )
    return stage(tagged, "range-buckets")


def bucketize(df: DataFrame, col: str, n_buckets: int | None = None) -> DataFrame:
    b = n_buckets or default_buckets(df)
    if b <= 1:
        return df.withColumn(_BUCKET, F.lit(0))
    return _numeric_buckets(df, col, b) if _is_numeric(df, col) else _range_buckets(df, col, b)


def _bucket_offsets(df: DataFrame, value_cols: Sequence[str]) -> tuple[DataFrame, dict[str, float]]:
    """Exclusive per-bucket offsets of each value column (one row per bucket) and grand totals."""
    spark = df.sparkSession
    aggs = [F.sum(F.col(v)).alias(v) for v in value_cols]
    rows = sorted(df.groupBy(_BUCKET).agg(*aggs).collect(), key=lambda r: r[_BUCKET])
    running = {v: 0 for v in value_cols}
    data = []
    for r in rows:
        data.append((int(r[_BUCKET]), *[running[v] for v in value_cols]))
        for v in value_cols:
            running[v] += r[v] or 0
    types = ", ".join(f"_lw_off_{v} {df.schema[v].dataType.simpleString()}" for v in value_cols)
    offsets = spark.createDataFrame(data, f"{_BUCKET} int, {types}")
    return offsets, running


def running_totals(
    df: DataFrame,
    order_col: str,
    value_cols: Sequence[str],
    prefix: str = "before_",
    n_buckets: int | None = None,
) -> tuple[DataFrame, dict[str, float]]:
    """Add, for each value column, the sum over rows with a smaller ``order_col``.

    Rows must have distinct ``order_col`` values (aggregate to distinct keys first).
    Returns the table and the grand totals. The per-bucket table has at most
    ``n_buckets`` rows and is broadcast.
    """
    b = bucketize(df, order_col, n_buckets)
    offsets, totals = _bucket_offsets(b, value_cols)
    w = Window.partitionBy(_BUCKET).orderBy(F.col(order_col)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = b
    for v in value_cols:
        out = out.withColumn(f"_lw_run_{v}", F.sum(F.col(v)).over(w))
    out = out.join(F.broadcast(offsets), _BUCKET, "left")
    for v in value_cols:
        out = out.withColumn(
            f"{prefix}{v}",
            F.col(f"_lw_off_{v}") + F.col(f"_lw_run_{v}") - F.col(v),
        )
    drop = [_BUCKET] + [f"_lw_run_{v}" for v in value_cols] + [f"_lw_off_{v}" for v in value_cols]
    return out.drop(*drop), totals


def grouped_totals(df: DataFrame, groups: Sequence[str], order_col: str, value_cols: Sequence[str], prefix: str = "before_") -> DataFrame:
    """Add, for each value column, the sum over rows of the same group with a smaller ``order_col``.

    All groups are summed in one pass. They share range buckets of ``order_col``; sums restart in each bucket and are
    raised by what the group has in the buckets before. Within a group, values of ``order_col`` must be distinct (aggregate first), and
    group columns must not be null. Pass a staged table: its values are sampled for the buckets.
    """
    ranged = bucketize(df, order_col)
    earlier = Window.partitionBy(*groups).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*groups, _BUCKET).agg(*(F.sum(v).alias(v) for v in value_cols))
    offsets = offsets.select(*groups, _BUCKET, *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_lw_off_{v}") for v in value_cols))
    within = Window.partitionBy(*groups, _BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.withColumns({f"_lw_run_{v}": F.coalesce(F.sum(v).over(within), F.lit(0)) for v in value_cols})
    return sums.join(offsets, [*groups, _BUCKET]).select(
        *df.columns, *((F.col(f"_lw_off_{v}") + F.col(f"_lw_run_{v}")).alias(f"{prefix}{v}") for v in value_cols))


def with_position(
    df: DataFrame, order_col: str, out: str = "position", n_buckets: int | None = None
) -> tuple[DataFrame, int]:
    """Dense 0-based position of each row by a unique ordering key, and the row count."""
    b = bucketize(df, order_col, n_buckets)
    counted = b.withColumn("_lw_one", F.lit(1).cast("long"))
    offsets, totals = _bucket_offsets(counted, ["_lw_one"])
    w = Window.partitionBy(_BUCKET).orderBy(F.col(order_col))
    res = (
        b.withColumn("_lw_local", F.row_number().over(w) - 1)
        .join(F.broadcast(offsets), _BUCKET, "left")
        .withColumn(out, (F.col("_lw_off__lw_one") + F.col("_lw_local")).cast("long"))
        .drop(_BUCKET, "_lw_local", "_lw_off__lw_one")
    )
    return res, int(totals["_lw_one"])


# --------------------------------------------------------------------------------------
# Exact order statistics


def _clean(df: DataFrame, col: str):
    c = F.col(col)
    if isinstance(df.schema[col].dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def order_statistics(
    df: DataFrame,
    requests: Mapping[str, Sequence[int]],
    counts: Mapping[str, int] | None = None,
    cap: int | None = None,
) -> dict[str, list]:
    """Exact k-th smallest non-null values (0-based ranks) of numeric columns; None for a rank outside the data.

    A rank is known to lie strictly between two values. While more than ``cap`` values are in there,
    two approximate percentiles around the rank divide them, and one count per part shows
    which part holds it. A rank that falls on a percentile itself is settled, however often that
    value repeats; otherwise both leave the bracket, so it shrinks each time. The last values are sorted in one
    task. Each pass is one aggregation for all requests together. Pass a staged table: it is
    scanned a few times. NaN counts as missing.
    """
    cap = cap or conf_int(df.sparkSession, SELECT_CAP, 200_000)
    if counts is None:
        row = df.agg(*[F.count(_clean(df, c)).alias(c) for c in requests]).first()
        counts = row.asDict()
    targets = [{"col": c, "k": int(k), "rank": int(k), "n": int(counts[c]), "low": None, "high": None, "value": None}
               for c, ks in requests.items() for k in ks]

    def inside(t):
        x = _clean(df, t["col"])
        cond = x.isNotNull()
        if t["low"] is not None:
            cond = cond & (x > F.lit(t["low"]))
        if t["high"] is not None:
            cond = cond & (x < F.lit(t["high"]))
        return F.when(cond, x)

    todo = [t for t in targets if 0 <= t["rank"] < t["n"]]
    while todo:
        small, large = [t for t in todo if t["n"] <= cap], [t for t in todo if t["n"] > cap]
        if small:
            row = df.agg(*[F.element_at(F.array_sort(F.collect_list(inside(t))), t["rank"] + 1).alias(f"v{i}")
                           for i, t in enumerate(small)]).first()
            for i, t in enumerate(small):
                t["value"] = row[i]
        if large:
            exprs = []
            for i, t in enumerate(large):
                accuracy = int(min(1_000_000, max(10_000, 8 * t["n"] // cap)))
                margin, p = 2.0 / accuracy + 1.0 / t["n"], t["rank"] / (t["n"] - 1)
                exprs.append(F.percentile_approx(inside(t), [max(0.0, p - margin), min(1.0, p + margin)], accuracy).alias(f"p{i}"))
            pivots = df.agg(*exprs).first()
            exprs = []
            for i, (t, (one, two)) in enumerate(zip(large, pivots)):
                x = inside(t)
                parts = [x < F.lit(one), x == F.lit(one), (x > F.lit(one)) & (x < F.lit(two)), (x == F.lit(two)) & (x > F.lit(one))]
                exprs += [F.count_if(part).alias(f"n{i}_{j}") for j, part in enumerate(parts)]
            row = df.agg(*exprs).first()
            for i, (t, (one, two)) in enumerate(zip(large, pivots)):
                before, at_one, between, at_two = row[4 * i:4 * i + 4]
                if t["rank"] < before:
                    t["high"], t["n"] = one, before
                elif t["rank"] < before + at_one:
                    t["value"] = one
                elif t["rank"] < before + at_one + between:
                    t["low"], t["high"], t["n"], t["rank"] = one, two, between, t["rank"] - before - at_one
                elif t["rank"] < before + at_one + between + at_two:
                    t["value"] = two
                else:
                    gone = before + at_one + between + at_two
                    t["low"], t["n"], t["rank"] = two, t["n"] - gone, t["rank"] - gone
        todo = [t for t in todo if t["value"] is None]
    return {col: [t["value"] for t in targets if t["col"] == col] for col in requests}


def exact_percentiles(
    df: DataFrame, cols: Sequence[str], q: float, counts: Mapping[str, int] | None = None
) -> dict[str, float | None]:
    """Linear-interpolated ``q`` quantile at 0-based rank ``q (n - 1)`` of each column.

    Matches Spark's ``percentile`` and the usual NumPy default; None for a column
    with no values.
    """
    if counts is None:
        row = df.agg(*[F.count(_clean(df, c)).alias(c) for c in cols]).first()
        counts = {c: int(row[c]) for c in cols}
    requests, plan = {}, {}
    for c in cols:
        n = counts[c]
        if n == 0:
            plan[c] = None
            continue
        r = q * (n - 1)
        k0, k1 = math.floor(r), math.ceil(r)
        plan[c] = (k0, k1, r - k0)
        requests[c] = sorted({k0, k1})
    found = order_statistics(df, requests, counts={c: counts[c] for c in requests}) if requests else {}
    out = {}
    for c in cols:
        if plan[c] is None:
            out[c] = None
            continue
        k0, k1, frac = plan[c]
        vals = dict(zip(requests[c], found[c]))
        v0, v1 = float(vals[k0]), float(vals[k1])
        out[c] = v0 + (v1 - v0) * frac if k1 != k0 else v0
    return out
