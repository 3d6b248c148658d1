"""Joining tables that share no key: positional alignment and group-size lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.session import BROADCAST_MAX_ROWS, SALT_BUCKETS, conf_int


def prefix_columns(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Namespace every column except ``keep`` with ``prefix``."""
    return df.select(*[F.col(c).alias(c if c in keep else f"{prefix}{c}") for c in df.columns])


def fits_broadcast(df: DataFrame, n_rows: int) -> bool:
    """A side is broadcast only when its row count is known to be small."""
    return n_rows <= conf_int(df.sparkSession, BROADCAST_MAX_ROWS, 1_000_000)


def cyclic_align(
    base: DataFrame,
    side: DataFrame,
    n_side: int,
    position: str = "position",
    side_position: str = "position",
) -> DataFrame:
    """Give base row ``p`` the side row at position ``p mod n_side`` (a left join).

    Short sides repeat and long ones are cut; the base row count is kept. A side of
    bounded size is broadcast; a larger one is shuffle-joined, where every side key
    is matched by about ``n_base / n_side`` base rows, so no key is hot.
    """
    if n_side <= 0:
        raise ValueError("cannot align against an empty side table")
    keyed = base.withColumn("_lw_side_pos", F.pmod(F.col(position), F.lit(n_side)))
    right = side.withColumnRenamed(side_position, "_lw_side_pos")
    if fits_broadcast(side, n_side):
        right = F.broadcast(right)
    return keyed.join(right, "_lw_side_pos", "left").drop("_lw_side_pos")


def attach_group_count(
    df: DataFrame, key: str, out: str = "n_rows", salt_col: str | None = None
) -> DataFrame:
    """Add to every row the number of rows sharing its ``key`` (null is a value too).

    The counts are pre-aggregated (map-side combine, so a hot key costs nothing
    there). A bounded count table is broadcast. Otherwise rows are joined on
    (key, salt) against a lookup replicated only over the salts each key really has,
    so a key holding a large share of rows is spread over many tasks. ``salt_col``
    should be a unique row id; without one, the salt hashes every column.
    """
    spark = df.sparkSession
    salts = conf_int(spark, SALT_BUCKETS, 32)
    salt_src = [F.col(salt_col)] if salt_col else [F.col(c) for c in df.columns]
    salted = df.withColumn("_lw_salt", F.pmod(F.xxhash64(*salt_src), F.lit(salts)))
    by_salt = salted.groupBy(key, "_lw_salt").agg(F.count(F.lit(1)).alias("_lw_n"))
    totals = by_salt.groupBy(key).agg(F.sum("_lw_n").alias(out))
    n_keys = totals.count()
    if fits_broadcast(df, n_keys):
        right = F.broadcast(totals.withColumnRenamed(key, "_lw_key"))
        return df.join(right, df[key].eqNullSafe(right["_lw_key"]), "left").drop("_lw_key")
    keys, sums = by_salt.select(F.col(key).alias("_lw_key"), "_lw_salt"), totals.withColumnRenamed(key, "_lw_total_key")
    lookup = keys.join(sums, keys["_lw_key"].eqNullSafe(sums["_lw_total_key"])).drop("_lw_total_key")
    joined = salted.join(
        lookup,
        salted[key].eqNullSafe(lookup["_lw_key"]) & (salted["_lw_salt"] == lookup["_lw_salt"]),
        "left",
    )
    return joined.drop("_lw_key", "_lw_salt")


def zip_columns(left: DataFrame, right: DataFrame, key: str = "row_id") -> DataFrame:
    """Put two equally long tables side by side by their shared position key."""
    return left.join(right, key, "inner")


def attach_summary(df: DataFrame, stats: dict[str, float], prefix: str = "handbook_numeric_") -> DataFrame:
    """Add table-wide statistics to every row as constant columns (``<prefix><name>``)."""
    return df.select("*", *[F.lit(float(v)).alias(f"{prefix}{k}") for k, v in stats.items()])
