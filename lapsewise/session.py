"""Session-level helpers: scratch storage, staging of intermediate tables and tuning knobs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Knobs a user may set on the session (``spark.conf.set``); defaults in brackets.
BROADCAST_MAX_ROWS = "lapsewise.broadcast.maxRows"  # [1_000_000] largest side table broadcast by row count
SALT_BUCKETS = "lapsewise.skew.saltBuckets"  # [32] splits of a hot key in a salted join
SELECT_CAP = "lapsewise.select.maxCollect"  # [200_000] values sorted in one task for an exact order statistic
TABLE_BUCKETS = "lapsewise.table.buckets"  # [64] hash buckets of a table that is updated in place; for some 1 GB each
OUTPUT_DIR = "lapsewise.output.dir"  # [<spark.checkpoint.dir>/lapsewise-output] where jobs write their tables


def conf_int(spark: SparkSession, key: str, default: int) -> int:
    value = spark.conf.get(key, None)
    return int(value) if value not in (None, "") else default


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(named)
    return spark.sparkContext.getCheckpointDir() or named


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint directory for one intermediate table."""
    return f"{checkpoint_dir(spark).rstrip('/')}/lapsewise-stage/{name}-{uuid.uuid4().hex}"


def storage_root(spark: SparkSession) -> str:
    """The checkpoint folder as configured, the same in every session; Spark works in a random subfolder of it."""
    named = spark.conf.get("spark.checkpoint.dir", None)
    return named.rstrip("/") if named else checkpoint_dir(spark).rstrip("/").rpartition("/")[0]


def output_path(spark: SparkSession, name: str) -> str:
    """Location of a named job output; ``lapsewise.output.dir`` overrides the default."""
    base = spark.conf.get(OUTPUT_DIR, None) or f"{storage_root(spark)}/lapsewise-output"
    return f"{base.rstrip('/')}/{name}"


def source_tag(source: str) -> str:
    """Short name for a data folder or file, for use in output paths."""
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]


def publish(df: DataFrame, name: str) -> DataFrame:
    """Write a named output, replacing an earlier one, and return a copy that later calls leave alone."""
    copy = stage(df, name.replace("/", "-"))
    copy.write.mode("overwrite").parquet(output_path(df.sparkSession, name))
    return copy


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage (a lost executor re-reads the written files instead of
    recomputing joins), lets later passes prune columns and push filters into the
    scan, and keeps statistics computed over several passes consistent. Zstandard
    makes the files smaller than Spark's default compression does.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)



def stage_with_counts(df: DataFrame, name: str, *counts: Column) -> tuple[DataFrame, dict]:
    """``stage``, and aggregates of the rows that are taken while they are written."""
    seen = Observation()
    written = stage(df.observe(seen, *counts), name)
    return written, seen.get
