"""Checks that guard the modelling table. Each returns its findings as a DataFrame
and has a raising form used inside the pipeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lapsewise.functions.numeric import to_number_or_null
from lapsewise.operators.profile import is_missing

TARGET_CANDIDATES = ("churn", "churnlabel")
TARGET = "churn"
# The risk inputs the synthetic label is built from; none may be a model feature.
RISK_FEATURE_NAMES = ("premium", "smoker", "diabetes", "chronic_disease", "pre_existing_conditions")


class LeakageError(ValueError):
    """A label input appears among the model features."""


class TargetError(ValueError):
    """The target is missing or not numeric."""


class IncompleteError(ValueError):
    """Features or target still hold missing values."""


def find_target(columns: Sequence[str], candidates: Sequence[str] = TARGET_CANDIDATES) -> str:
    for c in candidates:
        if c in columns:
            return c
    raise TargetError(f"target column not found; expected one of {list(candidates)}")


def resolve_target(df: DataFrame, candidates: Sequence[str] = TARGET_CANDIDATES) -> DataFrame:
    """Rename the first candidate present to ``churn``; the other columns are features."""
    found = find_target(df.columns, candidates)
    return df if found == TARGET else df.withColumnRenamed(found, TARGET)


def leaking_features(features: Sequence[str], forbidden: Sequence[str] = RISK_FEATURE_NAMES) -> list[str]:
    return sorted(set(features) & set(forbidden))


def leakage_report(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """One row per forbidden name found among the features, sorted; empty means pass."""
    return spark.createDataFrame([(f,) for f in leaking_features(features)], "feature string")


def check_leakage(features: Sequence[str]) -> None:
    overlap = leaking_features(features)
    if overlap:
        raise LeakageError(f"risk inputs of the label are model features: {overlap}")


def target_report(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Rows, rows whose target is not a number (null included), and class counts after truncation."""
    dtype = df.schema[target].dataType
    value = to_number_or_null(F.col(target), dtype)
    as_int = value.cast("long")
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(value.isNull()).alias("n_bad"),
        F.count_if(as_int == 0).alias("n_zero"),
        F.count_if(as_int == 1).alias("n_one"),
    ).select(
        F.col("n_rows").cast("long"), F.col("n_bad").cast("long"), (F.col("n_bad") == 0).alias("passed"),
        F.col("n_zero").cast("long"), F.col("n_one").cast("long"),
    )


def validate_target(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Fail when any target is not numeric; otherwise truncate it to int."""
    bad = target_report(df, target).first()["n_bad"]
    if bad:
        raise TargetError(f"target '{target}' has {bad} non-numeric value(s)")
    dtype = df.schema[target].dataType
    value = F.col(target) if isinstance(dtype, NumericType) else to_number_or_null(F.col(target), dtype)
    return df.withColumn(target, value.cast("int"))


def completeness_counts(df: DataFrame, features: Sequence[str], target: str = TARGET) -> list[Column]:
    """Aggregates of ``df``: missing cells among the features (NaN counts) and in the target."""
    feature_nulls = sum((F.count_if(is_missing(df, c)).cast("long") for c in features), F.lit(0).cast("long"))
    return [feature_nulls.alias("feature_nulls"), F.count_if(is_missing(df, target)).cast("long").alias("target_nulls")]


def completeness_report(df: DataFrame, features: Sequence[str], target: str = TARGET) -> DataFrame:
    """Missing cells among the features and in the target; passed when both are 0."""
    passed = (F.col("feature_nulls") == 0) & (F.col("target_nulls") == 0)
    return df.agg(*completeness_counts(df, features, target)).select("feature_nulls", "target_nulls", passed.alias("passed"))


def require_complete(feature_nulls: int, target_nulls: int) -> None:
    if feature_nulls or target_nulls:
        raise IncompleteError(f"{feature_nulls} missing feature value(s) and {target_nulls} missing target value(s)")
