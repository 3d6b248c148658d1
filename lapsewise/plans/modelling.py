"""From the feature table to the model-ready table, and its CSV hand-off to trainers."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lapsewise.operators.cleaning import (
    column_medians,
    column_modes,
    fill_columns,
    label_codes,
    standard_scale,
)
from lapsewise.operators.profile import null_counts, value_counts
from lapsewise.operators.validation import (
    TARGET,
    check_leakage,
    completeness_counts,
    completeness_report,
    find_target,
    leakage_report,
    require_complete,
    resolve_target as _resolve_target,
    target_report,
    validate_target,
)
from lapsewise.plans.features import FEATURE_COLUMNS, LABEL, feature_table
from lapsewise.session import output_path, stage, stage_with_counts

CATEGORICAL_COLUMNS = ("city_tier",)
TEXT_MISSING = "unknown"
PROCESSED_NAME = "processed_features"


@dataclass
class Fitted:
    """Fill values, category codes and scaling statistics of one preparation run."""

    fills: dict[str, object] = field(default_factory=dict)
    codes: DataFrame | None = None
    scaling: dict[str, tuple] = field(default_factory=dict)


def fill_missing(df: DataFrame, key: str = "row_no") -> tuple[DataFrame, dict[str, object]]:
    """Numeric gaps take the exact median (0 when none), text gaps the mode ('unknown' when none).

    Only columns that have gaps are fitted; the target is filled like any column.
    """
    cols = [c for c in df.columns if c != key]
    gaps = null_counts(df, cols).first()
    numeric = [c for c in cols if gaps[c] and isinstance(df.schema[c].dataType, NumericType)]
    text = [c for c in cols if gaps[c] and not isinstance(df.schema[c].dataType, NumericType)]
    medians = column_medians(df, numeric)
    modes = column_modes(df, text)
    fills: dict[str, object] = {}
    for c in numeric:
        m = medians[c]
        fills[c] = 0.0 if m is None else m
    for c in text:
        fills[c] = modes[c] if modes[c] is not None else TEXT_MISSING
    return fill_columns(df, fills), fills


def encode_categories(df: DataFrame, cols, out_type: str = "double") -> tuple[DataFrame, DataFrame]:
    """Replace text columns by 0-based codes in sorted order; returns the table and the mapping."""
    mappings = []
    out = df
    for c in cols:
        codes = stage(label_codes(out, c), "category-codes")
        mappings.append(codes.select(F.lit(c).alias("column_name"), "value", "code", "n_rows"))
        from lapsewise.operators.cleaning import apply_codes

        out = apply_codes(out, c, codes, out_type)
    mapping = mappings[0]
    for m in mappings[1:]:
        mapping = mapping.unionByName(m)
    return out, mapping


def fill_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table with gaps filled: exact medians for numbers, the mode for text."""
    ft = stage(feature_table(spark, data_dir), "feature-table")
    filled, _ = fill_missing(ft)
    return filled


def label_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapping of each city_tier value to its 0-based code in sorted order, with row counts."""
    ft = feature_table(spark, data_dir).select("city_tier")
    return label_codes(ft, "city_tier").select(F.lit("city_tier").alias("column_name"), "value", "code", "n_rows")


def standard_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled and encoded features standardised to mean 0 and population deviation 1."""
    ft = stage(feature_table(spark, data_dir), "feature-table")
    filled, _ = fill_missing(ft)
    encoded, _ = encode_categories(filled, CATEGORICAL_COLUMNS)
    encoded = stage(encoded.withColumn("family_floater_flag", F.col("family_floater_flag").cast("double")),
                    "encoded")
    scaled, _ = standard_scale(encoded, list(FEATURE_COLUMNS))
    return scaled.select("row_no", *FEATURE_COLUMNS, LABEL)


def prepare(features: DataFrame, key: str = "row_no") -> tuple[DataFrame, Fitted]:
    """Resolve the target, fill gaps, encode categories, check leakage, standardise, validate.

    Statistics are fitted on the table given (pass a training slice to fit on it only).
    """
    df = _resolve_target(features)
    feature_cols = [c for c in df.columns if c not in (key, TARGET)]
    filled, fills = fill_missing(stage(df, "prepare-input"), key)
    cats = [c for c in feature_cols if not isinstance(filled.schema[c].dataType, NumericType)]
    encoded, mapping = encode_categories(filled, cats) if cats else (filled, None)
    encoded = encoded.select(
        key, *[F.col(c).cast("double").alias(c) for c in feature_cols], TARGET
    )
    check_leakage(feature_cols)
    scaled, scaling = standard_scale(encoded, feature_cols)
    valid = validate_target(scaled)
    return valid.select(key, *feature_cols, TARGET), Fitted(fills, mapping, scaling)


def fitted_table(spark: SparkSession, fitted: Fitted) -> DataFrame:
    """The fitted preparation values as rows: fills, category codes and scaling statistics."""
    rows = [("fill", c, None, None if v is None else str(v)) for c, v in fitted.fills.items()]
    for c, (mu, sd, lo, hi) in fitted.scaling.items():
        rows += [("scale", c, "mean", repr(mu)), ("scale", c, "std", repr(sd)),
                 ("scale", c, "min", repr(lo)), ("scale", c, "max", repr(hi))]
    out = spark.createDataFrame(rows, "kind string, column_name string, statistic string, value string")
    if fitted.codes is not None:
        out = out.unionByName(fitted.codes.select(
            F.lit("code").alias("kind"), "column_name", F.col("value").alias("statistic"),
            F.col("code").cast("string").alias("value")))
    return out


def prepare_for_modeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input per holder: six standardised features and the integer churn target.

    The fitted fill values, category codes and scaling statistics are written beside
    the output as ``preparation_fitted``.
    """
    prepared, fitted = prepare(feature_table(spark, data_dir))
    fitted_table(spark, fitted).write.mode("overwrite").parquet(output_path(spark, "preparation_fitted"))
    return prepared


def leaking_columns(features: DataFrame, key: str = "row_no") -> DataFrame:
    """Risk inputs of the label among the feature columns of a table; no rows when clean."""
    target = find_target(features.columns)
    return leakage_report(features.sparkSession, [c for c in features.columns if c not in (key, target)])


def leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forbidden risk-input names found among the columns of the feature table (empty when clean)."""
    return leaking_columns(feature_table(spark, data_dir))


def target_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, non-numeric targets and class counts of the prepared target before its cast."""
    df = _resolve_target(stage(feature_table(spark, data_dir), "feature-table"))
    filled, _ = fill_missing(df)
    return target_report(filled)


def completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing feature and target cells of the prepared table; any gap blocks the write."""
    prepared = prepare_for_modeling(spark, data_dir)
    return completeness_report(prepared, list(FEATURE_COLUMNS))


def column_roles(features: DataFrame, key: str = "row_no") -> DataFrame:
    """Role of each column of a table once its target is found and renamed: key, feature or target, in table order."""
    roles = {key: "key", TARGET: "target"}
    rows = [(c, roles.get(c, "feature"), i) for i, c in enumerate(_resolve_target(features).columns)]
    return features.sparkSession.createDataFrame(rows, "column_name string, role string, position int")


def resolve_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of each column of the feature table once its target is resolved."""
    return column_roles(feature_table(spark, data_dir))


# ---------------------------------------------------------------------------------------
# The processed table and its CSV hand-off


def write_processed(df: DataFrame, path: str, features=FEATURE_COLUMNS) -> tuple[DataFrame, dict]:
    """Features then ``churn`` as CSV with a header, replacing earlier output.

    The rows are written to a scratch table first, which counts missing cells and classes on the way; only a complete
    table goes on to ``path``, as a folder of part files. Returns the scratch table and the counts.
    """
    classes = [F.count_if(F.col(TARGET) == k).alias(f"n_churn_{k}") for k in (0, 1)]
    written, counts = stage_with_counts(df, "processed", F.count("*").alias("n_rows"), *completeness_counts(df, list(features)), *classes)
    require_complete(counts["feature_nulls"], counts["target_nulls"])
    written.select(*features, TARGET).write.mode("overwrite").option("header", True).csv(path)
    return written, counts


def processed_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(prepare_for_modeling(spark, data_dir), "processed")


def build_processed_dataset(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Feature table, preparation and completeness check, then the CSV write of the result.

    A report of shape, missing cells and class counts is written beside the CSV folder.
    """
    target = path or output_path(spark, PROCESSED_NAME)
    processed, counts = write_processed(prepare_for_modeling(spark, data_dir), target)
    report = (counts["n_rows"], len(FEATURE_COLUMNS) + 1, counts["feature_nulls"] + counts["target_nulls"], counts["n_churn_0"], counts["n_churn_1"])
    schema = "n_rows bigint, n_columns int, n_null bigint, n_churn_0 bigint, n_churn_1 bigint"
    spark.createDataFrame([report], schema).write.mode("overwrite").parquet(target.rstrip("/") + "_report")
    return processed


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """Read a processed CSV folder back: features as doubles in file order, then ``churn`` as int."""
    from lapsewise.sources.csv import read_csv_text

    raw = read_csv_text(spark, path)
    target = find_target(raw.columns)
    features = [c for c in raw.columns if c != target]
    return raw.select(
        *[F.col(c).try_cast("double").alias(c) for c in features],
        F.col(target).try_cast("double").cast("int").alias(TARGET),
    )


def processed_features_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed table for ``data_dir`` and read it back as trainers do."""
    path = output_path(spark, PROCESSED_NAME)
    build_processed_dataset(spark, data_dir, path)
    return stage(read_processed(spark, path), "processed-reload")  # the folder may be overwritten later


def churn_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class distribution of churn in the processed table, most frequent first."""
    return value_counts(processed_dataset(spark, data_dir), TARGET)
