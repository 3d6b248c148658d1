"""Declared schemas of the workload's raw tables and their Parquet readers.

Reading with a declared schema skips inference and makes a drifted file fail
loudly instead of silently changing types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


POLICYHOLDERS = _schema(
    ("row_no", LongType()), ("holder_ref", StringType()), ("age", DoubleType()),
    ("gender", StringType()), ("income_lpa", DoubleType()), ("smoker", StringType()),
    ("city", StringType()), ("region", StringType()), ("updated_at", TimestampType()),
    ("loaded_at", TimestampType()),
)

MEDICAL_PROFILES = _schema(
    ("row_no", LongType()), ("age", LongType()), ("diabetes", LongType()),
    ("bloodpressureproblems", LongType()), ("anytransplants", LongType()),
    ("anychronicdiseases", LongType()), ("height", LongType()), ("weight", LongType()),
    ("knownallergies", LongType()), ("historyofcancerinfamily", LongType()),
    ("numberofmajorsurgeries", LongType()), ("premiumprice", LongType()),
)

PLAN_SHEET = _schema(
    ("row_no", LongType()), ("age", StringType()), ("oi", StringType()),
    ("monthly_premium", StringType()), ("pre_existing_conditions", StringType()),
    ("policy_tier_encoded", StringType()), ("provider_type_encoded", StringType()),
    ("recommended_policy", StringType()), ("policy_tier", StringType()),
    ("provider_type", StringType()), ("network_hospitals", StringType()),
)

SHEET_CELLS = _schema(
    ("cell_id", LongType()), ("workbook", StringType()), ("sheet", StringType()),
    ("row_r", LongType()), ("cell_ref", StringType()), ("cell_type", StringType()),
    ("raw", StringType()),
)

SHEET_STRINGS = _schema(
    ("string_id", LongType()), ("workbook", StringType()), ("string_idx", LongType()),
    ("text", StringType()),
)

SOURCE_MANIFEST = _schema(
    ("source_name", StringType()), ("format", StringType()), ("location", StringType()),
    ("table_name", StringType()), ("role", StringType()),
)

POLICIES = _schema(
    ("policy_id", LongType()), ("holder_ref", StringType()), ("policy_start", DateType()), ("policy_end", DateType()),
    ("policy_type", StringType()), ("sum_insured", DoubleType()), ("renewal_status", StringType()),
    ("agent", StringType()), ("channel", StringType()),
)

CLAIMS = _schema(
    ("claim_id", LongType()), ("policy_id", LongType()), ("claim_date", DateType()), ("claim_type", StringType()),
    ("claim_amount", DoubleType()), ("claim_status", StringType()), ("settlement_amount", DoubleType()),
)

SCHEMAS: dict[str, StructType] = {
    "policyholders": POLICYHOLDERS,
    "medical_profiles": MEDICAL_PROFILES,
    "plan_sheet": PLAN_SHEET,
    "sheet_cells": SHEET_CELLS,
    "sheet_strings": SHEET_STRINGS,
    "source_manifest": SOURCE_MANIFEST,
    "policies": POLICIES,
    "claims": CLAIMS,
}

# The raw tables of the workload, in the order reports list them.
RAW_TABLES = ("policyholders", "medical_profiles", "plan_sheet", "sheet_cells", "sheet_strings")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
