"""The policyholder register as delivered in CSV form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewise.sources.csv import csv_scan
from lapsewise.sources.tables import POLICYHOLDERS


def read_holders_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Register CSV with the declared schema; missing-value tokens read as null. See ``csv_scan`` for ``multiline``."""
    return csv_scan(spark, path, POLICYHOLDERS, multiline)
