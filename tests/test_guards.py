"""Guards that stop bad tables: refused writes, missing targets and folders, missing sources."""

import os

import pytest

from helpers import write_tables
from lapsewise.operators.validation import IncompleteError, LeakageError, TargetError, check_leakage, validate_target
from lapsewise.plans.modelling import read_processed, write_processed
from lapsewise.plans.profiling import dataset_inventory

FEATURES = ("a", "b")


def test_incomplete_table_writes_nothing(spark, tmp_dir):
    df = spark.createDataFrame([(1.0, None, 1), (2.0, 3.0, 0)], "a double, b double, churn int")
    path = os.path.join(tmp_dir, "out")
    with pytest.raises(IncompleteError):
        write_processed(df, path, FEATURES)
    assert not os.path.exists(path)


def test_written_table_reads_back(spark, tmp_dir):
    df = spark.createDataFrame([(1.5, -2.25, 1), (1.5, -2.25, 1), (0.1, 3.0, 0)], "a double, b double, churn int")
    path = os.path.join(tmp_dir, "out")
    write_processed(df, path, FEATURES)
    back = sorted(tuple(r) for r in read_processed(spark, path).collect())
    assert back == sorted(tuple(r) for r in df.collect())


def test_reload_failures(spark, tmp_dir):
    with pytest.raises(FileNotFoundError):
        read_processed(spark, os.path.join(tmp_dir, "missing"))
    no_target = os.path.join(tmp_dir, "no_target")
    spark.createDataFrame([(1.0, 2.0)], "a double, b double").write.option("header", True).csv(no_target)
    with pytest.raises(TargetError):
        read_processed(spark, no_target)


def test_leakage_and_target_guards(spark):
    with pytest.raises(LeakageError):
        check_leakage(["policy_duration", "smoker"])
    bad = spark.createDataFrame([("1",), ("x",)], "churn string")
    with pytest.raises(TargetError):
        validate_target(bad)
    good = validate_target(spark.createDataFrame([("1",), ("0.0",)], "churn string"))
    assert [r[0] for r in good.collect()] == [1, 0]


def test_inventory_reports_missing_sources(spark, tmp_dir):
    folder = write_tables(
        spark, tmp_dir,
        policyholders=[{"row_no": 0, "holder_ref": "a"}, {"row_no": 1, "holder_ref": "b"}],
        source_manifest=[
            {"source_name": "holders", "format": "csv", "location": "h.csv", "table_name": "policyholders", "role": "base"},
            {"source_name": "plans", "format": "xlsx", "location": "p.xlsx", "table_name": "plan_sheet", "role": "side"},
            {"source_name": "claims", "format": "csv", "location": "c.csv", "table_name": None, "role": "unused"},
        ],
    )
    got = {r["source_name"]: tuple(r)[2:] for r in dataset_inventory(spark, folder).collect()}
    assert got["holders"] == (True, 2, 9, None)
    assert got["plans"] == (False, None, None, None)
    assert got["claims"] == (False, None, None, None)
