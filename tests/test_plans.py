"""Physical plans stay JVM-side and never put row-level data through one window task."""

import re

import pytest

from lapsewise.plans import features, modelling, training


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [features.feature_table, features.aligned_sources, modelling.prepare_for_modeling,
                                 training.stratified_split_rows])
def test_no_python_and_no_global_window(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan), plan


def test_scans_prune_columns(spark, sf001):
    df = features.city_tiers(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    assert schemas and all("holder_ref" not in s and "loaded_at" not in s for s in schemas), schemas
    assert "PythonUDF" not in plan


def test_plan_text_is_read_before_plans_are_repeated(spark, sf001):
    plan = _plan(features.risk_features(spark, sf001))
    assert "regexp_replace(monthly_premium#" in plan and "regexp_replace(ds11_" not in plan, plan
