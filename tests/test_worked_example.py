"""The five-holder example worked by hand from the feature formulas."""

import pytest

from helpers import write_tables
from lapsewise.plans import features as fx


@pytest.fixture()
def example(spark, tmp_dir):
    holders = [
        {"row_no": 0, "holder_ref": "a", "age": 40.0, "income_lpa": 10.0, "smoker": "Yes", "city": " Pune"},
        {"row_no": 1, "holder_ref": "b", "age": 30.0, "income_lpa": 5.0, "smoker": "no", "city": "pune"},
        {"row_no": 2, "holder_ref": "c", "age": 20.0, "income_lpa": 0.0, "smoker": "TRUE", "city": "PUNE "},
        {"row_no": 3, "holder_ref": "d", "age": 60.0, "income_lpa": 20.0, "smoker": "maybe", "city": None},
        {"row_no": 4, "holder_ref": "e", "age": None, "income_lpa": 4.0, "smoker": "False", "city": "Agra"},
    ]
    medical = [
        {"row_no": 0, "premiumprice": 20000, "diabetes": 0, "anychronicdiseases": 1},
        {"row_no": 1, "premiumprice": 30000, "diabetes": 1, "anychronicdiseases": 0},
    ]
    plans = [
        {"row_no": 0, "age": "20", "oi": "0", "monthly_premium": "1000", "pre_existing_conditions": "No",
         "policy_tier_encoded": "0", "provider_type_encoded": "0", "recommended_policy": "Individual", "policy_tier": "Basic"},
        {"row_no": 1, "age": "32", "oi": "2", "monthly_premium": "2000", "pre_existing_conditions": "Yes",
         "policy_tier_encoded": "1", "provider_type_encoded": "1", "recommended_policy": "Family Floater", "policy_tier": "Gold"},
        {"row_no": 2, "age": "40", "oi": "1", "monthly_premium": "500", "pre_existing_conditions": "No",
         "policy_tier_encoded": "2", "provider_type_encoded": "0", "recommended_policy": "Senior", "policy_tier": "FAMILY Plus"},
    ]
    return write_tables(spark, tmp_dir, policyholders=holders, medical_profiles=medical, plan_sheet=plans)


EXPECTED = {
    # row_no: premium, risk score, z, churnlabel, cfr, duration, engagement, no-claim years, family, tier
    0: (0.032, 14.836364, 0.671784, 0, 0.0, 25.0, 26.0, 25.0, 0, "tier_2"),
    1: (0.108, 41.472727, -1.101143, 1, 0.333333, 6.0, 4.0, 2.0, 1, "tier_2"),
    2: (0.0, 3.2, -0.095851, 0, 1.0, 1.0, 2.7, 0.5, 1, "tier_2"),
    3: (0.021, 8.836364, 0.679084, 0, 0.0, 45.0, 46.0, 45.0, 0, "tier_3"),
    4: (0.110, 42.2, -0.543448, 1, 2.0, 1.0, 2.333333, 0.333333, 1, "tier_3"),
}


def test_worked_example(spark, example):
    rows = {r["row_no"]: r for r in fx.labelled_features(spark, example).collect()}
    z = {r["row_no"]: r["z"] for r in fx.risk_noise(spark, example).collect()}
    assert sorted(rows) == list(range(5))
    for k, (prem, risk, zz, label, cfr, dur, eng, ncy, fam, tier) in EXPECTED.items():
        r = rows[k]
        assert r["premium"] == pytest.approx(prem, abs=1e-6)
        assert r["risk_score"] == pytest.approx(risk, abs=1e-5)
        assert z[k] == pytest.approx(zz, abs=1e-6)
        assert r["churnlabel"] == label
        assert r["claim_frequency_ratio"] == pytest.approx(cfr, abs=1e-6)
        assert r["policy_duration"] == pytest.approx(dur)
        assert r["engagement_score"] == pytest.approx(eng, abs=1e-6)
        assert r["no_claim_years"] == pytest.approx(ncy, abs=1e-6)
        assert r["family_floater_flag"] == fam
        assert r["city_tier"] == tier


def test_empty_side_table_fails(spark, tmp_dir):
    folder = write_tables(
        spark, tmp_dir,
        policyholders=[{"row_no": 0, "holder_ref": "a", "age": 30.0}],
        medical_profiles=[],
        plan_sheet=[{"row_no": 0, "age": "20"}],
    )
    with pytest.raises(ValueError, match="medical_profiles"):
        fx.feature_table(spark, folder)


def test_feature_table_is_written_small(spark, example):
    """A column that few jobs need, such as the region, isn't carried along for all, and the files are packed tightly."""
    base = fx.feature_base(spark, example).table
    assert not {"region", "position"} & set(base.columns)
    assert all(file.endswith(".zstd.parquet") for file in base.inputFiles())
    regions = fx.feature_base(spark, example, ["region"]).table
    assert regions.columns == ["row_no", "region", *base.columns[1:]]
