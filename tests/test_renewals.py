"""Renewal, claims and retention jobs against plain Python over the same rows, and against worked cases."""

import os
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from lapsewise.plans import renewals, training
from lapsewise.sources.tables import read_table


def rows(spark, folder, name):
    return [r.asDict() for r in read_table(spark, folder, name).collect()]


def clean(text):
    return text.strip().lower() if text is not None else None


def test_renewal_features(spark, odd):
    policies, claims = rows(spark, odd, "policies"), rows(spark, odd, "claims")
    history = defaultdict(list)
    for p in policies:
        history[p["holder_ref"] or ("own", p["policy_id"])].append(p)
    dates = defaultdict(list)
    for c in claims:
        if c["claim_date"]:
            dates[c["policy_id"]].append(c["claim_date"])
    want = {}
    for p in policies:
        if p["policy_end"] and clean(p["renewal_status"]) in ("lapsed", "renewed"):
            own = history[p["holder_ref"] or ("own", p["policy_id"])]
            starts = [q["policy_start"] for q in own if q["policy_start"]]
            years = max(1.0, (p["policy_end"] - min(starts)).days / 365.25) if starts else 1.0
            n = sum(d <= p["policy_end"] for q in own for d in dates[q["policy_id"]])
            want[p["policy_id"]] = (n, years, n / years, years / (1 + n), int("family" in (p["policy_type"] or "").lower()), int(clean(p["renewal_status"]) == "lapsed"))
    got = {r["policy_id"]: (r["n_claims"], r["policy_duration"], r["claim_frequency_ratio"], r["no_claim_years"], r["family_floater_flag"], r["churn"])
           for r in renewals.renewal_feature_table(spark, odd).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_claims_check(spark, odd):
    policies, claims = {p["policy_id"]: p for p in rows(spark, odd, "policies")}, rows(spark, odd, "claims")
    first, want = {}, set()
    key = lambda c: tuple(str(v) for k, v in c.items() if k != "claim_id")
    for c in sorted(claims, key=lambda c: c["claim_id"]):
        p, day, paid, amount = policies.get(c["policy_id"]), c["claim_date"], c["settlement_amount"], c["claim_amount"]
        faults = {
            "unknown_policy": p is None,
            "outside_cover": p is not None and (day is None or bool(p["policy_start"] and day < p["policy_start"]) or bool(p["policy_end"] and day > p["policy_end"])),
            "overpaid": None not in (paid, amount) and paid > amount,
            "paid_unapproved": paid is not None and paid > 0 and clean(c["claim_status"]) != "approved",
            "repeat": key(c) in first,
        }
        first.setdefault(key(c), c["claim_id"])
        want |= {(c["claim_id"], f, c["policy_id"]) for f, found in faults.items() if found}
    got = [tuple(r) for r in renewals.claims_register_check(spark, odd).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_retention(spark, odd):
    start, days = {}, defaultdict(list)
    for p in rows(spark, odd, "policies"):
        a, b, h = p["policy_start"], p["policy_end"], p["holder_ref"]
        if None not in (a, b, h) and a <= b:
            start[h] = min(start.get(h, a.year), a.year)
            days[h].append((a, b))
    size = Counter(start.values())
    want = {(c, y): (size[c], sum(s == c and any(a <= date(y, 12, 31) <= b for a, b in days[h]) for h, s in start.items()))
            for c in size for y in range(c, 2032)}
    got = {(r["cohort_year"], r["year"]): (r["n_holders"], r["n_insured"]) for r in renewals.holder_retention_cohorts(spark, odd).collect()}
    assert got == want


def test_campaign_targets(spark, monkeypatch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    monkeypatch.setattr(training, "BOOSTING_ROUNDS", 3)
    got = training.retention_campaign_targets(spark, folder).collect()
    scores = {r["row_no"]: r["probability"] for r in training.churn_scores_all_holders(spark, folder).collect()}
    regions = defaultdict(list)
    for r in training.latest_versions(read_table(spark, folder, "policyholders")).collect():
        regions[r["region"]].append((-scores[r["row_no"]], r["row_no"]))
    want = {(region, i + 1, row) for region, own in regions.items() for i, (_, row) in enumerate(sorted(own)[:-(-len(own) // 10)])}
    assert {(r["region"], r["target_rank"], r["row_no"]) for r in got} == want and len(got) == len(want)
