"""Reports on renewals against plain Python over the same rows."""

from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from lapsewise.operators import models as ML
from lapsewise.plans import renewal_model, renewal_reports, renewals


@pytest.fixture(scope="module")
def model(spark, odd):
    if renewal_model.load_model(spark, odd) is None:
        renewal_model.train_renewal_churn(spark, odd, rounds=5)
    return renewal_model.load_model(spark, odd)


def test_agents(spark, odd):
    segments, agents = defaultdict(list), defaultdict(list)
    for r in renewals.decided_policies(spark, odd).collect():
        segment = (r["policy_end"].year, r["city_tier"], r["family_floater_flag"], r["n_claims"] > 0)
        segments[segment].append(r["churn"])
        agents[r["agent"]].append((segment, r["churn"]))
    rate = {s: sum(own) / len(own) for s, own in segments.items()}
    got = {r["agent"]: tuple(r)[1:] for r in renewal_reports.agent_lapse_comparison(spark, odd).collect()}
    assert got.keys() == agents.keys() and None in got
    for agent, own in agents.items():
        lapsed, expected = sum(y for _, y in own), sum(rate[s] for s, _ in own)
        spread = sum(rate[s] * (1 - rate[s]) for s, _ in own) ** 0.5
        ratio = pytest.approx(lapsed / expected) if expected else None
        assert got[agent] == (len(own), lapsed, pytest.approx(expected), ratio, pytest.approx(spread, abs=1e-9))


def pooled(points):
    """The best non-decreasing fit to (x, y) points as [(first x, last x, value)], by pooling neighbours that decrease."""
    by_x = defaultdict(list)
    for x, y in points:
        by_x[x].append(y)
    blocks = []
    for x, ys in sorted(by_x.items()):
        blocks.append([x, x, sum(ys), len(ys)])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3]:
            _, last, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0], last, blocks[-1][2] + total, blocks[-1][3] + n]
    return [(first, last, total / n) for first, last, total, n in blocks]


def corrected(blocks, p):
    if p <= blocks[0][0]:
        return blocks[0][2]
    for (_, last, low), (first, _, high) in zip(blocks, blocks[1:]):
        if p <= last:
            return low
        if p < first:
            return low + (high - low) * (p - last) / (first - last)
    return blocks[-1][2]


def test_forecast(spark, odd, model):
    preparation, trained = model
    test = renewals.renewal_feature_table(spark, odd).where(F.col("policy_end") >= renewal_model.TEST_FROM)
    known = [tuple(r) for r in ML.score(trained, preparation.apply(test), keep=["churn"]).select("probability", "churn").collect()]
    blocks = pooled(known)
    assert sum(corrected(blocks, p) for p, _ in known) == pytest.approx(sum(y for _, y in known))
    insured = {r["policy_id"]: r["sum_insured"] or 0.0 for r in renewal_model.open_renewals(spark, odd).collect()}
    want = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for r in renewal_model.score_open_renewals(spark, odd).collect():
        q, own = corrected(blocks, r["probability"]), insured[r["policy_id"]]
        want[r["policy_end"].replace(day=1)] = [a + b for a, b in zip(want[r["policy_end"].replace(day=1)], (1, q, own, q * own))]
    got = {r["month"]: tuple(r)[1:] for r in renewal_reports.lapse_forecast_by_month(spark, odd).collect()}
    assert got.keys() == want.keys() and all(got[m] == pytest.approx(tuple(want[m])) for m in want)


def test_reasons(spark, odd, model):
    preparation, trained = model
    features = renewal_model.FEATURES
    prepared = {r["policy_id"]: [r[f] for f in features] for r in preparation.apply(renewal_model.open_renewals(spark, odd)).collect()}
    scores = {r["policy_id"]: r["probability"] for r in renewal_model.score_open_renewals(spark, odd).collect()}
    got = defaultdict(dict)
    for r in renewal_reports.renewal_score_reasons(spark, odd).collect():
        got[r["policy_id"]][r["feature"]] = r
    assert got.keys() == prepared.keys() and all(own.keys() == set(features) for own in got.values())
    for policy, own in got.items():
        assert [own[f]["deviation"] for f in features] == prepared[policy]
        assert all(r["contribution"] == 0 for r in own.values() if r["deviation"] == 0)
        assert all(r["probability"] == scores[policy] for r in own.values())
        assert sum(r["contribution"] for r in own.values()) == pytest.approx(scores[policy] - own["city_tier"]["base_probability"])
        order = sorted(own.values(), key=lambda r: (-r["contribution"], r["feature"]))
        assert [r["reason_rank"] for r in order] == [1, 2, 3, 4, 5, 6]
    # Of a few policies every order of switching is tried.
    some = sorted(prepared)[:3]
    rows = [(policy, s, *(v if s >> i & 1 else 0.0 for i, v in enumerate(prepared[policy]))) for policy in some for s in range(64)]
    table = spark.createDataFrame(rows, "policy_id long, s int, " + ", ".join(f"{f} double" for f in features))
    p = {(r["policy_id"], r["s"]): r["probability"] for r in ML.score(trained, table, keep=["policy_id", "s"]).collect()}
    for policy in some:
        want = dict.fromkeys(features, 0.0)
        for order in permutations(range(6)):
            on = 0
            for i in order:
                want[features[i]] += (p[policy, on | 1 << i] - p[policy, on]) / 720
                on |= 1 << i
        assert {f: r["contribution"] for f, r in got[policy].items()} == pytest.approx(want, abs=1e-12)
