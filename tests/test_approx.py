"""Approximate quantiles and distinct counts stay inside their stated error bounds."""

import bisect
from collections import defaultdict

from fundcast.plans import reports as R
from fundcast.plans.staging import load_staged
from fundcast.sources.tables import read_table


def _within_rank_bound(values, v, p):
    """``v`` is an actual value whose 1-based rank can lie within 0.01 n + 1 of p n."""
    n = len(values)
    if v not in values:
        return False
    lo = bisect.bisect_left(values, v) + 1
    hi = bisect.bisect_right(values, v)
    slack = 0.01 * n + 1
    return lo - slack <= p * n <= hi + slack


def test_cost_quantiles_by_state_bound(spark, sf001):
    costs = defaultdict(list)
    for r in load_staged(spark, sf001).select("school_state", "project_cost").collect():
        costs[r[0]].append(r[1])
    for r in R.approx_cost_quantiles_by_state(spark, sf001).collect():
        vals = sorted(costs[r["school_state"]])
        assert r["n"] == len(vals)
        assert _within_rank_bound(vals, r["p50"], 0.5) and _within_rank_bound(vals, r["p90"], 0.9)


def test_donation_quartiles_by_state_bound(spark, odd):
    donors = {r[0]: r[1] for r in read_table(spark, odd, "donors").select("donor_id", "donor_state").collect()}
    seen, amounts = set(), defaultdict(list)
    for r in read_table(spark, odd, "donations").select("donation_id", "donor_id", "donation_amount").collect():
        if r[0] in seen or r[1] not in donors:
            continue
        seen.add(r[0])
        amounts[donors[r[1]]].append(r[2])
    got = R.approx_donation_quantiles_by_donor_state(spark, odd).collect()
    assert {r["donor_state"] for r in got} == set(amounts)
    for r in got:
        vals = sorted(amounts[r["donor_state"]])
        assert r["n"] == len(vals)
        for p, c in ((0.25, "q1"), (0.5, "q2"), (0.75, "q3")):
            assert _within_rank_bound(vals, r[c], p)


def test_distinct_donor_estimate_bound(spark, odd):
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in read_table(spark, odd, "donations").select("project_id", "donor_id").collect():
        exact[r[0]].add(r[1])
        rows[r[0]] += 1
    for r in R.approx_distinct_donors_per_project(spark, odd).collect():
        e = len(exact[r["project_id"]])
        assert r["donations"] == rows[r["project_id"]]
        assert abs(r["est_donors"] - e) <= max(1, 0.05 * e)
