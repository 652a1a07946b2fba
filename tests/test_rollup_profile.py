"""Roll-ups, donor profiles, quantiles, box statistics and null audits."""

import math
from fundcast.operators import rollup as R


def test_line_item_rollup_example(spark):
    items = spark.createDataFrame(
        [("p", "book", 2.0, 5.0), ("p", "book", 1.0, 20.0), ("p", "pen", 10.0, 6.0), ("p", None, 3.0, None),
         ("q", "desk", None, None)],
        "project_id string, resource_item_name string, resource_quantity double, resource_unit_price double")
    got = {r["project_id"]: r for r in R.resource_rollup(items).collect()}
    p = got["p"]
    assert (p["num_unique_items"], p["total_quantity"], p["mean_cost"], p["total_cost"]) == (2, 16.0, 30.0, 90.0)
    assert (p["median_cost"], p["max_cost"], p["min_cost"]) == (20.0, 60.0, 10.0)
    q = got["q"]
    assert (q["num_unique_items"], q["total_quantity"], q["total_cost"]) == (1, 0.0, 0.0)
    assert q["mean_cost"] is None and q["median_cost"] is None and q["max_cost"] is None


def test_donor_profile_cases(spark):
    donors = spark.createDataFrame([("a", "X"), ("b", "Y"), ("c", "Z")], "donor_id string, donor_state string")
    pays = spark.createDataFrame(
        [("a", "1", 10.0), ("a", "2", 30.0), ("a", "2", 30.0), ("b", "3", 25.0), ("b", "4", 0.1),
         ("zz", "5", 50.0), ("c", "6", 0.05)],
        "donor_id string, donation_id string, donation_amount double")
    got = {r["donor_id"]: r for r in R.contributor_profile(donors, pays).collect()}
    assert set(got) == {"a", "b"}
    a, b = got["a"], got["b"]
    assert a["donations_count"] == 2 and a["donation_mean_amount"] == 20.0 and a["one_time_donor"] == 0
    assert math.isclose(a["donation_std_amount"], 14.142136, rel_tol=1e-6)
    assert b["donations_count"] == 1 and b["donation_std_amount"] == 0.0 and b["one_time_donor"] == 1
