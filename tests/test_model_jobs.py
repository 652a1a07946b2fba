"""Model jobs end to end: hold-out AUC, what-if laws, search traces and importances."""

import math
from fundcast.plans import modeling as MO
from fundcast.plans.staging import load_staged


def test_funding_model_holdout_auc_and_rows(spark, data_root):
    d = str(data_root / "sf0.1")
    scored, path, auc = MO.train_and_save(spark, d)
    rows = scored.collect()
    staged = {r["project_id"]: r["project_current_status"] for r in load_staged(spark, d).collect()}
    assert len({r["project_id"] for r in rows}) == len(rows)
    assert all(staged[r["project_id"]] == r["label"] for r in rows)
    assert 0.2 <= len(rows) / len(staged) <= 0.3
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    if len(rows) >= 400:
        assert auc >= 0.62


def test_search_trace_laws(spark):
    trials = spark.createDataFrame(
        [(1, 50, 0.5, 0.6, 0.61), (2, 70, 0.52, 0.6, 0.60), (3, 90, 0.5, 0.7, 0.64), (4, 50, 0.5, 0.6, 0.64)],
        "trial int, num_trees int, feature_fraction double, row_fraction double, mean_auc double")
    got = MO.trace(trials).orderBy("trial").collect()
    assert [r["best_so_far"] for r in got] == [0.61, 0.61, 0.64, 0.64]
    assert got[0]["step"] is None and math.isclose(got[1]["step"], math.sqrt(400 + 0.0004))
    assert [r["is_new_best"] for r in got] == [True, False, True, False]


def test_random_search_draws_lie_on_the_grid():
    draws = MO.draw_settings(5, 42)
    assert draws == MO.draw_settings(5, 42)
    for trees, ff, rf in draws:
        assert trees in MO.TREE_GRID and ff in MO.FRACTION_GRID and rf in MO.FRACTION_GRID
    import pytest
    with pytest.raises(ValueError):
        MO.draw_settings(5, 42, l2=0.5)


def test_final_model_importances(spark, sf001):
    table = MO.train_final_and_export(spark, sf001, max_rounds=30, patience=10).collect()
    ranks = sorted(r["rank"] for r in table)
    assert ranks == list(range(1, len(table) + 1))
    assert all(r["splits"] >= 1 for r in table)
    feats = [r["feature"] for r in table]
    assert len(set(feats)) == len(feats)
    assert all(f.startswith(("essay:", "need:")) or f.isidentifier() for f in feats)
