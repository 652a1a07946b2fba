"""Live scores, folds, catalogs and exports against the laws they promise, on the small tables."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from fundcast.operators import models as MD
from fundcast.operators import sampling as SM
from fundcast.plans import features, modeling, reports
from fundcast.plans.staging import PROJECT_TABLES, load_staged, prepared_projects
from fundcast.sources import delimited
from fundcast.sources.tables import read_tables


def test_live_scores_come_from_the_saved_model(spark, sf001):
    _, path, _ = modeling.train_and_save(spark, sf001, params=replace(modeling.DEFAULT_PARAMS, num_trees=5))
    scores = {r["project_id"]: r["probability"] for r in modeling.score_live_projects(spark, sf001, path).collect()}
    again = {r["project_id"]: r["probability"] for r in modeling.score_live_projects(spark, sf001, path).collect()}
    tables = read_tables(spark, sf001, *PROJECT_TABLES)
    live = prepared_projects(*[tables[name] for name in PROJECT_TABLES], resolved=False).select("project_id").collect()
    assert scores == again and set(scores) == {r["project_id"] for r in live}
    assert all(0 <= p <= 1 for p in scores.values())


def test_folds_share_out_the_training_rows(spark, sf001, monkeypatch):
    monkeypatch.setattr(modeling, "DEFAULT_PARAMS", replace(modeling.DEFAULT_PARAMS, num_trees=2))
    rows = modeling.cv_fold_auc(spark, sf001).collect()
    count = modeling.split_projects(spark, sf001)[0].count()
    assert sorted(r["fold"] for r in rows) == [*range(5)] and sum(r["valid_rows"] for r in rows) == count
    assert all(r["train_rows"] + r["valid_rows"] == count for r in rows)
    assert max(r["valid_rows"] for r in rows) - min(r["valid_rows"] for r in rows) <= 2


def test_catalog_names_every_position(spark, sf001):
    catalog = features.feature_catalog(spark, sf001).where("role = 'feature'").orderBy("position").collect()
    vector = modeling.MD.fit_features(modeling.split_projects(spark, sf001)[0], modeling.PROJECT_SPEC).transform(modeling.split_projects(spark, sf001)[1]).first()["features"]
    assert [r["position"] for r in catalog] == [*range(len(vector))] and len({r["feature"] for r in catalog}) == len(catalog)


def test_staged_features_without_some_funded_projects(spark, sf001):
    staged = load_staged(spark, sf001)
    funded, count = staged.where("project_current_status = 1").count(), staged.count()
    rows = features.features_from_staged(spark, sf001, drop_n=7)
    assert rows.count() == count - 7 and rows.where("label = 1").count() == funded - 7
    assert {"care_hunger", "warmth"} <= {*rows.columns}


def test_weights_count_as_repeated_rows(spark):
    rows = spark.range(400).select((F.col("id") % 4 == 0).cast("double").alias("label"), F.rand(1).alias("x"))
    vectors = MD.VectorAssembler(inputCols=["x"], outputCol="features").transform(rows)
    weighted = SM.class_weights(vectors, "label", "fixed", 3.0)
    params = replace(modeling.DEFAULT_PARAMS, num_trees=1, max_depth=1, min_rows_per_leaf=400)
    mean = MD.probability_of_one(MD.gbt(params, weight_col="weight").fit(weighted).transform(vectors)).agg(F.avg("p1")).first()[0]
    plain = MD.probability_of_one(MD.gbt(params).fit(vectors).transform(vectors)).agg(F.avg("p1")).first()[0]
    # Three times a quarter is as much as the rest: no label is likelier.
    assert mean == pytest.approx(0.5, abs=1e-6) and plain < 0.4


def test_exported_profiles_read_back(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(reports, "run_dir", lambda spark, name: f"{tmp_path}/{name}")
    profiles = reports.donor_profiles(spark, sf001)
    back = delimited.read_delimited(spark, f"{tmp_path}/donor_profiles_csv", profiles.schema, "donor_id", missing=())
    assert back.dtypes == profiles.dtypes and {*map(tuple, back.collect())} == {*map(tuple, profiles.collect())}
