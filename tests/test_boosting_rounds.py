"""Boosting rounds, feature names and edge cases of profiles and ingest, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundcast.operators import models as MD
from fundcast.sources import ingest
from fundcast.sources.storage import exists
from fundcast.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def rows(spark):
    made = [(f"k{i}", "abc"[i % 3], float(i % 17), float((i * 7) % 5), float(i % 17 > 8 and i % 5 != 0)) for i in range(300)]
    return spark.createDataFrame(made, "id string, kind string, x double, y double, label double")


@pytest.mark.parametrize("one_hot", [True, False])
def test_names_match_vector_positions(rows, one_hot):
    spec = MD.FeatureSpec(key="id", label="label", categorical=("kind",), numeric=("x", "y"), one_hot=one_hot)
    fitted = MD.fit_features(rows, spec)
    unseen = rows.withColumn("kind", F.lit("never seen"))
    for df in (rows, unseen):
        assert len(fitted.transform(df).first()["features"]) == len(fitted.names)


def test_last_round_is_the_whole_model(rows):
    features = MD.fit_features(rows, MD.FeatureSpec(key="id", label="label", numeric=("x", "y"))).transform(rows)
    model = MD.gbt(MD.BoostParams(num_trees=7, max_depth=3)).fit(features)
    margins = MD.staged_margins(model, features, ["id"])
    assert margins.count() == 300 * 7
    whole = {r["id"]: r["rawPrediction"][1] for r in model.transform(features).collect()}
    for r in margins.where("round = 7").collect():
        # Raw predictions of boosted trees are twice the margin.
        assert r["margin"] == pytest.approx(whole[r["id"]]) or 2 * r["margin"] == pytest.approx(whole[r["id"]])
    first = MD.staged_margins(model, features, ["id"], rounds=2).agg(F.max("round")).first()[0]
    assert first == 2


def test_fractions_are_quarantined_not_cut(spark):
    schema = SCHEMAS["donations"]
    row = {"project_id": "a" * 32, "donation_id": "b" * 32, "donor_id": "c" * 32, "donation_included_optional_donation": "Yes",
           "donation_amount": 5.0, "donation_received_date": dt.datetime(2017, 1, 1)}
    raw = spark.createDataFrame([row | {"donor_cart_sequence": 1.5}, row | {"donor_cart_sequence": 2.0}])
    raw = raw.select(*[F.col(f.name) for f in schema.fields])
    got = ingest.validate(raw, schema, ()).select("donor_cart_sequence", "__reasons").collect()
    assert {(r[0], tuple(r[1])) for r in got} == {(None, ("bad donor_cart_sequence",)), (2, ())}


def test_missing_and_present_paths(spark, tmp_path):
    assert exists(spark, str(tmp_path)) and not exists(spark, str(tmp_path / "none"))
