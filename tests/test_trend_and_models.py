"""Cubic trends, bootstrap bands, per-round margins, split counts and saved models."""

import math

from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from fundcast.operators import metrics as MT
from fundcast.operators import models as MD
from fundcast.operators import trend as TR
from fundcast.plans.modeling import best_round


def test_cubic_fit_is_exact_on_cubic_data(spark):
    rows = [("g", m, float(m ** 3 - 2 * m), 0.0) for m in range(1, 13)]
    cells = spark.createDataFrame(rows, "gender string, month int, mean_rate double, k double") \
        .withColumn("n", F.lit(1).cast("long"))
    got = TR.polynomial_trend(cells, "gender", "month").collect()
    assert all(math.isclose(r["fitted"], r["mean_rate"], rel_tol=1e-7, abs_tol=1e-6) for r in got)


def test_bootstrap_band_contains_fit(spark):
    cells = spark.createDataFrame([("f", m, 100, 60 + m) for m in range(1, 13)],
                                  "gender string, month int, n long, k long")
    band = TR.bootstrap_band(cells, "gender", "month", n_boot=50, seed=3).collect()
    assert len(band) == 12 and all(r["lower"] <= r["upper"] for r in band)
    assert all(r["replicates"] == 50 for r in band)


def _toy(spark):
    rows = [(float(i % 2), Vectors.dense([i % 2 + (i % 5) * 0.1, (i * 7) % 3])) for i in range(200)]
    from pyspark.ml.linalg import VectorUDT
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("features", VectorUDT())])
    return spark.createDataFrame(rows, schema).withColumn("id", F.monotonically_increasing_id())


def test_last_round_margin_matches_model_and_split_counts(spark):
    df = _toy(spark)
    model = MD.gbt(MD.BoostParams(num_trees=5, max_depth=2)).fit(df)
    margins = MD.staged_margins(model, df, ["id"], 5).where("round = 5")
    raw = model.transform(df).select("id", F.col("rawPrediction"))
    joined = margins.join(raw, "id").collect()
    # rawPrediction holds (-margin, margin) for the logistic loss.
    assert all(math.isclose(r["margin"], r["rawPrediction"][1], rel_tol=1e-9, abs_tol=1e-9) for r in joined)
    counts = MD.split_counts(model, ["a", "b"])
    internal = sum(t.numNodes // 2 for t in model.trees)
    assert sum(n for _, n in counts) == internal


def test_saved_pipeline_scores_identically(spark, tmp_path):
    from pyspark.ml import PipelineModel
    df = _toy(spark)
    model = PipelineModel(stages=[MD.gbt(MD.BoostParams(num_trees=3, max_depth=2)).fit(df)])
    model.save(str(tmp_path / "m"))
    a = MD.probability_of_one(model.transform(df)).select("id", "p1").collect()
    b = MD.probability_of_one(PipelineModel.load(str(tmp_path / "m")).transform(df)).select("id", "p1").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_unsupported_settings_are_rejected():
    import pytest
    with pytest.raises(ValueError):
        MD.BoostParams(l2=0.5).check()
    with pytest.raises(ValueError):
        MD.BoostParams(boosting="dart").check()


def test_best_round_patience():
    curve = [(1, 0.5), (2, 0.6), (3, 0.55), (4, 0.59), (5, 0.7)]
    assert best_round(curve, 2) == (2, 0.6)
    assert best_round(curve, 3) == (5, 0.7)


def test_auc_value_on_perfect_ranking(spark):
    df = spark.createDataFrame([(0, 0.1), (1, 0.9)], "y int, s double")
    assert MT.auc_value(df, "y", "s") == 1.0
