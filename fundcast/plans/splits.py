"""Sampling, splitting, fold and weighting jobs over resolved projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.operators import sampling as SM
from fundcast.plans.staging import LABEL, STAGED_ROWS_SQL, load_staged
from fundcast.sources.tables import read_table

DEFAULT_SEED = 42


def head_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """The first tenth of projects by posting date, then id: the quick-run sample."""
    p = read_table(spark, data_dir, "projects").select("project_id", "project_posted_date")
    out = SM.head_sample(p, ["project_posted_date", "project_id"], fraction=fraction)
    return out.select("project_id", "project_posted_date", "position")


HEAD_SAMPLE_SQL = """
WITH r AS (SELECT project_id, project_posted_date,
                  row_number() OVER (ORDER BY project_posted_date, project_id COLLATE C)::BIGINT AS position
           FROM projects)
SELECT * FROM r WHERE position <= floor((SELECT count(*) FROM projects) * 0.1)
"""


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_staged(spark, data_dir).select("project_id", F.col(LABEL).alias("label"))


def undersample_positives(spark: SparkSession, data_dir: str, drop_n: int | None = None,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Remove exactly ``drop_n`` funded projects chosen by seed.

    Without ``drop_n`` the job removes the surplus of positives over negatives,
    which balances the classes.
    """
    rows = _labelled(spark, data_dir)
    if drop_n is None:
        counts = rows.agg(F.count_if(F.col("label") == 1).alias("p"),
                          F.count_if(F.col("label") == 0).alias("n")).first()
        drop_n = max(int(counts["p"]) - int(counts["n"]), 0)
    return SM.undersample_class(rows, "project_id", "label", 1, drop_n, seed)


def train_test_split(spark: SparkSession, data_dir: str, test: float = 0.25,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded, unstratified split with an exact test share of ``round(N * test)``."""
    return SM.exact_split(_labelled(spark, data_dir), "project_id", seed, test).select(
        "project_id", "label", "split")


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 5, repeats: int = 1,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded, unstratified k-fold membership, optionally repeated."""
    return SM.kfold_assign(_labelled(spark, data_dir), "project_id", k, repeats, seed)


def stratified_kfold_assign(spark: SparkSession, data_dir: str, k: int = 5,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded folds that keep the class ratio."""
    return SM.stratified_kfold_assign(_labelled(spark, data_dir), "project_id", "label", k, seed)


def class_weights(spark: SparkSession, data_dir: str, mode: str = "balanced",
                  factor: float = 2.0) -> DataFrame:
    """Per-project training weights that balance the two funding classes."""
    return SM.class_weights(_labelled(spark, data_dir), "label", mode, factor).select(
        "project_id", "label", "weight")


CLASS_WEIGHTS_SQL = STAGED_ROWS_SQL + """
, c AS (SELECT count(*) FILTER (WHERE project_current_status = 0) AS n0,
               count(*) FILTER (WHERE project_current_status = 1) AS n1 FROM staged)
SELECT project_id, project_current_status AS label,
       CASE WHEN project_current_status = 1 THEN n0 / n1 ELSE 1.0 END AS weight
FROM staged, c
"""
