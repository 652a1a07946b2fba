"""Labelled feature tables for the funding model, and their feature catalog."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.operators import models as MD
from fundcast.operators import sampling as SM
from fundcast.plans.modeling import PROJECT_SPEC, TEXT_TERMS, project_rows, split_projects
from fundcast.plans.staging import TAG_COLUMNS, load_staged, stage_project_table

# Feature spec of the staged path: tag counts travel as their own columns.
STAGED_SPEC = MD.FeatureSpec(
    key=PROJECT_SPEC.key, label=PROJECT_SPEC.label, categorical=PROJECT_SPEC.categorical,
    numeric=PROJECT_SPEC.numeric, text=PROJECT_SPEC.text)


def fit_project_features(spark: SparkSession, data_dir: str, one_hot: bool = False, scaling: str | None = "standard",
                         text_terms: int = TEXT_TERMS, max_n: int = 1,
                         sample: float | None = None) -> tuple[DataFrame, MD.FittedFeatures]:
    """Features of the raw project tables, and the fit with its catalog and code dictionary.

    Categories become codes or one position per value (``one_hot``); numerics are
    scaled by 'standard', 'minmax' or not at all (None). Each text keeps its
    ``text_terms`` most frequent terms of up to ``max_n`` words. ``sample`` takes
    that share of the projects, the first by id.
    """
    rows = project_rows(load_staged(spark, data_dir), max_n)
    if sample is not None:
        rows = SM.head_sample(rows, ["project_id"], sample).drop("position")
    spec = replace(PROJECT_SPEC, one_hot=one_hot, scaling=scaling,
                   text=tuple(replace(t, k=text_terms) for t in PROJECT_SPEC.text))
    feats = MD.fit_features(rows, spec)
    return feats.transform(rows).select("project_id", F.col("label").cast("long"), "features"), feats


def build_project_features(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Raw project tables to (project_id, label, features): codes, scaled numerics, tags, TF-IDF.

    Takes the options of :func:`fit_project_features`.
    """
    return fit_project_features(spark, data_dir, **options)[0]


def features_from_staged(spark: SparkSession, data_dir: str, drop_n: int | None = None,
                         seed: int = 42) -> DataFrame:
    """Staged table (written and read back) to features, tag columns passed through.

    With ``drop_n`` that many funded projects are first removed at random.
    """
    staged = stage_project_table(spark, data_dir)
    rows = project_rows(staged)
    if drop_n:
        rows = SM.undersample_class(rows, "project_id", "label", 1, drop_n, seed)
    feats = MD.fit_features(rows, STAGED_SPEC)
    return feats.transform(rows).select("project_id", F.col("label").cast("long"), "features",
                                        *TAG_COLUMNS)


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position of the training feature vector with its name and source, plus id and label."""
    train, _ = split_projects(spark, data_dir)
    feats = MD.fit_features(train, PROJECT_SPEC)
    cat = feats.catalog(spark).withColumn("role", F.lit("feature"))
    other = spark.createDataFrame([(None, "project_id", "staged", "id"),
                                   (None, "project_current_status", "staged", "label")],
                                  "position int, feature string, source string, role string")
    return cat.unionByName(other)
