"""Score open applications delivered as a stream with the saved application model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fundcast.plans.legacy import fit_legacy, legacy_tables, prepare_applications, score_rows
from fundcast.sources.storage import run_dir
from fundcast.sources.tables import SCHEMAS, table_path
from fundcast.streaming.upsert import UpsertPlan, bucket, current_rows, run_upsert_stream, stream_table

SCORE_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("pred", T.DoubleType())])


def score_stream(spark: SparkSession, data_dir: str, model_path: str, root: str,
                 stop_after_batches: int | None = None) -> DataFrame:
    """Stream open applications, score each id once with a saved model, return the scores."""
    _, roll = legacy_tables(spark, data_dir)
    model = PipelineModel.load(model_path)
    events = stream_table(spark, table_path(data_dir, "open_applications"),
                          SCHEMAS["open_applications"])

    def recompute(rows: DataFrame) -> DataFrame:
        return score_rows(model, prepare_applications(rows.drop("__part"), roll), ["id"])

    plan = UpsertPlan("id", ("id",), "__part", bucket("id"), recompute)
    run_upsert_stream(spark, events, plan, root, stop_after_batches=stop_after_batches)
    return current_rows(spark, root, ("id",), SCORE_SCHEMA)


def score_open_applications_stream(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score open applications read as a stream, with the model saved at ``model_path`` or one trained now."""
    path = model_path or fit_legacy(spark, data_dir)[0]
    return score_stream(spark, data_dir, path, run_dir(spark, "open_scores"))
