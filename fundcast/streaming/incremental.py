"""Maintain the staged project table month by month, resumable and rerunnable.

Each run of posting months is one batch, prepared exactly like the full staging
job and written to a folder of its own; a log then commits the months to the
batch. A staged row counts while its batch is the latest of its month and the
latest that holds its project. So a rerun replaces a month, even by nothing, and
a project that moved to another month appears once. Batches that never reached
the log are not read, and a stopped run resumes at the first month not committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.functions.columns import MONTH_ABBR
from fundcast.plans.staging import PROJECT_TABLES, STAGED_SCHEMA, prepared_projects
from fundcast.sources.storage import exists, run_dir
from fundcast.sources.tables import conform, read_tables

MONTH_KEY = "posted_month_key"


def _month_bounds(key: str) -> tuple[dt.date, dt.date]:
    y, m = (int(x) for x in key.split("-"))
    start = dt.date(y, m, 1)
    end = dt.date(y + (m == 12), m % 12 + 1, 1)
    return start, end


def committed_batches(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed batch of each month."""
    path = f"{root}/committed_months"
    if not exists(spark, path):
        return spark.createDataFrame([], "month string, batch int")
    return spark.read.parquet(path).groupBy("month").agg(F.max("batch").alias("batch"))


def stage_months(tables: dict[str, DataFrame], keys: list[str]) -> DataFrame:
    """Staged rows of the projects posted in the given months (filters pushed to the scan)."""
    cond = None
    for key in keys:
        start, end = _month_bounds(key)
        c = (F.col("project_posted_date") >= F.lit(start)) & (F.col("project_posted_date") < F.lit(end))
        cond = c if cond is None else cond | c
    p = tables["projects"].where(cond)
    items = tables["resources"].join(p.select("project_id"), "project_id", "left_semi")
    # Merge joins: a broadcast would send all teachers and schools through the driver for every month.
    rows = prepared_projects(p, tables["teachers"].hint("merge"), tables["schools"].hint("merge"), items)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBR]), F.col("project_posted_month"))
    key_col = F.concat_ws("-", F.col("project_posted_year").cast("string"),
                          F.lpad(month_no.cast("string"), 2, "0"))
    return rows.withColumn(MONTH_KEY, key_col)


def merge_months(spark: SparkSession, tables: dict[str, DataFrame], root: str, keys: list[str]) -> None:
    """Stage some months as the next batch and commit it."""
    latest = committed_batches(spark, root).agg(F.max("batch")).first()[0]
    batch = 0 if latest is None else latest + 1
    # A folder of this number can only be the rest of a run that stopped before its commit.
    stage_months(tables, keys).write.mode("overwrite").parquet(f"{root}/staged/batch={batch}")
    spark.createDataFrame([(k, batch) for k in keys], "month string, batch int").coalesce(1).write.mode("append").parquet(f"{root}/committed_months")


def run_months(spark: SparkSession, data_dir: str, root: str, stop_after: int | None = None,
               months_per_batch: int = 1) -> list[str]:
    """Process uncommitted months oldest first; return the months processed in this run.

    ``months_per_batch`` greater than 1 merges several months per Spark job,
    which a backfill of many months uses to scan the resource table fewer times.
    """
    tables = read_tables(spark, data_dir, *PROJECT_TABLES)
    months = sorted(r[0] for r in tables["projects"]
                    .select(F.date_format("project_posted_date", "yyyy-MM").alias("m"))
                    .where(F.col("m").isNotNull()).distinct().collect())
    done = {r["month"] for r in committed_batches(spark, root).collect()}
    todo = [k for k in months if k not in done][:stop_after]
    for i in range(0, len(todo), months_per_batch):
        merge_months(spark, tables, root, todo[i:i + months_per_batch])
    return todo


def rerun_month(spark: SparkSession, data_dir: str, root: str, key: str) -> None:
    """Recompute one month and merge it again: its rows and its ids are replaced."""
    merge_months(spark, read_tables(spark, data_dir, *PROJECT_TABLES), root, [key])


def read_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The current rows: one for each staged project."""
    # One row per month, so the log stays small.
    months = F.broadcast(committed_batches(spark, root).withColumnRenamed("month", MONTH_KEY))
    committed = spark.read.parquet(f"{root}/staged")
    rows = committed.join(months, [MONTH_KEY, "batch"])
    newest = rows.groupBy("project_id").agg(F.max("batch").alias("batch"))
    return conform(rows.join(newest, ["project_id", "batch"]), STAGED_SCHEMA)


def incremental_stage_by_month(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the staged table month by month and return it."""
    root = root or run_dir(spark, "incremental_stage")
    run_months(spark, data_dir, root)
    return read_incremental(spark, root)
