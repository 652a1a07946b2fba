"""Incremental donation tables maintained from the donation delivery stream.

Each job reads ``donations`` as a stream, drops copies of a donation id
however late they arrive, and upserts the rows of the days, donors or projects
that each batch touched (see :mod:`fundcast.streaming.upsert`). The final
tables equal the batch reports over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundcast.operators.rollup import contributor_profile
from fundcast.operators.sampling import running_sum_before
from fundcast.sources.storage import run_dir
from fundcast.sources.tables import SCHEMAS, read_table, table_path
from fundcast.streaming.upsert import (
    UpsertPlan, bucket, current_rows, month_part, run_upsert_stream, stream_table,
)

DAILY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("donations", T.LongType()),
    T.StructField("total_amount", T.DoubleType()), T.StructField("distinct_donors", T.LongType()),
])


def daily_totals(events: DataFrame) -> DataFrame:
    """Per day: donations, amount and exact distinct donors."""
    return events.groupBy("day").agg(
        F.count(F.lit(1)).alias("donations"), F.sum("donation_amount").alias("total_amount"),
        F.count_distinct("donor_id").alias("distinct_donors"))


def daily_plan() -> UpsertPlan:
    return UpsertPlan("donation_id", ("day",), "__part", month_part("donation_received_date"),
                      daily_totals)


def donation_events(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    ev = stream_table(spark, table_path(data_dir, "donations"), SCHEMAS["donations"], max_files)
    return ev.withColumn("day", F.to_date("donation_received_date"))


def daily_donation_totals_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                                 stop_after_batches: int | None = None) -> DataFrame:
    """Daily donation counts, amounts and distinct donors, late rows included."""
    root = root or run_dir(spark, "daily_donations")
    run_upsert_stream(spark, donation_events(spark, data_dir), daily_plan(), root,
                      stop_after_batches=stop_after_batches)
    return current_rows(spark, root, ("day",), DAILY_SCHEMA)


PROFILE_COLUMNS = (
    "donor_id", "donor_city", "donor_state", "donor_is_teacher", "donor_zip", "donations_count",
    "donation_mean_amount", "donation_sum_amount", "donation_median_amount", "donation_max_amount",
    "donation_min_amount", "donation_std_amount", "one_time_donor",
)
PROFILE_SCHEMA = T.StructType([
    T.StructField(c, t) for c, t in zip(PROFILE_COLUMNS, (
        T.StringType(), T.StringType(), T.StringType(), T.StringType(), T.StringType(),
        T.LongType(), T.DoubleType(), T.DoubleType(), T.DoubleType(), T.DoubleType(),
        T.DoubleType(), T.DoubleType(), T.IntegerType()))
])


def donor_profiles_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                          stop_after_batches: int | None = None) -> DataFrame:
    """Donor profiles upserted per donor as donations arrive; final rows equal the batch profiles."""
    donors = read_table(spark, data_dir, "donors")

    def recompute(events: DataFrame) -> DataFrame:
        return contributor_profile(donors, events).select(*PROFILE_COLUMNS)

    plan = UpsertPlan("donation_id", ("donor_id",), "__part", bucket("donor_id"), recompute)
    root = root or run_dir(spark, "donor_profiles_stream")
    run_upsert_stream(spark, donation_events(spark, data_dir), plan, root,
                      stop_after_batches=stop_after_batches)
    return current_rows(spark, root, ("donor_id",), PROFILE_SCHEMA)


PROGRESS_SCHEMA = T.StructType([
    T.StructField("project_id", T.StringType()), T.StructField("donations", T.LongType()),
    T.StructField("total_amount", T.DoubleType()), T.StructField("first_at", T.TimestampNTZType()),
    T.StructField("last_at", T.TimestampNTZType()), T.StructField("reached_at", T.TimestampNTZType()),
])


#: Leaves room for sums of sums without rounding.
MONEY = T.DecimalType(17, 6)


def funding_progress(events: DataFrame, projects: DataFrame) -> DataFrame:
    """Per project: donations, total, first and last time, and when the cost was first reached.

    The running sum follows received time, ties by donation id, so arrival
    order never matters. It is added up in exact decimals, so the parts of a
    project that different tasks sum give the same total as one task would.
    """
    ev = events.join(projects.select("project_id", "project_cost"), "project_id")
    ev = ev.withColumn("__amount", F.col("donation_amount").try_cast(MONEY))
    order = [F.col("donation_received_date").asc(), F.col("donation_id").asc()]
    ev = running_sum_before(ev, ["project_id"], order, "__amount", "__before")
    missing = F.col("project_cost").try_cast(MONEY) - F.col("__amount")
    return ev.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("donations"), F.sum("donation_amount").alias("total_amount"),
        F.min("donation_received_date").alias("first_at"),
        F.max("donation_received_date").alias("last_at"),
        F.min(F.when(F.col("__before") >= missing, F.col("donation_received_date")))
        .alias("reached_at"))


def project_funding_progress_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                                    stop_after_batches: int | None = None) -> DataFrame:
    """Per project: donation totals and the time its stated cost was first reached."""
    projects = read_table(spark, data_dir, "projects")
    plan = UpsertPlan("donation_id", ("project_id",), "__part", bucket("project_id"),
                      lambda ev: funding_progress(ev, projects))
    root = root or run_dir(spark, "funding_progress")
    run_upsert_stream(spark, donation_events(spark, data_dir), plan, root,
                      stop_after_batches=stop_after_batches)
    return current_rows(spark, root, ("project_id",), PROGRESS_SCHEMA)


DAILY_DONATION_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM donations)
SELECT CAST(donation_received_date AS DATE) AS day, count(*)::BIGINT AS donations,
       sum(donation_amount) AS total_amount, count(DISTINCT donor_id)::BIGINT AS distinct_donors
FROM d GROUP BY 1
"""

PROJECT_FUNDING_PROGRESS_SQL = """
WITH d AS (SELECT DISTINCT * FROM donations),
e AS (SELECT d.*, p.project_cost,
             sum(donation_amount) OVER (PARTITION BY d.project_id ORDER BY donation_received_date,
                 donation_id COLLATE C ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
      FROM d JOIN projects p ON d.project_id = p.project_id)
SELECT project_id, count(*)::BIGINT AS donations, sum(donation_amount) AS total_amount,
       min(donation_received_date) AS first_at, max(donation_received_date) AS last_at,
       min(donation_received_date) FILTER (WHERE running >= project_cost) AS reached_at
FROM e GROUP BY project_id
"""
