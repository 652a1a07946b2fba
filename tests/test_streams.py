"""Streams and month-by-month staging survive stops, restarts and repeated deliveries."""

import tempfile

from pyspark.sql import functions as F

from fundcast.sources.tables import read_table
from fundcast.streaming import donations as D
from fundcast.streaming import incremental as INC
from oracle import assert_same, duck


def _deliver_in_files(spark, data_dir, parts=4):
    """Write donations as several files, with a repeated slice, into a new folder."""
    out = tempfile.mkdtemp(prefix="deliveries-")
    d = read_table(spark, data_dir, "donations")
    # Repeated delivery of some rows, made up for the test.
    again = d.where(F.xxhash64("donation_id") % 10 == 0)
    d.unionByName(again).repartition(parts).write.mode("append").parquet(f"{out}/donations.parquet")
    for t in ("donors", "projects"):
        read_table(spark, data_dir, t).write.parquet(f"{out}/{t}.parquet")
    return out


def test_daily_totals_resume_after_stop(spark, sf001):
    src = _deliver_in_files(spark, sf001)
    root = tempfile.mkdtemp(prefix="daily-")
    events = D.donation_events(spark, src, max_files=1)
    from fundcast.streaming.upsert import run_upsert_stream
    run_upsert_stream(spark, events, D.daily_plan(), root, stop_after_batches=2)
    run_upsert_stream(spark, D.donation_events(spark, src, max_files=1), D.daily_plan(), root)
    got = D.current_rows(spark, root, ("day",), D.DAILY_SCHEMA).collect()
    assert_same(got, duck(sf001, D.DAILY_DONATION_TOTALS_SQL))


def test_donor_profiles_stream_equals_batch(spark, sf001):
    from fundcast.plans.reports import DONOR_PROFILES_SQL
    src = _deliver_in_files(spark, sf001)
    got = D.donor_profiles_stream(spark, src, root=tempfile.mkdtemp(prefix="prof-")).collect()
    assert_same(got, duck(sf001, DONOR_PROFILES_SQL))


def test_incremental_stage_resume_and_rerun(spark, sf001):
    from fundcast.plans.staging import STAGE_PROJECT_TABLE_SQL
    root = tempfile.mkdtemp(prefix="inc-")
    first = INC.run_months(spark, sf001, root, stop_after=3)
    assert len(first) == 3
    INC.run_months(spark, sf001, root)
    INC.rerun_month(spark, sf001, root, first[1])
    got = INC.read_incremental(spark, root).collect()
    assert_same(got, duck(sf001, STAGE_PROJECT_TABLE_SQL))


def test_moved_project_appears_once_and_emptied_month_goes(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from fundcast.plans.staging import PROJECT_TABLES
    from fundcast.sources.tables import read_tables

    tables = read_tables(spark, sf001, *PROJECT_TABLES)
    root = str(tmp_path / "staged")
    old, new = "2016-01", "2016-03"
    INC.merge_months(spark, tables, root, [old])
    INC.merge_months(spark, tables, root, [new])
    before = INC.read_incremental(spark, root).count()
    # All projects of the first month move to the second.
    posted = F.col("project_posted_date")
    moved = tables["projects"].withColumn("project_posted_date", F.when(F.date_format(posted, "yyyy-MM") == old, F.to_date(F.lit(f"{new}-02"))).otherwise(posted))
    for month in (old, new):
        INC.merge_months(spark, tables | {"projects": moved}, root, [month])
    rows = INC.read_incremental(spark, root)
    assert before == rows.count() == rows.select("project_id").distinct().count() > 0
    assert {r[0] for r in rows.select("project_posted_month").distinct().collect()} == {"Mar"}


def test_cost_reached_to_the_cent(spark):
    rows = [("a", "p", 0.7, 1), ("b", "p", 0.1, 2), ("c", "p", 0.1, 3), ("d", "p", None, 4), ("e", "q", 0.1, 1)]
    events = spark.createDataFrame(rows, "donation_id string, project_id string, donation_amount double, day int") \
        .selectExpr("*", "make_timestamp_ntz(2018, 1, day, 0, 0, 0) AS donation_received_date")
    projects = spark.createDataFrame([("p", 0.9), ("q", 5.0)], "project_id string, project_cost double")
    got = {r["project_id"]: r for r in D.funding_progress(events, projects).collect()}
    assert got["p"]["donations"] == 4 and got["p"]["reached_at"].day == 3 and got["q"]["reached_at"] is None


def test_funding_progress_stream_equals_batch(spark, sf001):
    assert_same(D.project_funding_progress_stream(spark, sf001).collect(), duck(sf001, D.PROJECT_FUNDING_PROGRESS_SQL))


def test_a_batch_writes_few_files(spark, tmp_path):
    from fundcast.streaming.upsert import UpsertPlan, bucket, run_upsert_stream
    spark.range(4000).selectExpr("CAST(id AS string) AS id").repartition(8).write.parquet(f"{tmp_path}/in")
    events = spark.readStream.schema("id string").parquet(f"{tmp_path}/in")
    run_upsert_stream(spark, events, UpsertPlan("id", ("id",), "part", bucket("id"), lambda rows: rows.select("id")), f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out/state").count() == 4000
    assert len([*(tmp_path / "out/events").rglob("*.parquet")]) == 64
