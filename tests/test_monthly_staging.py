"""Monthly staging sends no whole table through the driver."""

from __future__ import annotations

from fundcast.plans.staging import PROJECT_TABLES
from fundcast.sources.tables import read_tables
from fundcast.streaming.incremental import stage_months


def test_months_do_not_broadcast_teachers_and_schools(spark, sf001):
    plan = stage_months(read_tables(spark, sf001, *PROJECT_TABLES), ["2016-03"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [teacher_id" not in plan and "BroadcastHashJoin [school_id" not in plan
