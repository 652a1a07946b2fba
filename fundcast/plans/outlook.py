"""Whether what the funding model knows still fits: drift of live projects, and what single requests do.

``*_SQL`` constants state the exact results in DuckDB SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.functions import text as X
from fundcast.operators.sampling import running_sum_before
from fundcast.plans.staging import CATEGORICAL, LABEL, NUMERIC, PROJECT_TABLES, STAGED_ROWS_SQL, load_staged, prepared_projects
from fundcast.sources.storage import cut_lineage
from fundcast.sources.tables import read_table, read_tables


def _long(rows: DataFrame, columns: tuple[str, ...], kind: str, live: bool) -> DataFrame:
    """``column_name``, ``value`` and whether the row is live, for each column of each row."""
    value = lambda c: F.round(F.col(c), 6) if kind == "double" else F.col(c)
    return rows.select(F.lit(live).alias("live"), F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).cast(kind).alias("value")) for c in columns])))


def drift(resolved: DataFrame, live: DataFrame) -> DataFrame:
    """Per model column, how far live projects lie from the resolved ones.

    ``distance`` is half the summed difference of the shares of categories, or the largest gap between
    the running shares of numbers. ``unseen_share`` is the share of live rows with a category that no
    resolved row has, or a number outside their range.
    """
    totals = resolved.agg(F.count("*").alias("all_resolved")).join(live.agg(F.count("*").alias("all_live")), how="cross")
    gap = F.try_divide("resolved", "all_resolved") - F.try_divide("live", "all_live")
    parts = []
    for kind, columns, stored in (("category", CATEGORICAL, "string"), ("number", NUMERIC, "double")):
        rows = _long(resolved, columns, stored, False).unionByName(_long(live, columns, stored, True))
        cells = rows.groupBy("column_name", "value").agg(F.count_if(~F.col("live")).alias("resolved"), F.count_if("live").alias("live"))
        cells = cut_lineage(cells.join(F.broadcast(totals), how="cross").withColumn("gap", gap))
        if kind == "category":
            distance, unseen = F.sum(F.abs("gap")) / 2, F.col("resolved") == 0
        else:
            # One row per column; the values of a column stay spread over many tasks.
            ranges = cells.where("resolved > 0").groupBy("column_name").agg(F.min("value").alias("low"), F.max("value").alias("high"))
            cells = running_sum_before(cells, ["column_name"], [F.col("value").asc()], "gap", "before").join(F.broadcast(ranges), "column_name", "left")
            distance, unseen = F.max(F.abs(F.col("before") + F.col("gap"))), ~F.col("value").between(F.col("low"), F.col("high"))
        share = F.try_divide(F.sum(F.when(unseen, F.col("live")).otherwise(0)), F.max("all_live"))
        both = (F.max("all_resolved") > 0) & (F.max("all_live") > 0)
        parts.append(cells.groupBy("column_name").agg(F.lit(kind).alias("kind"), F.when(both, distance).alias("distance"), F.when(both, share).alias("unseen_share")))
    names = resolved.sparkSession.createDataFrame([(c, "category") for c in CATEGORICAL] + [(c, "number") for c in NUMERIC], "column_name string, kind string")
    return names.join(parts[0].unionByName(parts[1]), ["column_name", "kind"], "left")


def live_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the live projects, column by column, against those that the funding model learns from."""
    t = read_tables(spark, data_dir, *PROJECT_TABLES)
    columns = [*CATEGORICAL, *NUMERIC]
    resolved, live = (prepared_projects(*[t[name] for name in PROJECT_TABLES], resolved=flag).select(*columns) for flag in (True, False))
    return drift(cut_lineage(resolved), cut_lineage(live))


def _long_sql(side: str) -> str:
    columns = [(c, "category", f"CAST({c} AS VARCHAR)", "NULL") for c in CATEGORICAL] + [(c, "number", "NULL", f"round({c}, 6)") for c in NUMERIC]
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS column_name, '{kind}' AS kind, {text} AS t, {number} AS x, {side == 'live'} AS live FROM {side}"
                               for name, kind, text, number in columns)


LIVE_DRIFT_REPORT_SQL = f"""
WITH resolved AS ({STAGED_ROWS_SQL} SELECT * FROM staged),
live AS ({STAGED_ROWS_SQL.replace("IS DISTINCT FROM 'Live'", "= 'Live'")} SELECT * FROM staged),
n AS (SELECT (SELECT count(*) FROM resolved) AS r, (SELECT count(*) FROM live) AS l),
long AS ({_long_sql('resolved')} UNION ALL {_long_sql('live')}),
c AS (SELECT column_name, kind, t, x, count(*) FILTER (NOT live) AS r, count(*) FILTER (live) AS l FROM long GROUP BY ALL),
g AS (SELECT *, r / (SELECT r FROM n) - l / (SELECT l FROM n) AS gap,
             min(x) FILTER (r > 0) OVER (PARTITION BY column_name) AS low, max(x) FILTER (r > 0) OVER (PARTITION BY column_name) AS high FROM c),
s AS (SELECT *, sum(gap) OVER (PARTITION BY column_name ORDER BY x ROWS UNBOUNDED PRECEDING) AS running FROM g)
SELECT column_name, kind, CASE WHEN kind = 'category' THEN sum(abs(gap)) / 2 ELSE max(abs(running)) END AS distance,
       coalesce(sum(l) FILTER (CASE WHEN kind = 'category' THEN r = 0 ELSE x < low OR x > high END), 0) / (SELECT l FROM n) AS unseen_share
FROM s GROUP BY 1, 2
"""


def requested_item_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word of the requested items: the funding rate of the projects that ask for it, against projects of their cost.

    Projects are compared within tenths of stated cost; equal costs share a tenth.
    """
    staged = cut_lineage(load_staged(spark, data_dir).select("project_id", F.col(LABEL).alias("label"), "project_cost"))
    costs = staged.groupBy("project_cost").agg(F.count("*").alias("n"), F.sum("label").alias("funded"))
    total = staged.count()
    up_to = F.col("before") + F.col("n")
    costs = running_sum_before(costs, [], [F.col("project_cost").asc()], "n", "before").select(
        "project_cost", "n", "funded", F.floor((10 * up_to + total - 1) / F.lit(max(total, 1))).alias("tenth"))
    costs = cut_lineage(costs)
    tenths = costs.groupBy("tenth").agg((F.sum("funded") / F.sum("n")).alias("expected"))
    rows = staged.join(costs.join(F.broadcast(tenths), "tenth").select("project_cost", "expected"), "project_cost").select("project_id", "label", "expected")
    items = read_table(spark, data_dir, "resources").select("project_id", F.explode(F.array_distinct(X.tokens(F.lower("resource_item_name")))).alias("word"))
    words = items.distinct().join(rows, "project_id").groupBy("word").agg(
        F.count("*").alias("projects"), F.avg("label").alias("funded_rate"), F.avg("expected").alias("expected_rate"))
    return words.withColumn("effect", F.col("funded_rate") - F.col("expected_rate"))


REQUESTED_ITEM_EFFECT_SQL = STAGED_ROWS_SQL + """
, c AS (SELECT project_id, project_current_status AS label,
               (10 * count(*) OVER (ORDER BY project_cost RANGE UNBOUNDED PRECEDING) + (SELECT count(*) FROM staged) - 1) // (SELECT count(*) FROM staged) AS tenth
        FROM staged)
, e AS (SELECT *, avg(label) OVER (PARTITION BY tenth) AS expected FROM c)
, w AS (SELECT DISTINCT project_id, unnest(regexp_extract_all(lower(resource_item_name), '[\\p{L}\\p{N}_]{2,}')) AS word FROM resources)
SELECT word, count(*)::BIGINT AS projects, avg(label) AS funded_rate, avg(expected) AS expected_rate, avg(label) - avg(expected) AS effect
FROM w JOIN e USING (project_id) GROUP BY word
"""
