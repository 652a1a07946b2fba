"""Reports over the application tables: pivots, binned rates, tags, trends, scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundcast.functions import columns as C
from fundcast.functions.text import split_tags
from fundcast.operators import trend as TR
from fundcast.operators.rollup import application_item_rollup
from fundcast.sources.tables import read_table, read_tables

MONTHS = list(range(1, 13))
EXCLUDED_STATE = "CA"
APPROVED = "project_is_approved"


def _month_pivot(spark: SparkSession, data_dir: str, rate: bool) -> DataFrame:
    a = read_table(spark, data_dir, "applications")
    a = a.where(~F.col("school_state").eqNullSafe(F.lit(EXCLUDED_STATE))).select(
        "school_state", F.month("project_submitted_datetime").alias("m"), APPROVED)
    agg = F.avg(F.col(APPROVED).cast("double")) if rate else F.count(F.lit(1))
    # Listing the pivot values avoids a job to discover them.
    wide = a.groupBy("school_state").pivot("m", MONTHS).agg(agg)
    cells = [F.coalesce(F.col(str(m)), F.lit(0.0 if rate else 0)).alias(f"m{m:02d}") for m in MONTHS]
    wide = wide.select("school_state", *cells)
    # One row per state: the ranking window runs over the aggregated matrix only.
    order = Window.orderBy(F.col("m03").desc(), F.col("school_state").asc())
    return wide.select("school_state", F.row_number().over(order).cast("int").alias("rank"),
                       *[f"m{m:02d}" for m in MONTHS])


def state_month_rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval rate by state and calendar month (California left out), ranked by March."""
    return _month_pivot(spark, data_dir, rate=True)


def state_month_count_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application counts by state and calendar month (California left out), ranked by March."""
    return _month_pivot(spark, data_dir, rate=False)


def _pivot_sql(rate: bool) -> str:
    agg = "avg(project_is_approved)" if rate else "count(*)"
    zero = "0.0" if rate else "0"
    cast = "DOUBLE" if rate else "BIGINT"
    cells = ", ".join(
        f"coalesce({agg} FILTER (WHERE month(project_submitted_datetime) = {m}), {zero})::{cast} AS m{m:02d}"
        for m in MONTHS)
    return f"""
WITH w AS (SELECT school_state, {cells} FROM applications
           WHERE school_state IS DISTINCT FROM '{EXCLUDED_STATE}' GROUP BY school_state)
SELECT school_state, (row_number() OVER (ORDER BY m03 DESC, school_state COLLATE C))::INT AS rank,
       {", ".join(f"m{m:02d}" for m in MONTHS)}
FROM w
"""


STATE_MONTH_RATE_PIVOT_SQL = _pivot_sql(True)
STATE_MONTH_COUNT_PIVOT_SQL = _pivot_sql(False)

# Bin edges: distinct items 1, 11, ..., 91; mean line cost ten log-spaced
# edges 10**(6.1 * i / 9), i = 0..9. Both right-closed.
ITEM_EDGES = C.linear_edges(1, 91, 10)
COST_EDGES = C.log_edges(6.1, 10)


def _with_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "applications", "application_items")
    return t["applications"].join(application_item_rollup(t["application_items"]), "id")


def binned_rate_items_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval rate over binned distinct-item count and binned mean line cost."""
    j = _with_rollup(spark, data_dir).select(
        C.bin_numeric("unique_items", ITEM_EDGES).alias("items_bin"),
        C.bin_numeric("mean_cost", COST_EDGES).alias("cost_bin"), APPROVED)
    j = j.where(F.col("items_bin").isNotNull() & F.col("cost_bin").isNotNull())
    return j.groupBy("items_bin", "cost_bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(APPROVED).cast("double")).alias("approval_rate"))


def _bin_sql(x: str, edges) -> str:
    arr = "[" + ", ".join(repr(float(e)) for e in edges) + "]"
    return (f"CASE WHEN {x} > {float(edges[0])!r} AND {x} <= {float(edges[-1])!r} "
            f"THEN (len(list_filter({arr}, lambda e: e < {x})) - 1)::INT END")


_ROLLUP_SQL = """
r AS (SELECT id, count(DISTINCT description) AS unique_items, avg(quantity * price) AS mean_cost
      FROM application_items GROUP BY id)
"""

BINNED_RATE_ITEMS_COST_SQL = f"""
WITH {_ROLLUP_SQL}, b AS (
  SELECT {_bin_sql('unique_items', ITEM_EDGES)} AS items_bin, {_bin_sql('mean_cost', COST_EDGES)} AS cost_bin,
         project_is_approved
  FROM applications a JOIN r ON a.id = r.id
)
SELECT items_bin, cost_bin, count(*)::BIGINT AS n, avg(project_is_approved) AS approval_rate
FROM b WHERE items_bin IS NOT NULL AND cost_bin IS NOT NULL GROUP BY 1, 2
"""

EXCLUDED_TAGS = ("Warmth",)


def tag_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application tag: rejected and approved counts, rate, share of applications, rank."""
    a = read_table(spark, data_dir, "applications")
    n_apps = a.agg(F.count(F.lit(1)).alias("n_apps"))
    tags = a.select(APPROVED, F.explode(split_tags("project_subject_categories")).alias("tag"))
    tags = tags.where(~F.col("tag").isin(*EXCLUDED_TAGS))
    agg = tags.groupBy("tag").agg(
        F.count_if(F.col(APPROVED) == 0).alias("negatives"),
        F.count_if(F.col(APPROVED) == 1).alias("positives"))
    agg = agg.withColumn("count", F.col("negatives") + F.col("positives"))
    # One row with the application count.
    agg = agg.join(F.broadcast(n_apps), how="cross")
    order = Window.orderBy(F.col("count").desc(), F.col("tag").asc())
    return agg.select(
        "tag", "negatives", "positives", "count",
        (F.col("positives") / F.col("count")).alias("rate"),
        (F.col("count") / F.col("n_apps")).alias("share"),
        F.row_number().over(order).cast("int").alias("rank"))


_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]"
_APP_TAGS_SQL = (
    "list_filter(list_transform(string_split(project_subject_categories, ','), "
    f"lambda x: regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')), lambda x: x <> '')"
)

TAG_OUTCOME_SUMMARY_SQL = f"""
WITH t AS (SELECT project_is_approved, unnest({_APP_TAGS_SQL}) AS tag FROM applications),
c AS (SELECT tag, count(*) FILTER (WHERE project_is_approved = 0)::BIGINT AS negatives,
             count(*) FILTER (WHERE project_is_approved = 1)::BIGINT AS positives
      FROM t WHERE tag <> 'Warmth' GROUP BY tag)
SELECT tag, negatives, positives, (negatives + positives)::BIGINT AS count,
       positives / (negatives + positives) AS rate,
       (negatives + positives) / (SELECT count(*) FROM applications) AS share,
       (row_number() OVER (ORDER BY negatives + positives DESC, tag COLLATE C))::INT AS rank
FROM c
"""

TOP_STATES_K = 15


def top_states_by_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 states with the most applications, with share and rank."""
    a = read_table(spark, data_dir, "applications")
    counts = a.groupBy("school_state").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))
    top = counts.orderBy(F.col("n").desc(), F.col("school_state").asc()).limit(TOP_STATES_K)
    order = Window.orderBy(F.col("n").desc(), F.col("school_state").asc())
    return top.withColumn("rank", F.row_number().over(order).cast("int"))


TOP_STATES_BY_APPLICATIONS_SQL = f"""
WITH c AS (SELECT school_state, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share
           FROM applications GROUP BY 1),
r AS (SELECT *, (row_number() OVER (ORDER BY n DESC, school_state COLLATE C))::INT AS rank FROM c)
SELECT * FROM r WHERE rank <= {TOP_STATES_K}
"""


def approval_rate_by_gender_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications and approval rate by gender and month, with mean item cost by outcome."""
    j = _with_rollup(spark, data_dir).select(
        C.map_categories("teacher_prefix").alias("gender"),
        F.month("project_submitted_datetime").alias("month"), APPROVED, "mean_cost")
    ok = F.col(APPROVED) == 1
    return j.groupBy("gender", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(APPROVED).cast("double")).alias("approval_rate"),
        F.avg(F.when(ok, F.col("mean_cost"))).alias("mean_cost_approved"),
        F.avg(F.when(~ok, F.col("mean_cost"))).alias("mean_cost_rejected"))


_GENDER_SQL = ("CASE WHEN teacher_prefix = 'Mr.' THEN 'Male' WHEN teacher_prefix IN ('Mrs.', 'Ms.') "
               "THEN 'Female' ELSE 'Unk' END")

APPROVAL_RATE_BY_GENDER_MONTH_SQL = f"""
WITH {_ROLLUP_SQL}
SELECT {_GENDER_SQL} AS gender, month(project_submitted_datetime)::INT AS month, count(*)::BIGINT AS n,
       avg(project_is_approved) AS approval_rate,
       avg(mean_cost) FILTER (WHERE project_is_approved = 1) AS mean_cost_approved,
       avg(mean_cost) FILTER (WHERE project_is_approved <> 1) AS mean_cost_rejected
FROM applications a JOIN r ON a.id = r.id GROUP BY 1, 2
"""


def _gender_month_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    a = read_table(spark, data_dir, "applications").select(
        C.map_categories("teacher_prefix").alias("gender"),
        F.month("project_submitted_datetime").alias("month"), APPROVED)
    a = a.where(F.col("gender") != F.lit(C.UNKNOWN_GENDER))
    return TR.cell_rates(a, "gender", "month", APPROVED)


def monthly_rate_trend_cubic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares cubic through monthly approval rates of male and female teachers."""
    out = TR.polynomial_trend(_gender_month_cells(spark, data_dir), "gender", "month", 3)
    return out.select("gender", "month", "n", "mean_rate", "fitted")


def trend_bootstrap_band(spark: SparkSession, data_dir: str, n_boot: int = 200,
                         seed: int = 42) -> DataFrame:
    """Bootstrap 80% band around each gender's monthly cubic approval trend."""
    return TR.bootstrap_band(_gender_month_cells(spark, data_dir), "gender", "month", 3, 80.0,
                             n_boot, seed)


# What-if grid: prefixes, the 26th of each month of 2017, prior counts 0..9.
SCENARIO_PREFIXES = ("Mrs.", "Ms.", "Mr.")
SCENARIO_YEAR = 2017
SCENARIO_DAY = 26
SCENARIO_PRIOR_COUNTS = tuple(range(10))


def scenario_grid(spark: SparkSession) -> DataFrame:
    """The 360 variants: scenario = 1 + 120 * prefix index + 10 * (month - 1) + count."""
    p = spark.createDataFrame([(i, v) for i, v in enumerate(SCENARIO_PREFIXES)], "pi int, prefix string")
    m = spark.range(1, 13).select(F.col("id").cast("int").alias("m"))
    c = spark.createDataFrame([(v,) for v in SCENARIO_PRIOR_COUNTS], "c long")
    g = p.crossJoin(m).crossJoin(c)
    return g.select(
        (F.lit(1) + F.lit(120) * F.col("pi") + F.lit(10) * (F.col("m") - 1) + F.col("c")).cast("int")
        .alias("scenario"),
        F.col("prefix").alias("teacher_prefix"),
        F.make_timestamp_ntz(F.lit(SCENARIO_YEAR), F.col("m"), F.lit(SCENARIO_DAY), F.lit(0), F.lit(0),
                             F.lit(0)).alias("project_submitted_datetime"),
        F.col("c").alias("teacher_number_of_previously_posted_projects"))


def expand_scenarios_rows(apps: DataFrame, spark: SparkSession) -> DataFrame:
    """Every row as scenario 0 plus its 360 variants, all other columns unchanged."""
    varied = ("teacher_prefix", "project_submitted_datetime", "teacher_number_of_previously_posted_projects")
    rest = [c for c in apps.columns if c not in varied]
    grid = scenario_grid(spark)
    # The grid is a fixed 360 rows, so the broadcast is bounded.
    variants = apps.select(*rest).crossJoin(F.broadcast(grid))
    original = apps.withColumn("scenario", F.lit(0))
    return original.unionByName(variants)


def expand_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each open application's original row plus 360 what-if variants."""
    o = read_table(spark, data_dir, "open_applications")
    out = expand_scenarios_rows(o, spark)
    return out.select("id", "scenario", "teacher_prefix", "project_submitted_datetime",
                      "teacher_number_of_previously_posted_projects")


EXPAND_SCENARIOS_SQL = f"""
WITH g AS (
  SELECT (1 + 120 * pi + 10 * (m - 1) + c)::INT AS scenario, prefix AS teacher_prefix,
         make_timestamp({SCENARIO_YEAR}, m, {SCENARIO_DAY}, 0, 0, 0) AS project_submitted_datetime,
         c::BIGINT AS teacher_number_of_previously_posted_projects
  FROM (VALUES (0, 'Mrs.'), (1, 'Ms.'), (2, 'Mr.')) p(pi, prefix), range(1, 13) m(m), range(0, 10) c(c)
)
SELECT id, 0 AS scenario, teacher_prefix, project_submitted_datetime,
       teacher_number_of_previously_posted_projects FROM open_applications
UNION ALL
SELECT id, g.* FROM open_applications, g
"""
