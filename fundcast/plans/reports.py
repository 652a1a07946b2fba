"""Reports over the project and donation tables.

Each job takes ``(spark, data_dir)``, reads the raw tables it needs and returns
a lazy DataFrame. Reports marked "staged" start from the staged project rows
(:mod:`fundcast.plans.staging`). Each ``*_SQL`` constant states the same
result in DuckDB SQL over the raw tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.operators import profile as P
from fundcast.operators import rollup as R
from fundcast.operators.quantiles import exact_percentiles
from fundcast.plans.staging import (
    NUMERIC, STAGED_ROWS_SQL, TAG_COLUMNS, load_staged,
)
from fundcast.sources.delimited import write_delimited
from fundcast.sources.storage import cut_lineage, run_dir
from fundcast.sources.tables import RAW_TABLES, read_table, read_tables

LABEL = "project_current_status"


# ---------------------------------------------------------------- staged reports

def rate_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding rate and mean computed project cost by school state and posting month."""
    s = load_staged(spark, data_dir)
    return s.groupBy("school_state", "project_posted_month").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(LABEL).cast("double")).alias("funded_rate"),
        F.avg("total_project_cost").alias("mean_total_cost"),
    )


RATE_BY_STATE_MONTH_SQL = STAGED_ROWS_SQL + """
SELECT school_state, project_posted_month, count(*)::BIGINT AS n,
       avg(project_current_status) AS funded_rate, avg(total_project_cost) AS mean_total_cost
FROM staged GROUP BY 1, 2
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows per funding label and each label's share."""
    s = load_staged(spark, data_dir)
    counts = s.groupBy(F.col(LABEL).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(_all()))


CLASS_BALANCE_SQL = STAGED_ROWS_SQL + """
SELECT project_current_status AS label, count(*)::BIGINT AS n,
       count(*) / sum(count(*)) OVER () AS share
FROM staged GROUP BY 1
"""

DIMENSIONS = (
    "project_type", "project_posted_year", "project_posted_month",
    "project_grade_level_category", "teacher_prefix", "school_metro_type",
)


def dimension_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, funding rate and cost quartiles per level of six project dimensions."""
    return P.dimension_report(load_staged(spark, data_dir), DIMENSIONS, LABEL, "project_cost")


DIMENSION_REPORT_SQL = STAGED_ROWS_SQL + "\nUNION ALL\n".join(
    f"""SELECT '{d}' AS dimension, {d}::VARCHAR AS level, count(*)::BIGINT AS n,
       avg(project_current_status) AS funded_rate,
       quantile_cont(project_cost, 0.25) AS cost_q1, quantile_cont(project_cost, 0.5) AS cost_median,
       quantile_cont(project_cost, 0.75) AS cost_q3
FROM staged GROUP BY {d}
""" for d in DIMENSIONS)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each staged numeric."""
    return P.describe_numeric(load_staged(spark, data_dir), NUMERIC)


DESCRIBE_NUMERIC_SQL = STAGED_ROWS_SQL + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS n, avg({c}) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c})::DOUBLE AS min,
       quantile_cont({c}, 0.25)::DOUBLE AS q25, quantile_cont({c}, 0.5)::DOUBLE AS q50,
       quantile_cont({c}, 0.75)::DOUBLE AS q75, max({c})::DOUBLE AS max
FROM staged
""" for c in NUMERIC)

COST_PROBS = (0.01, 0.05, 0.95, 0.99)


def cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 1st, 5th, 95th and 99th percentiles of stated cost over staged rows."""
    return P.exact_quantiles(load_staged(spark, data_dir), "project_cost", COST_PROBS,
                             ("p01", "p05", "p95", "p99"))


COST_QUANTILES_SQL = STAGED_ROWS_SQL + """
SELECT quantile_cont(project_cost, 0.01) AS p01, quantile_cont(project_cost, 0.05) AS p05,
       quantile_cont(project_cost, 0.95) AS p95, quantile_cont(project_cost, 0.99) AS p99
FROM staged
"""


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged projects whose stated cost is strictly above the exact 99th percentile."""
    return P.quantile_outliers(load_staged(spark, data_dir), "project_cost", 0.99,
                               keep=("project_id",))


COST_OUTLIERS_SQL = STAGED_ROWS_SQL + """
, thr AS (SELECT quantile_cont(project_cost, 0.99) AS threshold FROM staged)
SELECT project_id, project_cost, threshold FROM staged, thr WHERE project_cost > threshold
"""


def cost_box_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of stated cost per posting month."""
    return P.box_stats(load_staged(spark, data_dir), "project_posted_month", "project_cost")


COST_BOX_BY_MONTH_SQL = STAGED_ROWS_SQL + """
, q AS (
  SELECT project_posted_month, quantile_cont(project_cost, 0.25) AS q1,
         quantile_cont(project_cost, 0.5) AS median, quantile_cont(project_cost, 0.75) AS q3
  FROM staged GROUP BY 1
)
SELECT q.project_posted_month, count(*)::BIGINT AS n, q1, median, q3, q3 - q1 AS iqr,
       min(CASE WHEN project_cost >= q1 - 1.5 * (q3 - q1) THEN project_cost END) AS lower_whisker,
       max(CASE WHEN project_cost <= q3 + 1.5 * (q3 - q1) THEN project_cost END) AS upper_whisker,
       count(*) FILTER (WHERE project_cost < q1 - 1.5 * (q3 - q1)
                           OR project_cost > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers
FROM staged JOIN q ON staged.project_posted_month = q.project_posted_month
GROUP BY q.project_posted_month, q1, median, q3
"""


def rate_by_tag_and_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding rate and mean stated cost per subject tag and grade level."""
    s = load_staged(spark, data_dir)
    tagged = s.select(
        "project_grade_level_category", LABEL, "project_cost",
        F.explode(F.array(*[F.when(F.col(c) >= 1, F.lit(c)) for c in TAG_COLUMNS])).alias("tag"),
    ).where(F.col("tag").isNotNull())
    return tagged.groupBy("tag", "project_grade_level_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(LABEL).cast("double")).alias("funded_rate"),
        F.avg("project_cost").alias("mean_cost"),
    )


RATE_BY_TAG_AND_GRADE_SQL = STAGED_ROWS_SQL + """
, tagged AS (
""" + "UNION ALL\n".join(
    f"  SELECT '{c}' AS tag, project_grade_level_category, project_current_status, project_cost "
    f"FROM staged WHERE {c} >= 1\n" for c in TAG_COLUMNS) + """)
SELECT tag, project_grade_level_category, count(*)::BIGINT AS n,
       avg(project_current_status) AS funded_rate, avg(project_cost) AS mean_cost
FROM tagged GROUP BY 1, 2
"""


def approx_cost_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of stated cost per school state.

    Each value is an actual cost of the state whose rank is within
    ``0.01 * n + 1`` of the exact rank; memory per state is bounded.
    """
    return P.approx_quantiles(load_staged(spark, data_dir), "project_cost", (0.5, 0.9),
                              ("p50", "p90"), by=("school_state",), accuracy=1000)


# ------------------------------------------------------------------- raw reports

def resource_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project in resources: distinct items, total quantity and line-cost statistics."""
    return R.resource_rollup(read_table(spark, data_dir, "resources"))


RESOURCE_ROLLUP_SQL = """
SELECT project_id, count(DISTINCT resource_item_name)::BIGINT AS num_unique_items,
       coalesce(sum(resource_quantity), 0)::DOUBLE AS total_quantity,
       avg(resource_quantity * resource_unit_price) AS mean_cost,
       coalesce(sum(resource_quantity * resource_unit_price), 0)::DOUBLE AS total_cost,
       median(resource_quantity * resource_unit_price) AS median_cost,
       max(resource_quantity * resource_unit_price) AS max_cost,
       min(resource_quantity * resource_unit_price) AS min_cost
FROM resources GROUP BY project_id
"""


def application_item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application id: distinct descriptions, total quantity and line-cost statistics."""
    return R.application_item_rollup(read_table(spark, data_dir, "application_items"))


APPLICATION_ITEM_ROLLUP_SQL = """
SELECT id, count(DISTINCT description)::BIGINT AS unique_items,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity, avg(quantity * price) AS mean_cost,
       coalesce(sum(quantity * price), 0)::DOUBLE AS total_cost, median(quantity * price) AS median_cost,
       max(quantity * price) AS most_exp_cost, min(quantity * price) AS least_exp_cost
FROM application_items GROUP BY id
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage for every column of the nine raw tables."""
    return P.null_profile(read_tables(spark, data_dir, *RAW_TABLES))


def _null_profile_sql() -> str:
    from fundcast.sources.tables import SCHEMAS
    from pyspark.sql import types as T
    parts = []
    for t, schema in SCHEMAS.items():
        for f in schema.fields:
            miss = f"{f.name} IS NULL"
            if isinstance(f.dataType, T.DoubleType):
                miss = f"({f.name} IS NULL OR isnan({f.name}))"
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                f"count(*) FILTER (WHERE {miss})::BIGINT AS null_count, count(*)::BIGINT AS row_count, "
                f"100.0 * count(*) FILTER (WHERE {miss}) / count(*) AS null_pct FROM {t}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()


def reconcile_project_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated cost against summed resource line cost per project, with gap flags."""
    t = read_tables(spark, data_dir, "projects", "resources")
    return P.reconcile_totals(t["projects"], t["resources"], "project_id", "project_cost",
                              "resource_quantity", "resource_unit_price")


RECONCILE_PROJECT_COSTS_SQL = """
WITH c AS (
  SELECT project_id, coalesce(sum(resource_quantity * resource_unit_price), 0)::DOUBLE AS computed_cost
  FROM resources GROUP BY project_id
)
SELECT p.project_id, p.project_cost AS stated_cost, c.computed_cost,
       p.project_cost - c.computed_cost AS gap, p.project_cost - c.computed_cost > 50 AS over_50,
       p.project_cost - c.computed_cost > 100 AS over_100
FROM projects p JOIN c ON p.project_id = c.project_id
"""


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row summarising stated-versus-computed cost gaps."""
    return P.reconcile_summary(reconcile_project_costs(spark, data_dir))


RECONCILE_SUMMARY_SQL = "WITH g AS (" + RECONCILE_PROJECT_COSTS_SQL + """)
SELECT count(*)::BIGINT AS projects, count(*) FILTER (WHERE gap > 50)::BIGINT AS over_50,
       count(*) FILTER (WHERE gap > 100)::BIGINT AS over_100,
       count(*) FILTER (WHERE gap < 0)::BIGINT AS under_0, avg(gap) AS gap_mean,
       stddev_samp(gap) AS gap_std, min(gap) AS gap_min, median(gap) AS gap_median,
       max(gap) AS gap_max
FROM g
"""


def dedupe_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each donation once: copies sharing a donation id collapse to one row."""
    return R.dedupe_by_key(read_table(spark, data_dir, "donations"), "donation_id")


DEDUPE_DONATIONS_SQL = "SELECT DISTINCT * FROM donations"

PROJECT_CATEGORIES = (
    "project_type", "project_grade_level_category", "project_resource_category",
    "project_current_status",
)


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level counts and shares of the raw project categorical columns."""
    return P.value_counts(read_table(spark, data_dir, "projects"), PROJECT_CATEGORIES)


CATEGORY_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS n,
       count(*) / sum(count(*)) OVER () AS share
FROM projects WHERE {c} IS NOT NULL GROUP BY {c}""" for c in PROJECT_CATEGORIES)


PRICE_CHANGE = 0.2


def vendor_price_drift(spark: SparkSession, data_dir: str, threshold: float = PRICE_CHANGE) -> DataFrame:
    """Median unit price per vendor and posting year, for items that several vendors sell.

    A year is compared with the calendar year before, so a vendor's gap year gives no change.
    """
    t = read_tables(spark, data_dir, "resources", "projects")
    lines = t["resources"].select("project_id", F.col("resource_item_name").alias("item"), F.col("resource_vendor_name").alias("vendor"),
                                  F.col("resource_unit_price").alias("price")).where("item IS NOT NULL AND vendor IS NOT NULL AND price IS NOT NULL")
    lines = lines.join(t["projects"].select("project_id", F.year("project_posted_date").alias("posted_year")), "project_id")
    # Lines with one item, vendor, year and price are alike: what follows works on their number.
    cells = lines.groupBy("item", "vendor", "posted_year", "price").agg(F.count("*").alias("lines"))
    several = cells.groupBy("item").agg((F.min("vendor") != F.max("vendor")).alias("several")).where("several").select("item")
    cells = cut_lineage(cells.join(several, "item", "left_semi"))
    years = cells.groupBy("vendor", "posted_year").agg(F.count_distinct("item").alias("items"), F.sum("lines").alias("lines"))
    years = years.join(exact_percentiles(cells, "price", [0.5], ["median_unit_price"], ("vendor", "posted_year"), "lines"), ["vendor", "posted_year"])
    earlier = years.select("vendor", (F.col("posted_year") + 1).alias("posted_year"), F.col("median_unit_price").alias("previous_median"))
    rows = years.join(earlier, ["vendor", "posted_year"], "left")
    change = F.when(F.col("previous_median") != 0, F.col("median_unit_price") / F.col("previous_median") - 1)
    return rows.select("vendor", "posted_year", "items", "lines", "median_unit_price", "previous_median", change.alias("change"),
                       F.coalesce(F.abs(change) > threshold, F.lit(False)).alias("flagged"))


VENDOR_PRICE_DRIFT_SQL = f"""
WITH l AS (
  SELECT resource_item_name AS item, resource_vendor_name AS vendor, resource_unit_price AS price, year(project_posted_date)::INT AS posted_year
  FROM resources JOIN projects USING (project_id)
  WHERE resource_item_name IS NOT NULL AND resource_vendor_name IS NOT NULL AND resource_unit_price IS NOT NULL
), k AS (SELECT item FROM l GROUP BY item HAVING count(DISTINCT vendor) > 1),
y AS (SELECT vendor, posted_year, count(DISTINCT item)::BIGINT AS items, count(*)::BIGINT AS lines, median(price) AS median_unit_price
      FROM l SEMI JOIN k USING (item) GROUP BY 1, 2),
c AS (SELECT y.*, b.median_unit_price AS previous_median,
             CASE WHEN b.median_unit_price <> 0 THEN y.median_unit_price / b.median_unit_price - 1 END AS change
      FROM y LEFT JOIN y b ON y.vendor = b.vendor AND y.posted_year = b.posted_year + 1)
SELECT *, coalesce(abs(change) > {PRICE_CHANGE}, false) AS flagged FROM c
"""


def vendor_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of resource rows and of line cost per vendor, ranked by rows."""
    r = read_table(spark, data_dir, "resources")
    lines = r.select(F.col("resource_vendor_name").alias("vendor"),
                     (F.col("resource_quantity") * F.col("resource_unit_price")).alias("cost"))
    out = P.share_report(lines, "vendor", "cost")
    return out.select("vendor", "rows", "row_share", "line_cost", "cost_share",
                      F.col("rank").cast("int"))


VENDOR_SHARE_SQL = """
WITH v AS (
  SELECT resource_vendor_name AS vendor, count(*)::BIGINT AS rows,
         coalesce(sum(resource_quantity * resource_unit_price), 0)::DOUBLE AS line_cost
  FROM resources GROUP BY 1
)
SELECT vendor, rows, rows / sum(rows) OVER () AS row_share, line_cost,
       line_cost / sum(line_cost) OVER () AS cost_share,
       (row_number() OVER (ORDER BY rows DESC, vendor ASC NULLS LAST))::INT AS rank
FROM v
"""


def donor_profiles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donor profiles as a lazy plan (no export)."""
    t = read_tables(spark, data_dir, "donors", "donations")
    return R.donor_profiles(t["donors"], t["donations"])


def donor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per donor statistics of donations above 0.1, exported as comma-separated files and returned."""
    profiles = cut_lineage(donor_profiles_table(spark, data_dir))
    write_delimited(profiles, run_dir(spark, "donor_profiles_csv"))
    return profiles


DONOR_PROFILES_SQL = """
WITH d AS (
  SELECT DISTINCT donation_id, donor_id, donation_amount FROM donations WHERE donation_amount > 0.1
), s AS (
  SELECT donor_id, count(*)::BIGINT AS donations_count, avg(donation_amount) AS donation_mean_amount,
         sum(donation_amount) AS donation_sum_amount, median(donation_amount) AS donation_median_amount,
         max(donation_amount) AS donation_max_amount, min(donation_amount) AS donation_min_amount,
         CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(donation_amount) END AS donation_std_amount,
         (CASE WHEN count(*) = 1 THEN 1 ELSE 0 END)::INT AS one_time_donor
  FROM d GROUP BY donor_id
)
SELECT o.donor_id, o.donor_city, o.donor_state, o.donor_is_teacher, o.donor_zip, s.* EXCLUDE (donor_id)
FROM donors o JOIN s ON o.donor_id = s.donor_id
"""


def one_time_donor_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per donor state: profiled donors, one-time share, mean and total giving."""
    prof = donor_profiles_table(spark, data_dir)
    return prof.groupBy("donor_state").agg(
        F.count(F.lit(1)).alias("donors"),
        F.avg(F.col("one_time_donor").cast("double")).alias("one_time_share"),
        F.avg("donation_sum_amount").alias("mean_sum_amount"),
        F.sum("donation_sum_amount").alias("total_amount"),
    )


ONE_TIME_DONOR_SHARE_BY_STATE_SQL = "WITH prof AS (" + DONOR_PROFILES_SQL + """)
SELECT donor_state, count(*)::BIGINT AS donors, avg(one_time_donor) AS one_time_share,
       avg(donation_sum_amount) AS mean_sum_amount, sum(donation_sum_amount) AS total_amount
FROM prof GROUP BY donor_state
"""


def approx_distinct_donors_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact donation rows and HyperLogLog++ distinct-donor estimate per project.

    ``rsd=0.01`` keeps the standard error near 1%, far inside the 5% bound,
    with a fixed-size sketch per project however hot the project is.
    """
    d = read_table(spark, data_dir, "donations")
    return d.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("donations"),
        F.approx_count_distinct("donor_id", 0.01).alias("est_donors"),
    )


def approx_donation_quantiles_by_donor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate donation-amount quartiles per donor state, each donation once."""
    t = read_tables(spark, data_dir, "donors", "donations")
    d = R.dedupe_by_key(t["donations"].select("donation_id", "donor_id", "donation_amount"),
                        "donation_id")
    joined = d.join(t["donors"].select("donor_id", "donor_state"), "donor_id")
    return P.approx_quantiles(joined, "donation_amount", (0.25, 0.5, 0.75), ("q1", "q2", "q3"),
                              by=("donor_state",), accuracy=1000)


def _all():
    from pyspark.sql import Window
    return Window.partitionBy()


def cost_auc_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of lower stated cost as a funding predictor, per school state and overall ('ALL')."""
    from fundcast.operators.metrics import roc_auc
    s = load_staged(spark, data_dir).select("school_state", F.col(LABEL).alias("label"),
                                            (-F.col("project_cost")).alias("score"))
    per_state = roc_auc(s, "label", "score", by=("school_state",))
    overall = roc_auc(s, "label", "score").select(F.lit("ALL").alias("school_state"), "n",
                                                   "positives", "auc")
    return per_state.unionByName(overall)


def _auc_sql(group: str, where: str = "") -> str:
    return f"""SELECT g AS school_state, sum(p + n)::BIGINT AS n, sum(p)::BIGINT AS positives,
       CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (b + 0.5 * n)) / (sum(p) * sum(n)) END AS auc
FROM (SELECT *, coalesce(sum(n) OVER (PARTITION BY g ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING
                                      AND 1 PRECEDING), 0) AS b
      FROM (SELECT {group} AS g, -project_cost AS s,
                   count(*) FILTER (WHERE project_current_status = 1) AS p,
                   count(*) FILTER (WHERE project_current_status = 0) AS n
            FROM staged GROUP BY 1, 2))
GROUP BY g"""


COST_AUC_BY_STATE_SQL = STAGED_ROWS_SQL + _auc_sql("school_state") + "\nUNION ALL\n" + _auc_sql("'ALL'")


# ------------------------------------------------------------ added reports

def funding_time_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from posting to full funding per resource category and grade level.

    Over projects whose status is 'Fully Funded' with a funded date on or after
    the posting date: count, mean and exact quartiles of the days taken.
    Null categories form their own group.
    """
    p = read_table(spark, data_dir, "projects")
    funded = p.where((F.col("project_current_status") == F.lit("Fully Funded"))
                     & F.col("project_fully_funded_date").isNotNull()
                     & (F.col("project_fully_funded_date") >= F.col("project_posted_date")))
    days = funded.select("project_resource_category", "project_grade_level_category",
                         F.datediff("project_fully_funded_date", "project_posted_date").cast("double").alias("days"))
    keys = ("project_resource_category", "project_grade_level_category")
    agg = days.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("days").alias("mean_days"))
    q = P.exact_quantiles(days, "days", (0.25, 0.5, 0.75), ("q1_days", "median_days", "q3_days"), by=keys)
    from fundcast.operators.quantiles import join_null_safe
    return join_null_safe(agg, q, keys).select(*keys, "n", "mean_days", "q1_days", "median_days", "q3_days")


FUNDING_TIME_BY_CATEGORY_SQL = """
WITH d AS (
  SELECT project_resource_category, project_grade_level_category,
         (project_fully_funded_date - project_posted_date)::DOUBLE AS days
  FROM projects
  WHERE project_current_status = 'Fully Funded' AND project_fully_funded_date IS NOT NULL
    AND project_fully_funded_date >= project_posted_date
)
SELECT project_resource_category, project_grade_level_category, count(*)::BIGINT AS n,
       avg(days) AS mean_days, quantile_cont(days, 0.25) AS q1_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.75) AS q3_days
FROM d GROUP BY 1, 2
"""

# Stated-cost bands (left-closed): under 250, 250-500, 500-1000, 1000-2000, 2000 and over.
COST_BAND_EDGES = (250.0, 500.0, 1000.0, 2000.0)


def cost_band(c: str = "project_cost"):
    """0-based band of stated cost: the number of band edges at or below the cost."""
    arr = F.array(*[F.lit(e) for e in COST_BAND_EDGES])
    return F.size(F.filter(arr, lambda e: e <= F.col(c))).cast("int")


def expiry_risk_by_cost_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of resolved projects that expired, per stated-cost band and posting month."""
    from fundcast.functions.columns import month_abbr
    p = read_table(spark, data_dir, "projects").where(
        F.col("project_current_status").isin("Fully Funded", "Expired")
        & F.col("project_cost").isNotNull() & F.col("project_posted_date").isNotNull())
    rows = p.select(cost_band().alias("cost_band"), month_abbr("project_posted_date").alias("month"),
                    (F.col("project_current_status") == "Expired").cast("double").alias("expired"))
    return rows.groupBy("cost_band", "month").agg(
        F.count(F.lit(1)).alias("n"), F.avg("expired").alias("expired_share"))


EXPIRY_RISK_BY_COST_BAND_SQL = f"""
SELECT (len(list_filter({list(COST_BAND_EDGES)}, lambda e: e <= project_cost)))::INT AS cost_band,
       strftime(project_posted_date, '%b') AS month, count(*)::BIGINT AS n,
       avg(CASE WHEN project_current_status = 'Expired' THEN 1.0 ELSE 0.0 END) AS expired_share
FROM projects
WHERE project_current_status IN ('Fully Funded', 'Expired') AND project_cost IS NOT NULL
  AND project_posted_date IS NOT NULL
GROUP BY 1, 2
"""


def donor_retention_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per donor state and year: donors who gave that year and the share who gave again the next.

    Donations are first reduced to distinct (donor, year) pairs, so the
    self-join on donor and year + 1 sees at most one row per donor and year,
    however many donations a hot donor makes. The share is null where the
    donations do not cover the whole next year.
    """
    t = read_tables(spark, data_dir, "donors", "donations")
    years = (t["donations"].select("donor_id", F.year("donation_received_date").alias("year"))
             .distinct())
    nxt = years.select("donor_id", (F.col("year") - 1).alias("year"), F.lit(1).alias("again"))
    joined = years.join(nxt, ["donor_id", "year"], "left").join(
        t["donors"].select("donor_id", "donor_state"), "donor_id")
    last = t["donations"].agg(F.to_date(F.max("donation_received_date")).alias("last"))
    covered = F.make_date(F.col("year") + 1, F.lit(12), F.lit(31)) <= F.col("last")
    return joined.join(F.broadcast(last), how="cross").groupBy("donor_state", "year").agg(
        F.count(F.lit(1)).alias("donors"),
        F.avg(F.when(covered, F.coalesce(F.col("again"), F.lit(0)).cast("double"))).alias("retained_share"))


DONOR_RETENTION_BY_YEAR_SQL = """
WITH y AS (SELECT DISTINCT donor_id, year(donation_received_date) AS year FROM donations)
SELECT o.donor_state, y.year::INT AS year, count(*)::BIGINT AS donors,
       avg(CASE WHEN make_date(y.year + 1, 12, 31) > (SELECT max(donation_received_date)::DATE FROM donations) THEN NULL
                WHEN n.donor_id IS NOT NULL THEN 1.0 ELSE 0.0 END) AS retained_share
FROM y JOIN donors o ON y.donor_id = o.donor_id
LEFT JOIN y n ON n.donor_id = y.donor_id AND n.year = y.year + 1
GROUP BY 1, 2
"""
