"""What helps a teacher to judge a request: similar successes, their own record, and their school's.

``*_SQL`` constants state the exact results in DuckDB SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundcast.functions import columns as C
from fundcast.functions import text as X
from fundcast.operators import similar
from fundcast.plans.text import clean_text_sql
from fundcast.sources.tables import read_table, read_tables

EXAMPLES = 5


def similar_funded_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each live project, the five funded projects whose essays read most alike, as writing examples."""
    projects = read_table(spark, data_dir, "projects").where(F.col("project_current_status").isin("Live", "Fully Funded"))
    essays = projects.select(F.col("project_id").alias("id"), (F.col("project_current_status") == "Live").alias("live"),
                             X.tokens(X.clean_text("project_essay")).alias("essay"))
    rows = similar.weighted_rows(essays, "essay")
    found = similar.most_similar(rows.where("live"), rows.where("NOT live"), EXAMPLES)
    return found.select(F.col("query").alias("project_id"), "rank", F.col("id").alias("funded_project_id"), "similarity")


SIMILAR_FUNDED_PROJECTS_SQL = f"""
WITH e AS (
  SELECT project_id, project_current_status = 'Live' AS live,
         regexp_extract_all({clean_text_sql('project_essay')}, '[\\p{{L}}\\p{{N}}_]{{2,}}') AS toks
  FROM projects WHERE project_current_status IN ('Live', 'Fully Funded')
), part AS (SELECT * FROM e WHERE len(toks) > 0),
u AS (SELECT project_id, live, unnest(toks) AS term FROM part),
tf AS (SELECT project_id, live, term, count(*) AS c FROM u GROUP BY ALL),
idf AS (SELECT term, ln((1 + (SELECT count(*) FROM part)) / (1 + count(*))) + 1 AS idf FROM tf GROUP BY term),
w AS (SELECT project_id, live, term, c * idf AS w FROM tf JOIN idf USING (term)),
n AS (SELECT project_id, sqrt(sum(w * w)) AS size FROM w GROUP BY project_id),
v AS (SELECT project_id, live, term, w / size AS w FROM w JOIN n USING (project_id)),
s AS (SELECT a.project_id, b.project_id AS funded_project_id, round(sum(a.w * b.w), 9) AS similarity
      FROM v a JOIN v b ON a.term = b.term AND a.live AND NOT b.live GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY similarity DESC, funded_project_id COLLATE C)::INT AS rank FROM s)
SELECT project_id, rank, funded_project_id, similarity FROM r WHERE rank <= {EXAMPLES}
"""


def track_record(projects: DataFrame) -> DataFrame:
    """Per project, what was known of the same teacher's earlier projects when it was posted.

    Postings and outcomes are added up per teacher and day first. The running sums then pass over a
    teacher's days, of which even the busiest teacher has few, and not over projects.
    """
    outcome = F.when(F.col("project_current_status") == "Fully Funded", F.col("project_fully_funded_date")).otherwise(
        F.when(F.col("project_current_status") != "Live", F.col("project_expiration_date")))
    funded = F.col("project_current_status") == "Fully Funded"
    # An outcome counts once both it and the posting lie in the past.
    known = F.when(outcome.isNotNull(), F.greatest(outcome, F.col("project_posted_date")))
    number = lambda flag: F.when(flag, 1).otherwise(0)
    events = F.array(F.struct(F.col("project_posted_date").alias("day"), F.lit(1).alias("posted"), F.lit(0).alias("funded"), F.lit(0).alias("unfunded")),
                     F.struct(known.alias("day"), F.lit(0).alias("posted"), number(funded).alias("funded"), number(~funded).alias("unfunded")))
    days = projects.select("teacher_id", F.inline(events)).where("day IS NOT NULL").groupBy("teacher_id", "day").agg(
        *[F.sum(c).alias(c) for c in ("posted", "funded", "unfunded")])
    before = Window.partitionBy("teacher_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    record = days.select("teacher_id", F.col("day").alias("project_posted_date"), F.col("posted").alias("__posted"),
                         *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"earlier_{name}") for c, name in
                           (("posted", "projects"), ("funded", "funded"), ("unfunded", "unfunded"))],
                         F.max(F.when(F.col("posted") > 0, F.col("day"))).over(before).alias("__last")).where("__posted > 0")
    known_projects = F.col("earlier_funded") + F.col("earlier_unfunded")
    rows = projects.select("project_id", "teacher_id", "project_posted_date").join(record, ["teacher_id", "project_posted_date"], "left")
    return rows.select("project_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("earlier_projects", "earlier_funded", "earlier_unfunded")],
                       F.when(known_projects > 0, F.col("earlier_funded") / known_projects).alias("earlier_funded_share"),
                       F.datediff("project_posted_date", "__last").alias("days_since_previous"))


def teacher_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every project's teacher record as known on its posting date, free of later knowledge."""
    return track_record(read_table(spark, data_dir, "projects"))


TEACHER_TRACK_RECORD_SQL = """
WITH e AS (
  SELECT p.project_id, p.project_posted_date AS day, q.project_posted_date AS earlier,
         coalesce(q.project_current_status = 'Fully Funded' AND q.project_fully_funded_date < p.project_posted_date, false) AS funded,
         coalesce(q.project_current_status NOT IN ('Fully Funded', 'Live') AND q.project_expiration_date < p.project_posted_date, false) AS unfunded
  FROM projects p LEFT JOIN projects q ON p.teacher_id = q.teacher_id AND q.project_posted_date < p.project_posted_date
)
SELECT project_id, count(earlier)::BIGINT AS earlier_projects, count(*) FILTER (funded)::BIGINT AS earlier_funded,
       count(*) FILTER (unfunded)::BIGINT AS earlier_unfunded,
       CASE WHEN count(*) FILTER (funded OR unfunded) > 0
            THEN count(*) FILTER (funded) / count(*) FILTER (funded OR unfunded) END AS earlier_funded_share,
       (any_value(day) - max(earlier))::INT AS days_since_previous
FROM e GROUP BY project_id
"""


def school_repeat_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school, the share of its projects that got funded against its state's share.

    The state's numbers are sums of the schools' numbers, so projects are read once.
    """
    t = read_tables(spark, data_dir, "projects", "schools")
    projects = t["projects"].where(~C.is_unresolved("project_current_status")).select(
        "school_id", "teacher_id", C.binary_label("project_current_status").alias("label"))
    # Teachers first, so that a school's many projects by one teacher travel as one row.
    by_teacher = projects.groupBy("school_id", "teacher_id").agg(F.count("*").alias("projects"), F.sum("label").alias("funded"))
    by_school = by_teacher.groupBy("school_id").agg(F.count("teacher_id").alias("teachers"), F.sum("projects").alias("projects"), F.sum("funded").alias("funded"))
    schools = by_school.join(t["schools"].select("school_id", "school_state"), "school_id")
    states = schools.groupBy("school_state").agg((F.sum("funded") / F.sum("projects")).alias("state_share"))
    rows = schools.join(F.broadcast(states), "school_state").withColumn("funded_share", F.col("funded") / F.col("projects"))
    rows = rows.withColumn("difference", F.col("funded_share") - F.col("state_share"))
    spread = F.sqrt(F.col("state_share") * (1 - F.col("state_share")) / F.col("projects"))
    return rows.select("school_id", "school_state", "teachers", "projects", "funded", "funded_share", "state_share", "difference",
                       F.when(spread > 0, F.col("difference") / spread).alias("z"))


SCHOOL_REPEAT_FUNDING_SQL = """
WITH p AS (SELECT school_id, teacher_id, (project_current_status IS NOT DISTINCT FROM 'Fully Funded')::INT AS label
           FROM projects WHERE project_current_status IS DISTINCT FROM 'Live'),
s AS (SELECT school_id, any_value(school_state) AS school_state, count(DISTINCT teacher_id)::BIGINT AS teachers,
             count(*)::BIGINT AS projects, sum(label)::BIGINT AS funded
      FROM p JOIN schools USING (school_id) GROUP BY school_id),
r AS (SELECT *, funded / projects AS funded_share,
             sum(funded) OVER (PARTITION BY school_state) / sum(projects) OVER (PARTITION BY school_state) AS state_share FROM s)
SELECT *, funded_share - state_share AS difference,
       CASE WHEN state_share NOT IN (0, 1)
            THEN (funded_share - state_share) / sqrt(state_share * (1 - state_share) / projects) END AS z
FROM r
"""
