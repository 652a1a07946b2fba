"""The staged project table: one clean, labelled row per resolved project.

Most reports, encoders and models start from these rows. The plan is one lazy
DataFrame: filter and label projects, fold teacher prefixes, drop incomplete
schools, roll up resources per project (aggregated before the join), join
everything on ids, derive date parts and tag counts row-locally, and drop rows
with any null. Dimension joins carry no broadcast hint: schools and teachers
grow with the data, so the size-checked automatic broadcast of adaptive
execution decides, with a sort-merge join beyond the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundcast.functions import columns as C
from fundcast.functions.text import split_tags
from fundcast.operators.rollup import resource_rollup
from fundcast.sources.storage import read_declared, run_dir, write_partitioned
from fundcast.sources.tables import read_tables

# The nine subject tags of the category tree and their staged column names.
SUBJECT_TAGS: tuple[tuple[str, str], ...] = (
    ("Applied Learning", "applied_learning"),
    ("Care & Hunger", "care_hunger"),
    ("Health & Sports", "health_sports"),
    ("History & Civics", "history_civics"),
    ("Literacy & Language", "literacy_language"),
    ("Math & Science", "math_science"),
    ("Music & The Arts", "music_the_arts"),
    ("Special Needs", "special_needs"),
    ("Warmth", "warmth"),
)
TAG_COLUMNS = tuple(c for _, c in SUBJECT_TAGS)

CATEGORICAL = (
    "project_type", "project_posted_year", "project_posted_month",
    "project_grade_level_category", "project_resource_category", "teacher_prefix",
    "school_metro_type", "school_state", "school_district", "school_zip",
)
NUMERIC = (
    "project_cost", "school_percentage_free_lunch", "project_num_unique_resources",
    "total_resource_quantity", "mean_resource_cost", "total_project_cost",
    "median_resource_cost", "most_exp_resource_cost", "least_exp_resource_cost",
)
TEXT = ("project_essay", "project_need_statement")
LABEL = "project_current_status"

_S, _D, _L = T.StringType(), T.DoubleType(), T.LongType()
STAGED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in (
    ("project_id", _S), ("project_type", _S), ("project_essay", _S),
    ("project_need_statement", _S), ("project_subject_category_tree", _S),
    ("project_grade_level_category", _S), ("project_resource_category", _S),
    ("project_posted_year", _L), ("project_posted_month", _S), ("teacher_prefix", _S),
    ("school_metro_type", _S), ("school_state", _S), ("school_district", _S),
    ("school_zip", _S), ("project_cost", _D), ("school_percentage_free_lunch", _D),
    ("project_num_unique_resources", _L), ("total_resource_quantity", _D),
    ("mean_resource_cost", _D), ("total_project_cost", _D), ("median_resource_cost", _D),
    ("most_exp_resource_cost", _D), ("least_exp_resource_cost", _D), (LABEL, _L),
    *[(c, _L) for c in TAG_COLUMNS],
)])
STAGED_COLUMNS = tuple(f.name for f in STAGED_SCHEMA.fields)

PROJECT_TABLES = ("projects", "teachers", "schools", "resources")


def tag_count_columns(tree: str = "project_subject_category_tree") -> list:
    """One count column per known tag from the comma-separated tree."""
    tags = split_tags(tree)
    return [count_equal(tags, tag).alias(col) for tag, col in SUBJECT_TAGS]


def count_equal(arr, value: str):
    """Number of elements of a string array equal to ``value``."""
    return F.size(F.filter(arr, lambda t: t == F.lit(value))).cast("long")


def _present(*cols: str):
    """True where every column is non-null and, for doubles, not NaN."""
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c)) if c in _DOUBLE_COLUMNS else F.col(c).isNotNull()
        cond = ok if cond is None else cond & ok
    return cond


_DOUBLE_COLUMNS = {f.name for f in STAGED_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)} | {
    "mean_cost", "median_cost", "max_cost", "min_cost"}
_PROJECT_REQUIRED = (
    "project_id", "project_type", "project_essay", "project_need_statement",
    "project_subject_category_tree", "project_grade_level_category", "project_resource_category",
    "project_cost", "project_posted_date",
)


def prepared_projects(projects: DataFrame, teachers: DataFrame, schools: DataFrame,
                      resources: DataFrame, resolved: bool = True) -> DataFrame:
    """Projects joined to teachers, complete schools and the resource roll-up.

    ``resolved=True`` keeps resolved projects and labels them; ``False`` keeps
    only live projects (for scoring) and gives them a null label.

    A staged row has no null column. Each column comes from one table, so the
    rule is applied to each table before the joins: the filters reach the
    scans, and columns a report does not use (the essays, say) are pruned at
    the scan instead of travelling through the joins.
    """
    live = C.is_unresolved("project_current_status")
    if resolved:
        p = projects.where(~live).withColumn(LABEL, C.binary_label(LABEL).cast("long"))
    else:
        p = projects.where(live).withColumn(LABEL, F.lit(None).cast("long"))
    p = p.where(_present(*_PROJECT_REQUIRED))
    t = teachers.select("teacher_id", C.collapse_categories("teacher_prefix").alias("teacher_prefix"))
    s = schools.na.drop(how="any").select(
        "school_id", "school_metro_type", "school_state", "school_district", "school_zip",
        "school_percentage_free_lunch",
    )
    roll = resource_rollup(resources).where(_present("mean_cost", "median_cost", "max_cost", "min_cost"))
    roll = roll.select(
        "project_id",
        F.col("num_unique_items").alias("project_num_unique_resources"),
        F.col("total_quantity").alias("total_resource_quantity"),
        F.col("mean_cost").alias("mean_resource_cost"),
        F.col("total_cost").alias("total_project_cost"),
        F.col("median_cost").alias("median_resource_cost"),
        F.col("max_cost").alias("most_exp_resource_cost"),
        F.col("min_cost").alias("least_exp_resource_cost"),
    )
    p = p.select(
        "project_id", "school_id", "teacher_id", "project_type", "project_essay",
        "project_need_statement", "project_subject_category_tree",
        "project_grade_level_category", "project_resource_category", "project_cost",
        "project_posted_date", LABEL,
    )
    joined = p.join(roll, "project_id").join(t, "teacher_id").join(s, "school_id")
    return joined.select(
        "project_id", "project_type", "project_essay", "project_need_statement",
        "project_subject_category_tree", "project_grade_level_category",
        "project_resource_category",
        F.year("project_posted_date").cast("long").alias("project_posted_year"),
        C.month_abbr("project_posted_date").alias("project_posted_month"),
        "teacher_prefix", "school_metro_type", "school_state", "school_district", "school_zip",
        "project_cost", "school_percentage_free_lunch", "project_num_unique_resources",
        "total_resource_quantity", "mean_resource_cost", "total_project_cost",
        "median_resource_cost", "most_exp_resource_cost", "least_exp_resource_cost",
        LABEL, *tag_count_columns(),
    )


def staged_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The staged rows as a lazy plan over the four project tables."""
    return prepared_projects(tables["projects"], tables["teachers"], tables["schools"],
                             tables["resources"])


def load_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_rows(read_tables(spark, data_dir, *PROJECT_TABLES))


def write_staged(staged: DataFrame, path: str) -> DataFrame:
    """Write staged rows partitioned by posted year; read back with declared types."""
    write_partitioned(staged, path, "project_posted_year")
    return read_declared(staged.sparkSession, path, STAGED_SCHEMA)


def stage_project_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staged table, write it below the work folder and return it read back."""
    return write_staged(load_staged(spark, data_dir), run_dir(spark, "staged_projects"))


def label_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved projects with a binary funding label; live projects dropped."""
    p = read_tables(spark, data_dir, "projects")["projects"]
    return p.where(~C.is_unresolved("project_current_status")).select(
        "project_id", C.binary_label("project_current_status").alias("label"))


def teacher_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teachers with a cleaned prefix and a gender derived from the original prefix."""
    t = read_tables(spark, data_dir, "teachers")["teachers"]
    return t.select(
        "teacher_id",
        C.collapse_categories("teacher_prefix").alias("prefix_clean"),
        C.map_categories("teacher_prefix").alias("gender"),
    )


# Reference SQL (DuckDB) for the staged rows, as a WITH clause defining
# ``staged``; report queries append their SELECT to it. White space is the
# same set that Python's str.strip removes.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]"
_TAGS_SQL = (
    "list_filter(list_transform(string_split(project_subject_category_tree, ','), "
    f"lambda x: regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')), lambda x: x <> '')"
)
STAGED_ROWS_SQL = f"""
WITH p AS (
  SELECT *, (CASE WHEN project_current_status IS NOT DISTINCT FROM 'Fully Funded'
                  THEN 1 ELSE 0 END)::BIGINT AS label
  FROM projects WHERE project_current_status IS DISTINCT FROM 'Live'
), t AS (
  SELECT teacher_id, CASE WHEN teacher_prefix IS NULL OR teacher_prefix = 'Mx.' THEN 'Teacher'
                          ELSE teacher_prefix END AS teacher_prefix
  FROM teachers
), s AS (
  SELECT * FROM schools
  WHERE school_id IS NOT NULL AND school_name IS NOT NULL AND school_metro_type IS NOT NULL
    AND school_percentage_free_lunch IS NOT NULL AND school_state IS NOT NULL
    AND school_zip IS NOT NULL AND school_city IS NOT NULL AND school_county IS NOT NULL
    AND school_district IS NOT NULL
), r AS (
  SELECT project_id,
         count(DISTINCT resource_item_name)::BIGINT AS project_num_unique_resources,
         coalesce(sum(resource_quantity), 0)::DOUBLE AS total_resource_quantity,
         avg(resource_quantity * resource_unit_price) AS mean_resource_cost,
         coalesce(sum(resource_quantity * resource_unit_price), 0)::DOUBLE AS total_project_cost,
         median(resource_quantity * resource_unit_price) AS median_resource_cost,
         max(resource_quantity * resource_unit_price) AS most_exp_resource_cost,
         min(resource_quantity * resource_unit_price) AS least_exp_resource_cost
  FROM resources GROUP BY project_id
), j AS (
  SELECT p.project_id, p.project_type, p.project_essay, p.project_need_statement,
         p.project_subject_category_tree, p.project_grade_level_category,
         p.project_resource_category,
         year(p.project_posted_date)::BIGINT AS project_posted_year,
         strftime(p.project_posted_date, '%b') AS project_posted_month,
         t.teacher_prefix, s.school_metro_type, s.school_state, s.school_district, s.school_zip,
         p.project_cost, s.school_percentage_free_lunch, r.project_num_unique_resources,
         r.total_resource_quantity, r.mean_resource_cost, r.total_project_cost,
         r.median_resource_cost, r.most_exp_resource_cost, r.least_exp_resource_cost,
         p.label AS project_current_status, {_TAGS_SQL} AS tags
  FROM p JOIN r ON p.project_id = r.project_id JOIN t ON p.teacher_id = t.teacher_id
         JOIN s ON p.school_id = s.school_id
), staged AS (
  SELECT * EXCLUDE (tags),
         {", ".join(f"len(list_filter(tags, lambda x: x = '{tag}'))::BIGINT AS {col}" for tag, col in SUBJECT_TAGS)}
  FROM j
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in STAGED_COLUMNS[:24])} AND tags IS NOT NULL
)
"""

STAGE_PROJECT_TABLE_SQL = STAGED_ROWS_SQL + "SELECT * FROM staged"

LABEL_PROJECTS_SQL = """
SELECT project_id,
       (CASE WHEN project_current_status IS NOT DISTINCT FROM 'Fully Funded' THEN 1 ELSE 0 END)::INT AS label
FROM projects WHERE project_current_status IS DISTINCT FROM 'Live'
"""

TEACHER_GENDER_SQL = """
SELECT teacher_id,
       CASE WHEN teacher_prefix IS NULL OR teacher_prefix = 'Mx.' THEN 'Teacher' ELSE teacher_prefix END
         AS prefix_clean,
       CASE WHEN teacher_prefix = 'Mr.' THEN 'Male'
            WHEN teacher_prefix IN ('Mrs.', 'Ms.') THEN 'Female' ELSE 'Unk' END AS gender
FROM teachers
"""
