"""Declared schemas of the raw tables and readers that bind columns by name.

Every reader selects the declared columns by name and casts them to the
declared type, so files whose column order differs, or whose physical type is
wider, still load the same way. Parquet scans keep predicate pushdown and
column pruning because the projection is a plain ``select``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
I = T.IntegerType()
DATE = T.DateType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_APPLICATION_COLUMNS = (
    ("id", S),
    ("teacher_id", S),
    ("teacher_prefix", S),
    ("school_state", S),
    ("project_submitted_datetime", TS),
    ("project_grade_category", S),
    ("project_subject_categories", S),
    ("project_subject_subcategories", S),
    ("project_title", S),
    ("project_essay_1", S),
    ("project_essay_2", S),
    ("project_essay_3", S),
    ("project_essay_4", S),
    ("project_resource_summary", S),
    ("teacher_number_of_previously_posted_projects", L),
)

SCHEMAS: dict[str, T.StructType] = {
    "schools": _schema(
        ("school_id", S),
        ("school_name", S),
        ("school_metro_type", S),
        ("school_percentage_free_lunch", D),
        ("school_state", S),
        ("school_zip", S),
        ("school_city", S),
        ("school_county", S),
        ("school_district", S),
    ),
    "teachers": _schema(
        ("teacher_id", S),
        ("teacher_prefix", S),
        ("teacher_first_project_posted_date", DATE),
    ),
    "projects": _schema(
        ("project_id", S),
        ("school_id", S),
        ("teacher_id", S),
        ("teacher_project_posted_sequence", L),
        ("project_type", S),
        ("project_title", S),
        ("project_essay", S),
        ("project_short_description", S),
        ("project_need_statement", S),
        ("project_subject_category_tree", S),
        ("project_subject_subcategory_tree", S),
        ("project_grade_level_category", S),
        ("project_resource_category", S),
        ("project_cost", D),
        ("project_posted_date", DATE),
        ("project_expiration_date", DATE),
        ("project_current_status", S),
        ("project_fully_funded_date", DATE),
    ),
    "resources": _schema(
        ("project_id", S),
        ("resource_item_name", S),
        ("resource_quantity", D),
        ("resource_unit_price", D),
        ("resource_vendor_name", S),
    ),
    "donors": _schema(
        ("donor_id", S),
        ("donor_city", S),
        ("donor_state", S),
        ("donor_is_teacher", S),
        ("donor_zip", S),
    ),
    "donations": _schema(
        ("project_id", S),
        ("donation_id", S),
        ("donor_id", S),
        ("donation_included_optional_donation", S),
        ("donation_amount", D),
        ("donor_cart_sequence", L),
        ("donation_received_date", TS),
    ),
    "applications": _schema(*_APPLICATION_COLUMNS, ("project_is_approved", I)),
    "open_applications": _schema(*_APPLICATION_COLUMNS),
    "application_items": _schema(
        ("id", S),
        ("description", S),
        ("quantity", L),
        ("price", D),
    ),
}

# Columns each table promises are never null; the ingest job enforces them.
REQUIRED: dict[str, tuple[str, ...]] = {
    "schools": ("school_id", "school_name", "school_metro_type", "school_state",
                "school_zip", "school_district"),
    "teachers": ("teacher_id", "teacher_first_project_posted_date"),
    "projects": ("project_id", "school_id", "teacher_id", "teacher_project_posted_sequence",
                 "project_type", "project_grade_level_category", "project_cost",
                 "project_posted_date", "project_current_status"),
    "resources": ("project_id",),
    "donors": ("donor_id", "donor_is_teacher", "donor_state"),
    "donations": ("project_id", "donation_id", "donor_id", "donation_included_optional_donation",
                  "donation_amount", "donor_cart_sequence", "donation_received_date"),
    "applications": ("id", "teacher_id", "school_state", "project_submitted_datetime",
                     "project_grade_category", "project_subject_categories",
                     "project_subject_subcategories", "project_title", "project_essay_1",
                     "project_essay_2", "project_resource_summary",
                     "teacher_number_of_previously_posted_projects", "project_is_approved"),
    "open_applications": ("id", "teacher_id", "school_state", "project_submitted_datetime",
                          "project_grade_category", "project_subject_categories",
                          "project_subject_subcategories", "project_title", "project_essay_1",
                          "project_essay_2", "project_resource_summary",
                          "teacher_number_of_previously_posted_projects"),
    "application_items": ("id", "quantity", "price"),
}

RAW_TABLES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    """Location of one raw table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast each to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table, bound to its declared schema by column name."""
    return conform(spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}
