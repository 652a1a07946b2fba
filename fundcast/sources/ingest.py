"""Ingest delivered raw tables: bind declared schemas by name, validate, quarantine, write.

A row is bad when its first column is null or blank, when a column the table
promises is never null is null, or when a value does not convert to its
declared type. Bad rows go to a per-table quarantine with the reasons; every
other row is written unchanged (repeats kept, nothing trimmed). Output tables
are replaced as a whole on a rerun, so a rerun after a stop leaves exactly the
same tables. Both Parquet and header CSV deliveries are accepted; CSV is read
as text (multi-line values, quoted commas and quotes), missing-value tokens as null,
and converted by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundcast.functions.text import strip_ws
from fundcast.sources.delimited import MISSING, read_delimited, read_texts, write_delimited
from fundcast.sources.storage import run_dir
from fundcast.sources.tables import RAW_TABLES, REQUIRED, SCHEMAS, read_table, table_path

COUNT_SCHEMA = "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint"


def read_delivered(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Raw delivered rows, every declared column present (missing ones as null)."""
    if fmt == "csv":
        raw = read_texts(spark, path)
        key = schema.fields[0].name
        raw = raw.select(*[F.col(c) if c == key else F.when(~F.col(c).isin(*MISSING), F.col(c)).alias(c) for c in raw.columns])
    else:
        raw = spark.read.parquet(path)
    present = set(raw.columns)
    return raw.select(*[F.col(f.name) if f.name in present else F.lit(None).alias(f.name)
                        for f in schema.fields])


def validate(raw: DataFrame, schema: T.StructType, required: tuple[str, ...]) -> DataFrame:
    """Add typed columns and a ``__reasons`` array; an empty array means the row is good."""
    first = schema.fields[0].name
    checks = [F.when(F.col(first).isNull() | (strip_ws(F.col(first).cast("string")) == ""),
                     F.lit(f"blank {first}"))]
    typed = {}
    for f in schema.fields:
        src = F.col(f.name)
        conv = src.try_cast(f.dataType) if raw.schema[f.name].dataType != f.dataType else src
        if isinstance(f.dataType, T.IntegralType) and isinstance(raw.schema[f.name].dataType, T.FractionalType):
            conv = F.when(conv == src, conv)  # a fraction must not be cut off
        typed[f.name] = conv
        checks.append(F.when(src.isNotNull() & conv.isNull(), F.lit(f"bad {f.name}")))
        if f.name in required and f.name != first:
            checks.append(F.when(src.isNull(), F.lit(f"null {f.name}")))
    reasons = F.filter(F.array(*checks), lambda r: r.isNotNull())
    return raw.select(*[typed[f.name].alias(f.name) for f in schema.fields],
                      *[F.col(f.name).cast("string").alias(f"__raw_{f.name}") for f in schema.fields],
                      reasons.alias("__reasons"))


def ingest_table(spark: SparkSession, path: str, name: str, out_dir: str, fmt: str = "parquet"):
    """Validate one table, write clean rows and quarantined rows; return its counts."""
    schema = SCHEMAS[name]
    checked = validate(read_delivered(spark, path, schema, fmt), schema, REQUIRED[name])
    good = F.size("__reasons") == 0
    clean_path, bad_path = f"{out_dir}/clean/{name}", f"{out_dir}/quarantine/{name}"
    (checked.where(good).select(*[f.name for f in schema.fields])
            .write.mode("overwrite").parquet(clean_path))
    (checked.where(~good).select(*[F.col(f"__raw_{f.name}").alias(f.name) for f in schema.fields],
                                 F.array_join("__reasons", "; ").alias("reason"))
            .write.mode("overwrite").parquet(bad_path))
    read = spark.read.parquet(path).count() if fmt == "parquet" else checked.count()
    return (name, read, spark.read.parquet(clean_path).count(), spark.read.parquet(bad_path).count())


def ingest(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet",
           tables=RAW_TABLES) -> DataFrame:
    """Ingest every raw table of a delivery folder into ``out_dir``; one count row per table."""
    ext = "csv" if fmt == "csv" else "parquet"
    rows = [ingest_table(spark, f"{data_dir.rstrip('/')}/{t}.{ext}" if fmt == "csv"
                         else table_path(data_dir, t), t, out_dir, fmt) for t in tables]
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def ingest_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the nine raw tables into a fresh folder and report the counts."""
    return ingest(spark, data_dir, run_dir(spark, "ingest"))


def projects_csv_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """The project table after a handover as comma-separated files: written, and loaded with declared types."""
    path = f"{run_dir(spark, 'handover')}/projects"
    write_delimited(read_table(spark, data_dir, "projects"), path)
    return read_delimited(spark, path, SCHEMAS["projects"], "project_id")


def _ingest_sql() -> str:
    parts = []
    for t, schema in SCHEMAS.items():
        first = schema.fields[0].name
        bad = [f"{first} IS NULL", f"trim({first}) = ''"] + [
            f"{c} IS NULL" for c in REQUIRED[t] if c != first]
        cond = " OR ".join(bad)
        parts.append(f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows_read, "
                     f"count(*) FILTER (WHERE NOT ({cond}))::BIGINT AS rows_written, "
                     f"count(*) FILTER (WHERE {cond})::BIGINT AS rows_quarantined FROM {t}")
    return "\nUNION ALL\n".join(parts)


INGEST_RAW_TABLES_SQL = _ingest_sql()

PROJECTS_CSV_HANDOVER_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {f.name} NOT IN {MISSING} THEN {f.name} END AS {f.name}" if isinstance(f.dataType, T.StringType) and f.name != "project_id" else f.name
    for f in SCHEMAS["projects"].fields) + " FROM projects"
