"""Encoding jobs over the staged project rows: codes, one-hot positions, scalers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.operators import encode as E
from fundcast.plans.staging import CATEGORICAL, NUMERIC, STAGED_ROWS_SQL, load_staged


def label_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value-to-code dictionary of the staged categorical columns."""
    return E.fit_label_dictionary(load_staged(spark, data_dir), CATEGORICAL).select(
        "column_name", "value", "code")


_DICT_SQL = STAGED_ROWS_SQL + ", levels AS (\n" + "UNION\n".join(
    f"  SELECT '{c}' AS column_name, {c}::VARCHAR AS value FROM staged\n" for c in CATEGORICAL
) + """), dict AS (
  SELECT column_name, value,
         (row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE C) - 1)::INT AS code
  FROM levels
)
"""

LABEL_ENCODE_CATEGORIES_SQL = _DICT_SQL + "SELECT column_name, value, code FROM dict"


def decode_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code the staged categories, then decode each column with its own dictionary."""
    staged = load_staged(spark, data_dir)
    dictionary = E.fit_label_dictionary(staged, CATEGORICAL)
    coded = E.encode_long(staged, "project_id", CATEGORICAL, dictionary).select(
        "project_id", "column_name", "code")
    return E.decode_long(coded, dictionary).select("project_id", "column_name", "code", "value")


_LONG_SQL = ", long AS (\n" + "UNION ALL\n".join(
    f"  SELECT project_id, '{c}' AS column_name, {c}::VARCHAR AS value FROM staged\n" for c in CATEGORICAL
) + ")\n"

DECODE_CATEGORY_CODES_SQL = _DICT_SQL + _LONG_SQL + """
SELECT long.project_id, long.column_name, dict.code, long.value
FROM long JOIN dict ON long.column_name = dict.column_name AND long.value = dict.value
"""


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form one-hot features of the staged categories, every level kept."""
    staged = load_staged(spark, data_dir)
    positions = E.one_hot_positions(E.fit_label_dictionary(staged, CATEGORICAL), CATEGORICAL)
    long = E.stack_categories(staged, "project_id", CATEGORICAL)
    out = long.join(positions, ["column_name", "value"])
    return out.select("project_id", "column_name",
                      F.concat(F.col("column_name"), F.lit("="), F.col("value")).alias("feature"),
                      "position")


_ORDER_SQL = "CASE column_name " + " ".join(
    f"WHEN '{c}' THEN {i}" for i, c in enumerate(CATEGORICAL)) + " END"

ONE_HOT_CATEGORIES_SQL = _DICT_SQL + _LONG_SQL + f"""
, sizes AS (SELECT column_name, count(*) AS size, {_ORDER_SQL} AS ord FROM dict GROUP BY column_name)
, offs AS (SELECT column_name, sum(size) OVER (ORDER BY ord) - size AS off FROM sizes)
SELECT long.project_id, long.column_name, long.column_name || '=' || long.value AS feature,
       (offs.off + dict.code)::INT AS position
FROM long JOIN dict ON long.column_name = dict.column_name AND long.value = dict.value
          JOIN offs ON long.column_name = offs.column_name
"""


def standard_scale_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged numerics standardised with the population deviation."""
    staged = load_staged(spark, data_dir).select("project_id", *[F.col(c).cast("double").alias(c) for c in NUMERIC])
    return E.standard_scale(staged, NUMERIC).select("project_id", *NUMERIC)


STANDARD_SCALE_NUMERIC_SQL = STAGED_ROWS_SQL + ", m AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in NUMERIC) + " FROM staged)\nSELECT project_id, " + ", ".join(
    f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in NUMERIC) + " FROM staged, m"


def minmax_scale_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged numerics rescaled to 0..1."""
    staged = load_staged(spark, data_dir).select("project_id", *[F.col(c).cast("double").alias(c) for c in NUMERIC])
    return E.minmax_scale(staged, NUMERIC).select("project_id", *NUMERIC)


MINMAX_SCALE_NUMERIC_SQL = STAGED_ROWS_SQL + ", m AS (SELECT " + ", ".join(
    f"min({c})::DOUBLE AS lo_{c}, max({c})::DOUBLE AS hi_{c}" for c in NUMERIC) + " FROM staged)\nSELECT project_id, " + ", ".join(
    f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}" for c in NUMERIC
) + " FROM staged, m"
