"""Comma-separated files that give back every value, and reading them with missing-value tokens.

Values are written as text in full precision, nulls as empty cells and empty texts as
``""``, so the two stay apart. Quotes are doubled, which leaves backslashes alone,
and line breaks of any kind may stand inside a quoted cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Texts that people and tools write for a missing value; they must fill a cell exactly.
MISSING = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")
FORMAT = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Line breaks inside cells keep a file from being split, so its rows are limited.
ROWS_PER_FILE = 200_000


def write_delimited(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write a table of plain columns to a new folder of files with a header each."""
    texts = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    texts.write.options(**FORMAT, nullValue="", emptyValue='""', maxRecordsPerFile=rows_per_file).csv(path)


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """All cells as text, columns named and ordered by the header; an empty cell is null, a quoted empty one isn't.

    All files must have the same header: one with another order of columns raises an error.
    """
    reader = spark.read.options(**FORMAT, multiLine=True, emptyValue="", nullValue="\u0001")
    header = reader.csv(path).columns
    return reader.option("enforceSchema", False).schema(T.StructType([T.StructField(c, T.StringType()) for c in header])).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, key: str, missing: Sequence[str] = MISSING) -> DataFrame:
    """The columns of ``schema``, found by name and converted to their types.

    A cell that equals a ``missing`` token is null, except in the ``key`` column, and except where the
    token is a value of the column's type, as NaN is a number. Other cells that don't convert raise an error.
    """
    texts = read_texts(spark, path)

    def typed(field: T.StructField):
        cell = F.col(field.name)
        if field.name == key:
            return cell.cast(field.dataType)
        present = F.when(~cell.isin(*missing), cell)
        return present if isinstance(field.dataType, T.StringType) else F.coalesce(cell.try_cast(field.dataType), present.cast(field.dataType))

    return texts.select(*[typed(field).alias(field.name) for field in schema.fields])
