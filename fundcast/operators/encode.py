"""Category codes, one-hot positions and numeric scalers, fitted once and applied row-locally.

Fitted state is a small table: a ``(column_name, value, code)`` dictionary for
categories, and one row of moments or extremes for scalers. Scalers use the
population deviation and map a constant column to 0, which MLlib's scalers do
not, so they are written as one aggregate plus a projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stack_categories(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """``(key, column_name, value)`` with every value taken as a string."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    return df.select(key, F.inline(pairs))


def fit_label_dictionary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Codes 0..n-1 per column in ascending code-point order of the string value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    levels = df.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return levels.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def encode_long(df: DataFrame, key: str, cols: Sequence[str], dictionary: DataFrame,
                handle_invalid: str = "error") -> DataFrame:
    """``(key, column_name, value, code)``; unseen values fail unless ``handle_invalid='keep'``."""
    long = stack_categories(df, key, cols)
    out = long.join(dictionary, ["column_name", "value"], "left")
    if handle_invalid == "error":
        code = F.when(F.col("code").isNull(),
                      F.raise_error(F.concat(F.lit("unseen category value in "), F.col("column_name"))))
        out = out.withColumn("code", F.coalesce(F.col("code"), code.cast("int")))
    return out


def decode_long(coded: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Map codes back to values with each column's own dictionary; unknown codes fail."""
    d = dictionary.select("column_name", "code", F.col("value").alias("__value"))
    out = coded.join(d, ["column_name", "code"], "left")
    value = F.when(F.col("__value").isNull(),
                   F.raise_error(F.concat(F.lit("code absent from dictionary of "), F.col("column_name"))))
    return out.withColumn("value", F.coalesce(F.col("__value"), value.cast("string"))).drop("__value")


def one_hot_positions(dictionary: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Dictionary with global one-hot positions: columns in the given order, levels by code."""
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    sizes = dictionary.groupBy("column_name").agg(F.count(F.lit(1)).alias("__size"))
    sizes = sizes.withColumn("__ord", order).withColumn(
        "__offset", F.sum("__size").over(Window.orderBy("__ord")) - F.col("__size"))
    out = dictionary.join(sizes.select("column_name", "__offset"), "column_name")
    return out.withColumn("position", (F.col("__offset") + F.col("code")).cast("int")).drop("__offset")


def _scale(df: DataFrame, cols: Sequence[str], stats: DataFrame, expr) -> DataFrame:
    # ``stats`` is a single row, so the broadcast is bounded.
    joined = df.join(F.broadcast(stats), how="cross")
    return joined.select(*[c for c in df.columns if c not in cols],
                         *[expr(c).alias(c) for c in cols])


def standard_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(x - mean) / population deviation``; a constant column becomes 0."""
    stats = df.agg(*[F.avg(c).alias(f"__m_{c}") for c in cols],
                   *[F.stddev_pop(c).alias(f"__s_{c}") for c in cols])

    def expr(c):
        s = F.col(f"__s_{c}")
        return F.when(s == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(f"__m_{c}")) / s)
    return _scale(df, cols, stats, expr)


def minmax_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(x - min) / (max - min)``; a constant column becomes 0."""
    stats = df.agg(*[F.min(c).cast("double").alias(f"__lo_{c}") for c in cols],
                   *[F.max(c).cast("double").alias(f"__hi_{c}") for c in cols])

    def expr(c):
        lo, hi = F.col(f"__lo_{c}"), F.col(f"__hi_{c}")
        return F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo))
    return _scale(df, cols, stats, expr)
