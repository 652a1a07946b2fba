"""Area under the ROC curve as a grouped aggregation.

AUC is the probability that a random positive scores above a random negative,
ties counted as half. Rows are first reduced to positive and negative counts
per (group, score), so later steps see distinct scores, not rows. The running
count of lower-scored negatives is a range-partitioned running sum
(:func:`fundcast.operators.sampling.running_sum_before`), so even one group
holding every score is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.operators.sampling import running_sum_before


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group: ``n``, ``positives`` and ``auc`` (null when a class is missing)."""
    cells = df.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("__pos"),
        F.count_if(F.col(label) == 0).alias("__neg"))
    cells = running_sum_before(cells, list(by), [F.col(score).asc()], "__neg", "__below")
    contrib = F.col("__pos") * (F.col("__below") + F.lit(0.5) * F.col("__neg"))
    agg = (cells.groupBy(*by) if by else cells).agg(
        F.sum(F.col("__pos") + F.col("__neg")).alias("n"),
        F.sum("__pos").alias("positives"),
        F.sum("__neg").alias("__negatives"),
        F.sum(contrib).alias("__area"))
    auc = F.when((F.col("positives") > 0) & (F.col("__negatives") > 0),
                 F.col("__area") / (F.col("positives") * F.col("__negatives")))
    return agg.select(*by, F.col("n").cast("long"), F.col("positives").cast("long"),
                      auc.cast("double").alias("auc"))


def auc_value(df: DataFrame, label: str, score: str) -> float | None:
    """AUC of the whole frame as a Python float (one small aggregate)."""
    row = roc_auc(df, label, score).first()
    return None if row is None else row["auc"]
