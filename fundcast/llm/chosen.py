"""Choose the few texts that a model is fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def few_texts(rows: DataFrame, count: int) -> list[tuple[str, str]]:
    """``(text, kind)`` of at most ``count`` different texts of each ``kind``: those with the lowest hashes.

    Only hashes are ranked. A text travels once it is chosen, however often the
    corpus holds it, so what reaches the driver doesn't grow with the corpus.
    """
    hashed = rows.select("kind", "text", F.xxhash64("text").alias("hash"))
    rank = F.row_number().over(Window.partitionBy("kind").orderBy("hash"))
    chosen = hashed.select("kind", "hash").distinct().withColumn("rank", rank).where(F.col("rank") <= count).drop("rank")
    found = hashed.join(F.broadcast(chosen), ["kind", "hash"]).groupBy("kind", "hash").agg(F.any_value("text").alias("text"))
    return sorted(((row["text"], row["kind"]) for row in found.collect()), key=lambda pair: pair[::-1])
