"""Select training text by importance resampling.

Two generative models of hashed words and word pairs are counted: one on
documents of the wanted quality, one on the whole raw corpus. The log of their
ratio is a document's importance weight. Adding Gumbel noise to the weights and
taking the largest is the same as sampling without replacement by weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.llm.udf import list_udf
from fundcast.operators.sampling import global_positions
from fundcast.sources.storage import cut_lineage

BUCKETS = 1 << 16
#: Words whose hashes a worker remembers; it forgets all of them beyond this.
REMEMBERED = 400_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        found = self[word] = crc32(word)
        return found


def hashed_ngrams(text: str | None, hashes: _WordHashes) -> np.ndarray:
    """Buckets of all words and pairs of adjacent words of a text."""
    if len(hashes) > REMEMBERED:
        hashes.clear()
    words = np.array([*map(hashes.__getitem__, (text or "").encode().split())], np.uint64)
    pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[1:] * np.uint64(0xC2B2AE3D27D4EB4F))
    both = np.concatenate([words * np.uint64(0xFF51AFD7ED558CCD), pairs * np.uint64(0xFF51AFD7ED558CCD)])
    return (both >> np.uint64(48)).astype(np.int64)


def count_models(docs: DataFrame, target_col: str = "is_target", text_col: str = "text") -> DataFrame:
    """Per bucket: its n-grams in all documents (``raw``) and in those of the target (``target``).

    Each task sends one row per bucket at most, whatever it has read.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, totals = _WordHashes(), np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, wanted in zip(batch["text"], batch["wanted"], strict=True):
                found = hashed_ngrams(text, hashes)
                np.add.at(totals[0], found, 1)
                if wanted:
                    np.add.at(totals[1], found, 1)
        used = totals[0].nonzero()[0]
        yield pd.DataFrame({"bucket": used, "raw": totals[0][used], "target": totals[1][used]})

    rows = docs.select(F.col(text_col).alias("text"), F.coalesce(target_col, F.lit(False)).alias("wanted"))
    return rows.mapInPandas(count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))


def log_ratios(models: DataFrame) -> np.ndarray:
    """Log of target over raw probability per bucket, with one n-gram added to each: 65,536 numbers."""
    counts = models.toPandas()
    both = np.ones((2, BUCKETS))
    both[:, counts["bucket"].to_numpy(int)] += counts[["target", "raw"]].to_numpy(float).T
    # Shrink the raw model to the size of the target's, so rare n-grams weigh alike in both.
    raw = both[1] - 1
    raw = 1 + raw * (both[0].sum() - BUCKETS) / max(1.0, raw.sum())
    return np.log(both[0] / both[0].sum()) - np.log(raw / raw.sum())


def gumbel(seed: int, *keys: Column) -> Column:
    """Standard Gumbel noise that depends on the seed and the keys alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    return -F.log(-F.log(uniform))


def resample(docs: DataFrame, share: float, target_col: str = "is_target", seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: the id column, ``log_weight``, and ``kept`` for the sampled ``share`` of rows.

    ``target_col`` marks rows of the wanted kind (null: not one). A null or empty text
    has weight 0. Equal rows get equal noise; ties at the border are cut in any order,
    so exactly ``round(share * rows)`` rows are kept.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(count_models(docs, target_col, text_col)))

    def start():
        hashes = _WordHashes()
        return lambda text: float(ratios.value[hashed_ngrams(text, hashes)].sum())

    weights = docs.select(F.col(id_col).alias("id"), list_udf(start, "double")(F.col(text_col)).alias("log_weight"))
    weights = cut_lineage(weights)
    ranked = global_positions(weights.withColumn("key", F.col("log_weight") + gumbel(seed, F.col("id"), F.col("log_weight"))), [F.col("key").desc(), F.col("id")])
    return ranked.select(F.col("id").alias(id_col), "log_weight", (F.col("position") <= round(share * weights.count())).alias("kept"))
