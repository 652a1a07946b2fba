"""Prepare a corpus for training: filter, remove duplicates and secrets, and pack.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. Its result
is written as Parquet and read again as the next stage's documents, so a lost
executor never repeats more than one stage. All stages but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundcast.llm import packing, quality_rules, repeats, secret_scan, simhash
from fundcast.llm.jobs import documents, tokenizer_file
from fundcast.sources.storage import run_dir

PASSAGE = 200


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that fail no quality rule; null and empty texts have too few words."""
    return quality_rules.passing(docs, "v1")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id; texts without a word are one group."""
    return simhash.keep_one(docs)


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages that the corpus still repeats; fifty words have more than ``PASSAGE`` bytes.

    Short, empty and null texts stay as they are.
    """
    return repeats.cut_texts(docs, PASSAGE)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts with credentials masked; null and empty texts stay as they are."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document piece in training sequences; a null or empty text is one piece of one token."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", remove_near_duplicates),
    ("repeated strings", remove_repeated_strings),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; stage results go below the session's work folder."""
    folder, docs = run_dir(spark, "corpus"), documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
