"""Corpus jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

The operators do the work; a job names their production parameters and shapes
the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.llm import bpe, embeddings, language, main_text, packing, quality_rules, repeats, resampling, secret_scan, simhash, toxicity
from fundcast.llm.lexical_search import Index


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of what the ids decode to."""
    return bpe.round_trip_digests(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 4096 tokens."""
    return packing.pack(packing.token_pieces(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json")))


def rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdicts of all documents."""
    rules = quality_rules.ledger(documents(spark, data_dir).select("doc_id", "text"))
    return rules.select(
        "doc_id", *[f"ledger.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v1").alias("kept"), "ledger.failures")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups they form."""
    groups = simhash.simhash_groups(documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embedding vectors with a cosine of 0.93 or more under one label."""
    return embeddings.near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents; ``n_live`` counts those that stay with few owners and documents."""
    found = secret_scan.scan(documents(spark, data_dir))
    kind = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long")
    certain = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.CERTAIN))
    return found.select("doc_id", *[kind(name).alias(f"n_{name}") for name in secret_scan.CERTAIN],
                        F.sha2(secret_scan.listed(certain), 256).alias("base_sha256"), secret_scan.listed(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


#: Labelled rows that models are fitted on, at most; what they then score is every row.
TRAINING_ROWS = 20_000
LANGUAGE_ROWS = 800
LAYOUT_PAGES = 200
#: For each of the two labels.
TOXICITY_ROWS = 1_500


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weights of all documents, and the sample that resembles documents of good quality.

    The target model learns from at most ``TRAINING_ROWS`` documents labelled good. The sample is as
    large a share of the corpus as good documents are of the labels.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality IS NOT NULL")
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct().sort(F.xxhash64("doc_id")).limit(TRAINING_ROWS)
    share = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    docs = documents(spark, data_dir).select("doc_id", "text")
    return resampling.resample(docs.join(F.broadcast(good.withColumn("is_target", F.lit(True))), "doc_id", "left"), share)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, learned from at most ``LANGUAGE_ROWS`` of the four fifths not held out."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    field = language.train(language.training_sample(docs.where(~held_out), LANGUAGE_ROWS))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), field).select("doc_id", "held_out", "lang_pred", "score")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic all documents are, learned from at most ``TOXICITY_ROWS`` texts of each label outside the held-out quarter."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(F.col("doc_id").isNotNull() & ~held_out)
    chosen = [labels.where(F.col("toxic") == toxic).select("doc_id", "toxic").distinct().sort(F.xxhash64("doc_id")).limit(TOXICITY_ROWS) for toxic in (0, 1)]
    docs = documents(spark, data_dir)
    texts = docs.where("text IS NOT NULL").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("text", "toxic").collect()
    scored = toxicity.score_texts(docs.select("doc_id", "text"), toxicity.train(sorted((row["text"], row["toxic"]) for row in texts)))
    scored = scored.select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark passage, to find where a benchmark has leaked into the corpus."""
    return Index(documents(spark, data_dir)).search(spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all web pages, by a labeller trained on layouts with the texts of ``LAYOUT_PAGES`` pages."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    model = main_text.train(main_text.sample_texts(pages, LAYOUT_PAGES))
    return main_text.extract(pages, model).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_strings_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without the 400-byte strings that occur more than once."""
    return repeats.cut_digests(documents(spark, data_dir))
