"""Vocabulary selection and TF-IDF, fitted as bounded state and applied row-locally.

Fitting aggregates the corpus once: terms are counted inside each row and then
added up per term, map-side first, so the shuffle carries each task's distinct
terms and no document. Only the top ``k`` terms (a parameter, so a proven bound)
return to the driver.

Applying the fit needs no shuffle: ``CountVectorizerModel.from_vocabulary``
counts terms per row in the JVM, an element-wise product applies the IDF, and a
``Normalizer`` scales each row to unit length. Term positions are alphabetical.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcast.functions.text import term_counts


def term_statistics(docs: DataFrame, terms_col: str) -> DataFrame:
    """Per term: total occurrences and number of rows containing it."""
    per_doc = docs.select(F.inline(term_counts(F.col(terms_col))))
    return per_doc.groupBy("term").agg(
        F.sum("count").alias("corpus_count"),
        F.count(F.lit(1)).alias("doc_freq"),
    )


def top_terms(stats: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent terms, ties by term; position is alphabetical rank.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k plus a merge, so no
    task sees more than ``k`` rows per partition.
    """
    kept = stats.orderBy(F.col("corpus_count").desc(), F.col("term").asc()).limit(k)
    return kept.withColumn("position", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))


@dataclass(frozen=True)
class TfidfFit:
    """Fitted TF-IDF state: alphabetical vocabulary, document frequencies, IDF."""

    terms: tuple[str, ...]
    doc_freq: tuple[int, ...]
    idf: tuple[float, ...]
    n_docs: int

    def table(self, spark) -> DataFrame:
        rows = [(t, i, d, w) for i, (t, d, w) in enumerate(zip(self.terms, self.doc_freq, self.idf))]
        return spark.createDataFrame(rows, "term string, position int, doc_freq bigint, idf double")


def smoothed_idf(n_docs: int, doc_freq: int) -> float:
    """``ln((1 + N) / (1 + df)) + 1``."""
    return math.log((1.0 + n_docs) / (1.0 + doc_freq)) + 1.0


def fit_tfidf(docs: DataFrame, terms_col: str, k: int) -> TfidfFit:
    """Choose the top-``k`` vocabulary of ``terms_col`` and its IDF weights.

    ``N`` counts every document, empty ones included.
    """
    n_docs = docs.count()
    vocab = top_terms(term_statistics(docs, terms_col), k).orderBy("position").collect()
    terms = tuple(r["term"] for r in vocab)
    dfs = tuple(int(r["doc_freq"]) for r in vocab)
    return TfidfFit(terms, dfs, tuple(smoothed_idf(n_docs, d) for d in dfs), n_docs)


def fit_tfidf_outside(docs: DataFrame, terms_col: str, k: int, folds: int) -> list[TfidfFit]:
    """For each value of the column ``fold`` below ``folds``, the fit of all rows with another one.

    Terms are counted once for all folds.
    """
    sizes = {r["fold"]: r["count"] for r in docs.where("fold IS NOT NULL").groupBy("fold").count().collect()}
    per_doc = docs.select("fold", F.inline(term_counts(F.col(terms_col))))
    outside = [F.struct(F.sum(F.when(F.col("fold") != f, F.col("count"))).alias("corpus_count"),
                        F.count_if(F.col("fold") != f).alias("doc_freq")).alias(f"outside_{f}") for f in range(folds)]
    stats = per_doc.groupBy("term").agg(*outside).persist()
    fits = []
    for f in range(folds):
        vocab = top_terms(stats.select("term", f"outside_{f}.*").where("doc_freq > 0"), k).orderBy("position").collect()
        n_docs = sum(count for fold, count in sizes.items() if fold != f)
        dfs = tuple(int(r["doc_freq"]) for r in vocab)
        fits.append(TfidfFit(tuple(r["term"] for r in vocab), dfs, tuple(smoothed_idf(n_docs, d) for d in dfs), n_docs))
    stats.unpersist()
    return fits


def tfidf_vectors(df: DataFrame, terms_col: str, fit: TfidfFit, out_col: str) -> DataFrame:
    """Add an L2-normalised sparse TF-IDF vector; rows without vocabulary terms get zeros."""
    tmp_tf, tmp_w = f"__{out_col}_tf", f"__{out_col}_w"
    if not fit.terms:
        return df.withColumn(out_col, F.lit(None))
    cv = CountVectorizerModel.from_vocabulary(list(fit.terms), inputCol=terms_col, outputCol=tmp_tf)
    scale = ElementwiseProduct(scalingVec=Vectors.dense(list(fit.idf)), inputCol=tmp_tf,
                               outputCol=tmp_w)
    norm = Normalizer(p=2.0, inputCol=tmp_w, outputCol=out_col)
    filled = df.withColumn(terms_col, F.coalesce(F.col(terms_col), F.array().cast("array<string>")))
    return norm.transform(scale.transform(cv.transform(filled))).drop(tmp_tf, tmp_w)


def vector_long_form(df: DataFrame, key: str, vec_col: str, fit: TfidfFit) -> DataFrame:
    """``(key, term, weight)`` for every non-zero entry of a TF-IDF vector."""
    names = F.array(*[F.lit(t) for t in fit.terms])
    arr = vector_to_array(F.col(vec_col))
    long = df.select(key, F.posexplode(arr).alias("position", "weight")).where(F.col("weight") != 0)
    return long.select(key, F.element_at(names, F.col("position") + 1).alias("term"), "weight")


def count_terms_long(df: DataFrame, key: str, terms_col: str, term_name: str = "word") -> DataFrame:
    """``(key, term, count)`` per row and distinct term of an array column."""
    return (df.select(key, F.explode(terms_col).alias(term_name))
              .groupBy(key, term_name).agg(F.count(F.lit(1)).alias("count")))


def apply_layout(df: DataFrame, key: str, tags_col: str, layout: Sequence[str]) -> DataFrame:
    """``(key, tag, position, count)`` for tags present in a fitted sorted layout.

    The layout is a fitted, bounded list; tags outside it are ignored.
    """
    names = F.array(*[F.lit(t) for t in layout])
    cv = CountVectorizerModel.from_vocabulary(list(layout), inputCol=tags_col, outputCol="__tc")
    filled = df.select(key, F.coalesce(F.col(tags_col), F.array().cast("array<string>")).alias(tags_col))
    counted = cv.transform(filled)
    long = counted.select(key, F.posexplode(vector_to_array("__tc")).alias("position", "count"))
    long = long.where(F.col("count") > 0)
    return long.select(key, F.element_at(names, F.col("position") + 1).alias("tag"),
                       F.col("position").cast("int"), F.col("count").cast("long"))
