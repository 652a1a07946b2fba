"""The most similar documents of each query, by cosine of TF-IDF weights over all terms.

Documents become sparse unit vectors, and queries reach the tasks in blocks of bounded
size. A task compares many queries with many documents at once: the documents' most
common terms by a product of matrices in single precision, all other terms by postings.
Only documents that may enter a query's best ones, allowing for the error of that
product, are then scored in double precision. A task returns ``k`` rows for each query,
so no list of pairs ever exists, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcast.functions.text import term_counts
from fundcast.sources.storage import cut_lineage

#: Queries that tasks hold at once, and documents that one index holds.
QUERIES, DOCUMENTS = 20_000, 2_000
#: Queries compared at once, terms compared as a matrix, and postings added up at once.
TOGETHER, COMMON, POSTINGS = 500, 1_024, 2_000_000
#: More than single precision can lose in a sum of ``COMMON`` products of unit vectors.
ERROR = 2e-4
#: Similarities are compared and returned with so many decimals.
DECIMALS = 9


def weighted_rows(docs: DataFrame, terms_col: str, id_col: str = "id") -> DataFrame:
    """All columns of ``docs`` but the terms, with ``terms`` (hashes, ascending) and ``weights`` of length 1.

    A weight is a term's occurrences times ``ln((1 + N) / (1 + d)) + 1``, where ``d`` of all ``N`` rows
    hold the term. Rows without a term are left out. Ids must be unique.
    """
    docs = cut_lineage(docs.withColumn(terms_col, term_counts(F.col(terms_col))).where(F.size(terms_col) > 0))
    counts = docs.select(id_col, F.inline(terms_col))
    held = counts.groupBy("term").agg((F.log((1 + F.lit(docs.count())) / (1 + F.count("*"))) + 1).alias("idf"))
    weighted = counts.join(held, "term").select(id_col, F.xxhash64("term").alias("term"), (F.col("count") * F.col("idf")).alias("weight"))
    rows = weighted.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("entries"))
    size = F.sqrt(F.aggregate("entries", F.lit(0.0), lambda total, e: total + e["weight"] * e["weight"]))
    rows = rows.select(id_col, F.col("entries.term").alias("terms"), "entries.weight", size.alias("size"))
    unit = F.transform("weight", lambda w: w / F.col("size")).alias("weights")
    # Queries and documents are taken from the same rows, which are costly to make.
    return cut_lineage(docs.drop(terms_col).join(rows.select(id_col, "terms", unit), id_col))


class TermIndex:
    """Some documents by term: the most common terms as a matrix, and postings of all others."""

    def __init__(self, ids: np.ndarray, terms: list[np.ndarray], weights: list[np.ndarray]):
        self.ids = ids
        self.sizes = np.array([*map(len, terms)])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.rows = np.concatenate(terms), np.concatenate(weights)  # by document
        self.terms, code, self.counts = np.unique(self.rows[0], return_inverse=True, return_counts=True)
        common = np.argsort(-self.counts, kind="stable")[:COMMON]
        self.column = np.full(len(self.terms), -1)
        self.column[common] = np.arange(len(common))
        places, column = np.repeat(np.arange(len(ids)), self.sizes), self.column[code]
        self.matrix = np.zeros((len(common), len(ids)), np.float32)
        self.matrix[column[column >= 0], places[column >= 0]] = self.rows[1][column >= 0]
        order = np.argsort(code, kind="stable")
        self.places, self.weights, self.first = places[order], self.rows[1][order], np.cumsum(self.counts) - self.counts

    def estimates(self, queries: list[tuple]) -> np.ndarray:
        """Similarity of each query to each document, off by less than ``ERROR``."""
        owner = np.repeat(np.arange(len(queries)), [len(terms) for _, terms, _ in queries])
        terms, weights = (np.concatenate([query[i] for query in queries]) for i in (1, 2))
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        owner, at, weights = owner[known], at[known], weights[known]
        column = self.column[at]
        is_common = column >= 0
        wanted = np.zeros((len(queries), len(self.matrix)), np.float32)
        wanted[owner[is_common], column[is_common]] = weights[is_common]
        found = wanted @ self.matrix
        owner, at, weights = owner[~is_common], at[~is_common], weights[~is_common]
        reached = np.cumsum(self.counts[at])
        edges = np.searchsorted(reached, np.arange(0, reached[-1] if len(at) else 0, POSTINGS), "right")
        for a, b in zip(edges, [*edges[1:], len(at)]):
            counts = self.counts[at[a:b]]
            postings = np.arange(counts.sum()) + np.repeat(self.first[at[a:b]] - (np.cumsum(counts) - counts), counts)
            cells = np.repeat(owner[a:b], counts) * len(self.ids) + self.places[postings]
            found += np.bincount(cells, self.weights[postings] * np.repeat(weights[a:b], counts), found.size).reshape(found.shape)
        return found

    def similarities(self, terms: np.ndarray, weights: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Exact similarities of one query to the documents at the places ``near``."""
        sizes = self.sizes[near]
        entries = np.arange(sizes.sum()) + np.repeat(self.starts[near] - (np.cumsum(sizes) - sizes), sizes)
        held = np.minimum(np.searchsorted(terms, self.rows[0][entries]), len(terms) - 1)
        products = np.where(terms[held] == self.rows[0][entries], weights[held], 0.0) * self.rows[1][entries]
        return np.add.reduceat(products, np.cumsum(sizes) - sizes)


def most_similar(queries: DataFrame, docs: DataFrame, k: int, query_block: int = QUERIES) -> DataFrame:
    """``query``, ``rank`` (from 1), ``id`` and ``similarity``: the ``k`` documents most like each query.

    Both tables hold ``id``, ``terms`` and ``weights`` from :func:`weighted_rows`. Equal similarities go
    by id, and documents that share no term with a query are left out.
    """
    spark = docs.sparkSession
    queries = cut_lineage(queries.select("id", "terms", "weights"))
    blocks = max(1, -(-queries.count() // query_block))
    made = f"query {queries.schema['id'].dataType.simpleString()}, id {docs.schema['id'].dataType.simpleString()}, similarity double"
    docs = docs.select("id", "terms", "weights")
    docs = cut_lineage(docs) if blocks > 1 else docs
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        shared = spark.sparkContext.broadcast([(row.id, np.array(row.terms), np.array(row.weights)) for row in rows.itertuples()])

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            best: dict = {query: (np.empty(0, object), np.empty(0)) for query, _, _ in shared.value}
            for batch in batches:
                for start in range(0, len(batch), DOCUMENTS):
                    part = batch[start : start + DOCUMENTS]
                    index = TermIndex(part["id"].to_numpy(), [*part["terms"]], [*part["weights"]])
                    for first in range(0, len(shared.value), TOGETHER):
                        some = shared.value[first : first + TOGETHER]
                        estimates = index.estimates(some)
                        least = np.array([best[query][1][-1] if len(best[query][1]) == k else 0.0 for query, _, _ in some])
                        new = np.flatnonzero(least == 0)
                        if len(new) and len(part) > k:
                            least[new] = np.partition(estimates[new], -k, axis=1)[:, -k] - ERROR
                        at, places = np.nonzero((estimates > 0) & (estimates >= (least - ERROR)[:, None].astype(np.float32)))
                        edges = np.searchsorted(at, np.arange(len(some) + 1))
                        for i in np.unique(at):
                            (query, terms, weights), near = some[i], places[edges[i] : edges[i + 1]]
                            ids = np.concatenate([best[query][0], index.ids[near]])
                            scores = np.concatenate([best[query][1], np.round(index.similarities(terms, weights, near), DECIMALS)])
                            order = np.lexsort((ids, -scores))[:k]
                            best[query] = ids[order], scores[order]
            rows = [(query, doc, score) for query, (ids, scores) in best.items() for doc, score in zip(ids, scores, strict=True)]
            yield pd.DataFrame(rows, columns=["query", "id", "similarity"])

        part = docs.mapInPandas(search, made)
        found = part if found is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("similarity"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "id", "similarity")
