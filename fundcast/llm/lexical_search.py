"""Rank documents for query texts by the words they share.

A document's length enters its score through a whole number, the normaliser ``m``.
The index groups documents of equal ``m`` into strata. Within a stratum a word's
postings are ordered by how often a document uses it (``tf``), and all documents
with the same ``tf`` get the same impact, which is worked out once.

A search knows the best score that a stratum can hold for a query: the sum of the
impacts at the head of each posting list. It visits the strata with the highest
bounds first and skips those that can't enter the query's best documents any more.
Every task searches its own strata for all queries and returns a few rows for each,
so no document list travels.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcast.sources.storage import cut_lineage, run_dir

#: ASCII letters (made lower-case), digits and all bytes of other characters belong to terms.
TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
BEST = 20
#: Words of the documents whose strata are built together.
GATHERED = 300_000
#: Cells of a table of impacts, words by documents.
CELLS = 2_000_000
#: Bytes of queries that are searched in one pass over the index.
QUERY_BYTES = 8_000_000
STRATUM = "m long, ids array<long>, terms binary, ends array<int>, tfs array<int>, places array<int>"
#: Doubles hold whole numbers exactly up to here.
EXACT = 2.0**53


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def _strata(ids: list[int], texts: list[np.ndarray], terms: list[bytes], normalisers: np.ndarray) -> Iterator[tuple]:
    """The strata of some documents, given as numbers of ``terms``, with the postings of each term by falling ``tf``."""
    order = np.argsort(normalisers, kind="stable")
    sizes = np.array([len(texts[i]) for i in order])
    names = np.array(terms, dtype=object)
    pairs, tfs = np.unique(np.repeat(np.arange(len(order)), sizes) * len(names) + np.concatenate([texts[i] for i in order]), return_counts=True)
    places, numbers = np.divmod(pairs, len(names))
    strata, starts = np.unique(normalisers[order], return_index=True)
    for m, first, last in zip(strata.tolist(), starts, [*starts[1:], len(order)], strict=True):
        part = slice(*np.searchsorted(places, [first, last]))
        own, tf, place = numbers[part], tfs[part], places[part] - first
        by_term = np.lexsort((-tf, own))
        held, at = np.unique(own[by_term], return_index=True)
        yield m, [ids[i] for i in order[first:last]], b" ".join(names[held]), np.append(at[1:], len(own)), tf[by_term], place[by_term]


class Index:
    """Strata of a table's documents, written below the session's work folder, and the number of documents with a term."""

    def __init__(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"):
        """Documents without an id take no part; texts that are null or have no term are in no stratum."""
        docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                sizes = [len(terms_of(text)) for text in batch["text"]]
                yield pd.DataFrame({"docs": [sum(map(bool, sizes))], "terms": [sum(sizes)]})

        totals = docs.mapInPandas(count, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
        self.documents, all_terms = (value or 0 for value in totals)
        documents = self.documents

        def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            ids: list[int] = []
            texts: list[np.ndarray] = []
            numbers: defaultdict[bytes, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            size = 0

            def rows() -> pd.DataFrame:
                normalisers = np.array([75 + 25 * len(own) * documents // all_terms for own in texts], np.int64)
                return pd.DataFrame([*_strata(ids, texts, [*numbers], normalisers)], columns=["m", "ids", "terms", "ends", "tfs", "places"])

            for batch in batches:
                for doc_id, text in zip(batch["id"], batch["text"], strict=True):
                    if own := terms_of(text):
                        ids.append(doc_id)
                        texts.append(np.fromiter(map(numbers.__getitem__, own), np.int32, len(own)))
                        size += len(own)
                    if size >= GATHERED:
                        yield rows()
                        ids, texts, size = [], [], 0
                        numbers.clear()
            if texts:
                yield rows()

        path = run_dir(docs.sparkSession, "index")
        docs.mapInPandas(build, STRATUM).write.parquet(path)
        self.strata = docs.sparkSession.read.parquet(path)

    def weights(self, vocabulary: dict[bytes, int]) -> np.ndarray:
        """The weight of each term of a vocabulary: the rarer, the higher."""
        shared = self.strata.sparkSession.sparkContext.broadcast(vocabulary)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known, found = shared.value, np.zeros(len(shared.value), np.int64)
            for batch in batches:
                for terms, ends in zip(batch["terms"], batch["ends"], strict=True):
                    codes, which = _known(terms, known)
                    found[codes] += np.diff(ends, prepend=0)[which]
            yield pd.DataFrame({"term": np.flatnonzero(found), "df": found[found > 0]})

        frequencies = np.zeros(len(vocabulary), np.int64)
        for row in self.strata.select("terms", "ends").mapInPandas(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
            frequencies[row["term"]] = row["df"]
        return np.array([floor(1000 * log((2 * self.documents + 2) / (2 * df + 1))) for df in frequencies.tolist()], np.int64)

    def search(self, items: DataFrame, best: int = BEST, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
        """``id_col``, ``rank`` (from 1), ``doc_id`` and ``score`` of each query's ``best`` documents with a score above 0.

        Equal scores go by smaller id. Query terms count as often as they are repeated, and repeated
        queries are answered each. A null or empty query finds nothing.
        """
        items = cut_lineage(items.select(F.col(id_col).alias("item"), F.col(text_col).alias("text")).withColumn("row", F.monotonically_increasing_id()))
        size = items.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()[0]
        blocks = 1 + size // QUERY_BYTES
        found = None
        for block in range(blocks):
            part = self._search_block(items.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block), best)
            found = part if found is None else found.unionByName(part)
        rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "doc_id"))
        ranked = found.withColumn("rank", rank).where(F.col("rank") <= best)
        return ranked.join(items.select("row", "item"), "row").select(F.col("item").alias(id_col), "rank", "doc_id", "score")

    def _search_block(self, items: DataFrame, best: int) -> DataFrame:
        queries = [(row["row"], Counter(terms_of(row["text"]))) for row in items.select("row", "text").collect()]
        queries = [(row, terms) for row, terms in queries if terms]
        vocabulary = {term: at for at, term in enumerate(sorted({term for _, terms in queries for term in terms}))}
        weights = self.weights(vocabulary)
        held = Queries([row for row, _ in queries], [{vocabulary[t]: times * int(weights[vocabulary[t]]) for t, times in terms.items()} for _, terms in queries])
        shared = self.strata.sparkSession.sparkContext.broadcast((vocabulary, held))

        def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known, queries = shared.value
            leaders = Leaders(len(queries.rows), best)
            for batch in batches:
                strata = [Stratum(row, known) for row in batch.itertuples(index=False)]
                bounds = [queries.bounds(stratum) for stratum in strata]
                for at in sorted(range(len(strata)), key=lambda i: -bounds[i].max(initial=0)):
                    live = np.flatnonzero((bounds[at] > 0) & (bounds[at] >= leaders.least))
                    for ids, scores in queries.scores(strata[at], live, bounds[at]) if len(live) else ():
                        leaders.enter(live, ids, scores)
            yield leaders.table(queries.rows)

        return self.strata.mapInPandas(visit, "row long, doc_id long, score long")


def _known(terms: bytes, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the terms that a vocabulary holds, and their places among ``terms``."""
    codes = np.array([vocabulary.get(term, -1) for term in terms.split()], np.int64)
    which = np.flatnonzero(codes >= 0)
    return codes[which], which


class Stratum:
    """The postings of a stratum for the terms of a vocabulary, with the impact of each."""

    def __init__(self, row, vocabulary: dict[bytes, int]):
        self.ids = np.asarray(row.ids, np.int64)
        self.codes, which = _known(row.terms, vocabulary)
        ends = np.asarray(row.ends, np.int64)
        starts, lengths = np.append(0, ends[:-1])[which], np.diff(ends, prepend=0)[which]
        self.terms = np.repeat(np.arange(len(which)), lengths)
        at = np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        self.places = np.asarray(row.places)[at]
        tfs, own = np.unique(np.asarray(row.tfs, np.int64)[at], return_inverse=True)
        self.impacts = (10**9 * tfs // (1000 * tfs + 12 * row.m))[own]
        self.highest = self.impacts[np.cumsum(lengths) - lengths]


class Queries:
    """Weighted terms of many queries; a term's weight counts its repetitions."""

    def __init__(self, rows: list[int], terms: list[dict[int, int]]):
        self.rows = rows
        self.starts = np.cumsum([0, *map(len, terms)])[:-1]
        self.terms = np.array([term for own in terms for term in own], np.int64)
        self.weights = np.array([weight for own in terms for weight in own.values()], np.int64)
        self.queries = np.repeat(np.arange(len(terms)), [*map(len, terms)])

    def bounds(self, stratum: Stratum) -> np.ndarray:
        """For each query, a score that no document of the stratum exceeds."""
        if not len(self.rows):
            return np.empty(0, np.int64)
        highest = np.zeros(int(self.terms.max()) + 1, np.int64)
        highest[stratum.codes[stratum.codes < len(highest)]] = stratum.highest[stratum.codes < len(highest)]
        return np.add.reduceat(self.weights * highest[self.terms], self.starts)

    def scores(self, stratum: Stratum, live: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of some documents and their exact scores for the ``live`` queries, until all are done."""
        kind = np.float64 if bounds.max() < EXACT else np.int64
        row = np.full(int(self.terms.max()) + 1, -1)
        row[stratum.codes] = np.arange(len(stratum.codes))
        column = np.full(len(self.rows), -1)
        column[live] = np.arange(len(live))
        used = (column[self.queries] >= 0) & (row[self.terms] >= 0)
        table = np.zeros((len(live), len(stratum.codes)), kind)
        table[column[self.queries[used]], row[self.terms[used]]] = self.weights[used]
        step = max(1, CELLS // max(1, len(stratum.codes)))
        for first in range(0, len(stratum.ids), step):
            inside = (stratum.places >= first) & (stratum.places < first + step)
            impacts = np.zeros((len(stratum.codes), min(step, len(stratum.ids) - first)), kind)
            impacts[stratum.terms[inside], stratum.places[inside] - first] = stratum.impacts[inside]
            yield stratum.ids[first : first + step], (table @ impacts).astype(np.int64)


class Leaders:
    """The best documents of each query so far."""

    def __init__(self, queries: int, best: int):
        self.best = best
        self.ids = [np.empty(0, np.int64)] * queries
        self.scores = [np.empty(0, np.int64)] * queries
        self.least = np.ones(queries, np.int64)

    def enter(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least[queries][:, None]
        for at in np.flatnonzero(good.any(axis=1)):
            query = queries[at]
            every = np.append(self.ids[query], ids[good[at]]), np.append(self.scores[query], scores[at][good[at]])
            first = np.lexsort((every[0], -every[1]))[: self.best]
            self.ids[query], self.scores[query] = every[0][first], every[1][first]
            if len(first) == self.best:
                self.least[query] = max(1, self.scores[query][-1])

    def table(self, rows: list[int]) -> pd.DataFrame:
        return pd.DataFrame({"row": np.repeat(np.array(rows, np.int64), [*map(len, self.ids)]),
                             "doc_id": np.concatenate([np.empty(0, np.int64), *self.ids]), "score": np.concatenate([np.empty(0, np.int64), *self.scores])})
