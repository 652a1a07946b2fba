"""Ranked search against scoring every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from fundcast.llm import lexical_search
from fundcast.llm.lexical_search import Index


def terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def ranked(counts, query):
    held = Counter(term for own in counts.values() for term in own)
    n_docs, n_terms = len(counts), sum(sum(own.values()) for own in counts.values())
    scored = []
    for i, own in counts.items():
        m, score = 75 + 25 * sum(own.values()) * n_docs // n_terms, 0
        for term in terms(query):
            if own[term]:
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1))) * (10**9 * own[term] // (1000 * own[term] + 12 * m))
        if score > 0:
            scored.append((-score, i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:20], 1)]


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "GATHERED", 2_000)
    rng = random.Random(9)
    words = [rng.choice(["", "É", "x-", "Q"]) + "".join(rng.choices("abcdé1", k=rng.randint(1, 3))) for _ in range(150)]
    text = lambda most: " ".join(rng.choices(words, k=rng.randint(1, most), weights=[1 / (i + 1) for i in range(150)]))
    texts = [None, "", "?!", "\x80one two"] + [text(rng.choice([3, 40, 400])) for _ in range(300)]
    docs = [*enumerate(texts + texts[40:80] + ["same text here"] * 60)]
    items = [(i, text(60)) for i in range(30)] + [(30, None), (31, "..."), (32, "same text"), (32, "same text"), (33, "same same TEXT"), (34, "unheardof")]
    found = Index(spark.createDataFrame(docs, "doc_id long, text string").repartition(5)).search(spark.createDataFrame(items, "item_id long, text string"))
    counts = {i: Counter(terms(text)) for i, text in docs if terms(text)}
    got = Counter((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in found.collect())
    assert got == Counter((item, *row) for item, query in items for row in ranked(counts, query))


def test_odd_and_empty_tables(corpus, nothing):
    items = corpus.select("doc_id", "text")
    assert Index(nothing).search(items, id_col="text").count() == 0
    assert Index(corpus).search(items.withColumnRenamed("doc_id", "item_id").limit(0)).count() == 0
    assert Index(corpus).search(items.withColumnRenamed("doc_id", "item_id")).where("rank = 1").count() > 60
