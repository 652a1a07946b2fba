"""Duplicate detection against brute force, on made-up texts and vectors."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from fundcast.llm import embeddings, repeats, simhash
from fundcast.llm.components import components


def _roots(count, linked):
    root = [*range(count)]
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(50, i) for i in range(51, 70)] + [(80, 80), (81, 80), (80, 81)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = _roots(82, links)
    assert got == {n: expected[n] for n in {x for link in links for x in link}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprints_and_groups(spark, corpus, nothing):
    def slow(text):
        words = [w.decode() for w in (text or "").encode().lower().split()]
        parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, seed=42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for row in simhash.simhash_groups(corpus).join(corpus, "doc_id").collect():
        assert row["fp"] % (1 << 64) == slow(row["text"])
    assert simhash.simhash_groups(nothing).count() == 0
    assert simhash.keep_one(corpus).columns == corpus.columns


def test_links_of_near_fingerprints(spark):
    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(30)]
    values = {s for seed in seeds for s in (seed, *(seed ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 4))}) for _ in range(8)))}
    values = sorted(v - (v >> 63 << 64) for v in values)
    linked = [(i, j) for i, a in enumerate(values) for j, b in enumerate(values[:i]) if ((a ^ b) % (1 << 64)).bit_count() <= 2]
    got = components(simhash.close_links(spark.createDataFrame([(v,) for v in values], "fp long")))
    roots = _roots(len(values), linked)
    assert {r["node"]: r["root"] for r in got.collect()} == {values[i]: values[roots[i]] for i in {x for link in linked for x in link}}


def test_repeated_strings(spark, nothing):
    rng = random.Random(4)
    some = lambda n: "".join(rng.choices("abcdé f", k=n))
    shared = [some(rng.randint(395, 1500)) for _ in range(8)]
    texts = [None, "", "x" * 399, "x" * 400, "x" * 401, "ab" * 300]
    for _ in range(60):
        source = rng.choice(shared)
        start = rng.randrange(len(source))
        texts.append(some(rng.choice([0, 1, 30])) + source[start : start + rng.choice([350, 398, 399, 400, 401, 402, 460, 900])] + some(3))
    texts += texts[-3:]
    raw = [(text or "").encode() for text in texts]
    windows = Counter(r[i : i + 400] for r in raw for i in range(len(r) - 399))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r for r in repeats.cut_digests(docs).collect()}
    for i, r in enumerate(raw):
        gone = {at + k for at in range(len(r) - 399) if windows[r[at : at + 400]] > 1 for k in range(400)}
        assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(r), len(gone))
        assert got[i]["n_spans"] == sum(at - 1 not in gone for at in gone)
        assert got[i]["kept_sha256"] == hashlib.sha256(bytes(b for at, b in enumerate(r) if at not in gone)).hexdigest()
    assert repeats.cut_texts(nothing).count() == 0


def test_shared_passage_is_cut_from_both_texts(spark, corpus):
    rng = random.Random(6)
    words = lambda count: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 6))) for _ in range(count))
    passage, own = words(51), [words(80) for _ in range(4)]
    docs = spark.createDataFrame([(0, f"{own[0]} {passage} {own[1]}"), (1, f"{passage} {own[2]}"), (2, own[3]), (3, None)], "key long, text string")
    got = {r["key"]: r["text"] for r in repeats.cut_texts(docs, 200).collect()}
    assert passage not in got[0] + got[1] and got[0].startswith(own[0]) and got[1].strip() == own[2]
    assert (got[2], got[3]) == (own[3], None)
    assert repeats.cut_texts(corpus, 200).columns == corpus.columns


def test_merge_gives_order_and_common_names():
    rng = np.random.default_rng(1)
    runs, every = [], []
    for _ in range(5):
        names = np.unique(rng.integers(0, 9, (int(rng.integers(1, 30)), 2)).astype(np.uint64), axis=0)
        zeros = np.zeros(len(names), int)
        runs.append(repeats.Run(names[:, 0], block=names[:, 1], first=zeros, last=zeros, text=zeros, several=zeros))
        every += map(tuple, names.tolist())
    runs = [repeats.Run.read(run.front_coded(slice(None))) for run in runs]
    merged = [(shared, (int(runs[r].core[i]), int(runs[r].fields["block"][i]))) for shared, r, i in repeats.merge(runs)]
    assert [key for _, key in merged] == sorted(every)
    for (_, a), (shared, b) in zip(merged, merged[1:], strict=False):
        assert shared == (2 if a == b else int(a[0] == b[0]))


def test_embedding_links(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 64))
    vectors = [c + rng.normal(size=64) * rng.uniform(0.1, 0.4) for c in centres for _ in range(10)]
    vectors += [vectors[0]] * 3
    rows = [(i, v.tolist(), i // 40) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 64, 1), (902, [float("nan")] * 64, 1), (903, vectors[0].tolist(), None), (904, [None, 1.0], 1), (905, [], 1)]
    docs = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = np.stack(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & np.equal.outer([r[2] for r in rows], [r[2] for r in rows]) & ~np.eye(len(rows), dtype=bool)
    got = {r["vec_id"]: r for r in embeddings.near_duplicates(docs).collect()}
    found = sum(got[i]["n_links"] for i in range(len(rows)))
    assert 0.99 * linked.sum() <= found <= linked.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 906))
    assert embeddings.near_duplicates(docs.limit(0)).count() == 0
    assert docs.where(F.col("vec_id") < 900).count() == len(rows)
