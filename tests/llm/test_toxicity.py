"""Toxicity scores of held-out texts and gradients, on made-up words."""

from __future__ import annotations

import random

import numpy as np

from fundcast.llm import toxicity

CLEAN = ["ka", "lo", "mi", "tu", "ren", "sa"]


def text(rng, toxic, count):
    # "Grxb" and its endings are insults made up for the test.
    words = ["".join(rng.choices(CLEAN, k=rng.randint(1, 3))) for _ in range(count)]
    if toxic:
        words[rng.randrange(count)] = "grxb" + rng.choice(CLEAN)
    return " ".join(words)


def test_one_bad_word_anywhere_is_found(spark, corpus, nothing):
    rng = random.Random(2)
    model = toxicity.train([(text(rng, i % 2, rng.choice([3, 40, 200])), i % 2) for i in range(600)], steps=150)
    held = [(i, text(rng, i % 2, rng.choice([1, 50, 63, 64, 65, 97, 700]))) for i in range(400)]
    got = {r["row"]["doc_id"]: r["score"] for r in toxicity.score_texts(spark.createDataFrame(held, "doc_id long, text string"), model).collect()}
    assert np.mean([(got[i] >= toxicity.TOXIC) == (i % 2 == 1) for i in got]) > 0.97
    scores = toxicity.score_texts(corpus, model)
    assert scores.count() == corpus.count() and scores.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    assert toxicity.score_texts(nothing, model).count() == 0


def test_windows_overlap_and_cover_every_word():
    for count in (1, 32, 64, 65, 96, 97, 1000):
        starts = toxicity.windows(count)
        covered = np.zeros(count, int)
        for start in starts:
            covered[start : start + toxicity.WINDOW] += 1
        assert covered.min() >= 1 and (covered[32 : (len(starts) - 1) * 32] == 2).all()


def test_recurrent_gradients_equal_small_differences():
    rng = np.random.default_rng(1)
    model = toxicity.ToxicityModel()
    model.values = {name: value.astype(float) for name, value in model.values.items()}
    gates, slopes = rng.normal(size=(4, 3, toxicity.GATES)), rng.normal(size=(4, 3, toxicity.HIDDEN))
    total = lambda: float((model.read(gates, 0)[0].astype(float) * slopes).sum())
    to_gates, to_again = model.learn(0, model.read(gates, 0)[1], slopes)
    for values, gradient in ((gates, to_gates), (model.values["again"][0], to_again)):
        for place in [tuple(rng.integers(size) for size in values.shape) for _ in range(10)]:
            values[place] += 0.01
            high = total()
            values[place] -= 0.02
            low = total()
            values[place] += 0.01
            assert abs((high - low) / 0.02 - gradient[place]) < 1e-3


def test_training_without_both_labels(spark):
    for texts in ([], [("a b", 1)], [("a b", 0), ("", 1)]):
        assert 0 <= toxicity.train(texts).score(["a b", None, "12"])[0] <= 1
