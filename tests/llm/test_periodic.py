"""Runs of repeating words against a search of every period, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from fundcast.llm import periodic


def every_run(words, least):
    """Runs by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_up(rng):
    parts = []
    for _ in range(rng.randint(1, 5)):
        unit = rng.choices("abcdefghijklmnopqrstuvwxyz"[: rng.choice([1, 2, 3, 26])], k=rng.choice([1, 2, 3, 5, 7, 8, 15, 31, 40]))
        parts += (unit * rng.randint(1, 9))[: rng.randint(1, 200)]
    return parts


def test_runs_equal_those_of_every_period():
    rng = random.Random(3)
    texts = [made_up(rng) for _ in range(300)]
    for words, (runs, collapsed) in zip(texts, periodic.collapse([" ".join(words) for words in texts]), strict=True):
        expected = every_run(words, 12)
        assert [tuple(run.values()) for run in runs] == expected
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert collapsed == " ".join(word for i, word in enumerate(words) if i not in gone)


def test_long_periodic_texts():
    words = [str(i) for i in range(30_000)]
    assert periodic.collapse([" ".join(words + words[:20_000]), " ".join(["ha"] * 200_000)]) == [
        ([], " ".join(words + words[:20_000])), ([{"start": 0, "length": 200_000, "period": 1}], "ha")]
    assert periodic.collapse([" ".join(words * 3)])[0] == ([{"start": 0, "length": 90_000, "period": 30_000}], " ".join(words))


@pytest.mark.parametrize("size", [1, 2, 8, 64])
def test_transform_multiplies_polynomials(size):
    rng = np.random.default_rng(size)
    a, b = rng.integers(0, 1000, (2, 3, size)).astype(np.uint64)
    product = periodic.transform(periodic.transform(a) * periodic.transform(b) % np.uint64(periodic.PRIME), inverse=True)
    for x, y, got in zip(a.tolist(), b.tolist(), product.tolist(), strict=True):
        assert got == [sum(x[i] * y[(k - i) % size] for i in range(size)) for k in range(size)]


def test_digests_of_odd_tables(corpus, nothing):
    got = periodic.run_digests(corpus).toPandas()
    assert len(got) == corpus.count() and periodic.run_digests(nothing).count() == 0
    plain = got[got["n_runs"] == 0]
    assert plain["start"].isna().all() and set(plain["runs_sha256"]) == {hashlib.sha256(b"").hexdigest()}
    assert periodic.find_runs(corpus).columns == ["row", "runs", "collapsed"]
