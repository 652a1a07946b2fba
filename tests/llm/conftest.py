"""Made-up rows shared by the corpus tests."""

from __future__ import annotations

import random

import pytest

#: Odd texts: null, empty, blank, one word, references to special tokens, letters beyond Latin, a very long word,
#: letters that normalization takes to pieces, numerals that are no letters.
ODD = [None, "", " \n\t ", "one", "<|endoftext|> in a text", "naïve ÉTÉ 漢字 🎉 ́x", "a" * 5000, "x  y\r\n\n z\x1c\x85 '", "é" * 401, "PARİ! क़? ½ ² ① Ⅷ"]


@pytest.fixture(scope="session")
def corpus(spark):
    """Texts with odd rows, repeated rows, null ids and clashing extra columns."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(300)]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(60)]
    rows = [(i, text, "en", "s1", 0, "x", 1, "k", 2, 3) for i, text in enumerate(texts)]
    rows += rows[-3:] + [(None, texts[20], *[None] * 8)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string, id int, key string, windows int, ledger int").repartition(4)


@pytest.fixture(scope="session")
def nothing(corpus):
    return corpus.limit(0)
