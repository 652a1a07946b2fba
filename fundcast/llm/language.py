"""Language identification by a linear-chain conditional random field.

Every word of a text gets a distribution over languages. Hashed affixes, letter
n-grams and the word itself score it; learned transitions let neighbours speak
for a word that several languages share, and let a text change its language.
The forward-backward pass gives exact word marginals; a document's language is
the one with the largest share of its words.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundcast.llm.chosen import few_texts

#: Fractions, circled and Roman numerals and their like, which regular expressions count among word characters.
NUMERALS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
WORD = re.compile(rf"[^\W\d_{NUMERALS}]+")
#: Words that may hold numerals; far faster to find.
WORD_OR_NUMERALS = re.compile(r"[^\W\d_]+")
FEATURES = 1 << 15
UNKNOWN = "und"
#: Least score and message, so products stay above the smallest float.
TINY = 1e-12
#: Words whose scores a worker remembers; it forgets all of them beyond this.
REMEMBERED = 400_000
#: New words that are scored at once.
NEW_AT_ONCE = 20_000
#: Words that are decoded at once, so memory doesn't depend on the number of texts.
AT_ONCE = 200_000


def words_of(text: str) -> list[str]:
    """The matches of ``WORD``; only a text with numerals needs the slow search."""
    found = WORD_OR_NUMERALS.findall(text)
    return found if not found or "".join(found).isalpha() else WORD.findall(text)


def features(word: str) -> list[int]:
    """Hashed features: the word, its affixes up to three letters, and its letter pairs and triples."""
    edged = f"<{word}>"
    found = ["w" + word, *("p" + word[:n] for n in (1, 2, 3)), *("s" + word[-n:] for n in (1, 2, 3))]
    found += [edged[i : i + n] for n in (2, 3) for i in range(len(edged) - n + 1)]
    return [crc32(f.encode()) % FEATURES for f in found]


def summed(weights: np.ndarray, words: list[list[int]]) -> np.ndarray:
    """The sum of the weights of each word's features; words may have any number of them, but one at least."""
    starts = np.cumsum([0, *map(len, words[:-1])])
    return np.add.reduceat(weights[np.fromiter(chain.from_iterable(words), int)], starts)


def forward_backward(scores: np.ndarray, moves: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word marginals and the messages from the right, of sequences sorted by falling length.

    ``scores`` are positive, (steps, sequences, languages); ``moves`` are positive too.
    Steps beyond a sequence's length hold equal marginals.
    """
    steps, ahead, behind = len(scores), np.ones_like(scores), np.ones_like(scores)
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    ahead[0] = scores[0] / scores[0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        n = active[t]
        now = (ahead[t - 1, :n] @ moves) * scores[t, :n]
        ahead[t, :n] = np.maximum(now / now.sum(axis=1, keepdims=True), TINY)
    for t in range(steps - 2, -1, -1):
        n = active[t + 1]
        now = (behind[t + 1, :n] * scores[t + 1, :n]) @ moves.T
        behind[t, :n] = np.maximum(now / now.sum(axis=1, keepdims=True), TINY)
    marginals = ahead * behind
    return marginals / marginals.sum(axis=2, keepdims=True), behind


class LanguageField:
    """Weights of a trained field and the languages it knows."""

    def __init__(self, languages: list[str], weights: np.ndarray, moves: np.ndarray):
        self.languages, self.weights, self.moves = languages, weights, moves
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.scores = np.empty((0, len(self.languages)), np.float32)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row of positive scores for each word; new words are scored together and remembered."""
        new = [word for word in dict.fromkeys(words) if word not in self.places]
        if new:
            parts = (new[at : at + NEW_AT_ONCE] for at in range(0, len(new), NEW_AT_ONCE))
            raw = np.concatenate([summed(self.weights, [features(word.lower()) for word in part]) for part in parts])
            self.places.update(zip(new, range(len(self.scores), len(self.scores) + len(new)), strict=True))
            self.scores = np.concatenate([self.scores, np.exp(raw - raw.max(axis=1, keepdims=True)) + np.float32(TINY)])
        return self.scores[np.fromiter(map(self.places.__getitem__, words), int, len(words))]

    def shares(self, texts: list[list[str]]) -> np.ndarray:
        """The mean word marginals of each text; no text may be without words."""
        if len(self.places) > REMEMBERED:
            self.forget()
        lengths = np.array([*map(len, texts)])
        order = np.argsort(-lengths, kind="stable")
        held = lengths[order]
        inside = np.arange(held[0]) < held[:, None]
        scores = np.ones((len(texts), held[0], len(self.languages)), np.float32)
        scores[inside] = self.word_scores([*chain.from_iterable(texts[at] for at in order)])
        marginals, _ = forward_backward(np.ascontiguousarray(scores.transpose(1, 0, 2)), np.exp(self.moves).astype(np.float32), held)
        out = np.empty((len(texts), len(self.languages)))
        out[order] = (marginals * inside.T[:, :, None]).sum(axis=0) / held[:, None]
        return out


def train(texts: list[tuple[str, str]], steps: int = 200, batch: int = 128, length: int = 24, rate: float = 0.05, seed: int = 3) -> LanguageField:
    """Fit the field to (text, language) pairs by stochastic gradients.

    Training sequences are spliced from stretches of random texts, so the field sees
    the language change inside a sequence and learns how rare that is.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({language for _, language in texts})
    code, known = {language: i for i, language in enumerate(languages)}, {}
    docs: list[list[np.ndarray]] = [[] for _ in languages]
    for text, language in texts:
        words = words_of(text.lower())
        if words:
            docs[code[language]].append(np.array([known.setdefault(word, len(known)) for word in words]))
    table = [*map(features, known)]
    usable = [i for i, own in enumerate(docs) if own]
    weights, moves = np.zeros((FEATURES, len(languages))), np.zeros((len(languages), len(languages)))
    moments = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    half = length // 2
    for _ in range(steps if usable else 0):
        words, truth = np.empty((length, batch), int), np.empty((length, batch), int)
        for column in range(batch):
            first = rng.choice(usable)
            for part in (0, half):
                language = first if part == 0 or rng.random() < 0.8 else rng.choice(usable)
                doc = docs[language][rng.integers(len(docs[language]))]
                start = rng.integers(max(1, len(doc) - half + 1))
                words[part : part + length - half, column] = np.resize(doc[start : start + half], length - half)
                truth[part : part + length - half, column] = language
        own, place = np.unique(words.ravel(), return_inverse=True)
        used = [table[word] for word in own]
        raw = summed(weights, used)[place].reshape(length, batch, -1)
        scores, power = np.exp(raw - raw.max(axis=2, keepdims=True)) + TINY, np.exp(moves)
        marginals, behind = forward_backward(scores, power, np.full(batch, length))
        # Expected transitions: what reached a step, times the move, times what follows.
        before = marginals[:-1] / np.maximum((behind[1:] * scores[1:]) @ power.T, 1e-30)
        expected = np.einsum("tbi,tbj->ij", before, behind[1:] * scores[1:]) * power
        gold = np.eye(len(languages))[truth]
        slope, by_word = np.zeros_like(weights), np.zeros((len(own), len(languages)))
        np.add.at(by_word, place, (gold - marginals).reshape(-1, len(languages)))
        np.add.at(slope, np.fromiter(chain.from_iterable(used), int), np.repeat(by_word, [*map(len, used)], axis=0))
        for value, moment, gradient in ((weights, moments[0], slope), (moves, moments[1], np.einsum("tbi,tbj->ij", gold[:-1], gold[1:]) - expected)):
            gradient = gradient / batch - 1e-4 * value
            moment += gradient**2
            value += 4 * rate * gradient / np.sqrt(moment)
    return LanguageField(languages, weights.astype(np.float32), moves)


def training_sample(docs: DataFrame, rows: int, lang_col: str = "lang", text_col: str = "text") -> list[tuple[str, str]]:
    """At most ``rows`` different labelled texts, equally many for each language, but one at least."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("kind"))
    languages = labelled.select("kind").distinct().count()
    return few_texts(labelled, max(1, rows // max(1, languages)))


def identify(docs: DataFrame, field: LanguageField, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the text's words in that language.

    A null text, or one without letters, is ``und`` with score 0; so is every text if the
    field has learned no language. Whole texts are read; no other column is.
    """
    model = docs.sparkSession.sparkContext.broadcast((field.languages, field.weights, field.moves))

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        held = LanguageField(*model.value)
        for texts in batches:
            words = [words_of(text or "") if held.languages else [] for text in texts]
            out = [(UNKNOWN, 0.0)] * len(words)
            waiting: list[int] = []
            by_length = sorted((i for i, own in enumerate(words) if own), key=lambda i: -len(words[i]))
            for at, i in enumerate(by_length):
                waiting.append(i)
                if at + 1 == len(by_length) or (len(waiting) + 1) * len(words[waiting[0]]) > AT_ONCE:
                    for j, share in zip(waiting, held.shares([words[j] for j in waiting]), strict=True):
                        out[j] = (held.languages[share.argmax()], min(1.0, float(share.max())))
                    waiting = []
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    made = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    found = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.pandas_udf(predict, made)(F.col(text_col)).alias("found"))
    return found.select("row.*", "found.*")
