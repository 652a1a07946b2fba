"""Score texts for toxicity with a bidirectional gated recurrent network.

A word enters as the sum of hashed vectors: one for the word itself and one for each
of its letter groups, so that a word never seen before still counts by its parts.
The network reads a window of words in both directions, and attention picks the
places that decide. Windows overlap by half and cover the whole text; a text is as
toxic as its worst window.

Labels belong to whole texts, of which a few words may be toxic. So training looks at
a few windows of each text and learns from the one that scores highest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = re.compile(r"[^\W\d_]+")
#: Buckets of hashed features, length of their vectors, width of the network in each direction.
FEATURES, VECTOR, HIDDEN = 1 << 15, 8, 8
GATES = 3 * HIDDEN
#: Words in a window, and from one window to the next.
WINDOW, STRIDE = 64, 32
#: Windows that are read at once, and words that a worker remembers.
AT_ONCE, REMEMBERED = 2048, 400_000
TOXIC = 0.3


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words, one word after the other, and how many each word has.

    A word's features are the word itself and its groups of two to four letters, its edges marked.
    """
    letters = np.frombuffer("".join(f"<{word}>" for word in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.array([len(word) + 2 for word in words])
    ends = np.cumsum(sizes)
    at = np.arange(len(letters))
    left = np.repeat(ends, sizes) - at  # letters from here to the word's end
    mixed = (letters + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    whole = np.zeros_like(letters)
    whole[ends - sizes] = np.add.reduceat((mixed ^ (mixed >> np.uint64(29))) * (2 * left.astype(np.uint64) + np.uint64(1)), ends - sizes)
    found, held = [whole], [left == np.repeat(sizes, sizes)]
    group = letters
    for n in (2, 3, 4):
        group = group * np.uint64(0x100000001B3) + np.append(letters[n - 1 :], np.zeros(n - 1, np.uint64))
        found.append(group + np.uint64(n))
        held.append(left >= n)
    hashed = (np.stack(found, axis=1) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - FEATURES.bit_length() + 1)
    inside = np.stack(held, axis=1)
    return hashed[inside].astype(np.int64), np.add.reduceat(inside.sum(axis=1), ends - sizes)


def summed_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys and the sum of the rows of values under each."""
    order = np.argsort(keys, kind="stable")
    different, starts = np.unique(keys[order], return_index=True)
    return different, np.add.reduceat(values[order], starts)


def windows(count: int) -> np.ndarray:
    """First words of the overlapping windows over ``count`` words."""
    return np.arange(0, max(1, count - STRIDE), STRIDE)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class ToxicityModel:
    """The network's values; direction 0 reads forwards, 1 backwards. Word number 0 stands for a place without a word."""

    def __init__(self, values: dict[str, np.ndarray] | None = None, seed: int = 9):
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.values = values or {
            "features": small(FEATURES, VECTOR) / 10, "enter": small(VECTOR, 2 * GATES), "base": np.zeros(2 * GATES, np.float32),
            "again": small(2, HIDDEN, GATES), "attend": small(2 * HIDDEN), "out": small(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        self.forget()

    def forget(self) -> None:
        # A gate that lets nothing in keeps the state where there is no word.
        blank = np.zeros((1, 2, GATES), np.float32)
        blank[:, :, :HIDDEN] = -30
        self.places: dict[str, int] = {}
        self.entries = blank

    def numbered(self, texts: list[str | None]) -> list[np.ndarray]:
        """Each text as word numbers, rows of ``entries``; new words are worked out together and remembered."""
        if len(self.places) > REMEMBERED:
            self.forget()
        words = [WORD.findall((text or "").lower()) for text in texts]
        new = [word for word in dict.fromkeys(chain.from_iterable(words)) if word not in self.places]
        if new:
            self.places.update(zip(new, range(len(self.entries), len(self.entries) + len(new)), strict=True))
            entries = [self.entries]
            for at in range(0, len(new), 20_000):
                vectors = self.vectors(*features(new[at : at + 20_000]))
                entries.append((vectors @ self.values["enter"] + self.values["base"]).reshape(-1, 2, GATES))
            self.entries = np.concatenate(entries)
        return [np.fromiter(map(self.places.__getitem__, own), np.int64, len(own)) for own in words]

    def vectors(self, found: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The sum of each word's feature vectors."""
        return np.add.reduceat(self.values["features"][found], np.cumsum(sizes) - sizes)

    def read(self, gates: np.ndarray, way: int) -> tuple[np.ndarray, list[tuple]]:
        """States after each word of (words, windows) gates, and what learning needs."""
        again, state = self.values["again"][way], np.zeros((gates.shape[1], HIDDEN), np.float32)
        states, kept = np.empty((*gates.shape[:2], HIDDEN), np.float32), []
        for t in range(len(gates)):
            back = state @ again
            open_gates = _squash(gates[t, :, : 2 * HIDDEN] + back[:, : 2 * HIDDEN])
            let_in, recall = open_gates[:, :HIDDEN], open_gates[:, HIDDEN:]
            fresh = np.tanh(gates[t, :, 2 * HIDDEN :] + recall * back[:, 2 * HIDDEN :])
            kept.append((state, let_in, recall, fresh, back[:, 2 * HIDDEN :]))
            state = states[t] = state + let_in * (fresh - state)
        return states, kept

    def learn(self, way: int, kept: list[tuple], slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the gates and of the recurrent weights, given those of the states."""
        again = self.values["again"][way]
        gates, to_again, carried = np.empty((*slopes.shape[:2], GATES), np.float32), np.zeros_like(again), np.zeros_like(slopes[0])
        for t in range(len(kept) - 1, -1, -1):
            state, let_in, recall, fresh, back = kept[t]
            to_state = carried + slopes[t]
            to_fresh = to_state * let_in * (1 - fresh**2)
            to_in = to_state * (fresh - state) * let_in * (1 - let_in)
            to_recall = to_fresh * back * recall * (1 - recall)
            gates[t] = np.concatenate([to_in, to_recall, to_fresh], axis=1)
            inner = np.concatenate([to_in, to_recall, to_fresh * recall], axis=1)
            to_again += state.T @ inner
            carried = to_state * (1 - let_in) + inner @ again.T
        return gates, to_again

    def odds(self, gates: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Log odds of windows given their (words, windows, way, gate) entries and which places hold a word."""
        runs = [self.read(gates[:, :, 0], 0), self.read(gates[::-1, :, 1], 1)]
        states = np.concatenate([runs[0][0], runs[1][0][::-1]], axis=2)
        weights = np.where(present, states @ self.values["attend"], -1e9)
        weights = np.exp(weights - weights.max(axis=0))
        weights /= weights.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weights, states)
        return pooled @ self.values["out"] + self.values["bias"][0], (runs, states, weights, pooled)

    def window_odds(self, numbers: np.ndarray) -> np.ndarray:
        """Log odds of (windows, words) word numbers."""
        parts = [numbers[at : at + AT_ONCE].T for at in range(0, len(numbers), AT_ONCE)]
        return np.concatenate([np.empty(0, np.float32), *(self.odds(self.entries[part], part > 0)[0] for part in parts)])

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The chance that each text is toxic; 0 for one without a letter."""
        numbers = self.numbered(texts)
        counts = np.array([len(windows(len(own))) if len(own) else 0 for own in numbers], np.int64)
        scores, has_words = np.zeros(len(texts)), counts > 0
        if has_words.any():
            table = np.concatenate([_cut(own, windows(len(own))) for own in numbers if len(own)])
            worst = np.maximum.reduceat(self.window_odds(table), np.cumsum(counts[has_words]) - counts[has_words])
            scores[has_words] = _squash(worst.astype(float))
        return scores


def _cut(numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The windows at ``starts``, filled up with 0."""
    padded = np.concatenate([numbers, np.zeros(WINDOW, np.int64)])
    return padded[starts[:, None] + np.arange(WINDOW)]


def train(texts: list[tuple[str, int]], steps: int = 300, batch: int = 64, looks: int = 4, rate: float = 0.01, seed: int = 9) -> ToxicityModel:
    """Fit a model to (text, 1 if toxic) pairs; each step takes ``batch`` texts, half of them toxic.

    Without texts of both kinds every score stays near the share of toxic texts.
    """
    model, rng = ToxicityModel(seed=seed), np.random.default_rng(seed)
    known: dict[str, int] = {}
    docs: list[list[np.ndarray]] = [[], []]
    for text, toxic in texts:
        if words := WORD.findall(text.lower()):
            docs[toxic].append(np.array([known.setdefault(word, len(known) + 1) for word in words]))
    share = (len(docs[1]) + 1) / (len(docs[0]) + len(docs[1]) + 2)
    prior = np.float32(np.log(share / (1 - share)))
    if not all(docs):
        model.values["bias"][0] = prior
        model.values["out"][:] = 0
        return model
    found, sizes = features(["", *known])
    starts = np.cumsum(sizes) - sizes

    def entered(used: np.ndarray) -> tuple[np.ndarray, ...]:
        """Entries of some words, with their vectors, features and feature counts."""
        own = sizes[used]
        flat = found[np.arange(own.sum()) + np.repeat(starts[used] - (np.cumsum(own) - own), own)]
        vectors = model.vectors(flat, own)
        entries = (vectors @ model.values["enter"] + model.values["base"]).reshape(-1, 2, GATES)
        entries[used == 0] = blank
        return entries, vectors, flat, own

    blank = model.entries[0]
    truth = np.arange(batch) % 2
    moments = {name: np.zeros_like(value) for name, value in model.values.items()}
    speeds = {name: np.zeros_like(value) for name, value in model.values.items()}
    for step in range(steps):
        cut = [_cut(own, rng.choice(windows(len(own)), looks)) for own in (docs[toxic][rng.integers(len(docs[toxic]))] for toxic in truth)]
        numbers = np.concatenate(cut)
        used, place = np.unique(numbers, return_inverse=True)
        odds, _ = model.odds(entered(used)[0][place.reshape(numbers.shape).T], numbers.T > 0)
        numbers = numbers[np.arange(batch) * looks + odds.reshape(batch, looks).argmax(axis=1)].T
        used, place = np.unique(numbers, return_inverse=True)
        entries, vectors, flat, own = entered(used)
        present = numbers > 0
        odds, (runs, states, weights, pooled) = model.odds(entries[place.reshape(numbers.shape)], present)

        wrong = ((_squash(odds) - truth) / batch).astype(np.float32)
        to_pooled = wrong[:, None] * model.values["out"]
        to_weights = np.einsum("bh,tbh->tb", to_pooled, states)
        to_attention = weights * (to_weights - (weights * to_weights).sum(axis=0))
        to_states = weights[:, :, None] * to_pooled + to_attention[:, :, None] * model.values["attend"]
        forwards, again_0 = model.learn(0, runs[0][1], to_states[:, :, :HIDDEN])
        backwards, again_1 = model.learn(1, runs[1][1], to_states[::-1, :, HIDDEN:])
        to_words = np.where(present[:, :, None], np.concatenate([forwards, backwards[::-1]], axis=2), 0)
        to_entries = summed_by(place.ravel(), to_words.reshape(-1, 2 * GATES))[1]
        to_features = np.zeros_like(model.values["features"])
        touched, sums = summed_by(flat, np.repeat(to_entries @ model.values["enter"].T, own, axis=0))
        to_features[touched] = sums
        slopes = {"features": to_features, "enter": vectors.T @ to_entries, "base": to_entries.sum(axis=0), "again": np.stack([again_0, again_1]),
                  "attend": np.einsum("tb,tbh->h", to_attention, states), "out": wrong @ pooled, "bias": wrong.sum(keepdims=True)}
        for name, slope in slopes.items():
            speeds[name] = 0.9 * speeds[name] + 0.1 * slope
            moments[name] = 0.99 * moments[name] + 0.01 * slope**2
            scale = np.sqrt(moments[name] / (1 - 0.99 ** (step + 1))) + 1e-7
            model.values[name] -= np.float32(rate) * (speeds[name] / (1 - 0.9 ** (step + 1)) / scale).astype(np.float32)
    # Half of the training texts were toxic; scores should follow the share that really is.
    model.values["bias"][0] += prior
    return model


def score_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``row`` (a row of ``docs``) and ``score``, from 0 to 1, for each input row.

    All windows of whole texts are scored, and no other column is read. A text that is null, empty
    or without letters scores 0; repeated rows score alike.
    """
    values = docs.sparkSession.sparkContext.broadcast(model.values)

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        held = ToxicityModel(values.value)
        for texts in batches:
            yield pd.Series(np.concatenate([np.empty(0), *(held.score([*texts[at : at + 500]]) for at in range(0, len(texts), 500))]))

    scores = F.pandas_udf(apply, T.DoubleType())(docs[text_col])
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), scores.alias("score"))
