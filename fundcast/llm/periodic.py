"""Find stretches of a text in which a group of words repeats back to back.

A run is a stretch with a smallest period ``q``: words ``q`` apart are equal, there
are two whole periods at least, and no neighbouring word carries it on. Its first
half holds an aligned block of words whose copy follows one period later. So at
each dyadic block size, every block is slid over the words that follow it: the sum
of squared differences of word codes, a convolution worked out exactly by a
number-theoretic transform, is zero where the block occurs again. The distances
found are extended word by word to the left and right.

Block sizes grow with the periods they search, so a text of ``n`` words costs
about ``n log² n`` steps. Blocks with a word that doesn't come back within reach
can't occur again and are left out of the convolution; in prose those are most.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime with transforms of any length up to 2**27, and a generator of its group.
PRIME, GENERATOR = 15 * 2**27 + 1, 31
#: Shortest run, in words.
LEAST = 12
#: Words of several texts that are searched together; a longer text is searched alone.
AT_ONCE = 300_000
#: Numbers in one transform.
TRANSFORMED = 1 << 20
MADE = "runs array<struct<start:long,length:long,period:long>>, collapsed string"
_U = np.uint64


@cache
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of the given order."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, _U)
    while 2 * len(powers) < size:
        powers = np.concatenate([powers, powers * _U(pow(root, len(powers), PRIME)) % _U(PRIME)])
    return powers


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row; row lengths are powers of two."""
    count, size = rows.shape
    values, length = rows.reshape(count, size, 1), size
    while length > 1:
        half = length // 2
        a, b = values[:, :half], values[:, half:]
        turned = (a + _U(PRIME) - b) % _U(PRIME) * _roots(length, inverse)[:, None] % _U(PRIME)
        values, length = np.stack([(a + b) % _U(PRIME), turned], axis=2).reshape(count, half, -1), half
    values = values.reshape(count, size)
    return values * _U(pow(size, -1, PRIME)) % _U(PRIME) if inverse else values


def reach(block: int) -> tuple[int, int]:
    """The smallest and largest period searched with blocks of a size; each period belongs to one size."""
    return (1 if block == 2 else 2 * block - 1), 4 * block - 2


def occurrences(words: np.ndarray, block: int, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the aligned blocks in ``which`` and distances, within :func:`reach`, at which they seem to occur again.

    Codes are small enough for sums of squares to stay below the prime, so a sum is zero only
    where all codes agree. Different words may share a code; extending a seed sorts that out.
    """
    first, last = reach(block)
    window, size = last - first + block, 4 * block
    codes = np.zeros(len(words) + last + block, _U)
    codes[: len(words)] = words % isqrt((PRIME - 1) // block)
    squares = np.concatenate([np.zeros(1, _U), np.cumsum(codes * codes, dtype=_U)])
    starts, distances = [np.empty(0, int)], [np.empty(0, int)]
    for at in range(0, len(which), max(1, TRANSFORMED // size)):
        start = which[at : at + max(1, TRANSFORMED // size)] * block
        blocks, following = np.zeros((2, len(start), size), _U)
        blocks[:, :block] = codes[start[:, None] + np.arange(block - 1, -1, -1)]
        following[:, :window] = codes[start[:, None] + np.arange(first, first + window)]
        products = transform(transform(blocks) * transform(following) % _U(PRIME), inverse=True)[:, block - 1 : window]
        place = start[:, None] + np.arange(first, last + 1)
        sums = (squares[start + block] - squares[start])[:, None] + squares[place + block] - squares[place]
        row, column = np.nonzero(sums % _U(PRIME) == 2 * products % _U(PRIME))
        starts.append(start[row])
        distances.append(column + first)
    return np.concatenate(starts), np.concatenate(distances)


def agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many values agree before the first difference."""
    at, size = 0, 64
    while at < len(left):
        different = np.flatnonzero(left[at : at + size] != right[at : at + size])
        if len(different):
            return at + int(different[0])
        at, size = at + size, 2 * size
    return len(left)


def runs(words: np.ndarray, ends: np.ndarray, least: int = LEAST) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of all runs of ``least`` words or more, from short periods to long ones.

    ``words`` holds texts one after the other as word numbers, each text closed by a number of
    its own; ``ends`` gives the end of the text that each word belongs to.
    """
    count = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(count, count, np.int64)  # distance to the same word's next place
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    found: list[tuple[int, int, int]] = []
    longest, block = int((ends - np.arange(count)).max(initial=0)), 2
    while 2 * reach(block)[0] <= longest:
        whole = count // block
        returning = np.flatnonzero(again[: whole * block].reshape(whole, block).max(axis=1) <= reach(block)[1])
        start, distance = occurrences(words, block, returning)
        inside = start + distance + block <= ends[start]
        start, distance = start[inside], distance[inside]
        known = np.zeros(len(start), bool)

        def know(first: int, end: int, period: int) -> None:
            """Seeds inside a stretch, at a multiple of its period, lead to that stretch again."""
            part = slice(*np.searchsorted(start, [first, end]))
            known[part] |= (distance[part] % period == 0) & (start[part] + distance[part] + block <= end)

        for run in found if len(start) else ():
            if run[1] - run[0] >= block + reach(block)[0]:
                know(*run)
        for seed in np.argsort(distance, kind="stable"):
            if known[seed]:
                continue
            at, period = int(start[seed]), int(distance[seed])
            end = int(ends[at])
            end = at + agreeing(words[at : end - period], words[at + period : end]) + period
            first = at - agreeing(words[:at][::-1], words[period : at + period][::-1])
            know(first, end, period)
            if end - first >= max(least, 2 * period):
                found.append((first, end, period))
        block *= 2
    return found


def collapse(texts: list[str | None], least: int = LEAST) -> list[tuple[list[dict], str]]:
    """For each text its runs, by start and then period, and its words without those that only repeat."""
    split = [(text or "").encode().split() for text in texts]
    sizes = np.array([len(words) + 1 for words in split])
    limits = np.cumsum(sizes)
    numbers: defaultdict[object, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    words = np.fromiter((numbers[word] for i, own in enumerate(split) for word in (*own, i)), np.int64, int(limits[-1]))
    kept = np.ones(len(words), bool)
    own_runs: list[list[dict]] = [[] for _ in split]
    for first, end, period in sorted(runs(words, np.repeat(limits - 1, sizes), least)):
        text = int(np.searchsorted(limits, first, side="right"))
        own_runs[text].append({"start": first - int(limits[text] - sizes[text]), "length": end - first, "period": period})
        kept[first + period : end] = False
    out = []
    for own, own_words, limit, size in zip(own_runs, split, limits, sizes, strict=True):
        if own:
            own_words = [own_words[i] for i in np.flatnonzero(kept[limit - size : limit - 1])]
        out.append((own, b" ".join(own_words).decode()))
    return out


def find_runs(docs: DataFrame, least: int = LEAST, text_col: str = "text") -> DataFrame:
    """``row`` (a row of ``docs``), ``runs`` and ``collapsed``, for each input row.

    Words are what stands between ASCII white space. A run has ``start`` (a word number from 0),
    ``length`` and ``period``; runs are listed by start, then period. ``collapsed`` holds the words
    joined by single spaces, without those that a run contains after its first period. Whole texts
    are searched, each by itself: repeated rows, and null or repeated ids, change nothing. A null or
    empty text has no runs and collapses to an empty string.
    """

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: list[tuple] = []
            held: list[str | None] = []
            size = 0
            for text in batch:
                held.append(text)
                size += len(text or "") // 6
                if size >= AT_ONCE:
                    rows += collapse(held, least)
                    held, size = [], 0
            yield pd.DataFrame(rows + (collapse(held, least) if held else []), columns=["runs", "collapsed"])

    made = F.pandas_udf(apply, MADE)(docs[text_col]).alias("made")
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), made).select("row", "made.*")


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: the number of its runs, the longest one, and digests of all runs and of the collapsed text.

    The longest run comes first by start, then period, among equals; its columns are null where there is none.
    """
    found = find_runs(docs.select(F.col(id_col), F.col(text_col)), text_col=text_col)
    ranked = F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    lines = F.when(F.size("runs") > 0, F.concat(F.array_join(listed, "\n"), F.lit("\n"))).otherwise("")
    best = F.get("ranked", F.lit(0))
    found = found.select(F.col("row")[id_col].alias(id_col), "runs", "collapsed", ranked.alias("ranked"))
    return found.select(id_col, F.size("runs").cast("long").alias("n_runs"), *[best[c].alias(c) for c in ("start", "length", "period")],
                        F.floor(F.lit(1000) * best["length"] / best["period"]).alias("exponent_milli"),
                        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
