"""Remove long byte strings that a corpus holds more than once.

The order of all suffixes puts equal strings side by side, but a corpus has as
many suffixes as bytes. Here each text offers few starting points, chosen by its
content, so that equal strings offer the same ones: the smallest hash in every
stretch of :func:`spread` bytes. A point stands for the windows that chose it. It is
compared by two names, hashes of what all its windows share (the core) and of all
they cover (the block).

Every task sorts its own points and sends them as front-coded runs: each entry
leaves out what it shares with the one before. The runs of a range of names
meet in one task, where a loser tree merges them and never compares names known
to be equal. The common prefix of neighbours then says what repeats:

* an equal block elsewhere: all windows of the point repeat;
* an unknown core: none does;
* a known core in another block: the windows are named one by one and merged
  in the same way.

What a task already knows to repeat it settles itself and sends one entry for,
so no string, however common, gives a merging task more than a few entries from
each sending task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundcast.sources.storage import cut_lineage

LEAST = 400
GRAM = 12
#: Entries of one core that a task sends; with more blocks than that, it knows the core to be repeated.
SENT = 2
#: Points or windows that a task sorts into one run.
RUN = 500_000
#: Entries that meet in one merging group, about; more entries make more groups.
GROUP = 250_000

BASE = 0x9E3779B97F4A7C15 | 5
_U = np.uint64


class Names:
    """64-bit names of any part of a text, from one pass over its bytes."""

    letters = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | _U(1)
    powers = np.ones(1, _U)
    inverses = np.ones(1, _U)

    def __init__(self, raw: bytes):
        size = len(raw) + 1
        if len(Names.powers) < size:
            count = 1 << size.bit_length()
            Names.powers = np.cumprod(np.concatenate([np.ones(1, _U), np.full(count, BASE, _U)]), dtype=_U)
            Names.inverses = np.cumprod(np.concatenate([np.ones(1, _U), np.full(count, pow(BASE, -1, 1 << 64), _U)]), dtype=_U)
        self.sums = np.zeros(size, _U)
        np.cumsum(self.letters[np.frombuffer(raw, np.uint8)] * Names.powers[: size - 1], dtype=_U, out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Names of the parts from ``start`` to ``end``; equal strings have equal names wherever they stand."""
        return mixed((self.sums[end] - self.sums[start]) * Names.inverses[: len(self.sums)][start])


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _U(31))) * _U(0xBF58476D1CE4E5B9)
    return values ^ (values >> _U(29))


def spread(least: int) -> int:
    """The stretch that offers one starting point: a third of a string, so that its windows share a long core."""
    return least // 3


def points(names: Names, least: int) -> tuple[np.ndarray, ...]:
    """Core names, block names, and first and last window of each point of a text of ``least`` bytes or more."""
    stretch = spread(least)
    size = len(names.sums) - 1
    count = size - least + 1  # windows
    grams = count + stretch - 1
    order = (names.of(slice(0, grams), slice(GRAM, GRAM + grams)) & _U(0xFFFFFFFF00000000)) | (_U(0xFFFFFFFF) - np.arange(grams, dtype=_U))
    width = 1
    while width < stretch:  # the smallest of each stretch, by doubling
        step = min(width, stretch - width)
        order = np.minimum(order[:-step], order[step:])
        width += step
    chosen = (_U(0xFFFFFFFF) - (order & _U(0xFFFFFFFF))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    last = np.concatenate([first[1:], [count]]) - 1
    at = chosen[first]
    core = names.of(at, at + least - stretch + 1)
    place = ((at - first) * 4096 + (last - first)).astype(_U)
    return core, mixed(names.of(first, last + least) + place * _U(0xD6E8FEB86659FD93)), first, last


class Run:
    """Sorted entries of one task: two names each, and the text and windows they stand for."""

    FIELDS = (("first", np.uint32), ("last", np.uint32), ("text", np.int64), ("several", np.bool_), ("block", _U))

    def __init__(self, core: np.ndarray, **fields: np.ndarray):
        self.core, self.fields = core, fields
        self.shared = np.zeros(len(core), np.uint8)
        same = core[1:] == core[:-1]
        self.shared[1:] = same.astype(np.uint8) + (same & (fields["block"][1:] == fields["block"][:-1]))

    def front_coded(self, part: slice) -> bytes:
        """The entries of a range: first names as steps from the one before, and no column wider than its values."""
        core, fields = self.core[part], {name: values[part] for name, values in self.fields.items()}
        fields["last"] = fields["last"] - fields["first"]
        steps = np.concatenate([core[:1], core[1:] - core[:-1]])
        packed = [_packed(steps[:1]), _packed(steps[1:]), *(_packed(fields[name].astype(kind).astype(_U)) for name, kind in self.FIELDS)]
        widths = [width for width, _ in packed]
        return np.array([len(core), *widths], np.uint32).tobytes() + b"".join(data for _, data in packed)

    @classmethod
    def read(cls, data: bytes) -> Run:
        count, *widths = np.frombuffer(data, np.uint32, 3 + len(cls.FIELDS)).tolist()
        at, columns = 4 * (3 + len(cls.FIELDS)), []
        for rows, width in zip([1, count - 1, *[count] * len(cls.FIELDS)], widths, strict=True):
            wide = np.zeros((rows, 8), np.uint8)
            wide[:, :width] = np.frombuffer(data, np.uint8, rows * width, at).reshape(rows, width)
            columns.append(wide.view(_U)[:, 0])
            at += rows * width
        fields = {name: column.astype(kind) for (name, kind), column in zip(cls.FIELDS, columns[2:], strict=True)}
        fields["last"] += fields["first"]
        return cls(np.cumsum(np.concatenate(columns[:2]), dtype=_U), **fields)


def _packed(values: np.ndarray) -> tuple[int, bytes]:
    """The bytes that each value needs at most, and those bytes of all values."""
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    return width, values.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def merge(runs: list[Run]) -> Iterator[tuple[int, int, int]]:
    """Merge runs by a loser tree: (names shared with the entry before, run, place in the run), in order.

    Each run's head knows how many names it shares with the last entry given out. The head that
    shares more comes first without a look at the names; only for equal numbers are names
    compared, and then from the first unknown one on.
    """
    names = [(run.core.tolist(), run.fields["block"].tolist()) for run in runs]
    shared, count = [run.shared.tolist() for run in runs], len(runs)
    at, common = [0] * count, [0 if len(run.core) else -1 for run in runs]

    def play(a: int, b: int) -> tuple[int, int]:
        known = common[a]
        if known != common[b]:
            return (a, b) if known > common[b] else (b, a)
        while 0 <= known < 2:
            x, y = names[a][known][at[a]], names[b][known][at[b]]
            if x != y:
                winner, loser = (a, b) if x < y else (b, a)
                common[loser] = known
                return winner, loser
            known += 1
        common[b] = known
        return a, b

    losers, winners = [0] * count, [*range(count)] * 2
    for node in range(count - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if count > 1 else 0
    while count and common[best] >= 0:
        place = at[best]
        yield common[best], best, place
        at[best] = place = place + 1
        common[best] = shared[best][place] if place < len(shared[best]) else -1
        node = (best + count) >> 1
        while node:
            other = losers[node]
            if common[best] > common[other]:
                pass
            elif common[best] < common[other]:
                losers[node], best = best, other
            else:
                best, losers[node] = play(best, other)
            node >>= 1


FOUND = T.StructType([T.StructField("text", T.LongType()), T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType()), T.StructField("settled", T.BooleanType())])
SENT_RUNS = "bucket int, run binary"


def _rows(run: Run, which: np.ndarray, settled: bool) -> pd.DataFrame:
    return pd.DataFrame({"text": run.fields["text"][which], "first": run.fields["first"][which].astype(np.int32),
                         "last": run.fields["last"][which].astype(np.int32), "settled": settled})


def _joined(rows: pd.DataFrame) -> pd.DataFrame:
    """Settled windows of a text that touch become one row."""
    rows = rows.drop_duplicates().sort_values(["text", "first", "last"], ignore_index=True)
    text, first, last = (rows[c].to_numpy() for c in ("text", "first", "last"))
    new = np.concatenate([[True], (text[1:] != text[:-1]) | (first[1:] > last[:-1] + 1)]) if len(rows) else np.empty(0, bool)
    starts = np.flatnonzero(new)
    return pd.DataFrame({"text": text[starts], "first": first[starts], "last": np.maximum.reduceat(last, starts) if len(starts) else last, "settled": True})


def _local(run: Run) -> tuple[pd.DataFrame, Run]:
    """What one task knows by itself, and the few entries that others need to know of."""
    starts = run.shared < 2
    entry = np.cumsum(starts) - 1
    repeated = np.bincount(entry)[entry] > 1
    heads = np.flatnonzero(starts)
    core = np.cumsum(run.shared[heads] == 0) - 1
    blocks = np.bincount(core)[core]
    within = np.arange(len(heads)) - np.searchsorted(core, core)
    unsent = heads[within >= SENT]
    known = pd.concat([_joined(_rows(run, repeated, True)), _rows(run, unsent, False)])
    kept = heads[within < SENT]
    fields = {name: values[kept] for name, values in run.fields.items()} | {"several": (blocks > 1)[within < SENT]}
    return known, Run(run.core[kept], **fields)


def _send(named: Callable, least: int, buckets: int) -> Callable:
    """A task that names its texts, and sends sorted runs by range of names; bucket -1 holds what it has settled."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, ...]] = []
        seen: dict[int, int] = {}
        count = 0

        def flush() -> Iterator[pd.DataFrame]:
            core, block, first, last, text = (np.concatenate(column) for column in zip(*held, strict=True))
            order = np.lexsort((block, core))
            run = Run(core[order], block=block[order], first=first[order], last=last[order], text=text[order], several=np.zeros(len(core), bool))
            known, sent = _local(run)
            copies = pd.DataFrame([(key, 0, end, True) for key, end in seen.items() if end >= 0], columns=FOUND.names)
            known = pd.concat([known, copies]) if len(copies) else known
            bucket = ((sent.core >> _U(32)) * _U(buckets)) >> _U(32)
            edges = np.searchsorted(bucket, np.arange(buckets + 1, dtype=_U))
            parts = [(b, sent.front_coded(slice(start, end))) for b, (start, end) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if end > start]
            plain = known["text"].to_numpy(np.int64), known["first"].to_numpy(np.int32), known["last"].to_numpy(np.int32), known["settled"].to_numpy(bool)
            for at in range(0, len(known), 50_000):
                some = [column[at : at + 50_000] for column in plain]
                parts.append((-1 - len(parts) % buckets, b"".join(column.tobytes() for column in some)))
            yield pd.DataFrame(parts, columns=["bucket", "run"])

        for batch in batches:
            for value in zip(*(batch[c] for c in batch.columns), strict=True):
                raw = (value[0] or "").encode()
                if len(raw) < least:
                    continue
                key = xxhash.xxh64_intdigest(raw, seed=42)
                key -= (key >> 63) << 64
                if key in seen:
                    seen[key] = len(raw) - least
                    continue
                seen[key] = -1
                held.append((*(own := named(Names(raw), least, *value[1:])), np.full(len(own[0]), key, np.int64)))
                count += len(own[0])
                if count >= RUN:
                    yield from flush()
                    held, seen, count = [], {}, 0
        if held:
            yield from flush()

    return apply


def _settle(runs: pd.DataFrame) -> pd.DataFrame:
    """Merge the runs of one range of names, and tell what repeats (settled) from what must be looked at closer."""
    if runs["bucket"].iloc[0] < 0:
        kinds, out = (np.int64, np.int32, np.int32, np.bool_), []
        for data in runs["run"]:
            count, at, columns = len(data) // 17, 0, []
            for kind in kinds:
                columns.append(np.frombuffer(data, kind, count, at))
                at += count * np.dtype(kind).itemsize
            out.append(pd.DataFrame(dict(zip(FOUND.names, columns, strict=True))))
        return pd.concat(out)
    held = [Run.read(data) for data in runs["run"]]
    several = [run.fields["several"] for run in held]
    settled: list[list[int]] = [[] for _ in held]
    closer: list[list[int]] = [[] for _ in held]
    group: list[list[tuple[int, int]]] = []  # entries of one core, by block

    def close() -> None:
        open_core = len(group) > 1 or any(several[run][at] for run, at in group[0])
        for same in group:
            if len(same) > 1:
                for run, at in same:
                    settled[run].append(at)
            if open_core:
                closer[same[0][0]].append(same[0][1])

    for shared, run, at in merge(held):
        if shared == 0:
            if group and (len(group) > 1 or len(group[0]) > 1 or several[group[0][0][0]][group[0][0][1]]):
                close()
            group = [[(run, at)]]
        elif shared == 1:
            group.append([(run, at)])
        else:
            group[-1].append((run, at))
    if group:
        close()
    found = [_rows(run, np.array(at, int), True) for run, at in zip(held, settled, strict=True)]
    return pd.concat([_joined(pd.concat(found)), *(_rows(run, np.array(at, int), False) for run, at in zip(held, closer, strict=True))])


def _sorted(rows: DataFrame, named: Callable, least: int, entries: int) -> DataFrame:
    """What merging tells of the ``entries`` (at most) that ``named`` makes of the rows' texts."""
    buckets = max(2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-entries // GROUP))
    return cut_lineage(rows.mapInPandas(_send(named, least, buckets), SENT_RUNS).groupBy("bucket").applyInPandas(_settle, FOUND))


def _each_window(names: Names, least: int, spans: list) -> tuple[np.ndarray, ...]:
    first = np.unique(np.concatenate([np.arange(span["first"], span["last"] + 1) for span in spans]))
    return names.of(first, first + least), np.zeros(len(first), _U), first, first


def repeated_windows(docs: DataFrame, least: int = LEAST, text_col: str = "text") -> DataFrame:
    """Per distinct text that has any: ``key`` (its XXH64) and ``windows``, the ranges of starts of repeated ``least``-byte strings.

    Texts are UTF-8 bytes; strings never cross texts, and may overlap. Names have 64 bits or more.
    """
    texts = docs.select(F.col(text_col).alias("text")).where(F.octet_length("text") >= least)
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()[0]
    found = _sorted(texts, points, least, 2 * size // spread(least))
    unclear = found.where("NOT settled")
    windows = unclear.agg(F.coalesce(F.sum(F.expr("CAST(last - first + 1 AS long)")), F.lit(0))).first()[0]
    closer = unclear.groupBy(F.col("text").alias("key")).agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    again = _sorted(texts.join(closer, F.xxhash64("text") == F.col("key")).select("text", "spans"), _each_window, least, windows)
    every = found.unionByName(again).where("settled").select(F.col("text").alias("key"), "first", "last")
    return every.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("windows"))


def removed_spans(first: np.ndarray, last: np.ndarray, least: int = LEAST) -> list[tuple[int, int]]:
    """Maximal byte ranges that windows from ``first`` to ``last`` cover, end exclusive."""
    order = np.argsort(first)
    first, ends = first[order], np.maximum.accumulate(last[order]) + least
    new = np.flatnonzero(np.append(True, first[1:] > ends[:-1]))
    return [*zip(first[new].tolist(), ends[np.append(new[1:], len(first)) - 1].tolist(), strict=True)]


def kept_bytes(raw: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(edge for span in spans for edge in span), len(raw)]
    return b"".join(raw[start:end] for start, end in zip(edges[::2], edges[1::2], strict=True))


def _cut(docs: DataFrame, make: Callable[[bytes, list[tuple[int, int]]], tuple], made: str, least: int, text_col: str) -> DataFrame:
    """``row`` (a row of ``docs``) and ``made``: what ``make`` gives for its text and removed spans, null if none is removed.

    Only texts that lose something leave the JVM.
    """
    names = [field.split()[0] for field in made.split(", ")]

    def apply(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            rows = [(None,) * len(names) if text is None else make(text.encode(), removed_spans(first, last, least)) for text, first, last in zip(*columns, strict=True)]
            yield pd.DataFrame(rows, columns=names, dtype=object)

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.xxhash64(F.coalesce(docs[text_col], F.lit(""))).alias("key"))
    found = rows.join(repeated_windows(docs, least, text_col), "key", "left")
    repeats = F.col("windows").isNotNull()
    cut = F.pandas_udf(apply, made)(F.when(repeats, F.col("row")[text_col]), F.col("windows.first"), F.col("windows.last"))
    return found.select("row", F.when(repeats, cut).alias("made"))


def cut_digests(docs: DataFrame, least: int = LEAST, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: what removing all repeated strings of ``least`` bytes, first occurrences too, does to its text.

    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256`` of the
    remaining bytes. Null texts are empty; ids may be null or repeat. Repeated rows remove each other.
    """

    def digest(raw: bytes, spans: list[tuple[int, int]]) -> tuple:
        return sum(end - start for start, end in spans), len(spans), hashlib.sha256(kept_bytes(raw, spans)).hexdigest()

    found = _cut(docs.select(F.col(id_col), F.col(text_col)), digest, "n_removed long, n_spans long, kept_sha256 string", least, text_col)
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    return found.select(F.col("row")[id_col].alias(id_col), F.octet_length(text).cast("long").alias("n_bytes"),
                        *[F.coalesce(F.col("made")[c], F.lit(0).cast("long")).alias(c) for c in ("n_removed", "n_spans")],
                        F.coalesce(F.col("made")["kept_sha256"], F.sha2(text.cast("binary"), 256)).alias("kept_sha256"))


def cut_texts(docs: DataFrame, least: int = LEAST, text_col: str = "text") -> DataFrame:
    """The rows and columns of ``docs`` with all repeated strings of ``least`` bytes cut from the texts, first occurrences too.

    Characters that a cut would split go as a whole. Null, empty and short texts stay as they are;
    ids aren't looked at. An empty table stays empty.
    """
    found = _cut(docs, lambda raw, spans: (kept_bytes(raw, spans).decode("utf-8", "ignore"),), "text string", least, text_col)
    text = F.when(F.col("made").isNull(), F.col("row")[text_col]).otherwise(F.col("made")["text"])
    return found.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
