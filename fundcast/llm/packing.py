"""Pack token sequences into as few fixed-size training sequences as possible.

Every partition packs its own pieces by best fit (longest first, into the bin
with the least room that still takes it). Bins that are nearly full are done.
The others travel on as single items to fewer tasks, where they are packed
again, until one small task holds the rest or packing no longer saves a bin.
Bins carry the ids of their pieces only, so what moves is small.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundcast.llm.udf import list_udf
from fundcast.sources.storage import cut_lineage

CAPACITY = 4096
#: Words whose ids a worker remembers; it forgets all of them beyond this.
REMEMBERED = 600_000
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[]^_{|}~"
#: Items that a task gathers before it packs them.
AT_ONCE = 200_000
#: Underfull bins that one task packs in a merge round.
BINS_PER_TASK = 8_000
BINS = "size int, members array<long>, offsets array<int>"


class _WordIds(dict):
    """Ids of a word as unsigned little-endian 32-bit integers, worked out when first asked for.

    Letters and the punctuation after them are tokenized apart, and plain letters in
    lower case, as the vocabulary does itself; so fewer different words remain. A word
    whose letters the vocabulary takes to pieces, such as accents, stays whole.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(PUNCTUATION)
        if letters != word and (letters.isascii() or self.normalize(letters).isalpha()) and letters.isalpha():
            found = self[letters] + self[word[len(letters) :]]
        elif word.isascii() and word.isalpha() and not word.islower():
            found = self[word.lower()]
        else:
            found = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = found
        return found


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> _WordIds:
    """One vocabulary for all tasks of a worker, with the words it has met."""
    return _WordIds(Tokenizer.from_str(definition))


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenize whole texts and cut only those longer than ``capacity``.

    Returns the id column, ``piece`` (from 0), ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32`` (of the ids as unsigned little-endian
    32-bit integers) and, on request, those bytes as ``ids``. ``end_id`` closes
    each document, so a null or empty text is one piece of one token.

    The vocabulary must drop white space, as word-end vocabularies do: words are
    then independent of each other, and each is tokenized once per worker.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end, step = array("I", [end_id]).tobytes(), 4 * capacity

    def start():
        words = _word_ids(definition.value)

        def cut(text: str | None) -> list[dict]:
            if len(words) > REMEMBERED:
                words.clear()
            ids = b"".join(map(words.__getitem__, (text or "").replace("\n", " ").split(" "))) + end
            parts = [(at, ids[at : at + step]) for at in range(0, len(ids), step)]
            return [{"piece": at // step, "start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                    | ({"ids": part} if keep_ids else {}) for at, part in parts]

        return cut

    made = "array<struct<piece:int,start:long,length:long,ids_crc32:long" + (",ids:binary>>" if keep_ids else ">>")
    return docs.select(F.col(id_col), F.inline(list_udf(start, made)(F.col(text_col))))


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Positions of the items in each bin, longest items first, each into the tightest bin that takes it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for at in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[at])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[chosen].append(at)
        else:
            room, chosen = capacity, len(bins)
            bins.append([at])
        by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins


def pack(pieces: DataFrame, capacity: int = CAPACITY, spare: int = 16, size_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0) to pieces of 1 to ``capacity`` tokens.

    A bin with at most ``spare`` free tokens is done and leaves the later rounds.
    All columns of the pieces are kept; an empty table stays empty.
    """

    def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += len(batch)
            if count >= AT_ONCE:
                yield pd.concat(held, ignore_index=True)
                held, count = [], 0
        if held:
            yield pd.concat(held, ignore_index=True)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in gathered(batches):
            sizes, members, offsets = batch["size"].to_numpy(), batch["members"].tolist(), batch["offsets"].tolist()
            rows = []
            for chosen in best_fit(sizes, capacity):
                starts = np.cumsum([0, *sizes[chosen]])
                rows.append((int(starts[-1]), np.concatenate([members[i] for i in chosen]),
                             np.concatenate([offsets[i] + s for i, s in zip(chosen, starts[:-1], strict=True)])))
            yield pd.DataFrame(rows, columns=["size", "members", "offsets"])

    pieces = cut_lineage(pieces.withColumn("__piece", F.monotonically_increasing_id()))
    bins = pieces.select(F.col(size_col).cast("int").alias("size"), F.array("__piece").alias("members"),
                         F.array(F.lit(0)).alias("offsets"))
    done, before = [], None
    while True:
        bins = cut_lineage(bins.mapInPandas(fill, BINS))
        done.append(bins.where(F.col("size") >= capacity - spare))
        bins = bins.where(F.col("size") < capacity - spare)
        left = bins.count()
        if left <= 1 or before is not None and (left >= before or tasks == 1):
            break
        tasks = -(-left // BINS_PER_TASK)
        before, bins = left, bins.repartition(tasks)
    packed = reduce(DataFrame.unionByName, [*done, bins]).withColumn("sequence_id", F.monotonically_increasing_id())
    places = packed.select("sequence_id", F.inline(F.arrays_zip("members", "offsets")))
    places = places.select("sequence_id", F.col("members").alias("__piece"), F.col("offsets").cast("long").alias("offset"))
    return pieces.join(places, "__piece").drop("__piece")
