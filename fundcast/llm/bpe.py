"""Byte-level BPE: encode texts to token ids and decode ids to texts.

The merge loop keeps one contiguous array of parts and one of the ranks of
adjacent pairs. It scans for the lowest rank, joins that pair (one boundary
goes) and refreshes the two neighbouring ranks. Words are short, so a scan
beats any queue; words beyond ``SHORT`` bytes go through a heap instead, which
joins the same pairs in the same order without quadratic time.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterable
from itertools import chain, pairwise

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.llm.udf import list_udf, struct_udf

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SHORT = 200
NO_PAIR = 1 << 60
#: Words whose ids a worker remembers; it forgets all of them beyond this.
REMEMBERED = 500_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the others take the code
    points from 256 on, in byte order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class _Remembered(dict):
    """Ids of a word, worked out when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self[word] = tuple(self.encode(word))
        return ids


class ByteBpe:
    """A byte-level BPE vocabulary read from the JSON text of a tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = byte_letters()
        byte_of = {letter: byte for byte, letter in enumerate(letters)}
        self.byte_ids = [vocab[letter] for letter in letters]
        self.rank: dict[tuple[int, int], int] = {}
        self.joined: list[int] = []
        for merge in merges:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.rank[vocab[left], vocab[right]] = len(self.joined)
            self.joined.append(vocab[left + right])
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of = {i: bytes(map(byte_of.__getitem__, token)) for token, i in vocab.items()}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        whole = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        self.special_split = re.compile(f"({whole})") if whole else None
        self.words = _Remembered(self._word)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; strings of special tokens become their ids."""
        if self.special_split is None or not self.special_split.search(text):
            return self._pieces(text)
        parts = self.special_split.split(text)
        return [*chain.from_iterable([self.special[p]] if i % 2 else self._pieces(p) for i, p in enumerate(parts))]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")

    def _pieces(self, text: str) -> list[int]:
        if len(self.words) > REMEMBERED:
            self.words.clear()
        return [*chain.from_iterable(map(self.words.__getitem__, WORDS.findall(text)))]

    def _word(self, word: str) -> list[int]:
        parts = [self.byte_ids[b] for b in word.encode()]
        return self._scan(parts) if len(parts) <= SHORT else self._queue(parts)

    def _scan(self, parts: list[int]) -> list[int]:
        rank = self.rank
        ranks = [rank.get(pair, NO_PAIR) for pair in pairwise(parts)]
        while ranks and (lowest := min(ranks)) < NO_PAIR:
            at = ranks.index(lowest)
            parts[at] = self.joined[lowest]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank.get((parts[at - 1], parts[at]), NO_PAIR)
            if at < len(ranks):
                ranks[at] = rank.get((parts[at], parts[at + 1]), NO_PAIR)
        return parts

    def _queue(self, parts: list[int]) -> list[int]:
        count, rank = len(parts), self.rank
        before, after = [*range(-1, count - 1)], [*range(1, count + 1)]
        queue = [(rank[pair], at) for at, pair in enumerate(pairwise(parts)) if pair in rank]
        heapq.heapify(queue)
        while queue:
            lowest, at = heapq.heappop(queue)
            right = after[at]
            if parts[at] is None or right >= count or rank.get((parts[at], parts[right])) != lowest:
                continue
            parts[at], parts[right] = self.joined[lowest], None
            after[at] = after[right]
            if after[at] < count:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < count and (found := rank.get((parts[left], parts[after[left]]))) is not None:
                    heapq.heappush(queue, (found, left))
        return [part for part in parts if part is not None]


def _vocabulary(spark: SparkSession, tokenizer: str):
    """Read a tokenizer file here and return what makes its vocabulary in a worker."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    return lambda: ByteBpe(definition.value)


def encode_texts(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add ``ids_col``, the token ids of each whole text (null or empty text: no ids)."""
    vocabulary = _vocabulary(docs.sparkSession, tokenizer)

    def start():
        bpe = vocabulary()
        return lambda text: bpe.encode(text or "")

    return docs.withColumn(ids_col, list_udf(start, "array<int>")(F.col(text_col)))


def decode_ids(encoded: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add ``text_col``, the text of each list of ids (null: empty)."""
    vocabulary = _vocabulary(encoded.sparkSession, tokenizer)

    def start():
        bpe = vocabulary()
        return lambda ids: "" if ids is None else bpe.decode(ids)

    return encoded.withColumn(text_col, list_udf(start, "string")(F.col(ids_col)))


def round_trip_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text, decode the ids, and return counts and digests of both.

    Digests stand in for ids and texts where a table of them would be larger than
    the corpus: ``ids_sha256`` is over the decimal ids joined by commas,
    ``decoded_sha256`` over the decoded text in UTF-8. One row per input row, with
    its id (null or repeated ids are kept as they are); a null text counts as empty.
    """
    vocabulary = _vocabulary(docs.sparkSession, tokenizer)

    def start():
        bpe = vocabulary()
        names = {i: str(i) for i in bpe.bytes_of}

        def digests(text: str | None) -> tuple[int, str, str]:
            ids = bpe.encode(text or "")
            listed = ",".join(map(names.__getitem__, ids))
            return len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest()

        return digests

    made = struct_udf(start, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return docs.select(F.col(id_col), made(F.col(text_col)).alias("made")).select(id_col, "made.*")
