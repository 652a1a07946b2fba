"""BPE and packing against the tokenizers library, on made-up texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundcast.llm import bpe, packing

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_texts_match_the_library(corpus, nothing):
    library = Tokenizer.from_file(BYTES)
    encoded = bpe.encode_texts(corpus, BYTES)
    for row in bpe.decode_ids(encoded, BYTES, text_col="back").collect():
        text = row["text"] or ""
        assert row["ids"] == library.encode(text, add_special_tokens=False).ids
        assert row["back"] == text
    assert bpe.round_trip_digests(corpus, BYTES).count() == corpus.count()
    assert bpe.round_trip_digests(nothing, BYTES).count() == 0


def test_queue_and_scan_join_the_same_pairs():
    with open(BYTES, encoding="utf-8") as file:
        vocabulary, rng = bpe.ByteBpe(file.read()), random.Random(2)
    for size in (1, 2, 3, 50, 400):
        parts = [vocabulary.byte_ids[b] for b in rng.choices(b"abcdehst", k=size)]
        assert vocabulary._scan([*parts]) == vocabulary._queue([*parts])


def test_pieces_hold_whole_texts_and_fill_sequences(corpus, nothing):
    library = Tokenizer.from_file(WORDS)
    texts = {row["doc_id"]: row["text"] or "" for row in corpus.collect() if row["doc_id"] is not None}
    packed = packing.pack(packing.token_pieces(corpus, WORDS, capacity=64), capacity=64, spare=0).toPandas()
    for doc_id, own in packed.dropna().groupby("doc_id"):
        ids = np.array([*library.encode(texts[doc_id], add_special_tokens=False).ids, 1], np.uint32)
        pieces = {row.piece: (row.start, row.length, row.ids_crc32) for row in own.itertuples()}
        assert pieces == {i // 64: (i, len(ids[i : i + 64]), zlib.crc32(ids[i : i + 64].tobytes())) for i in range(0, len(ids), 64)}
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert [*own["offset"]] == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 64
    assert packed["sequence_id"].nunique() <= 1.1 * packed["length"].sum() / 64 + 1
    assert packing.pack(packing.token_pieces(nothing, WORDS)).count() == 0


@pytest.mark.parametrize("sizes", [[], [4], [3, 3, 3], [1] * 9, [4, 1, 3, 2, 2]])
def test_best_fit(sizes):
    bins = packing.best_fit(np.array(sizes, int), 4)
    assert sorted(i for own in bins for i in own) == [*range(len(sizes))]
    assert all(sum(sizes[i] for i in own) <= 4 for own in bins)
    assert len(bins) == {9: 3, 5: 3, 3: 3}.get(len(sizes), len(sizes))
