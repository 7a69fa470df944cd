"""Packed sequences give every document's tokens back and waste none."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from kiln.llm.packing import first_fit, pack, packed_sequences

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected_ids(texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


def unpacked(pieces):
    """The ids of each document, put together from its pieces."""
    docs = {}
    for p in sorted(pieces, key=lambda p: p["start"]):
        ids = docs.setdefault(p["doc_id"], [])
        assert p["start"] == len(ids)
        ids += np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) <= p["doc_tokens"]
    return docs


def assert_sequences_are_full(pieces, length):
    sequences = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + len(p["ids"]) // 4
    assert all(n == length or n < length and n & (n - 1) == 0 for n in sequences.values())


def test_every_token_comes_back(spark):
    texts = ["one two three", None, "", "  spaced \t out\n\nlines ", "naïve Ünï ⼀漢字 don't", "a\x00b \x00 c",
             "<|endoftext|> kept", " ".join(f"word{i}" for i in range(3000)), "x" * 5000, "é ́e ΣΑΣ", "one two three"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for group in (1 << 22, 50):
        pieces = packed_sequences(docs, TOKENIZER, length=64, group_tokens=group).collect()
        assert unpacked(pieces) == dict(enumerate(expected_ids(texts)))
        assert_sequences_are_full(pieces, 64)


def test_odd_and_empty_tables(odd_docs):
    pieces = packed_sequences(odd_docs, TOKENIZER, length=128).collect()
    rows = odd_docs.select("text").collect()
    assert sum(len(p["ids"]) // 4 for p in pieces) == sum(map(len, expected_ids([r[0] for r in rows])))
    assert packed_sequences(odd_docs.limit(0), TOKENIZER).collect() == []


def test_first_fit_takes_the_first_bin_with_room():
    rng = np.random.default_rng(5)
    for n in (0, 1, 2, 7, 200):
        sizes = sorted(rng.integers(1, 101, n).tolist(), reverse=True)
        free, expected = [100] * n, []
        for size in sizes:
            place = next(i for i, room in enumerate(free) if room >= size)
            free[place] -= size
            expected.append(place)
        assert first_fit(sizes, 100) == expected


def test_few_documents_are_cut():
    sizes = np.random.default_rng(1).integers(1, 2048, 5000).tolist()
    sequences = pack([(i, 0, n) for i, n in enumerate(sizes)], 2048)
    assert sum(n for s in sequences for _, _, n in s) == sum(sizes)
    assert sum(map(len, sequences)) - len(sizes) < len(sequences)
