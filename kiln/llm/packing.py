"""Packing documents into token sequences of one length.

Documents are dealt at random into groups, and every group is packed on its
own: first-fit decreasing, where a tournament tree over the bins' free room
finds the first bin that still holds a piece. What stays free then is filled
with the pieces of the emptiest bins, so that no token of a sequence is wasted.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.texts import ASCII_LOWER, id_and_text, slices

SCHEMA = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"

#: Stands between words that are encoded together; no other text has its id.
_BREAK = "\x00"
_CACHED_BYTES = 160 << 20

Piece = tuple[int, int, int]  # document, first token, number of tokens


class WordIds:
    """Token ids of texts as little-endian 32-bit integers, each word encoded once.

    For tokenizers that lower-case texts, drop white space and never join across it.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.room = _CACHED_BYTES
        self.break_id, = self._ids(_BREAK)

    def _ids(self, text: str) -> np.ndarray:
        encoded, = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, "<u4")

    def _encode(self, words: list[str]) -> dict[str, bytes]:
        plain = [w for w in words if _BREAK not in w]
        found = {w: self._ids(w).tobytes() for w in words if _BREAK in w}
        ids = self._ids(f" {_BREAK} ".join(plain))
        ends = 4 * np.append(np.flatnonzero(ids == self.break_id), len(ids))
        data, start = ids.tobytes(), 0
        for word, end in zip(plain, ends.tolist()):
            found[word] = data[start:end]
            start = end + 4
        return found

    @staticmethod
    def _words(text: bytes) -> list[str]:
        """Words in the form in which most are equal; only special tokens tell A from a."""
        if b"<|" not in text:
            text = text.translate(ASCII_LOWER)
        return text.replace(b"\n", b" ").decode().split(" ")

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text."""
        split = list(map(self._words, texts))
        found = [list(map(self.known.get, words)) for words in split]
        new = self._encode(list({w for words, ids in zip(split, found) for w, i in zip(words, ids) if i is None}))
        if self.room > 0:  # common words come early, so what is known stays
            self.known.update(new)
            self.room -= sum(len(w) + len(i) + 150 for w, i in new.items())
        return [b"".join([new[w] if i is None else i for w, i in zip(words, ids)]) for words, ids in zip(split, found)]


@lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def first_fit(sizes: list[int], room: int) -> list[int]:
    """The first bin that holds each size, in the order given; bins have ``room`` at first.

    ``free[i]`` is the most room of any bin below node i of a tournament tree,
    so a search goes down one branch.
    """
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free = [room] * (2 * leaves)
    bins = []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins.append(node - leaves)
        free[node] -= size
        while node > 1:
            node //= 2
            most = max(free[2 * node], free[2 * node + 1])
            if free[node] == most:
                break
            free[node] = most
    return bins


def pack(pieces: list[Piece], length: int) -> list[list[Piece]]:
    """Sequences of exactly ``length`` tokens, and at the end some that are powers of two long.

    Every piece is at most ``length`` long. A piece is cut only to fill a gap that
    first-fit decreasing left open.
    """
    pieces = sorted(pieces, key=lambda p: (-p[2], p))
    bins: dict[int, list[Piece]] = {}
    for piece, place in zip(pieces, first_fit([p[2] for p in pieces], length)):
        bins.setdefault(place, []).append(piece)
    packed = [b for b in bins.values() if sum(p[2] for p in b) == length]
    partial = sorted((b for b in bins.values() if sum(p[2] for p in b) < length), key=lambda b: -sum(p[2] for p in b))
    rest = [p for b in reversed(partial) for p in b[::-1]]  # the fullest bins are taken from the end, whole
    total = sum(p[2] for p in rest)
    while total:
        want = length if total >= length else 1 << (total.bit_length() - 1)
        total -= want
        sequence: list[Piece] = []
        while want:
            doc, start, size = rest.pop()
            if size > want:
                rest.append((doc, start + want, size - want))
                size = want
            sequence.append((doc, start, size))
            want -= size
        packed.append(sequence)
    return packed


def packed_sequences(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                     end_id: int = 1, length: int = 2048, group_tokens: int = 1 << 22) -> DataFrame:
    """Every token of ``docs`` in sequences of ``length``: one row per piece of a document.

    Columns: ``doc_id``; ``start``, the document's ids before the piece; ``doc_tokens``,
    all its ids with the end id; ``sequence_id`` and ``offset``, the place of the
    piece; ``ids``, the piece as little-endian 32-bit integers. A group of about
    ``group_tokens`` tokens leaves at most log2(length) sequences that are shorter, each a
    power of two, so nothing is padded. Null and empty texts hold ``end_id`` alone. Rows
    that share an id, or have none, are packed as documents of their own.
    ``tokenizer`` is a tokenizer file, readable on executors, that lower-cases texts and drops
    white space.
    """
    rows = id_and_text(docs, id_col, text_col)
    # The hash deals documents at random; sorting makes a repeated task see the same groups.
    dealt = rows.withColumn("deal", F.xxhash64("id", "text")).repartition("deal").sortWithinPartitions(
        "deal", "id", "text").select("id", "text")
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sequence = _word_ids(tokenizer), TaskContext.get().partitionId() << 40
        ids: list[int | None] = []
        tokens: list[bytes] = []
        held = 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            whole, rest = [], []
            for doc, data in enumerate(tokens):
                size = len(data) // 4
                whole += [[(doc, start, length)] for start in range(0, size - length + 1, length)]
                if size % length:
                    rest.append((doc, size - size % length, size % length))
            columns: list[list] = [[], [], [], [], [], []]
            for pieces in whole + pack(rest, length):
                offset = 0
                for doc, start, size in pieces:
                    row = (ids[doc], start, len(tokens[doc]) // 4, sequence, offset,
                           tokens[doc][4 * start:4 * (start + size)])
                    for column, value in zip(columns, row):
                        column.append(value)
                    offset += size
                sequence += 1
            types = [pa.int64()] * 5 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              names=["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in slices(batches, 4 << 20):
            ids += batch.column(0).to_pylist()
            new = [data + end for data in words.encode(batch.column(1).to_pylist())]
            tokens += new
            held += sum(map(len, new)) // 4
            if held >= group_tokens:
                yield packed()
                ids, tokens, held = [], [], 0
        if tokens:
            yield packed()

    return dealt.mapInArrow(run, SCHEMA)
