"""Token ids of a corpus in ORC files.

Texts are encoded once and written in ascending id order. ORC run-length
encodes the integers and keeps, per stripe and row group, the range of every
column; with the Bloom filter on document ids a reader can skip to single
documents, and stripes are read in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.texts import slices, small_batches
from kiln.session import run_folder

ORC_OPTIONS = {"compression": "zstd", "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
               "orc.stripe.size": str(64 << 20), "orc.row.index.stride": "1000"}
SCHEMA = "part int, doc_id long, part_start long, n_tokens long, ids array<int>"

#: A byte-level tokenizer never joins across a single space or line end before a visible
#: character, so texts are cut there and each piece is encoded only once.
CUT = re.compile(r" (?=\S)")
TWO_SPACES = re.compile(r"\s\s")
PLAIN = re.compile(r"[ \n]?\S+")

#: Stands between pieces that are encoded together; plain pieces don't hold it.
_BREAK = "\t"
_CACHED_BYTES = 160 << 20


class Pieces:
    """Ids of texts as little-endian 32-bit integers; ids of pieces are remembered up to a size."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.room = _CACHED_BYTES
        self.break_id, = self._ids([_BREAK])[0]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<i4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode(self, pieces: set[str]) -> dict[str, bytes]:
        plain = list(filter(PLAIN.fullmatch, pieces))
        others = list(pieces.difference(plain))
        found = {p: ids.tobytes() for p, ids in zip(others, self._ids(others))}
        ids, = self._ids([_BREAK.join(plain)])
        ends = 4 * np.append(np.flatnonzero(ids == self.break_id), len(ids))
        data, start = ids.tobytes(), 0
        for piece, end in zip(plain, ends.tolist()):
            found[piece] = data[start:end]
            start = end + 4
        return found

    @staticmethod
    def _cut(text: str) -> list[str]:
        """The first piece, and the others without the space before them."""
        return CUT.split(text) if TWO_SPACES.search(text) else text.replace("\n", " \n").split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = list(map(self._cut, texts))
        found = [list(map(self.known.get, pieces[1:])) for pieces in cut]
        new = {p for pieces, ids in zip(cut, found) for p, i in zip(pieces[1:], ids) if i is None}
        whole = {p: p if p[:1] == "\n" else " " + p for p in new}
        encoded = self._encode({*whole.values(), *(pieces[0] for pieces in cut)})
        ids_of = {p: encoded[w] for p, w in whole.items()}
        if self.room > 0:  # common pieces come early, so what is known stays
            self.known.update(ids_of)
            self.room -= sum(len(p) + len(i) + 150 for p, i in ids_of.items())
        return [b"".join([encoded[pieces[0]], *[ids_of[p] if i is None else i for p, i in zip(pieces[1:], ids)]])
                for pieces, ids in zip(cut, found)]


@lru_cache(maxsize=2)
def _pieces(path: str) -> Pieces:
    return Pieces(path)


def encode(texts: list[str], path: str, end_id: int) -> list[np.ndarray]:
    """Token ids of each text followed by ``end_id``."""
    end = np.array([end_id], "<i4").tobytes()
    return [np.frombuffer(ids + end, "<i4") for ids in _pieces(path).encode(texts)]


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = 0) -> str:
    """Encode every text with the tokenizer file and write ORC files in ascending id order.

    Null and empty texts hold ``end_id`` alone. Rows that share an id follow
    each other in the order of their texts; rows without an id come first.
    ``tokenizer`` is the path of a byte-level tokenizer file that executors can read.
    """
    rows = (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .repartitionByRange("id").sortWithinPartitions("id", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in slices(batches, 4 << 20):
            encoded = encode(batch.column(1).to_pylist(), tokenizer, end_id)
            sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
            ends = np.cumsum(sizes)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                             pa.array(np.concatenate([np.empty(0, "<i4"), *encoded])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(sizes), part), pa.int32()), batch.column(0),
                 pa.array(start + ends - sizes), pa.array(sizes), lists],
                names=["part", "doc_id", "part_start", "n_tokens", "ids"])
            start += int(sizes.sum())

    with small_batches(docs.sparkSession):
        rows.mapInArrow(run, SCHEMA).write.options(**ORC_OPTIONS).orc(folder)
    return folder


def read_tokens(spark, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) from the files; start counts the ids of all documents before."""
    tokens = spark.read.schema(SCHEMA).orc(folder)
    parts = tokens.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return (tokens.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"))


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Files are read once they are written. Python processes outlive their tasks, and what
    # they remember for encoding would be missing in the steps that follow.
    _pieces.cache_clear()
    for batch in batches:
        ids = batch.column(3)
        values, cuts = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                         names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_digests(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): the ids' checksum as 32-bit little-endian integers."""
    return (tokens.select("doc_id", "start", "n_tokens", "ids")
            .mapInArrow(_digested, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def stored_tokens(docs: DataFrame, tokenizer: str, **options) -> DataFrame:
    """Write the token files to a new run folder and describe each document from them."""
    spark = docs.sparkSession
    folder = write_tokens(docs, run_folder(spark, "tokens"), tokenizer, **options)
    return token_digests(read_tokens(spark, folder))
