"""Training passages copied from benchmark items, also when edited.

Each item is cut into word n-grams. The ones that are rare in the corpus serve
as seeds: where a document holds a seed of an item, the words around it are
aligned with the item (Smith-Waterman), and the best alignment, as a share of
the item's own length, is its score. Rarity is judged per item, so an item
whose passage was copied very often keeps its seeds.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.texts import id_and_text, stored

#: Turns ASCII other than letters and digits into spaces.
_PLAIN = bytes(c if c >= 128 or chr(c) in string.ascii_letters + string.digits else 32 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Words in lower case, without punctuation."""
    return text.decode("utf-8", "replace").lower().encode().translate(_PLAIN).split()


#: Longer items are compared in equal sections of at most so many words, which bounds an alignment.
SECTION = 200


class Items:
    """A block of benchmark items, prepared for the search: small enough for every task to hold.

    ``words`` has the sections by number, ``item`` says which item each belongs to.
    """

    def __init__(self, rows: list[tuple[int, bytes]], n: int) -> None:
        self.n, self.vocabulary, self.words, self.item = n, {}, {}, []
        for item, text in rows:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in plain_words(text)]
            for section in np.array_split(np.array(ids, np.int64), -(-len(ids) // SECTION)) if ids else []:
                self.words[len(self.item)] = section
                self.item.append(item)
        self.places = defaultdict(list)  # n-gram -> (item, position)
        for item, ids in self.words.items():
            for at, gram in enumerate(self.grams(ids).tolist()):
                self.places[gram].append((item, at))
        self.sorted = np.array(sorted(self.places), np.int64)

    def grams(self, ids: np.ndarray) -> np.ndarray:
        """A number per n-gram, -1 where a word is in no item; a shorter item is one n-gram."""
        n = min(self.n, len(ids)) if len(ids) else self.n
        windows = len(ids) - n + 1
        if windows < 1:
            return np.empty(0, np.int64)
        key, known = np.zeros(windows, np.uint64), np.ones(windows, bool)
        for i in range(n):
            part = ids[i:i + windows]
            known &= part > 0
            key = (key ^ (key >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + part.astype(np.uint64)
        return np.where(known, (key >> np.uint64(2)).astype(np.int64), -1)

    def read(self, text: bytes) -> np.ndarray:
        """The text as numbers: a word's place in the items' vocabulary, 0 for others."""
        words = plain_words(text)
        get = self.vocabulary.get
        return np.fromiter((get(w, 0) for w in words), np.int64, len(words))

    def hits(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(n-gram, position) wherever the text holds an n-gram of an item."""
        grams = self.grams(ids)
        at = np.flatnonzero(grams >= 0)
        spot = np.minimum(np.searchsorted(self.sorted, grams[at]), len(self.sorted) - 1)
        at = at[self.sorted[spot] == grams[at]]
        return grams[at], at


def alignment(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: its share of the item's length, and where it lies in the text.

    A common word counts 1; a replaced, added or missing one costs 0.5.
    """
    cost, width = 0.5, len(text)
    steps = np.arange(width + 1) * cost
    row, start = np.zeros(width + 1), np.arange(width + 1)
    best, where = 0.0, (0, 0)
    for word in item:
        equal = np.where(text == word, 1.0, -cost)
        diagonal, above = row[:-1] + equal, row[1:] - cost
        from_left = np.concatenate([[0.0], np.maximum(diagonal, above)])
        origin = np.concatenate([[0], np.where(diagonal >= above, start[:-1], start[1:])])
        origin = np.where(from_left > 0, origin, np.arange(width + 1))
        from_left = np.maximum(from_left, 0.0)
        lifted = from_left + steps  # a gap in the text is a running maximum once its cost is added back
        peak = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == peak, np.arange(width + 1), 0))
        row, start = peak - steps, origin[source]
        top = int(row.argmax())
        if row[top] > best:
            best, where = float(row[top]), (int(start[top]), top)
    return best / len(item), *where


def _search_block(texts: DataFrame, items: Items, threshold: float, rare_share: float, min_words: int) -> DataFrame:
    """Leaks of one block of items."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, grams, places = [], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                gram, at = items.hits(items.read(text))
                ids.append(np.full(len(gram), key, np.int64))
                grams.append(gram)
                places.append(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in (ids, grams, places)], names=["id", "gram", "at"])

    hits = stored(texts.mapInArrow(find, "id long, gram long, at long"), "seed-hits")
    counts = {r["gram"]: r["count"] for r in hits.groupBy("gram").count().collect()}  # at most the items' n-grams
    seeds = defaultdict(list)
    for item, ids in items.words.items():
        own = items.grams(ids).tolist()
        limit = sorted(counts.get(g, 0) for g in own)[int(rare_share * (len(own) - 1))]
        for at, gram in enumerate(own):
            if counts.get(gram, 0) <= limit:
                seeds[gram].append((item, at))
    spark = texts.sparkSession
    rows = [(g, item, at) for g, found in seeds.items() if g in counts for item, at in found]
    table = spark.createDataFrame(rows, "gram long, item long, item_at long")
    # One place per document, item and stretch of text: seeds of one copy fall into the same or the next stretch.
    longest = max(map(len, items.words.values()))
    spots = (hits.join(F.broadcast(table), "gram")
             .select("id", "item", (F.col("at") - F.col("item_at")).alias("begin"))
             .groupBy("id", "item", F.floor(F.col("begin") / longest).alias("stretch"))
             .agg(F.min("begin").alias("first"), F.max("begin").alias("last")))
    wanted = spots.groupBy("id").agg(F.collect_list(F.struct("item", "first", "last")).alias("spots"))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text, spots in zip(batch["id"], batch["text"], batch["spots"], strict=True):
                ids, best = items.read(text), {}
                for spot in spots:
                    item = items.words[spot["item"]]
                    low = max(int(spot["first"]) - len(item) // 2, 0)
                    share, a, b = alignment(item, ids[low:int(spot["last"]) + 2 * len(item)])
                    name = items.item[spot["item"]]
                    enough = share * len(item) >= min_words or share == 1 and len(ids) == len(item)
                    if enough and share >= threshold and share > best.get(name, (0,))[0]:
                        best[name] = (share, low + a, low + b)
                out += [(key, item, *found) for item, found in best.items()]
            yield pd.DataFrame(out, columns=["id", "item_id", "score", "first_word", "end_word"])

    return texts.join(wanted, "id").select("id", "text", "spots").mapInPandas(
        align, "id long, item_id long, score double, first_word long, end_word long")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", n: int = 3, threshold: float = 0.5, rare_share: float = 0.75,
                    min_words: int = 7, block_words: int = 2_000_000) -> DataFrame:
    """(id, item_id, score, first_word, end_word) for each item found in a document.

    ``threshold`` is the least share of the item that an alignment must reach.
    Of an item longer than ``SECTION`` words, the best section counts.
    An alignment must also be worth ``min_words`` common words, as a few words in
    a row are ordinary language; a shorter item is found where it is the whole text.
    Items are searched in blocks of about ``block_words`` words, which bounds
    what each task holds. Null or empty texts and items match nothing; rows
    without an id are left out; repeated ids give a row for each copy.
    """
    texts = id_and_text(docs, id_col, text_col).where("id is not null")
    items = id_and_text(benchmark, item_col, text_col).where("id is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // (6 * block_words)))
    found = texts.sparkSession.createDataFrame(
        [], "id long, item_id long, score double, first_word long, end_word long")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        prepared = Items([(r["id"], bytes(r["text"])) for r in rows], n)
        if prepared.words:
            found = found.unionByName(_search_block(texts, prepared, threshold, rare_share, min_words))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = benchmark_leaks(docs, benchmark, id_col, **options).select(F.col("id").alias(id_col)).distinct()
    return docs.where(F.col(id_col).isNotNull()).join(leaks, id_col, "left_anti")
