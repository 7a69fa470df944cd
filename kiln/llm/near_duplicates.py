"""Groups of near-duplicate documents, by MinHash and exact comparison.

A document is the set of its word shingles. Texts with equal sets form one
class. Many universal hash minima per class, cut into bands, bring similar
classes into common buckets; whatever shares a bucket is compared on the full
sets, and the links found are closed into components.

Comparing all members of a bucket would grow with the square of a group of
copies. Instead every class is compared with the pivot of each of its buckets, a class
near the middle of its group. That joins up nearly all of a group. Two classes it leaves in
different components can only be linked if they differ from the pivot in the same
shingles, and in enough of them, so only such pairs are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.components import connected_components
from kiln.llm.texts import ASCII_LOWER, id_and_text, stored

#: With 36 bands of 6 minima, two sets of similarity 0.8 miss each other once in 50,000 times.
BANDS, ROWS = 36, 6
_MIX = np.uint64(0x9E3779B97F4A7C15)
_CACHED_WORDS = 200_000


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < _CACHED_WORDS:
            self[word] = value
        return value


def _fold(parts: list[np.ndarray]) -> np.ndarray:
    """One 64-bit hash per position from the values there, order included."""
    out = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        out = (out ^ (out >> np.uint64(29))) * _MIX + part
    return (out ^ (out >> np.uint64(32))) * _MIX


def shingle_set(text: bytes, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; a shorter text is one shingle."""
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    n = len(words) - size + 1
    return np.unique(_fold([values[i:i + n] for i in range(size)]))


def minima(shingles: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least value of each universal hash a * x + b over the set."""
    best = np.full(len(a), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 1024):
        values = shingles[i:i + 1024][None, :] * a[:, None]
        values += b[:, None]
        np.minimum(best, values.min(axis=1), out=best)
    return best


def sketches(docs: DataFrame, shingle: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(id, n, f, g, bands): set size, 128-bit fingerprint of the set and band keys."""
    draw = np.random.default_rng(1)
    a = draw.integers(0, 2**63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    b = draw.integers(0, 2**63, bands * rows, np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            ids = batch.column(0).to_pylist()
            n, prints, keys = [], [], []
            for key, text in zip(ids, batch.column(1).to_pylist(), strict=True):
                found = shingle_set(text, shingle, hashes)
                n.append(len(found))
                if len(found):
                    prints.append(np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), np.int64))
                    least = minima(found, a, b).reshape(bands, rows).T
                    keys.append(_fold([np.arange(bands, dtype=np.uint64), *least]).view(np.int64))
                else:  # an empty set equals no other: it is told apart by its id
                    prints.append(np.array([key or 0, 0], np.int64))
                    keys.append(np.empty(0, np.int64))
            f, g = np.array(prints, np.int64).reshape(-1, 2).T
            offsets = np.cumsum([0, *map(len, keys)])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                             pa.array(np.concatenate([np.empty(0, np.int64), *keys])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(f),
                                              pa.array(g), lists], names=["id", "n", "f", "g", "bands"])

    return docs.mapInArrow(run, "id long, n long, f long, g long, bands array<long>")


def shingle_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """(id, shingles binary): each document's full set, as sorted 64-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(t, shingle, hashes).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())],
                                             names=["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles binary")


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, x, y): the pairs with both shingle sets."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")


def linked_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have at least ``percent`` of their union in common."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                both = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), True))
                linked.append(100 * both >= percent * ((len(x) + len(y)) // 8 - both))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return _with_sets(pairs, sets).mapInArrow(compare, "a long, b long")


def leading_differences(x: np.ndarray, pivot: np.ndarray, percent: int) -> tuple[bool, int, np.ndarray]:
    """Whether a set is linked with its pivot, in how many shingles they differ, and the first of these.

    Sets x and y with differences Dx and Dy from the pivot are linked when
    |Dx| + |Dy| - 2 |Dx & Dy| <= r (|x| + |y|), where r = (100 - percent) / (100 + percent). So
    they share at least some number of differences, and then also one of the first ones in any
    fixed order. Shingles that the pivot lacks come first, since few others have them. For a set
    linked with the pivot only partners that aren't are of interest.
    """
    added, removed = np.setdiff1d(x, pivot, True), np.setdiff1d(pivot, x, True)
    n, m, d = len(x), len(pivot), len(added) + len(removed)
    both, r = n - len(added), (100 - percent) / (100 + percent)
    linked = 100 * both >= percent * (n + m - both)
    if linked:
        shared = (d - (n - m) * r) / 2
    else:
        least = max(1, d - n * r * (1 + 100 / percent))  # a partner has so many differences at least
        shared = (d + least * (1 - r) - (n + m) * r) / 2
    count = d - max(1, math.ceil(shared - 1e-6)) + 1
    return linked, d, np.concatenate([added, removed])[:max(count, 0)]


def compared_with_pivots(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b, linked, n, d, first) of each pair of a set a and a pivot b: see :func:`leading_differences`."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                found.append((len(x) // 8, *leading_differences(np.frombuffer(x, np.uint64),
                                                                np.frombuffer(y, np.uint64), percent)))
            n, linked, d, first = zip(*found) if found else ((), (), (), ())
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, first)]), pa.int32()),
                                             pa.array(np.concatenate([np.empty(0, np.uint64), *first]).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(linked, pa.bool_()), pa.array(n, pa.int64()), pa.array(d, pa.int64()),
                 lists], names=["a", "b", "linked", "n", "d", "first"])

    return _with_sets(pairs, sets).mapInArrow(compare, "a long, b long, linked boolean, n long, d long, first array<long>")


def pairs_left_open(star: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) in different components that may still be linked, judged by their differences from a pivot."""
    placed = star.join(found.withColumnRenamed("node", "a"), "a", "left").withColumn("c", F.coalesce("component", "a"))
    split = placed.groupBy("b").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low < high")
    one = stored(placed.join(split.select("b"), "b").select(
        F.col("b").alias("pivot"), "a", "n", "d", "c", F.posexplode("first").alias("at", "shingle")), "differences")
    other = one.withColumnsRenamed({"a": "b", "n": "m", "d": "e", "c": "component", "at": "place"})
    return one.join(other, ["pivot", "shingle"]).where(
        f"c < component and 100 * least(n, m) >= {percent} * greatest(n, m) and 2 * least(d - at, e - place) * "
        f"{100 + percent} >= (d + e) * {100 + percent} - (n + m) * {100 - percent}").select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) of every document.

    Two documents are linked when the intersection of their shingle sets is at
    least ``percent`` of the union; a component is named by its least id.
    Words are lower-cased (A-Z only). Null and empty texts have no shingles
    and are linked with nothing; texts shorter than a shingle are one shingle.
    Rows without an id are left out; rows that share an id count as one node.
    """
    rows = id_and_text(docs, id_col, text_col).where("id is not null")
    sketch = stored(sketches(rows, shingle), "sketches")
    classes = sketch.groupBy("f", "g").agg(F.min("id").alias("a"), F.count("*").alias("copies"))
    repeated = classes.where("copies > 1").select("f", "g", F.col("a").alias("first"))
    first = sketch.join(repeated, ["f", "g"], "left").where("first is null or first = id")

    keys = first.select(F.col("id").alias("a"), F.explode("bands").alias("key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(keys.join(sizes, "key").select("key", "a", "size"), "buckets")
    sets = stored(shingle_sets(rows.join(members.select(F.col("a").alias("id")).distinct(), "id", "left_semi"),
                               shingle), "shingle-sets")

    # The class whose buckets are the fullest has most in common with the others.
    middle = members.groupBy("a").agg(F.sum("size").alias("company"))
    pivots = members.join(middle, "a").groupBy("key").agg(F.max_by("a", F.struct("company", -F.col("a"))).alias("b"))
    to_pivot = members.join(pivots, "key").where("a <> b").select("a", "b").distinct()
    star = stored(compared_with_pivots(to_pivot, sets, percent), "stars-of-pivots")
    links = star.where("linked").select("a", "b")
    rest = pairs_left_open(star, connected_components(links), percent)
    found = connected_components(links.unionByName(linked_pairs(rest, sets, percent)))

    return (sketch.select("id", F.col("n").alias("n_shingles"), "f", "g").join(repeated, ["f", "g"], "left")
            .withColumn("node", F.coalesce("first", "id")).join(found, "node", "left")
            .select("id", "n_shingles", F.coalesce("component", "node").alias("component_id")))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents whose id names their group, with all their columns.

    Of rows with the same id and text one is kept; different texts under one id all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, **options)
    removed = groups.where("id <> component_id").select(F.col("id").alias(id_col)).distinct()
    return (docs.where(F.col(id_col).isNotNull()).join(removed, id_col, "left_anti")
            .dropDuplicates([id_col, text_col]))
