"""A hashed maximum-entropy language model, trained and applied on Spark.

The commonest words fall into classes by frequency; all others form one more
class. A word's probability is that of its class times that of the word within
its class, both softmax layers over hashed features: the word before, the one
before that (skip), and the two together. Words of the last class are the
leaves of a binary tree, placed by hash, and each turn on the way to a word
depends on the words before it as well. The tree grows with the vocabulary, so
that a leaf holds a few words, which are told apart by their smoothed counts.
Every word has a probability, also unseen ones.

Training is rounds of distributed gradient descent: every partition starts
from the same weights, makes steps over its own share of the texts, and the
changes are averaged.
"""

from __future__ import annotations

import copy
import itertools
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.texts import ASCII_LOWER, crc_of_id, id_and_text, slices, stored

#: Stands for the end of a text; no word contains white space.
END = b"\n"
CLASSES, MEMBERS = 32, 32
CLASS_ROWS, MEMBER_ROWS = 1 << 12, 1 << 13
#: Most words that every task knows. Rarer ones are looked up by a join.
COMMON = 200_000
BLOCK = 4096
#: Rarer words per leaf of the tree, on average.
LEAF_WORDS = 16
_PARTIAL_WORDS = 500_000


def tokens(text: bytes) -> list[bytes]:
    return [*text.translate(ASCII_LOWER).split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, c) over all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()),
                                               pa.array(list(counts.values()), pa.int64())], names=["word", "c"])
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(1).to_pylist():
                counts.update(tokens(text))
                if len(counts) > _PARTIAL_WORDS:
                    yield flushed()
                    counts.clear()
        yield flushed()

    return texts.mapInArrow(run, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def common_words(counts: DataFrame, most: int = COMMON) -> DataFrame:
    """The (word, c) above the least count that at most ``most`` words reach.

    Counts are told apart to an eighth of a power of two, so a few hundred sums find the bound.
    """
    level = F.floor(8 * F.log2("c"))
    sizes = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    reached = itertools.accumulate(r["count"] for r in sizes)
    levels = [r["level"] for r, n in zip(sizes, reached, strict=True) if n <= most]
    return counts.where(level >= min(levels)) if levels else counts.limit(0)


def tree_depth(distinct: int) -> int:
    """Turns from the root of the tree to a leaf, for so many distinct words."""
    return max(0, (distinct - CLASSES * MEMBERS) // LEAF_WORDS).bit_length()


def leaf_masses(counts: DataFrame, depth: int) -> np.ndarray:
    """Smoothed count of all words by leaf, the first ``depth`` bits of their crc32."""
    leaf = F.shiftright(F.crc32("word"), 32 - depth)
    found = counts.groupBy(leaf.alias("leaf")).agg(F.sum(F.col("c") + 0.5).alias("mass")).toPandas()
    masses = np.zeros(1 << depth)
    masses[found["leaf"].to_numpy(np.int64)] = found["mass"]
    return masses


@dataclass
class Model:
    """Counts of the common words, and the weights of both layers and of the tree.

    ``masses`` has the smoothed count of all words by leaf.
    """

    ranks: dict[bytes, int]
    counts: np.ndarray
    total: int
    distinct: int
    masses: np.ndarray
    classes: np.ndarray = field(init=False)
    members: np.ndarray = field(init=False)
    turns: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.head = min(CLASSES * MEMBERS, len(self.counts))
        padded = np.zeros(CLASSES * MEMBERS)
        padded[:self.head] = self.counts[:self.head]
        grid = padded.reshape(CLASSES, MEMBERS)
        rest = self.total - padded.sum()
        # Without context both layers give the plain frequencies; empty places get no probability.
        with np.errstate(divide="ignore"):
            self.class_bias = np.log(np.append(grid.sum(axis=1), rest + 0.5 * (self.distinct - self.head + 1)))
            self.member_bias = np.log(grid)
        self.class_bias = np.maximum(self.class_bias, -1e4).astype(np.float32)
        self.member_bias = np.maximum(self.member_bias, -1e4).astype(np.float32)
        self.depth = len(self.masses).bit_length() - 1
        self.crcs = np.fromiter(map(zlib.crc32, self.ranks), np.int64, len(self.ranks))
        # Each leaf has room for one unseen word; the words of the classes aren't in the tree.
        self.masses = self.masses + 0.5
        np.subtract.at(self.masses, self.crcs[:self.head] >> (32 - self.depth), self.counts[:self.head] + 0.5)
        self.turn_bias, level = np.zeros(len(self.masses), np.float32), self.masses
        while len(level) > 1:
            left, right = level.reshape(-1, 2).T
            level = left + right
            self.turn_bias[len(level):2 * len(level)] = np.log(right / left)
        # With every second level twice the weights: each part of the texts sends its own changes of them.
        self.turns = np.zeros(1 << 12 + self.depth // 2, np.float32)
        self.classes = np.zeros((CLASS_ROWS, CLASSES + 1), np.float32)
        self.members = np.zeros((MEMBER_ROWS, MEMBERS), np.float32)

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[bytes]]]:
        """(rank of every token, its crc32, where each text begins, tokens); rare words rank last."""
        words = [tokens(t) for t in texts]
        get, rare = self.ranks.get, len(self.counts)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ranks = np.fromiter(map(get, itertools.chain.from_iterable(words), itertools.repeat(rare)), np.int64, int(sizes.sum()))
        crcs = np.append(self.crcs, 0)[ranks]
        unknown = np.flatnonzero(ranks == rare)
        flat = list(itertools.chain.from_iterable(words)) if len(unknown) else []
        crcs[unknown] = [zlib.crc32(flat[i]) for i in unknown.tolist()]
        return ranks, crcs, np.cumsum(sizes) - sizes, words

    def contexts(self, crcs: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hashes of the three features of every position; text starts have their own."""
        padded = np.concatenate([[-1, -1], crcs]).astype(np.uint64)
        one, two = padded[1:-1].copy(), padded[:-2].copy()
        one[starts] = two[starts] = np.uint64(2**63)
        second = starts + 1
        two[second[second < len(crcs)]] = np.uint64(2**63)
        a, b = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
        return np.stack([(one + np.uint64(1)) * a, (two + np.uint64(2)) * b, (one * b + two + np.uint64(3)) * a]) \
            >> np.uint64(20)

    def run(self, ranks: np.ndarray, crcs: np.ndarray, starts: np.ndarray, rate: float = 0.0) -> np.ndarray:
        """Natural log-probability of each token, for words of the tree that of their leaf; learns if rate > 0."""
        context, out = self.contexts(crcs, starts), np.empty(len(ranks))
        for i in range(0, len(ranks), BLOCK):
            now, seen = ranks[i:i + BLOCK], context[:, i:i + BLOCK]
            group = np.minimum(now // MEMBERS, CLASSES)
            score = _layer(self.classes, self.class_bias, (seen % CLASS_ROWS).astype(np.int64), group, rate)
            inner = np.flatnonzero(now < self.head)
            own = group[inner]
            rows = (seen[:, inner] + own.astype(np.uint64) * np.uint64(0x27D4EB2F)) % MEMBER_ROWS
            score[inner] += _layer(self.members, self.member_bias[own], rows.astype(np.int64), now[inner] % MEMBERS, rate)
            outer = np.flatnonzero(now >= self.head)
            if self.depth and len(outer):
                score[outer] += self._descend(crcs[i:i + BLOCK][outer] >> (32 - self.depth), seen[0, outer], rate)
            out[i:i + BLOCK] = score
        return out

    def _descend(self, leaves: np.ndarray, before: np.ndarray, rate: float) -> np.ndarray:
        """Log-probability of the way to each leaf, given the word before; one gradient step if rate > 0."""
        steps = np.arange(self.depth, 0, -1)[:, None]
        nodes = (leaves | 1 << self.depth) >> steps
        right = (leaves >> (steps - 1) & 1).astype(np.float32)
        salt = nodes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        salt ^= before
        salt *= np.uint64(0xC2B2AE3D27D4EB4F)
        places = (salt >> np.uint64(32) & np.uint64(len(self.turns) - 1)).astype(np.int64)  # a power of two
        chance = 1 / (1 + np.exp(-self.turn_bias.take(nodes) - self.turns.take(places)))
        if rate:
            np.add.at(self.turns, places.ravel(), (rate * (right - chance)).ravel())
        return np.log(np.maximum(np.abs(1 - right - chance), 1e-30)).sum(axis=0, dtype=np.float64)


def _widest(logits: np.ndarray) -> np.ndarray:
    """The greatest value of every row, by halves: many short rows are slow to go through one by one."""
    while (width := logits.shape[1]) > 1:
        half = (width + 1) // 2
        logits = np.maximum(logits[:, :half], logits[:, width - half:])
    return logits[:, 0]


def _summed(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct rows, how often each occurs, sum of its values).

    Most rows occur once or twice, which is slow to sum row by row: their further values are added
    all at once. Only rows that occur more than eight times are summed one by one.
    """
    order = np.argsort(rows.astype(np.uint16), kind="stable")  # numbers so narrow are sorted in linear time
    ordered, width = rows[order], values.shape[1]
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    count = np.diff(np.append(first, len(rows)))
    place = np.repeat(np.where(count > 8, -1, np.arange(len(first))), count)
    place[first] = -1
    more = np.flatnonzero(place >= 0)
    sums = np.zeros((len(first), width), values.dtype)
    np.add.at(sums.reshape(-1), (place[more, None] * width + np.arange(width)).reshape(-1),
              values.take(order[more], axis=0).reshape(-1))
    sums += values.take(order[first], axis=0)
    often = np.flatnonzero(count > 8)
    if len(often):
        own = np.repeat(count > 8, count)
        sums[often] = np.add.reduceat(values.take(order[own], axis=0), np.cumsum(count[often]) - count[often])
    return ordered[first], count, sums


def _layer(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray, target: np.ndarray, rate: float) -> np.ndarray:
    """Log-softmax of the target given the active rows; one gradient step if rate > 0."""
    logits = weights.take(rows[0], axis=0)
    logits += bias
    part = np.empty_like(logits)  # taken once: fresh memory for every step costs more than the step
    for row in rows[1:]:
        logits += weights.take(row, axis=0, out=part, mode="clip")
    np.subtract(logits, _widest(logits)[:, None], out=logits)
    chosen, at = logits[np.arange(len(target)), target], np.arange(len(target))
    np.exp(logits, out=logits)
    norm = logits.sum(axis=1)
    if rate and len(target):
        logits /= -norm[:, None]
        logits[at, target] += 1
        for row in rows:
            distinct, count, change = _summed(logits, row)
            weights[distinct] += rate * change / np.sqrt(count)[:, None]
    return (chosen - np.log(norm)).astype(np.float64)


def _trained_round(texts: DataFrame, model: Model, rate: float) -> None:
    """One pass over ``texts``: steps in every partition, then the mean change by row."""
    width = CLASSES + 1
    shared = texts.sparkSession.sparkContext.broadcast(model)
    names = [f"w{i}" for i in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value
        own = copy.copy(start)
        own.classes, own.members, own.turns = start.classes.copy(), start.members.copy(), start.turns.copy()
        for batch in slices(batches):
            ranks, crcs, begins, _ = own.read(batch.column(1).to_pylist())
            if len(ranks):
                own.run(ranks, crcs, begins, rate)
        narrow = np.vstack([own.members - start.members, (own.turns - start.turns).reshape(-1, MEMBERS)])
        change = np.vstack([own.classes - start.classes, np.pad(narrow, ((0, 0), (0, width - MEMBERS)))])
        moved = np.flatnonzero(change.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(moved), *(pa.array(c) for c in change[moved].T.copy())],
                                         names=["row", *names])

    schema = "row long, " + ", ".join(f"{n} float" for n in names)
    # Rows that few partitions touched move by the mean over those that did.
    mean = texts.mapInArrow(run, schema).groupBy("row").agg(
        *(F.avg(n).cast("float").alias(n) for n in names)).toPandas()
    rows, change = mean["row"].to_numpy(), mean[names].to_numpy(np.float32)
    first = 0
    for weights in (model.classes, model.members, model.turns.reshape(-1, MEMBERS)):
        own = (rows >= first) & (rows < first + len(weights))
        weights[rows[own] - first] += change[own, :weights.shape[1]]
        first += len(weights)
    shared.unpersist()


def train(texts: DataFrame, rounds: int = 2, rate: float = 0.05) -> tuple[Model, DataFrame]:
    """The model and the table of all word counts, from (id, text binary).

    Every text is used once: each round takes its own part of them.
    """
    counts = stored(word_counts(texts), "word-counts")
    total, distinct = counts.agg(F.sum("c"), F.count("*")).first()
    common = common_words(counts).toPandas().sort_values(["c", "word"], ascending=[False, True])
    model = Model({bytes(w): i for i, w in enumerate(common["word"])}, common["c"].to_numpy(np.float64),
                  total or 0, distinct, leaf_masses(counts, tree_depth(distinct)))
    for i in range(rounds if total else 0):
        part = F.pmod(F.xxhash64("id", "text"), F.lit(rounds)) == i
        _trained_round(texts.where(part), model, rate)
    return model, counts


def language_scores(docs: DataFrame, training: Column | None = None, id_col: str = "doc_id",
                    text_col: str = "text", **options) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of every whole text.

    The model learns from the rows where ``training`` holds (all by default; a
    condition on column ``id``). Scores are log10 probabilities: ``base_score``
    under smoothed word frequencies, ``score`` under the model. A null or empty
    text is its end token alone. Rows that share an id are scored as one.
    """
    texts = id_and_text(docs, id_col, text_col)
    model, counts = train(texts.where(training) if training is not None else texts, **options)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        rare, own = len(model.counts), np.append(np.log10(model.counts + 0.5), 0.0)
        base_norm = np.log10(model.total + 0.5 * (model.distinct + 1))
        leaf_norms = np.log10(model.masses)
        for batch in slices(batches):
            ids = batch.column(0).to_pylist()
            ranks, crcs, starts, words = model.read(batch.column(1).to_pylist())
            base = own[ranks] - base_norm
            share = own[ranks] - leaf_norms[crcs >> (32 - model.depth)]
            score = model.run(ranks, crcs, starts) / np.log(10) + np.where(ranks >= model.head, share, 0.0)
            sums = [np.add.reduceat(x, starts) for x in (base, score)]
            sizes = np.diff(np.append(starts, len(ranks)))
            known = np.add.reduceat((ranks < rare).astype(np.int64), starts)
            # A line of its own for every document, keyed by what no word can be, and one per rare word.
            keys, names, times = [], [], []
            for key, text, at, size in zip(ids, words, starts.tolist(), sizes.tolist(), strict=True):
                found = Counter(text[i] for i in np.flatnonzero(ranks[at:at + size] == rare).tolist())
                keys += [key] * len(found)
                names += found
                times += found.values()
            none = np.zeros(len(keys))
            yield pa.RecordBatch.from_arrays(
                [pa.array([*ids, *keys], pa.int64()),
                 pa.array([*(b" %d" % (i or 0) for i in ids), *names], pa.binary()),
                 pa.array(np.concatenate([np.zeros(len(ids), np.int64), np.array(times, np.int64)])),
                 *(pa.array(np.concatenate([x, none.astype(x.dtype)])) for x in (sizes, known, *sums))],
                names=["id", "word", "times", "n_tokens", "n_known", "base", "score"])

    lines = texts.mapInArrow(run, "id long, word binary, times long, n_tokens long, n_known long, base double, "
                                  "score double")
    own = F.col("times") * F.log10(F.coalesce("c", F.lit(0)) + F.lit(0.5))
    return (lines.join(counts, "word", "left").groupBy("id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        F.sum(F.col("base") + own).alias("base_score"), F.sum(F.col("score") + own).alias("score")))


def held_out(id_col: str = "id") -> Column:
    """A fifth of the ids, chosen by hash, that a model doesn't learn from."""
    return F.pmod(crc_of_id(id_col), F.lit(5)) == 1
