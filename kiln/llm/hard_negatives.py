"""Hard negatives for contrastive training, found by threshold joins.

Anchors are compared with every vector in blocks of bounded size. A block is an
index that leaves out the last dimensions of each anchor, those whose norm can't
lift a score to the threshold. Scores are summed over the indexed dimensions, pairs
that the norms of the rest can't save are dropped, and the others are finished
exactly. Thresholds start high and fall until every window of scores is full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.texts import stored
from kiln.session import run_folder

FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

_BLOCK_BYTES = 32 << 20
_PAIRS = 1 << 21  # scores held at once
_EXACT = 2.0**52  # integers up to here are exact in floating point


def integer_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", scale: int = 256) -> DataFrame:
    """(id, label, v): components times ``scale``, rounded down to whole numbers.

    Left out: rows without id, label or vector, those with a null or non-finite
    component, and those so long that a score wouldn't be exact.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    return (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite)
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                    whole.alias("v")).where(square < _EXACT))


def as_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """One row per list, cut or filled with zeros to ``width``."""
    sizes = np.diff(lists.offsets.to_numpy())
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width))
    fits = column < width
    out[row[fits], column[fits]] = lists.flatten().to_numpy()[fits]
    return out


class AnchorIndex:
    """A block of anchors with windows of scores to fill, ``k`` finds each.

    ``low`` and ``high`` hold the bounds of each anchor's windows, one column per
    window; a window of an anchor that has fewer is closed by low > high.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
                 same_label: bool, k: int) -> None:
        self.order = np.argsort(-(vectors**2).sum(axis=0), kind="stable")  # strongest dimensions first
        self.ids, self.labels, self.same_label, self.k = ids, labels, same_label, k
        self.vectors, self.low, self.high = vectors[:, self.order], low, high
        suffix = np.sqrt(np.cumsum((self.vectors**2)[:, ::-1], axis=1)[:, ::-1])
        self.suffix = np.hstack([suffix, np.zeros((len(ids), 1))])

    def start(self, longest: float) -> None:
        """Empty windows, and the index for vectors of about length ``longest``."""
        open_high = np.where(self.low <= self.high, self.high, -np.inf).max(axis=1, initial=-np.inf)
        self.top = np.minimum(open_high, self.suffix[:, 0] * longest)
        self.cut = (self.suffix * longest >= np.maximum(self.top, 0)[:, None] / 2).sum(axis=1)
        self.cut = np.minimum(self.cut, self.vectors.shape[1])
        indexed = np.arange(self.vectors.shape[1]) < self.cut[:, None]
        self.index = np.where(indexed, self.vectors, 0)[:, :max(self.cut.max(initial=0), 1)]
        self.rest = self.suffix[np.arange(len(self.ids)), self.cut]
        self.found = [np.empty(0, np.int64) for _ in range(3)]  # window, score, id
        self.least = self.low.astype(float)

    def keep(self, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Add pairs to the windows they fall in and keep the first ``k`` of each."""
        pair, window = np.nonzero((score[:, None] >= self.least[anchor]) & (score[:, None] <= self.high[anchor]))
        new = (anchor[pair] * self.low.shape[1] + window, score[pair].astype(np.int64), ids[pair])
        window, score, ids = (np.concatenate(both) for both in zip(self.found, new))
        order = np.lexsort((ids, -score, window))
        window, score, ids = window[order], score[order], ids[order]
        starts = np.flatnonzero(np.append(True, window[1:] != window[:-1])) if len(window) else np.empty(0, int)
        place = np.arange(len(window)) - np.repeat(starts, np.diff(np.append(starts, len(window))))
        first = place < self.k
        self.found = [window[first], score[first], ids[first]]
        full = place == self.k - 1
        self.least.flat[window[full]] = score[full]

    def search(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Take what these vectors add to the windows."""
        vectors = vectors[:, self.order]
        squares = np.cumsum((vectors**2)[:, ::-1], axis=1)[:, ::-1]
        suffix = np.hstack([np.sqrt(squares), np.zeros((len(ids), 1))])
        reach = vectors[:, :self.index.shape[1]] @ self.index.T
        reach += suffix[:, self.cut] * self.rest + 0.5  # scores are whole numbers
        fits = (labels[:, None] == self.labels) == self.same_label
        reach[~fits | (ids[:, None] == self.ids)] = -np.inf
        level = np.minimum(self.top, reach.max(axis=0, initial=-np.inf))
        for step in range(5):
            least = np.where(self.low <= self.high, self.least, np.inf).min(axis=1, initial=np.inf)
            # Half way down to what the windows need, the last time all the way.
            level = np.maximum(level - np.abs(level) / 8 * 2**step, least) if step < 4 else least
            row, anchor = np.nonzero((reach >= level) & (reach > -np.inf))
            if len(row) > reach.size // 16:
                score = (vectors @ self.vectors.T)[row, anchor]
            else:
                score = np.einsum("ij,ij->i", vectors[row], self.vectors[anchor])
            self.keep(anchor, score, ids[row])
            reach[row, anchor] = -np.inf


def _filled(points: DataFrame, index: AnchorIndex, positives: np.ndarray, scores: np.ndarray) -> DataFrame:
    """The first finds of every window over all ``points``, ranked from 1."""
    block, k = points.sparkSession.sparkContext.broadcast((index, positives, scores)), index.k

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, positives, scores = block.value
        size, started = max(1, _PAIRS // len(index.ids)), False
        for batch in batches:
            ids, labels = (batch.column(i).to_numpy() for i in range(2))
            vectors = as_matrix(batch.column(2), index.vectors.shape[1])
            if not started and len(ids):
                index.start(float(np.sqrt((vectors**2).sum(axis=1)).max()))
                started = True
            for a in range(0, len(ids), size):
                index.search(ids[a:a + size], labels[a:a + size], vectors[a:a + size])
        if started:
            window, score, ids = index.found
            anchor = window // index.low.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (index.ids[anchor], positives.flat[window], scores.flat[window], ids, score)],
                names=["anchor_id", "positive_id", "positive_score", "id", "score"])

    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return (points.select("id", "label", "v").mapInArrow(run, FOUND)
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   low_percent: int = 80, **columns) -> DataFrame:
    """Per anchor and positive, the best-scoring vectors of other labels just below the positive.

    Scores are inner products of whole-number vectors (:func:`integer_vectors`, which
    takes ``columns``); higher ones come first, ties by id. Positives are an
    anchor's first ``positives`` others of its label. Negatives score at least
    ``low_percent`` of the positive and at most as much; the first ``negatives`` are
    returned. Vectors of unequal size are compared over the dimensions they share. Anchors
    without positives, and positives without negatives, give no rows. ``is_anchor`` is a
    condition on column ``id``. Anchors go to the executors in blocks of 32 MB at most,
    and every block is compared with all vectors.
    """
    spark = vectors.sparkSession
    points = stored(integer_vectors(vectors, **columns), "vectors")
    anchors = points.where(is_anchor)
    count, width = anchors.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    blocks = -(-count * max(width, 1) * 8 // _BLOCK_BYTES)
    folder = run_folder(spark, "hard_negatives")
    for number in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).orderBy("id").toArrow().combine_chunks()
        if not block.num_rows:
            continue
        ids, labels = (block.column(i).to_numpy() for i in range(2))
        matrix = as_matrix(block.column(2).chunk(0), width)
        shape = (len(ids), 1)
        nearest = _filled(points, AnchorIndex(ids, labels, matrix, np.full(shape, -np.inf), np.full(shape, np.inf),
                                              True, positives), np.zeros(shape, np.int64), np.zeros(shape, np.int64))
        near = nearest.select("anchor_id", "rank", "id", "score").toArrow()
        row, place = np.searchsorted(ids, near.column(0).to_numpy()), near.column(1).to_numpy() - 1
        partner, score = np.zeros((2, len(ids), positives), np.int64)
        partner[row, place], score[row, place] = near.column(2).to_numpy(), near.column(3).to_numpy()
        low, high = np.full(score.shape, np.inf), np.full(score.shape, -np.inf)
        low[row, place] = -(-low_percent * score[row, place] // 100)
        high[row, place] = score[row, place]
        hard = _filled(points, AnchorIndex(ids, labels, matrix, low, high, False, negatives), partner, score)
        hard.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")).write.mode("append").parquet(folder)
    return spark.read.schema(RESULT).parquet(folder) if count else spark.createDataFrame([], RESULT)
