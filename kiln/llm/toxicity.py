"""Toxicity by compression distance.

Two zstandard dictionaries are made, one of words typical of toxic texts and
one of ordinary words. A word that compresses to fewer bytes with the toxic
dictionary than with the ordinary one looks toxic, and so do new compounds of
known parts. How many words of a text gain how many bytes is turned into a
probability by a logistic model, fitted on labelled texts that the
dictionaries have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.texts import ASCII_LOWER, id_and_text

#: Both dictionaries end with this text and every window starts with it: zstandard
#: stores very short input uncompressed, and with it no window is that short.
LEAD = b"0123456789 the quick brown fox jumps over the lazy dog 9876543210"
GAINS = (3, 4, 5, 6, 7)
_CACHED_WORDS = 1_000_000


def _words(text: bytes) -> list[bytes]:
    return text.translate(ASCII_LOWER).split()


def _grams(words: set[bytes], size: int = 5) -> set[bytes]:
    return {w[i:i + size] for w in (b" " + w + b" " for w in words) for i in range(len(w) - size + 1)}


def typical_words(toxic: list[bytes], ordinary: list[bytes], ratio: float = 40, least: int = 8) -> Counter:
    """Words of toxic texts with a part that is at least ``ratio`` times as common there."""
    seen, other = Counter(), Counter()
    for texts, counts in ((toxic, seen), (ordinary, other)):
        for text in texts:
            counts.update(_grams(set(_words(text))))
    parts = {g for g, c in seen.items()
             if c >= least and c * len(ordinary) > ratio * (other[g] + 0.5) * len(toxic)}
    words = Counter(w for text in toxic for w in _words(text))
    return Counter({w: c for w, c in words.items() if c >= 3 and not parts.isdisjoint(_grams({w}))})


def dictionary(words: Counter, size: int) -> bytes:
    """Dictionary content with the commonest words last, where matches cost least."""
    common = sorted(words, key=lambda w: (words[w], w))
    return (b" " + b" ".join(common) + b" ")[-size:] + LEAD


class Gains(dict):
    """Bytes that a word saves with the toxic dictionary over the ordinary one, remembered."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        self.by = [self._compressor(d) for d in (toxic, ordinary)]

    @staticmethod
    def _compressor(content: bytes) -> zstd.ZstdCompressor:
        options = zstd.ZstdCompressionParameters(
            window_log=17, hash_log=16, chain_log=16, search_log=5, min_match=3, target_length=16,
            strategy=zstd.STRATEGY_BTOPT, write_content_size=False, write_checksum=False, write_dict_id=False)
        made = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        made.precompute_compress(compression_params=options)
        return zstd.ZstdCompressor(compression_params=options, dict_data=made)

    def __missing__(self, word: bytes) -> int:
        toxic, ordinary = (len(c.compress(LEAD + b" " + word + b" ")) for c in self.by)
        if len(self) < _CACHED_WORDS:
            self[word] = ordinary - toxic
        return ordinary - toxic

    def features(self, text: bytes) -> list[float]:
        words = _words(text)
        gains = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return [1.0, *(float(np.log1p((gains >= g).sum())) for g in GAINS), float(np.log1p(len(words))),
                float(np.clip(gains.max(initial=0), 0, 10)) / 5]


@lru_cache(maxsize=1)
def _gains(toxic: bytes, ordinary: bytes) -> Gains:
    return Gains(toxic, ordinary)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    return w


def chosen_labels(labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic", toxic_rows: int = 2_000,
                  ordinary_rows: int = 5_000) -> DataFrame:
    """(id, label) of at most so many labelled ids of each kind, chosen by hash.

    Few enough to broadcast, so that only their texts leave the documents.
    """
    known = labels.select(id_col, label_col).where(F.col(id_col).isNotNull()).distinct()
    toxic, ordinary = (known.where(F.col(label_col) == label).orderBy(F.xxhash64(id_col), id_col).limit(rows)
                       for label, rows in ((1, toxic_rows), (0, ordinary_rows)))
    return toxic.unionByName(ordinary)


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          toxic_rows: int = 2_000, ordinary_rows: int = 5_000,
          longest: int = 20_000) -> tuple[bytes, bytes, np.ndarray]:
    """(toxic dictionary, ordinary dictionary, weights) from labelled texts.

    At most ``toxic_rows`` and ``ordinary_rows`` texts of up to ``longest``
    characters are used, chosen by hash, which bounds what reaches the driver.
    Two thirds make the dictionaries, the rest fits the weights.
    """
    parts: list[list[bytes]] = []
    for label, limit in ((1, toxic_rows), (0, ordinary_rows)):
        usable = labelled.where((F.col(label_col) == label) & (F.length(text_col) <= longest))
        rows = id_and_text(usable, id_col, text_col).orderBy(F.xxhash64("id", "text"), "id").limit(limit).collect()
        texts = [bytes(r["text"]) for r in rows]
        cut = 2 * len(texts) // 3
        parts += [texts[:cut], texts[cut:]]
    toxic, toxic_rest, ordinary, ordinary_rest = parts
    made = (dictionary(typical_words(toxic, ordinary), 8192),
            dictionary(Counter(w for t in ordinary for w in _words(t)), 65536))
    gains = Gains(*made)
    x = np.array([gains.features(t) for t in [*toxic_rest, *ordinary_rest]]).reshape(-1, len(GAINS) + 3)
    return *made, _logistic(x, np.array([1.0] * len(toxic_rest) + [0.0] * len(ordinary_rest)))


def toxicity_scores(docs: DataFrame, model: tuple[bytes, bytes, np.ndarray], id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, score) with the probability that each whole text is toxic.

    Null and empty texts get the score of a text without words. Rows are
    judged one by one: repeated rows give repeated results, null ids stay null.
    """
    toxic, ordinary, weights = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = _gains(toxic, ordinary)
        for batch in batches:
            x = np.array([gains.features(t) for t in batch.column(1).to_pylist()]).reshape(-1, len(weights))
            score = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["id", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "id long, score double")
