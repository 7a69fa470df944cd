"""Quality rules judged per document and per host.

A document that is too short or mostly repeats itself fails outright. Two
softer signs, many markup symbols and many repeated lines, are common on some
good hosts too, so they only count against a document when its host fails
often: failures are summed per host, each host's rate is shrunk towards the
corpus by a beta prior fitted to all hosts, and the verdict is joined back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.texts import stored

MEASURES = ("id long, host string, n_words long, word_chars long, n_symbols long, "
            "n_lines long, n_dup_lines long, n_repeat_words long")
SYMBOLS = b"#*$%&|<>"
#: White space and UTF-8 continuation bytes: what is left has one byte per code point of a word.
NOT_COUNTED = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))


def repeated_window_words(words: list[bytes], size: int = 5) -> int:
    """How many words lie in a window of ``size`` words that occurs twice or more."""
    if len(words) <= size:
        return 0
    last_seen = {w: i for i, w in enumerate(words)}
    if len(last_seen) == len(words):
        return 0
    ids = np.fromiter(map(last_seen.__getitem__, words), np.uint64, len(words))
    n = len(words) - size + 1
    windows = np.zeros(n, np.uint64)
    for j in range(size):
        windows = (windows ^ (windows >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + ids[j:j + n]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    edge = np.zeros(len(words) + 1, np.int64)
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    starts = np.flatnonzero(repeated)
    edge[starts] += 1
    np.subtract.at(edge, starts + size, 1)
    return int((np.cumsum(edge) > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The seven counts of ``MEASURES`` for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, NOT_COUNTED)),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_window_words(words))


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.array([measure(t) for t in batch.column(2).to_pylist()], np.int64).reshape(-1, 6)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *(pa.array(c) for c in counts.T)],
            names=[field.split()[0] for field in MEASURES.split(", ")])


def host_rates(judged: DataFrame) -> DataFrame:
    """(host, failure_rate): each host's rate of failures under an empirical beta prior.

    The prior's mean is the corpus rate; its weight comes from how much the
    hosts' rates vary beyond what their sizes explain (method of moments), and
    is between 1 and 1000 documents.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    total, bad, k, squares, sizes = hosts.agg(
        F.sum("n"), F.sum("bad"), F.count("*"),
        F.sum(F.col("bad") * F.col("bad") / F.col("n")), F.sum(F.col("n") * F.col("n"))).first()
    mean = bad / total if total else 0.0
    noise = mean * (1 - mean)
    between = 0.0
    if k and k > 1 and noise > 0:
        spread = squares - total * mean * mean
        between = (spread - (k - 1) * noise) / max(total - sizes / total, 1e-9)
    weight = min(max(noise / between - 1, 1.0), 1000.0) if between > 0 else 1000.0
    return hosts.select("host", ((F.col("bad") + mean * weight) / (F.col("n") + weight)).alias("failure_rate"))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     host_col: str = "source", min_words: int = 10, max_repeat_percent: int = 20,
                     soft_rate: float = 0.05) -> DataFrame:
    """One row per document: its counts, ``base_failed``, its host's rate and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated five-word windows. A document
    with three symbols for every ten words, or with half of its lines repeated,
    is rejected as well where its host's shrunk failure rate exceeds
    ``soft_rate``. Null and empty texts have no words and fail; documents
    without a host are judged as one host; repeated rows are judged
    separately; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    base: Column = ((F.col("n_words") < min_words)
                    | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    soft: Column = ((10 * F.col("n_symbols") > 3 * F.col("n_words"))
                    | (2 * F.col("n_dup_lines") > F.col("n_lines")))
    judged = stored(rows.mapInArrow(_measure_batches, MEASURES)
                    .withColumn("base_failed", base).withColumn("failed", base | soft), "quality")
    return (judged.join(host_rates(judged), "host", "left")
            .withColumn("kept", ~F.col("base_failed") & ~(F.col("failed") & (F.col("failure_rate") > soft_rate)))
            .select("id", *judged.columns[2:], "host", "failure_rate", "kept"))


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", **rules) -> DataFrame:
    """The documents that pass, with all their columns; rows without an id are left out.

    A repeated id is kept only if all of its rows pass.
    """
    rejected = quality_verdicts(docs, id_col, **rules).where(~F.col("kept")).select(F.col("id").alias(id_col))
    return docs.where(F.col(id_col).isNotNull()).join(rejected, id_col, "left_anti")
