"""Hand rows to user code in bounded batches.

Each partition (one reading slice of the source) is cut into batches of at
most ``batch_size`` rows; only the last batch of a slice may be short and
no batch is empty. The batches stay inside the executors: user code runs
next to the data, and only one summary row per batch comes back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

BATCH_REPORT = StructType([StructField("batch_id", LongType(), False),
                           StructField("n", LongType(), False)])


def _rechunk(frames: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    pending: list[pd.DataFrame] = []
    held = 0
    for frame in frames:
        start = 0
        while start < len(frame):
            take = min(size - held, len(frame) - start)
            pending.append(frame.iloc[start:start + take])
            held += take
            start += take
            if held == size:
                yield pd.concat(pending, ignore_index=True)
                pending, held = [], 0
    if held:
        yield pd.concat(pending, ignore_index=True)


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], object] | None = None,
                batch_size: int = 100) -> DataFrame:
    """Apply ``fn`` to every batch of at most ``batch_size`` rows.

    Returns one row per batch: ``batch_id`` (the partition id in the high
    32 bits, the batch's ordinal within the partition below) and ``n``.
    ``fn`` may run again when Spark retries a task, so it must tolerate
    seeing a batch twice.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        ids, sizes = [], []
        for i, batch in enumerate(_rechunk(frames, batch_size)):
            if fn is not None:
                fn(batch)
            ids.append((part << 32) | i)
            sizes.append(len(batch))
        yield pd.DataFrame({"batch_id": pd.Series(ids, dtype="int64"),
                            "n": pd.Series(sizes, dtype="int64")})

    return df.mapInPandas(run, BATCH_REPORT)
