"""Small text helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import run_folder

#: Lower-cases A-Z and leaves every other byte alone; safe on UTF-8.
ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id long, text binary) of every row; a null text reads as empty.

    UTF-8 bytes rather than strings: ``bytes.split()`` then cuts words at the
    six ASCII white-space characters and nothing else.
    """
    return docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def with_ids(docs: DataFrame, id_col: str = "doc_id", by: tuple[str, ...] = ("text", "source")) -> DataFrame:
    """``docs`` where a row without an id gets one made from its columns ``by``.

    Such ids are 2**62 or more, so among near-duplicates the row with an id of its own is kept.
    """
    made = F.xxhash64(*by).bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    return docs.withColumn(id_col, F.coalesce(F.col(id_col), made))


def slices(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches of (id, text) so that a slice holds about ``size`` bytes of text.

    A batch has a fixed number of rows, however long they are; work that
    needs many times the memory of its text takes slices instead.
    """
    for batch in batches:
        start = held = 0
        for i, text in enumerate(batch.column(1)):
            held += text.as_buffer().size
            if held >= size:
                yield batch.slice(start, i + 1 - start)
                start, held = i + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Within this block, jobs send rows to Python in Arrow batches of about ``size`` at most.

    Each task holds a batch several times, in the JVM and in Python, and long rows make the
    batches of Spark's default settings large. A limit that the session sets itself stays.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    unset = spark.conf.get(key, None) is None
    if unset:
        spark.conf.set(key, size)
    try:
        yield
    finally:
        if unset:
            spark.conf.unset(key)


def crc_of_id(id_col: str | Column) -> Column:
    """crc32 of an id written as text, the key that splits rows into folds."""
    return F.crc32(F.col(id_col).cast("string") if isinstance(id_col, str) else id_col.cast("string"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Cuts the lineage, so that an executor lost later costs a re-read and not
    the work before it.
    """
    path = run_folder(df.sparkSession, purpose)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
