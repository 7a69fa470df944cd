"""A join that splits keys which hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_split(rows: DataFrame, lookup: DataFrame, key: str, how: str = "left", most: int = 1_000_000) -> DataFrame:
    """Join ``rows`` with ``lookup`` on ``key``; no more than about ``most`` rows of a key meet in one task.

    A key with more rows is dealt over several parts by the hash of its whole row, and its
    ``lookup`` rows are repeated for each part. ``how`` is left or inner. Only keys
    over the limit are broadcast: at most one for every ``most`` rows. Rows
    without a key never match. Columns other than the key must differ in name.
    """
    hot = (rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most)
           .select(key, F.ceil(F.col("_n") / most).cast("int").alias("_parts")))
    hot = F.broadcast(hot)
    parts = F.coalesce("_parts", F.lit(1))
    dealt = rows.join(hot, key, "left").withColumn("_part", F.pmod(F.xxhash64(*rows.columns), parts)).drop("_parts")
    copies = lookup.join(hot, key, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1))).drop("_parts")
    return dealt.join(copies, [key, "_part"], how).drop("_part")
