"""Relational building blocks: token counts, equi-joins, keyed views,
ordered heads and consecutive indexes.

Every function takes and returns DataFrames; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.text import split_literal
from kiln.session import checkpoint_root

# Bits of monotonically_increasing_id() that hold the row number within a
# partition; the partition id sits above them.
_ROW_BITS = 33


def token_counts(df: DataFrame, column: str, sep: str = "|", *,
                 token_name: str = "genre", count_name: str = "num",
                 weight: str | None = None) -> DataFrame:
    """Count every piece of a ``sep``-delimited column over all rows.

    Empty pieces count ('' gives one empty token, 'A||B' one empty token
    between), NULL contributes nothing, and there is no trimming, case
    folding or per-row dedup. With ``weight`` each row counts that many
    times. The aggregation is partial on the map side, so only one row per
    (partition, token) is shuffled.
    """
    w = F.col(weight) if weight else F.lit(1)
    pieces = (df.where(F.col(column).isNotNull())
              .select(F.explode(split_literal(column, sep)).alias(token_name),
                      w.alias("_w")))
    return (pieces.groupBy(token_name)
            .agg(F.sum("_w").cast("long").alias(count_name)))


def joined_token_counts(facts: DataFrame, dims: DataFrame, key: str, column: str,
                        sep: str = "|", **names) -> DataFrame:
    """Token counts of ``dims[column]`` over the inner join facts ⋈ dims on ``key``.

    Each (fact row, dim row) pair with equal keys is one joined row, so
    repeats on either side multiply. Instead of shuffling either table by a
    possibly very skewed key, the facts are first reduced to one count per
    key and the dimension rows to one count per (key, value); partial
    aggregation absorbs hot keys on both sides. The reduced sides are joined
    and the tokens weighted by the product of the two counts. The result is
    identical to counting over the raw join.
    """
    per_key = (facts.where(F.col(key).isNotNull())
               .groupBy(key).agg(F.count(F.lit(1)).alias("_facts")))
    per_value = (dims.where(F.col(key).isNotNull() & F.col(column).isNotNull())
                 .groupBy(key, column).agg(F.count(F.lit(1)).alias("_dims")))
    joined = (per_key.join(per_value, key, "inner")
              .select(column, (F.col("_facts") * F.col("_dims")).alias("_pairs")))
    return token_counts(joined, column, sep, weight="_pairs", **names)


def join_keep_keys(left: DataFrame, right: DataFrame, key: str,
                   left_alias: str = "a", right_alias: str = "b") -> DataFrame:
    """Inner equi-join that keeps both sides' keys as ``a_<key>`` and ``b_<key>``.

    Keeping two columns with the same name would make the result impossible
    to write, so both are renamed.
    """
    l, r = left.alias(left_alias), right.alias(right_alias)
    keep = ([F.col(f"{left_alias}.{key}").alias(f"{left_alias}_{key}"),
             F.col(f"{right_alias}.{key}").alias(f"{right_alias}_{key}")]
            + [F.col(f"{left_alias}.{c}") for c in left.columns if c != key]
            + [F.col(f"{right_alias}.{c}") for c in right.columns if c != key])
    cond = F.col(f"{left_alias}.{key}") == F.col(f"{right_alias}.{key}")
    return l.join(r, cond, "inner").select(*keep)


def join_using(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Inner join on shared column names, exposing each side's keys."""
    keys = [key] if isinstance(key, str) else list(key)
    own = [side[k].alias(f"{name}_{k}") for k in keys for name, side in (("a", left), ("b", right))]
    return left.join(right, on=keys).select(*own, *[left[c] for c in left.columns if c not in keys],
                                            *[right[c] for c in right.columns if c not in keys])


def order_columns(df: DataFrame, order: Sequence[str | Column], nulls_first: bool = True
                  ) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return [c.asc_nulls_first() if nulls_first else c.asc_nulls_last() for c in cols]


def distinct_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per asserted key: the first row by ``order``.

    A grouped ``min_by`` over a struct of the ordering columns keeps the
    aggregation partial on the map side, so a key holding a large share of
    the rows is pre-reduced before the shuffle instead of sorted in one task.
    """
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*order)
    packed = F.struct(*[F.col(c) for c in others])
    out = (df.groupBy(*keys)
           .agg(F.min_by(packed, ordering).alias("_row")))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def head_rows(df: DataFrame, n: int, order: Sequence[str], *, pos_name: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order`` (NULLs first), numbered from 0.

    ``orderBy().limit(n)`` plans as a distributed top-k; numbering the at
    most ``n`` surviving rows is cheap.
    """
    ordered = order_columns(df, order)
    top = df.orderBy(*ordered).limit(n)
    w = Window.orderBy(*order_columns(top, order))
    return top.select((F.row_number().over(w) - 1).cast("int").alias(pos_name), *df.columns)


def with_consecutive_index(df: DataFrame, order: Sequence[str], *,
                           index_name: str = "index") -> DataFrame:
    """Add a gap-free 0-based position in ``order`` (NULLs first), distributed.

    A global row_number window would pull every row into one task. Instead
    the rows are range-sorted, each sorted partition numbers its own rows
    (``monotonically_increasing_id`` packs the partition id above the row
    number), the per-partition row counts are turned into offsets on a table
    with one row per partition, and each row adds its partition's offset.
    The sorted rows are checkpointed first so both passes see the same
    partitions, also when a task is retried. The input position of each row
    is the last sort key: identical rows are interchangeable, and without it
    a large group of copies would share one range partition.
    """
    checkpoint_root(df.sparkSession)
    ordered = order_columns(df, order) + [F.col("_in")]
    numbered = (df.withColumn("_in", F.monotonically_increasing_id()).orderBy(*ordered)
                .withColumn("_mid", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
                .withColumn("_local", F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1)))
    numbered = numbered.checkpoint(eager=True)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")
                          .rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    # One row per partition: a size that is bounded by the partition count.
    joined = numbered.join(F.broadcast(offsets), "_part")
    return joined.select(
        (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("long").alias(index_name),
        *df.columns)


def bag_difference(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Rows that occur more or less often in ``copy``, with ``in_source`` and ``in_copy``.

    Columns are matched by name. NULL equals NULL and differs from an empty text. Both
    tables are counted in one aggregate, so copies are reduced before the shuffle.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    rows = (source.withColumns({"in_source": one, "in_copy": none})
            .unionByName(copy.withColumns({"in_source": none, "in_copy": one})))
    counts = rows.groupBy(*source.columns).agg(F.sum("in_source").alias("in_source"), F.sum("in_copy").alias("in_copy"))
    return counts.where("in_source <> in_copy")
