"""Jobs over the scored-set write log (``score_writes``)."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from kiln.operators import scored_sets as ss
from kiln.session import run_folder
from kiln.sources.tables import SCORED_SET, nullable, read_table

DEFAULT_AS_OF = dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc)


def scored_set_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (key, member) the latest score, no expiry."""
    return ss.scored_set_merge(read_table(spark, data_dir, "score_writes"))


def scored_set_snapshot(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        bucket_seconds: int = ss.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Live scored sets at ``as_of``: each write renews its key, expiry resets the set.

    ``bucket_seconds`` bounds the ordering work per task (see
    :func:`kiln.operators.scored_sets.generation_starts`); it does not change
    the result.
    """
    return ss.scored_set_snapshot(read_table(spark, data_dir, "score_writes"), as_of,
                                  bucket_seconds)


def expire_keys(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
                ) -> DataFrame:
    """Merged sets whose key, timed from its last write, is still live at ``as_of``."""
    return ss.expire_keys(read_table(spark, data_dir, "score_writes"), as_of)


def scored_set_batch_write(spark: SparkSession, data_dir: str,
                           as_of: dt.datetime = DEFAULT_AS_OF, store: str | None = None,
                           writer: ss.GroupWriter | None = None,
                           bucket_seconds: int = ss.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Apply the write log to a keyed store in groups of at most 1,000 keys.

    Writes without a score go to ``<store>/_rejects-<run>``. Each key's
    members and lifetime travel in the same group. The default store is a
    folder on any storage that Spark can write, with the group of every row
    in ``group_id``; retried tasks add no second copy. Returns the live store
    content read back, or the rows sent if the caller brings a ``writer``.
    """
    store = store or run_folder(spark, "scored_store")
    run_id = uuid.uuid4().hex[:12]
    writes = read_table(spark, data_dir, "score_writes")
    ss.rejected_writes(writes).write.mode("errorifexists").parquet(f"{store}/_rejects-{run_id}")
    state = ss.scored_set_snapshot(writes, as_of, bucket_seconds)
    if writer is not None:
        ss.write_in_key_groups(state, writer).write.mode("errorifexists").parquet(f"{store}/_groups-{run_id}")
        return state
    ss.key_groups(state).write.mode("errorifexists").parquet(f"{store}/sets-{run_id}")
    return spark.read.schema(nullable(SCORED_SET)).parquet(f"{store}/sets-{run_id}")


# ---- Expected rows as DuckDB SQL over the same tables, for tests ------

_AS_OF = "TIMESTAMPTZ '2024-03-15 00:00:00+00'"

LATEST_SCORE_PER_MEMBER_SQL = """
SELECT key, member, score FROM score_writes WHERE score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key, member ORDER BY ts DESC, seq DESC) = 1
"""

LIVE_LAST_GENERATION_SQL = f"""
WITH w AS (SELECT DISTINCT * FROM score_writes WHERE score IS NOT NULL AND ts <= {_AS_OF}),
o AS (SELECT *, ts + to_seconds(ttl_seconds) AS exp,
             lag(ts + to_seconds(ttl_seconds)) OVER (PARTITION BY key ORDER BY ts, seq) AS prev_exp
      FROM w),
g AS (SELECT *, sum(CASE WHEN prev_exp IS NULL OR ts >= prev_exp THEN 1 ELSE 0 END)
                 OVER (PARTITION BY key ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS gen
      FROM o),
k AS (SELECT key, gen, exp AS expires_at FROM g
      QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC, seq DESC) = 1),
m AS (SELECT g.key, g.member, g.score FROM g JOIN k ON g.key = k.key AND g.gen = k.gen
      QUALIFY row_number() OVER (PARTITION BY g.key, g.member ORDER BY g.ts DESC, g.seq DESC) = 1)
SELECT m.key, m.member, m.score, k.expires_at FROM m JOIN k USING (key)
WHERE {_AS_OF} < k.expires_at
"""

LIVE_AT_LAST_WRITE_SQL = LIVE_LAST_GENERATION_SQL.replace(
    _AS_OF, "(SELECT max(ts) FROM score_writes)")

LIVE_MERGED_SETS_SQL = f"""
WITH w AS (SELECT * FROM score_writes WHERE ts <= {_AS_OF}),
m AS (SELECT key, member, score FROM w WHERE score IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY key, member ORDER BY ts DESC, seq DESC) = 1),
k AS (SELECT key, ts + to_seconds(ttl_seconds) AS expires_at FROM w
      QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC, seq DESC) = 1)
SELECT key, member, score, expires_at FROM m JOIN k USING (key) WHERE {_AS_OF} < expires_at
"""
