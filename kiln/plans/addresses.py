"""Jobs that enrich requested addresses with coordinates.

Inputs: ``address_requests`` (submitted addresses), ``address_cache``
(known coordinates, one row per address) and ``geocode_replies`` (every
reply of the geocoding service, per address and credential attempt).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import enrich as en
from kiln.session import run_folder
from kiln.sources.tables import read_table

log = logging.getLogger(__name__)


def geocode_reply_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, candidate count and first coordinates of every logged reply."""
    return en.parse_replies(read_table(spark, data_dir, "geocode_replies"))


def uncached_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested addresses the cache does not hold, with their request counts."""
    return en.uncached(read_table(spark, data_dir, "address_requests"),
                       read_table(spark, data_dir, "address_cache"))


def resolve_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested address, the reply that ends its credential rotation."""
    addresses = en.requested_addresses(read_table(spark, data_dir, "address_requests"))
    return en.resolve(addresses, read_table(spark, data_dir, "geocode_replies"))


def enrich_and_store(spark: SparkSession, requests: DataFrame, cache: DataFrame,
                     replies: DataFrame, target: str) -> DataFrame:
    """Resolve uncached addresses and store the outcome, the cache and the archive.

    Writes under ``target``: ``resolved`` (every looked-up address with its
    status and ending reply, written once so that its consumers do not
    repeat the lookups), ``cache`` (the old cache with the 'ok' coordinates
    set), ``archive`` (the full reply of each 'ok' address, once) and
    ``status_counts``. Returns (address, status, longitude, latitude).
    """
    en.enrich(requests, cache, replies).write.mode("errorifexists").parquet(f"{target}/resolved")
    resolved = spark.read.parquet(f"{target}/resolved")
    ok = resolved.where(F.col("status") == en.STATUS_OK)
    en.cache_upsert(cache, ok.select("address", "longitude", "latitude")).write.mode(
        "errorifexists").parquet(f"{target}/cache")
    ok.select("address", "credential", "response").write.mode("errorifexists").parquet(
        f"{target}/archive")
    counts = resolved.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    counts.write.mode("errorifexists").parquet(f"{target}/status_counts")
    for row in spark.read.parquet(f"{target}/status_counts").collect():
        log.info("address status %s: %d", row["status"], row["n"])
    return resolved.select("address", "status", "longitude", "latitude")


def address_enrich(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Resolve every requested, uncached address; cache and archive the 'ok' ones."""
    return enrich_and_store(spark, read_table(spark, data_dir, "address_requests"),
                            read_table(spark, data_dir, "address_cache"),
                            read_table(spark, data_dir, "geocode_replies"),
                            target or run_folder(spark, "address_enrich"))


def address_requests_locate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with its coordinates, from the cache or else from the logged replies."""
    return en.locate(read_table(spark, data_dir, "address_requests"), read_table(spark, data_dir, "address_cache"),
                     read_table(spark, data_dir, "geocode_replies"))


def cache_upsert(cache: DataFrame, updates: DataFrame) -> DataFrame:
    """Set longitude/latitude under addresses; unset (NULL) fields keep old values."""
    return en.cache_upsert(cache, updates)


# ---- Expected rows as DuckDB SQL over the same tables, for tests ------

PARSED_REPLIES_SQL = """
WITH p AS (
  SELECT address, attempt, response,
         CASE WHEN json_valid(response) THEN json_type(response) = 'OBJECT' ELSE false END AS valid
  FROM geocode_replies),
q AS (
  SELECT address, attempt, valid,
         CASE WHEN valid THEN json_extract_string(response, '$.info') END AS info,
         CASE WHEN valid THEN CASE WHEN json_type(response, '$.geocodes') = 'ARRAY'
              THEN CAST(json_array_length(response, '$.geocodes') AS INT) END END AS candidates,
         CASE WHEN valid THEN json_extract_string(response, '$.geocodes[0].location') END AS location
  FROM p)
SELECT address, attempt, valid, info, candidates, location,
       CASE WHEN len(string_split(location, ',')) = 2 THEN string_split(location, ',')[1] END AS longitude,
       CASE WHEN len(string_split(location, ',')) = 2 THEN string_split(location, ',')[2] END AS latitude
FROM q
"""

UNCACHED_REQUEST_COUNTS_SQL = """
SELECT address, count(*) AS n FROM address_requests
WHERE address IS NOT NULL AND address NOT IN (SELECT address FROM address_cache)
GROUP BY address
"""

_ENDING = """
ends AS (
  SELECT address, attempt, credential, response FROM geocode_replies
  WHERE CASE WHEN json_valid(response) AND json_type(response) = 'OBJECT'
             THEN coalesce(json_extract_string(response, '$.info'), '') = 'OK'
             ELSE true END
  QUALIFY row_number() OVER (PARTITION BY address ORDER BY attempt) = 1)
"""

ENDING_REPLY_PER_ADDRESS_SQL = f"""
WITH {_ENDING},
a AS (SELECT DISTINCT address FROM address_requests WHERE address IS NOT NULL)
SELECT a.address, ends.attempt, ends.credential, ends.response
FROM a LEFT JOIN ends USING (address)
"""

ENRICHED_ADDRESSES_SQL = f"""
WITH {_ENDING},
a AS (SELECT DISTINCT address FROM address_requests
      WHERE address IS NOT NULL AND address NOT IN (SELECT address FROM address_cache)),
r AS (SELECT a.address, ends.response,
             CASE WHEN json_valid(ends.response) THEN json_type(ends.response) = 'OBJECT' ELSE false END AS valid
      FROM a LEFT JOIN ends USING (address)),
s AS (SELECT *,
             CASE WHEN valid THEN CASE WHEN json_type(response, '$.geocodes') = 'ARRAY'
                  THEN json_array_length(response, '$.geocodes') ELSE 0 END ELSE 0 END AS n,
             CASE WHEN valid THEN string_split(json_extract_string(response, '$.geocodes[0].location'), ',') END AS pieces
      FROM r),
t AS (SELECT address, pieces,
             CASE WHEN response IS NULL THEN 'failed'
                  WHEN NOT valid THEN 'malformed'
                  WHEN n = 0 THEN 'no_result'
                  WHEN len(pieces) = 2 AND pieces[1] <> '' AND pieces[2] <> '' THEN 'ok'
                  ELSE 'malformed' END AS status
      FROM s)
SELECT address, status,
       CASE WHEN status = 'ok' THEN pieces[1] END AS longitude,
       CASE WHEN status = 'ok' THEN pieces[2] END AS latitude
FROM t
"""

LOCATED_REQUESTS_SQL = f"""
WITH e AS ({ENRICHED_ADDRESSES_SQL})
SELECT q.request_id, q.address, CASE WHEN c.address IS NOT NULL THEN 'cached' ELSE e.status END AS status,
       coalesce(c.longitude, e.longitude) AS longitude, coalesce(c.latitude, e.latitude) AS latitude
FROM address_requests q LEFT JOIN address_cache c ON q.address = c.address LEFT JOIN e ON q.address = e.address
"""
