"""Declared schemas of the catalog, search, crawl, scored-set and geocoding
tables, and a reader that applies them.

Reading with a declared schema skips schema inference, fixes the column
order the jobs rely on, and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


# Catalog tables. NOT NULL columns are marked non-nullable; Parquet does
# not enforce this, so the loaders check it themselves.
LINKS = _schema(("movieId", LongType(), False), ("imdbId", LongType(), False),
                ("tmdbId", LongType(), True))
MOVIES = _schema(("movieId", LongType(), False), ("title", StringType(), True),
                 ("genres", StringType(), True))
RATINGS = _schema(("userId", LongType(), False), ("movieId", LongType(), False),
                  ("rating", DoubleType(), True), ("timestamp", LongType(), True))
TAGS = _schema(("userId", LongType(), False), ("movieId", LongType(), False),
               ("tag", StringType(), True), ("timestamp", LongType(), True))

MOVIE_UPDATES = _schema(("movieId", LongType(), True), ("title", StringType(), True),
                        ("genres", StringType(), True),
                        ("updated_at", TimestampType(), True))
QUESTIONS = _schema(("id", LongType(), True), ("question", StringType(), True),
                    ("answer", StringType(), True), ("category", StringType(), True),
                    ("lang", StringType(), True), ("inserted_at", TimestampType(), True))
FILM_RECORDS = _schema(("entity", StringType(), True), ("body", StringType(), True),
                       ("crawled_at", TimestampType(), True))
CRAWL_PAGES = _schema(("url", StringType(), True), ("html", StringType(), True),
                      ("http_status", IntegerType(), True),
                      ("fetched_at", TimestampType(), True))
SCORE_WRITES = _schema(("key", StringType(), True), ("member", StringType(), True),
                       ("score", DoubleType(), True), ("ts", TimestampType(), True),
                       ("seq", LongType(), True), ("ttl_seconds", LongType(), True))
GEOCODE_REPLIES = _schema(("address", StringType(), True), ("attempt", IntegerType(), True),
                          ("credential", StringType(), True),
                          ("response", StringType(), True),
                          ("replied_at", TimestampType(), True))
ADDRESS_CACHE = _schema(("address", StringType(), True), ("longitude", StringType(), True),
                        ("latitude", StringType(), True))
ADDRESS_REQUESTS = _schema(("request_id", LongType(), True), ("address", StringType(), True),
                           ("source", StringType(), True),
                           ("requested_at", TimestampType(), True))

# Output tables of the enrichment and scored-set jobs.
ENRICHED = _schema(("address", StringType(), True), ("status", StringType(), True),
                   ("longitude", StringType(), True), ("latitude", StringType(), True))
SCORED_SET = _schema(("key", StringType(), True), ("member", StringType(), True),
                     ("score", DoubleType(), True), ("expires_at", TimestampType(), True))

SCHEMAS: dict[str, StructType] = {
    "links": LINKS, "movies": MOVIES, "ratings": RATINGS, "tags": TAGS,
    "movie_updates": MOVIE_UPDATES, "questions": QUESTIONS,
    "film_records": FILM_RECORDS, "crawl_pages": CRAWL_PAGES,
    "score_writes": SCORE_WRITES, "geocode_replies": GEOCODE_REPLIES,
    "address_cache": ADDRESS_CACHE, "address_requests": ADDRESS_REQUESTS,
}


def nullable(schema: StructType) -> StructType:
    """The same schema with every field nullable, as files are read."""
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    Tables without a declared schema are read with the file's own schema.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(nullable(schema))
    return reader.parquet(path)
