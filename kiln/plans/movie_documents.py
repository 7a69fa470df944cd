"""One search document per movie, put together from the four catalog tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.text import not_blank, split_literal
from kiln.plans.catalog import ratings_latest_per_pair
from kiln.session import run_folder
from kiln.sources import documents as docs
from kiln.sources.tables import read_table


def movie_documents(movies: DataFrame, links: DataFrame, latest_ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Documents (movieId, title, genres, tags, imdb_ids, raters, rating_mean), one per movieId of ``movies``.

    The row with the greatest title, then genres, names a movie. Lists ascend and are empty when there is
    nothing. ``latest_ratings`` has one row per user and movie. Every table is reduced to distinct values or
    sums before a movie's rows meet, however often it is tagged or rated.
    """
    named = movies.groupBy("movieId").agg(F.max(F.struct("title", "genres")).alias("m"))
    texts = (tags.where(not_blank("tag")).select("movieId", "tag").distinct()
             .groupBy("movieId").agg(F.array_sort(F.collect_list("tag")).alias("tags")))
    ids = (links.select("movieId", "imdbId").distinct()
           .groupBy("movieId").agg(F.array_sort(F.collect_list("imdbId")).alias("imdb_ids")))
    rated = latest_ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("raters"), F.avg("rating").alias("rating_mean"))
    joined = named.join(texts, "movieId", "left").join(ids, "movieId", "left").join(rated, "movieId", "left")
    return joined.select(
        "movieId", F.col("m.title").alias("title"), split_literal("m.genres", "|").alias("genres"),
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
        F.coalesce("imdb_ids", F.array().cast("array<bigint>")).alias("imdb_ids"),
        F.coalesce("raters", F.lit(0).cast("long")).alias("raters"), "rating_mean")


def movie_documents_build(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Build the documents and load them into the new search collection ``name``; return its content."""
    built = movie_documents(read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "links"),
                            ratings_latest_per_pair(spark, data_dir), read_table(spark, data_dir, "tags"))
    database = docs.collections_database(spark, run_folder(spark, "collections"))
    collection = f"{database}.{name or f'movies_{uuid.uuid4().hex[:10]}'}"
    docs.create_collection(spark, collection, built.schema)
    docs.append_documents(spark, collection, built)
    return docs.fetch_all(spark, collection)


# ---- Expected rows as DuckDB SQL over the same tables, for tests ------

MOVIE_DOCUMENTS_SQL = r"""
WITH m AS (SELECT movieId, title, genres FROM movies
           QUALIFY row_number() OVER (PARTITION BY movieId ORDER BY title DESC NULLS LAST, genres DESC NULLS LAST) = 1),
t AS (SELECT movieId, list_sort(list(DISTINCT tag)) AS tags FROM tags
      WHERE NOT regexp_matches(tag, '^[\p{Z}\t\n\x{0B}\f\r\x{85}]*$') GROUP BY movieId),
i AS (SELECT movieId, list_sort(list(DISTINCT imdbId)) AS imdb_ids FROM links GROUP BY movieId),
latest AS (SELECT movieId, rating FROM ratings
           QUALIFY row_number() OVER (PARTITION BY userId, movieId
                                      ORDER BY "timestamp" DESC NULLS LAST, rating DESC NULLS LAST) = 1),
r AS (SELECT movieId, count(*) AS raters, avg(rating) AS rating_mean FROM latest GROUP BY movieId)
SELECT movieId, title, string_split(genres, '|') AS genres, coalesce(tags, []) AS tags,
       coalesce(imdb_ids, []) AS imdb_ids, coalesce(raters, 0) AS raters, rating_mean
FROM m LEFT JOIN t USING (movieId) LEFT JOIN i USING (movieId) LEFT JOIN r USING (movieId)
"""
