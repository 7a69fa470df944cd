"""Jobs over the movie catalog tables: links, movies, ratings and tags.

Each job takes a session and the folder holding the tables
(``<data_dir>/<name>.parquet``) and returns a DataFrame. Jobs that write
put their output in a fresh folder under the session's checkpoint folder
and return what they read back.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kiln.functions.documents import row_to_document
from kiln.functions.text import folded, split_literal
from kiln.operators import mutations as mut
from kiln.operators import relational as rel
from kiln.operators.batches import map_batches
from kiln.session import build_session, checkpoint_root, run_folder
from kiln.sinks.tables import copy_table, replace_table, write_new
from kiln.sources.connector import connector_scan, connector_write
from kiln.sources.csv import cast_by_position, create_database, create_table, read_csv_lines, read_csv_text
from kiln.sources.jdbc import jdbc_table_scan
from kiln.sources.tables import LINKS, MOVIES, RATINGS, TAGS, nullable, read_table

MOVIE_ORDER = ["movieId", "title", "genres"]


def genre_counts(links: DataFrame, movies: DataFrame) -> DataFrame:
    """(genre, num): genre tokens over the inner join links ⋈ movies on movieId."""
    return rel.joined_token_counts(links, movies, "movieId", "genres")


def genre_counts_to_table(spark: SparkSession, data_dir: str, table: str = "genres",
                          location: str | None = None) -> DataFrame:
    """Count the genre tokens of links joined to movies and store them as a table.

    Links and movies are read with their declared schemas. The counts
    replace the previous content of catalog table ``table``: they are
    written to a new folder under ``location`` (by default the checkpoint
    folder) and the table is pointed at it. The returned rows are read back
    from that table.
    """
    links = read_table(spark, data_dir, "links")
    movies = read_table(spark, data_dir, "movies")
    counts = genre_counts(links, movies)
    return replace_table(counts, table, location or checkpoint_root(spark))


def links_movies_sql_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL comma join of links and movies that keeps both movieId columns.

    The two tables are registered as views under their names; the key of
    each side is exposed as ``a_movieId`` and ``b_movieId`` so the result
    can be written.
    """
    read_table(spark, data_dir, "links").createOrReplaceTempView("links")
    read_table(spark, data_dir, "movies").createOrReplaceTempView("movies")
    return spark.sql("""
        SELECT a.movieId AS a_movieId, b.movieId AS b_movieId,
               a.imdbId, a.tmdbId, b.title, b.genres
        FROM links a, movies b
        WHERE a.movieId = b.movieId""")


def links_movies_expr_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equi-join of links and movies on a column condition, keeping both movieId columns."""
    return rel.join_keep_keys(read_table(spark, data_dir, "links"),
                              read_table(spark, data_dir, "movies"), "movieId")


def movie_genre_counts_copy(spark: SparkSession, data_dir: str, target: str | None = None,
                            with_index: bool = False) -> DataFrame:
    """Count genre tokens over all movies rows, and copy movies to a new table.

    The copy fails, changing nothing, when ``target`` already exists. With
    ``with_index`` the copy gains a consecutive 0-based ``index`` column in
    movie order.
    """
    movies = read_table(spark, data_dir, "movies")
    target = target or run_folder(spark, "movies_copy")
    copy = rel.with_consecutive_index(movies, MOVIE_ORDER) if with_index else movies
    copy_table(copy, target)
    return rel.token_counts(movies, "genres")


def rated_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre tokens over every rating joined to its movie (weighted by ratings).

    Ratings are first reduced to one count per movieId, which keeps a title
    holding a large share of all ratings from landing in one join task.
    """
    ratings = read_table(spark, data_dir, "ratings").select("movieId")
    movies = read_table(spark, data_dir, "movies")
    return rel.joined_token_counts(ratings, movies, "movieId", "genres")


def _movie_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(movieId, genres, _dims): how many movie rows carry each keyed genre list."""
    return (read_table(spark, data_dir, "movies")
            .where(F.col("movieId").isNotNull() & F.col("genres").isNotNull())
            .groupBy("movieId", "genres").agg(F.count(F.lit(1)).alias("_dims")))


def rating_stats_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre token: how often it was rated, how many ratings had a value, their mean.

    Over ratings joined to movies on movieId, with the token rules of the
    genre counts. Ratings are first reduced to (count, valued count, sum)
    per movieId and movies to one count per (movieId, genres), so a title
    holding a large share of either table is one row per map task; each
    joined row then weights its tokens by those sums times its movie count.
    """
    ratings = read_table(spark, data_dir, "ratings")
    per_movie = (ratings.groupBy("movieId")
                 .agg(F.count(F.lit(1)).alias("_n"), F.count("rating").alias("_valued"),
                      F.sum("rating").alias("_sum")))
    movies = _movie_genre_rows(spark, data_dir)
    m = F.col("_dims")
    tokens = (per_movie.join(movies, "movieId")
              .select(F.explode(split_literal("genres", "|")).alias("genre"),
                      (F.col("_n") * m).alias("_n"), (F.col("_valued") * m).alias("_valued"),
                      (F.col("_sum") * m).alias("_sum")))
    out = tokens.groupBy("genre").agg(F.sum("_n").cast("long").alias("ratings"),
                                      F.sum("_valued").cast("long").alias("valued"),
                                      F.sum("_sum").alias("_total"))
    return out.select("genre", "ratings", "valued",
                      F.when(F.col("valued") > 0, F.col("_total") / F.col("valued"))
                      .alias("mean_rating"))


def rating_histogram_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre token and rating value (NULL included), the number of ratings.

    Ratings are reduced to one count per (movieId, rating) and movies to one
    count per (movieId, genres) before the join, so a heavily rated or
    heavily repeated title costs a handful of rows.
    """
    per_movie = (read_table(spark, data_dir, "ratings").groupBy("movieId", "rating")
                 .agg(F.count(F.lit(1)).alias("_n")))
    movies = _movie_genre_rows(spark, data_dir)
    tokens = (per_movie.join(movies, "movieId")
              .select(F.explode(split_literal("genres", "|")).alias("genre"), "rating",
                      (F.col("_n") * F.col("_dims")).alias("_n")))
    return tokens.groupBy("genre", "rating").agg(F.sum("_n").cast("long").alias("n"))


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and folded tag, how often it was applied.

    Tags are folded to one spelling (see :func:`kiln.functions.text.fold_text`)
    so case, width, composed/decomposed accents and surrounding spaces do not
    split counts; NULL tags and tags that fold to '' are left out. Rows are
    counted by their raw tag first, so each spelling is folded once per movie.
    """
    raw = (read_table(spark, data_dir, "tags").where(F.col("tag").isNotNull())
           .groupBy("movieId", "tag").agg(F.count(F.lit(1)).alias("n")))
    return (raw.select("movieId", folded("tag").alias("tag"), "n").where(F.col("tag") != "")
            .groupBy("movieId", "tag").agg(F.sum("n").alias("n")))


def tags_ratings_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag with every rating that the same user gave the same title.

    Joined on the shared names userId and movieId; both sides keep their own
    keys. A hot title or user is left to adaptive skew splitting.
    """
    tags = read_table(spark, data_dir, "tags").withColumnRenamed("timestamp", "tagged_at")
    ratings = read_table(spark, data_dir, "ratings").withColumnRenamed("timestamp", "rated_at")
    return rel.join_using(tags, ratings, ["userId", "movieId"]).select(
        "a_userId", "b_userId", "a_movieId", "b_movieId", "tag", "tagged_at", "rating", "rated_at")


TAGS_WITH_RATINGS_SQL = """
SELECT t.userId AS a_userId, r.userId AS b_userId, t.movieId AS a_movieId, r.movieId AS b_movieId,
       t.tag, t.timestamp AS tagged_at, r.rating, r.timestamp AS rated_at
FROM tags t JOIN ratings r ON t.userId = r.userId AND t.movieId = r.movieId
"""


def links_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """movieIds that break the links → movies reference, with their row counts.

    kind 'link_without_movie': links rows name a movieId that movies lacks;
    kind 'movie_without_link': a movies movieId no links row names. Both
    sides are first reduced to one row per movieId.
    """
    links = (read_table(spark, data_dir, "links").groupBy("movieId")
             .agg(F.count(F.lit(1)).alias("n")))
    movies = (read_table(spark, data_dir, "movies").groupBy("movieId")
              .agg(F.count(F.lit(1)).alias("n")))
    orphans = links.join(movies.select("movieId"), "movieId", "left_anti").select(
        F.lit("link_without_movie").alias("kind"), "movieId", "n")
    unlinked = movies.join(links.select("movieId"), "movieId", "left_anti").select(
        F.lit("movie_without_link").alias("kind"), "movieId", "n")
    return orphans.unionByName(unlinked)


def ratings_latest_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per (userId, movieId): greatest timestamp, then greatest rating."""
    ratings = read_table(spark, data_dir, "ratings")
    return mut.latest_per_key(ratings, ["userId", "movieId"],
                              [F.col("timestamp"), F.col("rating")])


def links_keyed_view(spark: SparkSession, data_dir: str, movie_id: int | None = None,
                     keys: tuple[str, ...] = ("movieId", "imdbId")) -> DataFrame:
    """Links of one movie read through the asserted key (movieId, imdbId).

    Rows sharing the key collapse to the one with the smallest tmdbId (NULL
    lowest). Without ``movie_id`` the smallest movieId of the table is used,
    evaluated by Spark as a scalar subquery.
    """
    links = spark.read.parquet(f"{data_dir.rstrip('/')}/links.parquet")
    m = F.lit(movie_id) if movie_id is not None else links.select(F.min("movieId")).scalar()
    kept = links.where(F.col("movieId") == m)
    others = [c for c in links.columns if c not in keys]
    return rel.distinct_by_key(kept, list(keys), [F.col(c) for c in others])


def sql_query(spark: SparkSession, sql: str, args: dict | None = None, just_one: bool = False,
              views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run caller SQL on Spark, with named parameters and optional views.

    ``views`` are registered under their names first. ``just_one`` keeps at
    most the first row the statement returns (order it to make that row
    well defined).
    """
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    out = spark.sql(sql, args=args or {})
    return out.limit(1) if just_one else out


def reflected_scan(spark: SparkSession, table: str) -> DataFrame:
    """Open a catalog table without declaring its columns; duplicates are kept."""
    return spark.table(table)


def links_plain_view(spark: SparkSession, data_dir: str, movie_id: int | None = None
                     ) -> DataFrame:
    """The unkeyed read of the keyed view's filter: every matching row, repeats kept.

    Without ``movie_id`` the smallest movieId of the table is used.
    """
    links = read_table(spark, data_dir, "links")
    m = F.lit(movie_id) if movie_id is not None else links.select(F.min("movieId")).scalar()
    return links.where(F.col("movieId") == m)


def movies_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first movies row in movie order, or nothing for an empty table."""
    return movies_head_rows(spark, data_dir, n=1)


def links_update_where(spark: SparkSession, data_dir: str, target: str | None = None
                       ) -> DataFrame:
    """``UPDATE links SET imdbId = tmdbId, tmdbId = imdbId WHERE tmdbId > imdbId``.

    The result goes to a new location and is read back.
    """
    links = read_table(spark, data_dir, "links")
    out = mut.update_where(links, {"imdbId": "tmdbId", "tmdbId": "imdbId"},
                           "tmdbId > imdbId")
    path = write_new(out, target or run_folder(spark, "links_updated"))
    return spark.read.parquet(path)


def links_delete_where(spark: SparkSession, data_dir: str, target: str | None = None
                       ) -> DataFrame:
    """``DELETE FROM links WHERE tmdbId < imdbId``; NULL predicates keep the row."""
    links = read_table(spark, data_dir, "links")
    out = mut.delete_where(links, "tmdbId < imdbId")
    path = write_new(out, target or run_folder(spark, "links_deleted"))
    return spark.read.parquet(path)


def links_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each links row as a JSON document that keeps NULL fields."""
    links = read_table(spark, data_dir, "links")
    return links.select("movieId", row_to_document(links.columns).alias("doc"))


def movies_head_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` movies by (movieId, title, genres), NULLs first, with pos."""
    return rel.head_rows(read_table(spark, data_dir, "movies"), n, MOVIE_ORDER)


def movies_indexed_copy(spark: SparkSession, data_dir: str, target: str | None = None
                        ) -> DataFrame:
    """Copy movies with a gap-free 0-based index in movie order; fails if it exists."""
    movies = read_table(spark, data_dir, "movies")
    indexed = rel.with_consecutive_index(movies, MOVIE_ORDER)
    path = copy_table(indexed, target or run_folder(spark, "movies_indexed"))
    return spark.read.parquet(path)


def movies_connector_upsert(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                            target: str | None = None) -> DataFrame:
    """Upsert the movie change feed into movies by movieId, replacing whole rows.

    Both tables are read through the named connector format. Feed rows with
    a NULL movieId are written to ``<target>_rejected``; the rest are reduced
    to one row per key (latest updated_at, then greatest title, then
    genres). The upserted table is written to a new location through the
    same connector and read back.
    """
    base = data_dir.rstrip("/")
    path = target or run_folder(spark, "movies_upserted")
    movies = connector_scan(spark, fmt, path=f"{base}/movies.parquet", schema=nullable(MOVIES))
    feed = connector_scan(spark, fmt, path=f"{base}/movie_updates.parquet")
    usable, rejected = mut.split_null_keys(feed, ["movieId"])
    connector_write(rejected, fmt, path=f"{path}_rejected")
    winners = mut.latest_per_key(usable.select("movieId", "title", "genres", "updated_at"),
                                 ["movieId"],
                                 [F.col("updated_at"), F.col("title"), F.col("genres")])
    out = mut.upsert(movies, winners, ["movieId"], source_unique=True)
    connector_write(out, fmt, path=path)
    return connector_scan(spark, fmt, path=path)


def ratings_batched_scan(spark: SparkSession, data_dir: str, batch_size: int = 100,
                         fn: Callable[[pd.DataFrame], object] | None = None) -> DataFrame:
    """Read every ratings row in batches of at most ``batch_size`` for user code.

    The scan is split by file ranges; Arrow hands rows to Python in
    fetches, and each slice is re-cut into batches. One row per batch.
    """
    return map_batches(read_table(spark, data_dir, "ratings"), fn, batch_size)


def jdbc_batched_scan(spark: SparkSession, url: str, table: str, column: str,
                      batch_size: int = 100, fn: Callable[[pd.DataFrame], object] | None = None,
                      num_partitions: int = 8, fetchsize: int = 100) -> DataFrame:
    """Read a JDBC table in parallel slices over ``column``, ``fetchsize`` rows per
    round trip, and hand it to user code in batches of at most ``batch_size``."""
    rows = jdbc_table_scan(spark, url, table, column=column, num_partitions=num_partitions,
                           fetchsize=fetchsize)
    return map_batches(rows, fn, batch_size)


# ---- CSV loads -------------------------------------------------------------

CATALOG_TABLES = {"links": LINKS, "tags": TAGS, "movies": MOVIES, "ratings": RATINGS}


def _not_null(schema) -> list[str]:
    return [f.name for f in schema.fields if not f.nullable]


def load_csv_tables(spark: SparkSession, dumps: dict[str, str], database: str,
                    quarantine: str, create: dict | None = None,
                    location: str | None = None, multiline: bool = True) -> DataFrame:
    """Create tables if absent and append headed CSV dumps to them by position.

    ``dumps`` maps a table name to a CSV path. Each field is cast to the
    declared type of the column at its position; rows that fail a cast, leave
    a NOT NULL field empty or have the wrong field count are written with
    their raw text to ``quarantine/<table>`` instead of being loaded.
    Returns one row per loaded table: table, loaded, rejected. Dumps known
    to hold no quoted newlines can pass ``multiline=False``, which lets Spark
    split large files across tasks.
    """
    create = create or CATALOG_TABLES
    checkpoint_root(spark)
    create_database(spark, database, location)
    for name, schema in create.items():
        create_table(spark, f"`{database}`.`{name}`", schema)
    rows = []
    for name, path in dumps.items():
        schema = create[name]
        raw = read_csv_text(spark, path, [f.name for f in schema.fields], multiline=multiline)
        # Materialise the parse once; both outputs and the counts read it.
        raw = raw.checkpoint(eager=True)
        loaded, rejected = cast_by_position(raw, schema, _not_null(schema))
        unfit = rejected.where("reason NOT LIKE '%field count'")
        if not unfit.isEmpty():  # rare; the dump is read again for the text of these lines
            lines = read_csv_lines(spark, path, [f.name for f in schema.fields], multiline=multiline)
            rejected = rejected.where("reason LIKE '%field count'").unionByName(cast_by_position(lines, schema, _not_null(schema))[1])
        n_rejected, n_loaded = Observation(f"rejected_{name}"), Observation(f"loaded_{name}")
        rejected.observe(n_rejected, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(
            f"{quarantine}/{name}")
        loaded.observe(n_loaded, F.count(F.lit(1)).alias("n")).write.insertInto(
            f"`{database}`.`{name}`")
        rows.append((name, n_loaded.get["n"], n_rejected.get["n"]))
    return spark.createDataFrame(rows, "table string, loaded bigint, rejected bigint")


def main(argv: list[str] | None = None) -> None:
    """Command line: count genres of links ⋈ movies into table genres.

    ``python -m kiln.plans.catalog --data <folder> [--location <path>]``
    starts a session, runs the job, prints the counts and stops.
    """
    ap = argparse.ArgumentParser(description=main.__doc__)
    ap.add_argument("--data", required=True, help="folder holding links.parquet and movies.parquet")
    ap.add_argument("--location", help="folder under which table genres stores its files")
    ap.add_argument("--master")
    args = ap.parse_args(argv)
    spark = build_session("genre-counts", master=args.master)
    try:
        genre_counts_to_table(spark, args.data, location=args.location).orderBy("genre").show(50)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()


# ---- Expected rows as DuckDB SQL over the same tables, for tests ------

GENRE_TOKEN_COUNTS_SQL = """
SELECT genre, count(*) AS num
FROM (SELECT unnest(string_split(m.genres, '|')) AS genre
      FROM links l JOIN movies m ON l.movieId = m.movieId
      WHERE m.genres IS NOT NULL) t
GROUP BY genre
"""

LINKS_MOVIES_JOIN_SQL = """
SELECT a.movieId AS a_movieId, b.movieId AS b_movieId, a.imdbId, a.tmdbId, b.title, b.genres
FROM links a, movies b WHERE a.movieId = b.movieId
"""

MOVIE_GENRE_TOKEN_COUNTS_SQL = """
SELECT genre, count(*) AS num
FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL) t
GROUP BY genre
"""

RATED_GENRE_TOKEN_COUNTS_SQL = """
SELECT genre, count(*) AS num
FROM (SELECT unnest(string_split(m.genres, '|')) AS genre
      FROM ratings r JOIN movies m ON r.movieId = m.movieId
      WHERE m.genres IS NOT NULL) t
GROUP BY genre
"""

RATING_STATS_PER_GENRE_SQL = """
SELECT genre, count(*) AS ratings, count(rating) AS valued, avg(rating) AS mean_rating
FROM (SELECT unnest(string_split(m.genres, '|')) AS genre, r.rating
      FROM ratings r JOIN movies m ON r.movieId = m.movieId
      WHERE m.genres IS NOT NULL) t
GROUP BY genre
"""

RATING_HISTOGRAM_PER_GENRE_SQL = """
SELECT genre, rating, count(*) AS n
FROM (SELECT unnest(string_split(m.genres, '|')) AS genre, r.rating
      FROM ratings r JOIN movies m ON r.movieId = m.movieId
      WHERE m.genres IS NOT NULL) t
GROUP BY genre, rating
"""

LINKS_INTEGRITY_SQL = """
SELECT 'link_without_movie' AS kind, movieId, count(*) AS n FROM links
WHERE movieId NOT IN (SELECT movieId FROM movies) GROUP BY movieId
UNION ALL
SELECT 'movie_without_link', movieId, count(*) FROM movies
WHERE movieId NOT IN (SELECT movieId FROM links) GROUP BY movieId
"""

LATEST_RATING_PER_PAIR_SQL = """
SELECT userId, movieId, rating, "timestamp"
FROM ratings
QUALIFY row_number() OVER (PARTITION BY userId, movieId
                           ORDER BY "timestamp" DESC NULLS LAST, rating DESC NULLS LAST) = 1
"""

KEYED_LINKS_OF_FIRST_MOVIE_SQL = """
SELECT movieId, imdbId, tmdbId
FROM links
WHERE movieId = (SELECT min(movieId) FROM links)
QUALIFY row_number() OVER (PARTITION BY movieId, imdbId ORDER BY tmdbId ASC NULLS FIRST) = 1
"""

LINKS_OF_FIRST_MOVIE_SQL = """
SELECT movieId, imdbId, tmdbId FROM links WHERE movieId = (SELECT min(movieId) FROM links)
"""

FIRST_MOVIE_SQL = """
SELECT CAST(0 AS INT) AS pos, movieId, title, genres FROM movies
ORDER BY movieId, title NULLS FIRST, genres NULLS FIRST
LIMIT 1
"""

LINKS_IDS_SWAPPED_SQL = """
SELECT movieId,
       CASE WHEN tmdbId > imdbId THEN tmdbId ELSE imdbId END AS imdbId,
       CASE WHEN tmdbId > imdbId THEN imdbId ELSE tmdbId END AS tmdbId
FROM links
"""

LINKS_AFTER_DELETE_SQL = """
SELECT movieId, imdbId, tmdbId FROM links WHERE NOT coalesce(tmdbId < imdbId, false)
"""

LINKS_AS_DOCUMENTS_SQL = """
SELECT movieId, to_json({'movieId': movieId, 'imdbId': imdbId, 'tmdbId': tmdbId}) AS doc
FROM links
"""

FIRST_100_MOVIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY movieId, title NULLS FIRST, genres NULLS FIRST) - 1 AS INT) AS pos,
       movieId, title, genres
FROM movies
ORDER BY pos
LIMIT 100
"""

INDEXED_MOVIES_SQL = """
SELECT row_number() OVER (ORDER BY movieId, title NULLS FIRST, genres NULLS FIRST) - 1 AS "index",
       movieId, title, genres
FROM movies
"""

UPSERTED_MOVIES_SQL = """
WITH feed AS (
  SELECT movieId, title, genres FROM movie_updates WHERE movieId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movieId
          ORDER BY updated_at DESC, title DESC NULLS LAST, genres DESC NULLS LAST) = 1)
SELECT movieId, title, genres FROM movies WHERE movieId NOT IN (SELECT movieId FROM feed)
UNION ALL
SELECT movieId, title, genres FROM feed
"""

UPDATED_GENRE_TOKEN_COUNTS_SQL = f"""
SELECT genre, count(*) AS num
FROM (SELECT unnest(string_split(m.genres, '|')) AS genre
      FROM links l JOIN ({UPSERTED_MOVIES_SQL}) m ON l.movieId = m.movieId
      WHERE m.genres IS NOT NULL) t
GROUP BY genre
"""
