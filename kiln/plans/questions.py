"""Jobs over the question collection: load, fetch, match, rank and delete.

The collection is a catalog table of question documents (id is a body
field, not a storage identity). Jobs that need a stored collection load
the questions table into a fresh one under the checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import mutations as mut
from kiln.operators import search
from kiln.session import run_folder
from kiln.sinks.tables import write_new
from kiln.sources import documents as docs
from kiln.sources.tables import QUESTIONS, nullable, read_table

FIELD = "question"


def rank_tie_break() -> list:
    """Ties on the rounded score: id ascending with NULL last, then insertion time."""
    return [F.col("id").asc_nulls_last(), F.col("inserted_at").asc_nulls_last()]


def _collection_name(prefix: str = "questions") -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def new_collection(spark: SparkSession, name: str | None = None) -> str:
    """Create an empty question collection and return its qualified name."""
    db = docs.collections_database(spark, run_folder(spark, "collections"))
    name = f"{db}.{name or _collection_name()}"
    docs.create_collection(spark, name, QUESTIONS)
    return name


def load_questions(spark: SparkSession, data_dir: str, name: str | None = None) -> str:
    """Create a collection and bulk-append every questions row to it."""
    name = new_collection(spark, name)
    docs.append_documents(spark, name, read_table(spark, data_dir, "questions"))
    return name


def question_bulk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all questions to an empty collection in one load; return its content."""
    return docs.fetch_all(spark, load_questions(spark, data_dir))


def question_fetch_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match-all read of a stored collection with the declared question fields."""
    name = load_questions(spark, data_dir)
    return docs.fetch_all(spark, name, nullable(QUESTIONS))


def question_clear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty a stored collection, keeping it and its fields; return its content."""
    name = load_questions(spark, data_dir)
    docs.clear_collection(spark, name)
    return docs.fetch_all(spark, name)


def question_drop(spark: SparkSession, data_dir: str, name: str = "questions_index",
                  if_exists: bool = False) -> DataFrame:
    """Store questions under the new ``name``, drop the collection, report its presence."""
    database = docs.collections_database(spark, run_folder(spark, "collections"))
    if docs.collection_exists(spark, f"{database}.{name}"):
        raise ValueError(f"collection {name} exists already; it would be dropped with its documents")
    qualified = load_questions(spark, data_dir, name)
    docs.drop_collection(spark, qualified, if_exists=if_exists)
    present = docs.collection_exists(spark, qualified)
    return spark.createDataFrame([(name, present)], "name string, present boolean")


def question_match_filter(spark: SparkSession, data_dir: str,
                          keyword: str | None = "film 的 nicht") -> DataFrame:
    """Questions sharing a token with ``keyword``; ``None`` is the match-all form."""
    return search.match_filter(read_table(spark, data_dir, "questions"), FIELD, keyword)


def question_match_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match-all form of the filter: every question row."""
    return question_match_filter(spark, data_dir, None)


def question_search_top5(spark: SparkSession, data_dir: str, keyword: str = "the nicht pour",
                         k: int = 5) -> DataFrame:
    """The ``k`` questions most relevant to ``keyword`` by BM25, ranked from 1."""
    return search.search_top_k(read_table(spark, data_dir, "questions"), FIELD, keyword, k,
                               tie_break=rank_tie_break())


def question_delete_by_query(spark: SparkSession, data_dir: str, keyword: str | None = "movie",
                             target: str | None = None) -> DataFrame:
    """Remove questions matching ``keyword``; the rest is written anew and read back."""
    remaining = search.delete_matching(read_table(spark, data_dir, "questions"), FIELD, keyword)
    path = write_new(remaining, target or run_folder(spark, "questions_remaining"))
    return spark.read.schema(nullable(QUESTIONS)).parquet(path)


def question_delete_by_id(spark: SparkSession, data_dir: str, value: int | None = None
                          ) -> DataFrame:
    """Remove every question whose body field id equals ``value``.

    Without ``value`` the smallest non-NULL id is used (a scalar subquery).
    """
    questions = read_table(spark, data_dir, "questions")
    v = F.lit(value) if value is not None else questions.select(F.min("id")).scalar()
    return mut.delete_where(questions, F.col("id") == v)


def search_hits_unwrap(envelopes: DataFrame, column: str = "envelope") -> DataFrame:
    """Question bodies from search-result envelopes (JSON text in ``column``)."""
    return search.unwrap_hits(envelopes, column, nullable(QUESTIONS))


# ---- Expected rows as DuckDB SQL over the same tables, for tests ------

_TOKENS = (r"regexp_extract_all(regexp_replace(lower({x}), '(\p{{Han}})', ' \1 ', 'g'), "
           r"'[\p{{L}}\p{{N}}]+')")

ALL_QUESTIONS_SQL = "SELECT id, question, answer, category, lang, inserted_at FROM questions"

EMPTY_QUESTIONS_SQL = ALL_QUESTIONS_SQL + " WHERE false"

DROPPED_COLLECTION_SQL = "SELECT 'questions_index' AS name, false AS present"

QUESTIONS_MATCHING_FILM_SQL = f"""
SELECT id, question, answer, category, lang, inserted_at FROM questions
WHERE coalesce(list_has_any({_TOKENS.format(x='question')},
                            {_TOKENS.format(x="'film 的 nicht'")}), false)
"""

QUESTIONS_NOT_MATCHING_MOVIE_SQL = f"""
SELECT id, question, answer, category, lang, inserted_at FROM questions
WHERE NOT coalesce(list_has_any({_TOKENS.format(x='question')}, ['movie']), false)
"""

QUESTIONS_WITHOUT_FIRST_ID_SQL = """
SELECT id, question, answer, category, lang, inserted_at FROM questions
WHERE NOT coalesce(id = (SELECT min(id) FROM questions), false)
"""

TOP5_BM25_QUESTIONS_SQL = f"""
WITH d AS (
  SELECT row_number() OVER () AS rid, id, question, answer, category, lang, inserted_at,
         coalesce({_TOKENS.format(x='question')}, []) AS toks
  FROM questions),
stats AS (
  SELECT count(*) FILTER (WHERE len(toks) > 0) AS n,
         avg(len(toks)) FILTER (WHERE len(toks) > 0) AS avgdl
  FROM d),
terms AS (SELECT DISTINCT unnest({_TOKENS.format(x="'the nicht pour'")}) AS term),
tf AS (
  SELECT d.rid, t.term, len(list_filter(d.toks, lambda x: x = t.term)) AS tf, len(d.toks) AS dl
  FROM d, terms t),
dfs AS (SELECT term, count(*) FILTER (WHERE tf > 0) AS df FROM tf GROUP BY term),
scored AS (
  SELECT tf.rid,
         sum(ln(1 + (s.n - dfs.df + 0.5) / (dfs.df + 0.5)) * tf.tf * 2.2
             / (tf.tf + 1.2 * (0.25 + 0.75 * tf.dl / s.avgdl))) AS score
  FROM tf JOIN dfs USING (term) CROSS JOIN stats s
  WHERE tf.tf > 0
  GROUP BY tf.rid)
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, id ASC NULLS LAST,
                               inserted_at ASC NULLS LAST) AS INT) AS rank,
       id, question, answer, category, lang, inserted_at
FROM scored JOIN d USING (rid)
ORDER BY rank
LIMIT 5
"""
