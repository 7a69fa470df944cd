"""Keyword matching and relevance ranking over a text field.

Tokens: the text is lowercased, every Han character becomes a token of its
own, then maximal runs of Unicode letters and digits are taken; there is no
stemming and no stop-word list.

Ranking is BM25 (Robertson and Zaragoza, "The Probabilistic Relevance
Framework: BM25 and Beyond", 2009) with k1 = 1.2 and b = 0.75, computed
without shuffling the documents: one aggregation pass over the corpus
yields N, the average length and the document frequency of each query
term (a single row, since the query has few terms), and a second pass
scores every row from its own token array and keeps the top k with a
distributed top-k.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.text import search_token_count, search_tokens

K1 = 1.2
B = 0.75

# Microsecond timestamps in JSON bodies (the default keeps milliseconds).
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def keyword_tokens(spark: SparkSession, keyword: str) -> list[str]:
    """Distinct tokens of a keyword, in first-seen order.

    They are computed with the same Spark expression as the document
    tokens, so both sides agree on case folding and character classes.
    """
    toks = spark.range(1).select(search_tokens(F.lit(keyword)).alias("t")).first()["t"]
    return list(dict.fromkeys(toks))


def match_column(field: Column | str, terms: Sequence[str]) -> Column:
    """True when the field shares at least one token with ``terms``.

    Rows whose lowercased text contains no term as a substring are
    rejected before any tokenizing.
    """
    if not terms:
        return F.lit(False)
    field = F.col(field) if isinstance(field, str) else field
    lit_terms = F.array(*[F.lit(t) for t in terms])
    overlap = F.coalesce(F.arrays_overlap(search_tokens(field), lit_terms), F.lit(False))
    return F.when(_may_hold(field, terms), overlap).otherwise(F.lit(False))


def match_filter(df: DataFrame, field: str, keyword: str | None) -> DataFrame:
    """Rows whose ``field`` shares a token with ``keyword``; ``None`` matches all.

    NULL, empty or punctuation-only fields never match; a keyword without
    tokens matches nothing.
    """
    if keyword is None:
        return df
    terms = keyword_tokens(df.sparkSession, keyword)
    return df.where(match_column(field, terms))


def delete_matching(df: DataFrame, field: str, keyword: str | None) -> DataFrame:
    """The rows that survive a delete-by-query; ``None`` (match all) keeps none."""
    if keyword is None:
        return df.limit(0)
    terms = keyword_tokens(df.sparkSession, keyword)
    return df.where(~match_column(field, terms))


def _tf(tokens: Column, term: str) -> Column:
    return F.size(F.filter(tokens, lambda x: x == F.lit(term)))


def _may_hold(field: Column, terms: Sequence[str]) -> Column:
    """Cheap pre-test: a token of the text is always a substring of its
    lowercased form, so rows failing this cannot hold any of ``terms``."""
    low = F.lower(field)
    test = F.lit(False)
    for t in terms:
        test = test | low.contains(F.lit(t))
    return F.coalesce(test, F.lit(False))


def bm25_scores(df: DataFrame, field: str, keyword: str, *, k1: float = K1,
                b: float = B) -> DataFrame:
    """Every matching row with its BM25 ``score`` against ``keyword``.

    Each row is a document, repeats included. N and the average length
    count only rows that have tokens. Token arrays are only built for rows
    whose text contains a query term as a substring; the corpus statistics
    count tokens without building them.
    """
    spark = df.sparkSession
    terms = keyword_tokens(spark, keyword)
    if not terms:
        return df.withColumn("score", F.lit(None).cast("double")).limit(0)
    text = F.col(field)
    candidate = _may_hold(text, terms)
    toks = search_tokens(text)
    dl = search_token_count(text)
    # One row of corpus statistics: N, total length and each term's df.
    aggs = [F.count_if(dl > 0).alias("n"), F.sum(F.when(dl > 0, dl)).alias("len")]
    aggs += [F.count_if(candidate & F.array_contains(toks, t)).alias(f"df{i}")
             for i, t in enumerate(terms)]
    stats = df.agg(*aggs).first()
    n = stats["n"] or 0
    avgdl = (stats["len"] or 0) / n if n else 1.0
    with_toks = (df.where(candidate).withColumn("_toks", toks)
                 .withColumn("_dl", F.size("_toks")))
    score = F.lit(0.0)
    matched = F.lit(False)
    for i, t in enumerate(terms):
        dfreq = stats[f"df{i}"] or 0
        idf = math.log(1.0 + (n - dfreq + 0.5) / (dfreq + 0.5))
        tf = _tf(F.col("_toks"), t)
        norm = tf + F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("_dl") / F.lit(avgdl))
        score = score + F.when(tf > 0, F.lit(idf) * tf * F.lit(k1 + 1.0) / norm).otherwise(0.0)
        matched = matched | F.array_contains("_toks", t)
    return (with_toks.where(matched).withColumn("score", score)
            .drop("_toks", "_dl"))


def search_top_k(df: DataFrame, field: str, keyword: str, k: int = 5, *,
                 tie_break: Sequence[Column] = (), rank_name: str = "rank") -> DataFrame:
    """The ``k`` rows most relevant to ``keyword``, ranked 1..k, bodies only.

    Order: score rounded to 6 places descending, then ``tie_break``.
    ``orderBy().limit(k)`` runs as a per-partition top-k followed by a
    merge of at most k rows per partition.
    """
    scored = bm25_scores(df, field, keyword)
    order = [F.round("score", 6).desc(), *tie_break]
    top = scored.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return (top.withColumn(rank_name, F.row_number().over(w).cast("int"))
            .select(rank_name, *df.columns))


def unwrap_hits(envelopes: DataFrame, column: str, source_schema) -> DataFrame:
    """Document bodies from search-result envelopes shaped ``hits.hits[]._source``.

    ``column`` holds the envelope as JSON text; an envelope with no hits or
    no ``hits`` field gives no rows.
    """
    env_schema = (f"hits struct<hits: array<struct<_source: "
                  f"{source_schema.simpleString()}>>>")
    parsed = envelopes.select(
        F.from_json(column, env_schema, {"timestampFormat": JSON_TIMESTAMP}).alias("_env"))
    hits = parsed.select(F.explode("_env.hits.hits").alias("_hit"))
    return hits.select("_hit._source.*")
