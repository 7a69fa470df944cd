"""Keyword tokens, match filter, BM25 ranking and hit unwrapping."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from kiln.functions.text import search_tokens
from kiln.operators import search

# Made-up documents.
DOCS = [(1, "Red fox"), (2, "red red fox"), (3, "blue whale"), (4, None)]


def _docs(spark):
    return spark.createDataFrame(DOCS, "id bigint, question string")


def test_tokens_split_han_characters_and_fold_case(spark):
    row = spark.range(1).select(search_tokens(F.lit("Hello, 电影好看! Straße 42x")).alias("t")).first()
    assert row["t"] == ["hello", "电", "影", "好", "看", "straße", "42x"]
    assert spark.range(1).select(search_tokens(F.lit(None).cast("string"))).first()[0] == []


def test_keyword_ranks_by_bm25(spark):
    top = search.search_top_k(_docs(spark), "question", "RED", 5,
                              tie_break=[F.col("id").asc_nulls_last()]).collect()
    assert [(r["rank"], r["id"]) for r in top] == [(1, 2), (2, 1)]
    assert search.search_top_k(_docs(spark), "question", "zebra", 5).count() == 0


def test_delete_by_query_keeps_null_and_unmatched(spark):
    left = search.delete_matching(_docs(spark), "question", "red")
    assert sorted(r["id"] for r in left.collect()) == [3, 4]
    assert search.delete_matching(_docs(spark), "question", None).count() == 0


def test_match_filter_forms(spark):
    df = _docs(spark)
    assert sorted(r["id"] for r in search.match_filter(df, "question", "FOX whale").collect()) == [1, 2, 3]
    assert search.match_filter(df, "question", None).count() == 4
    assert search.match_filter(df, "question", "!!! ...").count() == 0


def _brute_scores(texts, keyword, k1=1.2, b=0.75):
    def toks(t):
        if t is None:
            return []
        spaced = re.sub(r"([一-鿿])", r" \1 ", t.lower())
        return re.findall(r"[^\W_]+", spaced)
    docs = [toks(t) for t in texts]
    terms = list(dict.fromkeys(toks(keyword)))
    live = [d for d in docs if d]
    n, avgdl = len(live), sum(map(len, live)) / len(live)
    out = []
    for d in docs:
        s, hit = 0.0, False
        for t in terms:
            tf = d.count(t)
            if tf:
                hit = True
                df = sum(1 for x in docs if t in x)
                idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
                s += idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len(d) / avgdl))
        out.append(s if hit else None)
    return out


def test_scores_equal_a_direct_computation(spark):
    texts = ["the cat and the hat", "Der Hund und die Katze", "le chat", "cat cat cat",
             "", None, "猫 和 狗", "the the the the the the", "a cat", "hat"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id bigint, question string")
    got = {r["id"]: r["score"] for r in search.bm25_scores(df, "question", "the cat 猫").collect()}
    want = _brute_scores(texts, "the cat 猫")
    assert set(got) == {i for i, s in enumerate(want) if s is not None}
    for i, s in got.items():
        assert abs(s - want[i]) < 1e-9


def test_unwrap_hits_skips_envelopes_without_hits(spark):
    from kiln.sources.tables import QUESTIONS, nullable
    env = spark.createDataFrame(
        [('{"hits": {"hits": [{"_source": {"id": 1, "question": "q1"}}, '
          '{"_source": {"id": 2, "question": null}}]}}',),
         ('{"hits": {"hits": []}}',), ('{"took": 1}',)], "envelope string")
    out = search.unwrap_hits(env, "envelope", nullable(QUESTIONS))
    assert out.columns == QUESTIONS.fieldNames()
    assert sorted((r["id"], r["question"]) for r in out.collect()) == [(1, "q1"), (2, None)]


def test_token_count_equals_token_array_size(spark):
    texts = ["Hello, 电影好看! Straße 42x", "", None, "abc漢def〇1", "İstanbul ÇAY", "a-b_c d", "  "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from kiln.functions.text import search_token_count
    rows = df.select(F.size(search_tokens("t")).alias("a"), search_token_count("t").alias("b")).collect()
    assert all(r["a"] == r["b"] for r in rows)
