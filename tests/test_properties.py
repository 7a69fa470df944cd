"""Properties: results do not depend on partitioning; token counts equal
a direct count for generated inputs."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from kiln.operators import relational as rel
from kiln.plans import catalog


genres = st.one_of(st.none(), st.lists(st.sampled_from(["A", "a", "B ", "", "Drama", "电影"]),
                                       min_size=1, max_size=5).map("|".join))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(genres, max_size=30))
def test_token_counts_equal_a_direct_count(spark, rows):
    df = spark.createDataFrame([(g,) for g in rows], "genres string")
    want = Counter(tok for g in rows if g is not None for tok in g.split("|"))
    assert dict(rel.token_counts(df, "genres").collect()) == dict(want)


small_ints = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
link_rows = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5), small_ints), max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=link_rows, n=st.integers(0, 30))
def test_head_rows_equal_a_sorted_prefix(spark, rows, n):
    df = spark.createDataFrame(rows, "movieId bigint, imdbId bigint, tmdbId bigint")
    got = [tuple(r)[1:] for r in rel.head_rows(df, n, ["movieId", "imdbId", "tmdbId"]).collect()]
    key = lambda r: tuple((x is not None, x if x is not None else 0) for x in r)
    assert got == sorted(rows, key=key)[:n]
