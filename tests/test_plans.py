"""Physical plans: Python stages only where pages are parsed or caller code
runs; filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import re

import pytest

from kiln.operators import graph
from kiln.plans import addresses, catalog, film_graph, questions, scored_sets

PYTHON_NODES = re.compile(r"MapInPandas|PythonUDF|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [catalog.genre_counts_to_table, catalog.rated_genre_counts,
            catalog.ratings_latest_per_pair, catalog.links_keyed_view, catalog.movies_head_rows,
            catalog.links_to_documents, questions.question_search_top5,
            questions.question_match_filter, scored_sets.scored_set_snapshot,
            scored_sets.expire_keys, film_graph.film_graph_nodes, film_graph.film_records_merge,
            addresses.geocode_reply_parse, addresses.resolve_addresses,
            addresses.uncached_addresses]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_stage(spark, sf_dir, job):
    assert not PYTHON_NODES.search(_plan(job(spark, sf_dir)))


def test_rated_genre_counts_reads_only_the_needed_columns(spark, sf_dir):
    plan = _plan(catalog.rated_genre_counts(spark, sf_dir))
    assert "ReadSchema: struct<movieId:bigint>" in plan
    assert "ReadSchema: struct<movieId:bigint,genres:string>" in plan


def test_crawls_meet_as_text_before_they_are_unnested(spark, sf_dir):
    plan = _plan(film_graph.film_records_merge(spark, sf_dir))
    assert "Exchange" in plan and "Exchange" not in plan[:plan.index("Generate")]


def test_export_lines_are_joined_where_the_crawls_met(spark, sf_dir):
    plan = _plan(graph.record_lines(film_graph.film_records_merge(spark, sf_dir)))
    assert "Exchange" in plan and "Exchange" not in plan[:plan.index("Generate")]
