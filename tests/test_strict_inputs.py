"""Inputs that look almost right: near-JSON, Han radicals, misplaced markup."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from kiln.functions.text import search_token_count, search_tokens
from kiln.operators.graph import parse_records
from kiln.operators.relational import join_using
from kiln.plans.questions import load_questions, question_drop

# Made up for the test: texts that are not exactly one JSON object.
BAD = ["{'info':'OK'}", '{"info":"OK"} junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "NaN", '{"a":NaN}',
       '{"a":1}] junk', '{"a":1}]', '{"a":1} ] , [{"b":2}', '{"a":1}] junk}', '{"a":1}}', '{"info":"O', "[1]", '["a"]', "3", '"text"', "null", "", None]


def test_tokens_and_their_count_follow_one_rule(spark):
    df = spark.createDataFrame([("⼀⼆ abc",), ("电影x1 Y",), ("",), (None,)], "t string")
    rows = df.select(search_tokens("t").alias("t"), search_token_count("t").alias("n")).collect()
    assert [r["t"] for r in rows] == [["⼀", "⼆", "abc"], ["电", "影", "x1", "y"], [], []]
    assert [r["n"] for r in rows] == [3, 4, 0, 0]


def test_drop_refuses_a_collection_it_did_not_make(spark, sf_dir):
    load_questions(spark, sf_dir, "kept_questions")
    with pytest.raises(ValueError, match="exists already"):
        question_drop(spark, sf_dir, "kept_questions")


def test_join_on_shared_names_keeps_both_keys(spark):
    left = spark.createDataFrame([(1, 2, "x"), (1, 2, "x"), (1, None, "y")], "u int, m int, tag string")
    right = spark.createDataFrame([(1, 2, 3.0), (9, 9, None)], "u int, m int, rating double")
    out = join_using(left, right, ["u", "m"])
    assert out.columns == ["a_u", "b_u", "a_m", "b_m", "tag", "rating"]
    assert out.where(F.col("a_u") == F.col("b_u")).count() == 2
