"""Token counts, joins, keyed views, heads and consecutive indexes on small
rows built here, plus plan checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from kiln.operators import relational as rel

MOVIES = [(1, "A|B"), (2, "B|B"), (3, ""), (4, None), (5, "C")]
LINKS = [(1,), (1,), (2,), (3,), (4,), (9,)]


def _movies(spark):
    return spark.createDataFrame(MOVIES, "movieId bigint, genres string")


def _links(spark):
    return spark.createDataFrame(LINKS, "movieId bigint")


def test_token_counts_keep_empty_pieces_and_skip_null(spark):
    got = dict(rel.token_counts(_movies(spark), "genres").collect())
    assert got == {"A": 1, "B": 3, "": 1, "C": 1}


def test_joined_token_counts_multiply_by_join_pairs(spark):
    got = dict(rel.joined_token_counts(_links(spark), _movies(spark), "movieId", "genres").collect())
    assert got == {"A": 2, "B": 4, "": 1}


def test_token_counts_no_trim_no_case_fold(spark):
    df = spark.createDataFrame([("Drama|drama|Drama |Drama",), ("|a||",)], "genres string")
    got = dict(rel.token_counts(df, "genres").collect())
    assert got == {"Drama": 2, "drama": 1, "Drama ": 1, "": 3, "a": 1}


def test_joined_counts_equal_raw_join_counts(spark):
    # Brute force: explode over the raw join.
    movies = spark.createDataFrame([(i, f"g{i % 3}|x") for i in range(50)] + [(7, "dup")],
                                   "movieId bigint, genres string")
    facts = spark.createDataFrame([(i % 13,) for i in range(400)] + [(1,)] * 300, "movieId bigint")
    raw = (facts.join(movies, "movieId")
           .select(F.explode(F.split("genres", r"\|", -1)).alias("genre"))
           .groupBy("genre").count())
    assert sorted(raw.collect()) == sorted(
        rel.joined_token_counts(facts, movies, "movieId", "genres").collect())


def test_joined_counts_with_hot_key_on_both_sides(spark):
    # Brute force: explode over the raw join. Key 1 holds about a third of
    # the dimension rows (with differing and NULL genre lists) and of the facts.
    movies = spark.createDataFrame(
        [(i, f"g{i % 4}") for i in range(40)]
        + [(1, "hot|x")] * 15 + [(1, "hot")] * 4 + [(1, None), (None, "orphan")],
        "movieId bigint, genres string")
    facts = spark.createDataFrame([(i % 40,) for i in range(120)] + [(1,)] * 60 + [(None,)],
                                  "movieId bigint")
    raw = (facts.join(movies, "movieId").where(F.col("genres").isNotNull())
           .select(F.explode(F.split("genres", r"\|", -1)).alias("genre"))
           .groupBy("genre").count())
    assert sorted(raw.collect()) == sorted(
        rel.joined_token_counts(facts, movies, "movieId", "genres").collect())


def test_join_keep_keys_exposes_both_keys(spark):
    left = spark.createDataFrame([(1, 10), (1, 11), (2, 20), (None, 30)], "k bigint, a bigint")
    right = spark.createDataFrame([(1, "x"), (3, "y"), (None, "z")], "k bigint, b string")
    out = rel.join_keep_keys(left, right, "k")
    assert out.columns == ["a_k", "b_k", "a", "b"]
    assert sorted(out.collect()) == [(1, 1, 10, "x"), (1, 1, 11, "x")]
    assert sorted(rel.join_using(left, right, "k").collect()) == sorted(out.collect())


def test_distinct_by_key_takes_smallest_with_null_lowest(spark):
    df = spark.createDataFrame([(1, 2, 5), (1, 2, None), (1, 2, 3), (1, 3, 9), (1, 3, 9)],
                               "movieId bigint, imdbId bigint, tmdbId bigint")
    out = rel.distinct_by_key(df, ["movieId", "imdbId"], [F.col("tmdbId")])
    assert sorted(out.collect(), key=repr) == sorted([(1, 2, None), (1, 3, 9)], key=repr)


def test_head_rows_orders_nulls_first_and_numbers_from_zero(spark):
    df = spark.createDataFrame([(2, "b"), (1, None), (1, "a"), (3, "c")], "movieId bigint, title string")
    out = rel.head_rows(df, 3, ["movieId", "title"]).collect()
    assert [tuple(r) for r in out] == [(0, 1, None), (1, 1, "a"), (2, 2, "b")]
    assert rel.head_rows(df.limit(0), 1, ["movieId"]).count() == 0


def test_consecutive_index_is_gap_free_and_partition_independent(spark):
    rows = [(i % 97, f"t{i % 5}") for i in range(3000)]
    for parts in (1, 3, 16):
        df = spark.createDataFrame(rows, "movieId bigint, title string").repartition(parts)
        out = rel.with_consecutive_index(df, ["movieId", "title"]).collect()
        assert sorted(r["index"] for r in out) == list(range(len(rows)))
        ordered = [(r["movieId"], r["title"]) for r in sorted(out, key=lambda r: r["index"])]
        assert ordered == sorted(rows)


def test_token_count_plan_stays_in_the_jvm_with_partial_aggregation(spark, sf_dir):
    from kiln.plans.catalog import rated_genre_counts
    plan = rated_genre_counts(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("HashAggregate") >= 4  # partial and final, before and after the join


def test_tag_counts_fold_spellings_like_a_direct_count(spark, sf_dir):
    from collections import Counter

    import pyarrow.parquet as pq

    from kiln.functions.text import fold_text
    from kiln.plans.catalog import tag_counts
    table = pq.read_table(f"{sf_dir}/tags.parquet", columns=["movieId", "tag"]).to_pylist()
    want = Counter((r["movieId"], fold_text(r["tag"])) for r in table
                   if r["tag"] is not None and fold_text(r["tag"]) != "")
    got = {(r["movieId"], r["tag"]): r["n"] for r in tag_counts(spark, sf_dir).collect()}
    assert got == dict(want)


def test_fold_text_cases():
    from kiln.functions.text import fold_text
    # Made-up spellings of one tag: full-width, decomposed accent, no-break space.
    assert fold_text("ＳＣＩ-ＦＩ") == fold_text(" sci-fi\u00a0") == "sci-fi"
    assert fold_text("Cafe\u0301") == fold_text("CAFÉ") == "café"
    assert fold_text(None) is None and fold_text("\u3000") == ""


def test_bag_difference_counts_whole_rows(spark):
    schema = "a int, b string"
    one = spark.createDataFrame([(1, None), (1, None), (1, ""), (2, "x"), (3, "y")], schema)
    two = spark.createDataFrame([(1, None), (1, ""), (1, ""), (2, "x"), (4, "X")], schema)
    expected = {(1, None, 2, 1), (1, "", 1, 2), (3, "y", 1, 0), (4, "X", 0, 1)}
    assert {tuple(r) for r in rel.bag_difference(one, two).collect()} == expected
    assert {(a, b, n, m) for a, b, m, n in map(tuple, rel.bag_difference(two, one).collect())} == expected
    assert rel.bag_difference(one, one).collect() == []
