"""CSV dumps and loads, JDBC reads and writes, safe table writes, batches."""

from __future__ import annotations

import uuid

import pytest

from kiln.operators.batches import map_batches
from kiln.plans.catalog import load_csv_tables
from kiln.sinks.tables import copy_table, write_new
from kiln.sources.csv import cast_by_position, read_csv_text, write_csv_dump
from kiln.sources.tables import TAGS

LINKS = "movieId bigint, imdbId bigint, tmdbId bigint"


def test_csv_round_trip_keeps_null_and_empty_apart(spark, scratch_dir):
    rows = [(1, 2, 'say "hi", ok', 5), (1, 3, "", None), (2, 4, None, 7),
            (3, 5, "line\nbreak ", 9), (4, 6, "  spaced  ", 1)]
    df = spark.createDataFrame(rows, "userId bigint, movieId bigint, tag string, timestamp bigint")
    path = write_csv_dump(df, f"{scratch_dir}/tags")
    raw = read_csv_text(spark, path, TAGS.fieldNames())
    loaded, rejected = cast_by_position(raw, TAGS, ["userId", "movieId"])
    assert rejected.count() == 0
    assert sorted(loaded.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_csv_rejects_bad_casts_empty_keys_and_short_lines(spark, scratch_dir):
    path = f"{scratch_dir}/bad.csv"
    # Made-up lines with a bad number, an empty key and a short row.
    with open(path, "w", encoding="utf-8") as f:
        f.write("a,b,c,d\n1,2,ok,3\nx,2,bad cast,3\n,2,empty key,3\n5,6\n7,8,\"\",\n")
    raw = read_csv_text(spark, path, TAGS.fieldNames())
    loaded, rejected = cast_by_position(raw, TAGS, ["userId", "movieId"])
    assert sorted(tuple(r) for r in loaded.collect()) == [(1, 2, "ok", 3), (7, 8, "", None)]
    reasons = sorted(r["reason"] for r in rejected.collect())
    assert reasons == ["cast:userId", "empty:userId", "field count"]
    assert all(r["raw_text"] for r in rejected.collect())


@pytest.mark.parametrize("multiline", [True, False])
def test_quarantine_keeps_the_text_of_each_line(spark, scratch_dir, multiline):
    """Made-up lines; those that are rejected must come back as they were."""
    good = ["1,2,fine,3", '7,8,"",']
    bad = ["1, x2 ,\"3\",4", ",2,no key,3", "5,6", '1,2,"a ""quoted"", text",x', "1,2,3,4,5", "1,2,3,4,", "1,2,3,4,5,6"]
    if multiline:
        bad.append('x,2,"two\nlines",3')
    path = f"{scratch_dir}/tags.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(["a,b,c,d", *good, *bad]) + "\n")
    name = f"quarantined_{multiline}".lower()
    report = load_csv_tables(spark, {"tags": path}, name, f"{scratch_dir}/bad", create={"tags": TAGS},
                             location=f"{scratch_dir}/db", multiline=multiline)
    assert [tuple(r) for r in report.collect()] == [("tags", len(good), len(bad))]
    assert sorted(r["raw_text"] for r in spark.read.parquet(f"{scratch_dir}/bad/tags").collect()) == sorted(bad)


def test_write_new_refuses_to_overwrite_its_input(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    spark.range(5).write.parquet(path)
    df = spark.read.parquet(path)
    with pytest.raises(ValueError):
        write_new(df.where("id > 1"), path, mode="overwrite")
    assert spark.read.parquet(path).count() == 5


def test_copy_fails_and_changes_nothing_when_target_exists(spark, scratch_dir):
    path = f"{scratch_dir}/copy"
    copy_table(spark.range(3), path)
    with pytest.raises(Exception):
        copy_table(spark.range(10), path)
    assert spark.read.parquet(path).count() == 3


def test_batches_are_bounded_and_cover_every_row(spark):
    df = spark.range(0, 1234, numPartitions=3)
    seen = []
    report = map_batches(df, lambda b: seen.append(len(b)), 100).collect()
    assert sum(r["n"] for r in report) == 1234
    assert all(1 <= r["n"] <= 100 for r in report)
    assert len({r["batch_id"] for r in report}) == len(report)
