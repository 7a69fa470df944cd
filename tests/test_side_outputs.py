"""Outputs jobs write besides their result: caches, archives, rejects,
quarantines and reports."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import functions as F

from kiln.plans import addresses, catalog, film_graph, scored_sets
from kiln.sources.tables import read_table


def test_enrichment_caches_archives_and_counts(spark, sf_dir, scratch_dir):
    target = f"{scratch_dir}/enrich"
    result = addresses.address_enrich(spark, sf_dir, target=target)
    ok = result.where("status = 'ok'")
    cache = spark.read.parquet(f"{target}/cache")
    old = read_table(spark, sf_dir, "address_cache")
    assert cache.count() == old.count() + ok.count()
    assert old.exceptAll(cache).count() == 0
    assert ok.select("address", "longitude", "latitude").exceptAll(cache).count() == 0
    archive = spark.read.parquet(f"{target}/archive")
    assert archive.count() == ok.count() == archive.select("address").distinct().count()
    counts = dict(spark.read.parquet(f"{target}/status_counts").collect())
    assert sum(counts.values()) == result.count()
    assert counts == dict(result.groupBy("status").count().collect())


def test_store_writes_reject_writes_without_score(spark, sf_dir, scratch_dir):
    store = f"{scratch_dir}/store"
    scored_sets.scored_set_batch_write(spark, sf_dir, store=store).count()
    rejects = spark.read.parquet(*[str(p) for p in Path(store).glob("_rejects-*")])
    nulls = read_table(spark, sf_dir, "score_writes").where(F.col("score").isNull())
    assert rejects.count() == nulls.count() > 0


def test_upsert_quarantines_rows_without_key(spark, odd_dir, scratch_dir):
    target = f"{scratch_dir}/movies"
    catalog.movies_connector_upsert(spark, odd_dir, target=target)
    rejected = spark.read.parquet(f"{target}_rejected")
    feed = read_table(spark, odd_dir, "movie_updates")
    assert rejected.count() == feed.where(F.col("movieId").isNull()).count()


def test_film_records_quarantine_bodies_that_are_not_objects(spark, sf_dir, scratch_dir):
    film_graph.film_entity_attributes(spark, sf_dir, quarantine=f"{scratch_dir}/q").count()
    bad = spark.read.parquet(f"{scratch_dir}/q")
    total = read_table(spark, sf_dir, "film_records").count()
    good = film_graph.g.parse_records(read_table(spark, sf_dir, "film_records"))[0].count()
    assert bad.count() == total - good
