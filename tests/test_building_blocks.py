"""Keyed JSON files, SQL runner, single-row insert, documents and the live
service resolver."""

from __future__ import annotations

import json
from kiln.operators import graph as g
from kiln.plans.catalog import reflected_scan, sql_query
from kiln.sources.keyed_json import keyed_json_scan


def test_keyed_json_scan_keeps_entity_and_attribute_order(spark, scratch_dir):
    records = {"Zeta": {"name": "Zeta", "类型": ["b", "a"], "to_url": "u1"},
               "Alpha": {"name": "Alpha", "director": []}}
    with open(f"{scratch_dir}/films.json", "w", encoding="utf-8") as f:
        json.dump(records, f, ensure_ascii=False, indent=1)
    rows = keyed_json_scan(spark, f"{scratch_dir}/films.json").orderBy("entity_pos").collect()
    assert [(r["entity_pos"], r["entity"]) for r in rows] == [(0, "Zeta"), (1, "Alpha")]
    parsed, rejected = g.parse_records(keyed_json_scan(spark, f"{scratch_dir}/films.json"))
    attrs = g.attribute_rows(parsed, ["entity"]).where("entity = 'Zeta'").orderBy("attr_pos").collect()
    assert [(r["attribute"], r["items"]) for r in attrs] == [
        ("name", ["Zeta"]), ("类型", ["b", "a"]), ("to_url", ["u1"])]
    assert rejected.count() == 0


def test_sql_query_with_views_args_and_first_row(spark):
    links = spark.createDataFrame([(1, 2), (3, 4)], "movieId bigint, imdbId bigint")
    out = sql_query(spark, "SELECT * FROM l WHERE movieId > :m ORDER BY movieId", {"m": 0},
                    views={"l": links})
    assert out.count() == 2
    assert sql_query(spark, "SELECT * FROM l ORDER BY movieId", just_one=True).collect()[0]["movieId"] == 1
    links.write.mode("overwrite").saveAsTable("reflected_links")
    assert reflected_scan(spark, "reflected_links").columns == ["movieId", "imdbId"]
