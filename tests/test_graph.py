"""Entity records to long form, graph nodes and edges, merges and exports."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from kiln.operators import graph as g
from kiln.plans import film_graph

RECORDS = {"M1": {"name": "M1", "director": [], "cast": ["Ann", "Ann", "", " "]},
           "M2": {"name": "M2", "director": ["Ann"], "cast": ["Ann ", "M1"]}}


def _records(spark, records=RECORDS, invalid=()):
    rows = [(e, json.dumps(b, ensure_ascii=False), i) for i, (e, b) in enumerate(records.items())]
    rows += [(f"bad{i}", text, 100 + i) for i, text in enumerate(invalid)]
    return spark.createDataFrame(rows, "entity string, body string, pos int").withColumn(
        "crawled_at", F.timestamp_seconds("pos"))


def _items(spark, renames=None, **kw):
    parsed, _ = g.parse_records(_records(spark, **kw))
    rows = g.attribute_rows(g.latest_records(parsed), ["entity", "crawled_at"])
    return g.graph_items(rows, F.struct("crawled_at", "entity"),
                         renames if renames is not None else {})


def test_nodes_take_the_label_ranked_first(spark):
    nodes = dict(g.graph_nodes(_items(spark)).collect())
    assert nodes == {"M1": "name", "M2": "name", "Ann": "director", "Ann ": "cast"}


def test_edges_count_repeated_assertions(spark):
    items = _items(spark)
    edges = {(r["src"], r["rel"], r["dst"]): r["n"]
             for r in g.graph_edges(items, g.graph_nodes(items)).collect()}
    assert edges == {("M1", "cast", "Ann"): 2, ("M2", "director", "Ann"): 1,
                     ("M2", "cast", "Ann "): 1, ("M2", "cast", "M1"): 1}


def test_every_edge_endpoint_is_a_node(spark):
    items = _items(spark)
    nodes = g.graph_nodes(items)
    edges = g.graph_edges(items, nodes)
    ids = nodes.select(F.col("id").alias("x"))
    assert edges.join(ids, edges.src == ids.x, "left_anti").count() == 0
    assert edges.join(ids, edges.dst == ids.x, "left_anti").count() == 0


def test_blank_values_include_no_break_and_ideographic_spaces(spark):
    recs = {"F": {"name": "F", "cast": [" ", "　 ", "x "], "note": " "}}
    values = {r["value"] for r in g.attribute_values(_items(spark, records=recs)).collect()}
    assert values == {"F", "x "}


def test_entity_attributes_keep_order_and_tell_lists_from_strings(spark):
    # The three bodies that are not JSON objects are made up for the test.
    parsed, rejected = g.parse_records(_records(spark, invalid=['{"name": "cut', "[1, 2]", '"s"']))
    rows = [tuple(r) for r in g.entity_attributes(parsed, ["entity"])
            .where(F.col("entity") == "M1").orderBy("attr_pos", "item_pos").collect()]
    assert rows[0] == ("M1", "name", 0, False, None, "M1")
    assert rows[1] == ("M1", "director", 1, True, None, None)
    assert [r[5] for r in rows[2:]] == ["Ann", "Ann", "", " "]
    assert rejected.count() == 3


def test_renamed_labels(spark):
    recs = {"F": {"name": "F", "to_url": "u", "actors": ["A"], "其他": ["x"]}}
    got = {r["attribute"] for r in g.attribute_values(_items(spark, records=recs, renames=g.LABEL_RENAMES)).collect()}
    assert got == {"电影名称", "百度链接", "演员名称", "其他"}


def test_merge_keeps_attributes_missing_from_later_crawls(spark):
    rows = [("E", json.dumps({"name": "E", "a": ["1"], "b": "x"}), 1),
            ("E", json.dumps({"name": "E", "c": ["3"], "a": ["2", "2"]}), 2)]
    df = spark.createDataFrame(rows, "entity string, body string, t long").withColumn(
        "crawled_at", F.timestamp_seconds("t"))
    parsed, _ = g.parse_records(df)
    merged = {r["attribute"]: (r["attr_pos"], r["is_list"], r["values"])
              for r in g.merge_records(parsed).collect()}
    assert merged == {"name": (0, False, ["E"]), "a": (1, True, ["2", "2"]),
                      "b": (2, False, ["x"]), "c": (3, True, ["3"])}


def test_merge_of_odd_crawls_on_both_ways(spark):
    # The bodies, one of them cut off, are made up for the test.
    rows = [("E", '{"a": "1", "b": "2", "a": "3"}', 5), ("E", '{"c": "z", "a": "9"}', 5), ("E", '{"c": "z", "a": "9"}', 5),
            ("E", '{"d": null, "b": []}', None), ("E", '{"a": "cut', 9), ("E", "{}", 9), ("E", None, 9),
            (None, '{"a": "1"}', 1), (None, '{"b": "2", "a": "3"}', 2), ("F", "{}", 1)]
    df = spark.createDataFrame(rows, "entity string, body string, t long").withColumn(
        "crawled_at", F.timestamp_seconds("t"))
    parsed, _ = g.parse_records(df)
    for most in (10_000, 1):
        merged = {(r["entity"], r["attribute"]): (r["attr_pos"], r["is_list"], r["values"])
                  for r in g.merge_records(parsed, most=most).collect()}
        assert merged == {("E", "d"): (0, False, [None]), ("E", "b"): (1, False, ["2"]), ("E", "a"): (2, False, ["9"]),
                          ("E", "c"): (3, False, ["z"]), (None, "a"): (0, False, ["3"]), (None, "b"): (1, False, ["2"])}
    assert g.merge_records(parsed.limit(0)).collect() == []


def test_record_lines_round_trip_with_literal_unicode(spark):
    rows = [("电影  ", json.dumps({"name": "电影", "类型": ["a\"b", "c\\d"], "n": "é"}), 1)]
    df = spark.createDataFrame(rows, "entity string, body string, t long").withColumn(
        "crawled_at", F.timestamp_seconds("t"))
    parsed, _ = g.parse_records(df)
    line = g.record_lines(g.merge_records(parsed)).first()["line"]
    assert "电影" in line and "\\u" not in line
    back = json.loads(line)
    assert list(back) == ["电影  "]
    assert list(back["电影  "].items()) == [("name", "电影"), ("类型", ["a\"b", "c\\d"]), ("n", "é")]


def test_expand_records_runs_caller_code(spark):
    out = g.expand_records(_records(spark, invalid=["not json"]), g.attribute_name_elements)
    got = sorted(tuple(r) for r in out.collect())
    assert got == sorted([("M1", "has_attribute", a) for a in RECORDS["M1"]]
                         + [("M2", "has_attribute", a) for a in RECORDS["M2"]])


def steps_from(start, edges):
    """Distances by plain breadth-first search."""
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found, last = {start: 0}, [start]
    while last:
        last = [b for a in last for b in sorted(near.get(a, ())) if found.setdefault(b, found[a] + 1) == found[a] + 1]
        last = list(dict.fromkeys(last))
    return found


def test_film_distances_equal_plain_search(spark, sf_dir):
    edges = [(r["src"], r["dst"]) for r in film_graph.film_graph_edges(spark, sf_dir).where("rel = '演员名称'").collect()]
    sizes = {a: len({d for s, d in edges if s == a}) for a, _ in edges}
    start = min(sizes, key=lambda a: (-sizes[a], a))
    assert dict(map(tuple, film_graph.film_actor_distance(spark, sf_dir).collect())) == steps_from(start, edges)
    assert film_graph.film_actor_distance(spark, sf_dir, start="no such film").collect() == []


def test_distances_along_chains_and_circles(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "a"), ("d", "e"), ("e", "e"), ("e", "f"), ("x", "y"), ("b", "a")]
    found = g.distances(spark.createDataFrame(edges, "src string, dst string"), spark.createDataFrame([("a",)], "id string"))
    assert dict(map(tuple, found.collect())) == steps_from("a", edges)


def test_repeated_attributes_keep_first_place_and_last_value(spark):
    bodies = [("A", '{"x":"1","y":["b",""," b"],"x":["2","3"],"z":[]}'), ("B", "{}"), ("C", "[1]"), ("D", None)]
    rows = g.keyed_attributes(spark.createDataFrame(bodies, "entity string, body string")).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("A", "x", 0, True, ["2", "3"]), ("A", "y", 1, True, ["b", "", " b"]), ("A", "z", 2, True, [])]
