"""Entity records → long-form attributes → property graph.

A record is a JSON object whose attributes are strings or lists of
strings. It is parsed into an ordered ``map<string, variant>`` (attribute
order is kept; keys are not sorted), then unnested into one row per value.
The graph has one node per distinct non-blank value, labelled by the
attribute that ranks first in the input, and typed edges from each record's
entity to its values. Every step is a join or a grouped aggregation; no
record, label or value set is collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from kiln.functions.documents import json_object, read_object
from kiln.functions.text import not_blank
from kiln.session import run_folder

# Attribute names the graph stores under other labels: the record's title,
# its source link and its cast list.
LABEL_RENAMES = {"name": "电影名称", "to_url": "百度链接", "actors": "演员名称"}
NAME_ATTRIBUTE = "name"


def rename_labels(attribute: Column | str, mapping: Mapping[str, str] = LABEL_RENAMES) -> Column:
    """Rename through ``mapping``; names not in it pass through unchanged."""
    attr = F.col(attribute) if isinstance(attribute, str) else attribute
    if not mapping:
        return attr
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, attr), attr)


def parse_records(df: DataFrame, body: str = "body") -> tuple[DataFrame, DataFrame]:
    """Split rows into (parsed, rejected) by whether ``body`` is a JSON object.

    Parsed rows gain ``_attrs``: the object as an ordered
    ``map<string, variant>``. Rejected rows (cut-off text, arrays, scalars)
    keep their original columns for quarantine.
    """
    parsed = df.withColumn("_attrs", json_object(body))
    return parsed.where(F.col("_attrs").isNotNull()), \
        parsed.where(F.col("_attrs").isNull()).drop("_attrs")


def attribute_rows(parsed: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One row per attribute: ``attr_pos, attribute, is_list, items``.

    A list gives its items as strings; a string gives a one-item list. A
    JSON null counts as a string whose value is NULL.
    """
    ex = parsed.select(*keep, F.posexplode("_attrs").alias("attr_pos", "attribute", "_v"))
    arr = F.try_variant_get("_v", "$", "array<string>")
    return ex.select(
        *keep, F.col("attr_pos").cast("int").alias("attr_pos"), "attribute",
        arr.isNotNull().alias("is_list"),
        F.when(arr.isNotNull(), arr)
         .otherwise(F.array(F.try_variant_get("_v", "$", "string"))).alias("items"))


def entity_attributes(parsed: DataFrame, keep: Iterable[str] = ("entity", "crawled_at")
                      ) -> DataFrame:
    """One row per attribute value, in body order, scalars told from lists.

    Columns: ``*keep, attribute, attr_pos, is_list, item_pos, value``. A
    string gives one row with NULL ``item_pos``; a list one row per item
    from 0; an empty list one row with NULL ``item_pos`` and ``value``.
    Values are exactly as stored.
    """
    keep = list(keep)
    rows = attribute_rows(parsed, keep)
    ex = rows.select(*keep, "attribute", "attr_pos", "is_list",
                     F.posexplode_outer("items").alias("_ipos", "value"))
    return ex.select(*keep, "attribute", "attr_pos", "is_list",
                     F.when(F.col("is_list"), F.col("_ipos")).cast("int").alias("item_pos"),
                     "value")


def latest_records(parsed: DataFrame, key: str = "entity", order: Iterable[str] = ("crawled_at",),
                   tie: str = "body") -> DataFrame:
    """Per key the parsed row with the greatest (order..., tie).

    ``tie`` is the record's JSON text. Only the text is shuffled, and parsed
    again for the rows chosen; a grouped maximum reduces an entity crawled
    very often before the shuffle.
    """
    order = list(order)
    out = parsed.groupBy(key).agg(F.max(F.struct(*order, tie)).alias("_r"))
    return out.select(key, *[F.col(f"_r.{c}").alias(c) for c in order],
                      json_object(F.col(f"_r.{tie}")).alias("_attrs"))


def graph_items(records: DataFrame, rank: Column, renames: Mapping[str, str] = LABEL_RENAMES
                ) -> DataFrame:
    """Long form of records for graph building.

    ``records`` has ``entity`` and ``attribute, attr_pos, is_list, items``.
    Returns ``entity, attribute, label, is_list, claim, value`` where
    ``claim`` is the record's ``rank`` with the attribute position appended
    (smaller claims come first in the input) and ``value`` is one item
    (NULL for an empty list).
    """
    return records.select(
        "entity", "attribute", rename_labels("attribute", renames).alias("label"), "is_list",
        F.struct(rank.alias("r"), F.col("attr_pos").alias("p")).alias("claim"),
        F.explode_outer("items").alias("value"))


def label_ranks(items: DataFrame) -> DataFrame:
    """Per label its smallest claim: a list claims even when empty, a scalar only
    when non-blank."""
    claims = items.where(F.col("is_list") | not_blank("value"))
    return claims.groupBy("label").agg(F.min("claim").alias("rank"))


def graph_nodes(items: DataFrame) -> DataFrame:
    """One node per distinct non-blank value, labelled by its best-ranked label.

    Values are untrimmed and case-sensitive. The table of label ranks has
    one row per label and is joined as a normal relation; adaptive
    execution broadcasts it when its measured size is small.
    """
    values = (items.where(not_blank("value"))
              .select(F.col("value").alias("id"), "label").distinct())
    ranked = values.join(label_ranks(items), "label")
    return ranked.groupBy("id").agg(F.min_by("label", "rank").alias("label"))


def asserted_edges(items: DataFrame, skip_attribute: str = NAME_ATTRIBUTE) -> DataFrame:
    """(src, rel, dst, n): each non-blank value asserts entity -label-> value.

    The original name attribute is skipped; a repeated list item asserts
    its edge again, which ``n`` counts.
    """
    edges = items.where((F.col("attribute") != F.lit(skip_attribute)) & not_blank("value"))
    return (edges.groupBy(F.col("entity").alias("src"), F.col("label").alias("rel"),
                          F.col("value").alias("dst"))
            .agg(F.count(F.lit(1)).alias("n")))


def graph_edges(items: DataFrame, nodes: DataFrame) -> DataFrame:
    """Asserted edges whose source entity is a node id."""
    return asserted_edges(items).join(nodes.select(F.col("id").alias("src")), "src", "left_semi")


def node_degrees(edges: DataFrame) -> DataFrame:
    """Per (node, edge type): distinct outgoing and incoming edges.

    Columns ``id, rel, out_edges, in_edges``; a node appears with every edge
    type it takes part in.
    """
    out = edges.groupBy(F.col("src").alias("id"), "rel").agg(F.count(F.lit(1)).alias("out_edges"))
    inc = edges.groupBy(F.col("dst").alias("id"), "rel").agg(F.count(F.lit(1)).alias("in_edges"))
    both = out.join(inc, ["id", "rel"], "full_outer")
    return both.select("id", "rel", F.coalesce("out_edges", F.lit(0)).alias("out_edges"),
                       F.coalesce("in_edges", F.lit(0)).alias("in_edges"))


def distances(edges: DataFrame, start: DataFrame) -> DataFrame:
    """(id, distance): the least number of ``edges`` (src, dst), in either direction, from ``start`` (id).

    Breadth first: a step reads the edges of the nodes found last. Their neighbours
    are new unless they were found in the same or the step before, so no step looks at
    all nodes found so far. Every step is written, and the search ends when one finds
    nothing. Nodes out of reach have no row.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "distances")
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.dropna().distinct().checkpoint()
    schema = StructType([StructField("id", StringType()), StructField("distance", IntegerType())])
    found, step = start.select("id", F.lit(0).alias("distance")), 0
    last = spark.createDataFrame([], schema)
    while True:
        found.write.parquet(f"{folder}/step={step}")
        found = spark.read.schema(schema).parquet(f"{folder}/step={step}")
        if found.isEmpty():
            return spark.read.schema(schema).parquet(folder).drop("step")
        step += 1
        near = both.join(found.select(F.col("id").alias("src")), "src", "left_semi").select(F.col("dst").alias("id"))
        known = found.select("id").unionByName(last.select("id"))
        last, found = found, near.distinct().join(known, "id", "left_anti").withColumn("distance", F.lit(step))


def keyed_attributes(records: DataFrame, key: str = "entity", body: str = "body") -> DataFrame:
    """One row per attribute of each record: (key, attribute, attr_pos, is_list, values).

    Names and items are as written. An attribute that is repeated in a body keeps its
    first place and its last value. Bodies that aren't JSON objects give no rows.
    """
    parsed, _ = parse_records(records, body)
    names = parsed.select(key, F.map_entries("_attrs").alias("_all"),
                          F.posexplode(F.array_distinct(F.map_keys("_attrs"))).alias("attr_pos", "attribute"))
    value = F.element_at(F.filter("_all", lambda e: e["key"] == F.col("attribute")), -1)["value"]
    items = F.try_variant_get(value, "$", "array<string>")
    return names.select(key, "attribute", F.col("attr_pos").cast("int").alias("attr_pos"),
                        items.isNotNull().alias("is_list"),
                        F.coalesce(items, F.array(F.try_variant_get(value, "$", "string"))).alias("values"))


def attribute_values(items: DataFrame) -> DataFrame:
    """Distinct (attribute, value) over non-blank values, attribute renamed."""
    return (items.where(not_blank("value"))
            .select(F.col("label").alias("attribute"), "value").distinct())


def _merged(rows: DataFrame, key: str) -> DataFrame:
    """Attributes of each ``key``, where ``_place`` orders the rows that ``attribute_rows`` unnested."""
    seen = F.struct("_place", "attr_pos")
    agg = (rows.groupBy(key, "attribute")
           .agg(F.max_by(F.struct("is_list", "items"), seen).alias("_last"), F.min(seen).alias("_first")))
    w = Window.partitionBy(key).orderBy("_first")
    return agg.select(key, "attribute",
                      (F.row_number().over(w) - 1).cast("int").alias("attr_pos"),
                      F.col("_last.is_list").alias("is_list"),
                      F.col("_last.items").alias("values"))


def merge_records(parsed: DataFrame, key: str = "entity", order: str = "crawled_at",
                  tie: str = "body", most: int = 10_000) -> DataFrame:
    """Merge all rows of each entity: the last row carrying an attribute sets it.

    Rows are ordered by (order, tie), where ``tie`` is the record's JSON text.
    ``attr_pos`` numbers attributes by (first row holding them, their position
    there). Returns one row per (entity, attribute) with ``is_list`` and
    ``values`` (a string becomes a one-item list).

    An entity's rows meet as text, once, and are unnested where they met. Those
    of an entity with more than ``most`` rows are reduced to one per attribute
    before they meet. Only the 1000 largest such entities are told apart, so
    their table stays small; any other has less than a thousandth of all rows.
    """
    records = parsed.select(key, order, tie)
    crowded = F.broadcast(records.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most)
                          .orderBy(F.desc("_n"), key).limit(1000).select(key))
    number = F.row_number().over(Window.partitionBy(key).orderBy(order, tie))
    few = records.join(crowded, key, "left_anti").withColumn("_place", number)
    many = records.join(crowded, key, "left_semi").withColumn("_place", F.struct(order, tie))
    few, many = (_merged(attribute_rows(r.withColumn("_attrs", json_object(tie)), [key, "_place"]), key)
                 for r in (few, many))
    return few.unionByName(many)


def _json_text(c: Column) -> Column:
    """A string as JSON text (quoted and escaped), non-ASCII kept literal."""
    return F.regexp_extract(F.to_json(F.array(c)), r"(?s)^\[(.*)\]$", 1)


def record_lines(merged: DataFrame, key: str = "entity") -> DataFrame:
    """One JSON object per entity: ``{"<entity>": {attr: value, ...}}``.

    Attributes follow ``attr_pos``; scalars are strings and lists are
    arrays. Non-ASCII characters are written literally. The per-entity
    collection holds one small entry per attribute.
    """
    value = F.when(F.col("is_list"), F.to_json("values")).otherwise(
        _json_text(F.element_at("values", 1)))
    value = F.coalesce(value, F.lit("null"))
    entry = F.concat(_json_text(F.col("attribute")), F.lit(":"), value)
    per = (merged.groupBy(key)
           .agg(F.array_sort(F.collect_list(F.struct("attr_pos", entry.alias("kv")))).alias("_kv")))
    body = F.array_join(F.transform("_kv", lambda x: x["kv"]), ",")
    line = F.concat(F.lit("{"), _json_text(F.col(key)), F.lit(":{"), body, F.lit("}}"))
    return per.select(key, line.alias("line"))


def line_entity(line: Column | str) -> Column:
    """The single top-level key of a record line."""
    line = F.col(line) if isinstance(line, str) else line
    return F.element_at(F.map_keys(F.from_json(line, "map<string,string>")), 1)


# ---- Caller hooks ---------------------------------------------------------

ELEMENTS = StructType([StructField("src", StringType(), True),
                       StructField("rel", StringType(), True),
                       StructField("dst", StringType(), True)])

Expander = Callable[[str, dict], Iterable[tuple[str, str, str]]]


def expand_records(records: DataFrame, fn: Expander, key: str = "entity",
                   body: str = "body") -> DataFrame:
    """Run caller code on every record; it yields extra (src, rel, dst) elements.

    ``fn(entity, record_dict)`` runs inside the executors on Arrow batches
    of records; only its output rows leave them. Records whose body is not
    a JSON object are skipped.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for ent, text in zip(frame[key], frame[body]):
                if (rec := read_object(text)) is not None:
                    out.extend(fn(ent, rec))
            yield pd.DataFrame(out, columns=["src", "rel", "dst"], dtype=object)

    return records.select(key, body).mapInPandas(run, ELEMENTS)


def attribute_name_elements(entity: str, record: dict) -> Iterable[tuple[str, str, str]]:
    """Default expansion: the film links to each attribute it carries."""
    for attr in record:
        yield (entity, "has_attribute", attr)
