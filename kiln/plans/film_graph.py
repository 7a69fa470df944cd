"""Jobs that turn scraped film records (``film_records``) into a property graph.

The chosen record of a film is its latest crawl whose body is a JSON
object (ties: greatest body text). Films rank by (crawled_at, entity) and
attributes by their position in the body; a label ranks by its first claim.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kiln.functions.text import trimmed
from kiln.operators import graph as g
from kiln.session import checkpoint_root, run_folder
from kiln.sinks.tables import read_json_lines, replace_table, write_json_lines
from kiln.sources.keyed_json import keyed_json_scan
from kiln.sources.tables import read_table

log = logging.getLogger(__name__)


def _parsed(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    parsed, rejected = g.parse_records(read_table(spark, data_dir, "film_records"))
    if quarantine:
        rejected.write.mode("errorifexists").parquet(quarantine)
    return parsed


def chosen_items(parsed: DataFrame) -> DataFrame:
    """Long-form values of each film's chosen record, ready for graph building."""
    chosen = g.latest_records(parsed)
    rows = g.attribute_rows(chosen, ["entity", "crawled_at"])
    return g.graph_items(rows, F.struct("crawled_at", "entity"))


def film_entity_attributes(spark: SparkSession, data_dir: str, quarantine: str | None = None
                           ) -> DataFrame:
    """Every record unnested to one row per attribute value, order kept.

    Rows whose body is not a JSON object are written to ``quarantine``
    (default: a fresh folder) and give nothing.
    """
    parsed = _parsed(spark, data_dir, quarantine or run_folder(spark, "film_rejected"))
    return g.entity_attributes(parsed)


def materialised_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen-record items written once to the checkpoint folder.

    Node labels, node values and edges all read the items; without this the
    records would be scanned, shuffled by entity and JSON-parsed once per
    reader.
    """
    checkpoint_root(spark)
    return chosen_items(_parsed(spark, data_dir)).checkpoint(eager=True)


def film_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One node per distinct non-blank value of the chosen records, with its label."""
    return g.graph_nodes(materialised_items(spark, data_dir))


def film_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed edges film → value with assertion counts, from films that are nodes."""
    items = materialised_items(spark, data_dir)
    return g.graph_edges(items, g.graph_nodes(items))


def film_graph_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per graph node and edge type, its outgoing and incoming distinct edges."""
    return g.node_degrees(film_graph_edges(spark, data_dir))


def film_actor_distance(spark: SparkSession, data_dir: str, start: str | None = None) -> DataFrame:
    """How many film-actor links separate one film from every film and actor it is connected to.

    ``start`` is a node id; by default the film with the most actors, ties going to the smallest id.
    """
    cast = (film_graph_edges(spark, data_dir).where(F.col("rel") == g.LABEL_RENAMES["actors"])
            .select("src", "dst").distinct().checkpoint())
    first = (cast.groupBy("src").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "src").limit(1)
             .select(F.col("src").alias("id")))
    if start is not None:
        given = spark.createDataFrame([(start,)], "id string")
        ends = cast.select(F.col("src").alias("id")).unionByName(cast.select(F.col("dst").alias("id")))
        first = given.join(ends, "id", "left_semi")
    return g.distances(cast, first)


def keyed_records_load(spark: SparkSession, path: str) -> DataFrame:
    """The attributes of film records kept in JSON files that each hold one object keyed by film."""
    return g.keyed_attributes(keyed_json_scan(spark, path))


def film_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """(entity, movieId): scraped films and the catalog movies of the same name; NULL where there is none.

    A movie's name is its title without a final year in parentheses. Outer white space and case don't count.
    """
    films = read_table(spark, data_dir, "film_records").select("entity").distinct()
    movies = read_table(spark, data_dir, "movies").select("movieId", "title").distinct()
    name = F.lower(trimmed(F.regexp_replace(trimmed("title"), r"\([0-9]{4}\)\z", "")))
    named = movies.select("movieId", name.alias("name")).where("name <> ''").distinct()
    return (films.withColumn("name", F.lower(trimmed("entity"))).join(named, "name", "left")
            .select("entity", "movieId"))


def film_attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-blank (renamed attribute, value) pairs of the chosen records."""
    return g.attribute_values(chosen_items(_parsed(spark, data_dir)))


def film_graph_build(spark: SparkSession, data_dir: str, target: str | None = None,
                     quarantine: str | None = None,
                     tables: tuple[str, str] = ("film_graph_nodes", "film_graph_edges")
                     ) -> DataFrame:
    """Write the node table, then the edge table, as catalog tables ``tables``.

    Each run writes new folders under ``target`` (default: the checkpoint
    folder) and points the two tables at them, so a rerun replaces both
    tables instead of adding to them. Edges are built against the node
    table as written. Returns (kind, rows) counted from the two tables.
    """
    target = target or checkpoint_root(spark)
    parsed = _parsed(spark, data_dir, quarantine or run_folder(spark, "film_rejected"))
    checkpoint_root(spark)
    items = chosen_items(parsed).checkpoint(eager=True)
    nodes = replace_table(g.graph_nodes(items), tables[0], target)
    edges = replace_table(g.graph_edges(items, nodes), tables[1], target)
    count = F.count(F.lit(1)).alias("rows")
    return (nodes.agg(count).select(F.lit("nodes").alias("kind"), "rows")
            .unionByName(edges.agg(count).select(F.lit("edges").alias("kind"), "rows")))


def film_records_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """All crawls of each film merged; the latest crawl carrying an attribute wins."""
    return g.merge_records(_parsed(spark, data_dir))


def film_records_json_export(spark: SparkSession, data_dir: str, target: str | None = None
                             ) -> DataFrame:
    """Write merged records as UTF-8 JSON Lines, one entity per line; read them back."""
    lines = g.record_lines(film_records_merge(spark, data_dir))
    path = write_json_lines(lines, "line", target or run_folder(spark, "film_records_json"))
    back = read_json_lines(spark, path)
    return back.select(g.line_entity("line").alias("entity"), "line")


def film_root_nodes_load(spark: SparkSession, data_dir: str, label: str = "Your-label",
                         target: str | None = None,
                         expand: g.Expander | None = g.attribute_name_elements) -> DataFrame:
    """One root node per processed record (label, name); logs the record count.

    Every row whose body is a JSON object with a ``name`` is processed,
    recrawls and repeats included. The caller's ``expand`` hook runs on each
    processed record and its elements are written to ``<target>/elements``
    (``None`` skips it).
    """
    target = target or run_folder(spark, "film_roots")
    parsed = _parsed(spark, data_dir)
    name = F.try_element_at("_attrs", F.lit(g.NAME_ATTRIBUTE))
    processed = parsed.where(name.isNotNull())
    roots = processed.select(F.lit(label).alias("label"),
                             F.try_variant_get(name, "$", "string").alias("name"))
    stats = Observation("film_root_nodes")
    roots.observe(stats, F.count(F.lit(1)).alias("records")).write.mode("errorifexists").parquet(
        f"{target}/nodes")
    log.info("processed %d film records", stats.get["records"])
    if expand is not None:
        g.expand_records(processed, expand).write.mode("errorifexists").parquet(f"{target}/elements")
    return spark.read.parquet(f"{target}/nodes")


def film_records_expand(spark: SparkSession, data_dir: str,
                        expand: g.Expander = g.attribute_name_elements) -> DataFrame:
    """Caller code applied to every record, yielding extra graph elements."""
    return g.expand_records(read_table(spark, data_dir, "film_records"), expand)


# ---- Expected rows as DuckDB SQL over the same tables, for tests ------

# Unicode white space as RE2 spells it.
_BLANK = r"'^[\p{Z}\t\n\x{0B}\f\r\x{85}]*$'"

_CHOSEN_VALUES = f"""
p AS (SELECT entity, body, crawled_at FROM film_records
      WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
c AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY entity
                                                  ORDER BY crawled_at DESC, body DESC) = 1),
a AS (SELECT entity, crawled_at, body, unnest(json_keys(body)) AS attribute,
             unnest(range(len(json_keys(body)))) AS attr_pos
      FROM c),
v AS (SELECT entity, crawled_at, attribute, attr_pos,
             json_extract(body, '$."' || attribute || '"') AS j
      FROM a),
items AS (
  SELECT entity, crawled_at, attribute, attr_pos, json_type(j) = 'ARRAY' AS is_list,
         CASE WHEN json_type(j) = 'ARRAY' THEN CAST(j AS VARCHAR[])
              ELSE [json_extract_string(j, '$')] END AS vals
  FROM v),
r AS (SELECT *, CASE attribute WHEN 'name' THEN '电影名称' WHEN 'to_url' THEN '百度链接'
                               WHEN 'actors' THEN '演员名称' ELSE attribute END AS label
      FROM items),
flat AS (SELECT entity, crawled_at, attribute, attr_pos, is_list, label, unnest(vals) AS value
         FROM r),
nb AS (SELECT * FROM flat WHERE value IS NOT NULL AND NOT regexp_matches(value, {_BLANK}))
"""

GRAPH_NODES_SQL = f"""
WITH {_CHOSEN_VALUES},
claims AS (
  SELECT label, crawled_at, entity, attr_pos FROM r WHERE is_list
  UNION ALL
  SELECT label, crawled_at, entity, attr_pos FROM nb WHERE NOT is_list),
ranks AS (SELECT label, crawled_at, entity, attr_pos FROM claims
          QUALIFY row_number() OVER (PARTITION BY label ORDER BY crawled_at, entity, attr_pos) = 1),
vals AS (SELECT DISTINCT value AS id, label FROM nb)
SELECT vals.id, vals.label FROM vals JOIN ranks USING (label)
QUALIFY row_number() OVER (PARTITION BY vals.id
                           ORDER BY ranks.crawled_at, ranks.entity, ranks.attr_pos) = 1
"""

GRAPH_EDGES_SQL = f"""
WITH {_CHOSEN_VALUES},
ids AS (SELECT DISTINCT value AS id FROM nb)
SELECT entity AS src, label AS rel, value AS dst, count(*) AS n
FROM nb WHERE attribute <> 'name' AND entity IN (SELECT id FROM ids)
GROUP BY entity, label, value
"""

ATTRIBUTE_VALUES_SQL = f"""
WITH {_CHOSEN_VALUES}
SELECT DISTINCT label AS attribute, value FROM nb
"""

NODE_DEGREES_SQL = f"""
WITH edges AS ({GRAPH_EDGES_SQL}),
o AS (SELECT src AS id, rel, count(*) AS out_edges FROM edges GROUP BY src, rel),
i AS (SELECT dst AS id, rel, count(*) AS in_edges FROM edges GROUP BY dst, rel)
SELECT coalesce(o.id, i.id) AS id, coalesce(o.rel, i.rel) AS rel,
       coalesce(o.out_edges, 0) AS out_edges, coalesce(i.in_edges, 0) AS in_edges
FROM o FULL OUTER JOIN i ON o.id = i.id AND o.rel = i.rel
"""

GRAPH_TABLE_SIZES_SQL = f"""
WITH nodes AS ({GRAPH_NODES_SQL}), edges AS ({GRAPH_EDGES_SQL})
SELECT 'nodes' AS kind, count(*) AS rows FROM nodes
UNION ALL SELECT 'edges', count(*) FROM edges
"""

_ALL_VALUES = """
p AS (SELECT entity, body, crawled_at FROM film_records
      WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
a AS (SELECT entity, crawled_at, body, unnest(json_keys(body)) AS attribute,
             unnest(range(len(json_keys(body)))) AS attr_pos
      FROM p),
v AS (SELECT *, json_extract(body, '$."' || attribute || '"') AS j FROM a),
items AS (
  SELECT entity, crawled_at, body, attribute, CAST(attr_pos AS INT) AS attr_pos,
         json_type(j) = 'ARRAY' AS is_list,
         CASE WHEN json_type(j) = 'ARRAY' THEN CAST(j AS VARCHAR[])
              ELSE [json_extract_string(j, '$')] END AS vals
  FROM v)
"""

ENTITY_ATTRIBUTES_SQL = f"""
WITH {_ALL_VALUES}
SELECT entity, crawled_at, attribute, attr_pos, is_list,
       CAST(CASE WHEN is_list AND len(vals) > 0 THEN generate_subscripts(vals, 1) - 1 END AS INT)
         AS item_pos,
       CASE WHEN len(vals) > 0 THEN unnest(vals) END AS value
FROM items WHERE len(vals) > 0
UNION ALL
SELECT entity, crawled_at, attribute, attr_pos, is_list, NULL, NULL FROM items WHERE len(vals) = 0
"""

MERGED_RECORDS_SQL = f"""
WITH {_ALL_VALUES},
last AS (SELECT entity, attribute, is_list, vals FROM items
         QUALIFY row_number() OVER (PARTITION BY entity, attribute
                                    ORDER BY crawled_at DESC, body DESC) = 1),
first AS (SELECT entity, attribute, crawled_at, body, attr_pos FROM items
          QUALIFY row_number() OVER (PARTITION BY entity, attribute
                                     ORDER BY crawled_at, body, attr_pos) = 1)
SELECT last.entity, last.attribute,
       CAST(row_number() OVER (PARTITION BY first.entity
                               ORDER BY first.crawled_at, first.body, first.attr_pos) - 1 AS INT)
         AS attr_pos,
       last.is_list, last.vals AS "values"
FROM last JOIN first USING (entity, attribute)
"""

ROOT_NODES_SQL = """
SELECT 'Your-label' AS label, json_extract_string(body, '$.name') AS name
FROM film_records
WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AND json_exists(body, '$.name')
"""

_SPACE = r"[\p{Z}\t\n\x{0B}\f\r\x{85}]"

FILMS_IN_CATALOG_SQL = f"""
WITH films AS (SELECT DISTINCT entity, lower(regexp_replace(entity, '^{_SPACE}+|{_SPACE}+$', '', 'g')) AS name
               FROM film_records),
t AS (SELECT movieId, regexp_replace(title, '^{_SPACE}+|{_SPACE}+$', '', 'g') AS title FROM movies),
named AS (SELECT DISTINCT movieId, lower(regexp_replace(regexp_replace(title, '\\([0-9]{{4}}\\)$', ''),
                                                        '^{_SPACE}+|{_SPACE}+$', '', 'g')) AS name FROM t)
SELECT f.entity, n.movieId FROM films f LEFT JOIN named n ON f.name = n.name AND n.name <> ''
"""
