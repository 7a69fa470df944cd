"""Files holding one JSON object whose keys are entities.

``{"M1": {...}, "M2": {...}}`` → one row per entity: ``source, entity_pos,
entity, body``, where ``body`` is the entity's record as JSON text with its
attribute order kept. Each file is read whole by one task (a single JSON
object cannot be split), so large inputs should come as many files or as
JSON Lines with one entity per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def keyed_json_scan(spark: SparkSession, path: str) -> DataFrame:
    """Entities of keyed JSON files, in file order; invalid files give no rows."""
    files = spark.read.text(path, wholetext=True).select(
        "value", F.col("_metadata.file_path").alias("source"))
    # A map of strings keeps each record's raw JSON text and the key order.
    entries = files.select("source", F.posexplode(F.from_json("value", "map<string,string>"))
                           .alias("entity_pos", "entity", "body"))
    return entries.select("source", F.col("entity_pos").cast("int").alias("entity_pos"),
                          "entity", "body")
