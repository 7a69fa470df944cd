"""Document collections stored as catalog tables.

A collection is a Parquet table at a chosen location. Documents are
appended without ids, so loading the same documents twice stores them
twice; a document with a field the collection lacks widens the collection,
and earlier documents read NULL there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


DATABASE = "collections"


def collections_database(spark: SparkSession, location: str, name: str = DATABASE) -> str:
    """The database that holds collections, created at ``location`` if absent.

    Collections are managed tables inside it, so clearing one can truncate
    its files while the table and its fields stay.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def create_collection(spark: SparkSession, name: str, schema: StructType) -> None:
    """Create an empty collection with these fields if it does not exist."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet")


def append_documents(spark: SparkSession, name: str, docs: DataFrame) -> None:
    """Append documents; new fields widen the collection first. Never replaces."""
    current = spark.table(name).schema
    have = {f.name for f in current.fields}
    new = [f for f in docs.schema.fields if f.name not in have]
    if new:
        spec = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({spec})")
        current = spark.table(name).schema
    cols = [F.col(f.name).cast(f.dataType) if f.name in docs.columns
            else F.lit(None).cast(f.dataType).alias(f.name) for f in current.fields]
    docs.select(*cols).write.insertInto(name)


def insert_document(spark: SparkSession, name: str, doc: dict) -> None:
    """Append one literal document; fields it lacks read NULL."""
    schema = spark.table(name).schema
    fields = [f for f in schema.fields if f.name in doc]
    extra = StructType(fields)
    row = spark.createDataFrame([tuple(doc[f.name] for f in fields)], extra)
    append_documents(spark, name, row)


def fetch_all(spark: SparkSession, name: str, schema: StructType | None = None) -> DataFrame:
    """Every stored document body; with ``schema``, read with those declared fields."""
    df = spark.table(name)
    if schema is not None:
        df = df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None))
                         .cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def clear_collection(spark: SparkSession, name: str) -> None:
    """Remove every document and keep the collection and its fields."""
    spark.sql(f"TRUNCATE TABLE {name}")


def drop_collection(spark: SparkSession, name: str, if_exists: bool = False) -> None:
    """Drop the collection; dropping a missing one is an error unless ``if_exists``."""
    spark.sql(f"DROP TABLE {'IF EXISTS ' if if_exists else ''}{name}")


def collection_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)
