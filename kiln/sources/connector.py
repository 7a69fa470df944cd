"""Reading and writing through a named Spark data source.

Any format on the classpath works the same way: Parquet and ORC are built
in; stores such as Kudu, Cassandra or Elasticsearch need their connector
jars and options (masters, table names), which these functions pass on
unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def connector_scan(spark: SparkSession, fmt: str, options: Mapping[str, str] | None = None,
                   path: str | None = None, schema: StructType | None = None) -> DataFrame:
    """``spark.read.format(fmt).options(**options).load([path])``."""
    reader = spark.read.format(fmt).options(**dict(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()


def connector_write(df: DataFrame, fmt: str, options: Mapping[str, str] | None = None,
                    path: str | None = None, mode: str = "errorifexists") -> None:
    """``df.write.format(fmt).options(**options).mode(mode).save([path])``."""
    writer = df.write.format(fmt).options(**dict(options or {})).mode(mode)
    if path:
        writer.save(path)
    else:
        writer.save()
