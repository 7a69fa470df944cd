"""Table writers: new-location writes, copies that refuse to overwrite,
catalog tables, and JSON Lines files.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession


def _norm(p: str) -> str:
    """The path part of a path or URI (scheme and host dropped, '/' trimmed)."""
    return unquote(urlparse(p).path).rstrip("/") or "/"


def reads_from(df: DataFrame, path: str) -> bool:
    """True when any input file of ``df`` lies under ``path``.

    Paths are compared without scheme and host, so a match may be refused
    even across file systems; refusing is the safe side.
    """
    root = _norm(path)
    return any(_norm(f) == root or _norm(f).startswith(root + "/") for f in df.inputFiles())


def write_new(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
              **options) -> str:
    """Write ``df`` to ``path``, never over a location the plan reads.

    Overwriting a Parquet path that the same plan reads would delete the
    input before it is read; such a target is refused up front.
    """
    if reads_from(df, path):
        raise ValueError(f"refusing to write {path}: the plan reads from it")
    df.write.format(fmt).mode(mode).options(**options).save(path)
    return path


def copy_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Copy rows to a new table location; fails, changing nothing, if it exists."""
    return write_new(df, path, fmt=fmt, mode="errorifexists")


def replace_table(df: DataFrame, name: str, folder: str, fmt: str = "parquet") -> DataFrame:
    """Make catalog table ``name`` hold exactly ``df``; return it as read back.

    The rows go to a new folder under ``folder`` and the table, managed or
    external, is pointed at it in one step; its earlier files stay. With other
    columns or another format than before, an external table's definition is
    dropped and made anew, and a managed table is refused, since dropping it
    would delete its files.
    """
    spark = df.sparkSession
    path = f"{folder.rstrip('/')}/{name.replace('.', '_')}-{uuid.uuid4().hex[:12]}"
    write_new(df, path, fmt=fmt)
    if spark.catalog.tableExists(name):
        told = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if spark.table(name).dtypes == df.dtypes and told.get("Provider", "").lower() == fmt:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"refusing to replace managed table {name}")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{path}'")
    return spark.table(name)


def write_json_lines(df: DataFrame, line_col: str, path: str) -> str:
    """Write one text line per row as UTF-8 JSON Lines files under ``path``."""
    df.select(line_col).write.mode("errorifexists").option("encoding", "UTF-8").text(path)
    return path


def read_json_lines(spark: SparkSession, path: str):
    """Read JSON Lines files back as one string column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")
