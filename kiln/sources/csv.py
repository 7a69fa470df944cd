"""Headed CSV dumps: writing them, and loading them into typed tables by
column position with a quarantine for rows that break the declared types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Spark reads both an unquoted empty field and a quoted "" as NULL when the
# null marker is the empty string. A marker that cannot occur in text keeps
# them apart: an unquoted empty field is NULL, a quoted one is ''.
_NULL_MARKER = "\u0000"
CORRUPT = "_corrupt_record"


def write_csv_dump(df: DataFrame, path: str) -> str:
    """Write headed, comma-separated UTF-8 CSV with standard quoting.

    Quotes inside a field are doubled, fields with separators, quotes or
    newlines are quoted, NULL is an empty field and '' is a quoted empty
    field. Leading and trailing spaces are kept (Spark trims them by default
    when writing).
    """
    (df.write.mode("errorifexists")
     .options(header=True, escape='"', quote='"', encoding="UTF-8",
              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
     .csv(path))
    return path


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str], *,
                  multiline: bool = True) -> DataFrame:
    """Read a headed CSV as strings, naming columns by position.

    The header line is skipped rather than trusted: the i-th field goes to
    ``columns[i]``. A line with the wrong number of fields keeps its raw
    text in ``_corrupt_record``. ``multiline`` allows quoted newlines; it
    makes each file one task, so large dumps should come as many files.
    """
    schema = StructType([StructField(c, StringType(), True) for c in columns]
                        + [StructField(CORRUPT, StringType(), True)])
    return (spark.read.schema(schema)
            .options(header=True, escape='"', quote='"', multiLine=multiline,
                     mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT,
                     nullValue=_NULL_MARKER, encoding="UTF-8", enforceSchema=True,
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
            .csv(path))


def read_csv_lines(spark: SparkSession, path: str, columns: Sequence[str], *, multiline: bool = True) -> DataFrame:
    """The rows of :func:`read_csv_text` that have the right number of fields, with column ``_line``, their raw text.

    The parser only tells the text of lines that don't fit, so a column too many is asked for.
    """
    raw = read_csv_text(spark, path, [*columns, "_more"], multiline=multiline)
    line = F.regexp_replace(CORRUPT, r"\r?\n\z", "")
    commas = F.regexp_count(F.regexp_replace(line, '"[^"]*"', ""), F.lit(","))
    return raw.where((commas == len(columns) - 1) & F.col("_more").isNull()).select(
        *columns, F.lit(None).cast("string").alias(CORRUPT), line.alias("_line"))


def cast_by_position(raw: DataFrame, target: StructType,
                     not_null: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Cast text columns to ``target``'s types; split into (loaded, rejected).

    A row is rejected when a non-NULL field fails its cast, a ``not_null``
    field is NULL or empty, or the line had the wrong number of fields.
    Rejected rows keep their raw fields, the raw line text and a reason. The
    text is that of ``_line`` or of the corrupt record, else the fields written anew.
    """
    names = [f.name for f in target.fields]
    problems: list[Column] = []
    casts: list[Column] = []
    for f in target.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            typed = c
        else:
            typed = c.try_cast(f.dataType)
            problems.append(F.when(c.isNotNull() & typed.isNull(), F.lit(f"cast:{f.name}")))
        if f.name in not_null:
            problems.append(F.when(c.isNull() | (c == ""), F.lit(f"empty:{f.name}")))
        casts.append(typed.alias(f.name))
    problems.append(F.when(F.col(CORRUPT).isNotNull(), F.lit("field count")))
    reason = F.concat_ws(",", F.array_compact(F.array(*problems)))
    flagged = raw.withColumn("_reason", reason)
    loaded = flagged.where(F.col("_reason") == "").select(*casts)
    known = [F.col(c) for c in ("_line", CORRUPT) if c in raw.columns]
    raw_text = F.coalesce(*known, F.to_csv(F.struct(*[F.col(n) for n in names])))
    rejected = flagged.where(F.col("_reason") != "").select(
        *names, raw_text.alias("raw_text"), F.col("_reason").alias("reason"))
    return loaded, rejected


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS``."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")


def create_table(spark: SparkSession, name: str, schema: StructType,
                 fmt: str = "parquet") -> None:
    """``CREATE TABLE IF NOT EXISTS`` from ordered column specs.

    NOT NULL is recorded from the field's nullability; Parquet tables do
    not enforce it, so loaders check it before appending.
    """
    cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}"
        for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt}")
