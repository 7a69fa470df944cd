"""Prepares a table of documents for training, in five stages.

Each stage takes (spark, docs, data folder) and works on all documents that
the stage before it kept. Its result is written and read back before the next
one starts, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.llm.benchmark_leaks import without_leaks
from kiln.llm.mixing import mixed_documents
from kiln.llm.near_duplicates import keep_one_per_group
from kiln.llm.quality import keep_good_documents
from kiln.llm.queries import labelled_languages, tokenizer_file
from kiln.llm.texts import stored, with_ids
from kiln.llm.token_files import stored_tokens
from kiln.session import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; those without an id get one, so that every stage judges them."""
    return keep_good_documents(with_ids(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_per_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def language_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn so that the languages meet their target shares."""
    return mixed_documents(docs, labelled_languages(spark, data_dir))


def token_output(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the final corpus, described per document."""
    return stored_tokens(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("language mix", language_mix),
    ("token output", token_output),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the table ``documents``; returns the last one's result."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
