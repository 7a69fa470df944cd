"""The operators applied to whole tables: (spark, folder of tables) → one row per document.

Each function reads ``documents`` and what else it names, runs one operator
with its production settings and derives compact columns from the outcome.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import (benchmark_leaks, language_model, licenses, line_windows, mixing, near_duplicates, packing,
                      quality, secrets, token_files, toxicity)
from kiln.llm.texts import crc_of_id
from kiln.session import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every text under the language model and under word frequencies."""
    scores = language_model.language_scores(_table(spark, data_dir, "documents"), ~language_model.held_out())
    return scores.select(F.col("id").alias("doc_id"), language_model.held_out().alias("held_out"), "n_tokens",
                         "n_known", "train_tokens", "base_score", "score")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the three-line passages that occurred before it."""
    return line_windows.remove_repeated_lines(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = licenses.license_findings(_table(spark, data_dir, "documents"))
    base = F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"])))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["start"])).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, by known form and by random look."""
    docs = _table(spark, data_dir, "documents")
    found = secrets.find_secrets(docs, secrets.train_ratio(secrets.labelled_strings(docs)))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(F.col("id").alias("doc_id"), count("assign"), count("access"), count("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.quality_verdicts(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host", "failure_rate")


def store_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document in ORC files, described from what was written."""
    return token_files.stored_tokens(_table(spark, data_dir, "documents"), tokenizer_file())


def labelled_languages(spark: SparkSession, data_dir: str, limit: int = 20_000) -> DataFrame:
    """Labelled documents of good quality, whose language is taken as known.

    At most ``limit`` ids, chosen by hash: few enough to broadcast, so the texts stay where they are.
    """
    good = _table(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct()
    chosen = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi")


def mix_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rate of every document for a mix that favours small languages."""
    rates = mixing.mixing_rates(_table(spark, data_dir, "documents"), labelled_languages(spark, data_dir))
    return rates.withColumnRenamed("id", "doc_id")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic; a third of the ids is held out from training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(crc_of_id("doc_id"), F.lit(3)) == 1
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out)
    labelled = docs.join(F.broadcast(toxicity.chosen_labels(labels)), "doc_id")
    scores = toxicity.toxicity_scores(docs, toxicity.train(labelled))
    return scores.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by word pairs."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle=2)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                         (F.col("id") == F.col("component_id")).alias("kept"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the place and quality of the match."""
    return benchmark_leaks.benchmark_leaks(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")).withColumnRenamed("id", "doc_id")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document stands in sequences of 2048 tokens."""
    packed = packing.packed_sequences(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
