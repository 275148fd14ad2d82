"""Corpus operators applied to a folder of tables.

Every job reads whole tables and whole texts and returns one row per
document unless its docstring says otherwise.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (decontamination, filter_interactions, language_model, language_profiles, line_templates,
                           mixing, near_duplicates, quality_classifier, quality_rules, shards, token_alignment,
                           token_counts)
from eventlens.llm.common import read_table

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SHARDS = 8
TOKEN_LIMIT = 2048
GOOD_SCORE = 0.7


def _remainder(divisor: int) -> Column:
    """A fixed split of documents: the CRC of the id's digits, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from how many items."""
    found = decontamination.contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the training mix reads, in training order.

    ``first_position`` (0 to 1) is when training first reads the document;
    NULL if it never does.  Such documents come last, in the order of their
    keys, so that the sort can spread them over many tasks.
    """
    plan = mixing.mix_plan(read_table(spark, tables_dir, "documents"))
    return plan.select(
        "key", "doc_id", "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"),
        F.get("positions", F.lit(0)).alias("first_position")
    ).orderBy(F.col("first_position").asc_nulls_last(), "key").drop("key")


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; shards have near equal bytes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    crc = F.crc32(F.coalesce("text", F.lit("")))
    placed = shards.assign_shards(docs.withColumn("text_crc32", crc), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every text and whether the adaptive quality rules keep it."""
    found = quality_rules.quality_verdicts(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *[F.col(f"counts.{c}") for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept")


def text_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every text; a tenth of the documents is held out of training."""
    return language_model.score_texts(read_table(spark, tables_dir, "documents"), _remainder(10) == 0)


def token_counts_per_document(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds the context length.

    The tokenizer definition defaults to ``word_bpe_49k.json`` in the folder
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(spark, F.col("text"), tokenizer_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def texts_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text without the lines whose template recurs across documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs).select("doc_id", "n_lines", "n_dropped", "text")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every text; a quarter of the documents is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    model = quality_classifier.train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def token_alignment_per_document(spark: SparkSession, tables_dir: str, byte_tokenizer: str | None = None,
                                 piece_tokenizer: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every text.

    The files default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in
    the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    byte_tokenizer = byte_tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    piece_tokenizer = piece_tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_alignment.token_alignment(
        read_table(spark, tables_dir, "documents"), Path(byte_tokenizer).read_text("utf-8"), Path(piece_tokenizer).read_bytes())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every text; a quarter of the documents is held out of training."""
    return language_profiles.identify_languages(read_table(spark, tables_dir, "documents"), _remainder(4) == 2)


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove in each of their 120 orders, by language."""
    cells = filter_interactions.failure_cells(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return filter_interactions.filter_interactions(cells, [*filter_interactions.TEXT_FILTERS, filter_interactions.REPEATS])
