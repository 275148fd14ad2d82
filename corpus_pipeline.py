"""Training data from raw documents, stage by stage.

Quality rules, near-duplicate removal, removal of benchmark text, mixing of
sources and sharding.  Each stage takes ``(spark, docs, tables_dir)`` and
returns the documents that it keeps; its result is written as Parquet before
the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm import decontamination, jobs, mixing, near_duplicates, quality_rules, shards
from eventlens.llm.common import read_table
from eventlens.session import run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the adaptive quality rules keep."""
    return quality_rules.drop_low_quality(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a telling share of benchmark text."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's target asks."""
    return mixing.mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with ``size``, ``shard`` and ``slot``."""
    return shards.assign_shards(docs, jobs.SHARDS)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; the stages' tables stay in the shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/stage_{number}")
        docs = spark.read.parquet(f"{folder}/stage_{number}")
    return docs
