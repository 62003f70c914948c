"""From raw documents to training files: filter, deduplicate, decontaminate, mix, tokenize.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the last keep
the columns of ``docs``. ``folder`` holds the benchmark that documents must not contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotrade.llm import benchmark_leaks, mixture, quality_rules, simhash, token_files
from macrotrade.llm.corpus import read_table, written


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, from hosts that mostly do."""
    return quality_rules.keep_good(docs)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return benchmark_leaks.without_leaks(docs, read_table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often, and as much of each, as the weights of their sources ask for."""
    return mixture.mixed_documents(docs)


def token_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of all texts; per text where its ids begin, how many, and their checksum."""
    return token_files.read_documents(token_files.write_tokens(docs)).select(
        F.col("key").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), F.col("crc").alias("ids_crc32"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", without_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mixture", mixed_sources),
    ("token files", token_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``folder``; each writes what it keeps."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "stage")
    return docs
