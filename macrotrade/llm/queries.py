"""The corpus operators applied to the tables of one folder.

Every function takes ``(spark, root)``, where ``root`` holds ``documents.parquet``,
``embeddings.parquet`` and ``benchmark.parquet``, and works on all of their rows.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotrade.llm import (
    benchmark_leaks, embedding_links, language_id, mixture, pseudo_likelihood, quality_rules, simhash, surrogates,
    token_files, vocabulary_links,
)
from macrotrade.llm.corpus import read_table
from macrotrade.llm.token_counts import count_tokens

CONTEXT_TOKENS = 2048


def host_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document, with its own verdict and its host's."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    judged = quality_rules.apply_rules(docs, columns=["doc_id"])
    return judged.select("row.doc_id", *quality_rules.COUNTS, "base_failed", "kept",
                         "host", "host_rate")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document it links to."""
    found = simhash.near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark passage: one row per document and passage."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = benchmark_leaks.find_leaks(docs, read_table(spark, root, "benchmark"), ["doc_id"])
    return found.select("row.doc_id", "item_id", "edits")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix weighted by source takes from every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    planned = mixture.words_taken(*mixture.plan_mix(docs, columns=["doc_id"]))
    return planned.select("row.doc_id", "size", "source_size", "target", "taken")


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    docs = read_table(spark, root, "documents").select("doc_id", n_bytes, "text")
    counted = count_tokens(docs, columns=["doc_id", "n_bytes"])
    return counted.select("row.*", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to Arrow files and list what the files hold."""
    files = token_files.write_tokens(read_table(spark, root, "documents").select("doc_id", "text"))
    return token_files.read_documents(files).select(
        F.col("key").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"),
        F.col("crc").alias("ids_crc32"))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model that has not seen the held-out third."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.detect(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"))


def surrogate_texts(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by surrogates.

    The secret key comes from the setting ``spark.macrotrade.surrogateKey``. Without one, every
    run has a new key, so that its surrogates are those of no other run.
    """
    key = key or spark.conf.get("spark.macrotrade.surrogateKey", None) or secrets.token_hex(32)
    return surrogates.replace_entities(read_table(spark, root, "documents").select("doc_id", "text"), key)


def likelihood_scores(spark: SparkSession, root: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a network trained on all of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    network = pseudo_likelihood.train(docs)
    scored = docs.select("doc_id", pseudo_likelihood.score(docs, network).alias("found"))
    return scored.select("doc_id", "found.n_tokens", "found.log_likelihood", F.expr(
        "found.log_likelihood / nullif(found.n_tokens, 0)").alias("mean_log_likelihood"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with its number of near copies, their group, and whether it is the one to keep."""
    found = embedding_links.link_vectors(read_table(spark, root, "embeddings"))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"),
                        F.col("vec_id").eqNullSafe(F.col("component")).alias("kept"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document and across the corpus."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return vocabulary_links.link_tokens(docs, columns=["doc_id"]).select("row.doc_id", "*").drop("row")
