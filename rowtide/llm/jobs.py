"""Corpus jobs: each reads the tables under a root folder and returns one row per finding or document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import (containment, language_id, license_scan, minhash, packing, quality_model, ranked_search, repetition,
                         secret_scan, simhash, substring_dedup, toxicity)
from rowtide.llm.samples import bucket
from rowtide.sources.tables import read_table


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds secrets: counts by kind, all spans, and a digest of the spans found by form alone."""
    found = secret_scan.scan_secrets(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in secret_scan.BASE_KINDS),
                        F.sha2(secret_scan.span_list("secrets", secret_scan.BASE_KINDS), 256).alias("base_sha256"),
                        secret_scan.span_list("secrets").alias("spans"))


def repetition_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word and repetition counts of every document, and whether the quality rules keep it."""
    return repetition.repetition_rules(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_covered_words", "longest_repeat")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal and its group of near copies."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain which items of the benchmark, so that they can be kept out of training."""
    return containment.find_templates(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens, with a checksum of each piece's token ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(read_table(spark, root, "documents"), ranks).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """How many words every document loses to earlier ones, and a digest of what it keeps."""
    return substring_dedup.remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_like_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that resemble each benchmark item most, to judge what else may have leaked."""
    return ranked_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies by shared word sequences, and whether it is the one to keep."""
    groups = minhash.near_duplicates(read_table(spark, root, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """Which documents name or contain which licenses."""
    return license_scan.scan_licenses(read_table(spark, root, "documents"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document by a model that has not seen a quarter of them, which tell how good it is."""
    docs = read_table(spark, root, "documents")
    found = language_id.identify(docs, language_id.train(docs, bucket("doc_id", 4) != 2))
    return found.select("doc_id", (bucket("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def _scored(found: DataFrame, threshold: float) -> DataFrame:
    return found.select("doc_id", (bucket("doc_id", 5) == 0).alias("held_out"), "score",
                        (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document by a model that has not seen the labels of a fifth of them."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return _scored(quality_model.score(docs, quality_model.train(docs, labels, bucket("doc_id", 5) != 0)), 0.3)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document by a model that has not seen the labels of a fifth of them."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return _scored(toxicity.score(docs, toxicity.train(docs, labels, bucket("doc_id", 5) != 0)), 0.5)
