"""From raw documents to training sequences.

Documents that fail the repetition rules go, one document of each group of
near copies stays, documents that contain a benchmark item go, secrets are
cut out of the texts, and what remains is packed into sequences.  Each stage
takes the documents that the one before has left, written as Parquet, so a
lost executor never sends the job back to the start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import containment, packing, repetition, secret_scan, simhash
from rowtide.session import materialize
from rowtide.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that are long enough and don't repeat themselves too much."""
    return repetition.passing(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group whose fingerprints nearly agree."""
    return simhash.one_per_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that contain no item of the benchmark table."""
    return containment.without_templates(docs, read_table(spark, root, "benchmark"))


def secret_removal(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts and bring the character counts up to date."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def sequence_packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into sequences that keep the mixture of the sources."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret removal", secret_removal),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of the documents table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), spark, name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
