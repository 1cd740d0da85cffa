"""Choosing labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket(id: str, of: int) -> Column:
    """A number from 0 to ``of`` - 1 for each document that depends on its id alone; null ids are in bucket 0."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % of, F.lit(0))


def labelled(df: DataFrame, labels: DataFrame, label: str, usable: Column, most: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``text`` and ``label`` of up to ``most`` documents, drawn by a hash of the id from the labels that are ``usable``.

    At most ``most`` small rows are drawn, so they can be sent to every task.
    """
    drawn = (labels.where(usable & F.col(label).isNotNull()).select(F.col(id).alias("drawn"), F.col(label).cast("double").alias("label"))
             .distinct().orderBy(F.xxhash64("drawn"), "drawn").limit(most))
    texts = df.select(df[id].alias("id"), df[text].alias("text"))
    return texts.join(F.broadcast(drawn), F.col("id") == F.col("drawn")).select("text", "label")
