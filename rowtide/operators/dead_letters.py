"""A quarantine of change records that did not decode, and their replay.

The quarantine is a folder of two append-only tables: ``records``, which holds
each record with its bytes and the reason, and ``released``, the positions of
records that a replay has landed.  What is in the first and not in the second
is still in quarantine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import changelog as cl
from rowtide.session import materialize
from rowtide.sources.registry import SchemaRegistry


def quarantine(records: DataFrame, registry: SchemaRegistry, topics, path: str) -> None:
    """Put the records of ``topics`` whose value does not decode into the quarantine at ``path``, copies once."""
    bad = cl.distinct_records(cl.decode_topics(records, registry, topics).where(cl.is_corrupt()))
    bad.select(*cl.RECORD_ID, "key", "value", "reason").write.mode("append").parquet(f"{path}/records")
    bad.limit(0).select(*cl.RECORD_ID).write.mode("append").parquet(f"{path}/released")


def quarantined(spark: SparkSession, path: str) -> DataFrame:
    """The records that are in the quarantine now."""
    return spark.read.parquet(f"{path}/records").join(spark.read.parquet(f"{path}/released"), cl.RECORD_ID, "left_anti")


def replay(spark: SparkSession, path: str, registry: SchemaRegistry, topics, lake: str) -> DataFrame:
    """Decode the quarantine again and append what now decodes to ``<lake>/output/<topic>``.

    Lake rows keep their record position, so a replay that broke off before it
    released its records does not land them twice.  The lake tables must be
    ones that batch jobs write: readers of a streaming file sink see only the
    files of its own log.  Returns the landed rows; fields that a topic lacks
    are null.
    """
    held = quarantined(spark, path)
    landed = []
    for topic in topics:
        good = cl.good(cl.decode_topic(held, registry, topic))
        rows = materialize(good.select(*cl.RECORD_ID, "op", "after.*"), spark, "replayed")
        table = f"{lake}/output/{topic}"
        rows.limit(0).transform(cl.ingestion_stamp).write.mode("append").parquet(table)
        there = spark.read.parquet(table).select(*cl.RECORD_ID)
        new = materialize(rows.join(there, cl.RECORD_ID, "left_anti"), spark, "replayed-new")
        cl.ingestion_stamp(new).write.mode("append").parquet(table)
        rows.select(*cl.RECORD_ID).write.mode("append").parquet(f"{path}/released")
        landed.append(rows)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), landed)
