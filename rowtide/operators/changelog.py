"""Record-level operators over a change log in the broker's column layout.

Records have ``key``, ``value`` (framed Avro, null for a tombstone),
``topic``, ``partition``, ``offset``, ``timestamp`` and ``timestampType``.
All of these are narrow (no shuffle) except :func:`distinct_records`.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.framing import magic_byte, payload, schema_id
from rowtide.operators.decode import STATUS_CORRUPT, STATUS_OK, STATUS_TOMBSTONE, decode_changes
from rowtide.sources.registry import SchemaRegistry

RECORD_ID = ["topic", "partition", "offset"]


#: Session setting: how many tasks decode a batch input; unset, as many as read it.
DECODE_TASKS = "spark.rowtide.decodeTasks"


def spread(df: DataFrame) -> DataFrame:
    """Deal a batch input over the tasks that ``DECODE_TASKS`` asks for; streams stay as they are.

    A single large file or row group reads as one partition, which would put
    all Python decoding on one core.
    """
    tasks = None if df.isStreaming else df.sparkSession.conf.get(DECODE_TASKS, None)
    return df.repartition(int(tasks)) if tasks else df


def changelog_scan(records: DataFrame, topics, starting: dict | None = None, ending: dict | None = None) -> DataFrame:
    """Records of the given topics (exact names), as one stream or table.

    ``starting`` and ``ending`` map (topic, partition) to the first offset to
    read and the first not to read; with ``starting``, partitions that it
    doesn't name are not read.  Spark skips files and row groups outside.
    """
    wanted = records.where(F.col("topic").isin(list(topics)))
    place = lambda at: (F.col("topic") == at[0]) & (F.col("partition") == at[1])
    if starting is not None:
        wanted = wanted.where(reduce(or_, [place(at) & (F.col("offset") >= first) for at, first in starting.items()], F.lit(False)))
    for at, end in (ending or {}).items():
        wanted = wanted.where(~place(at) | (F.col("offset") < end))
    return wanted


def offsets_at(records: DataFrame, topics, instant: datetime) -> dict:
    """The first offset of each (topic, partition) whose record is stamped at or after ``instant``.

    One number for each partition of the broker.  Later offsets may be stamped
    earlier, and a partition without such a record is left out.
    """
    found = (changelog_scan(records, topics).where(F.col("timestamp") >= F.lit(instant))
             .groupBy("topic", "partition").agg(F.min("offset").alias("first")))
    return {(r.topic, r.partition): r.first for r in found.collect()}


def topic_route(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic, compared exactly."""
    return records.where(F.col("topic").cast("string") == F.lit(topic))


def frame_strip(records: DataFrame) -> DataFrame:
    """Split values into magic byte, schema id and Avro payload."""
    return records.select("topic", "partition", "offset",
                          magic_byte("value").alias("magic"),
                          schema_id("value").alias("schema_id"),
                          payload("value").alias("payload"))


def drop_null_events(records: DataFrame) -> DataFrame:
    """Remove tombstones (null values); deletes and corrupt values stay."""
    return records.where(F.col("value").isNotNull())


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies once.

    Copies of a record are identical, so any one is kept.  Shuffles on the
    record id, which has no hot values.
    """
    return df.dropDuplicates(RECORD_ID)


def decode_topics(records: DataFrame, registry: SchemaRegistry, topics=None, as_json: bool = False) -> DataFrame:
    """Decode envelope metadata of every record (all topics at once), and whole records as JSON if asked."""
    if topics is not None:
        records = changelog_scan(records, topics)
    return decode_changes(spread(records.select("topic", "key", "value", "partition", "offset", "timestamp")),
                          registry, as_json=as_json)


def decode_topic(records: DataFrame, registry: SchemaRegistry, topic: str, columns=None,
                 keep_binary: bool = False) -> DataFrame:
    """Decode one topic with its rows in the latest value schema (key and value bytes dropped)."""
    cols = columns or ["topic", "key", "value", "partition", "offset"]
    return decode_changes(spread(topic_route(records, topic).select(*cols)), registry, topic, rows=True,
                          keep_binary=keep_binary)


def event_key(op="op", before_id="before_id", after_id="after_id") -> Column:
    """Row key of an event: ``after.id``, or ``before.id`` for a delete."""
    return F.when(F.col(op) == "d", F.col(before_id)).otherwise(F.col(after_id))


def good(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == STATUS_OK)


def is_corrupt() -> Column:
    return F.col("status") == STATUS_CORRUPT


def is_tombstone() -> Column:
    return F.col("status") == STATUS_TOMBSTONE


def after_image(decoded: DataFrame, keep=()) -> DataFrame:
    """Post-change rows as the lake stores them.

    Tombstones give nothing.  A delete or a corrupt value gives a row whose
    row columns are all null; ``keep`` names columns carried alongside.
    """
    row_cols = [f.name for f in decoded.schema["after"].dataType.fields]
    return (decoded.where(~is_tombstone())
            .select(*keep, *[F.col("after").getField(c).alias(c) for c in row_cols]))


def ingestion_stamp(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``ingestion_ts``: one processing time per micro-batch (or query)."""
    return df.withColumn("ingestion_ts", clock if clock is not None else F.current_timestamp())


