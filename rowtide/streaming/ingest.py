"""Landing change topics in lake tables.

For each topic: keep its records, decode each value by its header id,
project onto the latest value schema, keep the post-change row, stamp it
with the micro-batch processing time and append it to ``output/<topic>``
under a bucket root, with the stream's checkpoint in ``checkpoints/<topic>``.
Lake tables take the latest schema each time they are read, so a restart with
more columns needs no rewrite (see ``operators.lake_table``).
Every stage is narrow, so ingest adds no shuffle; the same plan runs in
batch for replays.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rowtide.operators import changelog as cl
from rowtide.operators.decode import row_struct
from rowtide.operators.lake import all_null
from rowtide.operators.lake_table import LakeTable, stream_id
from rowtide.session import new_job_dir
from rowtide.sources.registry import SchemaRegistry, value_subject
from rowtide.streaming.sinks import await_all, start_append


def lake_path(bucket: str, topic: str) -> str:
    return f"{bucket.rstrip('/')}/output/{topic}"


def checkpoint_path(bucket: str, topic: str) -> str:
    return f"{bucket.rstrip('/')}/checkpoints/{topic}"


def lake_schema(registry: SchemaRegistry, topic: str) -> T.StructType:
    """Columns of a topic's lake table in the latest registered schema."""
    return T.StructType([*row_struct(registry, topic), T.StructField("ingestion_ts", T.TimestampType())])


def lake_table(spark: SparkSession, bucket: str, topic: str) -> LakeTable:
    return LakeTable(spark, lake_path(bucket, topic))


def read_lake(spark: SparkSession, bucket: str, registry: SchemaRegistry, topic: str) -> DataFrame:
    """A topic's whole lake table; columns that older rows lack are null there."""
    return lake_table(spark, bucket, topic).read(lake_schema(registry, topic))


def lake_rows(records: DataFrame, registry: SchemaRegistry, topic: str, keep=()) -> DataFrame:
    """Stamped post-change rows of one topic (batch or stream)."""
    cols = ["topic", "key", "value", *[c for c in keep if c not in ("topic", "key", "value")]]
    dec = cl.decode_topic(records, registry, topic, columns=cols)
    return cl.ingestion_stamp(cl.after_image(dec, keep=keep))


def start_topic_ingest(records: DataFrame, registry: SchemaRegistry, topic: str, bucket: str,
                       fmt: str = "parquet", trigger: dict | None = None) -> StreamingQuery:
    """Start the append-only ingest of one topic into its lake table.

    Another format than Parquet goes through that format's own sink.
    """
    rows, checkpoint = lake_rows(records, registry, topic), checkpoint_path(bucket, topic)
    if fmt != "parquet":
        return start_append(rows, lake_path(bucket, topic), checkpoint, fmt, trigger=trigger)
    return lake_table(records.sparkSession, bucket, topic).start_append(rows, checkpoint, trigger)


TRACE = "topic string, rows long, null_rows long, ingestion_ts timestamp, first_record timestamp, last_record timestamp"


def start_traced_ingest(records: DataFrame, registry: SchemaRegistry, topic: str, bucket: str, trigger: dict | None = None) -> StreamingQuery:
    """As ``start_topic_ingest``, and tell of each micro-batch what it has landed (see ``read_trace``).

    The rows are counted while they are written, so nothing is read again.  The
    trace is kept by micro-batch like the rows themselves: one that is repeated
    after a crash is told of once.
    """
    spark, checkpoint = records.sparkSession, checkpoint_path(bucket, topic)
    columns = lake_schema(registry, topic).names
    lake, trace = lake_table(spark, bucket, topic), LakeTable(spark, f"{bucket.rstrip('/')}/trace/{topic}")

    def land(rows: DataFrame, batch: int) -> None:
        stream = stream_id(rows.sparkSession, checkpoint)
        seen = lake.append(rows, stream, batch, {
            "rows": F.count(F.lit(1)), "null_rows": F.count_if(all_null([c for c in columns if c != "ingestion_ts"])),
            "ingestion_ts": F.max("ingestion_ts"), "first_record": F.min("timestamp"), "last_record": F.max("timestamp")}, columns)
        if seen["rows"]:
            trace.append(spark.createDataFrame([{"topic": topic, **seen}], TRACE), stream, batch)

    return (lake_rows(records, registry, topic, keep=("timestamp",)).writeStream.foreachBatch(land)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def read_trace(spark: SparkSession, bucket: str, topics) -> DataFrame:
    """One row per topic and micro-batch that landed rows: how many, how many all null, their stamp, and their records' broker times."""
    schema = spark.createDataFrame([], TRACE).schema
    return reduce(DataFrame.unionByName, [LakeTable(spark, f"{bucket.rstrip('/')}/trace/{t}").read(schema) for t in topics])


def read_lakes(spark: SparkSession, bucket: str, registry: SchemaRegistry, topics) -> DataFrame:
    """The lake tables of several topics as one, with ``topic``; columns that a topic lacks are null."""
    tables = [read_lake(spark, bucket, registry, t).select(F.lit(t).alias("topic"), "*") for t in topics]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


@dataclass
class TopicStatus:
    topic: str
    ready: bool
    schema_id: int | None
    version: int | None


def readiness(registry: SchemaRegistry, topics) -> list:
    """Which topics have a value schema (ready) and which are skipped."""
    out = []
    for t in topics:
        latest = registry.latest(value_subject(t))
        out.append(TopicStatus(t, latest is not None, latest[1] if latest else None, latest[0] if latest else None))
    return out


def multi_table_ingest(spark: SparkSession, open_topic: Callable[[str], DataFrame], registry: SchemaRegistry,
                       topics, bucket: str, fmt: str = "parquet", trigger: dict | None = None) -> list:
    """Start one concurrent ingest per ready topic and wait for all of them.

    ``open_topic`` opens the stream of one topic, such as
    ``sources.kafka.topic_stream``, so that no ingest reads another's records.
    Schemas are fixed at start.  Topics without a value schema are skipped
    and reported; they never stop the others.  The first failed stream is
    raised as soon as it fails.  Returns the readiness of every topic.
    """
    status = readiness(registry, topics)
    queries = [start_topic_ingest(open_topic(s.topic), registry, s.topic, bucket, fmt, trigger)
               for s in status if s.ready]
    await_all(spark, queries)
    return status


def strict_lake_rows(records: DataFrame, registry: SchemaRegistry, topic: str) -> DataFrame:
    """Stamped post-change rows without null rows for deletes; a corrupt value is an error.

    The error fails the task that meets it, so the sink never commits the
    micro-batch and the stream stops.
    """
    dec = cl.decode_topic(records, registry, topic)
    stop = F.raise_error(F.format_string("corrupt record: partition=%d offset=%d", "partition", "offset"))
    wanted = (F.when(cl.is_corrupt(), stop.cast("boolean"))
              .otherwise(~cl.is_tombstone() & (F.col("op") != "d") & F.col("after").isNotNull()))
    return cl.ingestion_stamp(cl.after_image(dec.where(wanted)))


@dataclass
class StrictOutcome:
    """How one topic's strict ingest ended; ``partition`` and ``offset`` name the record that stopped it."""
    topic: str
    failed: bool
    partition: int | None = None
    offset: int | None = None


def strict_ingest(open_topic: Callable[[str], DataFrame], registry: SchemaRegistry, topics, bucket: str) -> list:
    """Ingest each topic until its end or its first corrupt record; topics don't stop each other.

    Errors other than a corrupt record are raised.
    """
    queries = {}
    for t in topics:
        rows = strict_lake_rows(open_topic(t), registry, t)
        queries[t] = lake_table(rows.sparkSession, bucket, t).start_append(rows, checkpoint_path(bucket, t))
    outcomes = []
    for t, query in queries.items():
        try:
            query.awaitTermination()
            outcomes.append(StrictOutcome(t, False))
        except StreamingQueryException as error:
            found = re.search(r"corrupt record: partition=(\d+) offset=(\d+)", str(error))
            if found is None:
                raise
            outcomes.append(StrictOutcome(t, True, int(found[1]), int(found[2])))
    return outcomes


def land_batch(spark: SparkSession, records: DataFrame, registry: SchemaRegistry, topics, bucket: str) -> list:
    """Replay a change log in batch into one lake table per ready topic."""
    status = readiness(registry, topics)
    for s in status:
        if s.ready:
            lake_table(spark, bucket, s.topic).append(lake_rows(records, registry, s.topic), f"load-{uuid.uuid4().hex}", 0)
    return status


def land_apart(records: DataFrame, registry: SchemaRegistry, topic: str, bucket: str) -> DataFrame:
    """Land the records of one topic that decode in its lake table and return those that don't, copies once.

    The log is decoded once, into a folder that keeps the two apart; only
    records that don't decode keep their bytes.  Nothing of a topic without a
    value schema lands.
    """
    spark, ready = records.sparkSession, registry.latest(value_subject(topic)) is not None
    decoded = (cl.decode_topic(records, registry, topic, keep_binary=True) if ready
               else cl.decode_topics(records, registry, [topic]))
    decoded = decoded.withColumn("value", F.when(cl.is_corrupt(), F.col("value"))).drop("key", "before")
    path = new_job_dir(spark, "decoded")
    decoded.where(~cl.is_tombstone()).write.partitionBy("status").parquet(path)
    written = spark.read.schema(decoded.schema).parquet(path)
    if ready:
        rows = cl.ingestion_stamp(cl.after_image(cl.good(written)))
        lake_table(spark, bucket, topic).append(rows, f"load-{uuid.uuid4().hex}", 0)
    return cl.distinct_records(written.where(cl.is_corrupt())).select(*cl.RECORD_ID, "schema_id", "reason", "value")


def run_topic_ingest(records: DataFrame, registry: SchemaRegistry, topic: str, bucket: str,
                     fmt: str = "parquet") -> None:
    """Run one topic's ingest over all input available now, then stop.

    Resumes from ``checkpoints/<topic>`` when it exists: records committed by
    an earlier run are neither read again nor lost.
    """
    q = start_topic_ingest(records, registry, topic, bucket, fmt)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
