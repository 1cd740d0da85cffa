"""Jobs that read, route, decode and inspect the change log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import changelog as cl
from rowtide.operators.decode import REASON_SHORT
from rowtide.plans.common import records, registry, topic, topics
from rowtide.session import materialize, new_job_dir
from rowtide.sources.tables import stream_table
from rowtide.streaming.ingest import land_apart
from rowtide.streaming.sinks import run_available


def changelog_scan(spark: SparkSession, root: str) -> DataFrame:
    """Subscribe to the shop topics as one stream from the earliest record.

    Runs the subscription as a stream until all available records are read,
    landing them unchanged, and returns what landed.
    """
    stream = cl.changelog_scan(stream_table(spark, root, "change_records"), topics())
    job = new_job_dir(spark, "changelog_scan")
    return run_available(stream, f"{job}/records", f"{job}/checkpoint")


def topic_route(spark: SparkSession, root: str) -> DataFrame:
    """Records of the orders topic out of the shared subscription."""
    return cl.topic_route(records(spark, root), topic("orders")).select("partition", "offset", "value")


def frame_strip(spark: SparkSession, root: str) -> DataFrame:
    """Magic byte, schema id and payload of every record."""
    return cl.frame_strip(records(spark, root))


def avro_decode(spark: SparkSession, root: str) -> DataFrame:
    """Orders envelopes decoded by their own schema ids; bad values flagged."""
    dec = cl.decode_topic(records(spark, root), registry(spark, root, [topic("orders")]), topic("orders"))
    return dec.select("partition", "offset", "op", "lsn", "ts_ms", "before_id",
                      *[F.col("after").getField(c).alias(c) for c in dec.schema["after"].dataType.names],
                      cl.is_corrupt().alias("corrupt"))


def drop_null_events(spark: SparkSession, root: str) -> DataFrame:
    """Orders records minus their tombstones."""
    return cl.drop_null_events(cl.topic_route(records(spark, root), topic("orders"))).select("partition", "offset")


def after_image(spark: SparkSession, root: str) -> DataFrame:
    """Post-change orders rows with record position, as the lake stores them."""
    dec = cl.decode_topic(records(spark, root), registry(spark, root, [topic("orders")]), topic("orders"))
    return cl.after_image(dec, keep=("partition", "offset"))


def changelog_inspect(spark: SparkSession, root: str) -> DataFrame:
    """Every record's key, header and envelope summary, errors included."""
    dec = cl.decode_topics(records(spark, root), registry(spark, root))
    return dec.select("topic", "partition", "offset", "key_id", "schema_id", "status", "op", "lsn", "ts_ms")


def dead_letter_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine undecodable records with a reason; good records still land.

    Each topic is decoded once and written with its bad records apart.  The
    quarantine and the topic's lake table are then made from what was written.
    """
    reg = registry(spark, root, topics())
    job = new_job_dir(spark, "dead_letter_quarantine")
    found = [land_apart(cl.topic_route(records(spark, root), t), reg, t, f"{job}/lake") for t in topics()]
    bad = reduce(DataFrame.unionByName, found).select(
        "topic", "partition", "offset", F.when(F.col("reason") != REASON_SHORT, F.col("schema_id")).alias("schema_id"),
        "reason", F.hex("value").alias("value_hex"))
    return materialize(bad, spark, "quarantine")


# Reference SQL (DuckDB) of the results above, over the tables as views.
SHOP_TOPIC_RECORDS_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM change_records
WHERE topic IN ('shopdb.public.customers', 'shopdb.public.products', 'shopdb.public.orders')
"""

ORDERS_TOPIC_RECORDS_SQL = """
SELECT "partition", "offset", value FROM change_records WHERE topic = 'shopdb.public.orders'
"""

RECORD_FRAMES_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN octet_length(value) >= 1 THEN CAST(('0x' || substr(hex(value), 1, 2)) AS INTEGER) END AS magic,
       CASE WHEN octet_length(value) >= 5 THEN CAST(
         CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT)
         - CASE WHEN CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) >= 2147483648
                THEN 4294967296 ELSE 0 END AS INTEGER) END AS schema_id,
       CASE WHEN value IS NULL THEN NULL
            WHEN octet_length(value) >= 6 THEN unhex(substr(hex(value), 11))
            ELSE ''::BLOB END AS payload
FROM change_records
"""

ORDERS_NON_TOMBSTONES_SQL = """
SELECT "partition", "offset" FROM change_records
WHERE topic = 'shopdb.public.orders' AND value IS NOT NULL
"""
