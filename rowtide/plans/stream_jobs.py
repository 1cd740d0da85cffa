"""Streaming ingest jobs and their batch replay.

Each job runs its streams to the end of the available input (``availableNow``)
under a fresh job folder in the shared checkpoint location, then reads back
what it landed.  Run continuously, the same code uses a processing-time
trigger instead.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.time import local_instant
from rowtide.operators import changelog as cl
from rowtide.operators.erasure import erase
from rowtide.operators.lake import all_null
from rowtide.operators.state import last_per_key
from rowtide.plans.common import DATABASE, SCHEMA, TABLES, registry, topic, topics
from rowtide.session import materialize, new_job_dir
from rowtide.sources.registry import SchemaRegistry, topic_name
from rowtide.sources.tables import read_table, stream_table
from rowtide.streaming import ingest, stateful
from rowtide.streaming.sinks import run_available

ALL_TABLES = TABLES + ("audit_log",)


def _topic_opener(spark: SparkSession, root: str):
    """A function that opens the stream of one topic of the change log."""
    return lambda t: cl.topic_route(stream_table(spark, root, "change_records"), t)


def _ingest_one(spark: SparkSession, root: str, table: str) -> DataFrame:
    reg = registry(spark, root, [topic(table)])
    bucket = new_job_dir(spark, f"ingest_{table}")
    t = topic(table)
    ingest.run_topic_ingest(stream_table(spark, root, "change_records"), reg, t, bucket)
    return ingest.read_lake(spark, bucket, reg, t)


def ingest_orders_stream(spark: SparkSession, root: str) -> DataFrame:
    """Land the orders topic as an append-only, stamped lake history."""
    return _ingest_one(spark, root, "orders")


def ingest_customers_stream(spark: SparkSession, root: str) -> DataFrame:
    """Land the customers topic (two envelope layouts) in its latest schema."""
    return _ingest_one(spark, root, "customers")


def ingest_products_stream(spark: SparkSession, root: str) -> DataFrame:
    """Land the products topic, hot ticker key included, with decimal prices."""
    return _ingest_one(spark, root, "products")


def ingestion_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Products rows stamped with their micro-batch processing time."""
    return _ingest_one(spark, root, "products")


def multi_table_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The whole streaming job, with a per-topic report of what landed."""
    reg = registry(spark, root)
    bucket = new_job_dir(spark, "multi_table_ingest")
    wanted = [topic_name(DATABASE, SCHEMA, t) for t in ALL_TABLES]
    status = ingest.multi_table_ingest(spark, _topic_opener(spark, root), reg, wanted, bucket)
    return _lake_report(spark, status, bucket, reg)


def _lake_report(spark: SparkSession, status, bucket: str, reg: SchemaRegistry) -> DataFrame:
    parts = []
    for s in status:
        if s.ready:
            lake = ingest.read_lake(spark, bucket, reg, s.topic)
            row_cols = [c for c in lake.columns if c != "ingestion_ts"]
            parts.append(lake.agg(F.count(F.lit(1)).alias("lake_rows"), F.count_if(all_null(row_cols)).alias("null_rows"))
                         .select(F.lit(s.topic).alias("topic"), F.lit("ready").alias("status"),
                                 "lake_rows", "null_rows"))
        else:
            parts.append(spark.range(1).select(F.lit(s.topic).alias("topic"), F.lit("skipped").alias("status"),
                                               F.lit(0).cast("long").alias("lake_rows"),
                                               F.lit(0).cast("long").alias("null_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_and_merge(records: DataFrame, reg: SchemaRegistry, t: str, bucket: str) -> DataFrame:
    """Land what a topic's stream has now, then merge the small files of its lake table; returns the table."""
    spark = records.sparkSession
    table = ingest.lake_table(spark, bucket, t)
    ingest.start_topic_ingest(records, reg, t, bucket).awaitTermination()
    table.merge_small_files(ingest.lake_schema(reg, t))
    return ingest.read_lake(spark, bucket, reg, t)


def customer_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Land the customers history and erase the personal data of customers whose last change is a delete."""
    reg = registry(spark, root, [topic("customers")])
    bucket, t = new_job_dir(spark, "customer_erasure"), topic("customers")
    schema = ingest.lake_schema(reg, t)
    table = ingest.lake_table(spark, bucket, t)
    rows = ingest.lake_rows(stream_table(spark, root, "change_records"), reg, t)
    table.start_append(rows, ingest.checkpoint_path(bucket, t)).awaitTermination()
    changes = cl.good(cl.decode_topic(read_table(spark, root, "change_records"), reg, t)).withColumn("row_key", cl.event_key())
    deleted = last_per_key(changes, carry=("op",)).where("op = 'd'").select(F.col("row_key").alias("id"))
    erase(table, schema, materialize(deleted, spark, "deleted-customers"), [c for c in schema.names if c not in ("id", "ingestion_ts")])
    table.drop_replaced_files()
    return table.read(schema).drop("ingestion_ts")


ROW_COLUMNS = ("id", "name", "email", "tier", "price", "customer_id", "product_id", "quantity", "note")

#: Local time from which the change topics are replayed.
REPLAY_FROM = _dt.datetime(2025, 10, 1)


def replay_from_time(spark: SparkSession, root: str, since: _dt.datetime = REPLAY_FROM) -> DataFrame:
    """Land the change topics again from a local time on, into one table per topic that replaces an earlier replay."""
    found = replay_into(spark, root, new_job_dir(spark, "replay_from_time"), local_instant(since))
    return found.select("topic", "partition", "offset", *ROW_COLUMNS)


def replay_into(spark: SparkSession, root: str, bucket: str, since: _dt.datetime) -> DataFrame:
    """Land what the change topics hold from an instant on in the lake under ``bucket``; returns it with its positions."""
    reg, recs = registry(spark, root, topics()), read_table(spark, root, "change_records")
    wanted = cl.changelog_scan(recs, topics(), starting=cl.offsets_at(recs, topics(), since))
    parts = []
    for t in topics():
        rows = cl.after_image(cl.decode_topic(wanted, reg, t), keep=("topic", "partition", "offset"))
        table = ingest.lake_table(spark, bucket, t)
        table.replace(table.files(), rows)
        parts.append(table.read(rows.schema))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def strict_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land the topics in strict mode and report which ones a corrupt value stopped, and where."""
    reg = registry(spark, root, topics())
    bucket = new_job_dir(spark, "strict_ingest")
    parts = []
    for o in ingest.strict_ingest(_topic_opener(spark, root), reg, topics(), bucket):
        lake = ingest.read_lake(spark, bucket, reg, o.topic).drop("ingestion_ts")
        parts.append(lake.agg(F.count(F.lit(1)).alias("lake_rows"), F.count_if(all_null(lake.columns)).alias("null_rows"))
                     .select(F.lit(o.topic).alias("topic"), F.lit("failed" if o.failed else "done").alias("status"),
                             F.lit(o.partition).cast("int").alias("bad_partition"),
                             F.lit(o.offset).cast("long").alias("bad_offset"), "lake_rows", "null_rows"))
    return reduce(DataFrame.unionByName, parts)


def changelog_replay_batch(spark: SparkSession, root: str) -> DataFrame:
    """Replay the whole log in batch into the three lake tables; summarise them."""
    reg = registry(spark, root, topics())
    bucket = new_job_dir(spark, "changelog_replay_batch")
    status = ingest.land_batch(spark, read_table(spark, root, "change_records"), reg, topics(), bucket)
    parts = [ingest.read_lake(spark, bucket, reg, s.topic).groupBy("id").count()
             .select(F.lit(s.topic).alias("topic"), "id", F.col("count").alias("rows"))
             for s in status if s.ready]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lake_append(spark: SparkSession, root: str) -> DataFrame:
    """Append a stream of lake rows to a new table folder; rerun adds nothing."""
    job = new_job_dir(spark, "lake_append")
    stream = stream_table(spark, root, "orders_lake")
    run_available(stream, f"{job}/table", f"{job}/checkpoint")
    return run_available(stream, f"{job}/table", f"{job}/checkpoint")


def dedup_ingest_orders(spark: SparkSession, root: str) -> DataFrame:
    """Land each orders record once, dropping redelivered copies."""
    reg = registry(spark, root, [topic("orders")])
    bucket = new_job_dir(spark, "dedup_ingest_orders")
    t = topic("orders")
    recs = stateful.dedup_stream(cl.topic_route(stream_table(spark, root, "change_records"), t),
                                 ("partition", "offset"))
    rows = ingest.lake_rows(recs, reg, t, keep=("partition", "offset"))
    return run_available(rows, ingest.lake_path(bucket, t), ingest.checkpoint_path(bucket, t))


def _merge_one(spark: SparkSession, root: str, table: str) -> DataFrame:
    reg = registry(spark, root, [topic(table)])
    job = new_job_dir(spark, f"merge_{table}")
    dec = cl.decode_topic(stream_table(spark, root, "change_records"), reg, topic(table),
                          columns=["topic", "key", "value", "offset"])
    q = stateful.merge_changes(cl.good(dec), f"{job}/table", f"{job}/checkpoint")
    q.awaitTermination()
    return stateful.read_merged(spark, f"{job}/table")


def lake_upsert_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge each micro-batch of orders changes into a keyed current-state table."""
    return _merge_one(spark, root, "orders")


def current_state_customers_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keep the current customers up to date by merging each micro-batch of their changes."""
    return _merge_one(spark, root, "customers")


def product_demand_stream(spark: SparkSession, root: str) -> DataFrame:
    """Orders and units per product, kept up to date from the change stream."""
    job = new_job_dir(spark, "product_demand_stream")
    dec = cl.decode_topic(stream_table(spark, root, "change_records"), registry(spark, root, [topic("orders")]), topic("orders"),
                          columns=["topic", "key", "value", "offset"])
    stateful.keep_demand(cl.good(dec), f"{job}/demand", f"{job}/checkpoint").awaitTermination()
    return stateful.read_demand(spark, f"{job}/demand")


def change_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running hourly change counts per table and op over the change stream."""
    reg = registry(spark, root, topics())
    job = new_job_dir(spark, "change_counts_stream")
    dec = cl.decode_topics(stream_table(spark, root, "change_records"), reg, topics())
    stateful.count_changes(cl.good(dec), f"{job}/counts", f"{job}/checkpoint").awaitTermination()
    return stateful.read_counts(spark, f"{job}/counts")


def changelog_json_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every record of every topic, key and whole envelope, as JSON lines.

    A value that does not decode keeps the reason and its bytes in hexadecimal.
    """
    job = new_job_dir(spark, "changelog_json_archive")
    dec = cl.decode_topics(stream_table(spark, root, "change_records"), registry(spark, root), as_json=True)
    lines = dec.select("topic", "partition", "offset", "timestamp", F.col("key_json").alias("key"),
                       F.col("value_json").alias("value"), "status", "reason",
                       F.when(F.col("key_json").isNull(), F.hex("key")).alias("key_hex"),
                       F.when(cl.is_corrupt(), F.hex("value")).alias("value_hex"))
    return run_available(lines, f"{job}/archive", f"{job}/checkpoint", fmt="json")
