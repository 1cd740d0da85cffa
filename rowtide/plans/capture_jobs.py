"""Capture jobs: snapshot and diff table exports, publish them as a topic."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import capture
from rowtide.operators.sequence import consecutive_numbers
from rowtide.plans.common import registry, topic
from rowtide.session import materialize, new_job_dir
from rowtide.sources.registry import key_subject, value_subject
from rowtide.sources.tables import read_table

OLD_DAY = _dt.date(2025, 6, 1)
NEW_DAY = _dt.date(2025, 6, 2)
ORDER_COLUMNS = ["customer_id", "product_id", "quantity", "note"]
# Broker partitions of a published topic.
TOPIC_PARTITIONS = 6


def _export(spark: SparkSession, root: str, day: _dt.date) -> DataFrame:
    return (read_table(spark, root, "order_snapshots").where(F.col("snapshot_date") == F.lit(day))
            .select("id", *ORDER_COLUMNS))


def table_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The 2025-06-01 orders export as snapshot events."""
    return capture.table_snapshot(_export(spark, root, OLD_DAY))


def change_capture(spark: SparkSession, root: str) -> DataFrame:
    """Change events from the 2025-06-01 to the 2025-06-02 orders export."""
    return capture.change_capture(_export(spark, root, OLD_DAY), _export(spark, root, NEW_DAY))


def capture_roundtrip_check(spark: SparkSession, root: str) -> DataFrame:
    """Keys where old export + captured changes differ from the new export."""
    old, new = _export(spark, root, OLD_DAY), _export(spark, root, NEW_DAY)
    rebuilt = capture.apply_changes(old, capture.change_capture(old, new))
    return capture.table_diff(rebuilt, new)


def _schemas(spark: SparkSession, root: str, t: str):
    reg = registry(spark, root)
    _, key_id, key_text = reg.latest(key_subject(t))
    _, value_id, value_text = reg.latest(value_subject(t))
    return (key_id, key_text), (value_id, value_text)


def _write_topic(spark: SparkSession, records: DataFrame, t: str, name: str) -> str:
    path = f"{new_job_dir(spark, name)}/topics/{t}"
    records.write.parquet(path)
    return path


def changelog_encode(spark: SparkSession, root: str) -> DataFrame:
    """The 2025-06-02 orders export as framed Avro snapshot records."""
    t = topic("orders")
    key_schema, value_schema = _schemas(spark, root, t)
    events = capture.table_snapshot(_export(spark, root, NEW_DAY))
    recs = capture.envelope_records(events, key_schema, value_schema, "orders")
    path = _write_topic(spark, recs.select("id", "key", "value", F.lit(t).alias("topic")), t, "changelog_encode")
    return spark.read.parquet(path).select("id", F.hex("key").alias("key_hex"), F.hex("value").alias("value_hex"))


def capture_orders_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the old orders export, then its changes, as a framed Avro topic.

    Records land in the partition chosen by a hash of their key, and get
    consecutive offsets per partition: every snapshot record first, then the
    changes, a tombstone right after its delete.
    """
    t = topic("orders")
    key_schema, value_schema = _schemas(spark, root, t)
    old, new = _export(spark, root, OLD_DAY), _export(spark, root, NEW_DAY)
    snap = capture.table_snapshot(old).withColumn("seq", F.lit(1)).withColumn("_phase", F.lit(0))
    changes = capture.change_capture(old, new).withColumn("_phase", F.lit(1))
    events = snap.unionByName(changes)
    recs = capture.envelope_records(events, key_schema, value_schema, "orders", carry=("seq", "_phase"))
    recs = recs.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(TOPIC_PARTITIONS)).cast("int"))
    numbered = consecutive_numbers(recs, ["_phase", "id", "seq"], "offset", group=["partition"],
                                   materialize=lambda df: materialize(df, spark, "capture_orders_changelog_place"))
    out = numbered.select("key", "value", F.lit(t).alias("topic"), "partition", F.col("offset").cast("long"),
                          F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
                          "id", "op")
    path = _write_topic(spark, out, t, "capture_orders_changelog")
    return spark.read.parquet(path).select("id", "op", F.hex("key").alias("key_hex"),
                                           F.hex("value").alias("value_hex"), "partition", "offset")


# Reference SQL (DuckDB) of the results above, over the tables as views.
SNAPSHOT_EVENTS_SQL = """
SELECT id, 'r' AS op, customer_id, product_id, quantity, note
FROM order_snapshots WHERE snapshot_date = DATE '2025-06-01'
"""

_ORDER_VERSIONS = """
WITH o AS (SELECT * FROM order_snapshots WHERE snapshot_date = DATE '2025-06-01'),
     n AS (SELECT * FROM order_snapshots WHERE snapshot_date = DATE '2025-06-02'),
ev AS (
  SELECT n.id, 'c' AS op, n.customer_id, n.product_id, n.quantity, n.note
  FROM n LEFT JOIN o ON o.id = n.id WHERE o.id IS NULL
  UNION ALL
  SELECT n.id, 'u', n.customer_id, n.product_id, n.quantity, n.note
  FROM n JOIN o ON o.id = n.id
  WHERE o.customer_id IS DISTINCT FROM n.customer_id OR o.product_id IS DISTINCT FROM n.product_id
     OR o.quantity IS DISTINCT FROM n.quantity OR o.note IS DISTINCT FROM n.note
  UNION ALL
  SELECT o.id, 'd', NULL, NULL, NULL, NULL
  FROM o LEFT JOIN n ON o.id = n.id WHERE n.id IS NULL)
"""

CHANGE_EVENTS_SQL = _ORDER_VERSIONS + """
SELECT id, CAST(1 AS INTEGER) AS seq, op, customer_id, product_id, quantity, note FROM ev
UNION ALL
SELECT id, CAST(2 AS INTEGER), NULL, NULL, NULL, NULL, NULL FROM ev WHERE op = 'd'
"""

ROUNDTRIP_DIFF_SQL = _ORDER_VERSIONS + """,
applied AS (
  SELECT o.id, o.customer_id, o.product_id, o.quantity, o.note
  FROM o LEFT JOIN ev ON ev.id = o.id WHERE ev.id IS NULL
  UNION ALL
  SELECT id, customer_id, product_id, quantity, note FROM ev WHERE op IN ('c', 'u'))
SELECT coalesce(n.id, a.id) AS id,
       CASE WHEN a.id IS NULL THEN 'missing' WHEN n.id IS NULL THEN 'extra' ELSE 'differs' END AS kind
FROM applied a FULL OUTER JOIN n ON a.id = n.id
WHERE a.id IS NULL OR n.id IS NULL
   OR a.customer_id IS DISTINCT FROM n.customer_id OR a.product_id IS DISTINCT FROM n.product_id
   OR a.quantity IS DISTINCT FROM n.quantity OR a.note IS DISTINCT FROM n.note
"""
