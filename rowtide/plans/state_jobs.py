"""Jobs that rebuild table state and history from the change log."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.time import local_date, local_instant
from rowtide.operators import changelog as cl
from rowtide.operators import state
from rowtide.plans.common import records, registry, topic, topics
from rowtide.session import materialize, new_job_dir


def _decoded(spark: SparkSession, root: str, table: str) -> DataFrame:
    return cl.decode_topic(records(spark, root), registry(spark, root, [topic(table)]), topic(table))


def current_state_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current orders: last change per key by log position, deletes removed."""
    return state.current_state(_decoded(spark, root, "orders"))


def current_state_customers(spark: SparkSession, root: str) -> DataFrame:
    """Current customers from a log written under two schema versions."""
    return state.current_state(_decoded(spark, root, "customers"))


def current_state_products(spark: SparkSession, root: str) -> DataFrame:
    """Current products; the hot ticker key is combined map-side."""
    return state.current_state(_decoded(spark, root, "products"))


# The past instant the orders table is rebuilt at: midnight starting
# 2025-09-01 in the lake's local zone.
AS_OF_LOCAL = _dt.datetime(2025, 9, 1, 0, 0)


def orders_as_of(spark: SparkSession, root: str, as_of: _dt.datetime = AS_OF_LOCAL) -> DataFrame:
    """The orders table as it stood at a past local instant."""
    ms = int(local_instant(as_of).timestamp() * 1000)
    return state.current_state(_decoded(spark, root, "orders"), before_ms=ms)


def merged_snapshot(events: DataFrame, chunks: DataFrame) -> DataFrame:
    """The current table from chunks read while it went on changing, written, with where each row comes from."""
    last = state.with_snapshot(events, chunks).where(F.col("op") != "d")
    return materialize(last.select("after.*", "origin"), events.sparkSession, "merged-snapshot")


def customer_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Validity-interval history of customers, one row per version."""
    return state.validity_history(_decoded(spark, root, "customers"))


def orders_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Validity-interval history of orders, one row per version."""
    return state.validity_history(_decoded(spark, root, "orders"))


def open_orders_daily(spark: SparkSession, root: str) -> DataFrame:
    """Existing orders, their units and their customers at the end of every local day."""
    events = state.keyed_events(_decoded(spark, root, "orders")).select("row_key", "lsn", "offset", "op", "ts_ms", "after")
    states = materialize(state.daily_states(events, local_date(F.timestamp_millis("ts_ms"))), spark, "daily-states")
    return state.running_totals(states, "customer_id", "quantity").toDF("day", "orders", "units", "customers")


#: Local time since which deletes are taken back.
CLEAN_UP = _dt.datetime(2025, 6, 1)


def restore_deleted_rows(spark: SparkSession, root: str, since: _dt.datetime = CLEAN_UP) -> DataFrame:
    """Bring back the rows deleted since a local time, as they were before.

    Customers and products are written before the orders that name them.
    Orders whose customer or product neither exists nor comes back are written
    apart.  Returns all restored rows; fields that a topic lacks are null.
    """
    job, since_ms = new_job_dir(spark, "restore_deleted_rows"), int(local_instant(since).timestamp() * 1000)
    known, parts = {}, []
    for table in ("customers", "products", "orders"):
        found = materialize(state.deleted_since(state.keyed_events(_decoded(spark, root, table)), since_ms), spark, f"deleted-{table}")
        known[table] = found.where(F.col("exists") | F.col("restorable")).select(F.col("row_key").alias("_known"))
        rows = found.where("restorable").select(F.lit(topic(table)).alias("topic"), "after.*", F.timestamp_millis("deleted_ms").alias("deleted_at"),
                                                F.lit(False).alias("missing_parent"))
        if table == "orders":
            for column, parent in (("customer_id", "customers"), ("product_id", "products")):
                parents = known[parent].withColumn("_found", F.lit(True))
                rows = (rows.join(parents, F.col(column) == F.col("_known"), "left")
                        .withColumn("missing_parent", F.col("missing_parent") | (F.col(column).isNotNull() & F.col("_found").isNull()))
                        .drop("_known", "_found"))
        rows.write.partitionBy("missing_parent").parquet(f"{job}/{table}")
        parts.append(spark.read.schema(rows.schema).parquet(f"{job}/{table}"))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    columns = ("name", "email", "tier", "price", "customer_id", "product_id", "quantity", "note")
    return every.select("topic", "id", *[c for c in columns if c in every.columns], "deleted_at", "missing_parent")


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every price change of every product with the price it replaced."""
    return state.value_changes(_decoded(spark, root, "products"), "price")


def orders_enriched_asof(spark: SparkSession, root: str) -> DataFrame:
    """Placed orders with the customer's email and product price at commit time."""
    reg = registry(spark, root, topics())
    recs = records(spark, root)
    orders = (state.keyed_events(cl.decode_topic(recs, reg, topic("orders")))
              .where(F.col("op").isin("r", "c"))
              .select(F.col("after.id").alias("id"), "lsn", F.col("after.customer_id").alias("customer_id"),
                      F.col("after.product_id").alias("product_id")))
    customers = state.keyed_events(cl.decode_topic(recs, reg, topic("customers")))
    products = state.keyed_events(cl.decode_topic(recs, reg, topic("products")))
    with_email = state.as_of_lookup(orders, "customer_id", "lsn", customers, F.col("after.email"), "email")
    with_price = state.as_of_lookup(with_email, "product_id", "lsn", products, F.col("after.price"), "price")
    return with_price.select("id", "lsn", "customer_id", "email", "product_id", "price")


def order_value_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Current order count, units and value per customer."""
    orders = current_state_orders(spark, root)
    products = current_state_products(spark, root).select(F.col("id").alias("product_id"), "price")
    # Current products are one row per product id; the join is on a unique key.
    joined = orders.where(F.col("customer_id").isNotNull()).join(products, "product_id", "left")
    line = F.when(F.col("quantity").isNotNull() & F.col("price").isNotNull(),
                  F.col("quantity").cast("decimal(10,0)") * F.col("price"))
    return (joined.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("quantity").cast("long").alias("units"),
                 F.sum(line).cast("decimal(22,2)").alias("value")))


def sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Placed orders, units and revenue by local month and product, with subtotals.

    Each order counts once, at the price that its product had when the order
    was committed.  Orders are summed for each month and product first, so the
    subtotals add up a small table.
    """
    orders = (state.keyed_events(_decoded(spark, root, "orders")).where(F.col("op") == "c")
              .select("lsn", F.trunc(local_date(F.timestamp_millis("ts_ms")), "month").alias("month"),
                      F.col("after.product_id").alias("product_id"), F.col("after.quantity").alias("quantity")))
    products = state.keyed_events(_decoded(spark, root, "products"))
    priced = state.as_of_lookup(orders, "product_id", "lsn", products, F.col("after.price"), "price")
    sums = (priced.groupBy("month", "product_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"),
                 F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("price")).alias("revenue")))
    level = (F.when(F.grouping_id() == 0, "month_product").when(F.grouping_id() == 1, "month")
             .when(F.grouping_id() == 2, "product").otherwise("total"))
    return (sums.cube("month", "product_id")
            .agg(level.alias("level"), F.sum("orders").alias("orders"), F.sum("units").alias("units"),
                 F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
            .select("level", "month", "product_id", "orders", "units", "revenue"))


def delete_log(spark: SparkSession, root: str) -> DataFrame:
    """Keys, log positions and commit times of deleted rows."""
    dec = cl.decode_topics(records(spark, root), registry(spark, root, topics()), topics())
    return (cl.good(dec).where(F.col("op") == "d")
            .select("topic", F.col("before_id").alias("id"), "lsn", "ts_ms").distinct())
