"""Published topics and generated tables, checked against the tables they come from."""

import pytest
from pyspark.sql import functions as F

from rowtide.operators import changelog as cl
from rowtide.plans import capture_jobs, generate_jobs
from rowtide.plans.common import registry, topic
from rowtide.sources.tables import read_table
from tests.conftest import data_dir

ROW = ["id", "customer_id", "product_id", "quantity", "note"]


def decoded(spark, root, published, *columns):
    """Published records, decoded as a reader of the topic would."""
    orders = topic("orders")
    recs = published.select(F.lit(orders).alias("topic"), F.unhex("key_hex").alias("key"), F.unhex("value_hex").alias("value"), *columns)
    return cl.decode_topic(recs, registry(spark, root), orders, columns=["topic", "key", "value", *columns])


def newer_export(spark, root):
    return read_table(spark, root, "order_snapshots").where("snapshot_date = DATE '2025-06-02'")


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_snapshot_topic_holds_the_export(spark, sf):
    root = data_dir(sf)
    events = decoded(spark, root, capture_jobs.changelog_encode(spark, root))
    assert sorted_rows(events.select("op").distinct()) == [("r",)]
    assert sorted_rows(events.select("after.*").select(*ROW)) == sorted_rows(newer_export(spark, root).select(*ROW))


def test_change_topic_rebuilds_the_newer_export(spark):
    root = data_dir("sf0.001")
    published = capture_jobs.capture_orders_changelog(spark, root).cache()
    events = decoded(spark, root, published, "partition", "offset")
    last = (events.groupBy("key_id").agg(F.max_by(F.struct("status", "after"), "offset").alias("last"),
                                         F.countDistinct("partition").alias("partitions")))
    assert last.where("partitions > 1").count() == 0
    assert sorted_rows(last.where("last.status = 'ok'").select("last.after.*").select(*ROW)) == sorted_rows(newer_export(spark, root).select(*ROW))
    spans = published.groupBy("partition").agg(F.count("*").alias("n"), F.min("offset").alias("first"), F.max("offset").alias("last"))
    assert all(r["first"] == 0 and r["last"] == r["n"] - 1 for r in spans.collect())


def test_generated_tables_are_as_large_as_the_exports(spark):
    root = data_dir("sf0.001")
    customers, products = (read_table(spark, root, t) for t in ("shop_customers", "shop_products"))
    sizes = {"customer": customers.count(), "product": products.count()}
    assert dict(sorted_rows(generate_jobs.generate_dimensions(spark, root).groupBy("kind").count())) == sizes
    drawn = generate_jobs.sample_foreign_keys(spark, root)
    orders = newer_export(spark, root).count()
    assert drawn.count() == orders and drawn.join(products, F.col("product_id") == products["id"], "left_anti").count() == 0
    seeded = {r["table"]: r["rows"] for r in generate_jobs.seed_source_tables(spark, root).collect()}
    assert seeded == {"customers": sizes["customer"], "products": sizes["product"], "orders": orders}
