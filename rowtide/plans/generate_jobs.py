"""Generation jobs: reproducible source tables sized like the exports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import generate as gen
from rowtide.plans.table_jobs import create_if_absent
from rowtide.session import materialize, new_job_dir
from rowtide.sources.tables import read_table

NEW_DAY = _dt.date(2025, 6, 2)


def _count(df: DataFrame) -> int:
    return df.count()


def _orders_export(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_snapshots").where(F.col("snapshot_date") == F.lit(NEW_DAY))


def generate_dimensions(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Customers and products as many as the exports hold, from a seed."""
    n_c = _count(read_table(spark, root, "shop_customers"))
    n_p = _count(read_table(spark, root, "shop_products"))
    cust = gen.generate_customers(spark, n_c, seed).select(
        F.lit("customer").alias("kind"), "id", "name", "email", F.lit(None).cast("decimal(10,2)").alias("price"))
    prod = gen.generate_products(spark, n_p, seed).select(
        F.lit("product").alias("kind"), "id", "name", F.lit(None).cast("string").alias("email"), "price")
    return cust.unionByName(prod)


def generate_orders(spark: SparkSession, root: str, seed: int = 11) -> DataFrame:
    """Orders referencing the exported customers and products, from a seed."""
    n = _count(_orders_export(spark, root))
    return gen.generate_orders(spark, n, read_table(spark, root, "shop_customers"),
                               read_table(spark, root, "shop_products"), seed,
                               materialize=lambda df: materialize(df, spark, "generate_orders_keys"))


def sample_foreign_keys(spark: SparkSession, root: str, seed: int = 3) -> DataFrame:
    """A uniformly drawn existing product for every order of the newer export."""
    keys = gen.numbered_keys(read_table(spark, root, "shop_products"), "id",
                             materialize=lambda df: materialize(df, spark, "sample_foreign_keys"))
    rows = _orders_export(spark, root).select("id")
    return gen.sample_foreign_keys(rows, keys, keys.count(), "product_id", seed)


def seed_source_tables(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Create and fill the three source tables, parents before children."""
    n_c = _count(read_table(spark, root, "shop_customers"))
    n_p = _count(read_table(spark, root, "shop_products"))
    n_o = _count(_orders_export(spark, root))
    job = new_job_dir(spark, "seed_source_tables")
    paths = {t: f"{job}/{t}" for t in ("customers", "products", "orders")}
    create_if_absent(spark, paths["customers"], gen.generate_customers(spark, n_c, seed))
    create_if_absent(spark, paths["products"], gen.generate_products(spark, n_p, seed))
    customers, products = spark.read.parquet(paths["customers"]), spark.read.parquet(paths["products"])
    create_if_absent(spark, paths["orders"], gen.generate_orders(
        spark, n_o, customers, products, seed, materialize=lambda df: materialize(df, spark, "seed_keys")))
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows"), F.min("id").alias("min_id"),
                                       F.max("id").alias("max_id")).select(F.lit(t).alias("table"), "*")
             for t, p in paths.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
