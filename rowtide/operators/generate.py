"""Reproducible test tables generated on Spark.

Every value is a hash of (seed, column, row id), so rows do not depend on
partitioning and the same seed gives the same rows at any scale.  Parent
references are drawn uniformly with replacement by numbering the parent keys
densely and joining on a hashed index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.sequence import consecutive_numbers

# Syllables that names are built from.
SYLLABLES = ["ka", "lo", "mi", "ren", "dus", "vo", "zam", "tri", "bel", "nor",
             "sa", "fen", "gim", "hal", "jor", "pel", "qui", "ros", "tam", "wen"]
# Email domains of generated customers.
DOMAINS = ["example.com", "example.org", "mail.example.net"]


def draw(seed: int, name: str, id_col: str = "id") -> Column:
    """A non-negative 63-bit hash of (seed, name, id)."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(name), F.col(id_col)) % F.lit(2 ** 62))


def _pick(options, seed: int, name: str) -> Column:
    arr = F.array(*[F.lit(o) for o in options])
    return F.element_at(arr, (draw(seed, name) % F.lit(len(options)) + 1).cast("int"))


def _word(seed: int, name: str, syllables: int = 3) -> Column:
    parts = [_pick(SYLLABLES, seed, f"{name}{i}") for i in range(syllables)]
    return F.initcap(F.concat(*parts))


def generate_customers(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """``n`` customers (ids 1..n) with a two-word name and a unique email."""
    base = spark.range(1, n + 1).withColumnRenamed("id", "id")
    first, last = _word(seed, "first", 2), _word(seed, "last", 3)
    return base.select(
        "id", F.concat_ws(" ", first, last).alias("name"),
        F.concat(F.lower(first), F.lit("."), F.lower(last), F.col("id").cast("string"), F.lit("@"),
                 _pick(DOMAINS, seed, "domain")).alias("email"))


def generate_products(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """``n`` products (ids 1..n) with a one-word name and a price 0.01..999.99."""
    cents = draw(seed, "price") % F.lit(99_999) + F.lit(1)
    return spark.range(1, n + 1).select(
        "id", _word(seed, "product", 3).alias("name"),
        (cents.cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)").alias("price"))


def numbered_keys(parents: DataFrame, key: str, materialize=None) -> DataFrame:
    """Parent keys numbered densely 0..P-1 (distributed)."""
    keys = parents.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    return consecutive_numbers(keys, ["_key"], "_idx", start=0, materialize=materialize)


def sample_foreign_keys(rows: DataFrame, keys: DataFrame, count: int, out: str, seed: int,
                        id_col: str = "id") -> DataFrame:
    """Give each row a uniformly drawn parent key (with replacement).

    ``keys`` comes from :func:`numbered_keys` and holds ``count`` keys.  The
    draw hashes the row id with the seed, so reruns give the same result and
    hot or null existing references play no part.
    """
    idx = (draw(seed, out, id_col) % F.lit(count)).alias("_idx")
    return (rows.withColumn("_idx", idx).join(keys, "_idx", "inner")
            .withColumn(out, F.col("_key")).drop("_idx", "_key"))


def generate_orders(spark: SparkSession, n: int, customers: DataFrame, products: DataFrame, seed: int,
                    materialize=None) -> DataFrame:
    """``n`` orders (ids 1..n) referencing existing parents, quantity 1..5."""
    ck = numbered_keys(customers, "id", materialize)
    pk = numbered_keys(products, "id", materialize)
    n_c, n_p = ck.count(), pk.count()
    base = spark.range(1, n + 1)
    with_c = sample_foreign_keys(base, ck, n_c, "customer_id", seed)
    with_p = sample_foreign_keys(with_c, pk, n_p, "product_id", seed)
    return with_p.select("id", "customer_id", "product_id",
                         (draw(seed, "quantity") % F.lit(5) + F.lit(1)).cast("int").alias("quantity"))
