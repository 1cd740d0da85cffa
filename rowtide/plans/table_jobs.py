"""Source-table jobs: key and reference checks, typed inserts, serial ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.operators import tables
from rowtide.session import materialize, new_job_dir
from rowtide.sources.tables import read_table

# Columns of the source tables, and the types that incoming values must fit.
CUSTOMERS = "id bigint, name string, email string"
PRODUCTS = "id bigint, name string, price decimal(10,2)"
ORDERS = "id bigint, customer_id bigint, product_id bigint, quantity int"
CUSTOMER_TYPES = {"name": T.VarcharType(100), "email": T.VarcharType(100)}
PRODUCT_TYPES = {"name": T.VarcharType(100), "price": T.DecimalType(10, 2)}
ORDER_TYPES = {"quantity": T.IntegerType()}
INSERT_ORDER = ["batch_id", "line"]


def key_scan(spark: SparkSession, root: str) -> DataFrame:
    """All keys of the customers table, kept distributed."""
    return read_table(spark, root, "shop_customers").select("id")


def unique_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate or null (batch_id, line) keys of the sign-up rows."""
    return tables.unique_key_check(read_table(spark, root, "customer_inserts"), INSERT_ORDER, primary=True)


def email_uniqueness_check(spark: SparkSession, root: str) -> DataFrame:
    """Non-null emails held by more than one sign-up row."""
    return tables.unique_key_check(read_table(spark, root, "customer_inserts"), ["email"], primary=False)


def foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Order references that name no customer or product."""
    orders = read_table(spark, root, "order_snapshots")
    parts = []
    for col, parent in (("customer_id", "shop_customers"), ("product_id", "shop_products")):
        bad = tables.foreign_key_check(orders, col, read_table(spark, root, parent), "id")
        parts.append(bad.select("snapshot_date", "id", F.lit(col).alias("column"), F.col(col).alias("value")))
    return parts[0].unionByName(parts[1])


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """Sign-up rows checked against the customers column types.

    Rejected rows are written apart from accepted ones; all rows are returned
    with their verdict.
    """
    checked = tables.conform_types(read_table(spark, root, "customer_inserts"), CUSTOMER_TYPES).select(
        "batch_id", "line", "name", "email", "accepted", "reason")
    job = new_job_dir(spark, "conform_types")
    checked.write.partitionBy("accepted").parquet(f"{job}/checked")
    return spark.read.schema(checked.schema).parquet(f"{job}/checked").select(*checked.columns)


def insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups an insert that skips existing emails would add."""
    rows = read_table(spark, root, "customer_inserts").select("batch_id", "line", "name", "email")
    return tables.insert_if_absent(read_table(spark, root, "shop_customers"), rows, "email", INSERT_ORDER)


def serial_ids(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive ids for the sign-ups, after the largest stored id."""
    start = tables.next_serial(read_table(spark, root, "shop_customers"))
    rows = read_table(spark, root, "customer_inserts").select("batch_id", "line")
    return tables.serial_ids(rows, INSERT_ORDER, start,
                             materialize=lambda df: materialize(df, spark, "serial_ids")).select(
        "batch_id", "line", "id")


def load_signups(spark: SparkSession, customers_path: str, signups: DataFrame, rejects_path: str) -> DataFrame:
    """Load sign-ups into the customers table at ``customers_path``.

    Numbers every row first (a serial id is used up even by a rejected or
    skipped row), rejects rows breaking the column types (written to
    ``rejects_path`` with a reason), skips emails that exist or were inserted
    by an earlier row, and appends the rest.  Returns the inserted rows.

    What becomes of each line is first written beside the table, in one step.
    Lines found there are not loaded again, their ids are never given again,
    and rows that a broken-off load has not appended yet are appended first.
    The table's files have Bloom filters of their emails, so that a small load
    reads only those that may hold one of its own.
    """
    loads_path = f"{customers_path}_loads"
    target = spark.read.parquet(customers_path)
    start = tables.next_serial(target)
    if _exists(spark, loads_path):
        loads = spark.read.parquet(loads_path)
        _append_missing(spark, loads, customers_path, rejects_path)
        target = spark.read.parquet(customers_path)
        start = max(tables.next_serial(target), tables.next_serial(loads))
        signups = signups.join(loads.select("batch_id", "line"), ["batch_id", "line"], "left_anti")
    numbered = tables.serial_ids(signups, INSERT_ORDER, start,
                                 materialize=lambda df: materialize(df, spark, "signup_serials"))
    checked = tables.conform_types(numbered, CUSTOMER_TYPES)
    accepted = checked.where(F.col("accepted")).select("id", "batch_id", "line", "name", "email")
    # Identical resubmitted rows tie on (batch_id, line); the lower id is the first.
    stored = tables.holding(target, accepted, "email")
    inserted = tables.insert_if_absent(stored, accepted, "email", [*INSERT_ORDER, "id"]).select("id", F.lit(True).alias("inserted"))
    decided = materialize(checked.select("id", "batch_id", "line", "name", "email", "reason", "accepted")
                          .join(inserted, "id", "left").fillna(False, ["inserted"]), spark, "signup_decisions")
    decided.write.mode("append").parquet(loads_path)
    _append_missing(spark, decided, customers_path, rejects_path)
    return decided.where("inserted").select("id", "name", "email")


def _append_missing(spark: SparkSession, decided: DataFrame, customers_path: str, rejects_path: str) -> None:
    """Append the inserted and the rejected rows of loads to their tables, but for those already there."""
    rejected = decided.where(~F.col("accepted")).select("id", "batch_id", "line", "name", "email", "reason")
    for rows, path in ((decided.where("inserted").select("id", "name", "email"), customers_path), (rejected, rejects_path)):
        if _exists(spark, path):
            first = rows.agg(F.min("id")).first()[0]  # ids only grow, so the scan skips older files
            rows = rows.join(spark.read.parquet(path).select("id").where(F.col("id") >= F.lit(first)), "id", "left_anti")
        materialize(rows, spark, "signup_rows").write.mode("append").options(**tables.lookup_options("email")).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path``; an error if a first write broke off half-way."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return False
    if fs.getFileStatus(folder).isDirectory() and not fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
        raise RuntimeError(f"{path} was not written to its end; remove it and run again")
    return True


def customer_signup_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the sign-ups into a customers table created from the export."""
    job = new_job_dir(spark, "customer_signup_load")
    customers = f"{job}/customers"
    create_if_absent(spark, customers, read_table(spark, root, "shop_customers").select("id", "name", "email"))
    signups = read_table(spark, root, "customer_inserts")
    inserted = load_signups(spark, customers, signups, f"{job}/rejects")
    return inserted


def _load_parent(spark: SparkSession, rows: DataFrame, columns: str, types: dict, path: str) -> DataFrame:
    """Create a typed table, append the rows that fit, write the others to ``<path>_rejects``; returns the table."""
    create_if_absent(spark, path, spark.createDataFrame([], columns))
    checked = materialize(tables.conform_types(rows, types), spark, "import_checked")
    checked.where("accepted").drop("accepted", "reason").write.mode("append").parquet(path)
    checked.where("not accepted").drop("accepted").write.mode("append").parquet(f"{path}_rejects")
    return spark.read.parquet(path)


def source_tables_import(spark: SparkSession, root: str) -> DataFrame:
    """Load an existing shop's customers, parts and order lines into the three source tables.

    Parents go first, so that an order line is loaded only if the customer and
    the product it names were.  Returns what became of every order line.
    """
    job = new_job_dir(spark, "source_tables_import")
    customers = _load_parent(spark, read_table(spark, root, "customer").select(
        F.col("c_custkey").alias("id"), F.col("c_name").alias("name"), F.lit(None).cast("string").alias("email")),
        CUSTOMERS, CUSTOMER_TYPES, f"{job}/customers")
    products = _load_parent(spark, read_table(spark, root, "part").select(
        F.col("p_partkey").alias("id"), F.col("p_name").alias("name"), F.col("p_retailprice").alias("price")),
        PRODUCTS, PRODUCT_TYPES, f"{job}/products")
    placed = read_table(spark, root, "orders").select(F.col("o_orderkey").alias("l_orderkey"),
                                                      F.col("o_custkey").alias("customer_id"))
    lines = read_table(spark, root, "lineitem").select("l_orderkey", "l_linenumber", F.col("l_partkey").alias("product_id"),
                                                       F.col("l_quantity").alias("quantity"))
    known = (tables.conform_types(lines, ORDER_TYPES).join(placed, "l_orderkey", "left")
             .join(customers.select(F.col("id").alias("customer_id"), F.lit(True).alias("_customer")), "customer_id", "left")
             .join(products.select(F.col("id").alias("product_id"), "price", F.lit(True).alias("_product")),
                   "product_id", "left"))
    reason = (F.when(~F.col("accepted"), "quantity")
              .when(F.col("customer_id").isNotNull() & F.col("_customer").isNull(), "customer")
              .when(F.col("product_id").isNotNull() & F.col("_product").isNull(), "product"))
    decided = materialize(known.select("l_orderkey", "l_linenumber", "customer_id", "product_id", "quantity", "price",
                                       reason.alias("reason")), spark, "import_orders")
    orders = f"{job}/orders"
    create_if_absent(spark, orders, spark.createDataFrame([], ORDERS))
    start = tables.next_serial(spark.read.parquet(orders))
    (decided.where(F.col("reason").isNull())
     .select((F.monotonically_increasing_id() + start).alias("id"), "customer_id", "product_id", "quantity")
     .write.mode("append").parquet(orders))
    decided.where(F.col("reason").isNotNull()).write.mode("append").parquet(f"{orders}_rejects")
    return decided


def create_if_absent(spark: SparkSession, path: str, initial: DataFrame) -> bool:
    """Create a table at ``path`` from ``initial`` unless it exists."""
    if _exists(spark, path):
        return False
    options = tables.lookup_options("email") if "email" in initial.columns else {}
    initial.write.options(**options).parquet(path)
    return True


# Reference SQL (DuckDB) of the results above, over the tables as views.
CUSTOMER_KEYS_SQL = "SELECT id FROM shop_customers"

DUPLICATE_INSERT_KEYS_SQL = """
SELECT batch_id, line, count(*) AS rows FROM customer_inserts
GROUP BY batch_id, line HAVING count(*) > 1 OR batch_id IS NULL OR line IS NULL
"""

DUPLICATE_EMAILS_SQL = """
SELECT email, count(*) AS rows FROM customer_inserts WHERE email IS NOT NULL
GROUP BY email HAVING count(*) > 1
"""

DANGLING_REFERENCES_SQL = """
SELECT snapshot_date, id, 'customer_id' AS "column", customer_id AS value FROM order_snapshots
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM shop_customers)
UNION ALL
SELECT snapshot_date, id, 'product_id' AS "column", product_id AS value FROM order_snapshots
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM shop_products)
"""

INSERTED_SIGNUPS_SQL = """
WITH firsts AS (
  SELECT batch_id, line, name, email,
         row_number() OVER (PARTITION BY email ORDER BY batch_id, line) AS rn
  FROM customer_inserts WHERE email IS NOT NULL)
SELECT batch_id, line, name, email FROM firsts
WHERE rn = 1 AND email NOT IN (SELECT email FROM shop_customers WHERE email IS NOT NULL)
UNION ALL
SELECT batch_id, line, name, email FROM customer_inserts WHERE email IS NULL
"""

CONFORMED_SIGNUPS_SQL = """
SELECT batch_id, line, name, email,
       coalesce(length(name), 0) <= 100 AND coalesce(length(email), 0) <= 100 AS accepted,
       CASE WHEN length(name) > 100 THEN 'name_too_long'
            WHEN length(email) > 100 THEN 'email_too_long' END AS reason
FROM customer_inserts
"""

SIGNUP_SERIALS_SQL = """
SELECT batch_id, line,
       (SELECT max(id) FROM shop_customers) + row_number() OVER (ORDER BY batch_id, line) AS id
FROM customer_inserts
"""

LOADED_SIGNUPS_SQL = """
WITH numbered AS (
  SELECT *, (SELECT max(id) FROM shop_customers) + row_number() OVER (ORDER BY batch_id, line) AS id
  FROM customer_inserts),
accepted AS (
  SELECT * FROM numbered WHERE coalesce(length(name), 0) <= 100 AND coalesce(length(email), 0) <= 100),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY batch_id, line, id) AS rn
  FROM accepted WHERE email IS NOT NULL)
SELECT id, name, email FROM firsts
WHERE rn = 1 AND email NOT IN (SELECT email FROM shop_customers WHERE email IS NOT NULL)
UNION ALL
SELECT id, name, email FROM accepted WHERE email IS NULL
"""

IMPORTED_ORDER_LINES_SQL = """
WITH c AS (SELECT c_custkey AS id FROM customer WHERE coalesce(length(c_name), 0) <= 100),
p AS (SELECT p_partkey AS id, TRY_CAST(p_retailprice AS DECIMAL(10,2)) AS price FROM part
      WHERE coalesce(length(p_name), 0) <= 100
        AND (p_retailprice IS NULL OR TRY_CAST(p_retailprice AS DECIMAL(10,2)) IS NOT NULL)),
l AS (SELECT *, TRY_CAST(round(l_quantity) AS INTEGER) AS quantity FROM lineitem)
SELECT l_orderkey, l_linenumber, o_custkey AS customer_id, l_partkey AS product_id, quantity, price,
       CASE WHEN l_quantity IS NOT NULL AND quantity IS NULL THEN 'quantity'
            WHEN o_custkey IS NOT NULL AND c.id IS NULL THEN 'customer'
            WHEN l_partkey IS NOT NULL AND p.id IS NULL THEN 'product' END AS reason
FROM l LEFT JOIN orders ON o_orderkey = l_orderkey LEFT JOIN c ON c.id = o_custkey LEFT JOIN p ON p.id = l_partkey
"""
