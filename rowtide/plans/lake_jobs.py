"""Lake jobs: scans, local-time views, audits, file listings and layout."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.time import LAKE_ZONE, local_time
from rowtide.operators import lake
from rowtide.operators.companions import companions
from rowtide.session import materialize, new_job_dir
from rowtide.sources.tables import read_table

LAKE_BUCKET = "s3a://lakehouse-bucket/"
ORDERS_PREFIX = LAKE_BUCKET + "output/shopdb.public.orders/"


def _lake(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "orders_lake")


def lake_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole orders lake table, rows as stored."""
    return _lake(spark, root)


def local_time_view(spark: SparkSession, root: str) -> DataFrame:
    """Ingestion instants shown as Warsaw wall-clock time; stored values unchanged."""
    return _lake(spark, root).select("id", "ingestion_ts", local_time("ingestion_ts", LAKE_ZONE).alias("ingestion_local"))


# The local calendar day selected by ingestion_range: the 25-hour day of the
# autumn daylight-saving change.
RANGE_DAY = _dt.date(2025, 10, 26)


def ingestion_range(spark: SparkSession, root: str, day: _dt.date = RANGE_DAY) -> DataFrame:
    """Lake rows ingested during one local calendar day."""
    return lake.ingested_on(_lake(spark, root), day, LAKE_ZONE).drop(lake.DAY)


def ingestion_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows per ingestion stamp, for tracing and monitoring."""
    return lake.ingestion_audit(_lake(spark, root))


def ingestion_daily_audit(spark: SparkSession, root: str) -> DataFrame:
    """Daily landing report per Warsaw calendar day."""
    return lake.daily_audit(_lake(spark, root), LAKE_ZONE)


def preview(spark: SparkSession, root: str) -> DataFrame:
    """The five most recently ingested lake rows."""
    return lake.preview(_lake(spark, root))


def lake_latest_per_id(spark: SparkSession, root: str) -> DataFrame:
    """Current orders as well as the lake history alone can tell."""
    return lake.latest_per_id(_lake(spark, root))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """For each product the five others that most of its customers have also ordered, from the whole order history."""
    return companions(_lake(spark, root), "customer_id", "product_id").toDF("product_id", "rank", "other_id", "customers")


def lake_partition_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the lake table with one folder per local ingestion day; count per day."""
    path = f"{new_job_dir(spark, 'lake_partition_by_day')}/orders"
    lake.write_by_day(_lake(spark, root), path, LAKE_ZONE)
    return spark.read.parquet(path).groupBy(lake.DAY).agg(F.count(F.lit(1)).alias("rows"))


def lake_files(spark: SparkSession, root: str) -> DataFrame:
    """Data files of the orders lake table, from the bucket listing."""
    return lake.data_files(read_table(spark, root, "lake_listing"), ORDERS_PREFIX)


def lake_files_by_recency(spark: SparkSession, root: str) -> DataFrame:
    """Data files of the orders lake table, newest first, ranked."""
    files = lake.data_files(read_table(spark, root, "lake_listing"), ORDERS_PREFIX)
    return lake.by_recency(files, materialize=lambda df: materialize(df, spark, "lake_files_by_recency"))


def lake_table_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per lake table: data files and bytes, empty files, log files, last change."""
    return lake.table_sizes(read_table(spark, root, "lake_listing"), LAKE_BUCKET + "output/")


def latest_nonempty_file(spark: SparkSession, table_path: str, schema) -> DataFrame:
    """Rows of the newest readable, non-empty file of the lake table at ``table_path``."""
    return lake.latest_nonempty_file(spark, table_path, schema)


def lake_retrieval_preview(spark: SparkSession, table_path: str, schema, report: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows, with their ``rank``, of a lake table's newest file that has any.

    Writes to ``report`` which file was shown and which newer ones were passed
    over, newest first, as empty or unreadable.
    """
    found = lake.newest_file_with_rows(spark, table_path, schema)
    states = [(f, "empty" if lake.is_readable(spark, f, schema) else "unreadable") for f in found.passed_over]
    states += [(found.path, "shown")] if found.path else []
    spark.createDataFrame([(i, *s) for i, s in enumerate(states, 1)], "rank int, path string, state string").coalesce(1).write.json(report)
    if found.path is None:
        return spark.createDataFrame([], schema).select(F.lit(0).alias("rank"), "*")
    place = F.col("_metadata.row_index")
    return (spark.read.schema(schema).parquet(found.path).select((place + 1).cast("int").alias("rank"), *schema.names)
            .where(F.col("rank") <= n))


# Reference SQL (DuckDB) of the results above, over the tables as views.
LAKE_ROWS_SQL = "SELECT * FROM orders_lake"

WARSAW_WALL_TIME_SQL = """
SELECT id, ingestion_ts, timezone('Europe/Warsaw', ingestion_ts) AS ingestion_local FROM orders_lake
"""

WARSAW_DAY_ROWS_SQL = """
SELECT * FROM orders_lake
WHERE ingestion_ts >= TIMESTAMPTZ '2025-10-25 22:00:00+00' AND ingestion_ts < TIMESTAMPTZ '2025-10-26 23:00:00+00'
"""

_ALL_NULL = ("id IS NULL AND customer_id IS NULL AND product_id IS NULL AND quantity IS NULL AND note IS NULL")

ROWS_PER_STAMP_SQL = f"""
SELECT ingestion_ts, count(*) AS rows, count(*) FILTER (WHERE {_ALL_NULL}) AS null_rows,
       count(DISTINCT id) AS distinct_ids
FROM orders_lake GROUP BY ingestion_ts
"""

ROWS_PER_WARSAW_DAY_SQL = f"""
SELECT CAST(timezone('Europe/Warsaw', ingestion_ts) AS DATE) AS ingest_date, count(*) AS rows,
       count(*) FILTER (WHERE {_ALL_NULL}) AS null_rows, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT ingestion_ts) AS batches
FROM orders_lake GROUP BY 1
"""

NEWEST_FIVE_ROWS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ingestion_ts DESC, id ASC NULLS LAST, customer_id ASC NULLS LAST,
              product_id ASC NULLS LAST, quantity ASC NULLS LAST, note ASC NULLS LAST) AS INTEGER) AS rank,
         id, customer_id, product_id, quantity, note, ingestion_ts
  FROM orders_lake)
WHERE rank <= 5
"""

ROWS_PER_DAY_FOLDER_SQL = """
SELECT CAST(timezone('Europe/Warsaw', ingestion_ts) AS DATE) AS ingest_date, count(*) AS rows
FROM orders_lake GROUP BY 1
"""

_ORDERS_DATA_FILES = """
SELECT path, modificationTime, length FROM lake_listing
WHERE starts_with(path, 's3a://lakehouse-bucket/output/shopdb.public.orders/') AND ends_with(path, '.parquet')
  AND NOT regexp_matches(substr(path, 52), '(^|/)[_.]')
"""

ORDERS_DATA_FILES_SQL = _ORDERS_DATA_FILES

ORDERS_FILES_BY_RECENCY_SQL = f"""
SELECT path, modificationTime, row_number() OVER (ORDER BY modificationTime DESC, path ASC) AS rank
FROM ({_ORDERS_DATA_FILES})
"""

LAKE_TABLE_SIZES_SQL = """
WITH p AS (
  SELECT path, modificationTime, length,
         regexp_extract(path, '^s3a://lakehouse-bucket/output/([^/]+)/(.*)$', 1) AS topic,
         regexp_extract(path, '^s3a://lakehouse-bucket/output/([^/]+)/(.*)$', 2) AS rest
  FROM lake_listing),
f AS (
  SELECT *, ends_with(path, '.parquet') AND NOT regexp_matches(rest, '(^|/)[_.]') AS data_like FROM p
  WHERE topic <> '')
SELECT topic,
       count(*) FILTER (WHERE data_like AND length > 0) AS data_files,
       coalesce(sum(length) FILTER (WHERE data_like AND length > 0), 0)::BIGINT AS data_bytes,
       count(*) FILTER (WHERE data_like AND length = 0) AS empty_files,
       count(*) FILTER (WHERE starts_with(rest, '_delta_log/')) AS log_files,
       max(modificationTime) FILTER (WHERE data_like AND length > 0) AS last_modified
FROM f GROUP BY topic
"""

LATEST_LAKE_ROWS_SQL = """
SELECT id, customer_id, product_id, quantity, note, ingestion_ts FROM orders_lake WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_ts DESC NULLS LAST, customer_id DESC NULLS LAST,
                           product_id DESC NULLS LAST, quantity DESC NULLS LAST, note DESC NULLS LAST) = 1
"""

PRODUCTS_WITH_COMMON_CUSTOMERS_SQL = """
WITH held AS (SELECT DISTINCT customer_id, product_id FROM orders_lake WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
common AS (
  SELECT a.product_id, b.product_id AS other_id, count(*) AS customers
  FROM held a JOIN held b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY ALL HAVING count(*) > 1)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY customers DESC, other_id) AS INTEGER) AS rank, other_id, customers
FROM common QUALIFY rank <= 5
"""
