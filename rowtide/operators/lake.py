"""Reading, listing and reporting on lake tables.

A lake table is an append-only history of post-change rows with
``ingestion_ts``.  File listings have ``path``, ``modificationTime`` and
``length``, from the object store or from Spark's ``binaryFile`` source
(metadata only, never the content).
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions.time import local_date, local_day_bounds
from rowtide.operators.sequence import consecutive_numbers

ROW_COLUMNS = ("id", "customer_id", "product_id", "quantity", "note")


def all_null(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def list_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> DataFrame:
    """Files under ``path`` ending in ``suffix``: path, modificationTime, length.

    Spark skips ``_``- and ``.``-prefixed folders (logs, checkpoints, hidden
    files) while listing.  No files is an empty result, not an error.
    """
    try:
        files = (spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}")
                 .option("recursiveFileLookup", "true").load(path))
    except Exception as e:  # a missing folder lists as empty
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        return spark.createDataFrame([], "path string, modificationTime timestamp, length bigint")
    return files.select("path", "modificationTime", "length")


def data_files(listing: DataFrame, prefix: str) -> DataFrame:
    """Listing rows of data files under ``prefix``.

    Keeps paths that start with the prefix and end with ``.parquet`` (case
    matters), except where a segment after the prefix starts with ``_`` or
    ``.`` (logs, checkpoints, hidden files).  Zero-length files are kept.
    """
    rest = F.expr(f"substring(path, {len(prefix) + 1})")
    return listing.where(F.col("path").startswith(prefix) & F.col("path").endswith(".parquet")
                         & ~rest.rlike(r"(^|/)[_.]"))


def by_recency(files: DataFrame, materialize=None) -> DataFrame:
    """Files newest first with ``rank`` 1..n; equal times by path, code-point order."""
    ranked = consecutive_numbers(files, [F.col("modificationTime").desc(), F.col("path").asc()], "rank",
                                 start=1, materialize=materialize)
    return ranked.select("path", "modificationTime", F.col("rank").cast("long").alias("rank"))


class NewestFile(NamedTuple):
    """The newest file with rows, as a path to read (None if there is none), and the newer ones without."""

    path: str | None
    passed_over: list[str]


def newest_file_with_rows(spark: SparkSession, path: str, schema, first_batch: int = 4) -> NewestFile:
    """Find the newest readable file with rows under ``path``.

    Files are tried newest first in growing batches until a batch holds a file
    with rows; corrupt files drop out.  Only row counts are read.
    """
    files = list_files(spark, path).orderBy(F.desc("modificationTime"), "path")
    reader = spark.read.schema(schema).option("ignoreCorruptFiles", "true")
    passed, batch = [], first_batch
    while chunk := files.offset(len(passed)).limit(batch).collect():
        names = {unquote(r["path"]): r["length"] for r in chunk}
        filled = [n for n, length in names.items() if length]
        counts = reader.parquet(*filled).select("_metadata.file_path").distinct().collect() if filled else []
        with_rows = {unquote(r["file_path"]).replace("file:///", "file:/") for r in counts}
        for file in names:
            if file.replace("file:///", "file:/") in with_rows:
                return NewestFile(file, passed)
            passed.append(file)
        batch *= 2
    return NewestFile(None, passed)


def is_readable(spark: SparkSession, file: str, schema) -> bool:
    """Whether Spark can read the Parquet file to its end."""
    try:
        spark.read.schema(schema).option("ignoreCorruptFiles", "false").parquet(file).count()
    except (PySparkException, Py4JJavaError):
        return False
    return True


def latest_nonempty_file(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of the newest readable file with rows under ``path``; empty, in the table's ``schema``, if none."""
    file = newest_file_with_rows(spark, path, schema).path
    return spark.createDataFrame([], schema) if file is None else spark.read.schema(schema).parquet(file)


DAY = "ingest_date"


def write_by_day(lake: DataFrame, path: str, zone: str) -> None:
    """Write a lake table with one folder for each local day of ``ingestion_ts``.

    The rows are dealt out by time, so that a task writes few days and a day
    with very many rows is written by several tasks.
    """
    (lake.withColumn(DAY, local_date("ingestion_ts", zone)).repartitionByRange(DAY, "ingestion_ts", F.xxhash64(*lake.columns))
     .write.partitionBy(DAY).parquet(path))


def ingested_on(lake: DataFrame, day: date, zone: str) -> DataFrame:
    """Rows ingested during one local calendar day.

    In a table that is written by day only that day's folder is read; in any
    other, Spark skips the row groups outside the day.
    """
    start, end = local_day_bounds(day, zone)
    rows = lake.where((F.col("ingestion_ts") >= F.lit(start)) & (F.col("ingestion_ts") < F.lit(end)))
    return rows.where(F.col(DAY) == F.lit(day)) if DAY in lake.columns else rows


def preview(lake: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recently ingested rows with ``rank`` 1..n.

    Newest ``ingestion_ts`` first, then the row columns ascending with nulls
    last.  The limit runs as a distributed top-k; only ``n`` rows are ranked.
    """
    order = [F.col("ingestion_ts").desc()] + [F.col(c).asc_nulls_last() for c in lake.columns if c != "ingestion_ts"]
    top = lake.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *lake.columns)


def ingestion_audit(lake: DataFrame, row_cols=ROW_COLUMNS) -> DataFrame:
    """Rows, all-null rows and distinct ids per ingestion stamp."""
    return lake.groupBy("ingestion_ts").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(all_null(row_cols), 1)).alias("null_rows"),
        F.countDistinct("id").alias("distinct_ids"))


def daily_audit(lake: DataFrame, zone: str, row_cols=ROW_COLUMNS) -> DataFrame:
    """Rows, all-null rows, distinct ids and micro-batches per local day."""
    return lake.groupBy(local_date("ingestion_ts", zone).alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(all_null(row_cols), 1)).alias("null_rows"),
        F.countDistinct("id").alias("distinct_ids"), F.countDistinct("ingestion_ts").alias("batches"))


def latest_per_id(lake: DataFrame) -> DataFrame:
    """Best rebuild of current rows from a lake history alone.

    The history keeps no log position or op, so the latest row per id by
    ``ingestion_ts`` stands for the current one; among rows of one micro-batch
    the greatest in column order wins, so reruns agree, and deleted keys cannot be removed because a
    delete lands as an all-null row.
    """
    cols = [c for c in lake.columns if c not in ("id", "ingestion_ts")]
    last = F.max_by(F.struct(*cols, "ingestion_ts"), F.struct("ingestion_ts", *cols))
    return lake.where(F.col("id").isNotNull()).groupBy("id").agg(last.alias("_l")).select("id", "_l.*")


def table_sizes(listing: DataFrame, bucket_prefix: str) -> DataFrame:
    """Data files, bytes, empty files, log files and last change per lake table."""
    pat = "^" + bucket_prefix.replace(".", "[.]") + "([^/]+)/(.*)$"
    parts = listing.select("path", "modificationTime", "length",
                           F.regexp_extract("path", pat, 1).alias("topic"),
                           F.regexp_extract("path", pat, 2).alias("rest")).where(F.col("topic") != "")
    data_like = F.col("path").endswith(".parquet") & ~F.col("rest").rlike(r"(^|/)[_.]")
    is_data = data_like & (F.col("length") > 0)
    return parts.groupBy("topic").agg(
        F.count(F.when(is_data, 1)).alias("data_files"),
        F.coalesce(F.sum(F.when(is_data, F.col("length"))), F.lit(0)).cast("long").alias("data_bytes"),
        F.count(F.when(data_like & (F.col("length") == 0), 1)).alias("empty_files"),
        F.count(F.when(F.col("rest").startswith("_delta_log/"), 1)).alias("log_files"),
        F.max(F.when(is_data, F.col("modificationTime"))).alias("last_modified"))
