"""Reading the input tables of a lake root, in batch or as a stream.

A root folder holds one Parquet table per name (``<root>/<name>.parquet``).
Streams read the same files through the file source, which lists only the
named table's files in the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of table ``name`` under ``root``, from its first file.

    The schema is taken from the batch table once, at start-up, as a file
    stream requires a fixed schema.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A single-file table: stream its folder, listing only that file.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()
