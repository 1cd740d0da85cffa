"""Lake tables: append-only Parquet folders whose files can be replaced in one step.

Every micro-batch lands in a folder of its own, ``stream=<id>/batch=<number>``,
which appears whole or not at all; a batch that is there already is not landed
again.  Jobs that rewrite files (merging small ones, erasing data) write the
new files first, to ``stream=rewrite/batch=<version>``.  One small file under
``_versions`` then makes them count instead of those they replace.  A rewrite
that breaks off before that leaves the table as it was, and the ingest goes on
from its checkpoint either way.

Tables grow columns: old files keep theirs, and reading takes the latest
schema, with nulls where a file lacks a column.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rowtide.operators.lake import list_files

REWRITE = "rewrite"
#: Files below this size are merged into files of about this size.
FILE_BYTES = 256 << 20
_PLACE = [T.StructField("stream", T.StringType()), T.StructField("batch", T.LongType())]
_VERSION = "version long, replaced array<string>"


class LakeTable:
    """The lake table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._own: set[str] = set()  # folders that this object has written

    def _file_system(self, path: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _exists(self, path: str) -> bool:
        fs, path = self._file_system(path)
        return fs.exists(path)

    def _version(self) -> tuple[int, list[str]]:
        """The newest version and the names of the files that earlier versions had and it has not."""
        if not self._exists(f"{self.path}/_versions"):
            return 0, []
        newest = self.spark.read.schema(_VERSION).json(f"{self.path}/_versions/*").orderBy(F.desc("version")).first()
        return (newest.version, newest.replaced) if newest else (0, [])

    def read(self, schema: T.StructType | None = None, file: str | None = None) -> DataFrame:
        """All rows in the latest ``schema``; without one, the files' schemas are merged.

        ``file`` names a column to add with the name of each row's file.
        """
        if not self._exists(self.path):
            if schema is None:
                raise ValueError(f"{self.path} holds no rows yet; pass its schema")
            return self.spark.createDataFrame([], schema if file is None else T.StructType([*schema, T.StructField(file, T.StringType())]))
        if schema is None:
            everything = self.spark.read.option("mergeSchema", "true").parquet(self.path)
            schema = T.StructType([f for f in everything.schema if f.name not in ("stream", "batch")])
        rows = self.spark.read.schema(T.StructType([*schema, *_PLACE])).parquet(self.path)
        version, replaced = self._version()
        rows = rows.where((F.col("stream") != REWRITE) | (F.col("batch") <= version))
        if replaced:  # Spark leaves these files out when it plans the scan
            rows = rows.where(~F.col("_metadata.file_name").isin(replaced))
        return rows.select(*schema.names, *([F.col("_metadata.file_name").alias(file)] if file else []))

    def append(self, rows: DataFrame, stream: str, batch: int, counts: dict[str, Column] | None = None,
               columns: list[str] | None = None) -> dict:
        """Land ``rows`` as a stream's batch, unless it is there already; returns ``counts`` taken of the rows on their way.

        With ``columns`` only these are landed; the counts may use the others too.
        """
        folder, counts = f"{self.path}/stream={stream}/batch={batch}", counts or {}
        if self._exists(folder):
            return rows.agg(*[c.alias(k) for k, c in counts.items()]).first().asDict() if counts else {}
        seen = Observation()
        if counts:
            rows = rows.observe(seen, *[c.alias(k) for k, c in counts.items()])
        self._write(rows.select(*columns or rows.columns), stream, batch)
        return seen.get if counts else {}

    def _write(self, rows: DataFrame, stream: str, batch: int) -> None:
        (rows.withColumn("stream", F.lit(stream)).withColumn("batch", F.lit(batch).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("stream", "batch").parquet(self.path))
        self._own.add(f"/stream={stream}/batch={batch}/")

    def start_append(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Start landing a stream, each micro-batch once."""
        def land(rows: DataFrame, batch: int) -> None:
            self.append(rows, stream_id(rows.sparkSession, checkpoint), batch)

        return (stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())

    def files(self) -> dict[str, int]:
        """Name and size of every data file that counts now."""
        version, replaced = self._version()
        out = {}
        for r in list_files(self.spark, self.path).select("path", "length").collect() if self._exists(self.path) else []:
            folder, name = unquote(r.path).rsplit("/", 1)
            later = f"/stream={REWRITE}/" in folder and int(folder.rsplit("=", 1)[1]) > version
            if name not in replaced and not later:
                out[name] = r.length
        return out

    def replace(self, names: Iterable[str], rows: DataFrame) -> None:
        """Put ``rows`` in the place of the named files, in one step for all readers.  One rewrite of a table runs at a time."""
        version, replaced = self._version()
        self._write(rows, REWRITE, version + 1)
        there = {unquote(r.path).rsplit("/", 1)[1] for r in list_files(self.spark, self.path).select("path").collect()}
        gone = sorted(there & {*replaced, *names})
        (self.spark.createDataFrame([(version + 1, gone)], _VERSION).coalesce(1)
         .write.mode("overwrite").json(f"{self.path}/_versions/{version + 1}"))

    def merge_small_files(self, schema: T.StructType | None = None, size: int = FILE_BYTES) -> int:
        """Merge the files below ``size`` bytes into files of about that size, without a shuffle; returns how many were merged."""
        small = {name: n for name, n in self.files().items() if n < size}
        if len(small) < 2:
            return 0
        rows = self.read(schema, "_file").where(F.col("_file").isin(list(small))).drop("_file")
        self.replace(small, rows.coalesce(max(1, math.ceil(sum(small.values()) / size))))
        return len(small)

    def replaced_files(self) -> list[str]:
        """Paths of files that no longer count but are still there."""
        _, replaced = self._version()
        return [r.path for r in list_files(self.spark, self.path).select("path").collect() if unquote(r.path).rsplit("/", 1)[1] in set(replaced)]

    def drop_replaced_files(self) -> list[str]:
        """Delete those replaced files that this object has written itself; returns the others, for the table's owner to delete.

        Readers that started before the replacement may still need the files, so this is a step of its own.
        """
        others = []
        for path in self.replaced_files():
            if any(folder in unquote(path) for folder in self._own):
                fs, file = self._file_system(path)
                fs.delete(file, False)
            else:
                others.append(path)
        return others


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gives a stream's checkpoint when it is new."""
    return spark.read.json(f"{checkpoint}/metadata").first()["id"]
