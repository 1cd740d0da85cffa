"""Running streams to completion and waiting on several of them.

Jobs here use the ``availableNow`` trigger: read everything available in
rate-limited micro-batches, commit each to the checkpoint, then stop.  A
restart with the same checkpoint resumes after the last committed batch, so
the same code runs as a continuous service with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_append(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 partition_by=(), query_name: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start appending ``stream`` to the table at ``path`` with its checkpoint."""
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_sink(spark, path: str, schema, fmt: str = "parquet", partition_by=()) -> DataFrame:
    """Read a file-sink table from its root, honouring its commit log."""
    return spark.read.schema(schema).format(fmt).load(path)


def run_available(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", partition_by=()) -> DataFrame:
    """Append all available input to ``path``, stop, and read the table back."""
    q = start_append(stream, path, checkpoint, fmt, partition_by)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return read_sink(stream.sparkSession, path, stream.schema, fmt)


def await_all(spark, queries) -> None:
    """Wait until every query stops; raise the first failure as soon as it happens.

    Awaiting queries one after another would leave a later failure unseen
    while an earlier query still runs.
    """
    pending = list(queries)
    while pending:
        for q in list(pending):
            if q.isActive:
                continue
            pending.remove(q)
            if q.exception() is not None:
                for other in pending:
                    other.stop()
                raise q.exception()
        if pending:
            try:
                spark.streams.awaitAnyTermination(1)
            except Exception:
                pass  # the failed query is found and raised on the next pass
            spark.streams.resetTerminated()
