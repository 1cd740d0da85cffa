"""Reading change topics from a Kafka broker (needs Spark's Kafka connector)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def topic_stream(spark: SparkSession, servers: str, topic: str, options: dict | None = None) -> DataFrame:
    """Stream of one topic from its earliest record, in the column layout that all jobs take.

    ``options`` are further options of the connector, such as
    ``maxOffsetsPerTrigger`` or credentials.
    """
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", "earliest")
            .options(**(options or {})).load())
