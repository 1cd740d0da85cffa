"""Settings and inputs shared by the jobs.

Every job takes the Spark session and the root folder of its input tables.
The captured database, schema and tables are job parameters, with the shop
database as the default, as the capture connector names its topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.sources.registry import SchemaRegistry, topic_name
from rowtide.sources.tables import read_table

DATABASE = "shopdb"
SCHEMA = "public"
TABLES = ("customers", "products", "orders")

CHANGES = "change_records"
SCHEMAS = "schema_subjects"


def topic(table: str, database: str = DATABASE, schema: str = SCHEMA) -> str:
    return topic_name(database, schema, table)


def topics(tables=TABLES, database: str = DATABASE, schema: str = SCHEMA) -> list:
    return [topic_name(database, schema, t) for t in tables]


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CHANGES)


def registry(spark: SparkSession, root: str, topics=None) -> SchemaRegistry:
    return SchemaRegistry.from_dataframe(read_table(spark, root, SCHEMAS), topics)
