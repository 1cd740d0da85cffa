"""Schema registry jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import schemas
from rowtide.sources.tables import read_table


def schema_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every schema subject."""
    return schemas.schema_latest(read_table(spark, root, "schema_subjects"))


def topic_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Each topic in the log, ready or skipped by whether it has a value schema."""
    return schemas.topic_readiness(read_table(spark, root, "change_records"),
                                   read_table(spark, root, "schema_subjects"))


def schema_compatibility_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each value schema version can read the previous version's data."""
    return schemas.schema_compatibility(read_table(spark, root, "schema_subjects"))


# Reference SQL (DuckDB) of the results above, over the tables as views.
LATEST_SCHEMAS_SQL = """
SELECT subject, version, schema_id, schema FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY version DESC) AS rn FROM schema_subjects)
WHERE rn = 1
"""

TOPIC_READINESS_SQL = """
WITH latest AS (
  SELECT subject, version, schema_id FROM (
    SELECT *, row_number() OVER (PARTITION BY subject ORDER BY version DESC) AS rn FROM schema_subjects)
  WHERE rn = 1),
topics AS (SELECT DISTINCT topic FROM change_records)
SELECT t.topic, l.subject IS NOT NULL AS ready, l.version, l.schema_id
FROM topics t LEFT JOIN latest l ON l.subject = t.topic || '-value'
"""
