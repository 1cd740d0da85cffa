"""Schema registry contents as a small lookup table.

The registry is a table of ``(subject, version, schema_id, schema)`` rows, one
per registered schema version.  Subjects are ``<topic>-value`` for change
envelopes and ``<topic>-key`` for record keys.  It is metadata: a few rows per
table, so it is collected once to the driver and shipped to tasks inside the
decode closure, the way a streaming job fetches schemas at start-up.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_subject(topic: str) -> str:
    return f"{topic}-value"


def key_subject(topic: str) -> str:
    return f"{topic}-key"


def topic_name(database: str, schema: str, table: str) -> str:
    """Change topic of one source table: ``<database>.<schema>.<table>``."""
    return f"{database}.{schema}.{table}"


@dataclass
class SchemaRegistry:
    """Registered schemas: subject -> {version: (schema_id, schema_text)}."""

    subjects: dict = field(default_factory=dict)

    @classmethod
    def from_rows(cls, rows) -> "SchemaRegistry":
        reg = cls()
        for r in rows:
            reg.subjects.setdefault(r["subject"], {})[int(r["version"])] = (int(r["schema_id"]), r["schema"])
        return reg

    @classmethod
    def from_dataframe(cls, df: DataFrame, topics=None) -> "SchemaRegistry":
        """The schemas of ``topics``, or all of them."""
        rows = (df.select("subject", "version", "schema_id", "schema")
                .where(F.col("subject").isNotNull() & F.col("version").isNotNull())
                .dropDuplicates(["subject", "version"]))
        if topics is not None:
            rows = rows.where(F.col("subject").isin([s for t in topics for s in (key_subject(t), value_subject(t))]))
        return cls.from_rows(rows.collect())

    def versions(self, subject: str) -> dict:
        """schema_id -> schema text for every version of ``subject``."""
        return {sid: text for sid, text in self.subjects.get(subject, {}).values()}

    def latest(self, subject: str):
        """(version, schema_id, schema text) of the highest version, or None."""
        versions = self.subjects.get(subject)
        if not versions:
            return None
        v = max(versions)
        sid, text = versions[v]
        return v, sid, text

    def topic_plan(self, topics) -> dict:
        """Per topic: value and key schemas by id, and the latest value schema."""
        plan = {}
        for t in topics:
            latest = self.latest(value_subject(t))
            plan[t] = {
                "value": self.versions(value_subject(t)),
                "key": self.versions(key_subject(t)),
                "latest": latest[2] if latest else None,
            }
        return plan
