"""Decode framed Avro change records into typed envelope columns.

Each record value is checked and decoded by the schema whose id is in its own
header, then projected by field name onto the latest registered schema of its
topic, the way Avro schema resolution reads old data with a new reader.  Bad
values never stop the job: they come out with ``status = 'corrupt'`` and a
``reason``, so that callers can land them as null rows (as the lake does),
quarantine them or count them.

The work runs in ``mapInArrow``: one pass per partition, no shuffle, one
compiled reader per (topic, schema id) per task.  Only ``topic``, ``key`` and
``value`` are inspected; other columns pass through untouched, so callers
should select just what they need before decoding.
"""

from __future__ import annotations

import datetime as _dt
import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from rowtide.functions.avro import AvroError, compile_reader, decode_exact, parse_schema, spark_type
from rowtide.sources.registry import SchemaRegistry

# Columns added by decode_changes, in order.
META_FIELDS = [
    T.StructField("key_id", T.LongType(), True),
    T.StructField("schema_id", T.IntegerType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("reason", T.StringType(), True),
    T.StructField("op", T.StringType(), True),
    T.StructField("lsn", T.LongType(), True),
    T.StructField("ts_ms", T.LongType(), True),
    T.StructField("before_id", T.LongType(), True),
    T.StructField("after_id", T.LongType(), True),
]

# Columns added with ``as_json``.
JSON_FIELDS = [T.StructField("key_json", T.StringType(), True), T.StructField("value_json", T.StringType(), True)]

STATUS_OK, STATUS_TOMBSTONE, STATUS_CORRUPT = "ok", "tombstone", "corrupt"
# Reasons for a corrupt value, in the order they are checked.
REASON_SHORT, REASON_MAGIC, REASON_UNKNOWN, REASON_UNDECODABLE = "short", "magic", "unknown_schema", "undecodable"

_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def row_schema(registry: SchemaRegistry, topic: str):
    """Avro record of the latest value schema's ``after`` row for ``topic``."""
    latest = registry.latest(f"{topic}-value")
    if latest is None:
        raise ValueError(f"topic {topic!r} has no registered value schema")
    env = parse_schema(latest[2])
    after = env.field("after")
    if after is None:
        raise ValueError(f"value schema of {topic!r} has no 'after' field")
    return after.nonnull()


def row_struct(registry: SchemaRegistry, topic: str) -> T.StructType:
    """Spark type of one post-change row of ``topic`` in its latest schema."""
    return spark_type(row_schema(registry, topic))


def _projector(reader):
    """Build ``f(value)`` mapping a writer-decoded value onto the reader schema."""
    reader = reader.nonnull()
    if reader.kind == "record":
        subs = [(n, _projector(t), (d if has else None)) for n, t, has, d in reader.fields]

        def proj(v):
            if not isinstance(v, dict):
                return None
            return {n: (p(v[n]) if n in v else d) for n, p, d in subs}
        return proj
    if reader.kind == "array":
        item = _projector(reader.items)
        return lambda v: None if v is None else [item(x) for x in v]
    if reader.kind == "map":
        val = _projector(reader.values)
        return lambda v: None if v is None else {k: val(x) for k, x in v.items()}
    if reader.logical == "date" and reader.kind == "int":
        return lambda v: None if v is None else _dt.date(1970, 1, 1) + _dt.timedelta(days=v)
    if reader.logical == "timestamp-millis":
        return lambda v: None if v is None else _EPOCH + _dt.timedelta(milliseconds=v)
    if reader.logical == "timestamp-micros":
        return lambda v: None if v is None else _EPOCH + _dt.timedelta(microseconds=v)
    return lambda v: v


class _TopicCodec:
    """Compiled readers of one topic, built lazily inside a task."""

    def __init__(self, spec, projector_schema_text):
        self.value_texts = spec["value"]
        self.key_texts = spec["key"]
        self.values = {}
        self.keys = {}
        self.project = None
        if projector_schema_text is not None:
            after = parse_schema(projector_schema_text).field("after")
            self.project = _projector(after.nonnull()) if after is not None else None

    def value_reader(self, sid):
        r = self.values.get(sid)
        if r is None and sid in self.value_texts:
            r = self.values[sid] = compile_reader(parse_schema(self.value_texts[sid]))
        return r

    def key_reader(self, sid):
        r = self.keys.get(sid)
        if r is None and sid in self.key_texts:
            r = self.keys[sid] = compile_reader(parse_schema(self.key_texts[sid]))
        return r


def _header_id(buf):
    return int.from_bytes(buf[1:5], "big", signed=True)


def _to_json(record):
    """A decoded record as JSON: nulls kept, bytes as hex, decimals as exact text."""
    return None if record is None else json.dumps(
        record, ensure_ascii=False, default=lambda v: v.hex() if isinstance(v, bytes) else str(v))


def _decode_key(codec, key):
    """The key's record, or None when it does not decode."""
    if key is None or len(key) < 5 or key[0] != 0:
        return None
    reader = codec.key_reader(_header_id(key))
    if reader is None:
        return None
    try:
        rec = decode_exact(reader, memoryview(key)[5:])
    except AvroError:
        return None
    return rec if isinstance(rec, dict) else None


def _decode_value(codec, value):
    """(schema_id, status, reason, envelope or None) of one value."""
    if value is None:
        return None, STATUS_TOMBSTONE, None, None
    n = len(value)
    sid = _header_id(value) if n >= 5 else None
    if n < 6:
        return sid, STATUS_CORRUPT, REASON_SHORT, None
    if value[0] != 0:
        return sid, STATUS_CORRUPT, REASON_MAGIC, None
    reader = codec.value_reader(sid)
    if reader is None:
        return sid, STATUS_CORRUPT, REASON_UNKNOWN, None
    try:
        env = decode_exact(reader, memoryview(value)[5:])
    except AvroError:
        return sid, STATUS_CORRUPT, REASON_UNDECODABLE, None
    if not isinstance(env, dict):
        return sid, STATUS_CORRUPT, REASON_UNDECODABLE, None
    return sid, STATUS_OK, None, env


def _get_id(rec):
    if isinstance(rec, dict):
        v = rec.get("id")
        return v if isinstance(v, int) else None
    return None


def decode_changes(records: DataFrame, registry: SchemaRegistry, topic: str | None = None,
                   rows: bool = False, keep_binary: bool = True, as_json: bool = False) -> DataFrame:
    """Append decoded envelope columns to change records.

    ``records`` needs ``topic``, ``key`` and ``value``; every other column is
    kept.  Added columns: ``key_id`` (the key's ``id``, null when the key does
    not decode under a registered key schema of the topic), ``schema_id`` (the
    value header's id, null when the value is null or under 5 bytes),
    ``status`` (ok / tombstone / corrupt), ``reason`` (short, magic,
    unknown_schema, undecodable), ``op``, ``lsn`` (``source.lsn``), ``ts_ms``,
    ``before_id`` and ``after_id``.

    With ``rows=True`` and a single ``topic``, also adds ``before`` and
    ``after`` structs in the topic's latest value schema; fields the writer
    schema lacks take their defaults.  A corrupt value gives null structs.
    With ``keep_binary=False`` the ``key`` and ``value`` bytes are not passed
    back, which saves moving them through Arrow twice.  ``as_json=True`` adds
    ``key_json`` and ``value_json``: the whole key and envelope, as the schema
    they were written with has them, or null where they do not decode.
    """
    if rows and topic is None:
        raise ValueError("rows=True needs a single topic")
    topics = [topic] if topic is not None else sorted(
        {s[: -len("-value")] for s in registry.subjects if s.endswith("-value")}
        | {s[: -len("-key")] for s in registry.subjects if s.endswith("-key")})
    plan = registry.topic_plan(topics)
    latest_text = plan[topic]["latest"] if rows else None

    passed = [i for i, f in enumerate(records.schema.fields) if keep_binary or f.name not in ("key", "value")]
    fields = [records.schema.fields[i] for i in passed] + META_FIELDS
    if rows:
        rstruct = row_struct(registry, topic)
        fields += [T.StructField("before", rstruct, True), T.StructField("after", rstruct, True)]
    out_schema = T.StructType(fields)
    if as_json:
        out_schema = T.StructType(out_schema.fields + JSON_FIELDS)
    arrow_schema = to_arrow_schema(out_schema)
    n_in = len(passed)

    def run(batches):
        codecs = {}
        for batch in batches:
            names = batch.schema.names
            tcol = batch.column(names.index("topic")).to_pylist()
            kcol = batch.column(names.index("key")).to_pylist()
            vcol = batch.column(names.index("value")).to_pylist()
            cols = [[] for _ in META_FIELDS]
            befores, afters, texts = [], [], ([], [])
            for t, k, v in zip(tcol, kcol, vcol):
                codec = codecs.get(t)
                if codec is None:
                    spec = plan.get(t, {"value": {}, "key": {}, "latest": None})
                    codec = codecs[t] = _TopicCodec(spec, latest_text if t == topic else None)
                sid, status, reason, env = _decode_value(codec, v)
                key = _decode_key(codec, k)
                if env is not None:
                    src = env.get("source")
                    before, after = env.get("before"), env.get("after")
                    lsn = src.get("lsn") if isinstance(src, dict) else None
                    vals = (_get_id(key), sid, status, reason, env.get("op"), lsn,
                            env.get("ts_ms"), _get_id(before), _get_id(after))
                else:
                    before = after = None
                    vals = (_get_id(key), sid, status, reason, None, None, None, None, None)
                for c, x in zip(cols, vals):
                    c.append(x)
                if rows:
                    proj = codec.project
                    befores.append(proj(before) if proj and before is not None else None)
                    afters.append(proj(after) if proj and after is not None else None)
                if as_json:
                    texts[0].append(_to_json(key))
                    texts[1].append(_to_json(env))
            arrays = [batch.column(i).cast(arrow_schema.field(j).type) for j, i in enumerate(passed)]
            for j, c in enumerate(cols):
                arrays.append(pa.array(c, type=arrow_schema.field(n_in + j).type))
            if rows:
                arrays.append(pa.array(befores, type=arrow_schema.field(len(arrays)).type))
                arrays.append(pa.array(afters, type=arrow_schema.field(len(arrays)).type))
            if as_json:
                arrays += [pa.array(t, type=pa.string()) for t in texts]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return records.mapInArrow(run, out_schema)
