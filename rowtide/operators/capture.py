"""Change capture as Spark jobs: snapshots, diffs, and publishing a topic.

Instead of reading a database's write-ahead log, the events are derived from
table versions: a snapshot emits every row as ``r``; two versions joined on
their key give ``c``, ``u`` and ``d`` events, with a tombstone after each
delete.  Changes that cancel out between the versions are not seen.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from rowtide.functions.avro import compile_writer, encode, frame, parse_schema


def table_snapshot(table: DataFrame, key: str = "id") -> DataFrame:
    """Every row as a snapshot (``r``) event; row columns unchanged."""
    cols = [c for c in table.columns if c != key]
    return table.select(key, F.lit("r").alias("op"), *cols)


def _row_differs(cols) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"_o.{c}").eqNullSafe(F.col(f"_n.{c}"))
    return cond


def change_capture(old: DataFrame, new: DataFrame, key: str = "id", columns=None) -> DataFrame:
    """Insert, update and delete events between two versions of a keyed table.

    Output: key, ``seq`` (1 for an event, 2 for the tombstone after a delete),
    ``op`` (null for a tombstone) and the row columns (the new row for ``c``
    and ``u``, nulls for ``d`` and tombstones).  Rows compare null-safely and
    exactly.  The full outer join is on the primary key, which has no hot
    values.
    """
    cols = list(columns or [c for c in new.columns if c != key])
    j = old.select(key, *cols).alias("_o").join(new.select(key, *cols).alias("_n"),
                                                F.col(f"_o.{key}") == F.col(f"_n.{key}"), "full_outer")
    in_old, in_new = F.col(f"_o.{key}").isNotNull(), F.col(f"_n.{key}").isNotNull()
    op = (F.when(in_new & ~in_old, "c")
          .when(in_new & in_old & _row_differs(cols), "u")
          .when(in_old & ~in_new, "d"))
    ev = j.select(F.coalesce(F.col(f"_n.{key}"), F.col(f"_o.{key}")).alias(key), op.alias("op"),
                  *[F.col(f"_n.{c}").alias(c) for c in cols]).where(F.col("op").isNotNull())
    ev = ev.withColumn("seq", F.explode(F.when(F.col("op") == "d", F.array(F.lit(1), F.lit(2)))
                                        .otherwise(F.array(F.lit(1)))))
    return ev.select(key, F.col("seq").cast("int").alias("seq"),
                     F.when(F.col("seq") == 1, F.col("op")).alias("op"),
                     *[F.col(c) for c in cols])


def apply_changes(old: DataFrame, events: DataFrame, key: str = "id", columns=None) -> DataFrame:
    """Apply ``c``/``u``/``d`` events (one per key) to a table version by key."""
    cols = list(columns or [c for c in old.columns if c != key])
    ev = events.where(F.col("seq") == 1).select(key, F.col("op").alias("_op"),
                                                 *[F.col(c).alias(f"_e_{c}") for c in cols])
    j = old.select(key, *cols, F.lit(True).alias("_had")).join(ev, key, "full_outer")
    changed = F.col("_op").isin("c", "u")
    return (j.where(~F.col("_op").eqNullSafe(F.lit("d")) & (F.col("_had").isNotNull() | changed))
            .select(key, *[F.when(changed, F.col(f"_e_{c}")).otherwise(F.col(c)).alias(c) for c in cols]))


def table_diff(result: DataFrame, expected: DataFrame, key: str = "id", columns=None) -> DataFrame:
    """Keys where two versions differ: ``missing``, ``extra`` or ``differs``."""
    cols = list(columns or [c for c in expected.columns if c != key])
    j = result.select(key, *cols).alias("_o").join(expected.select(key, *cols).alias("_n"),
                                                   F.col(f"_o.{key}") == F.col(f"_n.{key}"), "full_outer")
    in_res, in_exp = F.col(f"_o.{key}").isNotNull(), F.col(f"_n.{key}").isNotNull()
    kind = (F.when(in_exp & ~in_res, "missing").when(in_res & ~in_exp, "extra")
            .when(_row_differs(cols), "differs"))
    return (j.select(F.coalesce(F.col(f"_n.{key}"), F.col(f"_o.{key}")).alias(key), kind.alias("kind"))
            .where(F.col("kind").isNotNull()))


def envelope_records(events: DataFrame, key_schema: tuple, value_schema: tuple, table: str,
                     key: str = "id", carry=()) -> DataFrame:
    """Frame and encode change events as topic records (``key``/``value`` binary).

    ``events`` has the key, ``op`` (null for a tombstone) and the row columns
    of the value schema's ``after`` record.  ``key_schema`` and
    ``value_schema`` are ``(schema_id, schema_text)``.  The envelope carries
    ``before`` (the key only, for a delete), ``after`` (the row, null for a
    delete), ``source.table``, ``op``; a tombstone's value is null.  Runs in
    ``mapInArrow``, one compiled writer per task.
    """
    key_id, key_text = key_schema
    value_id, value_text = value_schema
    env = parse_schema(value_text)
    row_fields = [f[0] for f in env.field("after").nonnull().fields]
    present = [c for c in row_fields if c in events.columns]
    src = events.select(key, "op", *[c for c in present if c != key], *[c for c in carry if c not in (key, "op")])
    out_fields = list(src.schema.fields) + [T.StructField("key", T.BinaryType()),
                                            T.StructField("value", T.BinaryType())]
    out_schema = T.StructType(out_fields)
    arrow_schema = to_arrow_schema(out_schema)
    n_in = len(src.schema.fields)

    def run(batches):
        kw = compile_writer(parse_schema(key_text))
        vw = compile_writer(parse_schema(value_text))
        for batch in batches:
            data = batch.to_pydict()
            keys, values = [], []
            for i in range(batch.num_rows):
                kid = data[key][i]
                op = data["op"][i]
                keys.append(frame(key_id, encode(kw, {"id": kid})))
                if op is None:
                    values.append(None)
                    continue
                row = {c: data[c][i] for c in present}
                envelope = {
                    "before": {"id": kid} if op == "d" else None,
                    "after": None if op == "d" else row,
                    "source": {"table": table, "lsn": None},
                    "op": op,
                    "ts_ms": None,
                }
                values.append(frame(value_id, encode(vw, envelope)))
            arrays = [batch.column(i).cast(arrow_schema.field(i).type) for i in range(n_in)]
            arrays.append(pa.array(keys, type=pa.binary()))
            arrays.append(pa.array(values, type=pa.binary()))
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return src.mapInArrow(run, out_schema)
