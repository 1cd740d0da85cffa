"""Source-table rules as Spark jobs: types, keys, references, inserts, serials.

Parquet tables cannot enforce primary keys, unique columns, references or
identity columns, so these operators check and apply them over whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.operators.sequence import consecutive_numbers

def _fitted(value: Column, kind: T.DataType) -> Column:
    """``value`` as ``kind``, numbers rounded half away from zero; null where it does not fit."""
    if isinstance(kind, T.VarcharType):
        return F.when(F.length(value) <= kind.length, value)
    return (F.round(value) if isinstance(kind, T.IntegralType) else value).try_cast(kind)


def conform_types(rows: DataFrame, types: dict) -> DataFrame:
    """Apply column types; add ``accepted`` and ``reason``.

    ``types`` maps column -> Spark type, checked in order.  The reason is that
    of the first column whose value does not fit: ``<column>_too_long`` for
    text (counted in code points), ``<column>_out_of_range`` for numbers.
    Nulls are accepted.  Text is never trimmed or changed; a number takes its
    column's type and is null where it does not fit.
    """
    reason: Column = F.lit(None).cast("string")
    for col, kind in reversed(list(types.items())):
        fault = "too_long" if isinstance(kind, T.VarcharType) else "out_of_range"
        reason = F.when(F.col(col).isNotNull() & _fitted(F.col(col), kind).isNull(), f"{col}_{fault}").otherwise(reason)
    numbers = {c: _fitted(F.col(c), kind) for c, kind in types.items() if not isinstance(kind, T.VarcharType)}
    return rows.withColumns({"reason": reason, **numbers}).withColumn("accepted", F.col("reason").isNull())


def unique_key_check(table: DataFrame, cols, primary: bool = True) -> DataFrame:
    """Key values held by more than one row (and, for a primary key, null keys).

    Identical rows count separately.  The count combines map-side, so a hot or
    all-null key costs one partial row per task.
    """
    cols = list(cols)
    counts = table.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
    bad = F.col("rows") > 1
    if primary:
        for c in cols:
            bad = bad | F.col(c).isNull()
    else:
        for c in cols:
            bad = bad & F.col(c).isNotNull()
    return counts.where(bad)


def foreign_key_check(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null ``col`` names no parent ``key``.

    The distinct referenced values are checked against the parent first, so a
    hot reference is one row there; only the missing values are joined back
    (adaptive execution broadcasts them when they are few).
    """
    refs = child.where(F.col(col).isNotNull()).select(F.col(col).alias("_ref")).distinct()
    missing = refs.join(parent.select(F.col(key).alias("_ref")), "_ref", "left_anti")
    return child.join(missing, child[col] == missing["_ref"], "left_semi")


def first_per_value(rows: DataFrame, col: str, order) -> DataFrame:
    """The first row (by ``order``) of each non-null ``col`` value."""
    order = list(order)
    first = F.min_by(F.struct(*rows.columns), F.struct(*order))
    return rows.where(F.col(col).isNotNull()).groupBy(col).agg(first.alias("_r")).select("_r.*")


def insert_if_absent(target: DataFrame, rows: DataFrame, unique: str, order) -> DataFrame:
    """Rows that an ``INSERT ... ON CONFLICT DO NOTHING`` would insert.

    A row with a null ``unique`` value always goes in.  Otherwise the first
    row of each value (by ``order``) goes in unless ``target`` already holds
    the value; later rows with that value conflict with it.  Values compare
    exactly.
    """
    firsts = first_per_value(rows, unique, order)
    stored = target.where(F.col(unique).isNotNull()).select(unique)
    fresh = firsts.join(stored, unique, "left_anti").select(*rows.columns)
    return fresh.unionByName(rows.where(F.col(unique).isNull()))


#: Up to so many values are looked up by a list; more need a pass over the whole column.
LISTED_VALUES = 10_000


def lookup_options(column: str, rows: int = 1_000_000) -> dict[str, str]:
    """Parquet options that give each file written a Bloom filter of ``column``, for about so many rows in a file."""
    return {f"parquet.bloom.filter.enabled#{column}": "true", f"parquet.bloom.filter.expected.ndv#{column}": str(rows)}


def holding(table: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """The rows of ``table`` that share a value of ``column`` with ``rows``, or all of it if ``rows`` has very many values.

    Spark hands the listed values to the scan, which skips each file and row
    group whose Bloom filter (see ``lookup_options``) has none of them, so a
    small load into a very large table reads little of it.
    """
    values = [r[0] for r in rows.select(column).where(F.col(column).isNotNull()).distinct().limit(LISTED_VALUES + 1).collect()]
    return table if len(values) > LISTED_VALUES else table.where(F.col(column).isin(values))


def serial_ids(rows: DataFrame, order, start: int, out: str = "id", materialize=None) -> DataFrame:
    """Consecutive ids ``start, start+1, ...`` in ``order``, as a serial column gives."""
    return consecutive_numbers(rows, order, out, start=start, materialize=materialize)


def next_serial(table: DataFrame, key: str = "id") -> int:
    """1 + the largest stored key (1 for an empty table)."""
    top = table.agg(F.max(key)).first()[0]
    return 1 if top is None else int(top) + 1
