"""Erasing the data of given keys from a lake history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.operators.lake_table import LakeTable


def erase(table: LakeTable, schema: T.StructType, keys: DataFrame, columns: list[str], key: str = "id") -> int:
    """Set ``columns`` to null in every row whose ``key`` is among ``keys``; returns how many files were rewritten.

    Only files that hold such a row with something to erase are rewritten;
    their other rows, and all other columns, stay as they are.  The old files
    no longer count but still hold the data until they are deleted (see
    ``LakeTable.drop_replaced_files``).
    """
    keys = keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    filled = F.coalesce(*[F.col(c).cast("string") for c in columns], F.lit(None)).isNotNull()
    held = table.read(schema, "_file").where(F.col(key).isNotNull() & filled).join(keys, key, "left_semi")
    files = [r._file for r in held.select("_file").distinct().collect()]
    if not files:
        return 0
    rows = table.read(schema, "_file").where(F.col("_file").isin(files)).drop("_file")
    known = rows.where(F.col(key).isNotNull()).join(keys.withColumn("_erased", F.lit(True)), key, "left")
    kept = [F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in columns else F.col(c) for c in schema.names]
    table.replace(files, known.select(*kept).unionByName(rows.where(F.col(key).isNull())))
    return len(files)
