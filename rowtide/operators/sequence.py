"""Scans along a long ordered sequence, split into blocks.

A broker partition can hold billions of records, so a window partitioned by
(topic, partition) would put all of them in one task.  These scans cut the
sequence into blocks of ``block`` consecutive offsets: each block is scanned
in its own task, and a small per-block summary (one row per block) carries
the running value across block boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide import session

DEFAULT_BLOCK = 1 << 20


def _blocked(df: DataFrame, order: str, block: int) -> DataFrame:
    return df.withColumn("_block", F.floor(F.col(order) / F.lit(block)))


def running_max_before(df: DataFrame, group, order: str, value: str, out: str,
                       block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out`` = max of ``value`` over earlier rows (lower ``order``) of the group."""
    group = list(group)
    b = _blocked(df, order, block)
    per_block = b.groupBy(*group, "_block").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*group, "_block", F.max("_bmax").over(earlier).alias("_carry"))
    within = Window.partitionBy(*group, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (b.withColumn("_inner", F.max(value).over(within))
            .join(carry, [*group, "_block"], "left")
            .withColumn(out, F.greatest("_inner", "_carry"))
            .drop("_block", "_inner", "_carry"))


def previous_value(df: DataFrame, group, order: str, value: str, out: str,
                   block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row (next lower ``order``) of the group."""
    group = list(group)
    b = _blocked(df, order, block)
    per_block = b.groupBy(*group, "_block").agg(F.max_by(value, order).alias("_blast"))
    prev_block = Window.partitionBy(*group).orderBy("_block")
    carry = per_block.select(*group, "_block", F.lag("_blast").over(prev_block).alias("_carry"))
    within = Window.partitionBy(*group, "_block").orderBy(order)
    return (b.withColumn("_inner", F.lag(value).over(within))
            .withColumn("_first", F.lag(F.lit(1)).over(within).isNull())
            .join(carry, [*group, "_block"], "left")
            .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_inner")))
            .drop("_block", "_inner", "_carry", "_first"))


def consecutive_numbers(df: DataFrame, order, out: str, group=(), start=0, materialize=None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order``, restarting per ``group``.

    An unpartitioned ``row_number`` would put every row in one task, and
    ``monotonically_increasing_id`` leaves gaps.  Instead the rows are range
    partitioned on (group, order) and sorted, each row records its task and
    position, and that is written once (``materialize``), because range
    boundaries come from a sample and must not change between passes.  The
    per-(task, group) row counts (one row per task and group) then give each
    task's offset by a prefix sum.  Rows equal in (group, order) get distinct,
    arbitrary consecutive numbers.
    """
    group, order = list(group), list(order)
    keys = [*group, *order]
    placed = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    placed = materialize(placed) if materialize else session.materialize(placed, df.sparkSession, "placed")
    g = group or []
    counts = placed.groupBy("_pid", *g).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_p0"))
    w = Window.partitionBy(*g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1) if g else \
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_pid", *g, "_p0", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_base"))
    # One row per task and group: bounded by the task count times the groups per task.
    joined = placed.join(F.broadcast(bases) if not g else bases, ["_pid", *g])
    return (joined.withColumn(out, F.lit(start) + F.col("_base") + F.col("_pos") - F.col("_p0"))
            .drop("_pid", "_pos", "_p0", "_base"))


def range_blocks(df: DataFrame, keys, out: str = "_block", partitions: int | None = None) -> DataFrame:
    """Sort rows by ``keys`` over the tasks and add the task's number as ``out``.

    Tasks get about as many rows each, however the keys are distributed, so a
    key with very many rows spans several blocks.  The result is written once,
    because range boundaries come from a sample and must not change later.
    """
    keys = [F.col(k) for k in keys]
    placed = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return session.materialize(placed.withColumn(out, F.spark_partition_id()), df.sparkSession, "range-blocks")


def previous_in_order(df: DataFrame, group, order, value: Column, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row in ``order`` within ``group``.

    A group with very many rows (a hot key) is scanned in several blocks (see
    ``range_blocks``); one row for each block and group carries the value on.
    ``out`` is null for a group's first row; wrap ``value`` in a struct to
    tell a null value from no previous row.
    """
    group, order = list(group), list(order)
    b = range_blocks(df.withColumn("_v", value), [*group, *order], partitions=partitions)
    per_block = b.groupBy(*group, "_block").agg(F.max_by("_v", F.struct(*order)).alias("_blast"))
    carry = per_block.select(*group, "_block",
                             F.lag("_blast").over(Window.partitionBy(*group).orderBy("_block")).alias("_carry"))
    within = Window.partitionBy(*group, "_block").orderBy(*order)
    return (b.withColumn("_inner", F.lag("_v").over(within))
            .withColumn("_first", F.lag(F.lit(1)).over(within).isNull())
            .join(carry, [*group, "_block"], "left")
            .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_inner")))
            .drop("_v", "_block", "_inner", "_carry", "_first"))


def next_in_order(df: DataFrame, group, order, value: Column, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = ``value`` of the next row in ``order`` within ``group`` (see previous_in_order)."""
    neg = [f"_neg{i}" for i in range(len(order))]
    flipped = df
    for n, c in zip(neg, order):
        flipped = flipped.withColumn(n, -F.col(c))
    return previous_in_order(flipped, group, neg, value, out, partitions).drop(*neg)
