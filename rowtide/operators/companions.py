"""Items that the same owners hold, such as products that the same customers have ordered.

Owners with few items give pairs of items, which are counted as usual.  An
owner with very many items would give the square of their number.  The items
of such owners are dealt into blocks instead, and a task counts the common
owners of two blocks as a matrix product and keeps the best partners only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.session import materialize

#: Owners with more items than this are counted by blocks.
MANY_ITEMS = 1000
#: Items in a block, and rows of owners with many items in one, about.
BLOCK_ITEMS, BLOCK_ROWS = 1000, 1_000_000
LEAST_BLOCKS = 16
#: Owners that one matrix product covers.
OWNERS_AT_ONCE = 1024

PAIR, LEFT, RIGHT = 0, 1, 2


def companions(held: DataFrame, owner: str, item: str, most: int = 5, least: int = 2, many: int = MANY_ITEMS,
               block_items: int = BLOCK_ITEMS) -> DataFrame:
    """For each item the ``most`` others with the most common owners: ``item``, ``rank``, ``other``, ``owners``.

    An owner counts once for two items, however many rows of ``held`` name
    them; rows with a null in either column don't count.  Pairs with fewer than
    ``least`` common owners are left out, and the smaller ``other`` comes first
    among equals.  Both columns must be integers.
    """
    spark = held.sparkSession
    held = materialize(held.select(F.col(owner).cast("long").alias("owner"), F.col(item).cast("long").alias("item"))
                       .dropna().distinct(), spark, "held-items")
    wide = materialize(held.groupBy("owner").agg(F.count(F.lit(1)).alias("items")).where(F.col("items") > many), spark, "wide-owners")
    owners, rows = wide.agg(F.count(F.lit(1)), F.coalesce(F.sum("items"), F.lit(0))).first()
    items = held.agg(F.count_distinct("item")).first()[0]
    blocks = max(LEAST_BLOCKS, items // block_items, rows // BLOCK_ROWS)
    block = lambda c: F.pmod(F.xxhash64(c), F.lit(blocks)).cast("int")

    narrow = held.join(wide, "owner", "left_anti")
    pairs = (narrow.join(narrow.withColumnRenamed("item", "other"), "owner").where("item < other")
             .groupBy("item", "other").agg(F.count(F.lit(1)).alias("owners"))
             .where(F.col("owners") + owners >= least))  # the others can't reach it, whatever the wide owners add
    both = F.explode(F.array(F.struct("item", "other"), F.struct(F.col("other").alias("item"), F.col("item").alias("other"))))
    pairs = (pairs.select(both.alias("pair"), "owners").select("pair.*", "owners")
             .select(block("item").alias("a"), block("other").alias("b"), F.lit(PAIR).alias("kind"), "item", "other", "owners"))
    if owners:
        members = (held.join(wide, "owner", "left_semi").withColumn("own", block("item"))
                   .withColumn("met", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
        side = lambda a, b, kind: members.select(F.col(a).alias("a"), F.col(b).alias("b"), F.lit(kind).alias("kind"), "item",
                                                 F.col("owner").alias("other"), F.lit(1).cast("long").alias("owners"))
        pairs = pairs.unionByName(side("own", "met", LEFT)).unionByName(side("met", "own", RIGHT))
        pairs = pairs.groupBy("a", "b").applyInPandas(lambda rows: best_partners(rows, most, least), "item long, other long, owners long")
    order = Window.partitionBy("item").orderBy(F.desc("owners"), "other")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("item", "rank", "other", "owners"))


def best_partners(rows: pd.DataFrame, most: int, least: int) -> pd.DataFrame:
    """The best partners in one block for each item of another.

    ``rows`` holds counted pairs (``item``, ``other``, ``owners``), and the
    items of both blocks (kinds LEFT and RIGHT) with their owners in ``other``.
    """
    pairs = rows[rows["kind"] == PAIR]
    left, right = (rows[rows["kind"] == side].sort_values("other") for side in (LEFT, RIGHT))
    items = np.union1d(pairs["item"], left["item"]).astype(np.int64)
    others = np.union1d(pairs["other"], right["item"]).astype(np.int64)
    counts = np.zeros((len(items), len(others)), np.int64)
    counts[np.searchsorted(items, pairs["item"]), np.searchsorted(others, pairs["other"])] = pairs["owners"]
    owners = np.union1d(left["other"], right["other"])
    for first in range(0, len(owners), OWNERS_AT_ONCE):
        some = owners[first:first + OWNERS_AT_ONCE]
        counts += (_held(left, some, items).T @ _held(right, some, others)).astype(np.int64)
    counts[items[:, None] == others] = 0
    best = np.argsort(-counts, axis=1, kind="stable")[:, :most]  # others ascend, so the smaller comes first among equals
    found = np.take_along_axis(counts, best, axis=1)
    row, column = np.nonzero(found >= max(least, 1))
    return pd.DataFrame({"item": items[row], "other": others[best[row, column]], "owners": found[row, column]})


def _held(members: pd.DataFrame, owners: np.ndarray, items: np.ndarray) -> np.ndarray:
    """A matrix with a 1 where an owner holds an item; ``members`` are sorted by owner and ``owners`` leave none out between them."""
    first, last = np.searchsorted(members["other"], owners[0]), np.searchsorted(members["other"], owners[-1], "right")
    members = members.iloc[first:last]
    out = np.zeros((len(owners), len(items)), np.float32)
    out[np.searchsorted(owners, members["other"]), np.searchsorted(items, members["item"])] = 1
    return out
