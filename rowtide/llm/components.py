"""Connected components of a graph given by its links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.session import materialize


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from nodes (0 to n-1) to the smallest node that they reach over the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for end in (a, b):
            np.minimum.at(root, root[end], low)
            np.minimum.at(root, end, low)
        while not np.array_equal(up := root[root], root):
            root = up
        if np.array_equal(root, before):
            linked = np.flatnonzero(root != np.arange(n))
            return linked, root[linked]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node that isn't itself the smallest.

    ``links`` has integer columns a and b.  Each round points every node's
    larger neighbours, then its smaller ones, to the smallest neighbour, until
    nothing changes; the number of rounds grows with the logarithm of a
    component's size.  The smallest neighbours are written before links meet
    them: beside the aggregate that makes them, Spark couldn't split the join
    at a node with very many links.
    """
    spark = links.sparkSession
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    links = materialize(links, spark, "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = materialize(both.groupBy("a").agg(F.min("b").alias("low")), spark, "lowest")
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        large = materialize(large, spark, "large-star")
        lowest = materialize(large.groupBy("a").agg(F.min("b").alias("low")), spark, "lowest")
        small = (large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        links = materialize(small, spark, "links")
        before, state = state, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
