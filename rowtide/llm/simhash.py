"""SimHash fingerprints of word shingles, and groups of documents whose fingerprints nearly agree."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rowtide.llm.components import connected_components, spanning_links
from rowtide.llm.text import LOWER, WHITE_SPACE, map_texts, utf8, whole_groups, words
from rowtide.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

#: Every second bit, the low bit of each two-bit segment.
_PAIRS = 0x5555555555555555

#: Members of a grid cell that one task compares with each other at once.
CELL_BLOCK = 4096


def text_fingerprints(column: pa.Array, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit SimHash of each text, unsigned.

    Words are lower-cased in A-Z; each run of ``shingle`` words, joined by one
    space, counts as often as it occurs.  A bit is set if it is set in more
    than half of the runs' XXH64 values.  A shorter text is one run; a text
    without words has fingerprint 0.
    """
    data, offsets = utf8(column)
    found = words(data, offsets)
    gap = WHITE_SPACE[data]
    kept = ~gap
    kept[1:] |= ~gap[:-1]  # the one separator after a word
    joined = np.where(gap, np.uint8(0x20), LOWER[data])[kept].tobytes()
    moved = np.concatenate([[0], np.cumsum(kept)])
    start, end = moved[found.start], moved[found.end - 1] + 1
    n = np.diff(found.first)
    runs = np.where(n >= shingle, n - shingle + 1, np.minimum(n, 1))
    begins = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begins[-1]) + np.repeat(found.first[:-1] - begins[:-1], runs)
    last = np.minimum(at + shingle, np.repeat(found.first[1:], runs)) - 1
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(start[at].tolist(), end[last].tolist())],
                      np.uint64)
    out = np.zeros(len(column), np.uint64)
    full = np.flatnonzero(runs)
    if len(full):
        ones = _count_bits(hashes, begins[full], runs[full])
        out[full] = np.packbits(2 * ones > runs[full, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def _count_bits(hashes: np.ndarray, first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each run of ``n`` hashes from ``first``, how many have each of the 64 bits set.

    Eight bits at a time lie in the eight bytes of a word, and a byte can count to 255, so
    the hashes are added up in chunks of 255 and the chunks' bytes afterwards.
    """
    chunks = -(-n // 255)
    begins = np.concatenate([[0], np.cumsum(chunks)])
    cuts = np.repeat(first - 255 * begins[:-1], chunks) + 255 * np.arange(begins[-1])
    ones = np.empty((len(first), 8, 8), np.int64)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), cuts)
        ones[:, :, bit] = np.add.reduceat(sums.astype("<u8").view(np.uint8).reshape(-1, 8), begins[:-1], axis=0, dtype=np.int64)
    return ones.reshape(-1, 64)


def fingerprints(df: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: its id and ``fingerprint``, the SimHash as a signed 64-bit integer."""
    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column(0), pa.array(text_fingerprints(batch.column(1), shingle).view(np.int64))],
                               names=["id", "fingerprint"])

    return map_texts(df.select(df[id].alias("id"), df[text].alias("text")), "text", hashed,
                     f"id {df.schema[id].dataType.simpleString()}, fingerprint long")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def cell_masks(distance: int) -> list[int]:
    """Which bit counts make up a grid cell, for each set of cells.

    The 32 segments form distance + 3 blocks.  Fingerprints that differ in at
    most ``distance`` bits differ in the counts of at most that many blocks,
    so they agree in all counts of some three blocks: one mask per choice.
    """
    blocks = [sum(3 << (2 * s) for s in range(b, 32, distance + 3)) for b in range(distance + 3)]
    return [sum(chosen) for chosen in combinations(blocks, 3)]


def close_pairs(fingerprints: DataFrame, distance: int = MAX_DISTANCE, block: int = CELL_BLOCK) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``distance`` bits apart.

    ``fingerprints`` holds distinct values of ``fingerprint`` with an integer
    ``node``.  Each fingerprint is mapped to the bit counts of its 32
    segments.  The Manhattan distance of two such points is a lower bound of
    the number of differing bits, so a range join on a grid finds all close
    ones; the bits themselves then decide.  Of the links among fingerprints
    compared together only as many are returned as connect them.

    A cell with more than ``block`` members is cut into blocks, and every two
    blocks meet in a group of their own, so a large group of near copies
    spreads over many tasks.
    """
    low = F.col("fingerprint").bitwiseAND(F.lit(_PAIRS))
    high = F.shiftrightunsigned("fingerprint", 1).bitwiseAND(F.lit(_PAIRS))
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))  # low + high in each segment
    cells = F.array(*[F.xxhash64(F.lit(i), F.col("counts").bitwiseAND(F.lit(_signed(m))))
                      for i, m in enumerate(cell_masks(distance))])
    members = (fingerprints.withColumn("counts", counts)
               .select("node", "fingerprint", F.explode(cells).alias("cell")))
    crowded = (members.groupBy("cell").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > block)
               .select("cell", F.ceil(F.col("members") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint", F.lit("block")), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (members.join(crowded, "cell", "left").fillna(1, ["blocks"])
             .withColumn("own", own).withColumn("other", other)
             .select(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("group"),
                     "node", "fingerprint"))
    met = dealt.repartition("group").sortWithinPartitions("group")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches):
            group, node, bits = (c.to_numpy() for c in batch.columns)
            a, b = _close_in_groups(group, bits.view(np.uint64), distance)
            yield pa.record_batch([node[a], node[b]], names=["a", "b"])

    return met.mapInArrow(linked, "a long, b long").distinct()


def _close_in_groups(group: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of links that connect all close fingerprints of each group (sorted)."""
    pairs = np.uint64(_PAIRS)
    counts = (bits & pairs) + ((bits >> np.uint64(1)) & pairs)
    at, found, held, step = np.arange(len(group)), [], 0, 1
    links = np.empty(0, np.int64), np.empty(0, np.int64)
    while len(at := at[at + step < len(group)]) and len(at := at[group[at] == group[at + step]]):
        near = at[_manhattan(counts[at], counts[at + step]) <= distance]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= distance]
        found.append((near, near + step))
        held += len(near)
        step += 1
        if held > 1 << 20:
            links = spanning_links(*map(np.concatenate, zip(links, *found)), len(group))
            found, held = [], 0
    return spanning_links(*map(np.concatenate, zip(links, *found)), len(group))


def _manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The summed differences of 32 packed counts from 0 to 2: a difference is odd where the low bits
    differ, and 2 where only the high bits do."""
    apart, low = a ^ b, np.uint64(_PAIRS)
    one = apart & low
    return np.bitwise_count(one) + 2 * np.bitwise_count((apart >> np.uint64(1)) & low & ~one)


def near_duplicates(df: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """Every document with its fingerprint and the group of near copies that it belongs to.

    Returns ``id``, ``fingerprint`` (signed 64-bit) and ``component_id``: the
    smallest id that links of at most ``distance`` differing bits reach, the
    document itself included.  Null and empty texts share fingerprint 0 and
    link like any other.  A row without id gets the group of its fingerprint's
    other documents, or null.  Repeated rows stay.  The id must be an integer.
    """
    spark = df.sparkSession
    prints = materialize(fingerprints(df, id, text, shingle), spark, "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("node")), spark, "distinct-fingerprints")
    links = close_pairs(distinct.where("node is not null").select(F.col("node").cast("long").alias("node"), "fingerprint"),
                        distance)
    groups = (distinct.join(connected_components(links), "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")


def one_per_group(df: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                  distance: int = MAX_DISTANCE) -> DataFrame:
    """``df`` with one document of each group of near copies, the one with the smallest id; rows without id stay."""
    groups = near_duplicates(df, id, text, shingle, distance)
    first = groups.where(F.col(id) == F.col("component_id")).select(F.col(id).alias("_first")).distinct()
    named = df.join(first, df[id] == first["_first"], "left_semi").dropDuplicates([id])
    return named.unionByName(df.where(df[id].isNull()))
