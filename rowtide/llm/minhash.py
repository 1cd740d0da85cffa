"""Near copies by word shingles: MinHash bands propose pairs, the full shingle sets confirm them.

Equal sets are one node from the start, so whole copies never meet.  The
others share a band of minima if they are alike.  In each band's bucket all
members are first compared with one of them, which links most large groups
with work in proportion to their size.  Only buckets that still hold several
components are searched pair by pair, in blocks, and only between components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.components import connected_components
from rowtide.llm.text import LOWER, map_texts, mix, shingle_hashes, utf8, whole_groups, word_hashes, words
from rowtide.session import materialize

SHINGLE_WORDS = 5
#: Least share, in percent, that the intersection has of the union.
SIMILARITY = 85
#: With these, two texts of similarity 0.85 share no band with a chance of 2.5e-7.
BANDS, ROWS = 26, 5
#: A pair whose signatures agree this much less than wanted is not confirmed; a true link is lost so with a chance of 1e-8.
SLACK = 0.2
#: Members of a bucket that one task compares with each other at once.
BUCKET_BLOCK = 512

# Multiply-add hash functions x -> (a x + b) mod 2^64 >> 32 over 32-bit keys: a universal family.
_FACTORS, _SHIFTS = np.random.Generator(np.random.PCG64(85)).integers(0, 1 << 64, (2, BANDS * ROWS), np.uint64)


def text_sets(column: pa.Array, shingle: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, and where each text's begin."""
    data, offsets = utf8(column)
    data = LOWER[data]
    found = words(data, offsets)
    hashes, begins = shingle_hashes(word_hashes(data, found), found.first, shingle)
    doc = np.repeat(np.arange(len(column)), np.diff(begins))
    order = np.lexsort((hashes, doc))
    hashes = hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], np.searchsorted(doc[new], np.arange(len(column) + 1))


def minima(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The signature of each non-empty set hashes[begins[i]:begins[i+1]]: its minimum under every hash function."""
    keys = hashes >> np.uint64(32)
    out = np.empty((len(begins) - 1, BANDS * ROWS), np.uint32)
    for i, (a, b) in enumerate(zip(_FACTORS, _SHIFTS)):
        out[:, i] = np.minimum.reduceat((keys * a + b) >> np.uint64(32), begins[:-1])
    return out


def alike(a: np.ndarray, b: np.ndarray, similarity: int) -> bool:
    """Whether two sets (sorted arrays) share ``similarity`` percent of their union."""
    if 100 * min(len(a), len(b)) < similarity * max(len(a), len(b)):
        return False
    both = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * both >= similarity * (len(a) + len(b) - both)


def signed(df: DataFrame, id: str, text: str, shingle: int) -> DataFrame:
    """Each document's id, set size, a 128-bit digest of the set, and its signature (null if the set is empty)."""
    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, begins = text_sets(batch.column(1), shingle)
        n = np.diff(begins)
        full = np.flatnonzero(n)
        digest, signatures = np.zeros((2, len(n)), np.uint64), [None] * len(n)
        if len(full):
            for k in range(2):
                digest[k, full] = np.add.reduceat(mix(hashes ^ np.uint64(k + 1)), begins[:-1][full])
            for i, row in zip(full.tolist(), minima(hashes, np.append(begins[:-1][full], len(hashes)))):
                signatures[i] = row.tobytes()
        return pa.record_batch([batch.column(0), pa.array(n), *(pa.array(d.view(np.int64)) for d in digest), pa.array(signatures, pa.binary())],
                               names=["id", "n", "digest1", "digest2", "signature"])

    return map_texts(df.select(df[id].alias("id"), df[text].alias("text")), "text", hashed,
                     f"id {df.schema[id].dataType.simpleString()}, n long, digest1 long, digest2 long, signature binary")


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) whose signatures and then full sets are alike enough."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("signature").alias(f"signature_{name}"), F.col("shingles").alias(f"shingles_{name}"))

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = [_arrays(batch.column(f"signature_{x}"), np.uint32) for x in "ab"]
            shingles = [_arrays(batch.column(f"shingles_{x}"), np.uint64) for x in "ab"]
            keep = [bool((sa == sb).mean() >= similarity / 100 - SLACK and alike(a, b, similarity))
                    for sa, sb, a, b in zip(*signatures, *shingles)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(checked, "a long, b long")


def _arrays(column: pa.Array, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def links_between(group: pa.RecordBatch, similarity: int) -> tuple[list[int], list[int]]:
    """Links between the components of one group's members, as many as connect what belongs together."""
    node = group.column("node").to_numpy()
    root = group.column("component").to_numpy().copy()
    signatures = np.stack(_arrays(group.column("signature"), np.uint32))
    sets = _arrays(group.column("shingles"), np.uint64)
    found = [], []
    for i in range(len(node) - 1):
        apart = i + 1 + np.flatnonzero(root[i + 1:] != root[i])
        near = apart[(signatures[apart] == signatures[i]).mean(axis=1) >= similarity / 100 - SLACK]
        for j in near.tolist():
            if root[j] != root[i] and alike(sets[i], sets[j], similarity):
                root[root == root[j]] = root[i]
                found[0].append(int(node[i]))
                found[1].append(int(node[j]))
    return found


def similar_links(forms: DataFrame, documents: DataFrame, shingle: int = SHINGLE_WORDS, similarity: int = SIMILARITY,
                  block: int = BUCKET_BLOCK) -> DataFrame:
    """Links (a, b) that connect all nodes whose sets are alike enough.

    ``forms`` holds ``node`` and ``signature`` of each distinct set, and
    ``documents`` the texts with an ``id`` for every node.
    """
    spark = forms.sparkSession
    width = 4 * ROWS
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", 1 + i * width, width)) for i in range(BANDS)])
    members = forms.select("node", F.explode(keys).alias("key"))
    shared = materialize(members.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min("node").alias("first")).where("members > 1"),
                         spark, "shared-bands")
    buckets = materialize(members.join(shared, "key"), spark, "band-buckets")

    def sets_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, begins = text_sets(batch.column("text"), shingle)
        signatures = minima(hashes, begins)
        return pa.record_batch([batch.column("node"), pa.array([s.tobytes() for s in signatures], pa.binary()),
                                pa.array([hashes[a:b].tobytes() for a, b in zip(begins[:-1].tolist(), begins[1:].tolist())], pa.binary())],
                               names=["node", "signature", "shingles"])

    wanted = buckets.select("node").distinct()
    texts = (documents.select(F.col("id").alias("node"), "text").join(wanted, "node", "left_semi")
             .where("text is not null").dropDuplicates(["node"]))
    sets = materialize(map_texts(texts, "text", sets_of, "node long, signature binary, shingles binary"), spark, "shingle-sets")

    pairs = buckets.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    links = materialize(confirmed(pairs, sets, similarity), spark, "first-links")

    # A bucket of two is settled by now; larger ones may hold links between members other than the first.
    component = materialize(connected_components(links), spark, "first-components")
    large = (buckets.where("members > 2").join(component, "node", "left")
             .select("key", "node", "members", F.coalesce("component", "node").alias("component")))
    large = materialize(large, spark, "large-buckets")
    mixed = (large.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key"))
    blocks = F.ceil(F.col("members") / block).cast("int")
    dealt = (large.join(materialize(mixed, spark, "mixed-buckets"), "key").withColumn("blocks", blocks)
             .withColumn("own", F.pmod(F.xxhash64("node", F.lit("block")), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "node", "component"))
    met = (dealt.join(sets, "node").select("group", "node", "component", "signature", "shingles")
           .repartition("group").sortWithinPartitions("group"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches):
            group = batch.column("group").to_numpy()
            edges = np.flatnonzero(np.diff(group, prepend=group[0] - 1, append=group[-1] - 1))
            for at, to in zip(edges[:-1].tolist(), edges[1:].tolist()):
                yield pa.record_batch([pa.array(x, pa.int64()) for x in links_between(batch.slice(at, to - at), similarity)], names=["a", "b"])

    return links.unionByName(met.mapInArrow(compared, "a long, b long"))


def near_duplicates(df: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                    similarity: int = SIMILARITY, block: int = BUCKET_BLOCK) -> DataFrame:
    """Every document with the size of its shingle set and the group of near copies that it belongs to.

    Words are lower-cased in A-Z.  A document's set holds its distinct runs of
    ``shingle`` words, or all of a shorter text as one; documents are linked if
    the sets' intersection has ``similarity`` percent of their union.  Returns
    ``id``, ``n_shingles`` and ``component_id``, the smallest id that links
    reach, the document itself included.  Null, empty and blank texts have an
    empty set and are linked with nothing.  Repeated rows stay.  A row without
    id gets the group of the documents with the same set, or null.  The id must
    be an integer that names one text.
    """
    spark = df.sparkSession
    prints = materialize(signed(df, id, text, shingle), spark, "signatures")
    digest = ["digest1", "digest2"]
    forms = materialize(prints.where("id is not null and n > 0").groupBy(*digest)
                        .agg(F.min("id").cast("long").alias("node"), F.any_value("signature").alias("signature")), spark, "distinct-sets")
    documents = df.select(df[id].cast("long").alias("id"), df[text].alias("text"))
    links = similar_links(forms.select("node", "signature"), documents, shingle, similarity, block)
    groups = (forms.select(*digest, "node").join(connected_components(links), "node", "left")
              .select(*digest, F.coalesce("component", "node").alias("component")))
    own = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return prints.join(materialize(groups, spark, "set-groups"), digest, "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), own.alias("component_id"))
