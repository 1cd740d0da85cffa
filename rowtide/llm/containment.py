"""Finding short texts inside long ones: MinHash over windows of matching size, then exact shingle containment.

A document as a whole has little in common with a short passage in it, so
its MinHash says nothing about the passage.  The short texts, here called
templates, are therefore partitioned by size, and documents are searched in
overlapping windows of up to four times a partition's sizes.  A window that
holds a template then has a Jaccard similarity with it that depends only on
the wanted containment, and so has the chance that they share a band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rowtide.llm.text import LOWER, NOT_ALPHANUMERIC, filter_texts, map_texts, mix, shingle_hashes, utf8, word_hashes, words

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: The chance that a template goes unnoticed although a window holds enough of it.
MAX_MISS = 1e-6
#: Templates are searched for in blocks of about so many bytes; each block is sent to every task.
BLOCK_BYTES = 8 << 20

_FILTER_BITS = 22


class Bands(NamedTuple):
    """Number of bands and of minima in a band."""

    bands: int
    rows: int


def choose_bands(containment: float, miss: float = MAX_MISS, most: int = 256) -> Bands:
    """The most selective bands that miss a template with a chance of ``miss`` at most.

    A partition's templates have s to 2s shingles and its windows 4s.  A window
    that holds the share c of a template of s shingles has a similarity of
    at least c / (5 - c), the lowest for any template of the partition.
    """
    similarity = containment / (5 - containment)
    for rows in (3, 2, 1):
        bands = int(np.ceil(np.log(miss) / np.log1p(-similarity ** rows)))
        if bands * rows <= most:
            break
    return Bands(bands, rows)


def _shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of texts in lower case without punctuation, and where each text's begin."""
    data, offsets = utf8(column)
    data = LOWER[data]
    found = words(data, offsets, NOT_ALPHANUMERIC)
    return shingle_hashes(word_hashes(data, found), found.first, size)


def _band_keys(hashes: np.ndarray, begins: np.ndarray, bands: Bands) -> np.ndarray:
    """The bands of each non-empty set hashes[begins[i]:begins[i+1]], one column for each band."""
    keys = np.empty((len(begins) - 1, bands.bands), np.uint64)
    for band in range(bands.bands):
        key = np.full(len(begins) - 1, band + 1, np.uint64)
        for row in range(bands.rows):
            seed = np.uint64((band * bands.rows + row + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            key = mix(key ^ np.minimum.reduceat(mix(hashes ^ seed), begins[:-1]))
        keys[:, band] = key
    return keys


class Templates:
    """A block of templates, ready to be looked up in documents."""

    def __init__(self, texts: list[str | None], size: int = SHINGLE_WORDS, containment: float = MIN_CONTAINMENT,
                 bands: Bands | None = None, together: bool = False):
        self.size, self.containment, self.together = size, containment, together
        self.bands = bands or choose_bands(containment)
        hashes, begins = _shingles(pa.array(texts, pa.string()), size)
        owner = np.repeat(np.arange(len(texts)), np.diff(begins))
        pairs = np.unique(np.stack([owner.astype(np.uint64), hashes], axis=1), axis=0) if len(hashes) else np.empty((0, 2), np.uint64)
        owner, hashes = pairs[:, 0].astype(np.int64), pairs[:, 1]
        self.count = np.bincount(owner, minlength=len(texts))
        self.begins = np.concatenate([[0], np.cumsum(self.count)])
        self.known, self.place = np.unique(hashes, return_inverse=True)
        self.marks = np.zeros(1 << _FILTER_BITS, bool)
        self.marks[self.known >> np.uint64(64 - _FILTER_BITS)] = True
        self.partitions = []
        level = np.frexp(np.maximum(self.count, 1))[1] - 1  # 2^level to 2^(level+1) - 1 shingles
        for k in np.unique(level[self.count > 0]):
            members = np.flatnonzero((level == k) & (self.count > 0))
            own = np.isin(owner, members)
            keys = _band_keys(hashes[own], np.concatenate([[0], np.cumsum(self.count[members])]), self.bands).ravel()
            order = np.argsort(keys)
            self.partitions.append((2 << int(k), keys[order], np.repeat(members, self.bands.bands)[order]))

    def find(self, column: pa.Array) -> Iterator[tuple[int, int, float]]:
        """(text, template, share of the template's shingles that the text has) where the share is large enough."""
        hashes, begins = _shingles(column, self.size)
        at = np.flatnonzero(self.marks[hashes >> np.uint64(64 - _FILTER_BITS)])
        place = np.searchsorted(self.known, hashes[at])
        same = self.known[np.minimum(place, len(self.known) - 1)] == hashes[at] if len(self.known) else np.zeros(len(at), bool)
        at, place = at[same], place[same]  # a window that shares no shingle with any template shares no minimum
        if not len(at):
            return
        doc = np.searchsorted(begins, at, "right") - 1
        pairs = [self._candidates(hashes, begins, at, doc, *p) for p in self.partitions]
        held = np.zeros(len(self.known), bool)
        edges = np.searchsorted(doc, np.arange(len(column) + 1))
        last = -1
        for d, t in np.unique(np.concatenate(pairs), axis=0).tolist():
            if d != last:
                held[:] = False
                held[place[edges[d]:edges[d + 1]]] = True
                last = d
            own = self.place[self.begins[t]:self.begins[t + 1]]
            share = held[own].mean()
            if share >= self.containment and (not self.together or self._in_one_place(own, place[edges[d]:edges[d + 1]], at[edges[d]:edges[d + 1]])):
                yield d, t, float(share)

    def _in_one_place(self, own: np.ndarray, place: np.ndarray, at: np.ndarray) -> bool:
        """Whether a passage about as long as the template has enough of its shingles."""
        mine = np.isin(place, own)
        place, at = place[mine], at[mine]
        ends = np.searchsorted(at, at + len(own) + len(own) // 4 + 1)
        return any(e - i >= self.containment * len(own) and len(np.unique(place[i:e])) >= self.containment * len(own)
                   for i, e in enumerate(ends.tolist()))

    def find_best(self, column: pa.Array) -> Iterator[tuple[int, int, float]]:
        """As ``find``, but a passage counts only for the template that it matches best, not for others that resemble it."""
        for d, found in groupby(self.find(column), lambda f: f[0]):
            found = list(found)
            best = self._best(_shingles(column.slice(d, 1), self.size)[0], [t for _, t, _ in found]) if len(found) > 1 else {found[0][1]}
            yield from (f for f in found if f[1] in best)

    def _best(self, hashes: np.ndarray, templates: list[int]) -> set[int]:
        """The templates that match some passage of a text best: the closest match takes its passage, until none is left."""
        own = {t: self.known[self.place[self.begins[t]:self.begins[t + 1]]] for t in templates}
        hits = {t: np.isin(hashes, own[t]) for t in templates}
        best = set()
        while True:
            closest = (0.0, 0.0), -1, np.empty(0, np.int64)
            for t in templates:
                share = np.isin(own[t], hashes[hits[t]]).mean()
                if share < self.containment:
                    continue
                sums = np.concatenate([[0], np.cumsum(hits[t])])
                within = sums[np.minimum(np.arange(len(hashes)) + len(own[t]), len(hashes))] - sums[:-1]
                rank = within.max() / len(own[t]), share
                if rank > closest[0]:
                    closest = rank, t, np.flatnonzero(within == within.max())
            _, t, starts = closest
            if t < 0:
                return best
            best.add(t)
            for start in starts.tolist():
                for h in hits.values():
                    h[start:start + len(own[t])] = False

    def _candidates(self, hashes, begins, at, doc, step, keys, members) -> np.ndarray:
        """(text, template) pairs of one partition that share a band in some window.

        Windows of 2 * step shingles start at every multiple of step, so a run of
        up to step shingles lies within one of them.
        """
        window = (at - begins[doc]) // step
        most = np.int64(1) << 40
        spots = np.unique(np.concatenate([doc * most + window, doc * most + np.maximum(window - 1, 0)]))
        doc, window = spots // most, spots % most
        start = begins[doc] + window * step
        n = np.minimum(start + 2 * step, begins[doc + 1]) - start
        found = [np.empty((0, 2), np.int64)]
        for part in np.array_split(np.arange(len(spots)), 1 + int(n.sum()) // (1 << 20)):
            if not len(part):
                continue
            edges = np.concatenate([[0], np.cumsum(n[part])])
            inside = np.arange(edges[-1]) + np.repeat(start[part] - edges[:-1], n[part])
            own = _band_keys(hashes[inside], edges, self.bands).ravel()
            low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
            hit = np.flatnonzero(high > low)
            hits = high[hit] - low[hit]
            ends = np.cumsum(hits)
            which = np.arange(ends[-1] if len(ends) else 0) + np.repeat(low[hit] - ends + hits, hits)
            pair = np.stack([np.repeat(doc[part][hit // self.bands.bands], hits), members[which]], axis=1)
            found.append(np.unique(pair, axis=0))
        return np.concatenate(found)


def _blocks(templates: DataFrame, id: str, text: str, block_bytes: int) -> Iterator[list]:
    """The distinct (id, text) rows that have a text, in blocks of a bounded size."""
    rows = templates.select(F.col(id).alias("id"), F.col(text).alias("text")).where("text is not null").distinct()
    n = -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes)
    for k in range(n):
        yield rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == k).collect()


def find_templates(df: DataFrame, templates: DataFrame, id: str = "doc_id", text: str = "text", template_id: str = "item_id",
                   template_text: str = "text", containment: float = MIN_CONTAINMENT, size: int = SHINGLE_WORDS,
                   block_bytes: int = BLOCK_BYTES, best: bool = False, together: bool = False) -> DataFrame:
    """Which documents contain which templates.

    Returns ``id``, ``template_id`` and ``containment``, the share of the
    template's distinct shingles of ``size`` words that the document has, for
    all pairs that reach the wanted share.  Case (A-Z) and punctuation don't
    count.  A text of fewer words is one shingle.  Null and empty texts
    neither contain anything nor are found.  Copies of a document each get
    their rows.  Documents are read once for each block of templates.  With
    ``best``, a passage counts only for the template of a block that it matches
    best; with ``together``, the shingles must lie in one passage of about the
    template's length.
    """
    schema = f"id {df.schema[id].dataType.simpleString()}, template {templates.schema[template_id].dataType.simpleString()}, containment double"
    rows = df.select(df[id].alias("id"), df[text].alias("text"))

    def search(names: list, block: Templates) -> DataFrame:
        kind = to_arrow_type(templates.schema[template_id].dataType)

        def searched(batch: pa.RecordBatch) -> pa.RecordBatch | None:
            if not (found := list((block.find_best if best else block.find)(batch.column(1)))):
                return None
            doc, template, share = zip(*found)
            return pa.record_batch([batch.column(0).take(pa.array(doc)), pa.array([names[t] for t in template], kind), pa.array(share)],
                                   names=["id", "template", "containment"])

        return map_texts(rows, "text", searched, schema)

    parts = [search([r.id for r in block], Templates([r.text for r in block], size, containment, together=together))
             for block in _blocks(templates, template_id, template_text, block_bytes)]
    empty = df.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts or [empty]).toDF(id, template_id, "containment")


def without_templates(df: DataFrame, templates: DataFrame, text: str = "text", template_text: str = "text",
                      containment: float = MIN_CONTAINMENT, size: int = SHINGLE_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``df`` whose text contains none of the templates."""
    for block in _blocks(templates, template_text, template_text, block_bytes):
        known = Templates([r.text for r in block], size, containment)

        def clean(column: pa.Array, known: Templates = known) -> np.ndarray:
            keep = np.ones(len(column), bool)
            keep[[d for d, _, _ in known.find(column)]] = False
            return keep

        df = filter_texts(df, text, clean)
    return df
