"""Ranked lexical search: the best documents for each of many queries.

The documents are searched in shards, one for each slice that a task reads.  A
shard's postings are worked through term by term, the rarest first.  A
document gets an accumulator only while the terms still to come could lift a
new one to the query's k-th best score; afterwards only the documents that
have one are updated, exactly.  A task carries the best scores on from shard to
shard, so later shards create few accumulators.  Just the best of each task
are shuffled.

Scores are whole numbers, so that they don't depend on the order of adding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.text import LOWER, NOT_ALPHANUMERIC, slices, utf8, word_hashes, words

BEST = 20
#: Queries are answered in blocks of about so many bytes; each block is sent to every task.
BLOCK_BYTES = 4 << 20
#: Documents are searched in shards of about so many bytes.
SHARD_BYTES = 4 << 20


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed terms of each text with repeats, and where each text's begin.

    Terms are runs of letters, digits and characters outside ASCII, in lower case for A-Z.
    """
    data, offsets = utf8(column)
    data = LOWER[data]
    found = words(data, offsets, NOT_ALPHANUMERIC)
    return word_hashes(data, found), found.first


class Queries:
    """A block of queries: the distinct terms of all, and each query's terms with their number of repeats."""

    def __init__(self, texts: list[str | None]):
        hashes, first = term_hashes(pa.array(texts, pa.string()))
        self.known, place = np.unique(hashes, return_inverse=True)
        self.terms = [np.unique(place[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]

    def postings(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(term, text, occurrences) of the queries' terms in the texts, by term, and each text's number of terms."""
        hashes, first = term_hashes(column)
        place = np.searchsorted(self.known, hashes)
        same = self.known[np.minimum(place, len(self.known) - 1)] == hashes if len(self.known) else np.zeros(len(hashes), bool)
        text = np.repeat(np.arange(len(column)), np.diff(first))[same]
        pairs, n = np.unique(place[same] * len(column) + text, return_counts=True)
        term, text = np.divmod(pairs, max(1, len(column)))
        return term, text, n, np.diff(first)


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """The weight of each term that so many of the documents hold."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)


def frequency_parts(occurrences: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term's occurrences in a document count for, given the document's length in terms."""
    size = 75 + 25 * lengths * documents // total
    return 1000000000 * occurrences // (1000 * occurrences + 12 * size)


class Best:
    """The k best (score, id) found so far for one query; of equal scores the smaller ids are better."""

    def __init__(self, k: int):
        self.k, self.score, self.id = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """A new document needs this score at least."""
        return int(self.score[-1]) if len(self.score) == self.k else 1

    def add(self, score: np.ndarray, id: np.ndarray) -> None:
        score, id = np.concatenate([self.score, score]), np.concatenate([self.id, id])
        order = np.lexsort((id, -score))[:self.k]
        self.score, self.id = score[order], id[order]


def search_shard(terms: np.ndarray, weights: np.ndarray, first: np.ndarray, text: np.ndarray, parts: np.ndarray, ids: np.ndarray,
                 best: Best) -> None:
    """Add a shard's best documents for one query to ``best``.

    ``terms`` are the query's, with ``weights`` that include repeats; term t has
    the postings first[t] to first[t+1] of ``text`` and ``parts``.
    """
    here = (first[terms + 1] > first[terms]) & (weights > 0)
    terms, weights = terms[here], weights[here]
    order = np.argsort(first[terms + 1] - first[terms], kind="stable")
    terms, weights = terms[order], weights[order]
    bounds = weights * np.array([parts[first[t]:first[t + 1]].max() for t in terms], np.int64)
    left = np.concatenate([np.cumsum(bounds[::-1])[::-1], [0]])  # what the terms from here on can add at most
    scores = np.zeros(len(ids), np.int64)
    for i, (t, w) in enumerate(zip(terms.tolist(), weights.tolist())):
        least = best.least
        if i and np.count_nonzero(scores) >= best.k:  # partial scores only grow
            least = max(least, int(np.partition(scores, len(scores) - best.k)[len(scores) - best.k]))
        if left[i] < least:
            break
        scores[text[first[t]:first[t + 1]]] += w * parts[first[t]:first[t + 1]]
    else:
        i = len(terms)
    held = np.flatnonzero(scores)
    for j in range(i, len(terms)):
        held = held[scores[held] + left[j] >= best.least]
        if not len(held):
            return
        own = text[first[terms[j]]:first[terms[j] + 1]]
        at = np.minimum(np.searchsorted(own, held), len(own) - 1)
        scores[held] += np.where(own[at] == held, weights[j] * parts[first[terms[j]] + at], 0)
    held = held[scores[held] >= best.least]
    best.add(scores[held], ids[held])


def _statistics(rows: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents that have a term, terms of all documents, and how many documents hold each of the queries' terms."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = total = 0
        holding = np.zeros(len(queries.known), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                term, _, _, lengths = queries.postings(part.column("text"))
                holding += np.bincount(term, minlength=len(holding))
                documents += np.count_nonzero(lengths)
                total += int(lengths.sum())
        term = np.concatenate([[-2, -1], np.flatnonzero(holding)])
        yield pa.record_batch([pa.array(term), pa.array(np.concatenate([[documents, total], holding[term[2:]]]))], names=["term", "n"])

    sums = {r["term"]: r["n"] for r in rows.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(t, 0) for t in range(len(queries.known))], np.int64)


def _search(rows: DataFrame, names: list, queries: Queries, k: int) -> DataFrame:
    """(query, doc, score): the best documents of each task for each query of a block."""
    documents, total, holding = _statistics(rows, queries)
    weights = term_weights(documents, holding)
    wanted = [(terms, n * weights[terms]) for terms, n in queries.terms]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in names]
        for batch in batches:
            for part in slices(batch, "text", SHARD_BYTES):
                term, text, n, lengths = queries.postings(part.column("text"))
                parts = frequency_parts(n, lengths[text], documents, max(1, total))
                first = np.searchsorted(term, np.arange(len(queries.known) + 1))
                ids = part.column("id").to_numpy()
                for (terms, weight), b in zip(wanted, best):
                    search_shard(terms, weight, first, text, parts, ids, b)
        query = np.repeat(names, [len(b.id) for b in best]).astype(np.int64)
        yield pa.record_batch([pa.array(query), pa.array(np.concatenate([b.id for b in best])), pa.array(np.concatenate([b.score for b in best]))],
                              names=["query", "doc", "score"])

    return rows.mapInArrow(searched, "query long, doc long, score long")


def search(df: DataFrame, queries: DataFrame, k: int = BEST, id: str = "doc_id", text: str = "text", query_id: str = "item_id",
           query_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` best documents for each query: ``query_id``, ``rank`` from 1, ``id`` and ``score``.

    A term's weight falls with the number of documents that hold it; in a
    document it counts for more the oftener it occurs and the shorter the
    document is.  A query's repeated terms count repeatedly.  Only documents
    with a score above 0 are returned, equal scores by ascending id.  Null and
    empty texts have no terms: they are neither found nor do they find
    anything.  Ids are integers.  Rows without id are left out, of the
    statistics too.  Copies of a document are ranked each; copies of a query
    are answered once, and different texts of one query id count together.
    Documents are read twice for each block of queries.
    """
    rows = df.select(df[id].cast("long").alias("id"), df[text].alias("text")).where("id is not null")
    asked = (queries.select(queries[query_id].cast("long").alias("id"), queries[query_text].alias("text")).where("id is not null and text is not null")
             .distinct().groupBy("id").agg(F.array_join(F.sort_array(F.collect_list("text")), "\n").alias("text")))
    n = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes)
    found = []
    for b in range(n):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(n)) == b).collect()
        if block:
            found.append(_search(rows, [r.id for r in block], Queries([r.text for r in block]), k))
    every = reduce(DataFrame.unionByName, found or [df.sparkSession.createDataFrame([], "query long, doc long, score long")])
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return (every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("query").alias(query_id), "rank", F.col("doc").alias(id), "score"))
