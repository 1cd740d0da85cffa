"""Removing long passages that an earlier document has too.

Documents are matched against suffix automata of the passages that may
repeat.  An automaton gives, after each word, the longest part of the text
before it that the reference has; where that is long enough, its state also
tells the first document that has it.

A corpus is too large to send automata of all of it to every task, or to
match every document against each.  So passages are first brought together by
their anchors (see ``anchors``): only passages with the same anchor can have a
window in common, and each shard of references meets the passages with its
anchors and no others.  Passages that occur once need no automaton, and
copies of a whole passage are settled by their hash.

An anchor that very many different passages share, as that of a footer below
ever different texts, would make a shard without bound.  Such passages are
compared window by window instead: each window's hash finds the first
document that has it, with work in proportion to the passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.anchors import anchored_passages, passages
from rowtide.llm.text import map_texts, range_hashes, utf8, whole_groups, word_hashes, words
from rowtide.session import materialize

WINDOW_WORDS = 50
#: Different passages with one anchor that a task puts into one automaton; more are compared by their windows' hashes.
SHARD_PASSAGES = 2048

#: See _join_frequent.
FREQUENT = 4096

_SPANS = "doc long, start int, end int"


class SuffixAutomaton:
    """All parts of the sequences added, each with the first owner; owners are added in ascending order."""

    def __init__(self):
        self.next, self.link, self.length, self.owner = [{}], [-1], [0], [-1]

    def _state(self, next_: dict, link: int, length: int, owner: int) -> int:
        self.next.append(next_)
        self.link.append(link)
        self.length.append(length)
        self.owner.append(owner)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A state for the parts of ``target`` that ``state`` reaches by ``word``, if they need their own."""
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1, self.owner[target])
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def add(self, sequence: list[int], owner: int) -> None:
        last = 0
        for word in sequence:
            target = self.next[last].get(word)
            if target is not None:
                last = self._split(last, word, target)
                continue
            new = self._state({}, 0, self.length[last] + 1, owner)
            state = last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new

    def first_owners(self, sequence: list[int], window: int) -> Iterator[tuple[int, int]]:
        """(start, first owner) of every window of the sequence that the automaton has."""
        next_, link, length = self.next, self.link, self.length
        state = matched = 0
        for i, word in enumerate(sequence):
            while state and word not in next_[state]:
                state = link[state]
                matched = length[state]
            if word in next_[state]:
                state = next_[state][word]
                matched += 1
            while state and length[link[state]] >= window:  # the state of the last ``window`` words alone
                state = link[state]
                matched = min(matched, length[state])
            if matched >= window:
                yield i + 1 - window, self.owner[state]


def _earlier_windows(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """The spans of the passages in a shard that windows of earlier documents' passages cover."""
    doc, starts = (batch.column(c).to_pylist() for c in ("doc", "starts"))
    sequences = [np.frombuffer(w, np.int64).tolist() for w in batch.column("words").to_pylist()]
    automaton, found = SuffixAutomaton(), []
    for i in sorted(range(len(doc)), key=doc.__getitem__):
        automaton.add(sequences[i], doc[i])
    for d, places, sequence in zip(doc, starts, sequences):
        earlier = [at for at, owner in automaton.first_owners(sequence, window) if owner < d]
        for start in (s + at for s in places for at in earlier):
            if found and found[-1][0] == d and found[-1][1] <= start <= found[-1][2]:
                found[-1][2] = start + window
            else:
                found.append([d, start, start + window])
    columns = list(zip(*found)) or [[], [], []]
    return pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32())],
                           names=["doc", "start", "end"])


def _join_frequent(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Join ``rows`` with a written table that has each of their keys once and counts its rows as ``n``.

    A key with more than a share of 1 / FREQUENT of all rows would fill a task
    of its own.  There are fewer than FREQUENT such keys, so they are sent to
    every task, and only the other rows are shuffled.
    """
    total = table.agg(F.sum("n")).first()[0] or 0
    often = F.broadcast(table.where(F.col("n") * FREQUENT > total))
    seldom = table.where(F.col("n") * FREQUENT <= total)
    return rows.join(often, keys).unionByName(rows.join(often, keys, "left_anti").join(seldom, keys)).drop("n")


def repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS, shard: int = SHARD_PASSAGES) -> DataFrame:
    """Word ranges (doc, start, end) that windows cover which also start in a smaller doc; they may overlap.

    ``documents`` has an integer ``doc`` without nulls and ``text``.
    """
    spark = documents.sparkSession

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        p = passages(batch.column("text"), window)
        return pa.record_batch([batch.column("doc").take(pa.array(p.doc)), pa.array(p.start.astype(np.int32)), pa.array(p.end.astype(np.int32)),
                                pa.array(p.anchor.view(np.int64)), pa.array(p.content.view(np.int64))],
                               names=["doc", "start", "end", "anchor", "content"])

    # Written once, because finding passages reads and hashes all texts.
    found = materialize(map_texts(documents, "text", cut, f"{_SPANS}, anchor long, content long"), spark, "passages")
    shared = (found.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), F.count(F.lit(1)).alias("n"))
              .where("low < high").select("anchor", "n"))
    found = materialize(_join_frequent(found, materialize(shared, spark, "shared-anchors"), ["anchor"]), spark, "shared-passages")

    # All of a passage's windows start in the first document that has the whole passage.
    forms = materialize(found.groupBy("anchor", "content").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n")), spark, "passage-forms")
    copies = _join_frequent(found, forms, ["anchor", "content"]).where("doc > first").select("doc", "start", "end")

    # That first document may still share windows with other forms of the passage.
    varied = (forms.groupBy("anchor").agg(F.count(F.lit(1)).alias("forms")).where("forms > 1")
              .select("anchor", (F.col("forms") > shard).alias("frequent")))
    wanted = (forms.join(varied, "anchor").groupBy(F.col("first").alias("doc"))
              .agg(F.collect_list(F.struct("content", "frequent")).alias("wanted")))

    def worded(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = utf8(batch.column("text"))
        each = words(data, offsets)
        hashes = word_hashes(data, each)
        p = anchored_passages(each, hashes, window)
        content = p.content.view(np.int64).tolist()
        frequent = [{w["content"]: w["frequent"] for w in ws} for ws in batch.column("wanted").to_pylist()]
        places: dict[tuple[int, int], list[int]] = {}  # a document's equal passages make one row
        for i, place in enumerate(zip(p.doc.tolist(), content)):
            if place[1] in frequent[place[0]]:
                places.setdefault(place, []).append(i)
        rows = [same[0] for same in places.values()]
        doc = p.doc[rows]
        begin, end = each.first[doc] + p.start[rows], each.first[doc] + p.end[rows]
        at = np.arange(max(0, len(hashes) - window + 1))
        windows = range_hashes(hashes, at, at + window).view(np.int64)
        ranges = [(a, b, frequent[d][c]) for a, b, (d, c) in zip(begin.tolist(), end.tolist(), places)]
        return pa.record_batch(
            [batch.column("doc").take(pa.array(doc)), pa.array([p.start[same] for same in places.values()], pa.list_(pa.int32())),
             pa.array(p.anchor[rows].view(np.int64)),
             pa.array([None if w else hashes[a:b].tobytes() for a, b, w in ranges], pa.binary()),
             pa.array([windows[a:b - window + 1] if w else None for a, b, w in ranges], pa.list_(pa.int64()))],
            names=["doc", "starts", "anchor", "words", "windows"])

    # Both ways of comparing read these rows, and finding them reads all texts.
    forms_text = materialize(map_texts(documents.join(wanted, "doc"), "text", worded,
                                       "doc long, starts array<int>, anchor long, words binary, windows array<long>"), spark, "passage-words")

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches):
            anchor = batch.column("anchor").to_numpy()
            at = 0
            while at < len(anchor):  # whole groups of together about as many passages as a shard may have
                to = int(np.searchsorted(anchor, anchor[min(at + shard, len(anchor)) - 1], "right"))
                yield _earlier_windows(batch.slice(at, to - at), window)
                at = to

    few = (forms_text.where("words is not null").select("anchor", "doc", "starts", "words")
           .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(matched, _SPANS))

    windows = forms_text.where("windows is not null").select("doc", "starts", "anchor", F.posexplode("windows").alias("at", "hash"))
    firsts = (windows.groupBy("anchor", "hash").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.count(F.lit(1)).alias("n"))
              .where("first < last").select("anchor", "hash", "first", "n"))
    firsts = materialize(firsts, spark, "first-windows")
    many = (_join_frequent(windows, firsts, ["anchor", "hash"]).where("doc > first")
            .select("doc", "at", F.explode("starts").alias("start"))
            .select("doc", (F.col("start") + F.col("at")).alias("start"), (F.col("start") + F.col("at") + window).alias("end")))
    return copies.unionByName(few).unionByName(many)


def remove_repeats(df: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS,
                   shard: int = SHARD_PASSAGES) -> DataFrame:
    """Every document without the words that repeat a passage of an earlier one.

    A word goes if it lies in ``window`` consecutive words that also start in
    a document with a smaller id; this is judged on the texts as they come.
    Returns ``id``, ``n_words``, ``n_removed`` and ``kept``, the other words
    joined by one space.  Null and empty texts have no words.  A row without
    id neither loses words nor takes them from others; copies of a row have
    the same id and leave each other alone.  The id must be an integer.
    """
    rows = df.select(df[id].cast("long").alias("doc"), df[text].alias("text"))
    spans = (repeated_spans(rows.where("doc is not null"), window, shard).groupBy("doc")
             .agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    def cleaned(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = utf8(batch.column("text"))
        raw, edges = data.tobytes(), offsets.tolist()
        n, removed, kept = [], [], []
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            found = raw[edges[i]:edges[i + 1]].split()
            n.append(len(found))
            if spans:
                change = np.zeros(len(found) + 1, np.int64)
                np.add.at(change, [s["start"] for s in spans], 1)
                np.add.at(change, [s["end"] for s in spans], -1)
                found = [found[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
            removed.append(n[-1] - len(found))
            kept.append(b" ".join(found).decode())
        return pa.record_batch([batch.column("doc"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                               names=["doc", "n_words", "n_removed", "kept"])

    out = map_texts(rows.join(spans, "doc", "left"), "text", cleaned, "doc long, n_words long, n_removed long, kept string")
    return out.withColumnRenamed("doc", id)
