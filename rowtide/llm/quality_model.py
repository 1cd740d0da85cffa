"""Quality scores by a generalised additive model with pairwise interactions.

The model is a table of values for each feature of a text, and for some pairs
of features.  A score is the sum of the entries that the text falls into, so
each part can be read and plotted.  The tables are grown by boosting: shallow
trees on one feature, or pair, after the other, in many small rounds.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from rowtide.llm.repetition import text_statistics
from rowtide.llm.samples import labelled
from rowtide.llm.text import map_texts, utf8

FEATURES = ("words", "word_length", "symbols", "repeated_lines", "repeated_threes", "repeated_long", "upper_case", "digits",
            "punctuation", "exclamation", "white_space", "line_words")
#: Labelled documents that the model learns from, at most.
TRAINING_DOCUMENTS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 120
RATE = 0.2

_CLASSES = {"upper_case": range(65, 91), "digits": range(48, 58), "punctuation": b".,;:?'\"()-", "exclamation": b"!", "white_space": b" \t\r\n\v\f"}


def features(column: pa.Array) -> np.ndarray:
    """One row for each text with its FEATURES: counts, and shares of its words, lines or characters."""
    s = text_statistics(column)
    data, offsets = utf8(column)
    n, size = np.maximum(s["n_words"], 1), np.maximum(np.diff(offsets), 1)

    def share(chosen) -> np.ndarray:
        flags = np.zeros(256, bool)
        flags[list(chosen)] = True
        return np.diff(np.concatenate([[0], np.cumsum(flags[data])])[offsets]) / size

    lines = np.diff(np.concatenate([[0], np.cumsum(data == 10)])[offsets]) + 1
    return np.stack([np.log1p(s["n_words"]), s["word_chars"] / n, s["n_symbols"] / n, s["n_dup_lines"] / lines, s["n_repeat_words"] / n,
                     s["n_covered_words"] / n, *(share(c) for c in _CLASSES.values()), s["n_words"] / lines], axis=1)


class AdditiveModel(NamedTuple):
    """Bin edges and a table for each feature, and (features, edges, table) for each pair."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        for column, edges, table in zip(x.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column)]
        for a, b, first, second, table in self.pairs:
            total += table[np.searchsorted(first, x[:, a]), np.searchsorted(second, x[:, b])]
        return 1 / (1 + np.exp(-total))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def _gain(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return slope ** 2 / (curve + 1)


def _best_cut(slope: np.ndarray, curve: np.ndarray) -> tuple[float, int]:
    """The gain and place of the best cut of a row of bins in two."""
    if len(slope) < 2:
        return 0.0, 0
    left, weight = np.cumsum(slope), np.cumsum(curve)
    gains = (_gain(left, weight) + _gain(left[-1] - left, weight[-1] - weight))[:-1] - _gain(left[-1], weight[-1])
    k = int(np.argmax(gains))
    return float(gains[k]), k + 1


def _step(slope: np.ndarray, curve: np.ndarray, cuts: list[int]) -> np.ndarray:
    """The value of each bin: that of its leaf between two cuts."""
    starts = np.array([0, *sorted(set(cuts) - {0, len(slope)})])
    value = np.add.reduceat(slope, starts) / (np.add.reduceat(curve, starts) + 1)
    return np.repeat(value, np.diff([*starts, len(slope)]))


def _tree(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """A tree of depth two on one feature's bins."""
    _, k = _best_cut(slope, curve)
    cuts = [k, _best_cut(slope[:k], curve[:k])[1], k + _best_cut(slope[k:], curve[k:])[1]]
    return _step(slope, curve, cuts)


def _pair_tree(slope: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of a tree that cuts one feature of a pair, then the other on each side."""
    best = 0.0, np.zeros_like(slope)
    for turned in (False, True):
        s, c = (slope.T, curve.T) if turned else (slope, curve)
        for k in range(1, len(s)):
            gain, value = 0.0, np.empty_like(s)
            for part in (slice(0, k), slice(k, None)):
                rows, weight = s[part].sum(axis=0), c[part].sum(axis=0)
                gain += max(_best_cut(rows, weight)[0], 0) + _gain(rows.sum(), weight.sum())
                value[part] = _step(rows, weight, [_best_cut(rows, weight)[1]])
            if gain > best[0]:
                best = gain, value.T if turned else value
    return best


def fit(x: np.ndarray, y: np.ndarray, rounds: int = ROUNDS, rate: float = RATE, pairs: int = PAIRS) -> AdditiveModel:
    """Boost the features' tables in turn, then those of the pairs that explain most of what is left."""
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    if not len(y):
        return AdditiveModel(base, [np.empty(0)] * len(FEATURES), [np.zeros(1)] * len(FEATURES), [])
    edges = [_edges(c, BINS) for c in x.T]
    places = [np.searchsorted(e, c) for e, c in zip(edges, x.T)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(y), base)

    def sums(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(place, y - p, size), np.bincount(place, p * (1 - p), size)

    for _ in range(rounds):
        for place, table in zip(places, tables):
            step = rate * _tree(*sums(place, len(table)))
            table += step
            total += step[place]
    coarse = [_edges(c, PAIR_BINS) for c in x.T]
    at = [np.searchsorted(e, c) for e, c in zip(coarse, x.T)]

    def grown(a: int, b: int) -> tuple[float, np.ndarray, np.ndarray]:
        shape = len(coarse[a]) + 1, len(coarse[b]) + 1
        place = at[a] * shape[1] + at[b]
        return *_pair_tree(*(v.reshape(shape) for v in sums(place, shape[0] * shape[1]))), place

    chosen = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -grown(*p)[0])[:pairs]
    found = {p: np.zeros((len(coarse[p[0]]) + 1, len(coarse[p[1]]) + 1)) for p in chosen}
    for _ in range(rounds // 4):
        for p in chosen:
            _, step, place = grown(*p)
            found[p] += rate * step
            total += rate * step.ravel()[place]
    return AdditiveModel(base, edges, tables, [(a, b, coarse[a], coarse[b], t) for (a, b), t in found.items()])


def train(df: DataFrame, labels: DataFrame, usable: Column, label: str = "quality", id: str = "doc_id", text: str = "text",
          most: int = TRAINING_DOCUMENTS) -> AdditiveModel:
    """Learn ``label`` from up to ``most`` documents whose labels are ``usable``; only their features reach the driver."""
    def described(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([*map(pa.array, features(batch.column("text")).T), batch.column("label")], names=[*FEATURES, "label"])

    sample = map_texts(labelled(df, labels, label, usable, most, id, text), "text", described,
                       ", ".join(f"{c} double" for c in (*FEATURES, "label"))).toPandas().to_numpy()
    sample = sample[np.lexsort(sample.T)] if len(sample) else sample
    return fit(sample[:, :-1], sample[:, -1])


def score(df: DataFrame, model: AdditiveModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``score``, the probability that the text is good, for every row; null and empty texts score alike."""
    def scored(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column(0), pa.array(model.scores(features(batch.column(1))))], names=["id", "score"])

    rows = df.select(df[id].alias("id"), df[text].alias("text"))
    return map_texts(rows, "text", scored, f"id {df.schema[id].dataType.simpleString()}, score double").withColumnRenamed("id", id)
