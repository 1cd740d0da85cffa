"""Toxicity scores by a factorization machine over the words of a text.

Beside a weight for each word, the machine learns a short vector for each;
the product of two words' vectors says what the two mean together, as an
insult beside the mention of a group, which no sum of weights can.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from rowtide.llm.samples import labelled
from rowtide.llm.text import LOWER, NOT_ALPHANUMERIC, map_texts, utf8, word_hashes, words

#: Terms are hashed to 2^TERM_BITS features.
TERM_BITS = 18
FACTORS = 8
#: A word's first bytes are a term too, as a stem that its endings share.
STEM_BYTES = 4
#: Labelled documents that the model learns from, at most.
TRAINING_DOCUMENTS = 8000
#: A term must be in so many of them, or it counts for nothing.
MIN_DOCUMENTS = 3
#: Its documents' labels must also differ from the average by so many standard deviations of chance.
MIN_DEVIATIONS = 4.0
#: Words that only tell together: each must be in this share of the learned documents, and both in so many.
PAIR_SHARE = 0.01
MIN_PAIR_DOCUMENTS = 10
#: How much better (as a G statistic) the pair must tell the label than each of the two without the other.
MIN_PAIR_GAIN = 60.0
EPOCHS = 8


class FactorizationMachine(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, terms: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each text; text i has the distinct terms[first[i]:first[i+1]]."""
        def total(x: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([np.zeros((1, *x.shape[1:])), np.cumsum(x, axis=0)])[first], axis=0)

        v = self.factors[terms].astype(np.float64)
        pairs = (total(v) ** 2 - total(v ** 2)).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + total(self.weights[terms].astype(np.float64)) + pairs, -30, 30)))


def distinct_terms(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms, words and stems, of each text (only ``known`` ones, if given) and where each text's begin."""
    data, offsets = utf8(column)
    data = LOWER[data]
    found = words(data, offsets, NOT_ALPHANUMERIC)
    stems = found._replace(end=np.minimum(found.end, found.start + STEM_BYTES))
    hashes = np.concatenate([word_hashes(data, found), ~word_hashes(data, stems)])
    terms = (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)
    doc = np.tile(found.doc, 2)
    if known is not None:
        keep = known[terms]
        terms, doc = terms[keep], doc[keep]
    pairs = np.unique((doc << TERM_BITS) + terms)
    return pairs & ((1 << TERM_BITS) - 1), np.searchsorted(pairs, np.arange(len(column) + 1) << TERM_BITS)


def telling_terms(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Which terms say something about the label, beyond what chance explains for a term of their frequency."""
    size, share = 1 << TERM_BITS, labels.mean() if len(labels) else 0.0
    terms = np.concatenate([*texts, np.empty(0, np.int64)]).astype(np.int64)
    n = np.bincount(terms, minlength=size)
    ones = np.bincount(terms, np.repeat(labels, [len(t) for t in texts]), size)
    return (n >= MIN_DOCUMENTS) & (np.abs(ones - n * share) > MIN_DEVIATIONS * np.sqrt(n * share * (1 - share)))


def _gain(ones: np.ndarray, n: np.ndarray, other_ones: np.ndarray, other_n: np.ndarray) -> np.ndarray:
    """The G statistic of two shares of label 1 against one common share."""
    def likelihood(k: np.ndarray, of: np.ndarray) -> np.ndarray:
        return sum(part * np.log(np.maximum(part, 1) / np.maximum(of, 1)) for part in (k, of - k))

    return 2 * (likelihood(ones, n) + likelihood(other_ones, other_n) - likelihood(ones + other_ones, n + other_n))


def paired_terms(texts: list[np.ndarray], labels: np.ndarray, block: int = 1024) -> np.ndarray:
    """Which terms are in a pair that says more about the label than either of its terms does without the other.

    Texts with the same terms count once, so copies are no evidence.  Counts of
    pairs are made for ``block`` terms by ``block`` at a time.
    """
    size, found = 1 << TERM_BITS, np.zeros(1 << TERM_BITS, bool)
    distinct = sorted({(-label, t.tobytes()) for t, label in zip(texts, labels)})  # label 1 comes first
    texts = [np.frombuffer(t, np.int64) for _, t in distinct]
    y = np.array([-label for label, _ in distinct])
    toxic = int(y.sum())
    terms = np.concatenate([*texts, np.empty(0, np.int64)])
    doc = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    n, ones = np.bincount(terms, minlength=size), np.bincount(terms, y[doc], size)
    frequent = np.flatnonzero(n >= max(MIN_PAIR_DOCUMENTS, PAIR_SHARE * len(texts)))
    order = np.argsort(terms, kind="stable")
    terms, doc = terms[order], doc[order]

    def held(some: np.ndarray) -> np.ndarray:
        """A matrix of which texts hold ``some`` terms."""
        matrix = np.zeros((len(texts), len(some)), np.float32)
        for column, (begin, end) in enumerate(zip(np.searchsorted(terms, some), np.searchsorted(terms, some, "right"))):
            matrix[doc[begin:end], column] = 1
        return matrix

    blocks = [frequent[i:i + block] for i in range(0, len(frequent), block)]
    for i, left in enumerate(blocks):
        in_left = held(left)
        for right in blocks[i:]:
            in_right = held(right)
            both_ones = in_left[:toxic].T @ in_right[:toxic]
            both = both_ones + in_left[toxic:].T @ in_right[toxic:]
            a, b = np.nonzero(both >= MIN_PAIR_DOCUMENTS)
            k, m = both_ones[a, b].astype(np.float64), both[a, b].astype(np.float64)
            a, b = left[a], right[b]
            tells = np.minimum(_gain(k, m, ones[a] - k, n[a] - m), _gain(k, m, ones[b] - k, n[b] - m)) > MIN_PAIR_GAIN
            found[a[tells]] = found[b[tells]] = True
    return found


def fit(texts: list[np.ndarray], labels: np.ndarray, factors: int = FACTORS, epochs: int = EPOCHS, rate: float = 0.5,
        lasso: float = 0.5) -> FactorizationMachine:
    """Learn from the distinct terms of each text, one text after the other.

    Only ``telling_terms`` and ``paired_terms`` count, so ordinary words don't
    add up to a score in long texts.  The weights follow the regularised
    leader; telling terms without a weight take no part in pairs.
    """
    rng = np.random.default_rng(7)
    size, in_pairs = 1 << TERM_BITS, paired_terms(texts, labels)
    known = telling_terms(texts, labels) | in_pairs
    texts = [t[known[t]] for t in texts]
    w, z, n = np.zeros(size), np.zeros(size), np.zeros(size)
    v, v_seen = rng.normal(0, 0.01, (size, factors)), np.ones((size, factors))
    v[in_pairs] *= 10  # large enough for the two to find each other
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias, bias_seen = np.log(share / (1 - share)), 1.0
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            t = texts[i]
            paired = t[(w[t] != 0) | in_pairs[t]]
            vt = v[paired]
            together = vt.sum(axis=0)
            score = bias + w[t].sum() + ((together ** 2).sum() - (vt ** 2).sum()) / 2
            g = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[i]
            bias_seen += g ** 2
            bias -= rate * g / np.sqrt(bias_seen)
            root = np.sqrt(n[t] + g ** 2)
            z[t] += g - (root - np.sqrt(n[t])) / rate * w[t]
            n[t] += g ** 2
            w[t] = -np.sign(z[t]) * np.maximum(np.abs(z[t]) - lasso, 0) * rate / (1 + root)
            step = g * (together - vt)
            v_seen[paired] += step ** 2
            v[paired] -= rate * step / np.sqrt(v_seen[paired])
    return FactorizationMachine(float(bias), w.astype(np.float32), (v * ((w != 0) | in_pairs)[:, None]).astype(np.float32))


def train(df: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic", id: str = "doc_id", text: str = "text",
          most: int = TRAINING_DOCUMENTS) -> FactorizationMachine:
    """Learn ``label`` from up to ``most`` documents whose labels are ``usable``.

    Null texts count as empty, null labels are left out, and a document that
    occurs several times is learned from as often.
    """
    def termed(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms, first = distinct_terms(batch.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(terms.astype(np.int32)))
        return pa.record_batch([lists, batch.column("label")], names=["terms", "label"])

    sample = map_texts(labelled(df, labels, label, usable, most, id, text), "text", termed, "terms array<int>, label double").toArrow()
    texts = sample.column("terms").combine_chunks()
    edges = texts.offsets.to_numpy()
    values = texts.values.to_numpy().astype(np.int64)
    order = np.lexsort((np.diff(edges), np.add.reduceat(np.append(values, 0), edges[:-1]) if len(edges) > 1 else edges[:-1]))
    lists = [values[edges[i]:edges[i + 1]] for i in order]  # in an order that doesn't depend on the tasks'
    return fit(lists, sample.column("label").to_numpy()[order])


def score(df: DataFrame, model: FactorizationMachine, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``score``, the probability that the text is toxic, for every row; texts without known terms all score alike."""
    known = (model.weights != 0) | (model.factors != 0).any(axis=1)

    def scored(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column(0), pa.array(model.scores(*distinct_terms(batch.column(1), known)))], names=["id", "score"])

    rows = df.select(df[id].alias("id"), df[text].alias("text"))
    return map_texts(rows, "text", scored, f"id {df.schema[id].dataType.simpleString()}, score double").withColumnRenamed("id", id)
