"""Language identification by sparse logistic regression on the character n-grams of a text.

A text is described by the share of each n-gram of one to three characters,
weighted by how few documents have it (TF-IDF).  One weight vector for each
language follows the regularised leader with an elastic-net penalty, so most
weights are zero; a temperature fitted on other documents then makes the
probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.text import map_texts, mix, slices, utf8

#: N-grams are hashed to 2^FEATURE_BITS features.
FEATURE_BITS = 16
LENGTHS = (1, 2, 3)
#: Labelled documents that the model learns from, at most; a quarter of them sets the temperature.
TRAINING_DOCUMENTS = 4000
EPOCHS = 3
UNKNOWN = "und"


def ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of each text in lower case, repeats included, and where each text's begin."""
    column = pc.utf8_lower(column.fill_null("") if column.null_count else column)
    edges = np.concatenate([[0], np.cumsum(pc.utf8_length(column).to_numpy(zero_copy_only=False))]).astype(np.int64)
    codes = np.frombuffer(utf8(column)[0].tobytes().decode().encode("utf-32-le"), "<u4").astype(np.uint64)
    n, stop = np.diff(edges), np.repeat(edges[1:], np.diff(edges))
    parts, key = [], np.zeros(len(codes), np.uint64)
    place = np.arange(len(codes))
    for k in range(max(LENGTHS)):
        key = key[:len(codes) - k] * np.uint64(0x110000) + codes[k:] + np.uint64(1) if len(codes) > k else key[:0]
        if k + 1 in LENGTHS:
            whole = place[:len(key)] + k < stop[:len(key)]
            parts.append(((mix(key[whole]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), np.maximum(n - k, 0)))
    first = np.concatenate([[0], np.cumsum(sum(c for _, c in parts))])
    out, before = np.empty(first[-1], np.int32), np.zeros(len(n), np.int64)
    for found, count in parts:  # each text's n-grams of all lengths side by side
        begins = np.cumsum(count) - count
        out[np.arange(len(found)) + np.repeat(first[:-1] + before - begins, count)] = found
        before += count
    return out, first


def document_frequencies(df: DataFrame, text: str = "text") -> np.ndarray:
    """In how many documents each feature occurs; the last entry counts the documents."""
    size = 1 << FEATURE_BITS

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                found, first = ngrams(part.column("text"))
                for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                    seen = np.zeros(size, bool)
                    seen[found[a:b]] = True
                    total[:-1] += seen
                total[-1] += part.num_rows
        yield pa.record_batch([pa.array(np.arange(size + 1)), pa.array(total)], names=["feature", "documents"])

    sums = (df.select(df[text].alias("text")).mapInArrow(counted, "feature long, documents long")
            .groupBy("feature").agg(F.sum("documents").alias("documents")).toPandas())
    out = np.zeros(size + 1, np.int64)
    out[sums["feature"]] = sums["documents"]
    return out


class LanguageModel(NamedTuple):
    languages: list[str]
    bias: np.ndarray
    weights: np.ndarray  # feature, language; the documents' frequencies are already in them
    temperature: float

    def probabilities(self, found: np.ndarray, first: np.ndarray) -> np.ndarray:
        n = np.maximum(np.diff(first), 1)[:, None]
        sums = np.stack([np.diff(np.concatenate([[0.0], np.cumsum(w[found], dtype=np.float64)])[first]) for w in self.weights.T], axis=1)
        return _softmax((self.bias + sums / n) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, rate: float = 0.5, lasso: float = 0.5,
        ridge: float = 1e-3, epochs: int = EPOCHS) -> tuple[np.ndarray, np.ndarray]:
    """Bias and weights from (features, values) of each text, one text after the other."""
    size = 1 << FEATURE_BITS
    z, n, bias = np.zeros((size + 1, classes)), np.zeros((size + 1, classes)), size

    def weights(rows) -> np.ndarray:
        shrunk = np.maximum(np.abs(z[rows]) - lasso, 0) * np.sign(z[rows])
        return -shrunk / ((1 + np.sqrt(n[rows])) / rate + ridge)

    rng = np.random.default_rng(7)
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            at, value = np.append(texts[i][0], bias), np.append(texts[i][1], 1.0)
            w = weights(at)
            slope = _softmax(value @ w)
            slope[labels[i]] -= 1
            g = value[:, None] * slope
            z[at] += g - (np.sqrt(n[at] + g ** 2) - np.sqrt(n[at])) / rate * w
            n[at] += g ** 2
    w = weights(slice(None))
    return w[bias], w[:-1]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are likeliest."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.05, 20, 121)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def train(df: DataFrame, usable: Column, id: str = "doc_id", text: str = "text", lang: str = "lang",
          most: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from documents that are ``usable`` and have a language.

    All of them count for the n-grams' document frequencies; up to ``most``,
    drawn by a hash of the id, are learned from, with every language in them.
    """
    rows = df.where(usable & df[lang].isNotNull()).select(df[id].alias("id"), df[text].alias("text"), df[lang].alias("lang"))
    drawn = rows.select("id").where("id is not null").distinct().orderBy(F.xxhash64("id"), "id").limit(most).withColumnRenamed("id", "drawn")

    def described(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, first = ngrams(batch.column("text"))
        at = [np.unique(found[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
        return pa.record_batch([batch.column("id"), batch.column("lang"), pa.array([x[0] for x in at], pa.list_(pa.int32())),
                                pa.array([x[1] for x in at], pa.list_(pa.int64()))], names=["id", "lang", "features", "counts"])

    chosen = rows.join(F.broadcast(drawn), rows["id"] == drawn["drawn"]).drop("drawn")
    sample = map_texts(chosen, "text", described, f"id {df.schema[id].dataType.simpleString()}, lang string, features array<int>, counts array<long>").toPandas()
    if sample.empty:
        return LanguageModel([UNKNOWN], np.zeros(1), np.zeros((1 << FEATURE_BITS, 1), np.float32), 1.0)
    sample = sample.sort_values(["id", "lang"], kind="stable")
    languages = sorted(sample["lang"].unique())
    frequency = document_frequencies(rows)
    rarity = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1
    features, counts = ([np.asarray(x, np.int64) for x in sample[c]] for c in ("features", "counts"))
    texts = [(f, 100 * c / max(1, c.sum()) * rarity[f]) for f, c in zip(features, counts)]  # shares in percent
    labels = sample["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(np.int64)
    aside = (np.arange(len(texts)) % 4 == 3) & sample["lang"].duplicated().to_numpy()  # a language's first text is learned from
    bias, weights = fit([t for t, a in zip(texts, aside) if not a], labels[~aside], len(languages))
    logits = np.array([bias + v @ weights[f] for (f, v), a in zip(texts, aside) if a]).reshape(-1, len(languages))
    return LanguageModel(languages, bias, (100 * weights * rarity[:, None]).astype(np.float32), fit_temperature(logits, labels[aside]))


def identify(df: DataFrame, model: LanguageModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``lang_pred`` and ``score``, the language's probability, for every row.

    A text that is null or has no letter is ``und`` with score 0.
    """
    names = np.array(model.languages, object)

    def identified(batch: pa.RecordBatch) -> pa.RecordBatch:
        p = model.probabilities(*ngrams(batch.column(1)))
        best, lettered = p.argmax(axis=1), pc.match_substring_regex(batch.column(1), r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
        return pa.record_batch([batch.column(0), pa.array(np.where(lettered, names[best], UNKNOWN), pa.string()),
                                pa.array(np.where(lettered, p.max(axis=1), 0.0))], names=["id", "lang_pred", "score"])

    rows = df.select(df[id].alias("id"), df[text].alias("text"))
    return map_texts(rows, "text", identified, f"id {df.schema[id].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("id", id)
