"""The models' accuracy on rows they have not learned from; all texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowtide.llm import language_id, quality_model, toxicity
from rowtide.llm.samples import bucket

def held_out():
    return bucket("doc_id", 5) == 0


ODD = [(90_001, None), (90_002, ""), (90_003, "  \n"), (90_004, "12 34 !?"), (None, "text"), (90_005, "word " * 30_000), (90_005, "word " * 30_000)]


@pytest.fixture(scope="module")
def labels(spark):
    def make(pairs):
        rows = [(i, v, "x") for i, v in pairs] + [(None, 1, "x"), (90_001, None, "x"), (99_999, 1, "x")]
        return spark.createDataFrame(rows, "doc_id long, value int, text string")
    return make


def accuracy(scores, labels):
    rows = scores.join(labels.select("doc_id", "value"), "doc_id").where(held_out() & F.col("value").isNotNull()).collect()
    assert len(rows) > 100 and all(0 <= r.score <= 1 for r in rows)
    return np.mean([(r.score >= 0.5) == r.value for r in rows])


def test_quality(spark, documents, labels):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(3000)]
    texts, good = [], []
    for i in range(900):
        w = rng.choices(words, k=rng.randint(20, 200))
        good.append((i, int(i % 3 > 0)))
        texts.append((i, " ".join(w if i % 3 else rng.choice(([x + "***" for x in w], w[:5] * 20, [x.upper() + "!!" for x in w])))))
    docs = documents(texts + ODD)
    scores = quality_model.score(docs, quality_model.train(docs, labels(good), ~held_out(), "value"))
    assert accuracy(scores, labels(good)) > 0.97 and scores.count() == len(texts) + len(ODD)


def test_pairs_are_learned():
    """Whether two features are both high or both low tells the label; neither does alone."""
    rng = np.random.default_rng(2)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) == (x[:, 1] > 0.5)).astype(float)
    model = quality_model.fit(x[:3000], y[:3000])
    assert ((model.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


def test_toxicity(spark, documents, labels):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(2000)]
    texts, toxic = [], []
    for i in range(1500):
        w = rng.choices(words, k=rng.randint(20, 400))
        toxic.append((i, int(i % 4 == 0)))
        texts.append((i, " ".join(w + rng.sample(["insulta", "insultb", "insultc"], 2) if i % 4 == 0 else w)))
    docs = documents(texts + ODD)
    scores = toxicity.score(docs, toxicity.train(docs, labels(toxic), ~held_out(), "value"))
    assert accuracy(scores, labels(toxic)) > 0.97 and scores.count() == len(texts) + len(ODD)


@pytest.mark.parametrize("toxic", [lambda a, b: a != b, lambda a, b: a == b])
def test_words_that_tell_only_together_are_learned(spark, documents, labels, toxic):
    """A text is toxic by whether it holds one or both of two words; each word alone says nothing."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(5, 9))) for _ in range(2000)]
    texts, marks = [], []
    for i in range(1500):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        marks.append((i, int(toxic(a, b))))
        texts.append((i, " ".join(rng.choices(words, k=rng.randint(20, 100)) + ["zorp"] * a + ["quix"] * b)))
    docs = documents(texts + ODD)
    scores = toxicity.score(docs, toxicity.train(docs, labels(marks), ~held_out(), "value"))
    assert accuracy(scores, labels(marks)) > 0.95


def test_pair_counts_in_blocks_equal_one_block():
    rng = np.random.default_rng(8)
    texts = [np.unique(rng.integers(0, 60, rng.integers(0, 40))) for _ in range(600)]
    labels = np.array([float((3 in t) != (50 in t)) for t in texts])
    found = toxicity.paired_terms(texts, labels)
    assert np.flatnonzero(found).tolist() == [3, 50]
    assert (toxicity.paired_terms(texts, labels, block=7) == found).all()


def test_factorization_machine_equals_its_definition():
    rng = np.random.default_rng(4)
    machine = toxicity.FactorizationMachine(0.3, rng.normal(size=50), rng.normal(size=(50, 4)))
    texts = [rng.choice(50, n, replace=False) for n in (0, 1, 7, 20)]
    got = machine.scores(np.concatenate(texts).astype(int), np.cumsum([0] + [len(t) for t in texts]))
    for score, t in zip(got, texts):
        pairs = sum(machine.factors[a] @ machine.factors[b] for i, a in enumerate(t) for b in t[:i])
        assert abs(score - 1 / (1 + np.exp(-(0.3 + machine.weights[t].sum() + pairs)))) < 1e-9


def test_ngrams_equal_brute_force():
    texts = ["", None, "a", "Äb", "abcabc", "日本 語x" * 3]
    found, first = language_id.ngrams(pa.array(texts))
    for i, text in enumerate(texts):
        t = (text or "").lower()
        alone, _ = language_id.ngrams(pa.array([t]))
        assert sorted(found[first[i]:first[i + 1]]) == sorted(alone)
        assert len(alone) == sum(max(0, len(t) - k) for k in range(3))
        assert len(set(alone.tolist())) == len({t[j:j + k + 1] for k in range(3) for j in range(len(t) - k)})


def test_languages(spark, documents):
    rng = random.Random(5)
    parts = {"en": ["th", "ing", "er", "wh"], "de": ["sch", "ung", "ä", "er"], "fr": ["eau", "que", "é", "er"]}
    texts = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang)
             for i in range(600) for lang in [rng.choice(list(parts))]]
    docs = documents(texts + ODD)
    found = language_id.identify(docs, language_id.train(docs, ~held_out())).collect()
    lang = {i: x for i, _, x in texts}
    held = {r[0] for r in docs.where(held_out()).select("doc_id").collect()}
    rows = [r for r in found if r.doc_id in held and r.doc_id in lang]
    assert len(rows) > 80 and np.mean([r.lang_pred == lang[r.doc_id] for r in rows]) > 0.97
    odd = {r.doc_id: r for r in found if r.doc_id not in lang}
    assert [(odd[i].lang_pred, odd[i].score) for i in range(90_001, 90_005)] == [("und", 0.0)] * 4 and len(found) == len(texts) + len(ODD)


def test_every_language_of_the_sample_is_learned(spark, documents):
    texts = [(i, " ".join(chr(0x4E00 + 3 * (i % 230) + k) * 2 for k in range(3)), f"l{i % 230}") for i in range(690)] + [(1000, "ωψ ωψ", "once")]
    docs = documents(texts)
    found = language_id.identify(docs, language_id.train(docs, F.lit(True))).collect()
    lang = {i: x for i, _, x in texts}
    assert {r.lang_pred for r in found} == set(lang.values())
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in found]) > 0.97


def test_nothing_to_learn_from(spark, documents, labels):
    docs, none = documents([(1, "text"), (2, None)]), labels([]).where("false")
    assert quality_model.score(docs, quality_model.train(docs, none, ~held_out(), "value")).count() == 2
    assert toxicity.score(docs, toxicity.train(docs, none, ~held_out(), "value")).count() == 2
    assert {r.lang_pred for r in language_id.identify(docs, language_id.train(docs, ~held_out())).collect()} == {"und"}
