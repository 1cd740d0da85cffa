"""Ranked search against scoring every document; the texts are made up."""

import math
import random
import re
from collections import Counter

from rowtide.llm import ranked_search
from rowtide.llm.ranked_search import search


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force(docs, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    out = []
    for q, text in queries:
        scored = []
        for i, c in counts:
            score = 0
            for t in terms(text):
                if c[t]:
                    df = sum(t in x for _, x in counts)
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    m = 100 - 25 + 25 * sum(c.values()) * n_docs // total
                    score += w * (1000000000 * c[t] // (1000 * c[t] + 12 * m))
            if score > 0:
                scored.append((-score, i))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_equals_scoring_every_document(spark, documents, monkeypatch):
    rng = random.Random(4)
    word = lambda: "w" + str(int(rng.paretovariate(0.6)) % 300)
    docs = [(i, " ".join(word() for _ in range(rng.choice([0, 3, 20, 200])))) for i in range(400)]
    docs += [(500, None), (501, ".,;"), (None, "w7 w8"), (502, "W1 É-w2_w3 É"), (502, "W1 É-w2_w3 É")]
    docs += [(600 + i, "w17 w18 w19") for i in range(30)]  # more ties than places
    rng.shuffle(docs)
    asked = [(i, " ".join(word() for _ in range(rng.choice([1, 4, 30])))) for i in range(25)]
    asked += [(30, "w17 w18 w18 é"), (31, "unknown"), (32, None), (33, " "), (34, "w1")]
    queries = spark.createDataFrame(asked, "item_id long, text string")
    for shard, block in ((ranked_search.SHARD_BYTES, 1 << 20), (2000, 300)):  # also in many small shards and blocks
        monkeypatch.setattr(ranked_search, "SHARD_BYTES", shard)
        found = search(documents(docs).coalesce(2), queries, 10, block_bytes=block)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect())) == brute_force(docs, asked, 10)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(documents([(1, "a")]), none).count() == 0
    assert search(documents([]), one).count() == 0
    assert search(documents([(1, None)]), one).count() == 0
