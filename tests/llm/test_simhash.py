import random
import re

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from rowtide.llm.components import connected_components
from rowtide.llm.simhash import close_pairs, near_duplicates, text_fingerprints


def brute_force(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    hashes = [xxh64_intdigest(" ".join(w[i:i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance):
    """The smallest node that each node reaches, by comparing all of them."""
    low = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance and low[j] < low[i]:
                    low[i], changed = low[j], True
    return low


def test_fingerprints_equal_brute_force():
    rng = random.Random(3)
    texts = [None, "", " \n", "One", "É b C", " ".join(rng.choices("abcdefgh", k=2000))]
    texts += ["".join(rng.choices("aBé \t\n", k=60)) for _ in range(40)]
    assert [int(x) for x in text_fingerprints(pa.array(texts))] == [brute_force(t) for t in texts]


def test_links_connect_what_brute_force_connects(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(200):  # chains of near copies, up to six bits apart
        prints.append(rng.choice(prints) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    prints = list(dict.fromkeys(prints))
    rows = [(i, int(np.uint64(p).astype(np.int64))) for i, p in enumerate(prints)]
    df = spark.createDataFrame(rows, "node long, fingerprint long")
    for block in (4096, 3):  # also with cells cut into many blocks
        found = {r.node: r.component for r in connected_components(close_pairs(df, 4, block)).collect()}
        assert [found.get(i, i) for i in range(len(prints))] == groups(prints, 4)


def test_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(7, 7), (2, 1)], "a long, b long")
    assert {(r.node, r.component) for r in connected_components(links).collect()} == {(i, 1) for i in range(2, 61)}


def test_documents(spark, documents):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, None), (4, ""), (9, text), (7, text.upper()), (7, text.upper()), (8, text + " more"), (6, "something else"),
            (None, text)]
    found = near_duplicates(documents(rows))
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    got = sorted(((r.doc_id, r.component_id) for r in found.collect()), key=repr)
    prints = [brute_force(t) for _, t in rows]
    ids = sorted({i for i, _ in rows if i})
    by_id = [next(p for (i, _), p in zip(rows, prints) if i == x) for x in ids]
    low = dict(zip(ids, [ids[g] for g in groups(by_id, 4)]))
    assert got == sorted(((i, low[i or 9]) for i, _ in rows), key=repr)
    assert near_duplicates(documents([])).count() == 0
