"""Near copies by MinHash against a comparison of all sets; the texts are made up."""

import random
import re

from rowtide.llm.minhash import near_duplicates


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force(rows):
    """Set size and smallest linked id of each document, by comparing all pairs."""
    sets = {i: shingles(t) for i, t in rows}
    low, changed = {i: i for i in sets}, True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if low[b] < low[a] and x and 100 * len(x & y) >= 85 * len(x | y):
                    low[a], changed = low[b], True
    return sorted((i, len(s), low[i]) for i, s in sets.items())


def made_up_documents():
    rng = random.Random(11)
    word = lambda: "w" + str(rng.randrange(5000))
    rows = [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "One two"), (1004, "one  TWO"), (1005, "one two three"), (1006, "É x é y z a")]
    for family in range(12):
        base = [word() for _ in range(rng.choice([8, 60, 400]))]
        for _ in range(12):  # chains of copies with one to several changed words each
            rows.append((len(rows), " ".join(base)))
            if rng.random() < 0.5:
                base = base[:]
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                base[rng.randrange(len(base))] = word()
    footer = " ".join(word() for _ in range(80))
    rows += [(2000 + i, " ".join(word() for _ in range(15)) + " " + footer) for i in range(40)]  # alike, but not alike enough
    rng.shuffle(rows)
    return rows


def test_groups_equal_brute_force(spark, documents):
    rows = made_up_documents()
    for block in (512, 4):  # also with buckets cut into many blocks
        found = near_duplicates(documents(rows), block=block)
        assert found.columns == ["doc_id", "n_shingles", "component_id"]
        assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_odd_rows(spark, documents):
    text = "a b c d e f g"
    found = near_duplicates(documents([(7, text), (7, text), (5, text.upper()), (None, text), (None, "else"), (None, None)]))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        [(7, 3, 5), (7, 3, 5), (5, 3, 5), (None, 3, 5), (None, 1, None), (None, 0, None)], key=repr)
    assert near_duplicates(documents([])).count() == 0
