import random
import re

import pytest

from rowtide.llm.containment import Templates, choose_bands, find_templates, without_templates


def shingles(text):
    w = re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force(texts, templates):
    have = [shingles(t) for t in texts]
    return {(d, t) for t, want in enumerate(map(shingles, templates)) if want
            for d in range(len(texts)) if len(want & have[d]) >= 0.8 * len(want)}


def test_bands_find_what_they_promise():
    for containment in (0.5, 0.8, 1.0):
        bands = choose_bands(containment)
        similarity = containment / (5 - containment)
        assert (1 - similarity ** bands.rows) ** bands.bands <= 1e-6


@pytest.fixture(scope="module")
def planted():
    """Items of 6 to 600 words, whole, changed and cut short, in texts of up to 20,000 words."""
    rng = random.Random(11)
    word = lambda: rng.choice(["a", "ba", "É", "Ka", "lo"]) + str(rng.randrange(5000))
    items = [" ".join(word() for _ in range(rng.choice([6, 20, 70, 600]))) for _ in range(40)] + ["two words", "", None, "!?"]
    texts = [None, "", "Two, words!", "two words and more"]
    for item in items[:40]:
        parts = item.split()
        for part in (parts, parts[:len(parts) * 9 // 10], parts[:len(parts) // 2], [*parts[:len(parts) // 2], "x", *parts[len(parts) // 2:]]):
            around = [word() for _ in range(rng.choice([0, 30, 3000]))]
            at = rng.randrange(len(around) + 1)
            texts.append(" ".join(around[:at] + part + around[at:]))
    texts.append(" ".join(word() for _ in range(20_000)) + ".\n" + items[1].upper().replace("É", "É") + "\n")
    return texts, items


def test_search_equals_brute_force(spark, documents, planted):
    texts, items = planted
    templates = spark.createDataFrame([*enumerate(items), (None, "another one that is not there at all")], "item_id long, text string")
    want = brute_force(texts, items)
    for block in (8 << 20, 3000):  # all templates at once, and a few at a time
        found = find_templates(documents(list(enumerate(texts))), templates, block_bytes=block).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == sorted(want)
    rest = without_templates(documents(list(enumerate(texts))), templates)
    assert rest.columns == documents([]).columns
    assert sorted(r.doc_id for r in rest.collect()) == sorted(set(range(len(texts))) - {d for d, _ in want})


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "one two three four five six")] * 2, "item_id long, text string")
    assert find_templates(documents([(1, "x")]), none).count() == 0
    assert without_templates(documents([(1, "x"), (None, None)]), none).count() == 2
    assert find_templates(documents([]), some).count() == 0
    copies = documents([(1, "zero one two three four five six")] * 2)
    assert [(r.doc_id, r.item_id, r.containment) for r in find_templates(copies, some).collect()] == [(1, 1, 1.0)] * 2


def test_templates_without_words_find_nothing():
    assert not Templates([None, "", "?"]).partitions
