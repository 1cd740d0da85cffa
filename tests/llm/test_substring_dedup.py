import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import substring_dedup
from rowtide.llm.substring_dedup import SuffixAutomaton, remove_repeats


def brute_force(rows, window):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(split):
        for k in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][k:k + window]), i)
    out = {}
    for i, w in split.items():
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < i for j in range(window)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_a_match_that_starts_anew_has_only_its_own_words():
    automaton = SuffixAutomaton()
    automaton.add([0, 1, 1, 0], 0)
    assert list(automaton.first_owners([2, 1, 1], 3)) == []


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=14), min_size=1, max_size=6), st.lists(st.integers(0, 2), max_size=20))
def test_automaton_knows_the_first_owner_of_every_window(sequences, text):
    automaton = SuffixAutomaton()
    for owner, sequence in enumerate(sequences):
        automaton.add(sequence, owner)
    want = []
    for i in range(len(text) - 2):
        owners = [o for o, s in enumerate(sequences) if any(s[k:k + 3] == text[i:i + 3] for k in range(len(s) - 2))]
        want += [(i, owners[0])] if owners else []
    assert list(automaton.first_owners(text, 3)) == want


@pytest.mark.parametrize("shard, frequent", [(2048, 4096), (2, 3)])
def test_documents_equal_brute_force(spark, documents, monkeypatch, shard, frequent):
    monkeypatch.setattr(substring_dedup, "FREQUENT", frequent)
    rng = random.Random(9)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(300))
    shared = [[word() for _ in range(rng.choice([49, 50, 51, 80, 300]))] for _ in range(12)]
    rows = [(1, None), (2, ""), (3, "x " * 120), (4, "x " * 120)]
    for i in range(5, 120):
        parts = []
        for _ in range(rng.randrange(4)):
            passage = list(rng.choice(shared))
            if rng.random() < 0.4:
                passage[rng.randrange(len(passage))] = "changed"
            at = rng.randrange(30)
            parts += [word() for _ in range(rng.randrange(60))] + passage[at if rng.random() < 0.5 else 0:]
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(parts)))
    rng.shuffle(rows)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(documents(rows), shard=shard).collect()}
    assert got == brute_force(rows, 50)


def test_a_footer_below_different_texts_makes_no_large_shard(spark, documents, monkeypatch):
    """A shard that is too large makes the query fail."""
    def bounded(batch, window, find=substring_dedup._earlier_windows):
        assert batch.num_rows <= 2 * 8
        return find(batch, window)

    monkeypatch.setattr(substring_dedup, "_earlier_windows", bounded)
    footer = " ".join(f"footer{k}" for k in range(45))
    rows = [(i, " ".join(f"a{i}_{k}" for k in range(40)) + f" {footer} " + " ".join(f"b{i // 2}_{k}" for k in range(40))) for i in range(300)]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(documents(rows), shard=8).collect()}
    assert got == brute_force(rows, 50)


def test_a_repeated_word_makes_no_large_shard(spark, documents, monkeypatch):
    def bounded(batch, window, find=substring_dedup._earlier_windows):
        assert batch.num_rows <= 2 * 64
        return find(batch, window)

    monkeypatch.setattr(substring_dedup, "_earlier_windows", bounded)
    rows = [(i, f"a{i} b{i} " + "word " * n + f"c{i} word") for i, n in enumerate((300, 3000, 49, 50, 800))]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(documents(rows), shard=64).collect()}
    assert got == brute_force(rows, 50)


def test_odd_rows(spark, documents):
    text = " ".join(f"é{i}" for i in range(60))
    rows = [(None, text), (2, text), (2, text), (3, text)]
    got = sorted(((r.doc_id, r.n_words, r.n_removed) for r in remove_repeats(documents(rows)).collect()), key=repr)
    assert got == [(2, 60, 0), (2, 60, 0), (3, 60, 60), (None, 60, 0)]
    assert remove_repeats(documents([])).count() == 0
