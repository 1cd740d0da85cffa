import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowtide.llm.packing import pack, round_robin
from rowtide.llm.tokens import token_ids, tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
TOKENIZER = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
with open(RANKS, "rb") as file:
    VOCABULARY = tokenizer(file.read())


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=40) | st.text(alphabet="a'sé 1\n\t　,.<|endoftext|>", max_size=40))
@example("x<|endoftext|> y <|endoftext|><|endoftext|>")
def test_ids_are_those_of_the_published_tokenizer(text):
    assert token_ids(VOCABULARY, text) == TOKENIZER.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("space", [" ", "\n", " \t\u3000\xa0", "\x1c"])
@pytest.mark.parametrize("pattern", ["{}", "a{}", "{}b", "a{}b c{}\n.{}1", "x{}<|endoftext|>{}y<|endoftext|>{}"])
def test_long_runs_of_white_space(space, pattern):
    text = pattern.replace("{}", space * 10_001)
    assert token_ids(VOCABULARY, text) == TOKENIZER.encode(text, add_special_tokens=False).ids


def test_two_million_spaces():
    text = "a" + " " * 2_000_000 + "b"
    assert token_ids(VOCABULARY, text) == TOKENIZER.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 500), min_size=1, max_size=8), st.integers(1, 64))
def test_rounds_keep_the_mixture(queued, size):
    queued = np.array(queued)
    total = queued.sum()
    sizes = np.array([size] * (total // size) + [total % size] * int(total % size > 0))
    given_ = round_robin(queued, sizes)
    assert (given_ >= 0).all() and (given_.sum(1) == sizes).all() and (given_.sum(0) == queued).all()
    due = np.cumsum(sizes)[:, None] * queued / total
    assert np.abs(np.cumsum(given_, axis=0) - due).max() < 2


def check_round_trip(rows, pieces, length):
    """Each document's tokens come back whole, and sequences are full or a power of two."""
    got, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length > 0
        got[p.doc_id].append((p.start, ids, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    for (doc_id, text, *_) in rows:
        want = TOKENIZER.encode(text or "", add_special_tokens=False).ids + [1]
        parts = sorted(got[doc_id], key=lambda x: x[0])
        assert np.concatenate([x[1] for x in parts]).tolist() == want and {x[2] for x in parts} == {len(want)}
        assert [x[0] for x in parts] == np.cumsum([0] + [len(x[1]) for x in parts])[:-1].tolist()
    assert sorted(sequences) == list(range(len(sequences)))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist()
        size = sum(n for _, n in places)
        assert size == length or size < length and size & (size - 1) == 0


@pytest.mark.parametrize("stretch", [1 << 20, 100, 7])
def test_round_trip(spark, documents, stretch):
    rows = [(1, None, None, "a"), (2, "", None, None), (3, "one two three", None, "rare"), (4, "é" * 3000, None, "b")]
    rows += [(i, f"text {i} " * (i % 40), None, "a" if i % 3 else "b") for i in range(10, 120)]
    pieces = pack(documents(rows).repartition(5), RANKS, length=64, stretch=stretch).collect()
    check_round_trip(rows, pieces, 64)


def test_every_sequence_has_the_mixture(spark, documents):
    rows = [(i, "word " * 99, None, "a" if i % 4 else "b") for i in range(200)]  # 100 tokens each
    share = defaultdict(int)
    for p in pack(documents(rows).repartition(3), RANKS, length=256, stretch=3000).collect():
        share[p.sequence_id] += p.length * (p.doc_id % 4 == 0)
    assert all(62 <= n <= 66 for k, n in share.items() if k < 20_000 // 256)


def test_copies_and_empty_tables(spark, documents):
    assert sum(p.length for p in pack(documents([(1, "a b"), (1, "a b"), (None, "a b")]), RANKS).collect()) == 9
    assert pack(documents([]), RANKS).count() == 0
