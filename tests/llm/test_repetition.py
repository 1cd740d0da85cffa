import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.repetition import repetition_rules, text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    text = text or ""
    w = WORD.findall(text)
    threes = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    again = {i + k for i in range(len(w) - 2) if threes[tuple(w[i:i + 3])] > 1 for k in range(3)}
    longest, covered = 0, set()
    for i in range(len(w)):
        for j in range(len(w)):
            n = 0
            while i != j and max(i, j) + n < len(w) and w[i + n] == w[j + n]:
                n += 1
            longest = max(longest, n)
            covered |= set(range(i, i + n)) if n >= 10 else set()
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return {"n_words": len(w), "word_chars": sum(map(len, w)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(again), "n_covered_words": len(covered),
            "longest_repeat": longest}


@settings(max_examples=150, deadline=None)
@given(st.lists(st.none() | st.text(alphabet="ab é\xa0#\n", max_size=90), max_size=6))
def test_counts_equal_brute_force(texts):
    texts.append("a b c d e f g h i j k l " * 3)
    got = text_statistics(pa.array(texts, pa.string()))
    assert [{k: int(v[i]) for k, v in got.items()} for i in range(len(texts))] == [brute_force(t) for t in texts]


def test_verdicts(spark, documents):
    plain = " ".join(f"w{i}" for i in range(100))
    rows = [(1, None), (2, ""), (3, "w " * 49), (4, "w " * 60), (5, plain), (5, plain),
            (6, plain + " " + " ".join(f"w{i}" for i in range(24))),  # 48 of 124 words lie in a repeat
            (7, " ".join(f"w{i}" for i in range(200_000)))]
    got = sorted((r.doc_id, r.base_failed, r.kept) for r in repetition_rules(documents(rows)).collect())
    assert got == [(1, True, False), (2, True, False), (3, True, False), (4, True, False), (5, False, True),
                   (5, False, True), (6, False, False), (7, False, True)]
    assert repetition_rules(documents([])).count() == 0
