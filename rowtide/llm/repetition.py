"""Quality rules on repetition: how much of a text, and how long a part of it, occurs in it more than once.

The repeats come from a suffix array over the words of each text.  Suffixes
with a common prefix are neighbours there, so the longest common prefix with
either neighbour is the longest repeat that starts at a word; these are the
maximal repeated word sequences of the text's longest-common-prefix intervals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide.llm.text import filter_texts, map_texts, mix, utf8, word_hashes, words

#: A repeat has this many words at least; shorter ones are common in ordinary text.
MIN_REPEAT_WORDS = 10
#: A text is rejected if repeats cover more than this share of its words ...
MAX_COVERED = 0.3
#: ... or one repeat has more words than this.
MAX_LONGEST_WORDS = 200

MIN_WORDS = 50
MAX_REPEATED_TRIGRAM_PERCENT = 50

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def longest_repeats(keys: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest word sequence from there that the same text has elsewhere too.

    ``keys`` are word hashes that differ between texts, ``stop`` the end of
    each word's text.  Suffixes are sorted by their first 1, 2, 4, ... words;
    those that are already unique keep their place and are not sorted again.
    """
    n = len(keys)
    order = np.argsort(keys, kind="stable")
    new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]]) if n else np.empty(0, bool)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, length = [rank], 1
    while True:
        size = np.bincount(rank, minlength=n)
        open_ = np.flatnonzero(size[rank] > 1)
        if not len(open_):
            break
        beyond = open_ + length
        next_ = np.where(beyond < stop[open_], rank[np.minimum(beyond, n - 1)] + 1, 0)
        by = np.lexsort((next_, rank[open_]))
        open_, next_ = open_[by], next_[by]
        group = rank[open_]
        at = np.arange(len(open_))
        begins = np.concatenate([[True], group[1:] != group[:-1]])
        parts = begins | np.concatenate([[True], next_[1:] != next_[:-1]])
        rank = rank.copy()
        rank[open_] = group + np.maximum.accumulate(np.where(parts, at, 0)) - np.maximum.accumulate(np.where(begins, at, 0))
        levels.append(rank)
        length *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    a, b = suffixes[:-1], suffixes[1:]
    near = np.flatnonzero(levels[0][a] == levels[0][b])
    a, b = a[near], b[near]
    common = np.zeros(len(near), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        inside = (x < stop[a]) & (y < stop[b])
        same = inside & (levels[k][np.minimum(x, n - 1)] == levels[k][np.minimum(y, n - 1)])
        common += same * (1 << k)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def _covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeat of at least ``least`` words."""
    change = np.zeros(len(longest) + 1, np.int64)
    at = np.flatnonzero(longest >= least)
    np.add.at(change, at, 1)
    np.add.at(change, at + longest[at], -1)
    return np.cumsum(change[:-1]) > 0


def _in_trigram_repeats(longest: np.ndarray) -> np.ndarray:
    return _covered(np.where(longest >= 3, 3, 0), 3)


def text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts for each text; see ``repetition_rules``."""
    data, offsets = utf8(column)
    found = words(data, offsets)
    n = np.diff(found.first)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[found.start] += 1
    inside[found.end] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    doc = found.doc

    def total(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])

    keys = mix(word_hashes(data, found) ^ mix(doc.astype(np.uint64) + np.uint64(1)))
    longest = longest_repeats(keys, found.first[1:][doc])
    raw = data.tobytes()
    copies = np.zeros(len(column), np.int64)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        lines = [line for line in raw[a:b].split(b"\n") if line.strip()]
        copies[i] = len(lines) - len(set(lines))
    most = np.zeros(len(column), np.int64)
    np.maximum.at(most, doc, longest)
    return {"n_words": n, "word_chars": total(inside & ((data & 0xC0) != 0x80), offsets),
            "n_symbols": total(SYMBOLS[data], offsets), "n_dup_lines": copies,
            "n_repeat_words": total(_in_trigram_repeats(longest), found.first),
            "n_covered_words": total(_covered(longest, MIN_REPEAT_WORDS), found.first), "longest_repeat": most}


def verdicts(s: dict[str, np.ndarray], max_covered: float, max_longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Which texts fail the limits on length and repeated threes, and which pass all rules."""
    failed = (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED_TRIGRAM_PERCENT * s["n_words"])
    return failed, ~failed & (s["n_covered_words"] <= max_covered * s["n_words"]) & (s["longest_repeat"] <= max_longest)


def passing(df: DataFrame, text: str = "text", max_covered: float = MAX_COVERED, max_longest: int = MAX_LONGEST_WORDS) -> DataFrame:
    """The rows of ``df`` whose text passes all rules."""
    return filter_texts(df, text, lambda column: verdicts(text_statistics(column), max_covered, max_longest)[1])


def repetition_rules(df: DataFrame, id: str = "doc_id", text: str = "text", max_covered: float = MAX_COVERED,
                     max_longest: int = MAX_LONGEST_WORDS) -> DataFrame:
    """Word counts of every text and whether it is kept.

    Columns: ``id``; n_words; word_chars, the characters in words; n_symbols,
    the characters #*$%&|<>; n_dup_lines, lines with a word that equal an
    earlier line; n_repeat_words, words in sequences of three that occur again;
    n_covered_words, words in repeats of ten and more; longest_repeat, in
    words; base_failed, true for fewer than 50 words or more than half of them
    in repeated threes; kept, false if base_failed or if repeats cover too
    much or one is too long.  Null and empty texts have zero counts and are
    not kept.  Copies of a row each get a row.
    """
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat"]

    def judged(batch: pa.RecordBatch) -> pa.RecordBatch:
        s = text_statistics(batch.column(1))
        failed, kept = verdicts(s, max_covered, max_longest)
        return pa.record_batch([batch.column(0), *[pa.array(s[c]) for c in columns], pa.array(failed), pa.array(kept)],
                               names=["id", *columns, "base_failed", "kept"])

    out = map_texts(df.select(df[id].alias("id"), df[text].alias("text")), "text", judged,
                    f"id {df.schema[id].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in columns)
                    + ", base_failed boolean, kept boolean")
    return out.withColumnRenamed("id", id)
