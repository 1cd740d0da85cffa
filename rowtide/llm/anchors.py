"""Choosing places in texts so that equal passages of different texts have the same places chosen.

In every window of consecutive words the run of ``ANCHOR_WORDS`` words with
the smallest hash is the window's anchor.  Equal windows have equal anchors
at the same distance, and neighbouring windows mostly share theirs, so one
place stands for many windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rowtide.llm.text import Words, range_hashes, utf8, word_hashes, words

ANCHOR_WORDS = 16


class Passages(NamedTuple):
    """Runs of windows with the same anchor: the text, its words start to end, the anchor's hash and the passage's."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def anchored_passages(found: Words, hashes: np.ndarray, window: int, size: int = ANCHOR_WORDS) -> Passages:
    """All windows of each text, grouped by their anchor, in order; start and end count words within the text."""
    n = len(hashes)
    at = np.arange(max(0, n - size + 1))
    values = range_hashes(hashes, at, at + size)
    # The leftmost smallest hash among the first 1, 2, 4, ... from each word on, then among all of a window's.
    span, best = 1, at
    wide = window - size + 1
    while 2 * span <= wide:
        best = _lower(values, best[:len(best) - span], best[span:])
        span *= 2
    if wide > span and len(best):
        best = _lower(values, best[:max(0, len(best) - (wide - span))], best[wide - span:])
    doc = found.doc
    begin = np.arange(max(0, n - window + 1))
    best = best[:len(begin)]
    inside = doc[begin] == doc[begin + window - 1] if len(begin) else np.empty(0, bool)
    begin, best = begin[inside], best[inside]
    new = np.flatnonzero(np.concatenate([[True], (best[1:] != best[:-1]) | (begin[1:] != begin[:-1] + 1)])) if len(begin) else at[:0]
    last = np.concatenate([new[1:], [len(begin)]])[:len(new)] - 1
    start, end = begin[new], begin[last] + window
    text = doc[start]
    return Passages(text, start - found.first[text], end - found.first[text], values[best[new]], range_hashes(hashes, start, end))


def _lower(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.where(values[right] < values[left], right, left)


def passages(column: pa.Array, window: int) -> Passages:
    data, offsets = utf8(column)
    found = words(data, offsets)
    return anchored_passages(found, word_hashes(data, found), window)
