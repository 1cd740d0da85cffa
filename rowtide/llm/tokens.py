"""Tokenizing texts with a public byte-level vocabulary, given as a file of ranks."""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from typing import NamedTuple

import tiktoken
from pyspark.sql import SparkSession

END_OF_TEXT = "<|endoftext|>"

#: How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A run of so much white space (as the pattern above has it) is encoded apart.
LONG_RUN_CHARACTERS = 10_000
LONG_RUN = re.compile(rf"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONG_RUN_CHARACTERS},}}")


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The content of a rank file; the tasks get it from the driver and need not reach the file."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


class Tokenizer(NamedTuple):
    """The encoding of a vocabulary, and one that takes a whole text as one piece."""

    split: tiktoken.Encoding
    unsplit: tiktoken.Encoding


@lru_cache(2)
def tokenizer(ranks: bytes) -> Tokenizer:
    """The tokenizer of a rank file.

    Vocabularies of this kind have one special token more than the file lists,
    right after the others.
    """
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    special = {END_OF_TEXT: max(merges.values()) + 1}
    return Tokenizer(tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=special),
                     tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=merges, special_tokens={}))


def token_ids(tokenizer: Tokenizer, text: str) -> list[int]:
    """The ids of a text; where it holds the special token's string, that is one token.

    The split pattern can't take very long runs of white space.  Such a run is
    one piece up to its last character, which belongs to what follows, so it
    is encoded apart.
    """
    split, unsplit = tokenizer
    if len(text) < LONG_RUN_CHARACTERS or LONG_RUN.search(text) is None:
        return split.encode(text, allowed_special="all") if END_OF_TEXT in text else split.encode_ordinary(text)
    ids: list[int] = []
    for i, part in enumerate(text.split(END_OF_TEXT)):
        if i:
            ids.append(split.eot_token)
        at = 0
        for run in LONG_RUN.finditer(part):
            end = run.end() - (run.end() < len(part))
            ids += split.encode_ordinary(part[at:run.start()])
            ids += unsplit.encode_ordinary(part[run.start():end])
            at = end
        ids += split.encode_ordinary(part[at:])
    return ids
