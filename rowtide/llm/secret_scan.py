"""Finding secrets in texts, with proof of structure for encoded keys and signed tokens.

Assignments, access key ids and long hexadecimal runs are reported by their
form.  Private keys and signed tokens are reported only if they decode: a key
must be a complete DER or OpenSSH structure whose nested lengths add up, a
token must have a JSON header that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.llm.text import map_texts

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "token")
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
# JSON and other quoted strings write line ends as backslashes and letters.
# Lines may be indented, as in YAML.
_LINE_END = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)[ \t]*")
# A DER sequence starts with byte 0x30, so its base64 starts with M and a letter up to P; an OpenSSH key with its name.
# Encoded once more, as cluster secrets are, a key starts with the base64 of the five dashes and BEGIN.
_BASE64_KEY = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\n))(?:M[A-P]|b3BlbnNzaC1rZXktdjE|LS0tLS1CRUdJTi)[A-Za-z0-9+/]{20,}"
                         rf"(?:(?:{_LINE_END.pattern})[A-Za-z0-9+/]+)*={{0,2}}")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30(?:[0-9A-Fa-f]{2}){30,}(?![0-9A-Fa-f])")
# The base64 of {" and of { followed by white space.
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(?:ey|ew)[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]*")

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))


class Span(NamedTuple):
    """A secret's kind and its place in code points, end exclusive."""

    kind: str
    start: int
    end: int


def _der(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) items that fill ``data`` exactly, or None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size = int.from_bytes(data[at:at + width], "big")
            at += width
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def _is_private_der(data: bytes) -> bool:
    outer = _der(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30 or not (parts := _der(outer[0][1])):
        return False
    tags = [tag for tag, _ in parts]
    if tags[0] == 0x30 and tags[1:] == [0x04]:  # encrypted: algorithm, data
        return bool((algorithm := _der(parts[0][1])) and algorithm[0][0] == 0x06)
    if tags[0] != 0x02 or len(parts[0][1]) != 1:  # all others start with a one-byte version
        return False
    if tags[1:3] == [0x30, 0x04]:  # any algorithm: its name, then the key
        return bool((algorithm := _der(parts[1][1])) and algorithm[0][0] == 0x06)
    return tags[1:2] == [0x04] or len(tags) in (6, 9) and set(tags) == {0x02}  # elliptic curve, DSA, RSA


def _is_openssh(data: bytes) -> bool:
    """The container's name, then cipher, key derivation and its options, key count, and that many public keys."""
    name = b"openssh-key-v1\0"
    if not data.startswith(name):
        return False
    at, fields = len(name), 0
    while at + 4 <= len(data):
        size = int.from_bytes(data[at:at + 4], "big")
        at += 4
        if fields == 3:  # the number of keys has no content
            fields += 1
            continue
        if at + size > len(data):
            return False
        at += size
        fields += 1
    return at == len(data) and fields >= 6


def _decoded(text: str, url: bool = False) -> bytes | None:
    text = "".join(text.split()).rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), b"-_" if url else None, validate=True)
    except (binascii.Error, ValueError):
        return None


def _holds_key(data: bytes) -> bool:
    if data.startswith(b"-----BEGIN"):
        return any(s.kind == "key" for s in _candidates(data.decode("latin-1")))
    return _is_private_der(data) or _is_openssh(data)


def _key_ends(text: str) -> Iterator[int]:
    """Where a key that starts a run of base64 lines may end; the last lines can be other text."""
    ends = [m.start() for m in _LINE_END.finditer(text)]
    head = _decoded(text[:8])
    if head and head[0] == 0x30 and 0x81 <= head[1] <= 0x84:  # a DER structure tells its own length
        size = 2 + (head[1] & 0x7F) + int.from_bytes(head[2:2 + (head[1] & 0x7F)], "big")
        left = -(-size * 4 // 3)
        for start, end in zip([0, *(m.end() for m in _LINE_END.finditer(text))], [*ends, len(text)]):
            if left <= end - start:
                yield start + left + len(text[start + left:end]) - len(text[start + left:end].lstrip("="))
                break
            left -= end - start
    yield from (len(text), *ends[-1:], *ends[:1])


def _is_token(text: str) -> bool:
    try:
        header = json.loads(_decoded(text.split(".")[0], url=True) or b"")
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _candidates(text: str) -> Iterator[Span]:
    for m in _ASSIGN.finditer(text):
        if m.end(1) - m.start(1) >= 12:
            yield Span("assign", *m.span())
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for m in pattern.finditer(text):
            yield Span(kind, *m.span())
    for m in _BASE64_KEY.finditer(text):
        for end in dict.fromkeys(_key_ends(m[0])):
            data = _decoded(_LINE_END.sub("", m[0][:end]))
            if data and _holds_key(data):
                yield Span("key", m.start(), m.start() + end)
                break
    for m in _HEX_KEY.finditer(text):
        if _is_private_der(bytes.fromhex(m[0])):
            yield Span("key", *m.span())
    for m in _TOKEN.finditer(text):
        if _is_token(m[0]):
            yield Span("token", *m.span())


def find_secrets(text: str | None) -> list[Span]:
    """All secrets of a text by start, then kind; spans of different kinds may overlap."""
    return sorted(_candidates(text or ""), key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def scan_secrets(df: DataFrame, text: str = "text", out: str = "secrets", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``out``, an array of (kind, start, end).

    A null or empty text has an empty array.  Copies of a row each get a row.
    """
    def scanned(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [[s._asdict() for s in find_secrets(x)] for x in batch.column(0).to_pylist()]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.record_batch([*batch.columns[1:], pa.array(found, kind)], names=[*batch.schema.names[1:], "found"])

    names = [f"kept{i}" for i in range(len(keep))]
    schema = T.StructType([*(T.StructField(n, df.schema[k].dataType) for n, k in zip(names, keep)), T.StructField("found", SPANS)])
    rows = df.select(df[text].alias("text"), *(df[k].alias(n) for k, n in zip(keep, names)))
    return map_texts(rows, "text", scanned, schema).toDF(*keep, out)


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with each secret, or run of overlapping ones, replaced by ``mark``."""
    if text is None:
        return None
    parts, at = [], 0
    for span in find_secrets(text):
        if span.start >= at:
            parts += [text[at:span.start], mark]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


def redact_secrets(df: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``df`` with the secrets in column ``text`` replaced by ``mark``; a null text stays null."""
    def cleaned(batch: pa.RecordBatch) -> pa.RecordBatch:
        at = batch.schema.get_field_index("_text")
        column = pa.array([redact(x, mark) for x in batch.column(at).to_pylist()], batch.schema.field(at).type)
        return batch.set_column(at, batch.schema.field(at), column)

    names = [f"column{i}" if c != text else "_text" for i, c in enumerate(df.columns)]
    renamed = df.toDF(*names)
    return map_texts(renamed, "_text", cleaned, renamed.schema).toDF(*df.columns)


def span_list(spans: str, kinds: tuple[str, ...] = KINDS):
    """Column: the spans of the given kinds as kind:start:end, comma-joined."""
    return F.array_join(F.transform(F.filter(spans, lambda s: s["kind"].isin(*kinds)),
                                    lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
