"""Find secrets in texts: by pattern, and by decoding what looks like an encoded key or token.

Patterns alone either miss keys without a telling name or report every long identifier. So runs
of base64 or hexadecimal characters are decoded and read as what they might be: the nested
lengths of a DER private key have to add up, an OpenSSH key has to list its fields, and a
signed token needs a header that names its algorithm. Only what holds is reported.
"""

from __future__ import annotations

import base64
import json
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds found by pattern, then kinds found by structure, in the order in which equal starts are listed.
PATTERN_KINDS = ("assign", "access", "hex")
STRUCTURE_KINDS = ("der_key", "openssh_key", "signed_token")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Where base64 may start that holds a private key; shorter runs hold none. The letter of an escaped line break is no part of it.
_KEY_START = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?=M|b3BlbnNzaC1rZXk)[A-Za-z0-9+/]{40}")
#: The rest of a line of base64, or the next line. Line breaks may be escaped, also more than once, and lines indented.
_LINE = re.compile(r"(?:[ \t]*(?:\r?\n|(?:\\+r)?\\+n)(?:[ \t]|\\+t)*)?([A-Za-z0-9+/]+)")
_ANY_HEX = re.compile(r"(?:[0-9a-fA-F]{2}){32,}")
_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

SEQUENCE, INTEGER, OCTETS, OBJECT_ID = 0x30, 0x02, 0x04, 0x06
#: Bytes that the cipher, the key derivation and its options of an OpenSSH key take at most, each.
OPENSSH_FIELD = 1024


def _der(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag and bounds of the DER value at a place, if its length fits."""
    if at + 2 > end:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size & 0x80:
        n = size & 0x7F
        if not 1 <= n <= 4 or at + n > end or data[at] == 0:
            return None
        size, at = int.from_bytes(data[at : at + n]), at + n
    return (tag, at, at + size) if at + size <= end else None


def _parts(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """All values that fill a range, or None if they don't fill it exactly."""
    found = []
    while at < end:
        part = _der(data, at, end)
        if part is None:
            return None
        found.append(part)
        at = part[2]
    return found


def is_der_key(data: bytes) -> bool:
    """A private key by PKCS #1, PKCS #8 or SEC 1 whose nested lengths add up."""
    outer = _der(data, 0, len(data))
    if outer is None or outer[0] != SEQUENCE or outer[2] != len(data):
        return False
    parts = _parts(data, *outer[1:])
    if not parts or len(parts) < 3 or parts[0][0] != INTEGER or parts[0][2] - parts[0][1] != 1:
        return False
    tags = [tag for tag, *_ in parts]
    if tags[1] == SEQUENCE and tags[2] == OCTETS:  # PKCS #8 names its algorithm
        inner = _parts(data, *parts[1][1:])
        return bool(inner) and inner[0][0] == OBJECT_ID
    if tags[1] == OCTETS:  # SEC 1: version 1 and a private number
        return data[parts[0][1]] == 1 and parts[1][2] - parts[1][1] >= 20
    return len(tags) >= 9 and all(tag == INTEGER for tag in tags[:9])  # PKCS #1


def is_openssh_key(data: bytes) -> bool:
    """An OpenSSH private key: its mark, then fields with 4-byte lengths that stay inside."""
    at = _openssh_fields(data)
    return at is not None and at + 4 <= len(data) and int.from_bytes(data[at : at + 4]) >= 1


def _after_fields(data: bytes, at: int, n: int) -> int | None:
    """The place after ``n`` fields with 4-byte lengths, if these are there."""
    for _ in range(n):
        if at + 4 > len(data):
            return None
        at += 4 + int.from_bytes(data[at : at + 4])
    return at


def _openssh_fields(data: bytes) -> int | None:
    """The place after the mark, cipher, key derivation and its options, none of which is long."""
    mark = b"openssh-key-v1\0"
    at = len(mark)
    for _ in range(3) if data.startswith(mark) else ():
        after = _after_fields(data, at, 1)
        if after is None or after - at > 4 + OPENSSH_FIELD:
            return None
        at = after
    return at if data.startswith(mark) else None


def _openssh_end(data: bytes) -> int | None:
    """The place after the OpenSSH key that data starts with, if it is all there."""
    at = _openssh_fields(data)
    if at is None or at + 4 > len(data):
        return None
    keys = int.from_bytes(data[at : at + 4])  # public keys, then one field with the private ones
    end = _after_fields(data, at + 4, min(keys, len(data)) + 1)
    return end if end is not None and end <= len(data) else None


def is_signed_token(token: str) -> bool:
    """A JSON Web Token: its header is an object that names an algorithm, its claims are an object."""
    try:
        header, claims = (
            json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4))) for part in token.split(".")[:2]
        )
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def _key_kind(data: bytes) -> str | None:
    return "der_key" if is_der_key(data) else "openssh_key" if is_openssh_key(data) else None


def _base64(text: str, at: int, most: float = math.inf) -> tuple[bytes, int]:
    """Up to ``most`` characters of base64 from a place on, over several lines: their bytes and their end."""
    pieces, n = [], 0
    while n < most and (line := _LINE.match(text, at)):
        piece = line[1] if n + len(line[1]) <= most else line[1][: int(most) - n]
        pieces.append(piece)
        n += len(piece)
        at = line.start(1) + len(piece)
    run = "".join(pieces)[: n - (n % 4 == 1)]  # one character alone is no byte
    while n % 4 and text.startswith("=", at):
        n, at = n + 1, at + 1
    return base64.b64decode(run + "=" * (-len(run) % 4)), at


def _encoded_key(text: str, start: int) -> tuple[str, int] | None:
    """Kind of the key whose base64 starts at a place, and where it ends by its own lengths."""
    head = base64.b64decode(text[start : start + 40])
    if head[0] == SEQUENCE:
        outer = _der(head, 0, 1 << 40)  # may end after these bytes
        version = outer and _der(head, outer[1], len(head))
        if not version or version[0] != INTEGER or version[2] - version[1] != 1:
            return None  # spares reading on
        size = outer[2]
    else:
        most = 8 * OPENSSH_FIELD
        data, _ = _base64(text, start, most)
        if not is_openssh_key(data):
            return None
        while (size := _openssh_end(data)) is None and len(data) >= most * 3 // 4:
            most *= 4
            data, _ = _base64(text, start, most)
        size = size or len(data)  # a key that is cut off or damaged reaches up to the end
    data, end = _base64(text, start, -(-size * 4 // 3))
    kind = _key_kind(data)
    return (kind, end) if kind else None


def structured_secrets(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of encoded keys and signed tokens."""
    found = [(m.start(), "signed_token", m.end()) for m in _TOKEN.finditer(text) if is_signed_token(m[0])]
    end = 0
    for m in _KEY_START.finditer(text):
        if m.start() >= end and (key := _encoded_key(text, m.start())):
            kind, end = key
            found.append((m.start(), kind, end))
    for m in _ANY_HEX.finditer(text):
        if m[0][:2] == "30" or m[0][:14].lower() == "6f70656e737368":
            if kind := _key_kind(bytes.fromhex(m[0])):
                found.append((m.start(), kind, m.end()))
    return found


def pattern_secrets(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of what the patterns find, leftmost first and without overlaps in a kind."""
    found = [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text)]
    return found + [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]


def all_secrets(text: str) -> list[tuple[int, str, int]]:
    """All secrets of a text by start, then kind."""
    order = {kind: i for i, kind in enumerate((*PATTERN_KINDS, *STRUCTURE_KINDS))}
    return sorted({*pattern_secrets(text), *structured_secrets(text)}, key=lambda s: (s[0], order[s[1]], s[2]))


def scan_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with ``spans``: an array of (kind, start, end) in code points, by start.

    Whole texts are searched. A null or empty text has no spans. Repeated rows and null keys are
    treated like any other, other columns are ignored, and no documents give no rows.
    """
    source = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    key_type = source.schema[0].dataType.simpleString()
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[(kind, a, z) for a, kind, z in all_secrets(t.as_py() or "")] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, spans)], [key, "spans"])

    return source.mapInArrow(scan, f"`{key}` {key_type}, spans array<struct<kind:string,start:long,end:long>>")


def redact_secrets(documents: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """The same rows and columns, with every secret in ``text`` replaced; overlapping ones get one mask."""
    place = documents.columns.index(text)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = []
            for value in batch.column(place):
                t = value.as_py()
                parts, at = [], 0
                for start, _, end in all_secrets(t or ""):
                    if start >= at:
                        parts += [t[at:start], mask]
                    at = max(at, end)
                clean.append("".join([*parts, t[at:]]) if parts else t)
            yield batch.set_column(place, batch.schema.field(place), pa.array(clean, batch.column(place).type))

    return documents.mapInArrow(redact, documents.schema)
