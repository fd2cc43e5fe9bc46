"""Array views of text batches: code points, words and hashes of spans.

Spark ships texts to Python tasks as Arrow batches. The operators that need more than SQL
expressions look at a whole slice of documents at once: one NumPy array of characters for
all texts, with the offset of each document in it. No loop touches single characters or words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters that separate words: space and the ASCII controls 0x09 to 0x0D.
WORD_BREAKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Text of a slice in bytes. A longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[list(WORD_BREAKS)] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: One random value for each byte value, so that a span's hash depends on all of its bytes.
_BYTE_VALUE = np.random.default_rng(20230401).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64.

    Kept for the usual slice size; a longer text gets its own, which are not kept.
    """
    global _powers
    if len(_powers[0]) >= n:
        return _powers[0][:n], _powers[1][:n]
    size = max(n, 2 * SLICE_BYTES)
    made = []
    for base in (_BASE, _INVERSE):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        made.append(np.multiply.accumulate(p))
    if size <= 2 * SLICE_BYTES:
        _powers = (made[0], made[1])
    return made[0][:n], made[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) ^ (h >> np.uint64(29))


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``[start, end)`` of an array of 64-bit values."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mixed((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def byte_span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """:func:`span_hashes` over the values of bytes, for spans in ascending order that hold a byte or more.

    Works through the bytes part by part, so that a very long text needs no 64-bit number for each of its bytes.
    """
    up, down = powers(min(len(data), SLICE_BYTES) + 1)
    sums, back = np.zeros((2, len(start)), np.uint64)
    before = np.uint64(0)
    for a in range(0, len(data), SLICE_BYTES):
        values = byte_values(data[a : a + SLICE_BYTES])
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=total[1:])
        total = total * np.uint64(pow(int(_BASE), a, 1 << 64)) + before
        before = total[-1]
        i, j = np.searchsorted(start, [a, a + len(values)])
        sums[i:j] -= total[start[i:j] - a]
        back[i:j] = down[start[i:j] - a] * np.uint64(pow(int(_INVERSE), a, 1 << 64))
        i, j = np.searchsorted(end, [a, a + len(values)], "right")
        sums[i:j] += total[end[i:j] - a]
    return mixed(sums * back + (end - start).astype(np.uint64))


def counts_within(kind: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many bytes of each span are of a kind, given for each byte value. Spans are in ascending order."""
    out = np.zeros(len(start), np.int64)
    before = 0
    for a in range(0, len(data), SLICE_BYTES):
        total = np.cumsum(kind[data[a : a + SLICE_BYTES]], dtype=np.int32)
        i, j = np.searchsorted(start, [a, a + len(total)], "right")
        out[i:j] -= total[start[i:j] - a - 1].astype(np.int64) + before
        i, j = np.searchsorted(end, [a, a + len(total)], "right")
        out[i:j] += total[end[i:j] - a - 1].astype(np.int64) + before
        before += int(total[-1])
    return out


def slices(texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``size`` bytes of text, or of a single longer text."""
    n = len(texts)
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < n:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield at, to
        at = to


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offsets of each text; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def as_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in a row, and the offsets of each text; null counts as empty."""
    data, offsets = as_bytes(texts)
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    heads = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=heads[1:])
    return points, heads[offsets]


def word_spans(
    data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _IS_BREAK
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte spans of the words of every text, and the first word of each text (plus the end).

    ``breaks`` tells for each byte value whether it separates words.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    starts_here = inside[1:-1] & ~inside[:-2]
    ends_here = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    starts_here[cuts] = inside[1:-1][cuts]  # two texts never share a word
    ends_here[cuts - 1] = inside[1:-1][cuts - 1]
    start, end = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    return start, end, np.searchsorted(start, offsets)


def byte_values(data: np.ndarray) -> np.ndarray:
    """The hash value of each byte."""
    return _BYTE_VALUE[data]


def window_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within each text, and the word each run starts at."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * _BASE + words[k : k + n]
    # Of the runs that start in a text, the last width - 1 would reach into the next one.
    left = np.repeat(first[1:], np.diff(first))[:n] - np.arange(n)
    at = np.flatnonzero(left >= width)
    return mixed(total[at]), at
