"""Packed token-id matrices by best fit decreasing.

Documents longer than a row of the matrix are split without loss. The pieces are placed
longest first, each into the fullest row that still has room for it. A segment tree over the
possible amounts of room finds that row in a number of steps that does not grow with the
number of rows. Each Spark task packs its own rows of input, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.llm.tokens import token_ids

#: Tokens that a task gathers before it packs them.
GATHERED = 2_000_000


class RoomTree:
    """Open rows by the room they have left: a segment tree over 0 to ``width`` tokens."""

    def __init__(self, width: int):
        self.size = 1 << width.bit_length()
        self.open = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(width + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.open[node] += change
            node >>= 1

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """The row with the least room of at least ``need``, and its room; None if there is none."""
        node = need + self.size
        if not self.open[node]:
            while node & 1 or not self.open[node + 1]:  # up, until something lies to the right
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.size:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.size
        self._count(room, -1)
        return self.rows[room].pop(), room


def best_fit(lengths: list[int], width: int) -> list[list[int]]:
    """Rows of item numbers: items in decreasing length, each in the fullest row with room."""
    tree, rows = RoomTree(width), []
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = tree.take(lengths[item])
        if found is None:
            found = len(rows), width
            rows.append([])
        row, room = found
        rows[row].append(item)
        tree.put(row, room - lengths[item])
    return rows


def packed_matrices(
    documents: DataFrame,
    vocabulary: str,
    width: int = 2048,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Rows of the packed id matrix, ready for attention kernels that take segment lengths.

    ``sequence_id``; ``ids`` (``width`` unsigned little-endian 32-bit ids, padded at the end);
    ``positions`` (as many 32-bit positions, from 0 again in each segment); ``segment_ends``
    (cumulative lengths from 0; padding is not part of a segment); ``keys`` and ``starts`` (the
    document of each segment and how many of its tokens come before).

    Every document ends with ``end_id``; a null or empty text is that id alone. Repeated rows
    are packed as often as they come, null keys stay null, and no documents give no rows.
    """
    source = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    key_type = source.schema[0].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 33
        pieces: list[tuple] = []  # key, start, ids
        gathered, kind = 0, None

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal made, pieces, gathered
            packed = best_fit([len(ids) for *_, ids in pieces], width)
            waits: list[tuple] = []
            done = []
            for row in packed:
                # A row with much room left waits for the next pieces.
                if last or sum(len(pieces[i][2]) for i in row) >= 0.99 * width:
                    done.append(row)
                else:
                    waits += [pieces[i] for i in row]
            for at in range(0, len(done), 512):
                part = done[at : at + 512]
                ids = np.full((len(part), width), pad_id, "<u4")
                positions = np.zeros((len(part), width), "<u4")
                ends, keys, starts = [], [], []
                for r, row in enumerate(part):
                    end = [0]
                    for i in row:
                        piece, e = pieces[i][2], end[-1]
                        ids[r, e : e + len(piece)] = piece
                        positions[r, e : e + len(piece)] = np.arange(len(piece))
                        end.append(e + len(piece))
                    ends.append(end)
                    keys.append([pieces[i][0] for i in row])
                    starts.append([pieces[i][1] for i in row])
                numbers = range(made, made + len(part))
                made += len(part)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(numbers, pa.int64()),
                        pa.array([r.tobytes() for r in ids], pa.binary()),
                        pa.array([r.tobytes() for r in positions], pa.binary()),
                        pa.array(ends, pa.list_(pa.int32())),
                        pa.array(keys, pa.list_(kind)),
                        pa.array(starts, pa.list_(pa.int64())),
                    ],
                    ["sequence_id", "ids", "positions", "segment_ends", "keys", "starts"],
                )
            pieces, gathered = waits, sum(len(ids) for *_, ids in waits)

        for batch in batches:
            kind = batch.schema.field("key").type
            keys = batch.column("key").to_pylist()
            for at, texts in token_ids(batch.column("text"), vocabulary):
                for row, ids in enumerate(texts, at):
                    ids = np.append(ids, np.uint32(end_id))
                    pieces += [(keys[row], start, ids[start : start + width]) for start in range(0, len(ids), width)]
                    gathered += len(ids)
                if gathered >= GATHERED:
                    yield from rows(last=False)
        yield from rows(last=True)

    schema = f"sequence_id long, ids binary, positions binary, segment_ends array<int>, keys array<{key_type}>, starts array<long>"
    return source.mapInArrow(pack, schema)
