"""Compress vectors to short codes with exact integer arithmetic.

Vectors are scaled to integers and cut into equal parts. Each part position has a codebook, fitted in
rounds of assigning parts to their nearest entry and moving entries to the mean of their parts. A
vector's code is the entry number of each part.

Distances come from matrix products. Integers are split into a high and a low limb, small enough for
sums of their products to stay below 2**53, where floating point is exact. So the fast routines for
matrices of floats give exact integers, and the codes are the same on any machine and in any
order of rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.session import cut_lineage

#: Tasks that add up the sums of all others before these reach the driver.
ADDERS = 16


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of all rows of ``a`` with all rows of ``b``, both matrices of 64-bit integers."""
    bits = (53 - max(a.shape[1] - 1, 0).bit_length()) // 2

    def limbs(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        high = x >> bits
        return high.astype(np.float64), (x - (high << bits)).astype(np.float64)

    (a1, a0), (b1, b0) = limbs(a), limbs(b.T)
    top, low = (a1 @ b1).astype(np.int64), (a0 @ b0).astype(np.int64)
    cross = (a1 @ b0).astype(np.int64) + (a0 @ b1).astype(np.int64)
    return (top << 2 * bits) + (cross << bits) + low


def largest_component(width: int) -> int:
    """Highest integer component for which squared distances of ``width`` components fit into 64 bits."""
    return math.isqrt((2**63 - 1) // (4 * max(width, 1)))


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first one of several, and its squared distance."""
    away = (entries * entries).sum(1) - 2 * exact_products(parts, entries)
    best = away.argmin(1)
    return best, away[np.arange(len(parts)), best] + (parts * parts).sum(1)


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, number]`` are integer vectors; ``scale`` is what a component of 1 became."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Hex digest of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def integer_vectors(vectors: DataFrame, scale: int, key: str, vector: str, label: str | None) -> DataFrame:
    """``key``, ``label`` and ``units`` (64-bit integers) of each vector whose components are all finite numbers."""
    group = F.col(label) if label else F.lit(None).cast("int")
    rows = vectors.select(F.col(key).alias("key"), group.alias("label"), F.col(vector).cast("array<double>").alias("units"))

    def floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.greater(pc.fill_null(pc.list_value_length(batch.column("units")), 0), 0))
            ends = np.cumsum(pc.list_value_length(batch.column("units")).to_numpy())
            flat = pc.list_flatten(batch.column("units")).to_numpy(zero_copy_only=False)  # null becomes NaN
            good = np.logical_and.reduceat(np.isfinite(flat), np.append(0, ends[:-1])) if len(ends) else np.zeros(0, bool)
            begins = ends - pc.list_value_length(batch.column("units")).to_numpy()
            units = [_whole(flat[a:z], scale) for a, z in zip(begins[good], ends[good])]
            kept = batch.filter(pa.array(good))
            yield pa.RecordBatch.from_arrays([kept.column("key"), kept.column("label"), pa.array(units, pa.binary())], ["key", "label", "units"])

    kinds = [rows.schema[c].dataType.simpleString() for c in ("key", "label")]
    return rows.mapInArrow(floors, f"key {kinds[0]}, label {kinds[1]}, units binary")


def _whole(components: np.ndarray, scale: int) -> bytes:
    scaled = np.floor(components * scale)
    if np.abs(scaled).max() > largest_component(len(scaled)):
        raise OverflowError(f"a component is too large for exact distances at a scale of {scale}")
    return scaled.astype("<i8").tobytes()


def _parts(units: pa.Array, parts: int) -> np.ndarray:
    """``[part, vector, component]`` of a column of vectors."""
    flat = np.frombuffer(b"".join(units.to_pylist()), "<i8")
    return flat.reshape(len(units), parts, -1).swapaxes(0, 1)


def _sums(rows: DataFrame, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, the sum of the parts that are nearest to it, and their number.

    Each task sends one row. A few tasks add these up, so the driver gets a fixed number of small ones.
    """
    parts, n, width = entries.shape
    shape = (parts, n, width + 1)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            if not len(batch):
                continue
            for part, values in enumerate(_parts(batch.column("units"), parts)):
                best, _ = nearest(values, entries[part])
                order = np.argsort(best, kind="stable")
                used, begin = np.unique(best[order], return_index=True)
                total[part, used, :width] += np.add.reduceat(values[order], begin)
                total[part, :, width] += np.bincount(best, minlength=n)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            for value in batch.column("total"):
                total += np.frombuffer(value.as_buffer(), np.int64).reshape(shape)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    few = rows.select("units").mapInArrow(own, "total binary").repartition(ADDERS).mapInArrow(added, "total binary")
    total = sum((np.frombuffer(r.total, np.int64).reshape(shape) for r in few.collect()), np.zeros(shape, np.int64))
    return total[..., :width], total[..., width]


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = None,
) -> tuple[DataFrame, Codebooks | None]:
    """``key``, ``label``, ``code`` and ``error`` of each vector, and the codebooks.

    ``code`` has two hex digits for each part; ``error`` is the squared distance between the scaled
    vector and its entries. Components are multiplied by ``scale`` and rounded down.
    Codebooks start as the vectors with the lowest keys, null last; repeated keys are taken in the order of their
    vectors. An entry that no part is nearest to stays as it is.

    Vectors that are null or empty, or hold nulls, NaN or infinities, are left out, and so are those whose length
    isn't that of the first one. Repeated rows each count. Other columns are ignored. Without usable
    vectors there are no rows, and no codebooks. ``label`` names a column to keep; otherwise it is null.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hex digits for each part, so there can be 1 to 256 entries")
    rows = cut_lineage(integer_vectors(vectors, scale, key, vector, label))
    kinds = [rows.schema[c].dataType.simpleString() for c in ("key", "label")]
    schema = f"`{key}` {kinds[0]}, label {kinds[1]}, code string, error long"
    order = [F.col("key").asc_nulls_last(), F.col("units")]
    lowest = rows.orderBy(*order).first()
    if lowest is None:
        return rows.sparkSession.createDataFrame([], schema), None
    if len(lowest.units) // 8 % parts:
        raise ValueError(f"vectors of {len(lowest.units) // 8} components can't be cut into {parts} equal parts")
    rows = rows.where(F.octet_length("units") == len(lowest.units))
    first = rows.orderBy(*order).limit(entries).collect()
    books = _parts(pa.array([r.units for r in first]), parts).copy()
    for _ in range(rounds):
        sums, counts = _sums(rows, books)
        books = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            numbers, errors = zip(*(nearest(values, books[p]) for p, values in enumerate(_parts(batch.column("units"), parts))))
            code = [row.tobytes().hex() for row in np.stack(numbers, 1).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("label"), pa.array(code), pa.array(sum(errors))], [key, "label", "code", "error"]
            )

    return rows.mapInArrow(coded, schema), Codebooks(books, scale)


def approximate(code: str, books: Codebooks) -> np.ndarray:
    """The vector that a code stands for."""
    return books.entries[np.arange(len(books.entries)), list(bytes.fromhex(code))].ravel() / books.scale
