"""Find rows by key without moving those that surely don't match.

A join of documents with a long list of keys shuffles every text. Most texts often aren't on the list. A
table of bits, of fixed size, tells them apart first: a key sets one bit, and a row whose bit isn't set has
no such key. Only the others need an exact join. With more keys than bits the table says less, so more
rows are moved, but the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The table has at most this many rows of 64 bits, and so it can be sent to every executor.
WORDS = 1 << 20


def marked(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """``rows`` with ``_may``: false only where no row of ``keys`` has the same value in column ``on``.

    Keys of a null value count like others.
    """
    place = F.pmod(F.xxhash64(on), F.lit(64 * WORDS))
    bits = keys.select(place.alias("_place")).groupBy(F.expr("_place div 64").alias("_word"))
    bits = F.broadcast(bits.agg(F.expr("bit_or(shiftleft(1L, cast(_place % 64 as int)))").alias("_bits")))
    found = rows.withColumn("_place", place).withColumn("_word", F.expr("_place div 64")).join(bits, "_word", "left")
    return found.withColumn("_may", F.expr("_bits is not null and getbit(_bits, cast(_place % 64 as int)) = 1")).drop("_place", "_word", "_bits")


def without_keys(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """The rows whose value in ``on`` is not in ``keys``; only rows that may be in it are shuffled."""
    found = marked(rows, keys, on)
    doubtful = found.where("_may").join(keys.select(on), on, "left_anti")
    return found.where("not _may").unionByName(doubtful).drop("_may")
