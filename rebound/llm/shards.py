"""Deal rows out to shards of bounded size by extendible hashing.

A shard is a prefix of the row's hash. One shard that holds everything is the start; a shard
over the byte limit splits on one more bit of the hash, and only that one. So shards follow the
data's size, and rows keep their shard when others are added, unless it has to split.

The splits come from sums of bytes by hash prefix, not from moving rows about. Equal rows have
equal hashes, which no further bit separates. Their shard goes on in numbered pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebound.session import cut_lineage

#: Bits of the hash that one pass over the rows' sizes decides on: 4096 sums for each open shard.
PASS_BITS = 12
HASH_BITS = 60


def _prefix(hash_: Column, bits: int | Column) -> Column:
    """The first bits of a 60-bit hash as a number."""
    return F.call_function("shiftright", hash_, (F.lit(HASH_BITS) - bits).cast("int"))


def _directory(rows: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """``fine`` (prefixes of ``depth + PASS_BITS`` bits) and ``bits``: the depth of their shard, or null.

    A prefix belongs to the shortest of its own prefixes that is within the limit or holds one
    hash value only.
    """
    deep = depth + PASS_BITS
    fine = rows.groupBy(_prefix(F.col("hash"), deep).alias("fine")).agg(
        F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")
    )
    levels = cut_lineage(fine).withColumn("bits", F.explode(F.sequence(F.lit(depth), F.lit(deep))))
    levels = levels.withColumn("at", F.call_function("shiftright", F.col("fine"), (F.lit(deep) - F.col("bits")).cast("int")))
    sums = levels.groupBy("bits", "at").agg(F.sum("bytes").alias("sum"), F.min("low").alias("low"), F.max("high").alias("high"))
    fit = sums.where((F.col("sum") <= max_bytes) | (F.col("low") == F.col("high"))).select("bits", "at", F.lit(True).alias("fits"))
    return levels.select("fine", "bits", "at").join(fit, ["bits", "at"], "left").groupBy("fine").agg(
        F.min(F.when(F.col("fits"), F.col("bits"))).alias("bits")
    )


def _pages(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Number the rows of each over-full hash value, and from that its pages.

    Rows are counted by input partition first, so that no task sees all rows of a hash value.
    """
    part = F.call_function("shiftright", F.col("row"), F.lit(33))
    rows = rows.withColumn("part", part)
    sizes = rows.groupBy("hash", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("hash").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("hash", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("hash", "part").orderBy("row"))
    each = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.col("bytes")))
    numbered = rows.withColumn("own", own).join(sizes, ["hash", "part"])
    return numbered.withColumn("page", F.floor((F.col("before") + F.col("own") - 1) / each)).drop("part", "own", "before")


def assign_shards(documents: DataFrame, max_bytes: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``bytes`` of text, ``shard`` and ``shard_bytes``.

    ``shard`` is the hash prefix in bits, with a page number where equal rows go over the limit. Every
    shard has at most ``max_bytes``, unless it is a single longer document.

    Keys and texts are hashed together, so a key with very many rows is spread out. Null and empty
    texts have no bytes; null keys are like any other; no documents give no shards.
    """
    text_ = F.col(text).cast("string")
    hash_ = F.call_function("shiftrightunsigned", F.xxhash64(F.col(key), text_), F.lit(64 - HASH_BITS))
    rows = cut_lineage(
        documents.select(
            F.col(key).alias("key"), hash_.alias("hash"), F.coalesce(F.octet_length(text_), F.lit(0)).cast("long").alias("bytes"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    placed, open_rows = None, rows
    for depth in range(0, HASH_BITS, PASS_BITS):
        found = _directory(open_rows, depth, max_bytes)
        dealt = open_rows.withColumn("fine", _prefix(F.col("hash"), depth + PASS_BITS)).join(found, "fine", "left").drop("fine")
        dealt = cut_lineage(dealt)
        done = dealt.where("bits is not null")
        placed = done if placed is None else placed.unionByName(done)
        open_rows = dealt.where("bits is null").drop("bits")
        if open_rows.isEmpty():
            break
    placed = placed.withColumn("at", _prefix(F.col("hash"), F.col("bits")))
    sums = placed.groupBy("bits", "at").agg(F.sum("bytes").alias("sum"))
    placed = placed.join(sums, ["bits", "at"])
    whole = placed.where(F.col("sum") <= max_bytes).withColumn("page", F.lit(0).cast("long"))
    paged = _pages(placed.where(F.col("sum") > max_bytes), max_bytes)
    bits = F.when(F.col("bits") == 0, "").otherwise(F.lpad(F.bin("at"), F.col("bits"), F.lit("0")))
    name = F.concat(F.lit("shard-"), bits, F.when(F.col("page") > 0, F.concat(F.lit("-"), F.col("page"))).otherwise(""))
    out = whole.unionByName(paged).select(F.col("key").alias(key), "bytes", name.alias("shard"), "sum", "page")
    totals = out.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"))
    return out.join(totals, "shard").select(key, "bytes", "shard", "shard_bytes")
