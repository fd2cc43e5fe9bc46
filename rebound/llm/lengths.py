"""Exact histogram of encoded document lengths, and what each context limit would keep.

Counting documents by length is one aggregation whose size depends on the number of distinct
lengths, not of documents. Suffix sums over it answer, for every context limit at once, how
many documents are longer, how many tokens fit and how many would be cut off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebound.llm.tokens import token_ids
from rebound.session import cut_lineage

#: Lengths whose sums are taken together first, so that no task sees the whole histogram.
BLOCK = 1024


def encoded_lengths(documents: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Numbers of documents (``n``) by ``length`` in tokens; a length may have several rows.

    Each task counts the lengths of a batch before anything is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(ids) for _, part in token_ids(batch.column(0), vocabulary) for ids in part]
            length, n = np.unique(np.array(sizes, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(n.astype(np.int64))], ["length", "n"])

    return documents.select(F.col(text).cast("string")).mapInArrow(count, "length long, n long")


def length_histogram(documents: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """One row per distinct encoded length, with the totals for a context limit of that length.

    ``documents``: how many have it. ``documents_over``, ``tokens_over``: longer documents and
    all their tokens. ``tokens_kept``: tokens of the corpus if every document is cut at this
    length. ``tokens_cut``: what that loses. ``quantile``: share of documents up to this length.

    A null or empty text has length 0. No documents give no rows. Other columns are ignored.
    """
    counts = encoded_lengths(documents, vocabulary, text).groupBy("length").agg(F.sum("n").alias("documents"))
    counts = cut_lineage(counts)  # read twice below
    counts = counts.withColumns(
        {"_tokens": F.col("length") * F.col("documents"), "_block": F.floor(F.col("length") / BLOCK)}
    )
    # Suffix sums by blocks of lengths, then within each block.
    blocks = counts.groupBy("_block").agg(F.sum("documents").alias("_d"), F.sum("_tokens").alias("_t"))
    later = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    zero = F.lit(0).cast("long")
    blocks = blocks.select(
        "_block",
        F.coalesce(F.sum("_d").over(later), zero).alias("_d_after"),
        F.coalesce(F.sum("_t").over(later), zero).alias("_t_after"),
        F.sum("_d").over(everything).alias("_all_d"),
        F.sum("_t").over(everything).alias("_all_t"),
    )
    inside = Window.partitionBy("_block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    over = counts.join(blocks, "_block").withColumns(
        {
            "documents_over": F.coalesce(F.sum("documents").over(inside), zero) + F.col("_d_after"),
            "tokens_over": F.coalesce(F.sum("_tokens").over(inside), zero) + F.col("_t_after"),
        }
    )
    kept = F.col("_all_t") - F.col("tokens_over") + F.col("length") * F.col("documents_over")
    return over.select(
        "length",
        "documents",
        "documents_over",
        "tokens_over",
        kept.alias("tokens_kept"),
        (F.col("_all_t") - kept).alias("tokens_cut"),
        (1 - F.col("documents_over") / F.col("_all_d")).alias("quantile"),
    )


def at_limit(histogram: DataFrame, limit: int | Column) -> DataFrame:
    """The totals for any context limit, one row: the histogram need not hold that length."""
    limit = F.lit(limit).cast("long")
    longer = F.col("length") > limit
    count = F.coalesce(F.sum(F.when(longer, F.col("documents"))), F.lit(0))
    return histogram.agg(
        limit.alias("length"),
        count.alias("documents_over"),
        F.coalesce(F.sum(F.least("length", limit) * F.col("documents")), F.lit(0)).alias("tokens_kept"),
    )


def quantile_length(histogram: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least this share of documents does not exceed, one row."""
    return histogram.where(F.col("quantile") >= share).agg(F.min("length").alias("length"))
