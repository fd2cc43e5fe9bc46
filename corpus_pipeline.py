"""From raw documents to packed training sequences, in stages that can be inspected one by one.

Each stage takes (spark, docs, folder) and returns a DataFrame. Its result is written as Parquet and
read again by the next one, so a lost executor never repeats more than one stage. All stages but
the last return the columns of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.llm.jobs import packed_pieces, table
from rebound.llm.leaks import without_leaks
from rebound.llm.near_copies import near_copies
from rebound.llm.quality import good_documents, learn_field
from rebound.llm.secret_scan import redact_secrets
from rebound.llm.sieve import without_keys
from rebound.session import cut_lineage


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the counts or are mostly boilerplate lines."""
    return good_documents(docs, learn_field(docs, table(spark, folder, "labels")))


def near_copies_out(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of exact and near copies.

    Ids may repeat, so documents are told apart by their file and their place in it. These stay the same
    however many executors there are and however they split the files.
    """
    if not docs.inputFiles():
        docs = cut_lineage(docs)
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    numbered = docs.select("*", place.alias("_row"))
    copies = cut_lineage(near_copies(numbered, key="_row").where("not first_copy").select("_row"))
    return without_keys(numbered, copies, "_row").select(docs.columns)


def benchmark_out(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, table(spark, folder, "benchmark"))


def secrets_out(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets inside the texts, and count characters anew."""
    clean = redact_secrets(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay out what is left in training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies_out),
    ("benchmark items", benchmark_out),
    ("secrets", secrets_out),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
