"""Named jobs over a folder of corpus tables, each a function of (spark, folder).

A job reads whole tables, applies one operator with production settings and returns all of
its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.llm.archives import key_of, read_archives, write_archives
from rebound.llm.chat import canonical_turns, format_turns, read_back
from rebound.llm.fill_in_middle import fill_in_middle, restored
from rebound.llm.hosts import judge_pages
from rebound.llm.leaks import find_leaks
from rebound.llm.lengths import length_histogram
from rebound.llm.matrices import packed_matrices
from rebound.llm.near_copies import near_copies
from rebound.llm.packing import pack_examples
from rebound.llm.quality import judge_documents, learn_field
from rebound.llm.secret_scan import PATTERN_KINDS, scan_secrets
from rebound.llm.shards import assign_shards
from rebound.llm.tokens import default_vocabulary
from rebound.llm.vector_codes import compress_vectors
from rebound.session import cut_lineage, work_folder

#: Hosts and paths with a known verdict.
PAGE_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
SHARD_BYTES = 64 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 1024 tokens; one row per piece, with a checksum of its ids."""
    return packed_pieces(table(spark, folder, "documents"))


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents and return where each piece lies, with a checksum in place of its ids."""
    pieces = pack_examples(documents, default_vocabulary())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by encoded length, with what every context limit keeps and cuts off."""
    return length_histogram(table(spark, folder, "documents"), default_vocabulary())


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of exact and near copies."""
    return near_copies(table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page allowed or blocked, by rule or else by how its host is linked."""
    rules = spark.createDataFrame(list(PAGE_RULES), "rule string, verdict string")
    return judge_pages(table(spark, folder, "pages"), rules)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with that item."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document, from a line model fitted on the labelled ones."""
    documents = table(spark, folder, "documents")
    judged = judge_documents(documents, learn_field(documents, table(spark, folder, "labels")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a checksum of their places, and all spans."""
    found = scan_secrets(table(spark, folder, "documents"))
    by_pattern = F.filter("spans", lambda s: s["kind"].isin(*PATTERN_KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of packed id matrices of 2048 tokens, with segment ends and positions."""
    return packed_matrices(table(spark, folder, "documents"), default_vocabulary())


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations given as rows by turn, and return what reading them back gives."""
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    turns = canonical_turns(conversations.select("conv_id", "turn", record.alias("record")))
    turns = turns.select("conv_id", "turn", F.inline("turns"))
    return read_back(format_turns(turns))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, each shard within 64 MiB of text."""
    return assign_shards(table(spark, folder, "documents"), SHARD_BYTES)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its WARC archives hold it: size and digest of the content, and where it is stored."""
    pages = table(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    found = read_archives(write_archives(pages, work_folder(spark, "archives"))).where("record_type != 'warcinfo'")
    damaged = F.raise_error(F.concat(F.lit("a record does not fit its digest: "), "archive", F.lit(" at "), F.col("offset").cast("string")))
    return found.select(
        key_of(F.col("record_id")).cast(kind).alias("page_id"),
        "payload_bytes",
        F.when(F.col("intact"), F.substring_index("payload_digest", ":", -1)).otherwise(damaged).alias("payload_digest"),
        "record_type",
        key_of(F.col("refers_to")).cast(kind).alias("refers_to"),
    )


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged to fill in its middle: where it was cut, and digests of the result and of the text restored from it."""
    made = fill_in_middle(table(spark, folder, "documents"))
    back = restored(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"),
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector's code with its error, the error of its label, and a digest of the codebooks."""
    coded, books = compress_vectors(table(spark, folder, "embeddings"), label="label")
    coded = cut_lineage(coded)
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books and books.sha256()).alias("codebooks_sha256")
    )
