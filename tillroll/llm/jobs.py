"""Job entry points, each applying one operator to a full table in an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, lit, octet_length

from tillroll.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    packing,
    quality_rules,
    sharding,
    token_records,
    warc,
)
from tillroll.llm.frames import text_or_empty
from tillroll.llm.tables import read_table
from tillroll.llm.tokens import Vocabulary
from tillroll.storage.scratch import create_application_folder


def benchmark_leaks(
    spark: SparkSession,
    input_dir: str,
    max_edit_percent: int = 20,
    target_recall: float = 0.99,
) -> DataFrame:
    """List each document with the benchmark items it contains as exact or fuzzy matches."""
    documents = read_table(spark, input_dir, "documents")
    benchmark = read_table(spark, input_dir, "benchmark")
    return decontamination.find_leaks(
        documents,
        benchmark,
        decontamination.LeakTolerance(max_edit_percent, target_recall),
    )


def token_record_export(
    spark: SparkSession,
    input_dir: str,
    dataset_dir: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents as binary records of token ids, then read them back and return their metadata."""
    dataset_dir = dataset_dir or create_application_folder(spark, "records")
    documents = read_table(spark, input_dir, "documents")
    token_records.write_token_records(
        documents, dataset_dir, Vocabulary.load(spark, tokenizer), end_id
    )
    return token_records.read_token_records(spark, dataset_dir).drop("ids")


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text without the blocks of lines that also occur in an earlier document."""
    return line_dedup.dedup_lines(read_table(spark, input_dir, "documents"))


def near_duplicate_components(
    spark: SparkSession, input_dir: str, shingle_words: int = 4, min_percent: int = 85
) -> DataFrame:
    """Label each document with the smallest id in its connected component of the Jaccard similarity graph."""
    similarity = jaccard_join.SimilarityConfig(shingle_words, min_percent)
    return jaccard_join.find_similar_components(
        read_table(spark, input_dir, "documents"), similarity
    )


def warc_export(
    spark: SparkSession,
    input_dir: str,
    archive_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write all pages as WARC files with deduplicated payloads, then read them back and return their metadata."""
    archive_dir = archive_dir or create_application_folder(spark, "archive")
    config = warc.ArchiveConfig(min_revisit_bytes=min_revisit_bytes)
    warc.write_archive(read_table(spark, input_dir, "pages"), archive_dir, config)
    return warc.read_archive(spark, archive_dir).drop("html")


def packed_pieces(
    spark: SparkSession,
    input_dir: str,
    capacity: int = 2048,
    tokenizer: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise and chunk all documents, then pack the chunks into as few training sequences as possible."""
    documents = read_table(spark, input_dir, "documents")
    chunks = packing.tokenise_and_chunk(
        documents, Vocabulary.load(spark, tokenizer), end_id, capacity
    )
    return packing.pack(chunks.drop("ids"), capacity)


def document_shards(spark: SparkSession, input_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard, a slot within it, and the shard it would get if one more shard were added."""
    digests = read_table(spark, input_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return sharding.with_shard(
        sharding.assign_shards(digests, "doc_id", shards),
        "doc_id",
        shards + 1,
        "grown_shard",
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules and the overall quality of its source."""
    return quality_rules.evaluate_documents(read_table(spark, input_dir, "documents"))
