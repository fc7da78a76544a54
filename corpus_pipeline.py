"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage, which is materialized
as Parquet first. All stages except the last preserve the input schema, including extra columns, and all return an
empty DataFrame for empty input. See the operators' docstrings for how null and duplicate ids are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillroll.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    packing,
    quality_rules,
)
from tillroll.llm.tables import read_table
from tillroll.llm.tokens import Vocabulary
from tillroll.storage.scratch import temporary_copies

SEQUENCE_TOKENS = 2048
END_ID = 0


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive or symbol-heavy documents, and entire sources that are mostly low quality."""
    return quality_rules.filter_documents(docs)


def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks that appear in an earlier document, drop emptied documents, and recompute ``n_chars``."""
    deduped_df = line_dedup.drop_copied_lines(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each connected component, linking at Jaccard similarity >= 0.8 on 5-word shingles."""
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.SimilarityConfig(shingle_words=5, min_percent=80)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or one of its long lines.

    Long lines are matched individually because line deduplication may have removed the rest of the item.
    """
    benchmark = decontamination.with_long_lines(read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, benchmark)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning one row per chunk with its token ids, sequence id and offset."""
    chunks_df = packing.tokenise_and_chunk(
        docs, Vocabulary.load(spark), END_ID, SEQUENCE_TOKENS
    )
    return packing.pack(chunks_df, SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_copied_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, deleting each stage's temporary files once its output is written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_copies() as materialize_output:
            docs = materialize_output(stage(spark, docs, sf_dir), name)
    return docs
