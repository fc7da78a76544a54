"""Tests for Spark task retries after a worker crashes mid-write without cleaning up."""

import os
from dataclasses import replace

from pyspark import TaskContext

from tests.llm.corpus import make_documents
from tests.support import collect_by_key, values
from tillroll.llm.token_records import read_token_records, write_token_records
from tillroll.llm.tokens import Vocabulary
from tillroll.llm.warc import ArchiveConfig, read_archive, read_manifest, write_archive


def test_token_records_contain_each_document_once_after_retry(
    spark, vocabulary, tmp_path
):
    class CrashingVocabulary(Vocabulary):
        def encode(self, texts, end_id):
            if TaskContext.get().attemptNumber() == 0 and texts[0].as_py() == "last":
                os._exit(1)
            return super().encode(texts, end_id)

    corpus = make_documents(spark, [" word" * 1_000_000, "last"])
    write_token_records(
        corpus,
        str(tmp_path),
        CrashingVocabulary(vocabulary.definition, vocabulary.size),
        2,
        shards=1,
    )
    assert len(list(tmp_path.glob("*.records"))) == 2
    records_df = read_token_records(spark, str(tmp_path)).drop("ids")
    assert collect_by_key(records_df, "doc_id", "start", "n_tokens") == {
        0: (0, 1_000_001),
        1: (1_000_001, 2),
    }


def test_archive_files_are_identical_after_retry(spark, writer, tmp_path):
    class CrashingLimit(int):
        comparisons = 0

        def __ge__(self, size):
            self.comparisons += 1
            if TaskContext.get().attemptNumber() == 0 and self.comparisons == 20:
                os._exit(1)
            return int(self) >= size

    pages = make_documents(spark, writer.lines(40)).toDF("page_id", "html", "url")
    config = ArchiveConfig(max_file_bytes=4000)
    baseline_dir = str(tmp_path / "calm")
    retried_dir = str(tmp_path / "troubled")
    write_archive(pages, baseline_dir, config)
    write_archive(
        pages, retried_dir, replace(config, max_file_bytes=CrashingLimit(4000))
    )
    assert len(list(tmp_path.glob("troubled/.*.open"))) == 1
    assert values(read_manifest(spark, retried_dir), "sha256") == values(
        read_manifest(spark, baseline_dir), "sha256"
    )
    assert values(read_archive(spark, retried_dir), "page_id") == list(range(40))
