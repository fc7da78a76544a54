import struct
import zlib
from itertools import accumulate

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    with_clashing_columns,
)
from tests.support import collect_by_key, collect_records, values
from tillroll.llm import jobs
from tillroll.llm.tables import read_table
from tillroll.llm.token_records import (
    CorruptRecord,
    encode_record,
    read_token_records,
    decode_record,
    write_token_records,
)


def test_export_job_matches_reference_tokenizer_in_doc_id_order(spark, sample_dir):
    doc_ids, texts = zip(
        *values(read_table(spark, sample_dir, "documents"), "doc_id", "text"),
        strict=True,
    )
    token_ids = reference_token_ids(texts, 2)
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (next(offsets), len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for ids in token_ids
    ]
    exported_df = jobs.token_record_export(spark, sample_dir)
    assert collect_by_key(
        exported_df, "doc_id", "start", "n_tokens", "ids_crc32"
    ) == dict(zip(doc_ids, expected, strict=True))


@pytest.mark.parametrize("end_id", [2, 70_000], ids=["narrow ids", "wide ids"])
def test_edge_case_rows_round_trip_in_order(spark, vocabulary, tmp_path, end_id):
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(EDGE_CASE_TEXTS)]
    write_token_records(
        with_clashing_columns(make_documents(spark, rows[::-1])),
        str(tmp_path),
        vocabulary,
        end_id,
    )
    records = values(read_token_records(spark, str(tmp_path)), "start", "doc_id", "ids")
    assert [doc_id for _, doc_id, _ in records] == [doc_id for doc_id, _ in rows]
    assert [ids for _, _, ids in records] == reference_token_ids(
        [text for _, text in rows], end_id
    )


def test_seeded_shuffle_is_deterministic_and_preserves_records(
    spark, vocabulary, writer, tmp_path
):
    write_token_records(
        make_documents(spark, writer.lines(60)), str(tmp_path), vocabulary, 2, shards=3
    )
    shuffled, same_seed, other_seed = (
        collect_records(read_token_records(spark, str(tmp_path), seed))
        for seed in (1, 1, 2)
    )
    unshuffled = collect_records(read_token_records(spark, str(tmp_path)))
    assert shuffled == same_seed
    assert other_seed != shuffled != unshuffled
    assert sorted(shuffled, key=lambda record: record["start"]) == unshuffled


def test_decode_record_detects_corruption_or_truncation_at_any_offset():
    record = encode_record(b"payload")
    assert decode_record(record) == b"payload"
    assert decode_record(encode_record(b"")) == b""
    for offset in range(len(record)):
        for corrupted in (
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
            record[:offset],
        ):
            with pytest.raises(CorruptRecord):
                decode_record(corrupted)


def test_reader_ignores_orphaned_shards_and_rejects_corrupt_shards(
    spark, vocabulary, tmp_path
):
    with pytest.raises(FileNotFoundError):
        read_token_records(spark, str(tmp_path))
    write_token_records(
        make_documents(spark, ["one", "two"]), str(tmp_path), vocabulary, 2, shards=1
    )
    (shard,) = tmp_path.glob("*.records")
    # Simulate a partial file left by a failed task attempt, then a truncated shard.
    (tmp_path / "shard-000000-lost.records").write_bytes(shard.read_bytes()[:9])
    assert values(read_token_records(spark, str(tmp_path)), "doc_id") == [0, 1]
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(Exception, match="CorruptRecord"):
        collect_records(read_token_records(spark, str(tmp_path)))


def test_empty_input_produces_empty_dataset(spark, vocabulary, tmp_path):
    write_token_records(make_documents(spark, []), str(tmp_path), vocabulary, 2)
    assert read_token_records(spark, str(tmp_path)).isEmpty()
