import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_clashing_columns
from tests.support import assert_same_rows, collect_by_key, collect_records, values
from tillroll.llm import jobs
from tillroll.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    with_shard,
    write_shards,
)

KEYS = np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)


def reference_shard(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_gapless_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in values(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("shards", [1, 2, 16, 1000, 2**31 - 1])
def test_vectorised_jump_hash_matches_scalar_reference(shards):
    assert jump_hash(KEYS[:500], shards).tolist() == [
        reference_shard(key, shards) for key in KEYS[:500].tolist()
    ]


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_adding_shard_keeps_balance_and_moves_keys_only_to_new_shard(shards):
    before = jump_hash(KEYS, shards)
    after = jump_hash(KEYS, shards + 1)
    assert set(after[before != after]) == {shards}
    assert np.bincount(after) == pytest.approx(len(KEYS) / (shards + 1), rel=0.05)


def test_job_computes_edge_case_sizes_and_checksums_and_shards_by_id_only(
    spark, tmp_path
):
    texts = EDGE_CASE_TEXTS + ["alike"] * 200
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    sharded_df = jobs.document_shards(spark, str(tmp_path))
    encoded = [(text or "").encode() for text in texts]
    digests = [(len(content) + 1, zlib.crc32(content)) for content in encoded]
    assert collect_by_key(sharded_df, "doc_id", "size", "text_crc32") == dict(
        enumerate(digests)
    )
    assert_gapless_slots(sharded_df)

    ids_df = spark.range(len(texts)).selectExpr("int(id) AS doc_id")
    assert collect_by_key(sharded_df, "doc_id", "shard") == collect_by_key(
        with_shard(ids_df, "doc_id", 16), "doc_id", "shard"
    )
    reassigned = collect_by_key(
        sharded_df.where("grown_shard != shard"), "doc_id", "grown_shard"
    )
    assert reassigned == collect_by_key(
        find_reassigned_rows(ids_df, "doc_id", 16, 17), "doc_id", "new_shard"
    )
    assert set(reassigned.values()) == {16}


@pytest.mark.usefixtures("without_broadcasts")
def test_assigns_slots_to_skewed_null_and_duplicate_keys_and_preserves_columns(spark):
    df = with_clashing_columns(
        make_documents(spark, [((7, None, n)[n % 3], "alike") for n in range(600)])
    )
    sharded_df = assign_shards(
        df.selectExpr("*", "'old' AS shard", "'old' AS slot"), "doc_id", 4
    )
    assert_gapless_slots(sharded_df)
    assert_same_rows(
        collect_records(sharded_df.drop("shard", "slot")), collect_records(df)
    )


def test_written_shards_contain_assigned_rows(spark, writer, tmp_path):
    df = make_documents(spark, writer.lines(40))
    write_shards(df, "doc_id", 3, str(tmp_path / "shards"))
    assert_same_rows(
        collect_records(spark.read.parquet(str(tmp_path / "shards"))),
        collect_records(with_shard(df, "doc_id", 3)),
    )


def test_assign_shards_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_documents(spark, []), "doc_id", 16).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(make_documents(spark, []), "doc_id", 0)
