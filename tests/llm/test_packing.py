import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_dataframe, collect_records, values
from tillroll.llm import jobs
from tillroll.llm.bins import best_fit_decreasing, bin_count_lower_bound
from tillroll.llm.packing import (
    assemble_sequences,
    compute_optimality_gaps,
    tokenise_and_chunk,
    pack,
    plan_packing,
)


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    options = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        optimal_bin_count(rest, capacity, option)
        for option in options
        if max(option) <= capacity
    )


def reference_best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def count_gapless_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_pieces(spark, lengths):
    return make_dataframe(
        spark,
        "doc_id long, piece int, length long",
        [(n, 0, length) for n, length in enumerate(lengths)],
    )


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 24), min_size=1, max_size=8), st.sampled_from([24, 25]))
def test_best_fit_matches_reference_and_lower_bound_is_valid(lengths, capacity):
    bins, _ = best_fit_decreasing(np.array(lengths), capacity)
    assert sorted(np.bincount(bins, lengths)) == reference_best_fit(lengths, capacity)
    assert (
        sum(lengths) / capacity
        <= bin_count_lower_bound(np.array(lengths), capacity)
        <= optimal_bin_count(lengths, capacity)
    )


@pytest.mark.parametrize(
    ("lengths", "bins"), [([51] * 10, 10), ([34] * 10, 5), ([80] * 6 + [25] * 8, 8)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert (
        bin_count_lower_bound(np.array(lengths), 100) == bins > -(-sum(lengths) // 100)
    )


def test_edge_case_documents_round_trip_through_packing(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, *(" a" * count for count in (510, 511, 512, 1023))]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3]), (3, "lesser")]
    packed_df = pack(
        tokenise_and_chunk(
            with_clashing_columns(make_documents(spark, rows)), vocabulary, 0, 512
        ),
        512,
    )
    count_gapless_sequences(packed_df, 512)

    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u2")
        for row in collect_records(assemble_sequences(packed_df))
    }
    rebuilt = defaultdict(list)
    for chunk in collect_records(packed_df.orderBy("doc_id", "piece")):
        ids = sequences[chunk["sequence_id"]][chunk["offset"] :][: chunk["length"]]
        assert (chunk["start"], chunk["ids_crc32"]) == (
            len(rebuilt[chunk["doc_id"]]),
            zlib.crc32(ids.astype("<u4")),
        )
        assert chunk["piece"] == 0 or chunk["length"] == 512
        rebuilt[chunk["doc_id"]] += ids.tolist()
    assert rebuilt == dict(enumerate(reference_token_ids(texts, 0)))


def test_exchanges_reduce_sequence_count_and_preserve_optimal_partitions(spark):
    chunks_df = make_pieces(
        spark, np.random.default_rng(0).integers(18, 55, 2400).tolist()
    )
    baseline, exchanged = (
        plan_packing(chunks_df, 100, 50, exchanges) for exchanges in (0, 3)
    )
    before, after = (
        collect_records(compute_optimality_gaps(plan)) for plan in (baseline, exchanged)
    )
    assert sum(row["sequences"] for row in after) < sum(
        row["sequences"] for row in before
    )
    assert min(row["gap"] for row in before + after) == 0

    optimal_partitions = [row["partition"] for row in before if row["gap"] == 0]
    assert_same_rows(
        *(
            collect_records(plan.where(plan["partition"].isin(optimal_partitions)))
            for plan in (baseline, exchanged)
        )
    )
    packed_df = pack(chunks_df.repartition(5), 100, 50, 3)
    assert values(packed_df, "doc_id") == list(range(2400))
    assert count_gapless_sequences(packed_df, 100) == sum(
        row["sequences"] for row in after
    )


def test_job_is_within_one_percent_of_lower_bound(spark, sample_dir):
    packed_df = jobs.packed_pieces(spark, sample_dir)
    assert count_gapless_sequences(packed_df, 2048) <= 1.01 * bin_count_lower_bound(
        np.array(values(packed_df, "length")), 2048
    )


def test_pack_handles_empty_input_and_rejects_oversized_chunk(spark, vocabulary):
    assert pack(
        tokenise_and_chunk(make_documents(spark, []), vocabulary, 0, 8), 8
    ).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack(make_pieces(spark, [9]), 8)
