"""Pack documents into fixed-length training sequences, with a lower bound on the number of sequences needed.

Chunks are hash-partitioned into partitions of bounded size. Each partition is packed by best-fit decreasing, and is
provably optimal if its sequence count equals the lower bound. The remaining partitions are paired up, differently in
each round, and each pair repacks the chunks of its underfilled sequences. Planning uses only the lengths; the token
ids are shuffled once, at the end.
"""

import math
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    pmod,
    shiftleft,
    size,
    struct,
    xxhash64,
)

from tillroll.llm import tokens
from tillroll.llm.arrays import span_indices
from tillroll.llm.bins import best_fit_decreasing, bin_count_lower_bound
from tillroll.llm.frames import join_decisions, deduplicate_by_key
from tillroll.llm.tasks import Columns, map_groups, map_texts
from tillroll.llm.tokens import Vocabulary
from tillroll.storage.scratch import materialize, temporary_copies

CHUNKS_PER_PARTITION = 20_000
MAX_REPACK_ROUNDS = 4

_CHUNK_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
)
_PLAN_SCHEMA = "doc_id long, piece int, length long, partition long, bin long, offset long, lower_bound long"


def tokenise_and_chunk(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split only the documents that are longer than ``capacity``.

    Every chunk of a document except the first is full. A chunk has ``doc_id``, its index ``piece``, its ``start`` in
    the document, ``length``, ``ids_crc32`` (over the ids as little-endian u32) and ``ids``, as bytes of the
    vocabulary's ``id_type``. A null or empty text yields a chunk containing only ``end_id``. Rows with a null
    ``doc_id`` are dropped, duplicate ids resolve to the greatest text, and other columns are ignored.
    """
    id_type = vocabulary.id_type(end_id)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        encoded = vocabulary.encode(batch["text"], end_id)
        chunk_counts = -(-encoded.lengths // capacity)
        rows = np.repeat(np.arange(len(encoded)), chunk_counts)
        chunk_indices = span_indices(np.zeros_like(chunk_counts), chunk_counts)
        ends = encoded.lengths[rows] - capacity * (
            chunk_counts[rows] - 1 - chunk_indices
        )
        starts = np.maximum(ends - capacity, 0)
        chunks = [
            encoded[row][start:end]
            for row, start, end in zip(rows, starts, ends, strict=True)
        ]
        return {
            "doc_id": batch["doc_id"].take(rows),
            "piece": chunk_indices,
            "start": starts,
            "length": ends - starts,
            "ids_crc32": [zlib.crc32(chunk.astype("<u4")) for chunk in chunks],
            "ids": [chunk.astype(id_type).tobytes() for chunk in chunks],
        }

    return map_texts(
        deduplicate_by_key(documents, "doc_id", "text"),
        chunk_batch,
        _CHUNK_SCHEMA,
        tokens.SLICE_BYTES,
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    chunks_per_partition: int = CHUNKS_PER_PARTITION,
    max_repack_rounds: int = MAX_REPACK_ROUNDS,
) -> DataFrame:
    """Assign each chunk in ``pieces`` a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    A chunk is keyed by ``doc_id`` and ``piece`` and has a ``length`` from 1 to ``capacity``. Other columns are passed
    through, unless their names collide with the new ones. The assignment is deterministic.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    plan = plan_packing(pieces, capacity, chunks_per_partition, max_repack_rounds)
    sequence_id = shiftleft("partition", 32) + col("bin")
    assignments = plan.select(
        "doc_id", "piece", sequence_id.alias("sequence_id"), "offset"
    )
    return pieces.join(assignments.hint("shuffle_hash"), ["doc_id", "piece"])


def plan_packing(
    pieces: DataFrame,
    capacity: int,
    chunks_per_partition: int = CHUNKS_PER_PARTITION,
    max_repack_rounds: int = MAX_REPACK_ROUNDS,
) -> DataFrame:
    """Return each chunk's ``partition``, ``bin``, ``offset`` and the ``lower_bound`` on its partition's bin count."""
    n_chunks, shortest, longest = pieces.agg(
        count(lit(1)), F.min("length"), F.max("length")
    ).first()
    if n_chunks and not 1 <= shortest <= longest <= capacity:
        raise ValueError(
            f"Lengths must be from 1 to {capacity}, not from {shortest} to {longest}"
        )
    n_partitions = max(1, math.ceil(n_chunks / chunks_per_partition))
    partitioned = pieces.select(
        "doc_id",
        "piece",
        "length",
        pmod(xxhash64("doc_id", "piece"), lit(n_partitions)).alias("partition"),
    )
    plan = map_groups(
        partitioned,
        ["partition"],
        partial(_pack_partition, capacity=capacity),
        _PLAN_SCHEMA,
    )
    with temporary_copies() as persist_result:
        # Paired partition ids differ only in this round's bit, so no two partitions are paired twice.
        for bit in range(min(max_repack_rounds, (n_partitions - 1).bit_length())):
            plan = materialize(plan, "plan")
            pairs = materialize(_pair_partitions(plan, bit), "meetings")
            if not pairs.isEmpty():
                paired = join_decisions(plan, pairs, "partition", "inner")
                repacked = map_groups(
                    paired,
                    ["pair"],
                    partial(_repack_partition_pair, capacity=capacity),
                    _PLAN_SCHEMA,
                )
                plan = join_decisions(
                    plan, pairs, "partition", "left_anti"
                ).unionByName(repacked)
        return persist_result(plan, "plan")


def compute_optimality_gaps(plan: DataFrame) -> DataFrame:
    """Return each partition's number of ``sequences``, ``lower_bound`` and ``gap``. A gap of 0 proves optimality."""
    counts = plan.groupBy("partition").agg(
        (F.max("bin") + 1).alias("sequences"), F.max("lower_bound").alias("lower_bound")
    )
    return counts.withColumn("gap", col("sequences") - col("lower_bound"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the chunks' ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _pair_partitions(plan: DataFrame, bit: int) -> DataFrame:
    """Assign a ``pair`` key to partitions whose ids differ only in ``bit`` and that both have an optimality gap."""
    with_gaps = compute_optimality_gaps(plan).where(col("gap") > 0)
    pairs = with_gaps.groupBy(col("partition").bitwiseOR(1 << bit).alias("pair"))
    complete_pairs = pairs.agg(collect_list("partition").alias("partitions")).where(
        size("partitions") == 2
    )
    return complete_pairs.select(explode("partitions").alias("partition"), "pair")


def _to_sorted_arrays(pieces: pa.Table) -> dict[str, np.ndarray]:
    pieces = pieces.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
    return {
        name: pieces[name].to_numpy().astype(np.int64) for name in pieces.column_names
    }


def _pack_partition(pieces: pa.Table, capacity: int) -> Columns:
    plan = _to_sorted_arrays(pieces)
    plan["bin"], plan["offset"] = best_fit_decreasing(plan["length"], capacity)
    return _renumber_bins_with_bounds(plan, capacity)


def _repack_partition_pair(pieces: pa.Table, capacity: int) -> Columns:
    """Repack the underfilled bins of two partitions together. If that saves a bin, split the new bins between them."""
    plan = _to_sorted_arrays(pieces)
    partition_ids, partition_index = np.unique(plan["partition"], return_inverse=True)
    old_bins = 2 * plan["bin"] + partition_index
    repack_rows = np.flatnonzero(
        np.bincount(old_bins, plan["length"])[old_bins] < capacity
    )
    new_bins, new_offsets = best_fit_decreasing(plan["length"][repack_rows], capacity)
    if len(np.unique(new_bins)) < len(np.unique(old_bins[repack_rows])):
        plan["partition"][repack_rows] = partition_ids[new_bins % 2]
        plan["bin"][repack_rows] = plan["bin"].max() + 1 + new_bins
        plan["offset"][repack_rows] = new_offsets
    return _renumber_bins_with_bounds(plan, capacity)


def _renumber_bins_with_bounds(plan: dict[str, np.ndarray], capacity: int) -> Columns:
    """Renumber each partition's bins from 0 and add the lower bound on its bin count."""
    plan["lower_bound"] = np.zeros_like(plan["bin"])
    for partition in np.unique(plan["partition"]):
        in_partition = plan["partition"] == partition
        plan["bin"][in_partition] = np.unique(
            plan["bin"][in_partition], return_inverse=True
        )[1]
        plan["lower_bound"][in_partition] = bin_count_lower_bound(
            plan["length"][in_partition], capacity
        )
    return plan
