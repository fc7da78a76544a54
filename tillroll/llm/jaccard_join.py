"""Exact Jaccard self-join on word shingles, using a grouped prefix join (Bouros, Ge and Mamoulis, 2012).

With shingles ordered by ascending frequency, two sets can only be similar if their short prefixes overlap.

1. Identical sets are deduplicated, and sets whose prefix overlaps no other document are pruned.
2. The remaining sets are ordered by exact shingle frequency. Sets with the same size and prefix form a group.
3. Groups connected by prefix shingles form a neighbourhood, which is partitioned into tiles of bounded size.
4. In each tile, group pairs are filtered by prefix, length and position, expanded to members, and verified.

Each tile emits only spanning edges, so a cluster of near-duplicates is never expanded into all of its pairs.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm import arrays
from tillroll.llm.arrays import Lists
from tillroll.llm.frames import join_decisions, deduplicate_by_key, exclude_documents
from tillroll.llm.tasks import Columns, map_groups, map_texts
from tillroll.operators.components import connected_components
from tillroll.operators.joins import lookup_join
from tillroll.storage.scratch import materialize, temporary_copies

# Target weight per block; a tile is a pair of blocks. A set's weight is its shingle count plus a fixed overhead.
BLOCK_WEIGHT = 400_000
_WEIGHT_PER_SET = 1_000

# Sample size per set, in prefix lengths, for pruning isolated sets. Affects performance only, never the result.
_SCREEN_MARGIN = 1.6


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard join settings. Two shingle sets match if their intersection is at least ``min_percent`` of the union."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 1 <= self.min_percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the percentage must be from 1 to 100"
            )

    def min_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles that a set of this size must share with any match."""
        return ceil(size * self.min_percent / 100)

    def suffices(
        self, overlap: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.min_percent * (size + other_sizes - overlap)


def find_similar_components(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit hash. A text with
    too few words becomes a single shingle. A null text, or one without words, has no shingles and matches nothing.
    Rows with a null ``doc_id`` are dropped, duplicate ids resolve to the greatest text, and other columns are
    ignored.
    """
    with temporary_copies() as persist_result:
        duplicate_groups, members, sets = _prepare_candidates(documents, similarity)
        components = _find_components(members, sets, similarity).withColumnRenamed(
            "doc_id", "original"
        )
        labelled = lookup_join(duplicate_groups, components, ["original"])
        component_id = coalesce("component", "original").alias("component_id")
        return persist_result(
            labelled.select("doc_id", "n_shingles", component_id), "components"
        )


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the similarity edges and the exact-duplicate groups, for callers that need more than components.

    Each edge connects two distinct sets, identified by their smallest document ids ``low`` and ``high``, and has their
    ``jaccard`` similarity. The groups map every ``doc_id`` to that smallest id as ``original``. A cluster of mutually
    similar sets has quadratically many edges, which ``find_similar_components`` avoids. See that function for how
    nulls, empty texts and duplicate ids are handled.
    """
    with temporary_copies() as persist_result:
        duplicate_groups, members, sets = _prepare_candidates(documents, similarity)
        blocked = members.withColumn("block", _assign_block("blocks"))
        tiles = _tiles_for_block(col("block"), sequence(lit(0), col("blocks") - 1))
        find_edges = partial(_find_tile_edges, similarity=similarity)
        edges = _map_tiles(
            blocked, tiles, sets, find_edges, "low long, high long, jaccard double"
        )
        return persist_result(edges, "links"), persist_result(
            duplicate_groups, "classes"
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest id in each component, and rows with a null id. All columns are preserved."""
    components = find_similar_components(documents, similarity)
    return exclude_documents(
        documents, components.where(col("doc_id") != col("component_id"))
    )


def shingle_sets(texts: pa.Array, width: int) -> Lists:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = arrays.word_hashes(pc.ascii_lower(texts))
    padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    if padding.any():
        padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
        words = Lists(padded, arrays.lengths_to_offsets(words.lengths + padding))
    hashes, is_full_window = arrays.window_hashes(words, width)
    shingles = Lists(hashes, words.offsets).where(is_full_window)
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first_occurrence = np.ones(len(shingles.values) + 1, bool)
    is_first_occurrence[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.offsets] = True
    return shingles.where(is_first_occurrence[:-1])


def _prepare_candidates(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the exact-duplicate groups, the members of all neighbourhoods, and their shingle sets."""
    texts = deduplicate_by_key(documents, "doc_id", "text")
    duplicate_groups = materialize(
        _group_exact_duplicates(texts, similarity), "classes"
    )
    distinct_sets = duplicate_groups.where(
        (col("doc_id") == col("original")) & (col("n_shingles") > 0)
    )
    candidate_ids = materialize(
        _prune_isolated_sets(distinct_sets, texts, similarity), "suspects"
    )
    sets = materialize(
        _sets(join_decisions(texts, candidate_ids, "doc_id", "left_semi"), similarity),
        "sets",
    )
    members = _with_neighbourhoods(
        materialize(_build_prefix_groups(sets, similarity), "prefixes")
    )
    return duplicate_groups, materialize(members, "members"), sets


def _sets(
    texts: DataFrame, similarity: SimilarityConfig, sample_fraction: float = 1.0
) -> DataFrame:
    """Compute each document's ``shingles``, keeping those in the lowest ``sample_fraction`` of the hash space."""
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "shingles": sets.where(sets.values <= max_hash).to_arrow(),
        }

    return map_texts(texts, shingle_batch, "doc_id long, shingles array<long>")


def _group_exact_duplicates(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``original``: the smallest id with its set, or its own if empty."""

    def fingerprint(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        digests = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.lengths,
            "digest": digests,
        }

    digests = materialize(
        map_texts(texts, fingerprint, "doc_id long, n_shingles long, digest binary"),
        "digests",
    )
    originals = (
        digests.where(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"))
    )
    original = coalesce("original", "doc_id").alias("original")
    return lookup_join(digests, originals, ["digest"]).select(
        "doc_id", "n_shingles", original
    )


def _prune_isolated_sets(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ids in ``sets``, excluding sets proven to have a full prefix of shingles found nowhere else.

    A lower bound on these unique shingles is enough, so they are counted across all documents within one hash range.
    Sets for which the sample is inconclusive are passed on to the join.
    """
    sample_fraction = _SCREEN_MARGIN * (100 - similarity.min_percent) / 100
    shingles = _sets(texts, similarity, sample_fraction).select(
        "doc_id", explode("shingles").alias("shingle")
    )
    doc_freqs = shingles.groupBy("shingle").agg(
        F.count(lit(1)).alias("holders"), F.max("doc_id").alias("doc_id")
    )
    unique_counts = (
        doc_freqs.where(col("holders") == 1)
        .groupBy("doc_id")
        .agg(F.count(lit(1)).alias("own"))
    )
    size = col("n_shingles")
    could_overlap = size - coalesce("own", lit(0)) >= similarity.min_overlap(size)
    return (
        sets.join(unique_counts, "doc_id", "left").where(could_overlap).select("doc_id")
    )


def _build_prefix_groups(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each set's ``size``, ``prefix``, ``group`` and ``n_shared``, its count of shingles found in other sets.

    Unique shingles sort first and can never match, so they are omitted from prefixes. Sets that differ only in
    those shingles therefore end up in the same group.
    """
    shingles = sets.select(
        "doc_id", F.size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    shared = shingles.groupBy("shingle").count().where(col("count") > 1)
    ordered = (
        lookup_join(shingles, shared, ["shingle"], "inner")
        .groupBy("doc_id", "size")
        .agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "shared"
            )
        )
    )
    prefix_length = (
        F.size("shared") - similarity.min_overlap(col("size").cast("long")) + 1
    )
    prefixes = ordered.where(prefix_length > 0).select(
        "doc_id",
        "size",
        F.size("shared").alias("n_shared"),
        F.slice("shared", 1, prefix_length).alias("prefix"),
    )
    return prefixes.withColumn("group", xxhash64("size", "prefix"))


def _with_neighbourhoods(members: DataFrame) -> DataFrame:
    """Add each member's ``neighbourhood`` and its number of ``blocks``, dropping single-member neighbourhoods.

    Groups that share a prefix shingle are connected to a single hub group, so there are no more edges than postings.
    """
    postings = (
        members.select("group", "prefix")
        .distinct()
        .select("group", explode("prefix").alias("shingle"))
    )
    hubs = postings.groupBy("shingle").agg(F.min("group").alias("low"))
    edges = lookup_join(postings, hubs, ["shingle"], "inner").select(
        "low", col("group").alias("high")
    )
    components = connected_components(edges.where(col("low") != col("high")).distinct())
    labelled = lookup_join(
        members, components.withColumnRenamed("node", "group"), ["group"]
    )
    assigned = labelled.withColumn(
        "neighbourhood", coalesce("component", "group")
    ).drop("component", "group")
    sizes = assigned.groupBy("neighbourhood").agg(
        _block_count(_total_weight()).alias("blocks"), F.count("doc_id").alias("n")
    )
    return lookup_join(
        assigned, sizes.where(col("n") > 1).drop("n"), ["neighbourhood"], "inner"
    )


def _find_components(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``doc_id`` that has at least one match.

    The first pass compares each block with the next one in its neighbourhood. This covers all pairs for up to three
    blocks, and connects a large cluster of near-duplicates at linear cost. In larger neighbourhoods, a second pass
    compares the members outside the largest component with all other members.
    """
    block = _assign_block("blocks")
    ring_tiles = array_distinct(array(block, (block + 1) % col("blocks")))
    edges = _verify_tiles(
        members.withColumn("component", col("doc_id")), ring_tiles, sets, similarity
    )
    components = _label_components_by_min_id(edges)
    if members.where(col("blocks") > 3).isEmpty():
        return components

    unresolved = members.where(col("blocks") > 3).join(components, "doc_id", "left")
    unresolved = materialize(
        unresolved.withColumn("component", coalesce("component", "doc_id")),
        "unfinished",
    )
    extra_edges = _verify_tiles(
        *_plan_cross_component_tiles(unresolved), sets, similarity
    )
    return (
        components
        if extra_edges.isEmpty()
        else _label_components_by_min_id(edges.union(extra_edges))
    )


def _total_weight() -> Column:
    return F.sum(col("size") + _WEIGHT_PER_SET)


def _block_count(weight: Column) -> Column:
    return ceil(weight / BLOCK_WEIGHT)


def _assign_block(count: str) -> Column:
    return pmod(xxhash64("doc_id"), count)


def _tiles_for_block(block: Column, other_blocks: Column) -> Column:
    """Return the tiles that pair ``block`` with each of ``other_blocks``. A tile's key is its sorted block pair."""
    return transform(
        other_blocks, lambda other: array(least(block, other), greatest(block, other))
    )


def _plan_cross_component_tiles(members: DataFrame) -> tuple[DataFrame, Column]:
    """Return the members of multi-component neighbourhoods, and an expression for each member's tiles."""
    weights = members.groupBy("neighbourhood", "component").agg(
        _total_weight().alias("weight")
    )
    layouts = weights.groupBy("neighbourhood").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        _block_count(F.max("weight")).alias("inner"),
        _block_count(F.sum("weight") - F.max("weight")).alias("outer"),
    )
    in_largest = col("component") == col("largest")
    inner = col("inner")
    outer = col("outer")
    block = when(in_largest, outer + _assign_block("inner")).otherwise(
        _assign_block("outer")
    )
    other_blocks = sequence(
        lit(0), when(in_largest, outer).otherwise(outer + inner) - 1
    )
    tiles = _tiles_for_block(block, array_remove(other_blocks, block))
    return (
        lookup_join(members, layouts.where(outer > 0), ["neighbourhood"], "inner"),
        tiles,
    )


def _map_tiles(
    members: DataFrame,
    tiles: Column,
    sets: DataFrame,
    process_tile: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    tile_rows = members.join(sets, "doc_id").withColumn("tile", explode(tiles))
    return map_groups(tile_rows, ["neighbourhood", "tile"], process_tile, schema)


def _verify_tiles(
    members: DataFrame, tiles: Column, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    find_edges = partial(_find_tile_spanning_edges, similarity=similarity)
    return materialize(
        _map_tiles(members, tiles, sets, find_edges, "low long, high long"), "links"
    )


def _label_components_by_min_id(edges: DataFrame) -> DataFrame:
    labels = connected_components(edges)
    min_ids = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    labelled = lookup_join(labels, min_ids, ["component"], "inner")
    return labelled.select(
        col("node").alias("doc_id"), col("smallest").alias("component")
    )


class _Tile:
    """The shingle sets of one tile, indexed by row position."""

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig):
        sets = Lists.from_arrow(rows["shingles"])
        shingles, shingle_ids = np.unique(sets.values, return_inverse=True)
        self._sets = Lists(shingle_ids, sets.offsets)
        self._is_held = np.zeros(len(shingles), bool)
        self._prefixes = Lists.from_arrow(rows["prefix"])
        self._n_shared = rows["n_shared"].to_numpy()
        self._similarity = similarity

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each member with the earlier members of its own group and of every group that passes the filters.

        The overlap of two groups is bounded by the length of each suffix from their first common prefix shingle.
        """
        sizes = self._sets.lengths
        groups = defaultdict(list)
        inverted_index = defaultdict(dict)
        for member, size in enumerate(sizes):
            groups[size, self._prefixes[member].tobytes()].append(member)
        members_by_group = {members[0]: members for members in groups.values()}
        for group, members in members_by_group.items():
            suffix_lengths = {}
            for position, shingle in reversed(
                list(enumerate(self._prefixes[group].tolist()))
            ):
                suffix_lengths |= inverted_index[shingle]
                inverted_index[shingle][group] = self._n_shared[group] - position
            other_groups = np.fromiter(suffix_lengths, np.int64)
            max_overlaps = np.minimum(
                np.fromiter(suffix_lengths.values(), np.int64), self._n_shared[group]
            )
            passed = other_groups[
                self._similarity.suffices(
                    max_overlaps, sizes[group], sizes[other_groups]
                )
            ]
            candidates = np.array(
                [
                    member
                    for other in [*passed.tolist(), group]
                    for member in members_by_group[other]
                ]
            )
            for n_earlier, member in enumerate(members, len(candidates) - len(members)):
                yield member, candidates[:n_earlier]

    def verify(
        self, member: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``candidates`` that match ``member``, and their Jaccard similarities."""
        member_set = self._sets[member]
        candidate_sets = self._sets.take(candidates)
        self._is_held[member_set] = True
        overlaps = np.add.reduceat(
            self._is_held[candidate_sets.values],
            candidate_sets.offsets[:-1],
            dtype=np.int64,
        )
        self._is_held[member_set] = False
        is_match = self._similarity.suffices(
            overlaps, len(member_set), candidate_sets.lengths
        )
        return (
            candidates[is_match],
            (overlaps / (len(member_set) + candidate_sets.lengths - overlaps))[
                is_match
            ],
        )


def _find_tile_spanning_edges(rows: pa.Table, similarity: SimilarityConfig) -> Columns:
    """Return edges that merge the components connected in this tile. Pairs within a component are not compared."""
    tile = _Tile(rows, similarity)
    initial_labels = rows["component"].to_numpy()
    labels = initial_labels.copy()
    for member, candidates in tile.candidates():
        # Try one representative per component first, which is usually enough.
        for probes in (
            candidates[np.unique(labels[candidates], return_index=True)[1]],
            candidates,
        ):
            if len(unmerged := probes[labels[probes] != labels[member]]):
                merged = np.append(
                    labels[tile.verify(member, unmerged)[0]], labels[member]
                )
                labels[np.isin(labels, merged)] = merged.min()
    high, first_indices = np.unique(initial_labels, return_index=True)
    has_merged = labels[first_indices] != high
    return {"low": labels[first_indices][has_merged], "high": high[has_merged]}


def _find_tile_edges(rows: pa.Table, similarity: SimilarityConfig) -> Columns:
    """Return only the edges between the tile's two blocks, so that each edge is found in exactly one tile."""
    tile = _Tile(rows, similarity)
    ids = rows["doc_id"].to_numpy()
    blocks = rows["block"].to_numpy()
    block_id_sum = sum(rows["tile"][0].as_py())
    edges = []
    for member, candidates in tile.candidates():
        matches, jaccard = tile.verify(
            member, candidates[blocks[candidates] == block_id_sum - blocks[member]]
        )
        edges.append(
            (
                np.minimum(ids[matches], ids[member]),
                np.maximum(ids[matches], ids[member]),
                jaccard,
            )
        )
    return dict(
        zip(
            ("low", "high", "jaccard"),
            map(np.concatenate, zip(*edges, strict=True)),
            strict=True,
        )
    )
