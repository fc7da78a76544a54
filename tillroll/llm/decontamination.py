"""Detect exact and fuzzy matches of benchmark items in documents.

Items are indexed in blocks of bounded size, and each block is broadcast to the tasks that scan the corpus, so
documents are not shuffled. Each task hashes item-sized windows with CGK walks, probes the index, and verifies
candidates by exact edit distance. There are no false positives, exact matches are never missed, and items with
the maximum allowed number of edits are found at the target recall.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    regexp_count,
    split,
    struct,
    xxhash64,
)

from tillroll.llm import arrays
from tillroll.llm.arrays import Lists
from tillroll.llm.cgk import find_closest_match
from tillroll.llm.frames import exclude_documents
from tillroll.llm.item_index import ItemIndex
from tillroll.llm.tasks import Columns, map_texts

# Approximate size of the item text in one block. The block's index can be up to 20 times as large.
BLOCK_BYTES = 4 * 1024 * 1024
_BYTES_PER_ITEM = 64

_LEAKS_SCHEMA = (
    "doc_id long, item_id long, edit_distance int, item_words int, end_word long"
)


@dataclass(frozen=True)
class LeakTolerance:
    """Match settings. A span is a leak if its word edit distance is at most ``max_edit_percent`` of the item's length."""

    max_edit_percent: int = 20
    target_recall: float = 0.99
    seed: int = 0

    def __post_init__(self):
        if not (0 <= self.max_edit_percent < 50 and 0 < self.target_recall < 1):
            raise ValueError(
                "The edits must be under half of an item, and the recall between 0 and 1"
            )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: LeakTolerance = LeakTolerance(),
) -> DataFrame:
    """Return the closest match for each matching ``doc_id`` and ``item_id``, breaking ties by earliest position.

    ``edit_distance`` counts word insertions, deletions and substitutions, ``item_words`` is the item's length, and
    ``end_word`` is the match's end offset in words. Matching ignores case and ASCII punctuation.
    Documents and items whose text is null or has no words never match. Rows with the same id, including null,
    are grouped together. Other columns are ignored.
    """
    items = (
        benchmark.where(col("text").isNotNull()).select("item_id", "text").distinct()
    )
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / BLOCK_BYTES)
    blocks = (
        items.where(pmod(xxhash64("item_id", "text"), lit(num_blocks)) == n)
        for n in range(num_blocks)
    )
    texts = documents.select("doc_id", "text")
    matches = reduce(
        DataFrame.union,
        (_search_block(texts, block.toArrow(), tolerance) for block in blocks),
    )
    closest = F.min(struct("edit_distance", "end_word", "item_words")).alias("closest")
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(closest)
        .select("doc_id", "item_id", "closest.*")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: LeakTolerance = LeakTolerance(),
) -> DataFrame:
    """Drop the documents whose id is reported by ``find_leaks``, preserving all columns."""
    return exclude_documents(documents, find_leaks(documents, benchmark, tolerance))


def with_long_lines(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Add each item's long lines as rows with the same ``item_id``, to match documents that had lines removed."""
    word_pattern = lit(r"[\p{L}\p{N}]+")
    long_lines = F.filter(
        split("text", "\n"), lambda line: regexp_count(line, word_pattern) >= min_words
    )
    return benchmark.select(
        "item_id", explode(array_union(array("text"), long_lines)).alias("text")
    )


def normalized_word_hashes(texts: pa.Array) -> Lists:
    """Hash words, ignoring case and ASCII punctuation. ß is normalized to ss because it uppercases to SS."""
    return arrays.word_hashes(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), arrays.is_alphanumeric
    )


def _search_block(
    texts: DataFrame, block: pa.Table, tolerance: LeakTolerance
) -> DataFrame:
    block = block.sort_by([("text", "ascending"), ("item_id", "ascending")])
    items = normalized_word_hashes(block["text"].combine_chunks())
    max_edits = items.lengths * tolerance.max_edit_percent // 100
    index = ItemIndex(items, max_edits, tolerance.target_recall, tolerance.seed)
    broadcast_block = texts.sparkSession.sparkContext.broadcast(
        (block["item_id"].to_pylist(), items, max_edits, index)
    )

    def search_batch(batch: pa.RecordBatch) -> Columns:
        item_ids, items, max_edits, index = broadcast_block.value
        words = normalized_word_hashes(batch["text"])
        candidates = defaultdict(set)
        for row, item, start in index.candidates(words):
            candidates[row, item].add(start)
        leaks = {
            "doc_id": [],
            "item_id": [],
            "edit_distance": [],
            "item_words": [],
            "end_word": [],
        }
        for (row, item), starts in candidates.items():
            pattern = items[item].tolist()
            edit_limit = int(max_edits[item])
            distance, end = min(
                _verify_candidates(pattern, words[row], sorted(starts), edit_limit)
            )
            if distance <= edit_limit:
                leak = (
                    batch["doc_id"][row].as_py(),
                    item_ids[item],
                    distance,
                    len(pattern),
                    end,
                )
                for column, value in zip(leaks.values(), leak, strict=True):
                    column.append(value)
        return leaks

    return map_texts(texts, search_batch, _LEAKS_SCHEMA)


def _verify_candidates(
    pattern: list[int], text: np.ndarray, candidate_starts: list[int], max_edits: int
) -> Iterator[tuple[int, int]]:
    """Yield the closest match in the span around each candidate start, merging overlapping spans first."""
    spans = []
    for candidate_start in candidate_starts:
        start = max(candidate_start - 2 * max_edits, 0)
        end = max(candidate_start + len(pattern) + 2 * max_edits, 0)
        spans.append(
            (spans.pop()[0] if spans and start <= spans[-1][1] else start, end)
        )
    for start, end in spans:
        distance, match_end = find_closest_match(pattern, text[start:end].tolist())
        yield distance, start + match_end
