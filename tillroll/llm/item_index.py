"""An LSH index over a bounded block of benchmark items, probed with sliding windows of each document.

Items of similar length share a window size and a set of CGK walks. Walks are added until the fraction of randomly
edited items that collide with their original reaches the target recall. Very long items are split into parts, at
least one of which has no more than its proportional share of the edits (pigeonhole principle).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillroll.llm import arrays
from tillroll.llm.arrays import Lists
from tillroll.llm.cgk import PADDING, Walks

_WINDOW_SIZES = np.array([1, 2, 3, 4, 5, 7, 9, 12, 15, 19, 24, 30, 38, 48, 60])
_MAX_PART_WORDS = 75

_RECALL_TRIALS = 400
_WALK_BATCH_SIZE = 16
_KEY_BATCH_SIZE = 32_768
_SLOTS_PER_WORD_PAIR = 16


@dataclass(frozen=True)
class _SizeClass:
    """Hash table for the parts that share a window size. A window is probed only if at least ``min_pairs``
    bigrams within ``span`` words of its start also occur in these parts."""

    window: int
    span: int
    min_pairs: int
    walks: Walks
    sorted_keys: np.ndarray
    parts: np.ndarray

    def probe(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the distinct (window, part) pairs that share a bucket."""
        keys = self.walks.keys(windows).ravel()
        bucket_starts = np.searchsorted(self.sorted_keys, keys)
        hits = np.flatnonzero(self.sorted_keys.take(bucket_starts, mode="clip") == keys)
        counts = (
            np.searchsorted(self.sorted_keys, keys[hits], side="right")
            - bucket_starts[hits]
        )
        parts = self.parts[arrays.span_indices(bucket_starts[hits], counts)]
        pairs = np.unique(
            parts * np.int64(len(windows))
            + np.repeat(hits // self.walks.repetitions, counts)
        )
        return pairs % len(windows), pairs // len(windows)


class ItemIndex:
    def __init__(
        self, items: Lists, max_edits: np.ndarray, target_recall: float, seed: int
    ):
        part_counts = -(-items.lengths // _MAX_PART_WORDS)
        self._item_of_part = np.repeat(np.arange(len(items)), part_counts)
        item_lengths = items.lengths[self._item_of_part]
        self._start_in_item = (
            arrays.span_indices(np.zeros_like(part_counts), part_counts)
            * item_lengths
            // part_counts[self._item_of_part]
        )
        starts = items.offsets[self._item_of_part] + self._start_in_item
        parts = Lists(items.values, np.append(starts, len(items.values)))
        edits = max_edits[self._item_of_part] * parts.lengths // item_lengths

        self._classes_with_pair = np.zeros(
            1 << (_SLOTS_PER_WORD_PAIR * len(items.values)).bit_length(), np.uint16
        )
        slots, is_pair = self._pair_slots(parts)
        min_intact_pairs = (
            parts.totals(is_pair) - 2 * edits
        )  # Each edit changes at most two bigrams.
        window_sizes = _WINDOW_SIZES[
            np.searchsorted(_WINDOW_SIZES, parts.lengths, side="right") - 1
        ]
        self._classes = []
        for bit, window in enumerate(np.unique(window_sizes).tolist()):
            part_ids = np.flatnonzero(window_sizes == window)
            self._classes_with_pair[
                slots[is_pair & (window_sizes[parts.owners] == window)]
            ] |= (1 << bit)
            rng = np.random.default_rng([seed, window])
            walks = _calibrate_walks(
                rng, parts.take(part_ids), edits[part_ids], window, target_recall
            )
            keys = walks.keys(
                _extract_windows(parts, parts.offsets[part_ids], window)
            ).ravel()
            order = np.argsort(keys)
            span = int(np.max(parts.lengths[part_ids] + edits[part_ids]))
            min_pairs = int(np.min(min_intact_pairs[part_ids]))
            key_part_ids = part_ids[order // walks.repetitions].astype(np.int32)
            self._classes.append(
                _SizeClass(window, span, min_pairs, walks, keys[order], key_part_ids)
            )

    def candidates(self, words: Lists) -> Iterator[tuple[int, int, int]]:
        """Yield candidate matches as (text index, item index, approximate start offset in words).

        A window starts at every word. Windows with too few indexed bigrams to match any item are skipped before
        embedding. This prefilter adds no false negatives and prunes nearly all of an uncontaminated text.
        """
        slots, is_pair = self._pair_slots(words)
        class_masks = self._classes_with_pair[slots] * is_pair
        for bit, size_class in enumerate(self._classes):
            starts = _find_dense_starts(
                (class_masks & (1 << bit)) != 0, size_class.span, size_class.min_pairs
            )
            batch_size = max(1, _KEY_BATCH_SIZE // size_class.walks.repetitions)
            for batch_starts in (
                starts[offset : offset + batch_size]
                for offset in range(0, len(starts), batch_size)
            ):
                windows, parts = size_class.probe(
                    _extract_windows(words, batch_starts, size_class.window)
                )
                text_indices = (
                    np.searchsorted(words.offsets, batch_starts[windows], side="right")
                    - 1
                )
                item_starts = (
                    batch_starts[windows]
                    - words.offsets[text_indices]
                    - self._start_in_item[parts]
                )
                yield from zip(
                    text_indices.tolist(),
                    self._item_of_part[parts].tolist(),
                    item_starts.tolist(),
                    strict=True,
                )

    def _pair_slots(self, words: Lists) -> tuple[np.ndarray, np.ndarray]:
        """Return each bigram's hash slot and a validity mask. Repeated-word bigrams are excluded as uninformative."""
        hashes, in_bounds = arrays.window_hashes(words, 2)
        slots = hashes.view(np.int64) & (len(self._classes_with_pair) - 1)
        return slots, in_bounds & (words.values != np.roll(words.values, -1))


def _find_dense_starts(is_hit: np.ndarray, span: int, min_hits: int) -> np.ndarray:
    """Return the start positions of the windows of length ``span`` that contain at least ``min_hits`` hits."""
    if min_hits < 1:
        return np.arange(len(is_hit))
    hits = np.flatnonzero(is_hit)
    last_hits = hits[min_hits - 1 :]
    first_hits = hits[: len(last_hits)]
    earliest_starts = np.maximum(
        last_hits - span + 1, np.append(0, hits + 1)[: len(last_hits)]
    )
    is_dense = earliest_starts <= first_hits
    return arrays.span_indices(
        earliest_starts[is_dense], (first_hits - earliest_starts + 1)[is_dense]
    )


def _extract_windows(words: Lists, starts: np.ndarray, size: int) -> np.ndarray:
    """Return one row of ``size`` words per start position, padded past the end of its text."""
    positions = starts[:, None] + np.arange(size)
    ends = words.offsets[np.searchsorted(words.offsets, starts, side="right")]
    return np.where(
        positions < ends[:, None], words.values.take(positions, mode="clip"), PADDING
    )


def _calibrate_walks(
    rng: np.random.Generator,
    parts: Lists,
    edits: np.ndarray,
    window: int,
    target_recall: float,
) -> Walks:
    """Add walks until ``target_recall`` is reached in the worst case: parts with the maximum allowed edits."""
    sampled_parts = rng.integers(len(parts), size=_RECALL_TRIALS)
    originals = _extract_windows(parts, parts.offsets[sampled_parts], window)
    edited = np.array(
        [
            _apply_random_edits(rng, parts[part], edits[part], window)
            for part in sampled_parts
        ],
        np.uint64,
    )
    walks = Walks.draw(rng, window, 0)
    while len(originals) > (1 - target_recall) * _RECALL_TRIALS:
        new_walks = Walks.draw(rng, window, _WALK_BATCH_SIZE)
        is_missed = (new_walks.keys(originals) != new_walks.keys(edited)).all(axis=1)
        walks = walks + new_walks
        originals = originals[is_missed]
        edited = edited[is_missed]
    return walks


def _apply_random_edits(
    rng: np.random.Generator, words: np.ndarray, num_edits: int, window: int
) -> list[int]:
    """Return the first window of ``words`` after applying random insertions, deletions and substitutions."""
    words = words.tolist()
    for raw_position, edit_type, new_word in rng.integers(
        1, 2**64, size=(num_edits, 3), dtype=np.uint64
    ).tolist():
        position, (num_removed, num_added) = (
            raw_position % len(words),
            ((0, 1), (1, 0), (1, 1))[edit_type % 3],
        )
        words[position : position + num_removed] = [new_word] * num_added
    return (words + [int(PADDING)] * window)[:window]
