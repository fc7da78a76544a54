"""Locality-sensitive hashing (LSH) for edit distance, and exact edit distance for verifying candidates.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string. Each step emits the
current symbol, and a random bit derived from the step and the symbol decides whether to advance. Two walks
misaligned by an edit soon resynchronize, so a small edit distance maps to a small Hamming distance. Similar strings
are therefore much more likely than dissimilar ones to match on a few sampled output positions.
"""

from dataclasses import dataclass

import numpy as np

PADDING = np.uint64(0)

_SAMPLED_POSITIONS = 4


@dataclass(frozen=True)
class Walks:
    """Independent CGK embeddings, each with its own sampled positions. Both arrays have shape (steps, repetitions)."""

    coins: np.ndarray
    sample_weights: np.ndarray

    @classmethod
    def draw(cls, rng: np.random.Generator, length: int, repetitions: int) -> "Walks":
        """Generate random walks of ``2 * length`` steps for strings of the given ``length``."""
        coins, weights = rng.integers(
            2**64, size=(2, 2 * length, repetitions), dtype=np.uint64
        ) | np.uint64(1)
        is_sampled = rng.random(weights.shape).argsort(axis=0) < _SAMPLED_POSITIONS
        return cls(coins, weights * is_sampled)

    @property
    def repetitions(self) -> int:
        return self.coins.shape[1]

    def __add__(self, other: "Walks") -> "Walks":
        return Walks(
            np.hstack([self.coins, other.coins]),
            np.hstack([self.sample_weights, other.sample_weights]),
        )

    def keys(self, strings: np.ndarray) -> np.ndarray:
        """Return the LSH bucket key for each row of ``strings`` and each repetition. Walks stop at ``PADDING``."""
        count, length = strings.shape
        symbols = np.pad(strings, ((0, 0), (0, 1)), constant_values=PADDING).ravel()
        positions = np.repeat(
            np.arange(count) * (length + 1), self.repetitions
        ).reshape(count, self.repetitions)
        keys = np.broadcast_to(self.coins[0], positions.shape).copy()
        for coins, weights in zip(self.coins, self.sample_weights, strict=True):
            emitted = symbols[positions]
            keys += emitted * weights
            positions += (emitted * coins).view(np.int64) < 0
        return keys


def find_closest_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and the end of the first such span.

    Uses Myers's bit-vector algorithm (1999): ``vertical_pos`` and ``vertical_neg`` mark the rows where the current
    column of the distance matrix increases or decreases by one.
    """
    symbol_masks: dict[int, int] = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vertical_pos = all_rows_mask
    vertical_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        if horizontal_pos & last_row_mask:
            distance += 1
        elif horizontal_neg & last_row_mask:
            distance -= 1
            best = min(best, (distance, end))
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & all_rows_mask
        vertical_neg = (horizontal_pos << 1) & diagonal_zero & all_rows_mask
    return best
