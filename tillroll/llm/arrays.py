"""Ragged arrays backed by flat NumPy buffers, and vectorized word hashing."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_LONG_SPAN_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit permutation in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Update each sequence hash with the next element of its sequence."""
    return (hashes ^ (hashes >> np.uint64(32))) * _ODD_MULTIPLIER + next_values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous spans with the given lengths, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Lists:
    """A ragged array in which list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Lists":
        return cls(
            pc.list_flatten(lists).to_numpy(),
            lengths_to_offsets(pc.list_value_length(lists).to_numpy()),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting uint64 as int64 because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def totals(self, amounts: np.ndarray) -> np.ndarray:
        """Sum ``amounts`` per list, given one amount per value."""
        return np.diff(lengths_to_offsets(amounts)[self.offsets])

    def where(self, mask: np.ndarray) -> "Lists":
        return Lists(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def take(self, indices: np.ndarray) -> "Lists":
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Lists(
            self.values[span_indices(starts, lengths)], lengths_to_offsets(lengths)
        )


def encode_utf8(texts: pa.Array, ending: str = "") -> Lists:
    """Return the UTF-8 bytes of each text with ``ending`` appended. Nulls are treated as empty strings."""
    texts = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), ending, ""
    )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1).astype(np.int64)
    return Lists(np.frombuffer(data, np.uint8, offsets[-1]), offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``. Hashing of short spans is vectorized over 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = combine_hashes(
        lengths.astype(np.uint64),
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        next_chunks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending]) + next_chunks
        pending = pending[remaining_bytes > 8]
    view = memoryview(padded)
    long_spans = zip(starts[pending].tolist(), ends[pending].tolist(), strict=True)
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(view[start:end]) for start, end in long_spans),
        np.uint64,
    )
    return mix64(hashes)


def is_visible(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space and U+0009 to U+000D)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to ASCII letters, digits or any non-ASCII character."""
    lowercased = data | 0x20
    return (
        (data >= 0x80)
        | ((lowercased >= ord("a")) & (lowercased <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )


def word_hashes(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray] = is_visible
) -> Lists:
    """Hash every word of each text. A word is a run of bytes that satisfy ``is_word_byte``."""
    data = encode_utf8(texts, ending="\n")
    boundaries = np.flatnonzero(np.diff(is_word_byte(data.values), prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return Lists(
        span_hashes(data.values, starts, ends), np.searchsorted(starts, data.offsets)
    )


def window_hashes(words: Lists, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the ``width``-word n-gram starting at each word, and a mask of those within a single text."""
    count = len(words.values)
    padded = np.concatenate([words.values, np.zeros(width, np.uint64)])
    hashes = words.values
    for step in range(1, width):
        hashes = combine_hashes(hashes, padded[step : step + count])
    in_bounds = np.arange(width, count + width) <= np.repeat(
        words.offsets[1:], words.lengths
    )
    return mix64(hashes), in_bounds
