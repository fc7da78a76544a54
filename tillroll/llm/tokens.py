"""Encode whole texts as token ids, using a vocabulary file from the tokenizers library.

A byte-level BPE never merges a word with the whitespace or punctuation after it. Texts are therefore split at those
boundaries, each distinct word is encoded once, and its ids are reused for its other occurrences. The result is
identical to calling the tokenizer directly.
"""

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillroll.llm.arrays import Lists, lengths_to_offsets, encode_utf8

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Larger slices contain more duplicate words, which are encoded only once.
SLICE_BYTES = 4 * 1024 * 1024

_MAX_REMEMBERED_BYTES = 32 * 1024 * 1024
_TEXTS_PER_CALL = 256

_GAPS, _MARKS = " \n", "!#$%&)*,.:;?"
_IS_GAP, _IS_MARK, _IS_LETTER = (
    np.isin(range(256), list(chars.encode()))
    for chars in (_GAPS, _MARKS, ascii_letters)
)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition, so that executors do not need the vocabulary file."""

    definition: Broadcast
    size: int

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Load and broadcast the vocabulary at ``path``, or the default vocabulary in ``TOKENIZER_DIR``."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text(encoding="utf-8")
        max_id = max(Tokenizer.from_str(definition).get_vocab().values())
        return cls(spark.sparkContext.broadcast(definition), max_id + 1)

    def id_type(self, eos_id: int) -> str:
        """Return the narrowest little-endian NumPy dtype that holds every token id."""
        return "<u2" if max(self.size - 1, eos_id) <= 0xFFFF else "<u4"

    def encode(self, texts: pa.Array, eos_id: int) -> Lists:
        """Encode each text without adding special tokens, then append ``eos_id``. Null text is treated as empty."""
        ids = _get_encoder(self.definition.value).encode(texts)
        return Lists(
            np.insert(ids.values, ids.offsets[1:], eos_id),
            ids.offsets + np.arange(len(ids) + 1),
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> "Encoder":
    return Encoder(definition)


class Encoder:
    """A tokenizer with a bounded word cache. Entries are never evicted, since common words tend to appear early."""

    def __init__(self, definition: str):
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark already runs a task on every core.
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._encodes_words_apart = _encodes_words_apart(json.loads(definition))
        self._words = pa.array([], pa.string())
        self._word_ids = Lists(np.zeros(0, np.int32), np.zeros(1, np.int64))

    def encode(self, texts: pa.Array) -> Lists:
        if not self._encodes_words_apart:
            return self._ask_tokenizer(texts.fill_null(""))
        words, word_offsets = _pretokenise(encode_utf8(texts))
        words = words.dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices.to_numpy())
        return Lists(ids.values, ids.offsets[word_offsets])

    def _ask_tokenizer(self, texts: pa.Array) -> Lists:
        ids = [
            encoding.ids
            for batch in batched(texts.to_pylist(), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]
        return Lists(
            np.fromiter(chain.from_iterable(ids), np.int32),
            lengths_to_offsets(np.fromiter(map(len, ids), np.int64)),
        )

    def _ids_of(self, distinct_words: pa.Array) -> Lists:
        cache_to_input = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(cache_to_input >= 0)
        lookup_indices = np.full(len(distinct_words), -1)
        lookup_indices[cache_to_input[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(lookup_indices < 0)
        lookup_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = distinct_words.take(cache_misses)
        cached_ids = self._word_ids
        new_ids = self._ask_tokenizer(new_words)
        offsets = np.append(
            cached_ids.offsets, len(cached_ids.values) + new_ids.offsets[1:]
        )
        word_ids = Lists(np.append(cached_ids.values, new_ids.values), offsets)
        if (
            self._words.nbytes + word_ids.values.nbytes + word_ids.offsets.nbytes
            <= _MAX_REMEMBERED_BYTES
        ):
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(lookup_indices)


def _encodes_words_apart(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    may_split_added_token = any(
        {*token["content"]} & {*_GAPS, *_MARKS}
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        for token in definition["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or definition["normalizer"]
            or definition["model"].get("dropout")
        )
        and not may_split_added_token
    )


def _pretokenise(texts: Lists) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, and return the words and the index of each text's first word.

    Splits before a space or newline that definitely does not follow whitespace, and before punctuation after a letter.
    """
    data = texts.values
    candidates = np.flatnonzero((_IS_GAP | _IS_MARK)[data])
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1, E2 or E3.
    ends_word = (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        _IS_GAP[data[candidates]], ends_word, _IS_LETTER[prev1]
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, texts.offsets)
