"""Tests that vectorised word hashing and tokenisation match their reference implementations."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, WORD_PATTERN, tokenizer_path
from tillroll.llm import arrays, tasks, tokens

EDGE_CASE_CHARACTERS = " \n\t\r'abs1.,#éß\u00a0\u0085\u1680\u2003\u3000\x00\x1c😀"
TEXT_PARTS_STRATEGY = st.lists(
    st.sampled_from([*EDGE_CASE_CHARACTERS, "\n\n", "<|endoftext|>"]), max_size=90
)
TEXTS_STRATEGY = st.lists(st.none() | TEXT_PARTS_STRATEGY.map("".join), max_size=6)


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = arrays.word_hashes(pa.array(["skipped", *texts], pa.string())[1:])
    pairs = {
        pair
        for row, text in enumerate(texts)
        for pair in zip(WORD_PATTERN.findall(text or ""), hashes[row], strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_word_hash_depends_on_every_byte_at_any_length():
    words = {
        "a" * before + letter + "a" * after
        for before in range(40)
        for after in range(40)
        for letter in "ab\0"
    }
    assert len(set(arrays.word_hashes(pa.array([" ".join(words)])).values)) == len(
        words
    )


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["aaaa", None, "bbbb", "c" * 50, "", "d"])
    assert list(tasks.iter_slices(texts, 8)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert list(tasks.iter_slices(texts[:0])) == []


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(tokenizer_path(request.param))
    return tokens.Encoder(tokenizer.to_str()), tokenizer


def assert_same_ids(encoders, texts):
    caching_encoder, tokenizer = encoders
    ids = caching_encoder.encode(pa.array(texts, pa.string())).to_arrow().to_pylist()
    assert ids == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(database=None, deadline=None, max_examples=1000)
@given(TEXTS_STRATEGY)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    assert_same_ids(encoders, texts)


def test_full_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 0)
    assert_same_ids(encoders, EDGE_CASE_TEXTS[:-1] * 2)
