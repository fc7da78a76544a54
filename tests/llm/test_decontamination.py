import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_clashing_columns
from tests.support import assert_same_rows, make_dataframe, collect_records, values
from tillroll.llm import decontamination, jobs
from tillroll.llm.cgk import find_closest_match
from tillroll.llm.decontamination import drop_contaminated, find_leaks, with_long_lines
from tillroll.llm.tables import read_table


def reference_closest_match(pattern, text):
    text, positions = np.array(text), np.arange(len(text) + 1)
    row = np.zeros_like(positions)
    for prefix_len, symbol in enumerate(pattern, 1):
        row = np.append(
            prefix_len, np.minimum(row[:-1] + (text != symbol), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row.min(), row.argmin()


def reference_word_hashes(text):
    return [
        hash(word) for word in re.findall("[a-z0-9\x80-\U0010ffff]+", text.casefold())
    ]


def make_benchmark(spark, texts):
    return make_dataframe(spark, "item_id long, text string", enumerate(texts))


@settings(database=None, max_examples=500)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=100),
)
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    assert find_closest_match(pattern, text) == reference_closest_match(pattern, text)


def test_job_matches_brute_force(spark, data_dir):
    sf_dir = str(data_dir / "sf0.001")
    texts = [
        (n, reference_word_hashes(text))
        for n, text in values(read_table(spark, sf_dir, "documents"), "doc_id", "text")
    ]
    items = [
        (n, reference_word_hashes(text))
        for n, text in values(read_table(spark, sf_dir, "benchmark"), "item_id", "text")
    ]
    candidates = [
        (doc_id, item_id, *reference_closest_match(a, b), len(a))
        for doc_id, b in texts
        for item_id, a in items
    ]
    expected = [match for match in candidates if match[2] <= match[4] // 5]
    leaks_df = jobs.benchmark_leaks(spark, sf_dir)
    assert (
        values(leaks_df, "doc_id", "item_id", "edit_distance", "end_word", "item_words")
        == expected
        != []
    )


def test_finds_heavily_edited_items_with_target_recall_and_exact_distance(
    spark, writer
):
    items = [writer.words(count) for count in (*range(5, 80), 150, 400)] * 4
    contaminated = [
        writer.words(30) + writer.edited(item, len(item) // 5) + writer.words(30)
        for item in items
    ]
    non_matches = [
        writer.words(30) + item[: len(item) * 2 // 3] + writer.words(30)
        for item in items
    ]
    corpus = make_documents(
        spark, [" ".join(words) for words in contaminated + non_matches]
    )
    leaks_df = find_leaks(
        corpus, make_benchmark(spark, [" ".join(item) for item in items[:77]])
    )

    expected = {
        (n, n % 77, *reference_closest_match(item, contaminated[n]))
        for n, item in enumerate(items)
    }
    actual = set(values(leaks_df, "doc_id", "item_id", "edit_distance", "end_word"))
    assert actual <= expected
    assert len(actual) >= 0.98 * len(expected)


@pytest.mark.parametrize(
    "block_bytes",
    [decontamination.BLOCK_BYTES, 300],
    ids=["one block", "several blocks"],
)
def test_finds_edge_case_items_at_any_position(spark, writer, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    item = writer.line(20)
    suffix = " ".join(EDGE_CASE_TEXTS[-1].split()[-15:])
    items = make_benchmark(
        spark,
        [
            None,
            "",
            "?!",
            "One",
            "so so so so so so",
            "große straße",
            item,
            item,
            suffix,
        ],
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "GROSSE, STRASSE!"),
        (21, item),
        (21, item),
        (22, item[:70]),
        (23, item[70:]),
    ]
    corpus = with_clashing_columns(
        make_documents(spark, [*rows, (None, f"({item.upper()})")])
    )

    expected_leaks = [
        (3, 3),
        (4, 3),
        (10, 4),
        (11, 8),
        (20, 5),
        (21, 6),
        (21, 7),
        (None, 6),
        (None, 7),
    ]
    assert values(find_leaks(corpus, items), "doc_id", "item_id") == expected_leaks
    clean_df = corpus.where("doc_id NOT IN (3, 4, 10, 11, 20, 21)")
    assert_same_rows(
        collect_records(drop_contaminated(corpus, items)), collect_records(clean_df)
    )


def test_with_long_lines_matches_long_lines_individually(spark, writer):
    long, short = writer.line(13), writer.line(12)
    items = make_benchmark(spark, [f"{long}\n{short}", None])
    corpus = make_documents(spark, [long, short])
    assert find_leaks(corpus, items).isEmpty()
    assert values(find_leaks(corpus, with_long_lines(items)), "doc_id") == [0]


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    assert find_leaks(
        make_documents(spark, []), make_benchmark(spark, ["a text"])
    ).isEmpty()
    assert find_leaks(
        make_documents(spark, ["a text"]), make_benchmark(spark, [])
    ).isEmpty()
    assert find_leaks(
        make_documents(spark, [None]), make_benchmark(spark, ["a text", "word"])
    ).isEmpty()
