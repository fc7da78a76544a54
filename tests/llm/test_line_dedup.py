from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_clashing_columns
from tests.support import collect_by_key, values
from tillroll.llm import jobs
from tillroll.llm.arrays import Lists
from tillroll.llm.line_dedup import dedup_lines, drop_copied_lines
from tillroll.llm.line_runs import iter_line_runs
from tillroll.llm.patience import align, find_common_blocks
from tillroll.llm.tables import read_table


def longest_common_length(left, right):
    row = [0] * (len(right) + 1)
    for left_line in left:
        prev_row, row = row, [0]
        for j, right_line in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_line == right_line
                else max(prev_row[j + 1], row[-1])
            )
    return row[-1]


def find_shared_lines(lines, other_lines, block_bytes=40):
    """Return the indices of ``lines`` in common runs that meet the size threshold, trying all start position pairs."""
    min_bytes = max(min(block_bytes, sum(map(len, lines))), 1)
    shared = set()
    for start, other_start in product(range(len(lines)), range(len(other_lines))):
        stop, other_stop = start, other_start
        while (
            stop < len(lines)
            and other_stop < len(other_lines)
            and lines[stop] == other_lines[other_stop]
        ):
            stop, other_stop = stop + 1, other_stop + 1
        if sum(map(len, lines[start:stop])) >= min_bytes:
            shared.update(range(start, stop))
    return shared


def brute_force_dedup(texts):
    """Yield ``(doc_id, deduplicated text)`` by comparing each document with every earlier one."""
    lines_by_doc = {
        doc_id: [line.strip() for line in text.encode().split(b"\n")]
        for doc_id, text in texts.items()
    }
    for doc_id, lines in lines_by_doc.items():
        non_blank, removed = set(lines) - {b""}, set()
        for other_id, other_lines in lines_by_doc.items():
            if other_id < doc_id and not non_blank.isdisjoint(other_lines):
                removed |= find_shared_lines(lines, other_lines)
        yield doc_id, "\n".join(
            line for i, line in enumerate(texts[doc_id].split("\n")) if i not in removed
        )


@settings(database=None)
@given(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_align_pairs_equal_lines_in_order(left, right):
    matches = align(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(
        i < next_i and j < next_j for (i, j), (next_i, next_j) in pairwise(matches)
    )


@settings(database=None)
@given(
    st.lists(st.integers(0, 20), unique=True), st.lists(st.integers(0, 20), unique=True)
)
def test_align_is_optimal_for_unique_lines(left, right):
    assert len(align(left, right)) == longest_common_length(left, right)


def test_repeated_lines_are_aligned_only_next_to_unique_ones():
    assert find_common_blocks("x--a-b--y--z", "p--a-b--q--r") == [range(1, 8)]


@settings(database=None, deadline=None, max_examples=1_000)
@given(
    st.lists(st.integers(0, 5), max_size=20),
    st.lists(st.integers(0, 5), max_size=20),
    st.integers(0, 12),
)
def test_shared_line_runs_match_brute_force(left, right, block_bytes):
    lines = Lists.from_arrow(
        pa.array([left, right], pa.list_(pa.int64()))
    )  # Each line's size is also its hash.
    runs = [
        run
        for batch in iter_line_runs(lines, lines, block_bytes)
        for run in zip(*batch)
    ]
    assert len({run[:3] for run in runs}) == len(runs)
    right_runs = {
        key: right[start:stop] for row, start, stop, key, _ in runs if row == 1
    }
    shared = [
        (start, stop, key)
        for row, start, stop, key, is_block in runs
        if row == 0 and is_block and key in right_runs
    ]
    assert all(left[start:stop] == right_runs[key] for start, stop, key in shared)
    expected = find_shared_lines(
        ["x" * size for size in left], ["x" * size for size in right], block_bytes
    )
    assert {i for start, stop, _ in shared for i in range(start, stop)} == expected


def test_job_matches_brute_force(spark, sample_dir):
    texts = collect_by_key(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert (
        collect_by_key(jobs.deduplicated_lines(spark, sample_dir), "doc_id", "text")
        == dict(brute_force_dedup(texts))
        != texts
    )


def test_removes_duplicate_blocks_from_later_document_but_keeps_short_matches(
    spark, writer
):
    a, b, c, d, unique_1, unique_2 = writer.lines(6)
    texts = [
        [a, "", b, "Yes.", c],
        [d],
        [unique_1, f"  {a}\r", "", b, unique_2, d],
        ["Yes.", writer.line()],
    ]
    deduped_df = dedup_lines(
        make_documents(spark, ["\n".join(lines) for lines in texts])
    )
    assert collect_by_key(
        deduped_df.where("size(removed_lines) > 0"),
        "doc_id",
        "text",
        "removed_lines",
        "copied_from",
    ) == {2: (f"{unique_1}\n{unique_2}", [1, 2, 3, 5], [0, 1])}


def test_removes_reordered_and_repeated_passages(spark, writer):
    long = writer.text(7)
    short = writer.text(5)
    repeated = writer.line(60)
    unique = writer.lines(11)
    texts = [
        [long, short],
        [unique[0], repeated, unique[1], repeated, unique[2]],
        [unique[3], short, unique[4], long, unique[5]],
        [unique[6], repeated, unique[7]],
        [unique[8], short, unique[9], short, unique[10]],
    ]
    actual = collect_by_key(
        dedup_lines(make_documents(spark, ["\n".join(lines) for lines in texts])),
        "doc_id",
        "text",
    )
    assert actual == dict(
        enumerate(map("\n".join, [*texts[:2], unique[3:6], unique[6:8], unique[8:11]]))
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_keeps_only_first_occurrence_of_frequent_passages_footers_and_documents(
    spark, writer
):
    passage = writer.text(5)
    footer = writer.line()
    unique = [writer.text(3) for _ in range(80)]
    texts = (
        [f"{text}\n{passage}" for text in unique[:40]]
        + [f"{text}\n{footer}" for text in unique[40:]]
        + ["Hi\nall"] * 40
    )
    actual = collect_by_key(
        drop_copied_lines(make_documents(spark, texts)), "doc_id", "text"
    )
    assert actual == dict(
        enumerate([texts[0], *unique[1:40], texts[40], *unique[41:], texts[80]])
    )


def test_block_removal_depends_on_size_not_document_frequency(spark, writer):
    texts, expected = [], []
    for num_docs in (2, 16, 17, 150):
        for sizes in ([39], [40], [199], [19, 20], [20, 20], [60, 70]):
            block = "\n".join(
                "".join(writer.choices("abcdefgh", k=size)) for size in sizes
            )
            unique = [writer.text(4) for _ in range(num_docs)]
            full_texts = [f"{text}\n{block}" for text in unique]
            texts += full_texts
            expected += [full_texts[0], *unique[1:]] if sum(sizes) >= 40 else full_texts
    assert collect_by_key(
        dedup_lines(make_documents(spark, texts)), "doc_id", "text"
    ) == dict(enumerate(expected))


@pytest.mark.usefixtures("without_broadcasts")
def test_removes_frequent_passage_whose_lines_first_appear_in_different_documents(
    spark, writer
):
    passages = [
        ["a" * 180, "b" * 180],
        ["c" * 25, "d" * 25],
        ["Title", "", "e" * 180, "The end"],
    ]
    excerpt_docs = [
        f"{writer.line()}\n{line}\n{writer.line()}"
        for passage in passages
        for line in passage
    ]
    unique = [writer.text(5) for _ in range(90)]
    passage_docs = [
        "\n".join([text, *passages[i % 3]]) for i, text in enumerate(unique)
    ]
    texts = dict(enumerate(excerpt_docs + passage_docs))
    actual = collect_by_key(
        dedup_lines(make_documents(spark, texts.items())), "doc_id", "text"
    )
    expected_first_docs = [unique[0], passage_docs[1], f"{unique[2]}\nTitle\n\nThe end"]
    assert (
        actual
        == dict(brute_force_dedup(texts))
        == dict(enumerate(excerpt_docs + expected_first_docs + unique[3:]))
    )


def test_drops_later_exact_copies_of_near_duplicate(spark, writer):
    prefix, suffix = writer.text(3), writer.text(3)
    texts = [
        f"{prefix}\nold\n{suffix}",
        f"new\n{writer.line()}",
        *[f"{prefix}\nnew\n{suffix}"] * 20,
    ]
    assert collect_by_key(
        drop_copied_lines(make_documents(spark, texts)), "doc_id", "text"
    ) == dict(enumerate([*texts[:2], "new"]))


def test_removes_short_text_fully_contained_in_earlier_document(spark, writer):
    texts = [
        "Hi\nyou",
        "all\nof it",
        f"{writer.line()}\nHi\nall\n{writer.line()}",
        "all\nHi",
        "Hi\nall",
    ]
    deduped_df = dedup_lines(make_documents(spark, texts)).where(
        "size(removed_lines) > 0"
    )
    assert collect_by_key(deduped_df, "doc_id", "text", "copied_from") == {4: ("", [2])}


def test_documents_with_few_distinct_lines_match_brute_force(spark, writer):
    lines = ["", " ", *("x" * size for size in (1, 5, 13, 14, 19, 20, 21, 39, 40, 70))]
    texts = {
        doc_id: "\n".join(writer.choices(lines, k=writer.randint(1, 12)))
        for doc_id in range(200)
    }
    assert collect_by_key(
        dedup_lines(make_documents(spark, texts.items())), "doc_id", "text"
    ) == dict(brute_force_dedup(texts))


@pytest.mark.usefixtures("without_broadcasts")
def test_aligns_long_document_with_thousands_of_earlier_and_later_short_ones(
    spark, writer
):
    passages = [writer.text(5) for _ in range(6_000)]
    earlier = passages[:3_000]
    later = passages[3_000:]
    texts = [
        *earlier,
        "\n".join(passages),
        *(f"{i}\n{passage}" for i, passage in enumerate(later)),
    ]
    actual = collect_by_key(dedup_lines(make_documents(spark, texts)), "doc_id", "text")
    assert actual == dict(
        enumerate([*earlier, "\n".join(later), *map(str, range(len(later)))])
    )


def test_preserves_edge_case_rows_and_all_columns(spark, writer):
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (20, long_text),
        (21, "a lesser text"),
        (22, ""),
        (None, long_text),
    ]
    corpus = with_clashing_columns(
        make_documents(
            spark, [*unchanged_rows, (21, long_text), (23, f"{long_text}\nend")]
        )
    )
    deduped_df = drop_copied_lines(corpus)
    assert deduped_df.columns == corpus.columns
    assert values(deduped_df, "doc_id", "text") == values(
        make_documents(spark, [*unchanged_rows, (23, "end")]), "doc_id", "text"
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents(spark, [])).isEmpty()
