from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_documents,
    with_clashing_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    collect_records,
    values,
)
from tillroll.llm import jaccard_join, jobs
from tillroll.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)


def reference_shingle_sets(texts, width):
    word_lists = (
        WORD_PATTERN.findall((text or "").encode().lower().decode()) for text in texts
    )
    return [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in word_lists
    ]


def reference_similar_pairs(shingle_sets, min_percent):
    for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2):
        intersection = len(a & b)
        if intersection and 100 * intersection >= min_percent * (
            union := len(a) + len(b) - intersection
        ):
            yield left_id, right_id, intersection / union


def brute_force_components(texts, similarity):
    shingle_sets, labels = reference_shingle_sets(
        texts, similarity.shingle_words
    ), range(len(texts))
    for left_id, right_id, _ in reference_similar_pairs(
        shingle_sets, similarity.min_percent
    ):
        low, high = sorted((labels[left_id], labels[right_id]))
        labels = [low if label == high else label for label in labels]
    return {
        doc_id: (len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    }


def assert_matches_brute_force(spark, texts, similarity):
    expected = brute_force_components(texts, similarity)
    components_df = find_similar_components(
        with_clashing_columns(make_documents(spark, texts)), similarity
    )
    assert (
        collect_by_key(components_df, "doc_id", "n_shingles", "component_id")
        == expected
    )
    return [label for _, label in expected.values()]


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.near_duplicate_components(spark, sample_dir),
        "near_duplicate_components",
        sample_dir,
    )


def test_edge_cases_threshold_ties_and_chains_match_brute_force(spark, writer):
    linked = writer.words(103)
    unlinked = writer.words(103)
    chain_words = writer.words(200)
    boundary_texts = [
        " ".join(words) for words in (linked, linked[:88], unlinked, unlinked[:87])
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 6)]
    texts = boundary_texts + chain + EDGE_CASE_TEXTS * 2 + [EDGE_CASE_TEXTS[-1][900:]]
    labels = assert_matches_brute_force(spark, texts, SimilarityConfig(4, 85))
    assert labels[: 4 + len(chain)] == [0, 0, 2, 3] + [4] * len(chain)


@pytest.fixture
def large_families(writer, monkeypatch):
    """Return clusters of similar texts: cumulative edits, template variants and exact duplicates.

    Lowers ``BLOCK_WEIGHT`` so that the clusters span multiple tiles.
    """
    monkeypatch.setattr(jaccard_join, "BLOCK_WEIGHT", 25_000)
    variants = [writer.words(90)]
    template = writer.line(60)
    while len(variants) < 250:
        variants.append(writer.edited(writer.choice(variants), writer.randint(1, 3)))
    texts = [" ".join(words) for words in variants]
    texts += [f"{template} {word}" for word in writer.words(150)] + [template] * 50
    writer.shuffle(texts)
    return texts


@pytest.mark.usefixtures("without_broadcasts")
def test_clusters_spanning_many_tiles_match_brute_force(spark, large_families):
    assert (
        10
        < len(
            set(assert_matches_brute_force(spark, large_families, SimilarityConfig()))
        )
        < 200
    )


def test_lists_each_similar_pair_of_distinct_shingle_sets_once(spark, large_families):
    shingle_sets = reference_shingle_sets(large_families, 5)
    originals = {
        doc_id: shingle_sets.index(shingles)
        for doc_id, shingles in enumerate(shingle_sets)
    }
    pairs_df, originals_df = find_similar_pairs(make_documents(spark, large_families))
    assert collect_by_key(originals_df, "doc_id", "original") == originals
    expected = [
        pair
        for pair in reference_similar_pairs(shingle_sets, 80)
        if {*pair[:2]} <= {*originals.values()}
    ]
    assert values(pairs_df, "low", "high", "jaccard") == expected


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(1, 70), SimilarityConfig(2, 30), SimilarityConfig(1, 100)],
    ids=str,
)
def test_small_vocabulary_texts_match_brute_force(spark, writer, similarity):
    common_words = writer.words(22)
    texts = [
        " ".join(writer.choices(common_words, k=writer.randint(1, 16)))
        for _ in range(200)
    ]
    assert_matches_brute_force(spark, texts, similarity)


def test_keeps_all_rows_and_columns_of_first_document_per_component(spark, writer):
    text = writer.line(100)
    rows = [
        (1, text),
        (1, text),
        (1, "a"),
        (2, f"{text} more"),
        (3, "a"),
        (None, text),
        (4, None),
        (5, None),
    ]
    corpus = with_clashing_columns(make_documents(spark, rows))
    assert_same_rows(
        collect_records(drop_near_duplicates(corpus)),
        collect_records(corpus.where("doc_id IS DISTINCT FROM 2")),
    )


def test_empty_input_returns_no_components(spark):
    assert find_similar_components(make_documents(spark, [])).isEmpty()
