from collections import Counter

import numpy as np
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
    make_dataframe,
    collect_records,
    values,
)
from tillroll.llm import jobs
from tillroll.llm.quality_rules import (
    SIGNALS,
    estimate_prior,
    evaluate_documents,
    filter_documents,
)


def plain_signals(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.quality_verdicts(spark, sample_dir), "quality_verdicts", sample_dir
    )


def test_edge_case_signals_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "a b\na b\n \n \na b \na b",
        "a a a a",
        "a b c x a b c <#>",
    ]
    evaluated_df = evaluate_documents(
        with_clashing_columns(make_documents(spark, texts))
    )
    assert collect_by_key(evaluated_df, "doc_id", *SIGNALS) == dict(
        enumerate(map(plain_signals, texts))
    )


def test_rule_thresholds_are_inclusive(spark, writer):
    phrase = writer.line(25)
    cases = [
        (writer.line(50), (False, True)),
        (writer.line(49), (True, False)),
        (f"{phrase} {writer.line(50)} {phrase}", (False, True)),
        (f"{phrase} {writer.line(49)} {phrase}", (True, False)),
        (writer.line(100) + "#" * 25, (False, True)),
        (writer.line(100) + "#" * 26, (False, False)),
    ]
    evaluated_df = evaluate_documents(
        make_documents(spark, [text for text, _ in cases], source=None)
    )
    assert collect_by_key(evaluated_df, "doc_id", "base_failed", "kept") == dict(
        enumerate(expected for _, expected in cases)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_blocks_failing_host_only_with_sufficient_sample_size(spark, writer):
    counts_by_host = {
        "junk": (36, 4),
        "unlucky": (2, 1),
        None: (30, 1),
        **{f"good{n}": (1, 19) for n in range(12)},
    }
    texts = {
        host: ["short"] * bad + [writer.text()] * good
        for host, (bad, good) in counts_by_host.items()
    }
    rows = [(text, host) for host in texts for text in texts[host]]
    corpus = with_clashing_columns(
        make_documents(spark, [(i % 7 or None, *row) for i, row in enumerate(rows)])
    )

    kept_counts = Counter(values(evaluate_documents(corpus).where("kept"), "host"))
    assert kept_counts == {
        host: good for host, (_, good) in counts_by_host.items() if host != "junk"
    }
    expected_df = corpus.where("text != 'short' AND source IS DISTINCT FROM 'junk'")
    assert_same_rows(
        collect_records(filter_documents(corpus)), collect_records(expected_df)
    )


def test_estimate_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 5000)
    counts = zip(
        sizes.tolist(),
        rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist(),
        strict=True,
    )
    prior = estimate_prior(
        make_dataframe(spark, "documents long, failures long", counts)
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(make_documents(spark, [])).isEmpty()
    assert filter_documents(make_documents(spark, [])).isEmpty()
