"""All URLs in these tests are synthetic."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import with_clashing_columns
from tests.support import collect_by_key, make_dataframe, values
from tillroll.llm.url_filter import (
    BoostingConfig,
    UrlModel,
    entropy,
    classify_urls,
    train_url_model,
)
from tillroll.llm.url_rules import ALLOW, BLOCK, UrlRule

RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
]


def make_labelled_urls(spark, rows):
    return make_dataframe(spark, "url string, blocked boolean", rows)


def generate_url(writer):
    """Return a random ``(url, blocked)`` pair. Blocked URLs have one of three signals, so no single feature detects them all."""
    site, section, page = writer.words(3)
    signal = writer.choice([None, None, None, "digits", "parameters", "suffix"])
    host = f"{site}{writer.randrange(10**5, 10**9)}" if signal == "digits" else site
    query = "&".join(
        f"{name}=1"
        for name in writer.words(writer.randint(4, 7) if signal == "parameters" else 1)
    )
    suffix = (
        "test" if signal == "suffix" else writer.choice(["example", "invalid", "site"])
    )
    return (
        f"https://{host}.{suffix}/{section}/{page}/{writer.randrange(9999)}?{query}",
        signal is not None,
    )


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    cases = {
        "http://a.com/x?q=/en/": ("a.com", "/x", "com/", ALLOW),
        "http://EXAMPLE.com/en/1#top": (
            "example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
        "x://a.www.example.com/en/\n": (
            "a.www.example.com",
            "/en/\n",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://É.org/go://example.com/en/": (
            "É.org",
            "/go://example.com/en/",
            None,
            BLOCK,
        ),
        "http://a.com?x=/": ("a.com", "", None, BLOCK),
        "http://a.com:80/": ("a.com:80", "/", None, BLOCK),
        "http://a.org/" + "x" * 200_000: ("a.org", "/" + "x" * 200_000, None, BLOCK),
        "example.com/en/": ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        None: ("", "", None, BLOCK),
    }
    block_all_model = train_url_model(
        make_labelled_urls(
            spark, [("u", False), ("u", True), (None, False), ("v", None)]
        )
    )
    urls_df = with_clashing_columns(
        make_labelled_urls(spark, [(url, None) for url in cases])
    )
    classified_df = classify_urls(urls_df, RULES, block_all_model)
    assert (
        collect_by_key(classified_df, "url", "host", "path", "rule", "verdict") == cases
    )
    assert set(values(classified_df, "row")) == {"extra"}


@pytest.mark.usefixtures("without_broadcasts")
def test_saved_model_trained_on_capped_sample_classifies_held_out_urls(
    spark, writer, tmp_path
):
    training_rows, held_out_rows = (
        [generate_url(writer) for _ in range(count)] for count in (4000, 1000)
    )
    train_url_model(
        make_labelled_urls(spark, training_rows),
        BoostingConfig(trees=5, max_training_urls=1000),
    ).save(str(tmp_path))
    model = UrlModel.load(spark, str(tmp_path))
    predictions = values(
        classify_urls(make_labelled_urls(spark, held_out_rows * 2), [], model),
        "blocked",
        "verdict",
    )
    assert len(predictions) == 2000
    assert (
        sum(blocked == (verdict == BLOCK) for blocked, verdict in predictions)
        >= 0.98 * 2000
    )


def test_entropy_matches_shannon_formula(spark):
    texts = ["", "a", "aaaa", "abab", "hello, wörld 😀😀"]
    entropy_df = make_dataframe(spark, "text string", zip(texts)).withColumn(
        "bits", entropy(col("text"))
    )
    expected = {
        t: sum(n / len(t) * math.log2(len(t) / n) for n in Counter(t).values())
        for t in texts
    }
    assert collect_by_key(entropy_df, "text", "bits") == pytest.approx(expected)


def test_empty_training_set_allows_all_urls_and_empty_input_returns_no_rows(spark):
    model = train_url_model(make_labelled_urls(spark, []))
    assert values(
        classify_urls(
            make_labelled_urls(spark, [("http://a.org/", None)]), RULES, model
        ),
        "verdict",
    ) == [ALLOW]
    assert classify_urls(make_labelled_urls(spark, []), RULES, model).isEmpty()
