"""URL classification using allow/block rules, falling back to gradient-boosted trees on lexical features."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log1p,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    sort_array,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from tillroll.llm.frames import pack_row, join_decisions, text_or_empty, unpack_row
from tillroll.llm.url_rules import ALLOW, BLOCK, UrlRule, match_longest_rule, parse_url
from tillroll.storage import files
from tillroll.storage.scratch import materialize, temporary_copies

# Pseudocount used to smooth each suffix's block rate toward the overall rate.
_SUFFIX_PRIOR_URLS = 20

# Boosting runs several small jobs per tree, so smaller partitions only add scheduling overhead.
_TRAINING_ROWS_PER_TASK = 25_000


@dataclass(frozen=True)
class BoostingConfig:
    """GBT hyperparameters. Training sets above ``max_training_urls`` are hash-sampled to about that size."""

    trees: int = 15
    depth: int = 4
    learning_rate: float = 0.3
    max_training_urls: int = 200_000
    seed: int = 0


@dataclass(frozen=True)
class UrlModel:
    """URL scoring model. If ``trees`` is None (e.g. single-class training data), every URL scores ``block_rate``."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float

    def save(self, model_dir: str) -> None:
        """Write the model to a new directory."""
        self.suffixes.write.parquet(files.join(model_dir, "suffixes"))
        if self.trees is not None:
            self.trees.save(files.join(model_dir, "trees"))
        metadata = {"block_rate": self.block_rate, "has_trees": self.trees is not None}
        files.create_text(
            self.suffixes.sparkSession,
            files.join(model_dir, "model.json"),
            json.dumps(metadata),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "UrlModel":
        metadata = json.loads(
            files.read_text(spark, files.join(model_dir, "model.json"))
        )
        trees = (
            GBTClassificationModel.load(files.join(model_dir, "trees"))
            if metadata["has_trees"]
            else None
        )
        return cls(
            trees,
            spark.read.parquet(files.join(model_dir, "suffixes")),
            metadata["block_rate"],
        )

    def score(self, urls: DataFrame) -> DataFrame:
        """Return each input row as a ``row`` struct with its ``host``, ``path`` and a ``block_score`` in [0, 1]."""
        featurized = _with_features(
            pack_row(urls, "url"), self.suffixes, self.block_rate
        )
        if self.trees is None:
            return featurized.select(
                "row", "host", "path", lit(self.block_rate).alias("block_score")
            )
        score = vector_to_array(col("probability"))[1]
        return self.trees.transform(featurized).select(
            "row", "host", "path", score.alias("block_score")
        )


def train_url_model(
    labelled_urls: DataFrame, config: BoostingConfig = BoostingConfig()
) -> UrlModel:
    """Train a model on rows with a ``url`` and a boolean ``blocked`` label.

    Rows with a null in either column are dropped. URLs are deduplicated and labelled blocked if any duplicate is.
    Suffix statistics cover all labelled URLs; only the trees use a sample. With no labels, the model allows every URL.
    """
    with temporary_copies() as materialize_result:
        valid_rows = labelled_urls.where(
            col("url").isNotNull() & col("blocked").isNotNull()
        )
        labels = materialize(
            valid_rows.groupBy("url").agg(
                F.max("blocked").cast("double").alias("label")
            ),
            "labels",
        )
        n_urls, block_rate = labels.agg(
            count("url"), coalesce(avg("label"), lit(0.0))
        ).first()
        by_suffix = labels.groupBy(
            _top_level_domain(parse_url(col("url"))["host"]).alias("suffix")
        )
        suffix_stats = materialize_result(
            by_suffix.agg(
                count("url").alias("labelled"), F.sum("label").alias("blocked")
            ),
            "suffixes",
        )

        is_sampled = (
            pmod(xxhash64("url", lit(config.seed)), lit(max(n_urls, 1)))
            < config.max_training_urls
        )
        sample = _with_features(
            labels.where(is_sampled), suffix_stats, block_rate
        ).select("features", "label")
        sample = materialize(sample, "sample")
        if sample.select("label").distinct().count() < 2:
            return UrlModel(None, suffix_stats, block_rate)
        classifier = GBTClassifier(
            maxIter=config.trees,
            maxDepth=config.depth,
            stepSize=config.learning_rate,
            seed=config.seed,
        )
        n_partitions = (
            1 + min(n_urls, config.max_training_urls) // _TRAINING_ROWS_PER_TASK
        )
        return UrlModel(
            classifier.fit(sample.coalesce(n_partitions)), suffix_stats, block_rate
        )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, max_score: float = 0.5
) -> DataFrame:
    """Classify each page's ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` columns.

    The longest matching rule sets the verdict. If none matches, ``rule`` is null and the URL is blocked when its
    score exceeds ``max_score``. A null or malformed URL has an empty host and path and falls back to the model.
    Duplicate rows are preserved, and existing columns with the same names as the added ones are replaced.
    """
    passthrough_cols = unpack_row(
        pages.drop("host", "path", "rule", "verdict", "block_score")
    )
    scored = model.score(pages).withColumn(
        "rule", match_longest_rule(col("host"), col("path"), rules)
    )
    model_verdict = when(col("block_score") > max_score, BLOCK).otherwise(ALLOW)
    verdict = coalesce("rule.verdict", model_verdict).alias("verdict")
    return scored.select(
        *passthrough_cols,
        "host",
        "path",
        col("rule.name").alias("rule"),
        verdict,
        "block_score",
    )


def extract_lexical_features(
    url: Column, host: Column, path: Column, query: Column
) -> dict[str, Column]:
    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(F.length(text), lit(1))

    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "url_digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "host_hyphens": count_matches(host, "-"),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": count_matches(query, "[^&;]+"),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
        "suffix_length": F.length(_top_level_domain(host)),
        "extension_length": F.length(regexp_extract(path, r"\.([^./]*+)$", 1)),
    }


def entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character, in a single pass over the sorted characters."""

    def n_log2_n(n: Column) -> Column:
        return coalesce(n * log2(n), lit(0.0))

    def make_state(
        last_char: Column, run_length: Column, partial_sum: Column
    ) -> Column:
        return struct(
            last_char.alias("last"),
            run_length.alias("run"),
            partial_sum.alias("closed"),
        )

    def update_state(acc: Column, char: Column) -> Column:
        return when(
            char == acc["last"], make_state(char, acc["run"] + 1, acc["closed"])
        ).otherwise(make_state(char, lit(1), acc["closed"] + n_log2_n(acc["run"])))

    chars = sort_array(split(text, ""))
    total = aggregate(
        chars,
        make_state(lit(""), lit(0), lit(0.0)),
        update_state,
        lambda acc: acc["closed"] + n_log2_n(acc["run"]),
    )
    length = greatest(F.length(text), lit(1))
    return log2(length) - total / length


def _top_level_domain(host: Column) -> Column:
    return substring_index(host, ".", -1)


def _with_features(
    df: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    parsed = df.withColumns(parse_url(col("url"))).withColumn(
        "suffix", _top_level_domain(col("host"))
    )
    n_labelled = coalesce("labelled", lit(0))
    n_blocked = coalesce("blocked", lit(0))
    features = [
        *extract_lexical_features(
            text_or_empty("url"), col("host"), col("path"), col("query")
        ).values(),
        log1p(n_labelled),
        (n_blocked + block_rate * _SUFFIX_PRIOR_URLS)
        / (n_labelled + _SUFFIX_PRIOR_URLS),
    ]
    joined = join_decisions(parsed, suffix_stats, "suffix", "left")
    return joined.withColumn("features", array_to_vector(array(*features)))
