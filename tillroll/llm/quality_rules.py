"""Rule-based quality filtering at the document and host level.

If most of a host's documents fail the rules, all of its documents are dropped. Rates from small samples are
unreliable, so each host's failure rate is shrunk towards a beta prior that is estimated from all hosts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, count_if, lit

from tillroll.llm import arrays
from tillroll.llm.arrays import Lists
from tillroll.llm.frames import pack_row, join_decisions
from tillroll.llm.tasks import prepare_workers, iter_slices
from tillroll.storage.scratch import materialize

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        return (col("n_words") < self.min_words) | is_repetitive

    def failed(self) -> Column:
        return self.base_failed() | (
            100 * col("n_symbols") > self.max_symbols_per_100_words * col("n_words")
        )


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, defined by its mean and its strength (a pseudo-count of documents)."""

    mean: float
    strength: float

    def shrink(self, n_failures: Column, n_documents: Column) -> Column:
        return (n_failures + self.mean * self.strength) / (n_documents + self.strength)


def evaluate_documents(
    documents: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the quality signals, ``base_failed``, ``kept`` and the host's status for each input row.

    Words are separated by ASCII whitespace, and a null text has none. The signals are:

    - ``n_words``, and ``word_chars``, the code points in those words;
    - ``n_symbols``, the characters among ``#*$%&|<>``;
    - ``n_dup_lines``, the non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``, the words covered by trigrams that occur more than once in the text.

    ``base_failed`` flags a text that is too short or too repetitive; ``rule_failed`` also flags one with too many
    symbols. A document is ``kept`` if it fails no rule and its host is not blocked. A null host is never
    blocked. Duplicate rows are counted separately, ids may be null or duplicated, and other columns are ignored.
    """
    signals_df = materialize(
        _with_quality_signals(
            documents.select("doc_id", col(host_col).alias("host"), "text")
        ),
        "signals",
    )
    hosts = evaluate_hosts(signals_df, rules).select(
        "host", "host_failure_rate", "host_blocked"
    )
    host_blocked = coalesce("host_blocked", lit(False))
    return join_decisions(signals_df, hosts, "host", "left").select(
        "doc_id",
        *SIGNALS,
        rules.base_failed().alias("base_failed"),
        (~rules.failed() & ~host_blocked).alias("kept"),
        rules.failed().alias("rule_failed"),
        "host",
        "host_failure_rate",
        host_blocked.alias("host_blocked"),
    )


def filter_documents(
    documents: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, with all their columns.

    The signals are recomputed instead of joined back to the documents, which avoids shuffling the texts.
    """
    hosts = evaluate_hosts(
        _with_quality_signals(documents.select(col(host_col).alias("host"), "text")),
        rules,
    )
    packed_df = pack_row(documents, col(host_col).alias("host"), "text")
    unblocked_df = join_decisions(
        packed_df, hosts.where("host_blocked").select("host"), "host", "left_anti"
    )
    return _with_quality_signals(unblocked_df).where(~rules.failed()).select("row.*")


def evaluate_hosts(signals_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Aggregate document signals by ``host`` into counts, a smoothed ``host_failure_rate`` and ``host_blocked``."""
    per_host = signals_df.where(col("host").isNotNull()).groupBy("host")
    counts = materialize(
        per_host.agg(
            count(lit(1)).alias("documents"), count_if(rules.failed()).alias("failures")
        ),
        "hosts",
    )
    rate = estimate_prior(counts).shrink(col("failures"), col("documents"))
    return counts.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > rules.max_host_failure_rate}
    )


def estimate_prior(counts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to per-host ``failures`` and ``documents`` by the method of moments (Kleinman, 1973).

    The more overdispersed the hosts' failure rates, the weaker the prior. Its strength is capped at the mean
    number of documents per host, with a minimum of two.
    """
    size = col("documents").cast("double")
    n_hosts, n_documents, n_failures, squared_sizes, squared_rates = counts.agg(
        count(lit(1)),
        F.sum(size),
        F.sum("failures"),
        F.sum(size**2),
        F.sum(col("failures") ** 2 / size),
    ).first()
    if not n_hosts:
        return BetaPrior(0.0, 2.0)
    mean = n_failures / n_documents
    variance = mean * (1 - mean)
    excess_dispersion = squared_rates - n_documents * mean**2 - variance * (n_hosts - 1)
    max_excess = variance * (n_documents - squared_sizes / n_documents - (n_hosts - 1))
    strength = (
        max_excess / excess_dispersion - 1
        if n_hosts > 1 and excess_dispersion > 0
        else n_documents
    )
    return BetaPrior(mean, max(2.0, min(round(strength, 6), n_documents / n_hosts)))


def _with_quality_signals(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its quality signals."""
    prepare_workers(df.sparkSession)

    @arrow_udf(", ".join(f"{name} long" for name in SIGNALS))
    def signals_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts):
                yield pa.StructArray.from_arrays(
                    compute_text_signals(texts[row_slice]), SIGNALS
                )

    return (
        df.withColumn("signals", signals_udf("text"))
        .select("*", "signals.*")
        .drop("text", "signals")
    )


def compute_text_signals(texts: pa.Array) -> list[np.ndarray]:
    """Return one array per signal, in ``SIGNALS`` order."""
    data = arrays.encode_utf8(texts, ending="\n")
    words = arrays.word_hashes(texts)
    is_visible = arrays.is_visible(data.values)
    is_char_start = (data.values & 0xC0) != 0x80

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, data.offsets[:-1], dtype=np.int64)

    return [
        words.lengths,
        count_per_text(is_visible & is_char_start),
        count_per_text(_IS_SYMBOL[data.values]),
        _count_repeated_lines(data, is_visible),
        _count_repeated_words(words),
    ]


def _count_repeated_lines(data: Lists, is_visible: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(data.values == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    lines = Lists(
        arrays.span_hashes(data.values, starts, ends),
        np.searchsorted(starts, data.offsets),
    )
    lines = lines.where(np.logical_or.reduceat(is_visible, starts))
    _, first_indices = np.unique(
        _scope_hashes_by_text(lines.values, lines.owners), return_index=True
    )
    return lines.lengths - np.bincount(
        lines.owners[first_indices], minlength=len(lines)
    )


def _count_repeated_words(words: Lists, ngram_size: int = 3) -> np.ndarray:
    hashes, is_complete = arrays.window_hashes(words, ngram_size)
    starts = np.flatnonzero(is_complete)
    ngram_keys = _scope_hashes_by_text(hashes, words.owners)[starts]
    order = np.argsort(ngram_keys)
    duplicate_indices = np.flatnonzero(np.diff(ngram_keys[order]) == 0)
    repeated_starts = starts[order[np.append(duplicate_indices, duplicate_indices + 1)]]
    is_covered = np.zeros(len(words.values), bool)
    for offset in range(ngram_size):
        is_covered[repeated_starts + offset] = True
    return words.totals(is_covered)


def _scope_hashes_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Combine each hash with its text's index, so that keys match only within the same text."""
    return arrays.combine_hashes(text_indices.view(np.uint64), hashes)
