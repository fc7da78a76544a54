"""Skew-tolerant joins and size-bounded broadcasts."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_OVERHEAD_BYTES_PER_VALUE = 32

# Bloom filter size in 64-bit words. The false positive rate is about 1 in 60 at 15 million keys.
_BLOOM_WORDS = 1 << 21


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup table with one row per join key.

    Adaptive query execution (AQE) splits a skewed partition only when both sides come directly from the
    join's own shuffles. A lookup that was just deduplicated on the key is already partitioned by it, which
    silently disables this optimisation. Also joining on a hash of the key forces a new shuffle.
    Spark can still broadcast a small lookup and eliminate a left join whose columns are unused.
    """
    key_hash = F.hash(*key)
    joined = facts.withColumn("_key_hash", key_hash).join(
        lookup.withColumn("_key_hash", key_hash), [*key, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    key_aliases = {column: f"_right_{column}" for column in key}
    conditions = [
        col(column).eqNullSafe(col(alias)) for column, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows that match ``keys`` on its columns (null-safe). The result may include false positives.

    Other rows are dropped during the scan, so joining a batch does not shuffle the whole table. The filter has one
    row per non-zero word, which bounds the broadcast size; more keys only raise the false positive rate.
    """
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(key_hash, lit(_BLOOM_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 38, 44, 50)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return df.join(broadcast(bloom_filter), may_match, "left_semi")


def calendar_join(
    facts: DataFrame, period_lookup: DataFrame, period_col: str
) -> DataFrame:
    """Left-join a narrow lookup table with one row per day or month.

    The lookup is broadcast because its size is independent of the fact table's (36,525 rows per century).
    Shuffling the facts by period instead would send each high-volume period to a single task.
    """
    return facts.join(broadcast(period_lookup), period_col, "left")


def fits_broadcast(df: DataFrame) -> bool:
    """Estimate whether ``df`` is small enough to broadcast. This triggers a Spark job."""
    column_bytes = (
        coalesce(octet_length(col(name).cast("string")), lit(0)) for name in df.columns
    )
    row_bytes = reduce(add, column_bytes) + _OVERHEAD_BYTES_PER_VALUE * len(df.columns)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES
