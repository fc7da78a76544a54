"""Detect skewed keys that have too many rows for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from tillroll.operators.joins import fits_broadcast
from tillroll.storage.scratch import materialize

HEAVY_FROM_ROWS = 50_000

Transform = Callable[[DataFrame], DataFrame]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions that a skewed key can be split across."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def route_by_skew(
    df: DataFrame, key: Sequence[str], ordinary: Transform, heavy: Transform
) -> DataFrame:
    """Apply ``heavy`` to rows with skewed keys and the cheaper ``ordinary`` to the rest, then union the results.

    Both transforms must compute the same result. Skewed keys are matched with a join, so their number is
    not limited, and are broadcast only if their measured size is small enough.
    """
    key_hash = xxhash64(*key)
    key_counts = df.groupBy(key_hash.alias("_heavy_hash")).count()
    skewed_keys = materialize(
        key_counts.where(col("count") >= HEAVY_FROM_ROWS).drop("count"), "heavy-keys"
    )
    if skewed_keys.isEmpty():
        return ordinary(df)
    skewed_keys = broadcast(skewed_keys) if fits_broadcast(skewed_keys) else skewed_keys
    is_skewed = key_hash == col("_heavy_hash")
    non_skewed_df, skewed_df = (
        df.join(skewed_keys, is_skewed, how) for how in ("left_anti", "left_semi")
    )
    return ordinary(non_skewed_df).unionByName(heavy(skewed_df))
