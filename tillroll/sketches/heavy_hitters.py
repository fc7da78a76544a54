"""Find best-selling products and sellers with a frequent-items sketch, in one pass and without shuffling raw IDs."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

HEAVY_HITTER_MIN_SHARE = 0.002

# The sketch's count error is at most this factor * total units / number of tracked IDs.
_SKETCH_ERROR_FACTOR = 3.5

# Per-partition sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def find_best_sellers(
    items: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return the products and sellers with at least ``min_share`` of all units sold.

    Estimated shares are accurate to within ``min_share / 8``, so nothing below ``0.75 * min_share`` is reported.
    """
    max_error = min_share / 8
    share_threshold = min_share - max_error
    # At most this many IDs can each account for 0.75 * min_share of all units.
    max_candidates = math.ceil(1 / (share_threshold - max_error))
    max_items_tracked = math.ceil(_SKETCH_ERROR_FACTOR / max_error)

    units = items.select(
        col("product_id").alias("product"), col("seller_id").alias("seller")
    )
    unpivoted = units.unpivot([], None, "kind", "entity_id").dropna()
    merge_groups = unpivoted.withColumn(
        "group", spark_partition_id() % _MERGE_GROUPS
    ).groupBy("kind", "group")
    partial_sketches = merge_groups.agg(
        count("*").alias("units"),
        call_function(
            "approx_top_k_accumulate", "entity_id", lit(max_items_tracked)
        ).alias("sketch"),
    )
    merged_sketch = call_function(
        "approx_top_k_combine", "sketch", lit(max_items_tracked)
    )
    top_k_estimates = partial_sketches.groupBy("kind").agg(
        F.sum("units").alias("total_units"),
        call_function(
            "approx_top_k_estimate", merged_sketch, lit(max_candidates)
        ).alias("leaders"),
    )
    candidates = top_k_estimates.select(
        "kind", inline("leaders").alias("entity_id", "estimated_units"), "total_units"
    )
    return candidates.where(
        col("estimated_units") >= share_threshold * col("total_units")
    )
