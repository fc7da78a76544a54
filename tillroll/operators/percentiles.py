"""Distributed exact percentiles of monetary amounts.

Spark's built-in exact percentile holds every distinct value of a group in one task. This module first uses
a log-scale histogram to find the few narrow buckets that contain the target ranks, then sorts only those.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    isnotnull,
    lit,
    log1p,
    signum,
    when,
)

from tillroll.operators.joins import null_safe_join

# Each bucket is 0.4% wide, so the full range of decimal(18,2) needs fewer than 20,000 buckets.
_BUCKETS_PER_LOG_UNIT = 256


def exact_percentiles(
    df: DataFrame,
    amount_col: str,
    quantiles: Mapping[str, Decimal],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with ``value_count``, ``value_sum`` and one exact decimal column per quantile.

    Quantile p is at position p * (n - 1) of the non-null amounts in ascending order, with linear interpolation.
    """
    value = col("_value")
    value_counts = (
        df.where(isnotnull(amount_col))
        .groupBy(*group_by, col(amount_col).alias("_value"))
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_band", floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
        )
    )
    positions = {
        name: lit(quantile) * (col("value_count") - 1)
        for name, quantile in quantiles.items()
    }
    buckets = _find_percentile_buckets(value_counts, list(positions.values()), group_by)

    bucket_window = Window.partitionBy(*group_by, "_band").orderBy("_value")
    ranked = null_safe_join(
        value_counts, buckets, [*group_by, "_band"], "inner"
    ).withColumn("_end", col("_band_start") + F.sum("_copies").over(bucket_window))

    def value_at(rank: Column) -> Column:
        return F.min(when(col("_end") > rank, value))

    def interpolate(position: Column) -> Column:
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position % 1)

    return ranked.groupBy(*group_by).agg(
        F.max("value_count").alias("value_count"),
        F.max("value_sum").alias("value_sum"),
        *(interpolate(position).alias(name) for name, position in positions.items()),
    )


def _find_percentile_buckets(
    value_counts: DataFrame, positions: Sequence[Column], group_by: Sequence[str]
) -> DataFrame:
    """Return the buckets containing the floor or ceiling of any position, with each bucket's starting rank."""
    group_window = Window.partitionBy(*group_by)
    histogram = value_counts.groupBy(*group_by, "_band").agg(
        F.sum("_copies").alias("_size"),
        F.sum(col("_value") * col("_copies")).alias("_sum"),
    )
    buckets = histogram.withColumns(
        {
            "_band_start": F.sum("_size").over(group_window.orderBy("_band"))
            - col("_size"),
            "value_count": F.sum("_size").over(group_window),
            "value_sum": F.sum("_sum").over(group_window),
        }
    )
    start = col("_band_start")
    end = col("_band_start") + col("_size")
    has_target = reduce(
        or_,
        ((start <= ceil(position)) & (floor(position) < end) for position in positions),
    )
    return buckets.where(has_target).drop("_size", "_sum")
