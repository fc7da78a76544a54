"""Approximate distinct customer counts per period, using daily HyperLogLog sketches.

Daily distinct counts are not additive, but their sketches can be merged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lit,
    map_from_arrays,
    when,
    zeroifnull,
)

from tillroll.functions.dates import month_start, year_start
from tillroll.models.orders import (
    PERSON_KEY,
    filter_attributable_orders,
    exclude_failed_orders,
)
from tillroll.operators.calendar import forward_fill
from tillroll.operators.skew import shuffle_partitions
from tillroll.storage.scratch import materialize

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

ROLLING_DAYS = (7, 30, 90)

# Each window is the union of two windows of the previous size. Overlap is safe because HLL union is idempotent.
_WINDOW_STEP_DAYS = (1, 2, 4, 7, 14, 28, 30, 60, 90)


def build_daily_sketches(order_fact: DataFrame, *group_by: str) -> DataFrame:
    """Count non-failed orders and build an HLL sketch of their customers, by purchase date and ``group_by``."""
    by_day = exclude_failed_orders(filter_attributable_orders(order_fact)).groupBy(
        *group_by, "order_date"
    )
    return by_day.agg(
        count("*").alias("total_orders"),
        hll_sketch_agg(PERSON_KEY, HLL_LG_CONFIG_K).alias("customers"),
    )


def estimate_customers_per_period(sketches: DataFrame) -> DataFrame:
    """Count orders and estimate distinct customers per day, month and year, and overall."""
    periods = {
        "day": col("order_date"),
        "month": month_start("order_date"),
        "year": year_start("order_date"),
        "all": lit(None),
    }
    period_by_grain = map_from_arrays(lit(list(periods)), array(*periods.values()))
    exploded = sketches.select("*", explode(period_by_grain).alias("grain", "period"))
    merged = exploded.groupBy("grain", "period").agg(
        coalesce("period", F.min("order_date")).alias("period_start"),
        F.sum("total_orders").alias("total_orders"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("unique_customers"),
    )
    return merged.drop("period")


def estimate_rolling_active_customers(order_fact: DataFrame) -> DataFrame:
    """Estimate rolling 7-, 30- and 90-day active customers for every state and calendar date.

    Iteratively doubling the window size takes 8 merges per row, compared with 127 for three sliding windows.
    """
    sketches = materialize(
        build_daily_sketches(order_fact, "customer_state"), "daily-sketches"
    )
    first_day, last_day = sketches.agg(F.min("order_date"), F.max("order_date")).first()
    # The rows are few but expensive to merge, so repartition to stop AQE from coalescing all states into one task.
    rolling_sketches = forward_fill(
        sketches.repartition(
            shuffle_partitions(order_fact.sparkSession), "customer_state"
        ),
        dated_by="order_date",
        into="activity_date",
        group_by=["customer_state"],
        start=lit(first_day).cast("date"),
        end=lit(last_day).cast("date"),
    ).withColumn(
        "span_1", when(col("activity_date") == col("order_date"), col("customers"))
    )

    state_window = Window.partitionBy("customer_state").orderBy("activity_date")
    for span, next_span in zip(_WINDOW_STEP_DAYS, _WINDOW_STEP_DAYS[1:], strict=False):
        sketch = col(f"span_{span}")
        rolling_sketches = rolling_sketches.withColumn(
            f"span_{next_span}",
            _union_sketches(sketch, lag(sketch, next_span - span).over(state_window)),
        )
    estimates = (
        zeroifnull(hll_sketch_estimate(f"span_{days}")).alias(f"active_{days}d")
        for days in ROLLING_DAYS
    )
    return rolling_sketches.select("customer_state", "activity_date", *estimates)


def _union_sketches(left: Column, right: Column) -> Column:
    """Union two HLL sketches, treating null as an empty sketch."""
    return coalesce(hll_union(left, right), left, right)
