"""Monthly cohort retention and value segment migration reports.

Orders are pre-aggregated by customer and month, so each customer's window partition has at most one row
per month, regardless of order count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    months_between,
    struct,
    when,
)

from tillroll.functions import rules
from tillroll.functions.dates import month_start
from tillroll.functions.money import money_or_zero
from tillroll.functions.ratios import percent
from tillroll.models.orders import PERSON_KEY, filter_attributable_orders
from tillroll.operators.calendar import forward_fill, global_window

NEW_CUSTOMER = "New"


def _aggregate_monthly_spend(order_fact: DataFrame) -> DataFrame:
    by_customer_month = filter_attributable_orders(order_fact).groupBy(
        PERSON_KEY, month_start("order_purchased_at").alias("month")
    )
    return by_customer_month.agg(F.sum("total_paid_usd").alias("paid"))


def compute_cohort_retention(order_fact: DataFrame) -> DataFrame:
    """Compute the share of each first-purchase cohort that orders in each month, through the latest month."""
    activity = _aggregate_monthly_spend(order_fact).withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy(PERSON_KEY))
    )
    buyer_counts = activity.groupBy("cohort_month", "month").agg(
        count("*").alias("buyers")
    )
    # Every customer in a cohort buys in its first month, so the maximum buyer count is the cohort size.
    with_cohort_size = buyer_counts.withColumns(
        {
            "cohort_size": F.max("buyers").over(Window.partitionBy("cohort_month")),
            "latest_month": F.max("month").over(global_window()),
        }
    )
    filled = forward_fill(
        with_cohort_size,
        "month",
        "observed",
        "month",
        ["cohort_month"],
        end=col("latest_month"),
    )
    active_customers = when(col("observed") == col("month"), col("buyers")).otherwise(0)
    return filled.select(
        "cohort_month",
        months_between("observed", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        active_customers.alias("active_customers"),
        percent(active_customers, "cohort_size").alias("retention_pct"),
    )


def compute_segment_migration(order_fact: DataFrame) -> DataFrame:
    """Count customers by month and value segment transition, in every month since their first purchase.

    Each purchase month emits +1 and -1 deltas per segment pair, and running sums give the monthly counts.
    This avoids generating a row per customer for every inactive month.
    """
    segment_columns = ["from_segment", "to_segment"]
    monthly_deltas = (
        _count_segment_transitions(order_fact)
        .groupBy("month", *segment_columns)
        .agg(F.sum("change").alias("change"), F.sum("paid").alias("paid"))
    )
    running_totals = monthly_deltas.withColumns(
        {
            "customers": F.sum("change").over(
                Window.partitionBy(*segment_columns).orderBy("month")
            ),
            "latest_month": F.max(when(isnotnull("paid"), col("month"))).over(
                global_window()
            ),
        }
    ).where(col("month") <= col("latest_month"))
    filled = forward_fill(
        running_totals,
        "month",
        "snapshot_month",
        "month",
        segment_columns,
        end=col("latest_month"),
    )
    monthly_tpv = when(col("snapshot_month") == col("month"), col("paid"))
    return filled.where(col("customers") > 0).select(
        "snapshot_month",
        *segment_columns,
        "customers",
        money_or_zero(monthly_tpv).alias("month_tpv_usd")
    )


def _count_segment_transitions(order_fact: DataFrame) -> DataFrame:
    """Emit customer count deltas by month and segment pair.

    A customer transitions in each purchase month, then stays in the resulting segment until the next one.
    """
    customer_window = Window.partitionBy(PERSON_KEY).orderBy("month")
    monthly_segments = _aggregate_monthly_spend(order_fact).withColumn(
        "segment", rules.value_segment(F.sum("paid").over(customer_window))
    )
    transitions = monthly_segments.withColumns(
        {
            "earlier_segment": lag("segment", default=NEW_CUSTOMER).over(
                customer_window
            ),
            "month_after": add_months("month", 1),
            "next_purchase_month": lead("month").over(customer_window),
        }
    )

    def build_delta(
        month_column: str,
        from_segment_column: str,
        delta: int,
        paid: Column | None = None,
    ) -> Column:
        return struct(
            col(month_column).alias("month"),
            col(from_segment_column).alias("from_segment"),
            col("segment").alias("to_segment"),
            lit(delta).alias("change"),
            lit(paid).alias("paid"),
        )

    deltas = array(
        build_delta("month", "earlier_segment", +1, col("paid")),
        build_delta("month_after", "earlier_segment", -1),
        build_delta("month_after", "segment", +1),
        build_delta("next_purchase_month", "segment", -1),
    )
    return transitions.select(inline(deltas)).where(isnotnull("month"))
