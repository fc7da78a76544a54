"""Delivery performance reports built from the order fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tillroll.functions.dates import to_day, days_between
from tillroll.functions.money import MONEY
from tillroll.functions.ratios import mean, percent_of_rows
from tillroll.models.orders import exclude_failed_orders
from tillroll.operators.calendar import forward_fill, global_window


def compute_late_delivery_rate(order_fact: DataFrame) -> DataFrame:
    """Compute the late delivery rate and average delivery time by state and month.

    ``measured`` counts orders with non-null purchase, estimated delivery and actual delivery dates.
    """
    is_late = col("is_late_delivery")
    days_late = days_between(
        "order_estimated_delivery_date", "order_delivered_customer_date"
    )
    return order_fact.groupBy("customer_state", "order_month").agg(
        count("*").alias("transactions"),
        count_if(isnotnull("order_date") & isnotnull(days_late)).alias("measured"),
        count_if(is_late).alias("late_deliveries"),
        percent_of_rows(is_late).alias("late_rate_pct"),
        mean("days_to_deliver").alias("avg_days_to_deliver"),
        mean(when(is_late, days_late)).alias("avg_days_late"),
    )


def compute_open_backlog(order_fact: DataFrame) -> DataFrame:
    """Compute daily open and overdue order counts and the amount paid for open orders, over the purchase period.

    Each order changes the backlog on at most four dates, so running sums over daily deltas give the totals
    without exploding orders into one row per day.
    """
    metric_columns = ("open_orders", "overdue_orders", "open_paid_brl")
    daily_deltas = (
        _compute_backlog_deltas(order_fact)
        .groupBy("day")
        .agg(
            bool_or("is_purchase").alias("is_purchase"),
            *(F.sum(name).alias(name) for name in metric_columns)
        )
    )
    last_day = F.max(when(col("is_purchase"), col("day"))).over(global_window())
    running_totals = daily_deltas.withColumns(
        {
            "last_day": last_day,
            **{
                name: F.sum(name).over(global_window().orderBy("day"))
                for name in metric_columns
            },
        }
    ).where(col("day") <= col("last_day"))
    return forward_fill(
        running_totals, "day", "backlog_date", end=col("last_day")
    ).select(
        "backlog_date",
        "open_orders",
        "overdue_orders",
        col("open_paid_brl").cast(MONEY),
    )


def _compute_backlog_deltas(order_fact: DataFrame) -> DataFrame:
    open_date = col("order_date")

    def clamp_to_purchase_date(day: Column) -> Column:
        return when(day < open_date, open_date).otherwise(day)

    def build_delta(day: Column, open_delta: int = 0, overdue_delta: int = 0) -> Column:
        return struct(
            day.alias("day"),
            lit(open_delta > 0).alias("is_purchase"),
            lit(open_delta).alias("open_orders"),
            lit(overdue_delta).alias("overdue_orders"),
            (col("total_paid_brl") * open_delta).cast(MONEY).alias("open_paid_brl"),
        )

    close_date = clamp_to_purchase_date(to_day("order_delivered_customer_date"))
    overdue_date = clamp_to_purchase_date(
        date_add(to_day("order_estimated_delivery_date"), 1)
    )
    is_ever_overdue = close_date.isNull() | (overdue_date < close_date)
    deltas = array(
        build_delta(open_date, open_delta=+1),
        build_delta(close_date, open_delta=-1),
        build_delta(when(is_ever_overdue, overdue_date), overdue_delta=+1),
        build_delta(when(is_ever_overdue, close_date), overdue_delta=-1),
    )
    return (
        exclude_failed_orders(order_fact)
        .where(open_date.isNotNull())
        .select(inline(deltas))
        .where(isnotnull("day"))
    )
