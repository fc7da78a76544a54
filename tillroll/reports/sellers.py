"""Seller performance and payment allocation reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    negative,
    when,
    zeroifnull,
)

from tillroll.functions.money import from_cents, to_cents
from tillroll.functions.ratios import integer_divide
from tillroll.models.orders import PERSON_KEY
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordered_scan import Scanner, group_sum, row_number, scan_groups
from tillroll.operators.rows import union_all
from tillroll.storage.scratch import materialize


def build_seller_scorecard(items: DataFrame, order_fact: DataFrame) -> DataFrame:
    """Aggregate sales, customers and fulfillment failures per seller, for line items with a matching order.

    Items and orders are joined once. Rolling up from order to customer to seller then replaces five distinct
    counts with plain sums and counts.
    """
    sales = lookup_join(
        items.where(isnotnull("seller_id")), order_fact, ["order_id"], "inner"
    ).select(
        "seller_id",
        "order_id",
        "product_id",
        PERSON_KEY,
        to_cents("item_price").alias("revenue_cents"),
        to_cents("freight_value").alias("freight_cents"),
        col("is_failed_transaction").alias("failed_orders"),
        col("is_late_delivery").alias("late_orders"),
        (col("order_delivered_carrier_date") > col("shipping_limit_at")).alias(
            "missed_deadline_orders"
        ),
    )
    sales = materialize(sales, "sales")
    flag_columns = ("failed_orders", "late_orders", "missed_deadline_orders")
    additive_metrics = {
        "item_rows": count("*"),
        "total_orders": lit(1),
        **{name: F.sum(name) for name in ("revenue_cents", "freight_cents")},
        **{name: (count_if(name) > 0).cast("int") for name in flag_columns},
    }
    metric_sums = [F.sum(name).alias(name) for name in additive_metrics]
    grouped_sales = sales.groupBy("seller_id", PERSON_KEY, "order_id")
    per_order = grouped_sales.agg(
        *(metric.alias(name) for name, metric in additive_metrics.items())
    )
    per_customer = per_order.groupBy("seller_id", PERSON_KEY).agg(*metric_sums)
    per_seller = per_customer.groupBy("seller_id").agg(
        *metric_sums, count(PERSON_KEY).alias("unique_customers")
    )
    product_counts = sales.groupBy("seller_id").agg(
        count_distinct("product_id").alias("products_sold")
    )
    return per_seller.join(product_counts, "seller_id").select(
        "seller_id",
        "item_rows",
        from_cents(zeroifnull("revenue_cents")).alias("revenue_brl"),
        from_cents(zeroifnull("freight_cents")).alias("freight_brl"),
        "total_orders",
        "products_sold",
        "unique_customers",
        "failed_orders",
        "late_orders",
        "missed_deadline_orders",
    )


def allocate_payments(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Allocate each order's paid amount among its sellers in proportion to their charges.

    Uses the largest remainder method: shares are truncated to whole cents and leftover cents go to the largest
    remainders, so shares sum exactly to the paid amount. An order without items gets one row with a null seller.
    """
    combined = union_all(
        [
            items.select(
                "order_id",
                "seller_id",
                to_cents("item_total").alias("charged"),
                lit(1).alias("sells"),
            ),
            orders.select("order_id", lit(1).alias("is_order")),
            payments.select("order_id", to_cents("payment_value").alias("paid")),
        ]
    ).where(isnotnull("order_id"))
    # Order and payment rows are grouped under a null seller_id, so one shuffle aggregates all three tables.
    per_seller = combined.groupBy("order_id", "seller_id").agg(
        *(zeroifnull(F.sum(column)).alias(column) for column in ("charged", "paid")),
        *(zeroifnull(F.max(flag)).alias(flag) for flag in ("sells", "is_order")),
    )
    return scan_groups(per_seller, ["order_id"], _allocate_cents)


def _compute_seller_weights(per_seller: DataFrame, scan: Scanner) -> DataFrame:
    """Add each seller's allocation ``weight`` and the order's total weight and paid cents, dropping unknown orders."""
    nonnegative_charge = greatest("charged", lit(0))
    with_order_totals = scan(
        per_seller,
        ["seller_id"],
        is_known=group_sum("is_order"),
        sellers=group_sum("sells"),
        order_charged=group_sum(nonnegative_charge),
        order_paid=group_sum("paid"),
    )
    is_eligible = (col("is_known") == 1) & ((col("sells") == 1) | (col("sellers") == 0))
    # Fall back to equal weights when the order has no positive charges.
    has_charges = col("order_charged") > 0
    return with_order_totals.where(is_eligible).withColumns(
        {
            "weight": when(has_charges, nonnegative_charge).otherwise(1),
            "order_weight": when(has_charges, col("order_charged")).otherwise(
                greatest("sellers", lit(1))
            ),
        }
    )


def _allocate_cents(per_seller: DataFrame, scan: Scanner) -> DataFrame:
    weighted_cents = F.abs("order_paid").cast("decimal(18,0)") * col("weight").cast(
        "decimal(18,0)"
    )
    shares = _compute_seller_weights(per_seller, scan).select(
        "order_id",
        "seller_id",
        "charged",
        "order_paid",
        integer_divide(weighted_cents, "order_weight").alias("whole_cents"),
        (weighted_cents % col("order_weight")).cast("bigint").alias("remainder"),
    )
    ranked = scan(
        shares,
        [negative("remainder"), isnull("seller_id"), "seller_id"],
        claim=row_number(),
        cents_given=group_sum("whole_cents"),
    )
    gets_extra_cent = col("claim") <= F.abs("order_paid") - col("cents_given")
    allocated_cents = col("whole_cents") + gets_extra_cent.cast("int")
    return ranked.select(
        "order_id",
        "seller_id",
        from_cents("charged").alias("item_total_brl"),
        from_cents(
            when(col("order_paid") < 0, -allocated_cents).otherwise(allocated_cents)
        ).alias("allocated_brl"),
    )
