"""Business rule checks across staged tables. Each returns the failing rows, so an empty result is a pass."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, isnotnull, isnull, lit

from tillroll.functions import rules
from tillroll.functions.columns import all_matches, first_match
from tillroll.functions.money import MONEY, money_sum
from tillroll.models.orders import PERSON_KEY
from tillroll.operators.joins import lookup_join
from tillroll.operators.rows import union_all


def find_orphan_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order ids, including null, that have payments but no matching order."""
    payment_counts = payments.groupBy("order_id").agg(
        count("*").alias("orphaned_payment_records")
    )
    return payment_counts.join(
        orders.select("order_id").distinct(), "order_id", "left_anti"
    )


def find_delivered_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return delivered order rows with no line items, which would count as zero-value sales."""
    delivered_orders = orders.where(rules.is_delivered("order_status")).select(
        "order_id", "order_status"
    )
    return lookup_join(
        delivered_orders, items.select("order_id").distinct(), ["order_id"], "left_anti"
    )


def find_nonpositive_payments(payments: DataFrame) -> DataFrame:
    """Return zero or negative payments, excluding payment types that can legitimately be zero."""
    invalid_payments = payments.where(
        rules.is_nonpositive_payment("payment_value", "payment_type")
    )
    return invalid_payments.select("order_id", "payment_value", "payment_type")


def find_orders_with_unknown_customers(
    order_fact: DataFrame, customer_dim: DataFrame
) -> DataFrame:
    """Return orders whose ``PERSON_KEY`` is null or missing from the customer dimension."""
    return order_fact.select("order_id", PERSON_KEY).join(
        customer_dim.select(PERSON_KEY), PERSON_KEY, "left_anti"
    )


def find_unlisted_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return sales for product ids that are null or not in the catalogue. The product dimension omits this revenue."""
    sales = items.groupBy("product_id").agg(
        count("*").alias("item_rows"), money_sum("item_price").alias("revenue_brl")
    )
    return sales.join(
        products.select("product_id").distinct(), "product_id", "left_anti"
    )


def find_invalid_timelines(orders: DataFrame) -> DataFrame:
    """Return orders with out-of-sequence timestamps. Their negative durations understate the lead time KPIs."""
    purchased_at = col("order_purchased_at")
    approved_at = col("order_approved_at")
    shipped_at = col("order_delivered_carrier_date")
    delivered_at = col("order_delivered_customer_date")
    findings = all_matches(
        [
            ("approved_before_purchase", approved_at < purchased_at),
            ("shipped_before_purchase", shipped_at < purchased_at),
            ("shipped_before_approval", shipped_at < approved_at),
            ("delivered_before_purchase", delivered_at < purchased_at),
            ("delivered_before_approval", delivered_at < approved_at),
            ("delivered_before_shipping", delivered_at < shipped_at),
        ]
    )
    return (
        orders.select("order_id", findings.alias("findings"))
        .where(col("findings") != "")
        .distinct()
    )


def reconcile_payments(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return order ids whose charges and payments differ, or that are missing from any of the three tables.

    A union followed by one aggregation needs a single shuffle, whereas full outer joins would need three.
    """
    combined_df = union_all(
        [
            orders.select("order_id", lit(True).alias("is_order")),
            items.select("order_id", "item_total", lit(True).alias("is_item")),
            payments.select("order_id", "payment_value", lit(True).alias("is_payment")),
        ]
    ).where(isnotnull("order_id"))
    order_totals = combined_df.groupBy("order_id").agg(
        money_sum("item_total").alias("order_total_brl"),
        money_sum("payment_value").alias("total_paid_brl"),
        *(bool_or(flag).alias(flag) for flag in ("is_order", "is_item", "is_payment")),
    )
    difference = (col("total_paid_brl") - col("order_total_brl")).cast(MONEY)
    finding = first_match(
        [
            ("no_order", isnull("is_order")),
            ("no_items", isnull("is_item")),
            ("no_payment", isnull("is_payment")),
            ("overpaid", difference > 0),
            ("underpaid", difference < 0),
        ]
    )
    return order_totals.select(
        "order_id",
        "order_total_brl",
        "total_paid_brl",
        difference.alias("difference_brl"),
        finding.alias("finding"),
    ).where(isnotnull("finding"))
