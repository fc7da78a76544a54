"""Apply the blocking rules per order and quarantine failures, so invalid orders need not block valid ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, first, isnotnull, isnull, lit

from tillroll.concurrency import map_concurrently
from tillroll.functions import rules
from tillroll.functions.columns import all_matches
from tillroll.models.marketplace import Marketplace
from tillroll.models.orders import PERSON_KEY
from tillroll.operators.joins import lookup_join
from tillroll.quality.integrity import find_nonpositive_payments
from tillroll.storage.scratch import materialize
from tillroll.storage.warehouse import Warehouse

ACCEPTED_ORDERS = "quality.accepted_orders"
QUARANTINED_ORDERS = "quarantine.orders"


def _flag_distinct_keys(df: DataFrame, key_col: str, flag_col: str) -> DataFrame:
    return df.select(key_col).distinct().withColumn(flag_col, lit(True))


def find_rule_violations(
    orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per invalid order, with the names of the violated rules and its source row count."""
    order_summary = (
        orders.groupBy("order_id")
        .agg(
            count("*").alias("source_rows"),
            *(
                first(name).alias(name)
                for name in ("customer_id", "order_status", "order_purchased_at")
            ),
        )
        .join(_flag_distinct_keys(items, "order_id", "has_items"), "order_id", "left")
        .join(
            _flag_distinct_keys(
                find_nonpositive_payments(payments), "order_id", "has_bad_payment"
            ),
            "order_id",
            "left",
        )
    )
    known_customers = _flag_distinct_keys(
        customers.where(isnotnull(PERSON_KEY)), "customer_id", "has_person"
    )
    reasons = all_matches(
        [
            ("bad_status", rules.is_unknown_status("order_status")),
            (
                "delivered_without_items",
                rules.is_delivered("order_status") & isnull("has_items"),
            ),
            ("missing_purchase_time", isnull("order_purchased_at")),
            ("nonpositive_payment", col("has_bad_payment")),
            ("repeated_order", col("source_rows") > 1),
            ("unknown_customer", isnull("has_person")),
        ]
    )
    enriched_df = lookup_join(order_summary, known_customers, ["customer_id"])
    return enriched_df.select(
        "order_id", reasons.alias("reasons"), "source_rows"
    ).where(col("reasons") != "")


def quarantine_orders(market: Marketplace, warehouse: Warehouse) -> DataFrame:
    """Write each raw order row to either the accepted or the quarantine table, and return the rule violations."""
    violations = materialize(
        find_rule_violations(
            market.orders, market.customers, market.items, market.payments
        ),
        "findings",
    )
    raw_orders = market.raw("raw_orders")
    outputs = {
        ACCEPTED_ORDERS: raw_orders.join(violations, "order_id", "left_anti"),
        QUARANTINED_ORDERS: raw_orders.join(violations.drop("source_rows"), "order_id"),
    }
    map_concurrently(
        warehouse.spark,
        lambda name: warehouse.table(name).replace(outputs[name]),
        outputs,
    )
    return violations
