"""Person-grain models. A person (``customer_unique_id``) may buy through many accounts (``customer_id``)."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    negative,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions import rules
from tillroll.functions.columns import first_by
from tillroll.functions.dates import days_between
from tillroll.functions.money import money_mean, money_sum, to_cents
from tillroll.functions.ratios import mean, ratio, rounded_percent
from tillroll.functions.text import surrogate_key
from tillroll.models.orders import ADDRESS_COLUMNS, PAID_BY_TYPE, PERSON_KEY


def aggregate_payments_by_type(
    enriched_orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Sum ``paid_cents`` and ``payment_rows`` per known customer and payment type, including the null type."""
    per_order = payments.groupBy("order_id", "payment_type").agg(
        F.sum(to_cents("payment_value")).alias("paid_cents"),
        count("*").alias("payment_rows"),
    )
    order_customers = enriched_orders.select("order_id", PERSON_KEY).where(
        isnotnull(PERSON_KEY)
    )
    per_customer = per_order.join(order_customers, "order_id").groupBy(
        PERSON_KEY, "payment_type"
    )
    return per_customer.agg(
        *(F.sum(name).alias(name) for name in ("paid_cents", "payment_rows"))
    )


def get_dominant_payment_types(
    enriched_orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each known customer's top payment type by amount paid. Ties go to the type that sorts first."""
    return (
        aggregate_payments_by_type(enriched_orders, payments)
        .groupBy(PERSON_KEY)
        .agg(_dominant_type().alias("dominant_payment_type"))
    )


def _dominant_type() -> Column:
    return first_by("payment_type", negative("paid_cents"))


def build_payment_summary(enriched_orders: DataFrame) -> DataFrame:
    """Aggregate payment metrics per customer. Orders with a null customer key are grouped into one row."""
    return _aggregate_payment_metrics(
        enriched_orders.groupBy(PERSON_KEY).agg(
            count("*").alias("orders"), *_partial_aggregates()
        )
    )


def payment_history(enriched_orders: DataFrame) -> DataFrame:
    """Build the payment summary with each known customer's dominant payment type in a single pass.

    Orders are exploded on ``paid_by_type``. Order-level measures are kept only on each order's first row
    to avoid double counting.
    """
    exploded = enriched_orders.select(
        "*", posexplode_outer(PAID_BY_TYPE).alias("place", "paid")
    )
    is_first = zeroifnull("place") == 0
    order_cols = (
        when(is_first, col(name)).alias(name)
        for name in enriched_orders.drop(PERSON_KEY, PAID_BY_TYPE).columns
    )
    per_type = exploded.select(
        PERSON_KEY, "paid.*", is_first.alias("is_first"), *order_cols
    ).groupBy(PERSON_KEY, "payment_type")
    subtotals = per_type.agg(
        count_if("is_first").alias("orders"),
        *_partial_aggregates(),
        F.sum("paid_cents").alias("paid_cents"),
    )
    return _aggregate_payment_metrics(
        subtotals,
        when(isnotnull(PERSON_KEY), _dominant_type()).alias("dominant_payment_type"),
    )


def _partial_aggregates() -> list[Column]:
    """Return partial aggregates over orders that can be rolled up into customer-level metrics."""
    return [
        count_if("is_delivered").alias("delivered"),
        count_if("is_failed_transaction").alias("failed"),
        count_if("is_installment_payment").alias("on_installments"),
        money_sum("total_paid_usd").alias("paid_usd"),
        F.min("total_paid_usd").alias("least_usd"),
        F.max("total_paid_usd").alias("most_usd"),
        F.sum("max_installments").alias("installments"),
        F.min("order_purchased_at").alias("first_at"),
        F.max("order_purchased_at").alias("last_at"),
        F.sum("days_to_approval").alias("approval_days"),
        count("days_to_approval").alias("approvals"),
        *(F.max(name).alias(name) for name in ADDRESS_COLUMNS),
    ]


def _aggregate_payment_metrics(subtotals: DataFrame, *extra_aggs: Column) -> DataFrame:
    n_orders = F.sum("orders")
    customer_metrics = subtotals.groupBy(PERSON_KEY).agg(
        n_orders.alias("total_transactions"),
        F.sum("delivered").alias("successful_transactions"),
        F.sum("failed").alias("failed_transactions"),
        money_sum("paid_usd").alias("total_payment_volume_usd"),
        ratio(money_sum("paid_usd"), n_orders).alias("avg_transaction_value_usd"),
        F.min("least_usd").alias("min_transaction_value_usd"),
        F.max("most_usd").alias("max_transaction_value_usd"),
        F.sum("on_installments").alias("installment_transaction_count"),
        ratio(F.sum("installments"), n_orders).alias("avg_installments"),
        F.min("first_at").alias("first_transaction_date"),
        F.max("last_at").alias("last_transaction_date"),
        ratio(F.sum("approval_days"), F.sum("approvals")).alias("avg_days_to_approval"),
        *(F.max(name).alias(name) for name in ADDRESS_COLUMNS),
        days_between(F.min("first_at"), F.max("last_at")).alias("customer_tenure_days"),
        *extra_aggs,
    )
    return customer_metrics.withColumns(
        {
            "transaction_success_rate_pct": rounded_percent(
                "successful_transactions", "total_transactions"
            ),
            "installment_rate_pct": installment_rate(),
            "customer_segment": rules.value_segment("total_payment_volume_usd"),
        }
    )


def installment_rate() -> Column:
    """Return the percentage of a customer's orders paid in installments, as used for risk tiering."""
    return rounded_percent("installment_transaction_count", "total_transactions")


def customer_dimension(
    customers: DataFrame, enriched_orders: DataFrame, as_of: date
) -> DataFrame:
    """Build one row per customer, including those without orders, using the address of their lowest account id.

    Lifetime value here is the amount charged; the finance marts use the amount paid.
    """
    addresses = customers.groupBy(PERSON_KEY).agg(
        min_by(struct(*ADDRESS_COLUMNS), "customer_id").alias("address")
    )
    measures = {
        "total_transactions": count("*"),
        "lifetime_value_usd": money_sum("order_total_usd"),
        "avg_transaction_value_usd": money_mean("order_total_usd"),
        "avg_delivery_days": mean("days_to_deliver"),
        "avg_approval_days": mean("days_to_approval"),
        "installment_transaction_count": count_if("is_installment_payment"),
        "failed_transaction_count": count_if("is_failed_transaction"),
    }
    lifetime_metrics = enriched_orders.groupBy(PERSON_KEY).agg(
        *(measure.alias(name) for name, measure in measures.items()),
        F.min("order_purchased_at").alias("first_transaction_at"),
        F.max("order_purchased_at").alias("last_transaction_at"),
    )
    return addresses.join(lifetime_metrics, PERSON_KEY, "left").select(
        surrogate_key(PERSON_KEY).alias("customer_key"),
        PERSON_KEY,
        "address.*",
        *(zeroifnull(name).alias(name) for name in measures),
        "first_transaction_at",
        "last_transaction_at",
        days_between("first_transaction_at", lit(as_of)).alias("customer_tenure_days"),
        rules.loyalty_segment("total_transactions", "lifetime_value_usd").alias(
            "customer_segment"
        ),
    )
