"""Order-grain models and the daily mart derived from them.

Every input is reduced to one row per join key before it is joined. This prevents fan-out, shrinks skewed
keys before the shuffle, and lets Catalyst eliminate joins whose columns the caller does not select.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    negative,
    size,
    struct,
    zeroifnull,
)

from tillroll.functions import rules
from tillroll.functions.columns import first_by
from tillroll.functions.dates import to_day, days_between, month_start, year_start
from tillroll.functions.money import (
    from_cents,
    money_or_zero,
    money_sum,
    to_cents,
    to_usd,
)
from tillroll.functions.ratios import rounded_mean, rounded_ratio
from tillroll.functions.text import standard_code, surrogate_key
from tillroll.operators.joins import calendar_join, lookup_join

PERSON_KEY = "customer_unique_id"
PAID_BY_TYPE = "paid_by_type"
ADDRESS_COLUMNS = ("customer_city", "customer_state", "customer_zip_code_prefix")
MILESTONE_COLUMNS = (
    "order_purchased_at",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
_AMOUNT_COLUMNS = ("total_item_price", "total_freight", "order_total", "total_paid")

# Maps each summed column of the daily mart to its source column in the order fact.
DAILY_AMOUNT_COLUMNS = {
    "gross_revenue_usd": "order_total_usd",
    "processing_fee_revenue_usd": "total_freight_usd",
    "service_revenue_usd": "total_item_price_usd",
    "gross_revenue_brl": "order_total_brl",
}


def compute_item_totals(items: DataFrame) -> DataFrame:
    """Aggregate item count, price, freight and total amount per order."""
    return items.groupBy("order_id").agg(
        count("*").alias("total_items"),
        money_sum("item_price").alias("total_item_price_brl"),
        money_sum("freight_value").alias("total_freight_brl"),
        money_sum("item_total").alias("order_total_brl"),
    )


def compute_payment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order. The primary type is that of the largest payment, with ties going to the earliest."""
    return payments.groupBy("order_id").agg(
        money_sum("payment_value").alias("total_paid_brl"),
        size(collect_set("payment_type")).cast("long").alias("payment_method_used"),
        F.max("payment_installments").alias("max_installments"),
        first_by("payment_type", negative("payment_value"), "payment_sequence").alias(
            "primary_payment_type"
        ),
    )


def compute_payment_totals_by_type(payments: DataFrame) -> DataFrame:
    """Like ``compute_payment_totals``, plus a ``paid_by_type`` array of ``paid_cents`` per ``payment_type``."""
    largest = first_by(
        struct("payment_value", "payment_sequence"),
        negative("payment_value"),
        "payment_sequence",
    )
    totals_by_type = payments.groupBy("order_id", "payment_type").agg(
        F.sum(to_cents("payment_value")).alias("paid_cents"),
        F.max("payment_installments").alias("payment_installments"),
        largest.alias("largest"),
    )
    primary_type = first_by(
        "payment_type", negative("largest.payment_value"), "largest.payment_sequence"
    )
    return totals_by_type.groupBy("order_id").agg(
        money_sum(from_cents("paid_cents")).alias("total_paid_brl"),
        count("payment_type").alias("payment_method_used"),
        F.max("payment_installments").alias("max_installments"),
        primary_type.alias("primary_payment_type"),
        collect_list(struct("payment_type", "paid_cents")).alias(PAID_BY_TYPE),
    )


def get_home_currency_rates(rates: DataFrame) -> DataFrame:
    """Return the highest BRL exchange rate for each date that has one."""
    is_valid = (standard_code("currency_code") == rules.HOME_CURRENCY) & isnotnull(
        "exchange_rate_to_usd"
    )
    return (
        rates.where(is_valid)
        .groupBy("rate_date")
        .agg(F.max("exchange_rate_to_usd").alias("exchange_rate_to_usd"))
    )


def enrich_orders(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payment_totals: DataFrame,
    home_rates: DataFrame,
) -> DataFrame:
    """Return one row per order with its customer, BRL and USD totals, lead times and flags.

    ``payment_totals`` has one row per order. USD amounts are 0 on dates without an exchange rate; ``has_fx_rate``
    distinguishes these from zero-value orders.
    """
    with_totals = (
        orders.dropDuplicates(["order_id"])
        .join(compute_item_totals(items), "order_id", "left")
        .join(payment_totals, "order_id", "left")
    )
    with_customer = lookup_join(
        with_totals, customers.dropDuplicates(["customer_id"]), ["customer_id"]
    )
    with_rate_date = with_customer.withColumn("rate_date", to_day("order_purchased_at"))
    rate = col("exchange_rate_to_usd")
    return calendar_join(with_rate_date, home_rates, "rate_date").select(
        "order_id",
        "customer_id",
        PERSON_KEY,
        *ADDRESS_COLUMNS,
        "order_status",
        *MILESTONE_COLUMNS,
        days_between("order_purchased_at", "order_delivered_customer_date").alias(
            "days_to_deliver"
        ),
        days_between("order_purchased_at", "order_approved_at").alias(
            "days_to_approval"
        ),
        zeroifnull("total_items").alias("total_items"),
        *(
            money_or_zero(f"{amount}_brl").alias(f"{amount}_brl")
            for amount in _AMOUNT_COLUMNS
        ),
        *(
            money_or_zero(to_usd(f"{amount}_brl", rate)).alias(f"{amount}_usd")
            for amount in _AMOUNT_COLUMNS
        ),
        isnotnull(rate).alias("has_fx_rate"),
        zeroifnull("payment_method_used").alias("payment_method_used"),
        coalesce("max_installments", lit(1)).alias("max_installments"),
        "primary_payment_type",
        rules.is_installment_plan("max_installments").alias("is_installment_payment"),
        rules.is_delivered("order_status").alias("is_delivered"),
        rules.is_failed("order_status").alias("is_failed_transaction"),
        *({PAID_BY_TYPE} & set(payment_totals.columns)),
    )


def filter_attributable_orders(orders: DataFrame) -> DataFrame:
    """Keep orders that have the unique customer ID and purchase timestamp needed for customer history."""
    return orders.where(isnotnull(PERSON_KEY) & isnotnull("order_purchased_at"))


def exclude_failed_orders(orders: DataFrame) -> DataFrame:
    return orders.where(~col("is_failed_transaction"))


def late_delivery() -> Column:
    """Return the late delivery flag for a staged or enriched order."""
    return rules.is_late(
        "order_purchased_at",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )


def order_fact(enriched_orders: DataFrame) -> DataFrame:
    """Build the order fact table: one row per order with its customer key and calendar columns."""
    return enriched_orders.select(
        "order_id",
        surrogate_key(PERSON_KEY).alias("customer_key"),
        PERSON_KEY,
        "customer_city",
        "customer_state",
        "order_status",
        "primary_payment_type",
        *MILESTONE_COLUMNS,
        to_day("order_purchased_at").alias("order_date"),
        month_start("order_purchased_at").alias("order_month"),
        year_start("order_purchased_at").alias("order_year"),
        "total_items",
        *(
            f"{amount}_{currency}"
            for currency in ("brl", "usd")
            for amount in _AMOUNT_COLUMNS
        ),
        "payment_method_used",
        "max_installments",
        "is_installment_payment",
        "days_to_deliver",
        "days_to_approval",
        "is_delivered",
        "is_failed_transaction",
        late_delivery().alias("is_late_delivery"),
    )


def daily_revenue(fct_orders: DataFrame) -> DataFrame:
    """Aggregate volume, revenue, installment and delivery metrics by purchase date, excluding failed orders."""
    by_day = exclude_failed_orders(fct_orders).groupBy("order_date")
    return by_day.agg(
        count("*").alias("total_orders"),
        count_distinct("customer_key").alias("unique_customers"),
        F.sum("total_items").alias("total_items_sold"),
        *(
            money_sum(amount).alias(name)
            for name, amount in DAILY_AMOUNT_COLUMNS.items()
        ),
        rounded_ratio(money_sum("order_total_usd"), count("*")).alias(
            "avg_transaction_value_usd"
        ),
        rounded_mean("total_items").alias("avg_items_per_transaction"),
        count_if("is_installment_payment").alias("installment_transactions"),
        rounded_mean("max_installments").alias("avg_installments"),
        rounded_mean("days_to_deliver").alias("avg_delivery_days"),
        rounded_mean("days_to_approval").alias("avg_approval_days"),
        count_if("is_late_delivery").alias("late_deliveries"),
    )


def compute_daily_revenue_by_state(fct_orders: DataFrame) -> DataFrame:
    """Sum gross revenue by state and purchase date, excluding failed orders and null dates."""
    valid_orders = exclude_failed_orders(fct_orders).where(isnotnull("order_date"))
    return valid_orders.groupBy("customer_state", "order_date").agg(
        money_sum("order_total_usd").alias("gross_revenue_usd")
    )
