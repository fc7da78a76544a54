"""Report jobs that read a warehouse's published marts or a directory of raw tables.

When reading raw tables, each report builds only the part of a mart that it needs.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.finance import with_clv_tier
from tillroll.models.marts import load_marketplace
from tillroll.reports import (
    cash,
    catalogue,
    customers,
    deliveries,
    histories,
    lifecycle,
    payments,
    retention,
    scorecard,
    sellers,
)
from tillroll.sources.folder import InputFolder


def tpv_by_slice(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute total payment volume by state, payment type and month, with all subtotals and the grand total."""
    return payments.compute_volume_by_slice(
        load_marketplace(spark, input_dir).payment_operations
    )


def sla_breach_by_payment_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each payment type's two-day approval SLA breach rate and its share of all orders."""
    return payments.compute_sla_breaches(
        load_marketplace(spark, input_dir).payment_operations
    )


def installment_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute installment rate, average installment count and installment volume by month and payment type."""
    return payments.compute_installment_usage(
        load_marketplace(spark, input_dir).payment_operations
    )


def monthly_revenue_composition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split monthly gross revenue into service revenue and processing fees."""
    return payments.compute_revenue_composition(
        load_marketplace(spark, input_dir).payment_operations
    )


def monthly_payment_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly payment volume and success rate, with month-over-month and year-over-year volume growth."""
    return payments.compute_monthly_trend(
        load_marketplace(spark, input_dir).payment_operations
    )


def monthly_currency_effect(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decompose the monthly change in USD payment volume into volume and currency effects."""
    marketplace = load_marketplace(spark, input_dir)
    return payments.compute_currency_effect(
        marketplace.order_fact, marketplace.home_rates
    )


def monthly_top_transactions(
    spark: SparkSession, input_dir: str, per_month: int = 10
) -> DataFrame:
    """Return each month's largest orders and their share of the month's payment volume."""
    return payments.get_top_transactions(
        load_marketplace(spark, input_dir).payment_operations, per_month
    )


def kpi_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the twelve marketplace-wide KPIs."""
    return scorecard.build_kpi_scorecard(
        load_marketplace(spark, input_dir).payment_operations
    )


def clv_by_risk_tier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate customer lifetime value by installment risk tier."""
    return customers.compute_clv_by_risk_tier(
        load_marketplace(spark, input_dir).personal_kpis
    )


def tpv_share_by_clv_tier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure revenue concentration as each lifetime value tier's share of payment volume."""
    clv_values = load_marketplace(spark, input_dir).personal_kpis.select("clv_usd")
    return customers.compute_volume_share_by_tier(with_clv_tier(clv_values))


def repeat_payer_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the share of customers who ordered more than once, by state and overall."""
    return customers.compute_repeat_payer_rate(
        load_marketplace(spark, input_dir).personal_kpis
    )


def atv_by_segment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute average transaction value and success rate by value segment and dominant payment type."""
    customer_kpis = load_marketplace(spark, input_dir).personal_kpis_with_payment_type
    return customers.compute_transaction_value_by_segment(customer_kpis)


def clv_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact lifetime value percentiles, overall and per state."""
    return customers.compute_clv_percentiles(
        load_marketplace(spark, input_dir).personal_kpis
    )


def customer_payment_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down each customer's payments by payment type."""
    marketplace = load_marketplace(spark, input_dir)
    return customers.compute_payment_mix(marketplace.order_fact, marketplace.payments)


def cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly retention for each first-purchase cohort."""
    return retention.compute_cohort_retention(
        load_marketplace(spark, input_dir).order_fact
    )


def value_segment_migration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the customers who change or keep their value segment from one month to the next."""
    return retention.compute_segment_migration(
        load_marketplace(spark, input_dir).order_fact
    )


def customer_order_sequence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number each customer's orders chronologically, with running lifetime value."""
    return histories.build_order_sequence(load_marketplace(spark, input_dir).order_fact)


def customer_address_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each customer's SCD Type 2 address history, versioning city, state and zip together."""
    return histories.build_address_history(
        load_marketplace(spark, input_dir).payment_operations
    )


def category_revenue_translated(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate sales by product category, with English category names."""
    marketplace = load_marketplace(spark, input_dir)
    return catalogue.compute_category_revenue(
        marketplace.items,
        marketplace.products,
        marketplace.raw("product_category_name_translation"),
    )


def product_revenue_pareto(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all products by revenue for a Pareto analysis of sales concentration."""
    return catalogue.compute_revenue_pareto(
        load_marketplace(spark, input_dir).product_dimension
    )


def seller_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each seller's sales, customers, failed orders, missed shipping deadlines and late deliveries."""
    marketplace = load_marketplace(spark, input_dir)
    return sellers.build_seller_scorecard(marketplace.items, marketplace.order_fact)


def seller_payment_allocation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate each order's payments among its sellers, exact to the cent."""
    marketplace = load_marketplace(spark, input_dir)
    return sellers.allocate_payments(
        marketplace.orders, marketplace.items, marketplace.payments
    )


def installment_cash_schedule(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the schedule of installment payments due for each purchase month."""
    marketplace = load_marketplace(spark, input_dir)
    return cash.build_cash_schedule(marketplace.order_fact, marketplace.payments)


def late_delivery_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the late delivery rate and average delivery time by state and month."""
    return deliveries.compute_late_delivery_rate(
        load_marketplace(spark, input_dir).order_fact
    )


def open_order_backlog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily open and overdue order counts and the amount paid for open orders."""
    return deliveries.compute_open_backlog(
        load_marketplace(spark, input_dir).order_fact
    )


def order_status_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the count and duration of order status transitions from the change feed."""
    return lifecycle.compute_status_transitions(
        InputFolder(spark, input_dir).read("raw_order_updates")
    )
