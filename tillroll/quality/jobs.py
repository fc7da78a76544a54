"""Data quality jobs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.marketplace import Marketplace
from tillroll.models.marts import load_marketplace
from tillroll.models.orders import compute_daily_revenue_by_state
from tillroll.quality import (
    anomalies,
    duplicates,
    freshness,
    gate,
    integrity,
    quarantine,
    suites,
)
from tillroll.storage.warehouse import Warehouse

# The data is historical, so it would always be stale against the current time. By default, the jobs check at
# noon on the day of the order extract and on the following two days.
FRESHNESS_CHECK_TIMES = (
    datetime(2018, 12, 21, 12),
    datetime(2018, 12, 22, 12),
    datetime(2018, 12, 23, 12),
)
GATE_CHECK_TIME = datetime(2018, 12, 22, 12)


def dq_source_tests(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Test the raw tables for duplicate keys and nulls, and store the results."""
    return suites.run_source_tests(
        Marketplace.from_folder(spark, input_dir), Warehouse(spark, warehouse_dir)
    )


def dq_staging_tests(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Test the staging views for duplicate keys, nulls and unknown statuses, and store the results."""
    return suites.run_staging_tests(
        Marketplace.from_folder(spark, input_dir), Warehouse(spark, warehouse_dir)
    )


def dq_mart_tests(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build any missing marts, then test the stored marts' keys, accepted values and relationships."""
    warehouse = Warehouse(spark, warehouse_dir)
    gate.ensure_marts(Marketplace.from_folder(spark, input_dir), warehouse)
    return suites.run_mart_tests(warehouse)


def dq_orphan_payments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count payments with no matching order, per order id. These would be missing from payment volume."""
    market = Marketplace.from_folder(spark, input_dir)
    return integrity.find_orphan_payments(market.payments, market.orders)


def dq_delivered_without_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return delivered orders with no line items."""
    market = Marketplace.from_folder(spark, input_dir)
    return integrity.find_delivered_without_items(market.orders, market.items)


def dq_nonpositive_payments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return zero or negative payments, excluding vouchers and undefined payment types."""
    return integrity.find_nonpositive_payments(
        Marketplace.from_folder(spark, input_dir).payments
    )


def dq_unlisted_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return sold products missing from the catalogue, with the revenue omitted from the product dimension."""
    market = Marketplace.from_folder(spark, input_dir)
    return integrity.find_unlisted_products(market.items, market.products)


def dq_impossible_timelines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return orders approved, shipped or delivered out of sequence, which distort the lead time KPIs."""
    return integrity.find_invalid_timelines(
        Marketplace.from_folder(spark, input_dir).orders
    )


def dq_revenue_anomalies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return days whose gross revenue is more than three standard deviations from the mean (warning only)."""
    return anomalies.detect_revenue_anomalies(
        load_marketplace(spark, input_dir).daily_revenue
    )


def dq_revenue_anomalies_rolling(
    spark: SparkSession, input_dir: str, baseline_days: int = anomalies.BASELINE_DAYS
) -> DataFrame:
    """Score daily revenue against a trailing baseline, suppressing alerts during known events."""
    market = load_marketplace(spark, input_dir)
    return anomalies.detect_rolling_anomalies(
        market.daily_revenue, market.raw("promo_calendar"), baseline_days
    )


def revenue_anomalies_iterative(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily revenue outliers per state, including those masked by larger spikes."""
    order_fact = load_marketplace(spark, input_dir).order_fact
    return anomalies.detect_anomalies_iteratively(
        compute_daily_revenue_by_state(order_fact)
    )


def dq_order_quarantine(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split the raw orders into accepted and quarantine tables, and return each invalid order's rule violations."""
    return quarantine.quarantine_orders(
        Marketplace.from_folder(spark, input_dir), Warehouse(spark, warehouse_dir)
    )


def dq_duplicate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return duplicate keys in the raw tables, distinguishing exact duplicates from conflicting rows."""
    return duplicates.find_duplicate_raw_keys(
        Marketplace.from_folder(spark, input_dir).raw
    )


def payment_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return orders that are overpaid, underpaid, or missing an order, item or payment row."""
    market = Marketplace.from_folder(spark, input_dir)
    return integrity.reconcile_payments(market.orders, market.items, market.payments)


def source_freshness(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    as_of: Sequence[datetime] = FRESHNESS_CHECK_TIMES,
) -> DataFrame:
    """Check the latest order's age at each ``as_of``, recording a warning after 24 hours and an error after 48."""
    orders = Marketplace.from_folder(spark, input_dir).orders
    return freshness.record_freshness(orders, as_of, Warehouse(spark, warehouse_dir))


def quality_gate(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = GATE_CHECK_TIME,
) -> DataFrame:
    """Build the marts, run the seven checks, and publish the marts only if no blocking check fails."""
    market = Marketplace.from_folder(spark, input_dir, as_of.date())
    return gate.write_audit_publish(market, Warehouse(spark, warehouse_dir), as_of)
