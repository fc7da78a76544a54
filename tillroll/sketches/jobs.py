"""Approximate aggregation jobs that trade a known error bound for bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.marts import load_marketplace
from tillroll.sketches import distinct_customers, heavy_hitters, quantiles
from tillroll.storage.warehouse import Warehouse

DAILY_SKETCHES_TABLE = "core.daily_customer_sketches"


def unique_customers_approx(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store one customer sketch per day, and estimate unique customers per day, month, year and overall."""
    sketches = distinct_customers.build_daily_sketches(
        load_marketplace(spark, input_dir).order_fact
    )
    stored_sketches = (
        Warehouse(spark, warehouse_dir)
        .table(DAILY_SKETCHES_TABLE, key=["order_date"])
        .replace(sketches)
    )
    return distinct_customers.estimate_customers_per_period(stored_sketches)


def rolling_active_payers_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate active customers over rolling 7-, 30- and 90-day windows, per state and day."""
    return distinct_customers.estimate_rolling_active_customers(
        load_marketplace(spark, input_dir).order_fact
    )


def clv_tiers_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each customer a lifetime value tier using approximate percentiles."""
    return quantiles.estimate_clv_tiers(
        load_marketplace(spark, input_dir).personal_kpis
    )


def lead_time_quantiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate median and tail lead times from purchase to approval, carrier handoff and delivery, per state."""
    return quantiles.estimate_lead_time_quantiles(
        load_marketplace(spark, input_dir).order_fact
    )


def best_sellers_approx(
    spark: SparkSession,
    input_dir: str,
    share: float = heavy_hitters.HEAVY_HITTER_MIN_SHARE,
) -> DataFrame:
    """Find products and sellers that reach the minimum ``share`` of units sold, with approximate counts."""
    return heavy_hitters.find_best_sellers(
        load_marketplace(spark, input_dir).items, share
    )
