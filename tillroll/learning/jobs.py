"""Jobs that train models on historical data, score data after a cut-off, and report evaluation metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.learning import (
    clusters,
    customer_value,
    freight,
    outcomes,
    recommendations,
    revenue_forecast,
)
from tillroll.learning.model_store import ModelStore
from tillroll.models.marketplace import DEFAULT_AS_OF
from tillroll.models.marts import load_marketplace
from tillroll.models.orders import compute_daily_revenue_by_state
from tillroll.storage.warehouse import Warehouse

# By default, the last six months of data are held out.
DEFAULT_CUT_OFF = date(2018, 7, 1)


def late_delivery_model(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    cut_off: date = DEFAULT_CUT_OFF,
) -> DataFrame:
    """Predict, from purchase-time features, the probability that each order is delivered after its promised date."""
    store = ModelStore(Warehouse(spark, warehouse_dir), "late_delivery")
    return outcomes.predict_late_deliveries(
        load_marketplace(spark, input_dir).order_fact, cut_off, store
    )


def approval_breach_model(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    cut_off: date = DEFAULT_CUT_OFF,
) -> DataFrame:
    """Predict, from purchase-time features, the probability that each order's payment approval misses the two-day SLA."""
    store = ModelStore(Warehouse(spark, warehouse_dir), "approval_breach")
    return outcomes.predict_approval_breaches(
        load_marketplace(spark, input_dir).order_fact, cut_off, store
    )


def repeat_payer_model(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    learn_before: date = date(2017, 7, 1),
    score_from: date = date(2018, 1, 1),
    score_to: date = date(2018, 5, 31),
) -> DataFrame:
    """Predict each new customer's probability of repurchasing within 180 days, using only their first order."""
    store = ModelStore(Warehouse(spark, warehouse_dir), "repeat_payer")
    fact = load_marketplace(spark, input_dir).order_fact
    return outcomes.predict_repurchases(fact, learn_before, score_from, score_to, store)


def freight_cost_model(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    cut_off: date = DEFAULT_CUT_OFF,
) -> DataFrame:
    """Compare each order's predicted and actual freight to detect mispriced processing fees."""
    store = ModelStore(Warehouse(spark, warehouse_dir), "freight_cost")
    marketplace = load_marketplace(spark, input_dir)
    return freight.predict_freight(
        marketplace.items, marketplace.products, marketplace.order_fact, cut_off, store
    )


def clv_forecast(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    cut_off: date = date(2018, 6, 1),
    months: int = 6,
) -> DataFrame:
    """Forecast each existing customer's payment volume over the next ``months``."""
    store = ModelStore(Warehouse(spark, warehouse_dir), "customer_value")
    fact = load_marketplace(spark, input_dir).order_fact
    return customer_value.forecast_customer_value(fact, cut_off, months, store)


def daily_revenue_forecast(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = date(2018, 10, 1),
    days: int = 28,
) -> DataFrame:
    """Forecast daily gross revenue for every state."""
    store = ModelStore(Warehouse(spark, warehouse_dir), "daily_revenue")
    revenue = compute_daily_revenue_by_state(
        load_marketplace(spark, input_dir).order_fact
    )
    return revenue_forecast.forecast_revenue(revenue, first_day, days, store)


def customer_clusters(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    count: int = clusters.NUM_CLUSTERS,
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value."""
    store = ModelStore(Warehouse(spark, warehouse_dir), "customer_clusters")
    return clusters.cluster_customers(
        load_marketplace(spark, input_dir).personal_kpis, as_of, count, store
    )


def product_recommendations(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    cut_off: date = DEFAULT_CUT_OFF,
    length: int = recommendations.NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend products to each customer, excluding those they have already bought."""
    store = ModelStore(Warehouse(spark, warehouse_dir), "recommendations")
    marketplace = load_marketplace(spark, input_dir)
    return recommendations.recommend(
        marketplace.items, marketplace.order_fact, cut_off, length, store
    )
