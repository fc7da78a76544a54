"""Column test suites and result tables for each warehouse layer."""

from pyspark.sql import DataFrame

from tillroll.functions import rules
from tillroll.models.marketplace import Marketplace
from tillroll.models.marts import MARTS
from tillroll.models.staging import STAGING_MODELS
from tillroll.quality.column_tests import (
    accepted_values,
    not_null,
    primary_key,
    relationship,
    run_suite,
)
from tillroll.storage.warehouse import Warehouse

SOURCE_TESTS = (
    *primary_key("raw_orders", "order_id"),
    not_null("raw_orders", "order_purchase_timestamp"),
    *primary_key("raw_customers", "customer_id"),
    not_null("raw_customers", "customer_unique_id"),
    *primary_key("raw_products", "product_id"),
    not_null("raw_payments", "order_id"),
    not_null("raw_order_items", "order_id"),
    not_null("raw_order_items", "product_id"),
    *primary_key("raw_brl_usd_exchange_rate", "rate_date"),
    not_null("raw_brl_usd_exchange_rate", "exchange_rate_to_usd"),
)

STAGING_TESTS = (
    *primary_key("stg_orders", "order_id"),
    accepted_values("stg_orders", "order_status", rules.ORDER_STATUSES),
    *primary_key("stg_customers", "customer_id"),
    *primary_key("stg_products", "product_id"),
    not_null("stg_payments", "order_id"),
    not_null("stg_order_items", "order_id"),
    not_null("stg_order_items", "product_id"),
    *primary_key("stg_exchange_rates", "rate_date"),
    not_null("stg_exchange_rates", "exchange_rate_to_usd"),
)

MART_TESTS = (
    *primary_key("fct_orders", "order_id"),
    not_null("fct_orders", "customer_key"),
    not_null("fct_orders", "customer_unique_id"),
    relationship(
        "fct_orders", "customer_unique_id", "dim_customers", "customer_unique_id"
    ),
    *primary_key("fct_daily_revenue", "order_date"),
    *primary_key("dim_customers", "customer_key"),
    *primary_key("dim_customers", "customer_unique_id"),
    accepted_values("dim_customers", "customer_segment", rules.LOYALTY_SEGMENTS),
    *primary_key("dim_products", "product_key"),
    *primary_key("fct_payment_operations", "order_id"),
    not_null("fct_payment_operations", "transaction_value_usd"),
    *primary_key("fct_customer_kpis", "customer_unique_id"),
    accepted_values("fct_customer_kpis", "clv_percentile_tier", rules.CLV_TIERS),
    accepted_values("fct_customer_kpis", "payment_risk_tier", rules.RISK_TIERS),
)

SOURCE_RESULTS = "quality.source_tests"
STAGING_RESULTS = "quality.staging_tests"
MART_RESULTS = "quality.mart_tests"


def run_source_tests(market: Marketplace, warehouse: Warehouse) -> DataFrame:
    return warehouse.table(SOURCE_RESULTS).replace(run_suite(SOURCE_TESTS, market.raw))


def run_staging_tests(market: Marketplace, warehouse: Warehouse) -> DataFrame:
    staging_dfs = {model.name: market.staged(model) for model in STAGING_MODELS}
    return warehouse.table(STAGING_RESULTS).replace(
        run_suite(STAGING_TESTS, lambda name: staging_dfs[name])
    )


def run_mart_tests(warehouse: Warehouse) -> DataFrame:
    """Run the column tests against the stored marts and write the results."""
    mart_dfs = {mart.name: mart.read(warehouse) for mart in MARTS}
    return warehouse.table(MART_RESULTS).replace(
        run_suite(MART_TESTS, lambda name: mart_dfs[name])
    )
