"""Jobs that each build one model from a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import customers, finance, marts, orders, staging
from tillroll.models.marketplace import DEFAULT_AS_OF, Marketplace
from tillroll.sources.folder import InputFolder
from tillroll.storage.warehouse import Warehouse


def _run_staging_model(
    model: staging.StagingModel,
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None,
) -> DataFrame:
    source = InputFolder(spark, input_dir)
    Warehouse(spark, warehouse_dir).expose(
        model.view, model.view_sql(source.select_sql(model.raw_table))
    )
    return model.apply(source.read(model.raw_table))


def _refresh_mart(
    mart: marts.Mart,
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    upstream_tables = {
        dep.model: dep.read(warehouse)
        for dep in mart.depends_on
        if dep.table(warehouse).exists()
    }
    marts.refresh_marts(
        Marketplace.from_folder(spark, input_dir, as_of).using(**upstream_tables),
        warehouse,
        [mart],
    )
    return mart.read(warehouse)


def stg_orders(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return orders with normalized status and register the view ``staging.stg_orders``."""
    return _run_staging_model(staging.ORDERS, spark, input_dir, warehouse_dir)


def stg_customers(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return accounts with normalized city and state and register the view ``staging.stg_customers``."""
    return _run_staging_model(staging.CUSTOMERS, spark, input_dir, warehouse_dir)


def stg_products(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return products with defaults for missing values and register the view ``staging.stg_products``."""
    return _run_staging_model(staging.PRODUCTS, spark, input_dir, warehouse_dir)


def stg_payments(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return payments with normalized payment type and register the view ``staging.stg_payments``."""
    return _run_staging_model(staging.PAYMENTS, spark, input_dir, warehouse_dir)


def stg_order_items(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return order items with line totals and register the view ``staging.stg_order_items``."""
    return _run_staging_model(staging.ORDER_ITEMS, spark, input_dir, warehouse_dir)


def stg_exchange_rates(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one rate per date and currency and register the view ``staging.stg_exchange_rates``."""
    return _run_staging_model(staging.EXCHANGE_RATES, spark, input_dir, warehouse_dir)


def order_item_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate order items by order id: units, price, freight and total charged."""
    return orders.compute_item_totals(Marketplace.from_folder(spark, input_dir).items)


def order_payment_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate payments by order id: amount paid, methods used, maximum installments and primary payment type."""
    return orders.compute_payment_totals(
        Marketplace.from_folder(spark, input_dir).payments
    )


def orders_enriched(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich orders with customer details, totals, USD amounts, lead times and flags, as the base for all marts."""
    return Marketplace.from_folder(spark, input_dir).enriched_orders


def dominant_payment_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each customer's top payment type by amount paid."""
    marketplace = Marketplace.from_folder(spark, input_dir)
    return customers.get_dominant_payment_types(
        marketplace.enriched_orders, marketplace.payments
    )


def customer_payment_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each customer's payment metrics, dominant payment type and value segment."""
    return Marketplace.from_folder(spark, input_dir).payment_history


def monthly_payment_context(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute payment volume, order count and success rate per purchase month."""
    return finance.compute_monthly_metrics(
        Marketplace.from_folder(spark, input_dir).enriched_orders
    )


def cohort_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count new customers by month of first purchase."""
    return finance.compute_cohort_sizes(
        Marketplace.from_folder(spark, input_dir).personal_kpis
    )


def fct_orders(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the order fact, ``core.fct_orders``."""
    return _refresh_mart(marts.ORDER_FACT, spark, input_dir, warehouse_dir)


def fct_daily_revenue(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily revenue mart, ``core.fct_daily_revenue``, from the persisted order fact table if it exists."""
    return _refresh_mart(marts.DAILY_REVENUE, spark, input_dir, warehouse_dir)


def dim_customers(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the customer dimension, ``core.dim_customers``, with tenure calculated up to ``as_of``."""
    return _refresh_mart(
        marts.CUSTOMER_DIMENSION, spark, input_dir, warehouse_dir, as_of
    )


def dim_products(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the product dimension, ``core.dim_products``."""
    return _refresh_mart(marts.PRODUCT_DIMENSION, spark, input_dir, warehouse_dir)


def fct_payment_operations(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the order-level finance mart, ``finance.fct_payment_operations``."""
    return _refresh_mart(marts.PAYMENT_OPERATIONS, spark, input_dir, warehouse_dir)


def fct_customer_kpis(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer-level finance mart, ``finance.fct_customer_kpis``."""
    return _refresh_mart(marts.CUSTOMER_KPIS, spark, input_dir, warehouse_dir)
