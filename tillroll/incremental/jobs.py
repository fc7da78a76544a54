"""Jobs that apply the order change feed to stored tables. Each bootstraps from the order extract on its first run."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.incremental import daily_revenue, order_state
from tillroll.incremental.customer_totals import CustomerTotals
from tillroll.incremental.order_fact import (
    drift,
    load_all_orders,
    load_incrementally,
    with_current_orders,
)
from tillroll.incremental.order_state import Extract
from tillroll.models.marketplace import Marketplace
from tillroll.models.marts import LOADED_IN_RUN, ORDER_FACT
from tillroll.sources.folder import InputFolder
from tillroll.storage.warehouse import Warehouse

DEFAULT_LOOKBACK_DAYS = 30

# By default, the feed is applied in three batches: up to the start of its last year, up to the extract, and the rest.
DEFAULT_BATCH_ENDS = (datetime(2018, 1, 1), datetime(2018, 12, 21))

_FACT_SUMMARY_COLUMNS = (
    "order_id",
    "customer_key",
    "order_status",
    "order_purchased_at",
    "order_month",
)


def order_updates_merge(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into ``raw.current_orders``, the latest state of every order."""
    source = InputFolder(spark, input_dir)
    table = order_state.order_table(
        Warehouse(spark, warehouse_dir), "raw.current_orders", Extract.of(source)
    )
    order_state.merge_updates(table, source.read("raw_order_updates"))
    return table.read().drop("changed_at")


def fct_orders_incremental(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    run: int = 2,
    full_refresh: bool = False,
) -> DataFrame:
    """Add the orders purchased after the newest stored one to ``core.fct_orders``, or with ``full_refresh`` all."""
    marketplace = Marketplace.from_folder(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if full_refresh:
        load_all_orders(with_current_orders(marketplace), warehouse, run)
    else:
        load_incrementally(marketplace, warehouse, run)
    fact = ORDER_FACT.table(warehouse).read()
    amount_columns = (
        "total_items",
        "order_total_brl",
        "order_total_usd",
        "total_paid_usd",
    )
    return fact.select(
        *_FACT_SUMMARY_COLUMNS, *amount_columns, "is_late_delivery", LOADED_IN_RUN
    )


def fct_orders_lookback_upsert(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    run: int = 2,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Reload the last ``lookback_days`` of ``core.fct_orders`` too, to catch status changes and late orders."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_incrementally(
        Marketplace.from_folder(spark, input_dir), warehouse, run, lookback_days
    )
    fact = ORDER_FACT.table(warehouse).read()
    outcome_columns = ("days_to_deliver", "is_failed_transaction", "is_late_delivery")
    return fact.select(
        *_FACT_SUMMARY_COLUMNS,
        "order_total_usd",
        "total_paid_usd",
        *outcome_columns,
        LOADED_IN_RUN
    )


def fct_orders_drift_audit(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return orders whose stored fact row differs from a full rebuild. A missing table is loaded incrementally first."""
    marketplace = Marketplace.from_folder(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not ORDER_FACT.table(warehouse).exists():
        load_incrementally(marketplace, warehouse)
    return drift(
        ORDER_FACT.read(warehouse), with_current_orders(marketplace).order_fact
    )


def daily_revenue_restatement(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply order changes to ``core.fct_daily_revenue`` and return the restated days."""
    marketplace = Marketplace.from_folder(spark, input_dir)
    extract = Extract.of(InputFolder(spark, input_dir))
    return daily_revenue.restate_daily_revenue(
        marketplace,
        Warehouse(spark, warehouse_dir),
        extract,
        marketplace.raw("raw_order_updates"),
    )


def customer_totals_incremental(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    batch_ends: Sequence[datetime] = DEFAULT_BATCH_ENDS,
) -> DataFrame:
    """Incrementally update ``finance.customer_totals`` from batches of order changes."""
    marketplace = Marketplace.from_folder(spark, input_dir)
    customer_totals = CustomerTotals(marketplace, Warehouse(spark, warehouse_dir))
    customer_totals.take_extract(Extract.of(InputFolder(spark, input_dir)))
    customer_totals.catch_up(marketplace.raw("raw_order_updates"), batch_ends)
    return customer_totals.totals.read()
