"""The model dependency graph for one set of raw tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import customers, finance, orders, products, staging
from tillroll.operators.joins import apply_bloom_filter
from tillroll.sources.folder import InputFolder
from tillroll.sources.schemas import ORDER_COLUMNS, RATE_TABLE, cast_to_schema

# Default as-of date for tenure calculations: the day after the period covered by the data.
DEFAULT_AS_OF = date(2019, 1, 1)

# Maps each raw order detail table to its join key with orders.
_ORDER_DETAIL_JOIN_KEYS = {
    "raw_order_items": "order_id",
    "raw_payments": "order_id",
    "raw_customers": "customer_id",
}


class Marketplace:
    """Model dependency graph. Each model is built lazily from the tables returned by ``read_raw``."""

    def __init__(
        self, read_raw: Callable[[str], DataFrame], as_of: date = DEFAULT_AS_OF
    ):
        self.raw = cache(lambda name: cast_to_schema(read_raw(name), name))
        self.as_of = as_of
        self._stored: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, input_dir: str, as_of: date = DEFAULT_AS_OF
    ) -> Marketplace:
        return cls(InputFolder(spark, input_dir).read, as_of)

    def with_raw(self, **tables: DataFrame) -> Marketplace:
        """Return a copy with the given raw tables overridden."""
        return Marketplace(
            lambda name: tables[name] if name in tables else self.raw(name), self.as_of
        )

    def for_batch(self, batch: DataFrame) -> Marketplace:
        """Return a copy whose order-based models are scoped to a materialized batch of raw orders.

        Items, payments and accounts are Bloom-filtered at scan time, so few rows outside the batch are shuffled.
        """
        detail_tables = {
            name: apply_bloom_filter(self.raw(name), batch.select(key))
            for name, key in _ORDER_DETAIL_JOIN_KEYS.items()
        }
        return self.with_raw(raw_orders=batch.select(*ORDER_COLUMNS), **detail_tables)

    def using(self, **models: DataFrame) -> Marketplace:
        """Return a copy with the given models overridden by persisted DataFrames, which downstream models then read."""
        marketplace = self.with_raw()
        marketplace._stored = self._stored | models
        vars(marketplace).update(marketplace._stored)
        return marketplace

    def staged(self, model: staging.StagingModel) -> DataFrame:
        return model.apply(self.raw(model.raw_table))

    @cached_property
    def orders(self) -> DataFrame:
        return self.staged(staging.ORDERS)

    @cached_property
    def customers(self) -> DataFrame:
        return self.staged(staging.CUSTOMERS)

    @cached_property
    def products(self) -> DataFrame:
        return self.staged(staging.PRODUCTS)

    @cached_property
    def payments(self) -> DataFrame:
        return self.staged(staging.PAYMENTS)

    @cached_property
    def items(self) -> DataFrame:
        return self.staged(staging.ORDER_ITEMS)

    @cached_property
    def rates(self) -> DataFrame:
        return self.staged(staging.EXCHANGE_RATES)

    @cached_property
    def home_rates(self) -> DataFrame:
        return orders.get_home_currency_rates(self.raw(RATE_TABLE))

    @cached_property
    def enriched_orders(self) -> DataFrame:
        payment_totals = orders.compute_payment_totals(self.payments)
        return orders.enrich_orders(
            self.orders, self.customers, self.items, payment_totals, self.home_rates
        )

    @cached_property
    def orders_with_payment_types(self) -> DataFrame:
        """Enriched orders with ``paid_by_type``, which requires a second shuffle of the payments."""
        payment_totals = orders.compute_payment_totals_by_type(self.payments)
        return orders.enrich_orders(
            self.orders, self.customers, self.items, payment_totals, self.home_rates
        )

    @cached_property
    def payment_history(self) -> DataFrame:
        return customers.payment_history(self.orders_with_payment_types)

    @cached_property
    def order_fact(self) -> DataFrame:
        return orders.order_fact(self.enriched_orders)

    @cached_property
    def daily_revenue(self) -> DataFrame:
        return orders.daily_revenue(self.order_fact)

    @cached_property
    def customer_dimension(self) -> DataFrame:
        return customers.customer_dimension(
            self.customers, self.enriched_orders, self.as_of
        )

    @cached_property
    def product_dimension(self) -> DataFrame:
        return products.product_dimension(self.products, self.items)

    @cached_property
    def payment_operations(self) -> DataFrame:
        return finance.payment_operations(self.enriched_orders)

    @cached_property
    def personal_kpis(self) -> DataFrame:
        """Per-customer KPIs without the dominant payment type, so Spark can prune tables a report does not need."""
        return finance.personal_kpis(
            customers.build_payment_summary(self.enriched_orders)
        )

    @cached_property
    def personal_kpis_with_payment_type(self) -> DataFrame:
        return finance.personal_kpis(self.payment_history)

    @cached_property
    def customer_kpis(self) -> DataFrame:
        return finance.customer_kpis(self.payment_history)
