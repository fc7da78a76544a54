"""Staging models: one cleaned view per raw table. No rows are filtered, so data quality tests see every defect.

The models are written in SQL because catalog views require it. The same expressions define both the view
and the DataFrame transformation.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillroll.functions.money import MONEY
from tillroll.functions.rules import UNKNOWN_CATEGORY
from tillroll.sources.schemas import RATE_TABLE


@dataclass(frozen=True)
class StagingModel:
    name: str
    raw_table: str
    columns: tuple[str, ...]
    aggregates: tuple[str, ...] = ()

    @property
    def view(self) -> str:
        return f"staging.{self.name}"

    def apply(self, raw_df: DataFrame) -> DataFrame:
        if self.aggregates:
            return raw_df.groupBy(*map(expr, self.columns)).agg(
                *map(expr, self.aggregates)
            )
        return raw_df.selectExpr(*self.columns)

    def view_sql(self, raw_sql: str) -> str:
        """Return the view's SQL definition, using ``raw_sql`` as the source subquery."""
        select_list = ", ".join(
            [*self.columns, *self.aggregates, "current_timestamp() AS transformed_at"]
        )
        return f"SELECT {select_list} FROM ({raw_sql})" + (
            " GROUP BY ALL" if self.aggregates else ""
        )


def _upper_trim_sql(column: str) -> str:
    return f"upper(trim({column})) AS {column}"


ORDERS = StagingModel(
    "stg_orders",
    "raw_orders",
    (
        "order_id",
        "customer_id",
        "order_purchase_timestamp AS order_purchased_at",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        _upper_trim_sql("order_status"),
    ),
)

CUSTOMERS = StagingModel(
    "stg_customers",
    "raw_customers",
    (
        "customer_id",
        "customer_unique_id",
        _upper_trim_sql("customer_city"),
        _upper_trim_sql("customer_state"),
        "customer_zip_code_prefix",
    ),
)

PRODUCTS = StagingModel(
    "stg_products",
    "raw_products",
    (
        "product_id",
        f"ifnull(upper(trim(product_category_name)), '{UNKNOWN_CATEGORY}') AS product_category_name",
        "zeroifnull(product_weight_g) AS product_weight_grams",
        "zeroifnull(product_length_cm) AS product_length_cm",
        "zeroifnull(product_height_cm) AS product_height_cm",
        "zeroifnull(product_width_cm) AS product_width_cm",
    ),
)

PAYMENTS = StagingModel(
    "stg_payments",
    "raw_payments",
    (
        "order_id",
        "payment_sequential AS payment_sequence",
        _upper_trim_sql("payment_type"),
        "zeroifnull(payment_installments) AS payment_installments",
        "payment_value",
    ),
)

ORDER_ITEMS = StagingModel(
    "stg_order_items",
    "raw_order_items",
    (
        "order_id",
        "order_item_id AS line_item_number",
        "product_id",
        "seller_id",
        "shipping_limit_date AS shipping_limit_at",
        "price AS item_price",
        "freight_value",
        f"CAST(price + freight_value AS {MONEY}) AS item_total",
    ),
)

# The source has no load order, so deduplicate by keeping the highest rate per date and currency.
EXCHANGE_RATES = StagingModel(
    "stg_exchange_rates",
    RATE_TABLE,
    ("rate_date", _upper_trim_sql("currency_code")),
    aggregates=("max(exchange_rate_to_usd) AS exchange_rate_to_usd",),
)

STAGING_MODELS = (ORDERS, CUSTOMERS, PRODUCTS, PAYMENTS, ORDER_ITEMS, EXCHANGE_RATES)
