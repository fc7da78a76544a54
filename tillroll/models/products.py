"""The product dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, zeroifnull

from tillroll.functions.money import money_or_zero, money_sum
from tillroll.functions.text import surrogate_key


def aggregate_product_sales(items: DataFrame) -> DataFrame:
    """Aggregate order count and revenue per product, for all order statuses. Revenue is in BRL and excludes freight."""
    return items.groupBy("product_id").agg(
        count_distinct("order_id").alias("times_ordered"),
        money_sum("item_price").alias("total_revenue"),
    )


def product_dimension(products: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per product with its size and sales metrics, including unsold products."""
    volume = (
        col("product_length_cm") * col("product_height_cm") * col("product_width_cm")
    )
    unique_products = products.dropDuplicates(["product_id"])
    return unique_products.join(
        aggregate_product_sales(items), "product_id", "left"
    ).select(
        surrogate_key("product_id").alias("product_key"),
        *products.columns,
        F.round(volume, 2).alias("product_volume_cm3"),
        zeroifnull("times_ordered").alias("times_ordered"),
        money_or_zero("total_revenue").alias("total_revenue"),
    )
