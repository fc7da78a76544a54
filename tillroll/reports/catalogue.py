"""Product sales reports: revenue by category and Pareto analysis of the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, negative

from tillroll.functions.money import MONEY, money_sum
from tillroll.functions.ratios import percent
from tillroll.functions.rules import UNKNOWN_CATEGORY
from tillroll.functions.text import standard_code
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordered_scan import (
    block_scan,
    group_sum,
    row_number,
    running_sum,
)

CATEGORY = "product_category_name"


def compute_category_revenue(
    items: DataFrame, products: DataFrame, translations: DataFrame
) -> DataFrame:
    """Return sales per category with its English name, using the first in sort order if there are several."""
    categories = products.select("product_id", CATEGORY).dropDuplicates(["product_id"])
    categorized_items = lookup_join(items, categories, ["product_id"]).fillna(
        {CATEGORY: UNKNOWN_CATEGORY}
    )
    sales = categorized_items.groupBy(CATEGORY).agg(
        count("*").alias("item_rows"),
        count_distinct("product_id").alias("products_sold"),
        count_distinct("order_id").alias("times_ordered"),
        money_sum("item_price").alias("revenue_brl"),
        money_sum("freight_value").alias("freight_brl"),
    )
    english_names = translations.groupBy(standard_code(CATEGORY).alias(CATEGORY)).agg(
        F.min("product_category_name_english").alias("category_english")
    )
    return sales.join(english_names, CATEGORY, "left").select(
        CATEGORY, "category_english", *sales.columns[1:]
    )


def compute_revenue_pareto(product_dim: DataFrame) -> DataFrame:
    """Rank all products by descending revenue and compute their cumulative share of total revenue."""
    ranked_products = block_scan(
        product_dim.select("product_id", "total_revenue"),
        [negative("total_revenue"), "product_id"],
        revenue_rank=row_number(),
        cumulative_revenue=running_sum("total_revenue"),
        all_revenue=group_sum("total_revenue"),
    )
    return ranked_products.select(
        "product_id",
        "total_revenue",
        "revenue_rank",
        col("cumulative_revenue").cast(MONEY),
        percent("cumulative_revenue", "all_revenue").alias("cumulative_share_pct"),
    )
