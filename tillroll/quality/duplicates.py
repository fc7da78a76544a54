"""Detect duplicate keys in the raw tables: harmless exact duplicates, or conflicting rows that need resolving."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillroll.functions.text import key_text, surrogate_key
from tillroll.operators.rows import union_all

RAW_KEYS = {
    "raw_orders": ("order_id",),
    "raw_customers": ("customer_id",),
    "raw_products": ("product_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_payments": ("order_id", "payment_sequential"),
    "raw_brl_usd_exchange_rate": ("rate_date",),
}


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return keys with more than one row. ``distinct_rows`` is 1 if all of a key's rows are exact duplicates."""
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    key_counts = row_counts.groupBy(*key_cols).agg(
        F.sum("copies").alias("row_count"), count("*").alias("distinct_rows")
    )
    return key_counts.where(col("row_count") > 1).select(
        key_text(*key_cols).alias("key_text"),
        surrogate_key(*key_cols).alias("surrogate_key"),
        "row_count",
        "distinct_rows",
    )


def find_duplicate_raw_keys(read_raw: Callable[[str], DataFrame]) -> DataFrame:
    return union_all(
        find_duplicate_keys(read_raw(table), key_cols).select(
            lit(table).alias("table_name"), "*"
        )
        for table, key_cols in RAW_KEYS.items()
    )
