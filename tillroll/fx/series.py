"""Daily rate series. Each has at most one row per currency and date, so window partitions stay small."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)

from tillroll.functions.columns import first_match
from tillroll.functions.dates import to_day
from tillroll.functions.money import money_or_zero, to_usd
from tillroll.operators.calendar import forward_fill
from tillroll.operators.joins import calendar_join

RATE_KEY = ("rate_date", "currency_code")
RATE_COLUMN = "exchange_rate_to_usd"


def fill_gaps(
    quotes: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Forward-fill rates to every calendar date, backfilling leading gaps from the first quote.

    Quotes outside ``start`` and ``end`` are ignored. An omitted bound defaults to each currency's first or last
    quote date. ``quote_date`` identifies the source quote for each row.
    """
    valid_quotes = quotes.where(isnotnull(RATE_COLUMN)).withColumnRenamed(
        "rate_date", "quote_date"
    )
    if start:
        valid_quotes = valid_quotes.where(col("quote_date") >= start)
    if end:
        valid_quotes = valid_quotes.where(col("quote_date") <= end)
    filled = forward_fill(
        valid_quotes,
        dated_by="quote_date",
        into="rate_date",
        group_by=["currency_code"],
        start=lit(start) if start else None,
        end=lit(end) if end else None,
    )
    return filled.select(*RATE_KEY, RATE_COLUMN, "quote_date")


def build_validity_ranges(rates: DataFrame) -> DataFrame:
    """Collapse consecutive equal rates into contiguous date ranges. Each currency's last range is open-ended."""
    currency_window = Window.partitionBy("currency_code")
    date_window = currency_window.orderBy("rate_date")
    numbered = rates.where(isnotnull(RATE_COLUMN)).withColumns(
        {
            "quotes_before": row_number().over(date_window) - 1,
            "all_quotes": count("*").over(currency_window),
            "is_change": ~col(RATE_COLUMN).eqNullSafe(
                lag(RATE_COLUMN).over(date_window)
            ),
        }
    )
    next_range_offset = coalesce(lead("quotes_before").over(date_window), "all_quotes")
    return numbered.where("is_change").select(
        "currency_code",
        col("rate_date").alias("valid_from"),
        date_sub(lead("rate_date").over(date_window), 1).alias("valid_to"),
        RATE_COLUMN,
        (next_range_offset - col("quotes_before")).alias("quoted_days"),
    )


def merge_quotes(stored_rates: DataFrame, quotes: DataFrame) -> DataFrame:
    """Merge new quotes into the stored rates, adding each row's ``previous_rate`` and ``change`` type."""
    previous = stored_rates.select(
        *RATE_KEY,
        col(RATE_COLUMN).alias("previous_rate"),
        lit(True).alias("was_stored")
    )
    rate = coalesce(RATE_COLUMN, "previous_rate")
    change_type = first_match(
        [
            ("inserted", isnull("was_stored")),
            ("updated", ~rate.eqNullSafe(col("previous_rate"))),
        ],
        otherwise="unchanged",
    )
    return previous.join(quotes, list(RATE_KEY), "full").select(
        *RATE_KEY, rate.alias(RATE_COLUMN), "previous_rate", change_type.alias("change")
    )


def convert_at_last_known_rate(
    enriched_orders: DataFrame, rates: DataFrame
) -> DataFrame:
    """Convert each order's payments at the rate as of its purchase date, falling back to the earliest rate.

    ``rates`` must contain a single currency. Forward-filling it turns the as-of join into an equi-join on a
    table with one row per date. ``recovered_usd`` is the volume that an exact-date match would miss.
    """
    daily_rates = forward_fill(rates, dated_by="rate_date", into="lookup_date")
    date_bounds = rates.agg(
        struct(F.min("rate_date").alias("first"), F.max("rate_date").alias("last"))
    ).scalar()
    purchase_date = to_day("order_purchased_at")
    clamped_date = least(
        greatest(purchase_date, col("covered.first")), col("covered.last")
    )
    orders = enriched_orders.withColumn("covered", date_bounds).withColumn(
        "lookup_date", when(isnotnull(purchase_date), clamped_date)
    )
    paid_usd = to_usd("total_paid_brl", RATE_COLUMN)
    return calendar_join(orders, daily_rates, "lookup_date").select(
        "order_id",
        "total_paid_brl",
        "rate_date",
        RATE_COLUMN,
        paid_usd.alias("total_paid_usd"),
        money_or_zero(when(col("rate_date") != purchase_date, paid_usd)).alias(
            "recovered_usd"
        ),
    )
