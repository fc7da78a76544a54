"""Running totals per day and per person over the order stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from tillroll.functions import rules
from tillroll.functions.dates import month_start
from tillroll.functions.money import money_sum
from tillroll.models.customers import installment_rate
from tillroll.models.orders import (
    DAILY_AMOUNT_COLUMNS,
    PERSON_KEY,
    exclude_failed_orders,
)
from tillroll.storage.table import Table
from tillroll.streaming.deduplication import deduplicate_stream
from tillroll.streaming.runner import MicroBatch, StreamRunner

_REVENUE_COLUMNS = (
    "gross_revenue_brl",
    "gross_revenue_usd",
    "processing_fee_revenue_usd",
    "service_revenue_usd",
)


def _aggregate_by_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_date").agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_items_sold").alias("total_items_sold"),
        *(money_sum(name).alias(name) for name in _REVENUE_COLUMNS),
    )


def maintain_daily_revenue(runner: StreamRunner) -> Table:
    """Add each new, non-failed order to the totals for its purchase date, however late it arrives."""
    revenue_table = runner.warehouse.table("live.daily_revenue", key=["order_date"])

    def process_batch(batch: MicroBatch) -> None:
        increments = exclude_failed_orders(
            runner.static_tables().for_batch(batch.rows).order_fact
        ).select(
            "order_date",
            lit(1).alias("total_orders"),
            col("total_items").alias("total_items_sold"),
            *(col(DAILY_AMOUNT_COLUMNS[name]).alias(name) for name in _REVENUE_COLUMNS),
        )
        batch.accumulate(revenue_table, increments, _aggregate_by_day)

    runner.run(
        "daily_revenue",
        deduplicate_stream(runner.read("raw_orders"), "order_id"),
        process_batch,
    )
    return revenue_table


def _aggregate_by_person(rows: DataFrame) -> DataFrame:
    totals = rows.groupBy(PERSON_KEY).agg(
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("installment_transaction_count").alias("installment_transaction_count"),
        money_sum("clv_usd").alias("clv_usd"),
        F.max("last_transaction_date").alias("last_transaction_date"),
    )
    rate = installment_rate()
    return totals.withColumns(
        {"installment_rate_pct": rate, "payment_risk_tier": rules.risk_tier(rate)}
    )


def maintain_customer_risk(runner: StreamRunner) -> Table:
    """Add each new order to the customer's lifetime value and recompute their installment risk tier."""
    risk_table = runner.warehouse.table(
        "live.customer_risk", [PERSON_KEY], month_start("last_transaction_date")
    )

    def process_batch(batch: MicroBatch) -> None:
        orders = runner.static_tables().for_batch(batch.rows).enriched_orders
        increments = orders.where(isnotnull(PERSON_KEY)).select(
            PERSON_KEY,
            lit(1).alias("total_transactions"),
            col("is_installment_payment")
            .cast("int")
            .alias("installment_transaction_count"),
            col("total_paid_usd").alias("clv_usd"),
            col("order_purchased_at").alias("last_transaction_date"),
        )
        batch.accumulate(risk_table, increments, _aggregate_by_person)

    runner.run(
        "customer_risk",
        deduplicate_stream(runner.read("raw_orders"), "order_id"),
        process_batch,
    )
    return risk_table
