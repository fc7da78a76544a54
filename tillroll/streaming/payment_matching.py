"""Streaming reconciliation of payments against orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnotnull, isnull, lit

from tillroll.concurrency import run_concurrently
from tillroll.functions.columns import first_match
from tillroll.functions.dates import month_start
from tillroll.functions.money import money_sum
from tillroll.operators.rows import union_all
from tillroll.storage.table import Table
from tillroll.streaming.runner import MicroBatch, StreamRunner

PAYMENTS_WITHOUT_ORDER_ID_TABLE = "quarantine.payments_without_order_id"


def match_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Classify each order ID in either input (batch or streaming) as matched, unpaid or orphan.

    A stream-stream outer join requires a watermark and drops late data. Aggregating over the union
    needs no time bound: either side can arrive first, and the row is updated when the other arrives.
    """
    events = union_all(
        [
            orders.select(
                "order_id", "order_purchase_timestamp", lit(True).alias("is_order")
            ),
            payments.select("order_id", "payment_value", lit(False).alias("is_order")),
        ]
    ).where(isnotnull("order_id"))
    payment_count = count_if(~col("is_order"))
    match_state = first_match(
        [("orphan", ~bool_or("is_order")), ("unpaid", payment_count == 0)],
        otherwise="matched",
    )
    return events.groupBy("order_id").agg(
        match_state.alias("match_state"),
        F.max("order_purchase_timestamp").alias("order_purchased_at"),
        payment_count.alias("payment_rows"),
        money_sum("payment_value").alias("total_paid_brl"),
    )


def maintain_matches(runner: StreamRunner) -> Table:
    """Upsert order-payment matches and quarantine payments with a null order ID."""
    matches_table = runner.warehouse.table(
        "live.order_payment_matches", ["order_id"], month_start("order_purchased_at")
    )
    quarantine_table = runner.warehouse.table(PAYMENTS_WITHOUT_ORDER_ID_TABLE)
    payments = runner.read("raw_payments")
    matches = match_payments(runner.read("raw_orders"), payments)
    missing_order_id = isnull("order_id")

    def process_batch(batch: MicroBatch) -> None:
        run_concurrently(
            runner.warehouse.spark,
            lambda: batch.upsert(
                matches_table,
                batch.rows.where(~missing_order_id).select(*matches.columns),
            ),
            lambda: batch.append(
                quarantine_table,
                batch.rows.where(missing_order_id).select(*payments.columns),
            ),
        )

    runner.run(
        "order_payment_matches",
        union_all([matches, payments.where(missing_order_id)]),
        process_batch,
    )
    return matches_table
