"""Streaming upserts of order updates into the order fact table."""

from pyspark.sql.functions import lit

from tillroll.incremental.order_state import (
    Extract,
    revised_by_extract,
    winning_updates,
)
from tillroll.models.marts import ORDER_FACT, with_updated_at
from tillroll.storage.table import Table
from tillroll.streaming.runner import MicroBatch, StreamRunner


def maintain_order_fact(runner: StreamRunner) -> Table:
    """Upsert new or corrected orders from the extract, then apply each order's latest update from the stream.

    The state store tracks the latest update per order, so older updates that arrive out of order are ignored.
    """
    fact_table = runner.warehouse.table(
        "live.fct_orders", [ORDER_FACT.key], ORDER_FACT.partition_by
    )
    if (extract := Extract.of(runner.source)).is_new_to(fact_table):
        orders = runner.static_tables().with_raw(raw_orders=extract.orders).order_fact
        if fact_table.exists():
            orders = revised_by_extract(fact_table, orders).drop("replaced")
        fact_table.upsert(
            with_updated_at(orders).withColumn("update_id", lit(None).cast("bigint")),
            notes=extract.receipt,
        )

    def process_batch(batch: MicroBatch) -> None:
        updated_orders = with_updated_at(
            runner.static_tables().for_batch(batch.rows).order_fact
        )
        batch.upsert(
            fact_table,
            updated_orders.join(batch.rows.select("order_id", "update_id"), "order_id"),
        )

    runner.run(
        "fct_orders", winning_updates(runner.read("raw_order_updates")), process_batch
    )
    return fact_table
