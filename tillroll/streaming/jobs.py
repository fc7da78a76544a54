"""Streaming jobs. Each processes the files that have arrived since its last run and returns its stored results.

``files_per_batch`` limits the size of a micro-batch. Set ``every`` to a trigger interval, such as "1 minute",
to keep a job running.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.folder import InputFolder
from tillroll.storage.warehouse import Warehouse
from tillroll.streaming import (
    approval_alerts,
    csv_ingest,
    order_fact,
    payment_matching,
    sessions,
    status_windows,
    totals,
)
from tillroll.streaming.runner import StreamRunner

_FACT_OVERVIEW_COLUMNS = (
    "order_id",
    "update_id",
    "customer_key",
    "order_status",
    "primary_payment_type",
    "order_date",
    "order_total_usd",
    "total_paid_usd",
    "days_to_approval",
    "days_to_deliver",
    "is_delivered",
    "is_failed_transaction",
    "is_late_delivery",
)


def stream_seed_ingest(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest CSV files into the raw tables as they arrive, and return line counts per file."""
    runner = StreamRunner(
        InputFolder(spark, input_dir),
        Warehouse(spark, warehouse_dir),
        files_per_batch,
        every,
    )
    csv_ingest.ingest_csv_files(runner)
    return csv_ingest.count_lines_per_file(runner.warehouse)


def stream_fct_orders_upsert(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the stream of order updates into the order fact table."""
    runner = StreamRunner(
        InputFolder(spark, input_dir),
        Warehouse(spark, warehouse_dir),
        files_per_batch,
        every,
    )
    return order_fact.maintain_order_fact(runner).read().select(*_FACT_OVERVIEW_COLUMNS)


def stream_daily_revenue(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update daily revenue from the deduplicated order stream."""
    runner = StreamRunner(
        InputFolder(spark, input_dir),
        Warehouse(spark, warehouse_dir),
        files_per_batch,
        every,
    )
    return totals.maintain_daily_revenue(runner).read()


def stream_customer_risk(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each customer's lifetime value and installment risk tier from the order stream."""
    runner = StreamRunner(
        InputFolder(spark, input_dir),
        Warehouse(spark, warehouse_dir),
        files_per_batch,
        every,
    )
    return totals.maintain_customer_risk(runner).read()


def stream_purchase_sessions(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each customer's orders to distinguish split checkouts from return visits."""
    runner = StreamRunner(
        InputFolder(spark, input_dir),
        Warehouse(spark, warehouse_dir),
        files_per_batch,
        every,
    )
    return sessions.maintain_sessions(runner).read()


def stream_status_windows(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count order updates per status in sliding one-day windows, separating out very late events."""
    runner = StreamRunner(
        InputFolder(spark, input_dir),
        Warehouse(spark, warehouse_dir),
        files_per_batch,
        every,
    )
    return status_windows.maintain_status_windows(runner).read()


def stream_approval_sla_alerts(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert on orders that were approved after the two-day SLA deadline or are still pending past it."""
    runner = StreamRunner(
        InputFolder(spark, input_dir),
        Warehouse(spark, warehouse_dir),
        files_per_batch,
        every,
    )
    return approval_alerts.maintain_approval_alerts(runner).read()


def stream_order_payment_match(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match the payment and order streams, leaving only orphan payments and unpaid orders unmatched."""
    runner = StreamRunner(
        InputFolder(spark, input_dir),
        Warehouse(spark, warehouse_dir),
        files_per_batch,
        every,
    )
    return payment_matching.maintain_matches(runner).read()
