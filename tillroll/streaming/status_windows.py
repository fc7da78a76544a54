"""Order update counts per status in sliding 24-hour windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, window

from tillroll.concurrency import run_concurrently
from tillroll.functions.dates import SECONDS_PER_HOUR, seconds_between
from tillroll.functions.text import standard_code
from tillroll.storage.table import Table
from tillroll.streaming.deduplication import deduplicate_stream
from tillroll.streaming.runner import MicroBatch, StreamRunner

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"
LATE_THRESHOLD_SECONDS = SECONDS_PER_HOUR
QUARANTINE_THRESHOLD_SECONDS = 72 * SECONDS_PER_HOUR

LATE_UPDATES_TABLE = "quarantine.late_order_updates"


def _aggregate_by_window(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "order_status").agg(
        F.sum("updates").alias("updates"),
        F.sum("late_updates").alias("late_updates"),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )


def maintain_status_windows(runner: StreamRunner) -> Table:
    """Count updates per event-time window and status, quarantining those that arrive over three days late.

    Lateness is based on each update's arrival delay rather than a watermark, which would depend on batch
    boundaries and silently drop late rows.
    """
    windows_table = runner.warehouse.table(
        "live.status_windows", key=["window_start", "order_status"]
    )
    delay = col("delay_seconds")

    def process_batch(batch: MicroBatch) -> None:
        updates = batch.rows.withColumn(
            "delay_seconds",
            floor(seconds_between("changed_at", "received_at")).cast("bigint"),
        )
        increments = updates.where(delay <= QUARANTINE_THRESHOLD_SECONDS).select(
            window("changed_at", WINDOW_LENGTH, WINDOW_SLIDE)["start"].alias(
                "window_start"
            ),
            standard_code("order_status").alias("order_status"),
            lit(1).alias("updates"),
            (delay > LATE_THRESHOLD_SECONDS).cast("int").alias("late_updates"),
            delay.alias("max_delay_seconds"),
        )
        run_concurrently(
            runner.warehouse.spark,
            lambda: batch.append(
                runner.warehouse.table(LATE_UPDATES_TABLE),
                updates.where(delay > QUARANTINE_THRESHOLD_SECONDS),
            ),
            lambda: batch.accumulate(windows_table, increments, _aggregate_by_window),
        )

    runner.run(
        "status_windows",
        deduplicate_stream(runner.read("raw_order_updates"), "update_id"),
        process_batch,
    )
    return windows_table
