"""Sessionization of the order stream. A late order can extend an existing purchase session or merge two sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    make_dt_interval,
    sequence,
    unix_date,
)

from tillroll.functions.dates import to_day, month_start, seconds_between
from tillroll.functions.money import money_sum
from tillroll.models.orders import PERSON_KEY, filter_attributable_orders
from tillroll.operators.joins import apply_bloom_filter
from tillroll.storage.scratch import materialize
from tillroll.storage.table import Table
from tillroll.streaming.deduplication import deduplicate_stream
from tillroll.streaming.runner import MicroBatch, StreamRunner

SESSION_GAP_SECONDS = 30 * 60


def _aggregate_intervals(intervals: DataFrame, group_column: str) -> DataFrame:
    aggregated = intervals.groupBy(PERSON_KEY, group_column).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("order_count").alias("order_count"),
        money_sum("total_paid_brl").alias("total_paid_brl"),
    )
    return aggregated.drop(group_column)


def build_order_intervals(enriched_orders: DataFrame) -> DataFrame:
    """Pre-aggregate each person's orders into tumbling windows the length of the session gap.

    A window of that length never contains two sessions. This leaves at most 48 rows per person per day,
    so even a high-volume buyer's batch fits in a single window partition.
    """
    intervals = filter_attributable_orders(enriched_orders).select(
        PERSON_KEY,
        F.window("order_purchased_at", f"{SESSION_GAP_SECONDS} seconds")["start"].alias(
            "slot"
        ),
        col("order_purchased_at").alias("session_start"),
        col("order_purchased_at").alias("session_end"),
        lit(1).alias("order_count"),
        "total_paid_brl",
    )
    return _aggregate_intervals(intervals, "slot")


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each person's intervals that overlap or are separated by at most the session gap."""
    window = Window.partitionBy(PERSON_KEY).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "after_gap",
        seconds_between(max_previous_end, "session_start") > SESSION_GAP_SECONDS,
    )
    return _aggregate_intervals(
        flagged.withColumn("session", count_if("after_gap").over(window)), "session"
    )


def find_adjacent_sessions(sessions: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return sessions that overlap or are within the session gap of an interval, joining on person and day."""
    gap = make_dt_interval(secs=lit(SESSION_GAP_SECONDS))

    def explode_days(df: DataFrame, start: str, end: str) -> DataFrame:
        return df.withColumn(
            "day", explode(sequence(unix_date(to_day(start)), unix_date(to_day(end))))
        )

    padded = intervals.withColumns(
        {"from": col("session_start") - gap, "to": col("session_end") + gap}
    )
    interval_days = explode_days(padded.select(PERSON_KEY, "from", "to"), "from", "to")
    candidates = apply_bloom_filter(
        explode_days(sessions, "session_start", "session_end"),
        interval_days.select(PERSON_KEY, "day"),
    )
    is_adjacent = (col("session_start") <= col("to")) & (
        col("from") <= col("session_end")
    )
    return (
        candidates.join(interval_days, [PERSON_KEY, "day"])
        .where(is_adjacent)
        .select(*sessions.columns)
        .distinct()
    )


def maintain_sessions(runner: StreamRunner) -> Table:
    """Merge each batch's new orders into adjacent stored sessions, leaving all other sessions unchanged."""
    sessions_table = runner.warehouse.table(
        "live.purchase_sessions",
        [PERSON_KEY, "session_start"],
        month_start("session_start"),
    )

    def process_batch(batch: MicroBatch) -> None:
        intervals = build_order_intervals(
            runner.static_tables().for_batch(batch.rows).enriched_orders
        )
        adjacent_sessions = None
        if sessions_table.exists():
            intervals = materialize(intervals, "spans")
            adjacent_sessions = materialize(
                find_adjacent_sessions(sessions_table.read(), intervals), "sessions"
            )
            intervals = intervals.unionByName(adjacent_sessions)
        batch.upsert(
            sessions_table, merge_intervals(intervals), removing=adjacent_sessions
        )

    runner.run(
        "purchase_sessions",
        deduplicate_stream(runner.read("raw_orders"), "order_id"),
        process_batch,
    )
    return sessions_table
