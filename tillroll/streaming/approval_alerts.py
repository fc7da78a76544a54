"""SLA alerts for payments that were approved late or are still pending past the deadline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillroll.functions import rules
from tillroll.functions.dates import to_day, days_between, month_start
from tillroll.functions.text import standard_code
from tillroll.incremental.order_state import winning_updates
from tillroll.operators.rows import union_all
from tillroll.storage.table import Table
from tillroll.streaming.runner import MicroBatch, StreamRunner

_PURCHASED = "order_purchase_timestamp"
_APPROVED = "order_approved_at"


def filter_pending_approvals(orders: DataFrame) -> DataFrame:
    is_pending = (
        isnotnull(_PURCHASED)
        & isnull(_APPROVED)
        & ~rules.is_failed(standard_code("order_status"))
    )
    return orders.where(is_pending).select("order_id", _PURCHASED)


def build_sla_alerts(
    orders: DataFrame, pending_orders: DataFrame, as_of_date: Column
) -> DataFrame:
    """Build alerts for ``orders`` that were approved late and ``pending_orders`` overdue on ``as_of_date``."""
    approved_orders = orders.where(isnotnull(_APPROVED)).select(
        "order_id", _PURCHASED, _APPROVED
    )
    candidates = union_all([approved_orders, pending_orders]).select(
        "order_id",
        when(isnull(_APPROVED), "still_waiting")
        .otherwise("approved_late")
        .alias("alert"),
        date_add(to_day(_PURCHASED), rules.APPROVAL_SLA_DAYS).alias("deadline_date"),
        days_between(_PURCHASED, coalesce(to_day(_APPROVED), as_of_date)).alias(
            "days_waited"
        ),
    )
    return candidates.where(rules.breaches_approval_sla("days_waited"))


def maintain_approval_alerts(runner: StreamRunner) -> Table:
    """Maintain one alert per order that breaches the SLA, as of the latest event date seen in the stream.

    Pending orders are stored in a watchlist that is re-evaluated whenever that date advances, so an order can
    trigger an alert without receiving another update.
    """
    alerts = runner.warehouse.table(
        "live.approval_alerts", ["order_id"], month_start("deadline_date")
    )
    watchlist = runner.warehouse.table("state.approval_watchlist", key=["order_id"])

    def process_batch(batch: MicroBatch) -> None:
        previous_date = alerts.notes.get("clock")
        max_event_date = greatest(
            to_day(F.max("changed_at")), to_day(lit(previous_date))
        )
        as_of_date = batch.rows.agg(max_event_date.cast("string")).first()[0]

        batch.upsert(
            watchlist, filter_pending_approvals(batch.rows), removing=batch.rows
        )
        pending_orders = (
            filter_pending_approvals(batch.rows)
            if as_of_date == previous_date
            else watchlist.read()
        )
        batch_alerts = build_sla_alerts(
            batch.rows, pending_orders, to_day(lit(as_of_date))
        )
        batch.upsert(
            alerts, batch_alerts, removing=batch.rows, notes={"clock": as_of_date}
        )

    runner.run(
        "approval_alerts",
        winning_updates(runner.read("raw_order_updates")),
        process_batch,
    )
    return alerts
