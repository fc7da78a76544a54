"""Incremental restatement of the daily revenue mart after order changes."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, isnotnull, zeroifnull

from tillroll.functions.dates import to_day
from tillroll.functions.money import MONEY
from tillroll.incremental.order_state import (
    Extract,
    as_order_rows,
    newer_updates,
    order_table,
)
from tillroll.models.marketplace import Marketplace
from tillroll.models.marts import DAILY_REVENUE
from tillroll.operators.joins import null_safe_join
from tillroll.operators.rows import union_all
from tillroll.sources.schemas import ORDER_COLUMNS
from tillroll.storage.scratch import materialize, temporary_copies
from tillroll.storage.table import CommitMetadata
from tillroll.storage.warehouse import Warehouse

# Snapshot of the orders that the stored mart was built from.
ORDERS_SNAPSHOT_TABLE = "state.daily_revenue_orders"

_LINEAGE_KEY = "restatement"
_COMPARED_COLUMNS = ("total_orders", "gross_revenue_usd", "late_deliveries")


@dataclass(frozen=True)
class _VersionLineage:
    """Links a mart version to its source orders version and the baseline mart version it was restated from.

    The mart is committed first. If the orders commit then fails, the next run reports against the same baseline.
    """

    mart: int = 0
    orders: int = 0
    restated_from: int = 0

    def as_notes(self, extract: Extract) -> CommitMetadata:
        return {_LINEAGE_KEY: asdict(self), **extract.receipt}


def restate_daily_revenue(
    market: Marketplace, warehouse: Warehouse, extract: Extract, updates: DataFrame
) -> DataFrame:
    """Recompute the mart for the old and new dates of updated orders, and return the days whose metrics changed.

    A missing mart is first built from the pre-update orders. Distinct counts and means are non-additive, so each
    affected day is recomputed from all its orders. If another job has written the mart or the extract has changed,
    any day may be stale, so the mart is fully refreshed.
    """
    orders = order_table(warehouse, ORDERS_SNAPSHOT_TABLE, extract)
    mart = DAILY_REVENUE.table(warehouse)
    if not mart.exists():
        initial_df = DAILY_REVENUE.build(
            market.with_raw(raw_orders=orders.read().select(*ORDER_COLUMNS))
        )
        initial_lineage = _VersionLineage(mart=1, orders=orders.current.number)
        DAILY_REVENUE.publish(
            mart.draft_replace(initial_df, initial_lineage.as_notes(extract)), warehouse
        )

    prev_lineage = _VersionLineage(**mart.notes.get(_LINEAGE_KEY, {}))
    versions = (mart.current.number, orders.current.number)
    was_interrupted = (prev_lineage.mart, prev_lineage.orders - 1) == versions
    lineage = _VersionLineage(
        versions[0] + 1,
        versions[1] + 1,
        restated_from=prev_lineage.restated_from if was_interrupted else versions[0],
    )
    metadata = lineage.as_notes(extract)
    baseline_df = mart.read(mart.version(lineage.restated_from))
    with temporary_copies():
        changes = materialize(newer_updates(orders, updates), "changes")
        orders_draft = orders.draft_upsert(as_order_rows(changes))
        merged = orders_draft.read().select(*ORDER_COLUMNS)
        if (
            was_interrupted or (prev_lineage.mart, prev_lineage.orders) == versions
        ) and not extract.is_new_to(mart):
            affected_days = _get_affected_days(changes)
            if (
                was_interrupted
            ):  # Include days the interrupted run changed, as an order's date may have changed again.
                affected_days = affected_days.union(
                    mart.read().subtract(baseline_df).select("order_date")
                )
            # Affected days are bounded by the number of calendar dates, so they are always safe to broadcast.
            dated_orders = merged.withColumn(
                "order_date", to_day("order_purchase_timestamp")
            )
            affected_orders = materialize(
                null_safe_join(
                    dated_orders, broadcast(affected_days), ["order_date"], "left_semi"
                ),
                "orders",
            )
            mart_draft = mart.draft_upsert(
                DAILY_REVENUE.build(market.for_batch(affected_orders)),
                affected_days,
                metadata,
            )
        else:
            mart_draft = mart.draft_replace(
                DAILY_REVENUE.build(market.with_raw(raw_orders=merged)), metadata
            )
        DAILY_REVENUE.publish(mart_draft, warehouse)
        orders_draft.publish()
    return find_changed_days(baseline_df, mart.read())


def _get_affected_days(changes: DataFrame) -> DataFrame:
    new_timestamps = changes.select("order_purchase_timestamp")
    old_timestamps = changes.where(isnotnull("replaced")).select(
        "replaced.order_purchase_timestamp"
    )
    return (
        new_timestamps.union(old_timestamps)
        .select(to_day("order_purchase_timestamp").alias("order_date"))
        .distinct()
    )


def find_changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return days where two mart versions differ in orders, revenue or late deliveries. Missing values count as 0."""
    versions = {"before": before, "after": after}
    unioned = union_all(
        df.select(
            "order_date",
            *(col(name).alias(f"{name}_{suffix}") for name in _COMPARED_COLUMNS),
        )
        for suffix, df in versions.items()
    )
    metric_cols = [
        f"{name}_{suffix}" for name in _COMPARED_COLUMNS for suffix in versions
    ]
    comparison = unioned.groupBy("order_date").agg(
        *(zeroifnull(F.max(name)).alias(name) for name in metric_cols)
    )
    has_changed = greatest(
        *(col(f"{name}_before") != col(f"{name}_after") for name in _COMPARED_COLUMNS)
    )
    revenue_delta = col("gross_revenue_usd_after") - col("gross_revenue_usd_before")
    return comparison.where(has_changed).withColumn(
        "revenue_change_usd", revenue_delta.cast(MONEY)
    )
