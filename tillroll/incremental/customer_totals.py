"""Lifetime totals per customer, maintained incrementally from the order change feed.

An update can change an order's customer or date, and first and last purchase dates cannot be adjusted with
deltas. A ledger therefore stores each order's current contribution, and the customers affected by a batch are
re-aggregated from it.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull

from tillroll.functions import rules
from tillroll.functions.dates import local_time, month_start
from tillroll.functions.money import money_sum
from tillroll.incremental.order_state import (
    VERSION,
    Extract,
    newer_updates,
    revised_by_extract,
    unversioned,
)
from tillroll.models.marketplace import Marketplace
from tillroll.models.orders import PERSON_KEY
from tillroll.operators.joins import apply_bloom_filter, lookup_join
from tillroll.storage.scratch import materialize, temporary_copies
from tillroll.storage.table import CommitMetadata
from tillroll.storage.warehouse import Warehouse

_CONTRIBUTION_COLUMNS = (
    "order_id",
    PERSON_KEY,
    "order_purchased_at",
    "is_delivered",
    "is_failed_transaction",
    "total_paid_usd",
)
_APPLIED_UNTIL = "applied_until"


def compute_lifetime_totals(orders: DataFrame) -> DataFrame:
    """Compute order counts, lifetime value, first and last purchase and value segment per non-null customer key."""
    by_customer = orders.where(isnotnull(PERSON_KEY)).groupBy(PERSON_KEY)
    totals = by_customer.agg(
        count("*").alias("total_transactions"),
        count_if("is_delivered").alias("successful_transactions"),
        count_if("is_failed_transaction").alias("failed_transactions"),
        money_sum("total_paid_usd").alias("clv_usd"),
        F.min("order_purchased_at").alias("first_transaction_date"),
        F.max("order_purchased_at").alias("last_transaction_date"),
    )
    return totals.withColumn("customer_segment", rules.value_segment("clv_usd"))


class CustomerTotals:
    """The customer totals table and its ledger. The ledger is committed last, so an interrupted batch is replayed."""

    def __init__(self, market: Marketplace, warehouse: Warehouse):
        self._market = market
        self.totals = warehouse.table(
            "finance.customer_totals",
            [PERSON_KEY],
            month_start("last_transaction_date"),
        )
        self.ledger = warehouse.table(
            "state.customer_totals_ledger",
            ["order_id"],
            month_start("order_purchased_at"),
        )

    def take_extract(self, extract: Extract) -> None:
        """Run the initial load from the order extract, or apply orders added or corrected since the last run."""
        if not self.ledger.exists():
            entries = unversioned(
                self._market.enriched_orders.select(*_CONTRIBUTION_COLUMNS)
            )
            ledger_draft = self.ledger.draft_replace(entries, extract.receipt)
            self.totals.replace(compute_lifetime_totals(ledger_draft.read()))
            ledger_draft.publish()
        elif extract.is_new_to(self.ledger):
            entries = self._market.with_raw(
                raw_orders=extract.orders
            ).enriched_orders.select(*_CONTRIBUTION_COLUMNS)
            revised = revised_by_extract(self.ledger, entries).select(
                "order_id", "replaced"
            )
            self._enter(extract.orders.join(revised, "order_id"), extract.receipt)

    def catch_up(self, feed: DataFrame, batch_ends: Sequence[datetime] = ()) -> None:
        """Apply the feed in arrival-time batches ending at ``batch_ends`` (exclusive), then a final batch for the rest.

        The next run resumes from the watermark, the latest ``received_at`` processed (inclusive).
        """
        received_at = col("received_at")
        watermark = datetime.fromisoformat(
            self.ledger.notes.get(_APPLIED_UNTIL, datetime.min.isoformat())
        )
        max_received_at = (
            feed.where(received_at >= local_time(watermark))
            .agg(F.max(received_at))
            .first()[0]
        )
        if max_received_at is None:
            return
        for end in [
            *sorted(end for end in batch_ends if watermark < end <= max_received_at),
            datetime.max,
        ]:
            batch = feed.where(
                (received_at >= local_time(watermark)) & (received_at < local_time(end))
            )
            watermark = min(end, max_received_at)
            self._enter(
                newer_updates(self.ledger, batch),
                {_APPLIED_UNTIL: watermark.isoformat()},
            )

    def _enter(self, changes: DataFrame, metadata: CommitMetadata) -> None:
        """Upsert changes into the ledger and recompute affected customers, deleting those with no remaining orders."""
        with temporary_copies():
            changes = materialize(changes, "changes")
            enriched = self._market.for_batch(changes).enriched_orders.select(
                *_CONTRIBUTION_COLUMNS
            )
            entries = materialize(
                enriched.join(changes.select("order_id", *VERSION), "order_id"),
                "entries",
            )
            ledger_draft = self.ledger.draft_upsert(entries, notes=metadata)
            affected_keys = (
                entries.select(PERSON_KEY)
                .union(changes.select(f"replaced.{PERSON_KEY}"))
                .distinct()
            )
            orders = lookup_join(
                apply_bloom_filter(ledger_draft.read(), affected_keys),
                affected_keys,
                [PERSON_KEY],
                "left_semi",
            )
            self.totals.upsert(compute_lifetime_totals(orders), removing=affected_keys)
            ledger_draft.publish()
