"""Freshness checks for the order feed. Stale data triggers an alert but never blocks a run."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from tillroll.functions.columns import first_match
from tillroll.functions.dates import hours_between, local_time
from tillroll.storage.warehouse import Warehouse

WARN_AFTER_HOURS = 24
ERROR_AFTER_HOURS = 48

FRESHNESS_RESULTS = "quality.source_freshness"
FRESHNESS_ALERTS = "quality.freshness_alerts"


def check_order_freshness(orders: DataFrame, as_of: Sequence[datetime]) -> DataFrame:
    """Return the age of the latest purchase at each ``as_of`` time. With no purchases, the status is ``error``."""
    latest_purchase = orders.agg(
        F.max("order_purchased_at").alias("latest_purchase_at")
    )
    check_times = latest_purchase.select(
        explode(array(*map(local_time, as_of))).alias("as_of"), "latest_purchase_at"
    )
    age = hours_between("latest_purchase_at", "as_of")
    status = first_match(
        [("pass", age <= WARN_AFTER_HOURS), ("warn", age <= ERROR_AFTER_HOURS)],
        otherwise="error",
    )
    return check_times.withColumns({"age_hours": age, "status": status})


def filter_stale(freshness: DataFrame) -> DataFrame:
    return freshness.where(col("status") != "pass")


def record_freshness(
    orders: DataFrame, as_of: Sequence[datetime], warehouse: Warehouse
) -> DataFrame:
    """Write the freshness results and upsert the stale ones into the alert history, keyed by ``as_of``."""
    results = warehouse.table(FRESHNESS_RESULTS).replace(
        check_order_freshness(orders, as_of)
    )
    warehouse.table(FRESHNESS_ALERTS, key=["as_of"]).upsert(filter_stale(results))
    return results
