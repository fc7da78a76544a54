"""Order status transitions derived from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct

from tillroll.functions.dates import SECONDS_PER_HOUR, seconds_between
from tillroll.functions.ratios import mean, ratio
from tillroll.functions.text import standard_code
from tillroll.incremental.order_state import VERSION
from tillroll.operators.ordered_scan import Scanner, lag, scan_groups


def compute_status_transitions(updates: DataFrame) -> DataFrame:
    """Compute the count and the average and maximum duration in hours of each order status transition.

    An update that repeats the current status is ignored and does not reset the duration. Invalid transitions,
    such as a cancellation after delivery, are reported in their own rows.
    """
    states = updates.select(
        "order_id", *VERSION, standard_code("order_status").alias("status")
    ).distinct()
    transitions = scan_groups(states, ["order_id"], _extract_transitions)
    return transitions.groupBy("from_status", "to_status").agg(
        count("*").alias("transitions"),
        (mean("seconds") / SECONDS_PER_HOUR).alias("avg_hours"),
        ratio(F.max("seconds"), lit(SECONDS_PER_HOUR)).alias("max_hours"),
    )


def _extract_transitions(states: DataFrame, scan: Scanner) -> DataFrame:
    with_previous_status = scan(states, VERSION, before=lag(struct("status")))
    status_changes = with_previous_status.where(
        ~struct("status").eqNullSafe(col("before"))
    ).drop("before")
    with_previous_change = scan(
        status_changes, VERSION, before=lag(struct("status", "changed_at"))
    )
    return with_previous_change.where(isnotnull("before")).select(
        col("before.status").alias("from_status"),
        col("status").alias("to_status"),
        seconds_between("before.changed_at", "changed_at").alias("seconds"),
    )
