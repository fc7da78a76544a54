"""Customer order and address histories, with support for skewed keys such as resellers too large for one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    struct,
    unix_date,
    zeroifnull,
)

from tillroll.functions import rules
from tillroll.functions.dates import to_day, days_between
from tillroll.functions.money import from_cents, to_cents
from tillroll.models.orders import (
    ADDRESS_COLUMNS,
    PERSON_KEY,
    filter_attributable_orders,
)
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordered_scan import (
    Scanner,
    lead,
    group_sum,
    row_number,
    lag,
    running_sum,
    scan_groups,
)

RECENT_DAYS = 90
_ORDER_SORT_KEY = ("order_purchased_at", "order_id")


def build_order_sequence(order_fact: DataFrame) -> DataFrame:
    """Number each customer's orders chronologically, with running lifetime value and segment after each order."""
    orders = filter_attributable_orders(order_fact).select(
        PERSON_KEY, *_ORDER_SORT_KEY, to_cents("total_paid_usd").alias("paid_cents")
    )
    return scan_groups(orders, [PERSON_KEY], _sequence_orders)


def _sequence_orders(orders: DataFrame, scan: Scanner) -> DataFrame:
    orders = orders.withColumn("day", unix_date(to_day("order_purchased_at")))
    lookback_window = (
        Window.partitionBy(PERSON_KEY).orderBy("day").rangeBetween(-RECENT_DAYS, -1)
    )
    daily_counts = orders.groupBy(PERSON_KEY, "day").count()
    recent_counts = daily_counts.select(
        PERSON_KEY, "day", F.sum("count").over(lookback_window).alias("recent")
    ).dropna()
    sequenced = scan(
        orders,
        _ORDER_SORT_KEY,
        order_number=row_number(),
        previous_purchase=lag("order_purchased_at"),
        running_cents=running_sum("paid_cents"),
    ).withColumn("running_clv_usd", from_cents("running_cents"))
    return lookup_join(sequenced, recent_counts, [PERSON_KEY, "day"]).select(
        "order_id",
        PERSON_KEY,
        "order_number",
        days_between("previous_purchase", "order_purchased_at").alias(
            "days_since_previous"
        ),
        "running_clv_usd",
        rules.value_segment("running_clv_usd").alias("segment_at_order"),
        zeroifnull("recent").alias(f"orders_prior_{RECENT_DAYS}d"),
    )


def build_address_history(order_fact: DataFrame) -> DataFrame:
    """Build each customer's SCD Type 2 address history, with one version per run of orders to the same address."""
    return scan_groups(
        filter_attributable_orders(order_fact).select(
            PERSON_KEY, *_ORDER_SORT_KEY, *ADDRESS_COLUMNS
        ),
        [PERSON_KEY],
        _build_address_versions,
    )


def _build_address_versions(orders: DataFrame, scan: Scanner) -> DataFrame:
    address = struct(*ADDRESS_COLUMNS)
    sequenced = scan(
        orders,
        _ORDER_SORT_KEY,
        order_number=row_number(),
        all_orders=group_sum(lit(1)),
        before=lag(address),
    )
    address_changes = sequenced.where(~address.eqNullSafe(col("before"))).drop(
        "order_id", "before"
    )
    versions = scan(
        address_changes,
        ["order_number"],
        version=row_number(),
        next_move=lead(struct("order_number", "order_purchased_at")),
    )
    next_version_order_number = coalesce(
        "next_move.order_number", col("all_orders") + 1
    )
    return versions.select(
        PERSON_KEY,
        col("version").cast("int"),
        *ADDRESS_COLUMNS,
        col("order_purchased_at").alias("valid_from"),
        col("next_move.order_purchased_at").alias("valid_to"),
        isnull("next_move").alias("is_current"),
        (next_version_order_number - col("order_number")).alias("order_count"),
    )
