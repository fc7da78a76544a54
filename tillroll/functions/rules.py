"""Business rules, defined once and shared by batch, incremental and streaming jobs."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from tillroll.functions.columns import ColumnOrName, as_column, first_match
from tillroll.functions.dates import days_between

HOME_CURRENCY = "BRL"
UNKNOWN_CATEGORY = "UNKNOWN"

# Normalized order statuses and payment types.
ORDER_STATUSES = (
    "DELIVERED",
    "SHIPPED",
    "CANCELED",
    "UNAVAILABLE",
    "INVOICED",
    "PROCESSING",
    "CREATED",
    "APPROVED",
)
DELIVERED_STATUS = "DELIVERED"
FAILED_STATUSES = ("CANCELED", "UNAVAILABLE")
MAIN_PAYMENT_TYPES = ("CREDIT_CARD", "BOLETO", "DEBIT_CARD", "VOUCHER")
ZERO_VALUE_PAYMENT_TYPES = ("VOUCHER", "NOT_DEFINED")

# Calendar days within which a payment should be approved.
APPROVAL_SLA_DAYS = 2

# Customer tiers and their inclusive lower bounds, highest first. The last tier is the default.
VALUE_SEGMENTS = {"High Value": 500, "Mid Value": 100, "Low Value": None}  # USD paid
RISK_TIERS = {
    "High Risk": 75,
    "Medium Risk": 40,
    "Low Risk": None,
}  # % of orders on installments
LOYALTY_SEGMENTS = {
    "VIP": (10, 1000),
    "LOYAL": (5, 500),
    "ACTIVE": (1, None),
    "PROSPECT": None,
}  # orders, USD
CLV_TIERS = {
    "Top 10%": "clv_p90",
    "Top 25%": "clv_p75",
    "Above Median": "clv_p50",
    "Below Median": "clv_p25",
    "Bottom 25%": None,
}
CLV_PERCENTILES = {
    "clv_p25": Decimal("0.25"),
    "clv_p50": Decimal("0.50"),
    "clv_p75": Decimal("0.75"),
    "clv_p90": Decimal("0.90"),
}


def _null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def _bucketize(
    value: ColumnOrName, thresholds: Mapping[str, Column | int | None]
) -> Column:
    value = as_column(value)
    *buckets, (default_label, _) = thresholds.items()
    return first_match(
        ((label, value >= threshold) for label, threshold in buckets),
        otherwise=default_label,
    )


def is_delivered(status: ColumnOrName) -> Column:
    return _null_to_false(as_column(status) == DELIVERED_STATUS)


def is_failed(status: ColumnOrName) -> Column:
    return _null_to_false(as_column(status).isin(*FAILED_STATUSES))


def is_unknown_status(status: ColumnOrName) -> Column:
    return _null_to_false(~as_column(status).isin(*ORDER_STATUSES))


def is_installment_plan(installments: ColumnOrName) -> Column:
    return _null_to_false(as_column(installments) > 1)


def is_late(
    purchased_at: ColumnOrName, delivered_at: ColumnOrName, promised_at: ColumnOrName
) -> Column:
    """Check whether delivery took more calendar days than promised at purchase."""
    return _null_to_false(
        days_between(purchased_at, delivered_at)
        > days_between(purchased_at, promised_at)
    )


def breaches_approval_sla(days_to_approval: ColumnOrName) -> Column:
    return _null_to_false(as_column(days_to_approval) > APPROVAL_SLA_DAYS)


def is_nonpositive_payment(value: ColumnOrName, payment_type: ColumnOrName) -> Column:
    """Flag zero or negative payments whose type requires a positive value. Null results are not coalesced to false."""
    return (as_column(value) <= 0) & ~as_column(payment_type).isin(
        *ZERO_VALUE_PAYMENT_TYPES
    )


def is_repeat_payer(order_count: ColumnOrName) -> Column:
    return as_column(order_count) > 1


def value_segment(paid_usd: ColumnOrName) -> Column:
    return _bucketize(paid_usd, VALUE_SEGMENTS)


def risk_tier(installment_rate_pct: ColumnOrName) -> Column:
    return _bucketize(installment_rate_pct, RISK_TIERS)


def clv_tier(clv: ColumnOrName, cut_points: Column) -> Column:
    """Assign a CLV tier. ``cut_points`` is a struct with the fields named in ``CLV_PERCENTILES``."""
    return _bucketize(
        clv,
        {
            label: cut_points[name] if name else None
            for label, name in CLV_TIERS.items()
        },
    )


def loyalty_segment(
    order_count: ColumnOrName, lifetime_value_usd: ColumnOrName
) -> Column:
    *segments, (default_label, _) = LOYALTY_SEGMENTS.items()
    cases = []
    for label, (min_orders, min_value) in segments:
        qualifies = as_column(order_count) >= min_orders
        if min_value is not None:
            qualifies &= as_column(lifetime_value_usd) >= min_value
        cases.append((label, qualifies))
    return first_match(cases, otherwise=default_label)
