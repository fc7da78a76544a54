"""Canonical definitions of the twelve marketplace-wide KPIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from tillroll.functions import rules
from tillroll.functions.money import money_sum
from tillroll.functions.ratios import (
    mean,
    percent,
    percent_of_rows,
    ratio,
    rounded_percent,
)
from tillroll.models.orders import PERSON_KEY


def build_kpi_scorecard(operations: DataFrame) -> DataFrame:
    """Return one row per KPI, aggregating the order-level finance mart by customer in a single pass.

    Customer-level averages weight every customer equally, regardless of order count.
    """
    customer_totals = operations.groupBy(PERSON_KEY).agg(
        count("*").alias("orders"),
        count_if("is_delivered").alias("successes"),
        count_if("is_installment_payment").alias("on_installments"),
        money_sum("transaction_value_usd").alias("paid"),
        money_sum("processing_fee_usd").alias("fees"),
        money_sum("service_revenue_usd").alias("service_revenue"),
        F.sum("days_to_approval").alias("approval_days"),
        count("days_to_approval").alias("approvals"),
        F.sum("days_to_deliver").alias("delivery_days"),
        count("days_to_deliver").alias("deliveries"),
    )
    total_orders = F.sum("orders")
    total_paid = F.sum("paid")
    kpis = {
        "tpv_usd": total_paid,
        "processing_fee_yield_pct": percent(F.sum("fees"), total_paid),
        "service_revenue_usd": F.sum("service_revenue"),
        "avg_days_to_approval": ratio(F.sum("approval_days"), F.sum("approvals")),
        "avg_days_to_deliver": ratio(F.sum("delivery_days"), F.sum("deliveries")),
        "installment_rate_pct": percent(F.sum("on_installments"), total_orders),
        "transaction_success_rate_pct": percent(F.sum("successes"), total_orders),
        "avg_clv_usd": mean("paid"),
        "atv_usd": ratio(total_paid, total_orders),
        "customer_success_rate_pct": mean(rounded_percent("successes", "orders")),
        "customer_days_to_approval": mean(
            ratio("approval_days", "approvals").cast("decimal(18,2)")
        ),
        "repeat_payer_rate_pct": percent_of_rows(rules.is_repeat_payer("orders")),
    }
    kpi_values = customer_totals.agg(
        *(kpi.cast("double").alias(name) for name, kpi in kpis.items())
    )
    return kpi_values.unpivot([], None, "kpi", "kpi_value")
