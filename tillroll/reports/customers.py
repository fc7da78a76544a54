"""Customer value and payment behavior reports built from the customer-level finance mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, grouping, lit, when

from tillroll.functions import rules
from tillroll.functions.money import from_cents, money_mean, money_sum
from tillroll.functions.ratios import mean, percent, percent_of_rows, ratio
from tillroll.models.customers import aggregate_payments_by_type
from tillroll.models.orders import PERSON_KEY
from tillroll.operators.calendar import global_window
from tillroll.operators.percentiles import exact_percentiles
from tillroll.storage.scratch import materialize


def compute_clv_by_risk_tier(customer_kpis: DataFrame) -> DataFrame:
    """Aggregate customer lifetime value (CLV) by installment risk tier."""
    return customer_kpis.groupBy("payment_risk_tier").agg(
        count("*").alias("customers"),
        F.sum("total_transactions").alias("transactions"),
        money_sum("clv_usd").alias("total_clv_usd"),
        money_mean("clv_usd").alias("avg_clv_usd"),
    )


def compute_volume_share_by_tier(customer_kpis: DataFrame) -> DataFrame:
    """Compute each CLV tier's share of customers and of total payment volume."""
    tier_totals = customer_kpis.groupBy("clv_percentile_tier").agg(
        count("*").alias("customers"),
        money_sum("clv_usd").alias("tpv_usd"),
        F.min("clv_usd").alias("min_clv_usd"),
    )
    return tier_totals.withColumns(
        {
            "customer_share_pct": percent(
                "customers", F.sum("customers").over(global_window())
            ),
            "tpv_share_pct": percent("tpv_usd", F.sum("tpv_usd").over(global_window())),
        }
    )


def compute_repeat_payer_rate(customer_kpis: DataFrame) -> DataFrame:
    """Compute the share of customers with more than one order, per state and overall."""
    is_repeat_payer = col("is_repeat_payer")
    metrics = {
        "customers": count("*"),
        "repeat_payers": count_if(is_repeat_payer),
        "repeat_rate_pct": percent_of_rows(is_repeat_payer),
        "avg_repeat_tenure_days": mean(
            when(is_repeat_payer, col("customer_tenure_days"))
        ),
    }
    scope = when(grouping("customer_state") == 0, "state").otherwise("all")
    state_rollup = customer_kpis.rollup("customer_state").agg(
        scope.alias("scope"), *(metric.alias(name) for name, metric in metrics.items())
    )
    return state_rollup.select("scope", "customer_state", *metrics)


def compute_transaction_value_by_segment(customer_kpis: DataFrame) -> DataFrame:
    """Compute average order value and success rate by value segment and dominant payment type, as ratios of sums."""
    total_orders = F.sum("total_transactions")
    return customer_kpis.groupBy("customer_segment", "dominant_payment_type").agg(
        count("*").alias("customers"),
        total_orders.alias("transactions"),
        money_sum("clv_usd").alias("tpv_usd"),
        ratio(F.sum("clv_usd"), total_orders).alias("atv_usd"),
        percent(F.sum("successful_transactions"), total_orders).alias(
            "success_rate_pct"
        ),
    )


def compute_clv_percentiles(customer_kpis: DataFrame) -> DataFrame:
    """Compute exact CLV percentiles and mean CLV, overall and per state."""
    clv_values = materialize(
        customer_kpis.select("customer_state", "clv_usd"), "lifetime-values"
    )
    scoped = clv_values.withColumn("scope", explode(lit(["all", "state"]))).withColumn(
        "customer_state", when(col("scope") == "state", col("customer_state"))
    )
    return exact_percentiles(
        scoped, "clv_usd", rules.CLV_PERCENTILES, ["scope", "customer_state"]
    ).select(
        "scope",
        "customer_state",
        col("value_count").alias("customers"),
        *(col(name).cast("double") for name in rules.CLV_PERCENTILES),
        ratio("value_sum", "value_count").alias("clv_avg"),
    )


def compute_payment_mix(order_fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Pivot each customer's payment totals into one column per payment type."""
    payment_type = col("payment_type")
    amount = from_cents("paid_cents")
    per_type = aggregate_payments_by_type(order_fact, payments)
    return per_type.groupBy(PERSON_KEY).agg(
        *(
            money_sum(when(payment_type == name, amount)).alias(f"{name.lower()}_brl")
            for name in rules.MAIN_PAYMENT_TYPES
        ),
        money_sum(
            when(
                payment_type.isNull() | ~payment_type.isin(*rules.MAIN_PAYMENT_TYPES),
                amount,
            )
        ).alias("other_brl"),
        money_sum(amount).alias("total_brl"),
        F.sum("payment_rows").alias("payment_rows"),
        count(payment_type).alias("types_used"),
    )
