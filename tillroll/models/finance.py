"""Finance marts implementing the KPI catalogue at order and customer grain."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, struct

from tillroll.functions import rules
from tillroll.functions.dates import to_day, month_start, year_start
from tillroll.functions.money import money_sum
from tillroll.functions.ratios import rounded_percent
from tillroll.models.orders import ADDRESS_COLUMNS, PERSON_KEY, late_delivery
from tillroll.operators.joins import calendar_join
from tillroll.operators.percentiles import exact_percentiles
from tillroll.storage.scratch import materialize


def compute_monthly_metrics(enriched_orders: DataFrame) -> DataFrame:
    """Compute payment volume, order count and success rate per purchase month, including failed orders."""
    dated_orders = enriched_orders.where(isnotnull("order_purchased_at"))
    return dated_orders.groupBy(
        month_start("order_purchased_at").alias("transaction_month")
    ).agg(
        money_sum("total_paid_usd").alias("monthly_tpv_usd"),
        count("*").alias("monthly_transaction_count"),
        rounded_percent(count_if("is_delivered"), count("*")).alias(
            "monthly_success_rate_pct"
        ),
    )


def payment_operations(enriched_orders: DataFrame) -> DataFrame:
    """Build one row per order with payment volume, fee rate, approval SLA, late-delivery flag and monthly totals."""
    with_month = enriched_orders.withColumn(
        "transaction_month", month_start("order_purchased_at")
    )
    return calendar_join(
        with_month, compute_monthly_metrics(enriched_orders), "transaction_month"
    ).select(
        "order_id",
        PERSON_KEY,
        *ADDRESS_COLUMNS,
        "order_purchased_at",
        "order_approved_at",
        "order_delivered_customer_date",
        to_day("order_purchased_at").alias("transaction_date"),
        "transaction_month",
        year_start("order_purchased_at").alias("transaction_year"),
        "order_status",
        "primary_payment_type",
        "max_installments",
        "is_installment_payment",
        "is_delivered",
        "is_failed_transaction",
        col("total_paid_usd").alias("transaction_value_usd"),
        col("total_paid_brl").alias("transaction_value_brl"),
        col("total_freight_usd").alias("processing_fee_usd"),
        rounded_percent("total_freight_usd", "total_paid_usd").alias(
            "processing_fee_pct"
        ),
        col("total_item_price_usd").alias("service_revenue_usd"),
        "days_to_approval",
        rules.breaches_approval_sla("days_to_approval").alias(
            "is_approval_sla_breached"
        ),
        "days_to_deliver",
        late_delivery().alias("is_late_delivery"),
        col("is_delivered").cast("int").alias("is_success_int"),
        col("is_failed_transaction").cast("int").alias("is_failure_int"),
        rounded_percent("total_paid_usd", "monthly_tpv_usd").alias(
            "pct_of_monthly_tpv"
        ),
        "monthly_tpv_usd",
        "monthly_transaction_count",
        "monthly_success_rate_pct",
    )


def personal_kpis(payment_history: DataFrame) -> DataFrame:
    """Compute the customer KPIs that need no cross-customer aggregation: all except CLV tier and cohort size."""
    return payment_history.select(
        PERSON_KEY,
        *ADDRESS_COLUMNS,
        col("total_payment_volume_usd").alias("clv_usd"),
        col("avg_transaction_value_usd").alias("atv_usd"),
        "total_transactions",
        "successful_transactions",
        "failed_transactions",
        "transaction_success_rate_pct",
        "installment_transaction_count",
        "installment_rate_pct",
        rules.risk_tier("installment_rate_pct").alias("payment_risk_tier"),
        col("avg_days_to_approval").cast("decimal(18,2)").alias("avg_days_to_approval"),
        "customer_tenure_days",
        "first_transaction_date",
        "last_transaction_date",
        rules.is_repeat_payer("total_transactions").alias("is_repeat_payer"),
        month_start("first_transaction_date").alias("cohort_month"),
        *({"dominant_payment_type"} & set(payment_history.columns)),
        "avg_installments",
        "customer_segment",
    )


def compute_cohort_sizes(customer_kpis: DataFrame) -> DataFrame:
    """Count known customers by month of first purchase."""
    cohort_members = customer_kpis.where(isnotnull("cohort_month"))
    return cohort_members.groupBy("cohort_month").agg(
        count(PERSON_KEY).alias("cohort_size")
    )


def with_clv_tier(customer_kpis: DataFrame) -> DataFrame:
    """Add each customer's tier from exact ``clv_usd`` percentiles. The input is materialized to avoid recomputation."""
    customer_kpis = materialize(customer_kpis, "persons")
    percentiles = exact_percentiles(customer_kpis, "clv_usd", rules.CLV_PERCENTILES)
    cut_points = percentiles.select(struct(*rules.CLV_PERCENTILES)).scalar()
    return (
        customer_kpis.withColumn("_cut_points", cut_points)
        .withColumn(
            "clv_percentile_tier", rules.clv_tier("clv_usd", col("_cut_points"))
        )
        .drop("_cut_points")
    )


def customer_kpis(payment_history: DataFrame) -> DataFrame:
    """Build one row per customer with lifetime value, CLV tier, installment risk, tenure and cohort."""
    customer_kpis = personal_kpis(payment_history)
    columns = list(customer_kpis.columns)
    columns.insert(columns.index("clv_usd") + 1, "clv_percentile_tier")
    columns.insert(columns.index("cohort_month") + 1, "cohort_size")
    tiered = with_clv_tier(customer_kpis)
    return calendar_join(tiered, compute_cohort_sizes(tiered), "cohort_month").select(
        *columns
    )
