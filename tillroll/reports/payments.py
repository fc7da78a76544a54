"""Payment volume, approval time and installment usage reports built from the order-level finance mart."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    grouping,
    isnotnull,
    lag,
    row_number,
    struct,
    when,
    year,
    zeroifnull,
)

from tillroll.functions.money import MONEY, money_or_zero, money_sum
from tillroll.functions.ratios import mean, percent, percent_of_rows, ratio
from tillroll.operators.calendar import forward_fill, global_window
from tillroll.operators.joins import calendar_join

MONTH = "transaction_month"
SLICE_DIMENSIONS = {
    "state": "customer_state",
    "type": "primary_payment_type",
    "month": MONTH,
}


def compute_volume_by_slice(operations: DataFrame) -> DataFrame:
    """Compute payment volume for every combination of state, payment type and month, with all subtotals.

    ``slice`` lists each row's grouping dimensions, distinguishing subtotal nulls from nulls in the data.
    """
    dimensions = list(SLICE_DIMENSIONS.values())
    # Pre-aggregate to the finest grain because the cube expands each input row into eight.
    pre_aggregated = operations.groupBy(*dimensions).agg(
        count("*").alias("transactions"),
        F.sum("transaction_value_usd").alias("tpv_usd"),
        F.sum("transaction_value_brl").alias("tpv_brl"),
    )
    slice_label = concat_ws(
        "+",
        *(
            when(grouping(column) == 0, label)
            for label, column in SLICE_DIMENSIONS.items()
        )
    )
    slices = pre_aggregated.cube(*dimensions).agg(
        when(slice_label == "", "all").otherwise(slice_label).alias("slice"),
        F.sum("transactions").alias("transactions"),
        money_sum("tpv_usd").alias("tpv_usd"),
        money_sum("tpv_brl").alias("tpv_brl"),
    )
    return slices.select("slice", *dimensions, "transactions", "tpv_usd", "tpv_brl")


def compute_sla_breaches(operations: DataFrame) -> DataFrame:
    """Compute the approval SLA breach count and rate for each primary payment type."""
    return operations.groupBy("primary_payment_type").agg(
        count("*").alias("transactions"),
        count_if("is_approval_sla_breached").alias("breached"),
        percent_of_rows("is_approval_sla_breached").alias("breach_rate_pct"),
        percent(count("*"), F.sum(count("*")).over(global_window())).alias(
            "transaction_share_pct"
        ),
        mean("days_to_approval").alias("avg_days_to_approval"),
    )


def compute_installment_usage(operations: DataFrame) -> DataFrame:
    """Compute installment rate, average installment count and installment volume by month and payment type."""
    is_installment = col("is_installment_payment")
    return operations.groupBy(
        col(MONTH).alias("order_month"), "primary_payment_type"
    ).agg(
        count("*").alias("transactions"),
        count_if(is_installment).alias("installment_transactions"),
        percent_of_rows(is_installment).alias("installment_rate_pct"),
        mean("max_installments").alias("avg_installments"),
        money_sum(when(is_installment, col("transaction_value_brl"))).alias(
            "installment_volume_brl"
        ),
    )


def compute_revenue_composition(operations: DataFrame) -> DataFrame:
    """Split monthly gross revenue into service revenue and processing fees, and compute the fee yield."""
    gross_revenue = col("service_revenue_usd") + col("processing_fee_usd")
    return operations.groupBy(MONTH).agg(
        money_sum("service_revenue_usd").alias("service_revenue_usd"),
        money_sum("processing_fee_usd").alias("processing_fee_usd"),
        money_sum(gross_revenue).alias("gross_revenue_usd"),
        money_sum("transaction_value_usd").alias("tpv_usd"),
        percent(F.sum("processing_fee_usd"), F.sum("transaction_value_usd")).alias(
            "fee_yield_pct"
        ),
        money_sum(when(col("is_failed_transaction"), gross_revenue)).alias(
            "failed_revenue_usd"
        ),
    )


def compute_monthly_trend(operations: DataFrame) -> DataFrame:
    """Compute monthly volume, success and failure rates, and growth, including months without orders."""
    active_months = (
        operations.where(isnotnull(MONTH))
        .groupBy(col(MONTH).alias("active_month"))
        .agg(
            struct(
                count("*").alias("transactions"),
                F.sum("transaction_value_usd").alias("tpv_usd"),
                percent_of_rows("is_delivered").alias("success_rate_pct"),
                percent_of_rows("is_failed_transaction").alias("failure_rate_pct"),
            ).alias("figures")
        )
    )
    observed_metrics = when(col(MONTH) == col("active_month"), col("figures"))
    all_months = forward_fill(
        active_months, "active_month", MONTH, step="month"
    ).select(
        MONTH,
        zeroifnull(observed_metrics["transactions"]).alias("transactions"),
        money_or_zero(observed_metrics["tpv_usd"]).alias("tpv_usd"),
        observed_metrics["success_rate_pct"].alias("success_rate_pct"),
        observed_metrics["failure_rate_pct"].alias("failure_rate_pct"),
    )

    def compute_growth(lag_months: int) -> Column:
        previous_tpv = lag("tpv_usd", lag_months).over(global_window().orderBy(MONTH))
        return percent(col("tpv_usd") - previous_tpv, previous_tpv)

    ytd_tpv = (
        F.sum("tpv_usd")
        .over(Window.partitionBy(year(MONTH)).orderBy(MONTH))
        .cast(MONEY)
    )
    return all_months.withColumns(
        {
            "mom_growth_pct": compute_growth(1),
            "yoy_growth_pct": compute_growth(12),
            "ytd_tpv_usd": ytd_tpv,
        }
    )


def compute_currency_effect(
    order_fact: DataFrame, exchange_rates: DataFrame
) -> DataFrame:
    """Decompose the monthly change in USD payment volume into volume and currency effects.

    The volume effect is the change in BRL at the previous month's effective rate; the currency effect is the
    residual. Orders without a rate are excluded because their USD value of 0 would look like depreciation.
    """
    with_rates = calendar_join(
        order_fact,
        exchange_rates.withColumnRenamed("rate_date", "order_date"),
        "order_date",
    )
    by_month = with_rates.where(isnotnull("exchange_rate_to_usd")).groupBy(
        col("order_month").alias(MONTH)
    )
    monthly_totals = by_month.agg(
        money_sum("total_paid_brl").alias("tpv_brl"),
        money_sum("total_paid_usd").alias("tpv_usd"),
    )
    monthly_totals = monthly_totals.withColumn(
        "effective_rate", ratio("tpv_usd", "tpv_brl")
    )
    previous_row = lag(struct(*monthly_totals.columns)).over(
        global_window().orderBy(MONTH)
    )
    previous_month = when(previous_row[MONTH] == add_months(MONTH, -1), previous_row)
    return monthly_totals.withColumns(
        {
            "change_usd": (col("tpv_usd") - previous_month["tpv_usd"]).cast(MONEY),
            "volume_effect_usd": (col("tpv_brl") - previous_month["tpv_brl"])
            * previous_month["effective_rate"],
            "currency_effect_usd": col("tpv_usd")
            - col("tpv_brl") * previous_month["effective_rate"],
        }
    )


def get_top_transactions(operations: DataFrame, top_n: int) -> DataFrame:
    """Return each month's ``top_n`` orders by value. Spark applies the group limit per task before the shuffle."""
    rank_window = Window.partitionBy(MONTH).orderBy(
        desc("transaction_value_usd"), "order_id"
    )
    ranked = operations.where(isnotnull(MONTH)).withColumn(
        "value_rank", row_number().over(rank_window)
    )
    return ranked.where(col("value_rank") <= top_n).select(
        MONTH,
        "value_rank",
        "order_id",
        "customer_unique_id",
        "primary_payment_type",
        "transaction_value_usd",
        "monthly_tpv_usd",
        percent("transaction_value_usd", "monthly_tpv_usd").alias("share_pct"),
    )
