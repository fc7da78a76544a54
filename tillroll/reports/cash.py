"""Cash flow schedule for installment payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    when,
)

from tillroll.functions.money import from_cents, to_cents
from tillroll.functions.ratios import integer_divide
from tillroll.models.orders import exclude_failed_orders
from tillroll.operators.joins import lookup_join


def build_cash_schedule(order_fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the installment count and amount due by purchase month and due month, excluding failed orders.

    Each payment is split evenly in whole cents, with the remainder added to the first installment. Payments are
    pre-aggregated by month and number of installments, so only a few rows are exploded into due months.
    """
    orders = (
        exclude_failed_orders(order_fact)
        .where(isnotnull("order_month"))
        .select("order_id", "order_month")
    )
    order_payments = lookup_join(
        payments.where(isnotnull("payment_value")), orders, ["order_id"], "inner"
    )
    cents = to_cents("payment_value")
    num_installments = greatest("payment_installments", lit(1))
    plan_totals = order_payments.groupBy(
        "order_month", num_installments.alias("length")
    ).agg(
        count("*").alias("payments"),
        F.sum(integer_divide(cents, num_installments)).alias("monthly_cents"),
        F.sum(cents % num_installments).alias("remainder_cents"),
    )
    installments = plan_totals.withColumn(
        "months_later", explode(sequence(lit(0), col("length") - 1))
    )
    due_cents = col("monthly_cents") + when(
        col("months_later") == 0, col("remainder_cents")
    ).otherwise(0)
    return installments.groupBy(
        "order_month", add_months("order_month", "months_later").alias("due_month")
    ).agg(
        F.sum("payments").alias("installments_due"),
        from_cents(F.sum(due_cents)).alias("amount_due_brl"),
    )
