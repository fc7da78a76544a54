"""Approximate quantiles. Each estimate is an observed value with a relative rank error of at most 1/10,000."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx, struct

from tillroll.functions import rules
from tillroll.functions.dates import hours_between
from tillroll.models.orders import PERSON_KEY
from tillroll.storage.scratch import materialize

PERCENTILE_ACCURACY = 10_000

LEAD_TIME_STAGES = {
    "approval": "order_approved_at",
    "carrier": "order_delivered_carrier_date",
    "delivery": "order_delivered_customer_date",
}
LEAD_TIME_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def estimate_clv_tiers(personal_kpis: DataFrame) -> DataFrame:
    """Assign each customer a lifetime value tier, using percentile thresholds estimated in a single pass."""
    clv_df = materialize(personal_kpis.select(PERSON_KEY, "clv_usd"), "lifetime-values")
    clv = col("clv_usd").cast("double")
    percentiles = percentile_approx(
        clv,
        [float(fraction) for fraction in rules.CLV_PERCENTILES.values()],
        PERCENTILE_ACCURACY,
    )
    cut_points = struct(
        *(percentiles[i].alias(name) for i, name in enumerate(rules.CLV_PERCENTILES))
    )
    return clv_df.withColumn("cut_points", clv_df.agg(cut_points).scalar()).select(
        PERSON_KEY,
        "clv_usd",
        "cut_points.*",
        rules.clv_tier(clv, col("cut_points")).alias("clv_percentile_tier"),
    )


def estimate_lead_time_quantiles(order_fact: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 hours from purchase to each stage, per state. Negative durations are excluded."""
    lead_times = order_fact.select(
        "customer_state",
        *(
            hours_between("order_purchased_at", end_col).alias(stage)
            for stage, end_col in LEAD_TIME_STAGES.items()
        ),
    ).unpivot("customer_state", None, "stage", "hours")
    percentiles = percentile_approx(
        "hours", list(LEAD_TIME_QUANTILES.values()), PERCENTILE_ACCURACY
    )
    grouped = lead_times.where(col("hours") >= 0).groupBy("customer_state", "stage")
    return grouped.agg(
        count("*").alias("measured"),
        *(percentiles[i].alias(name) for i, name in enumerate(LEAD_TIME_QUANTILES)),
    )
