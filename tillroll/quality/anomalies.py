"""Daily revenue anomaly detection. A spike may come from a campaign, so these checks only warn.

All checks use revenue already aggregated by day, so the number of calendar days keeps their input small.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    isnotnull,
    isnull,
    lit,
    stack,
    stddev_samp,
    unix_date,
    zeroifnull,
)

from tillroll.functions.money import MONEY
from tillroll.functions.ratios import ratio
from tillroll.operators.calendar import global_window
from tillroll.operators.rows import union_all

Z_SCORE_LIMIT = 3
BASELINE_DAYS = 30


def _select_dated_revenue(daily_revenue: DataFrame) -> DataFrame:
    return daily_revenue.where(isnotnull("order_date")).select(
        "order_date", "gross_revenue_usd"
    )


def _z_score_columns(baseline_window: WindowSpec) -> dict[str, Column]:
    """Return columns for the baseline mean, its sample standard deviation and each day's absolute z-score."""
    revenue = col("gross_revenue_usd").cast("double")
    mean = avg(revenue).over(baseline_window)
    stddev = stddev_samp(revenue).over(baseline_window)
    return {
        "mean_revenue": mean,
        "stddev_revenue": stddev,
        "z_score": F.round(ratio(F.abs(revenue - mean), stddev), 2),
    }


def detect_revenue_anomalies(daily_revenue: DataFrame) -> DataFrame:
    """Return days whose revenue is more than three standard deviations from the overall mean."""
    return (
        _select_dated_revenue(daily_revenue)
        .withColumns(_z_score_columns(global_window()))
        .where(col("z_score") > Z_SCORE_LIMIT)
    )


def with_known_events(daily_df: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``is_known_event``: whether any event's date range covers ``order_date``.

    A running count of active events avoids a range join, regardless of the number or duration of events.
    """
    valid_events = events.where(col("start_date") <= col("end_date"))
    boundaries = valid_events.select(
        stack(lit(2), "start_date", lit(1), date_add("end_date", 1), lit(-1)).alias(
            "order_date", "_change"
        )
    )
    timeline = union_all(
        [
            daily_df,
            boundaries.groupBy("order_date").agg(F.sum("_change").alias("_change")),
        ]
    )
    active_count = F.sum("_change").over(global_window().orderBy("order_date"))
    return (
        timeline.withColumn("is_known_event", zeroifnull(active_count) > 0)
        .where(isnull("_change"))
        .drop("_change")
    )


def detect_rolling_anomalies(
    daily_revenue: DataFrame, events: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Score each day against a trailing window of calendar days, and flag outliers outside known events."""
    baseline_window = (
        global_window()
        .orderBy(unix_date("order_date"))
        .rangeBetween(-baseline_days, -1)
    )
    scored_df = _select_dated_revenue(daily_revenue).withColumns(
        {
            "baseline_days": count("*").over(baseline_window),
            **_z_score_columns(baseline_window),
        }
    )
    is_outlier = zeroifnull("z_score") > Z_SCORE_LIMIT
    return with_known_events(scored_df, events).withColumn(
        "is_alert", is_outlier & ~col("is_known_event")
    )


def detect_anomalies_iteratively(revenue_by_state: DataFrame) -> DataFrame:
    """Detect anomalies per state by removing outliers and rescoring the remaining days until none are found.

    A large spike inflates the standard deviation and masks smaller ones. A state has at most one row per day,
    so all its iterations run in a single task instead of each triggering a Spark job.
    """

    def find_state_outliers(pdf: pd.DataFrame) -> pd.DataFrame:
        revenue = pdf["gross_revenue_usd"].to_numpy(dtype=float)
        found_in_round = np.zeros(len(pdf), dtype="int32")
        z_scores = np.zeros(len(pdf))
        remaining_idx = np.arange(len(pdf))
        while len(remaining_idx) >= 2 and np.ptp(revenue[remaining_idx]) > 0:
            values = revenue[remaining_idx]
            z_scores[remaining_idx] = (
                np.floor(
                    np.abs(values - values.mean()) / values.std(ddof=1) * 100 + 0.5
                )
                / 100
            )
            is_outlier = z_scores[remaining_idx] > Z_SCORE_LIMIT
            if not is_outlier.any():
                break
            found_in_round[remaining_idx[is_outlier]] = found_in_round.max() + 1
            remaining_idx = remaining_idx[~is_outlier]
        return pdf.assign(found_in_round=found_in_round, z_score=z_scores)[
            found_in_round > 0
        ]

    schema = f"customer_state string, order_date date, gross_revenue_usd {MONEY}, found_in_round int, z_score double"
    return revenue_by_state.groupBy("customer_state").applyInPandas(
        find_state_outliers, schema
    )
