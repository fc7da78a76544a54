"""Forecast daily gross revenue per state for the coming weeks.

Daily sales in most states are too sparse to model separately. Trend and weekly seasonality are fitted on the
total across states, and the forecast is allocated top-down by each state's recent revenue share.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    percentile,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions.dates import days_between
from tillroll.functions.money import money_or_zero
from tillroll.functions.ratios import ratio
from tillroll.learning.model_store import ModelStore
from tillroll.operators.calendar import forward_fill, global_window
from tillroll.storage.scratch import materialize, temporary_copies

# Half-life of the exponential decay used to weight the full history.
HALF_LIFE_DAYS = 182

# Half-width of the rolling median window used to downweight outliers. The median covers only days with sales.
_NEARBY_DAYS = 14


@temporary_copies()
def forecast_revenue(
    revenue_by_state: DataFrame, first_day: date, days: int, store: ModelStore
) -> DataFrame:
    """Forecast ``days`` days from ``first_day`` using only earlier data. Include actuals and a constant baseline."""
    revenue = materialize(
        revenue_by_state.where(isnotnull("customer_state")), "state-revenue"
    )
    history = revenue.where(col("order_date") < first_day)

    horizon = sequence(lit(first_day), lit(first_day + timedelta(days=days - 1)))
    state_days = _compute_state_levels(history, first_day).withColumn(
        "order_date", explode(horizon)
    )
    model_params = col("pattern")
    trend = model_params["level"] + model_params["slope"] * days_between(
        lit(first_day), "order_date"
    )
    seasonality = get(model_params["weekday_factors"], F.weekday("order_date"))
    forecasts = (
        state_days.withColumn(
            "pattern", _fit_trend_and_seasonality(history, first_day).scalar()
        )
        .join(revenue, ["customer_state", "order_date"], "left")
        .select(
            "customer_state",
            "order_date",
            money_or_zero("gross_revenue_usd").alias("actual_usd"),
            "baseline_usd",
            greatest(col("share") * trend * seasonality, lit(0.0)).alias(
                "forecast_usd"
            ),
        )
    )
    saved_forecasts = store.save_results(forecasts)

    metric_columns = {
        "mean_absolute_error": "forecast_usd",
        "baseline_error": "baseline_usd",
    }
    daily_errors = saved_forecasts.groupBy("order_date").agg(
        *(
            F.abs(F.sum(col(column) - col("actual_usd"))).alias(name)
            for name, column in metric_columns.items()
        )
    )
    store.report_quality(
        daily_errors.agg(*(avg(name).alias(name) for name in metric_columns))
        .first()
        .asDict()
    )
    return saved_forecasts


def _compute_state_levels(history: DataFrame, first_day: date) -> DataFrame:
    """Compute each state's recency-weighted revenue share and its daily mean since the first sale in any state."""
    age = days_between("order_date", lit(first_day))
    state_totals = history.groupBy("customer_state").agg(
        F.sum("gross_revenue_usd").alias("total"),
        F.sum(col("gross_revenue_usd") * _recency_weight(age)).alias("recent"),
        F.max(age).alias("age"),
    )
    return state_totals.select(
        "customer_state",
        ratio("recent", F.sum("recent").over(global_window())).alias("share"),
        ratio("total", F.max("age").over(global_window())).alias("baseline_usd"),
    )


def _recency_weight(age: Column) -> Column:
    return F.pow(0.5, age / HALF_LIFE_DAYS)


def _fit_trend_and_seasonality(history: DataFrame, first_day: date) -> DataFrame:
    """Return one struct with the ``level`` at ``first_day``, the daily ``slope`` and weekday factors (Monday first).

    Uses weighted least squares. Each day's recency weight is multiplied by a Cauchy weight that decreases with
    its deviation from the rolling median, so a single campaign cannot distort the trend.
    """
    totals = history.groupBy("order_date").agg(
        F.sum("gross_revenue_usd").cast("double").alias("revenue")
    )
    calendar = forward_fill(
        totals, "order_date", "day", end=lit(first_day - timedelta(days=1))
    )
    offset = days_between(lit(first_day), "day")
    revenue = col("revenue")
    daily_df = calendar.withColumn(
        "revenue", zeroifnull(when(col("day") == col("order_date"), revenue))
    )
    rolling_window = (
        global_window().orderBy("day").rowsBetween(-_NEARBY_DAYS, _NEARBY_DAYS)
    )
    median = percentile(when(revenue > 0, revenue), 0.5).over(rolling_window)
    daily_df = daily_df.withColumn(
        "weight",
        _recency_weight(-offset)
        / (1 + zeroifnull(ratio(revenue - median, 2 * median)) ** 2),
    )

    def weighted_avg(value: Column) -> Column:
        return ratio(
            F.sum(value * col("weight")), F.sum(when(value.isNotNull(), col("weight")))
        )

    covariance = weighted_avg(offset * revenue) - weighted_avg(offset) * weighted_avg(
        revenue
    )
    slope = when(
        count("*") > 1,
        ratio(covariance, weighted_avg(offset**2) - weighted_avg(offset) ** 2),
    )
    factors = (
        coalesce(
            ratio(
                weighted_avg(when(F.weekday("day") == weekday, revenue)),
                weighted_avg(revenue),
            ),
            lit(1.0),
        )
        for weekday in range(7)
    )
    return daily_df.agg(
        struct(
            (weighted_avg(revenue) - zeroifnull(slope) * weighted_avg(offset)).alias(
                "level"
            ),
            zeroifnull(slope).alias("slope"),
            array(*factors).alias("weekday_factors"),
        )
    )
